"""Licence scanning with a positional index of rare words, all in Spark SQL."""

import json
import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from gridmart.llm.corpus import lower_ascii, get_document_texts
from gridmart.operators.joins import BROADCAST_LIMIT_BYTES
from gridmart.sources.storage import materialize

# Matches a word in ASCII-lowercased text: digits, letters and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS_PER_TEMPLATE = 2


class Template(NamedTuple):
    """The standard wording of a notice, in lowercase, with its required key phrases in braces.

    A `base` template identifies a licence family. The others identify a specific licence.
    """

    label: str
    wording: str
    base: bool = False

    def words(self) -> list[tuple[str, bool]]:
        """Return each word with a flag indicating whether it is part of a key phrase."""
        parts = enumerate(re.split("[{}]", self.wording))
        return [
            (word, i % 2 == 1)
            for i, part in parts
            for word in re.findall(WORD_PATTERN, part)
        ]


# Well-known licence notices.
TEMPLATES = (
    Template("gpl", "licensed under the {gnu general public license}", base=True),
    Template("apache", "licensed under the {apache license}", base=True),
    Template("cc-by", "licensed under {cc by}", base=True),
    Template("mit", "released under the {mit license}", base=True),
    Template("gpl-2.0", "licensed under the {gnu general public license, version 2}"),
    Template("gpl-3.0", "licensed under the {gnu general public license, version 3}"),
    Template("lgpl", "under the terms of the {gnu lesser general public license}"),
    Template("agpl", "under the terms of the {gnu affero general public license}"),
    Template("gfdl", "under the terms of the {gnu free documentation license}"),
    Template("apache-2.0", "licensed under the {apache license}, version {2.0}"),
    Template("cc-by", "licensed under a {creative commons attribution} 4.0 license"),
    Template("cc-by-nc", "licensed under {cc by-nc} 4.0"),
    Template("cc-by-nd", "licensed under {cc by-nd} 4.0"),
    Template("cc-by-sa", "licensed under {cc by-sa} 4.0"),
    Template("cc0", "{cc0 1.0} universal public domain dedication"),
    Template(
        "mit",
        "{permission is hereby granted, free of charge}, to any {person obtaining}",
    ),
    Template(
        "bsd", "{redistribution and use in source and binary forms}, with or without"
    ),
    Template("mpl", "subject to the terms of the {mozilla public license}"),
    Template("epl", "under the terms of the {eclipse public license}"),
    Template(
        "unlicense",
        "this is {free and unencumbered software} released into the {public}",
    ),
    Template("all-rights-reserved", "{all rights reserved}"),
)


class LicenseIndex:
    """A positional index of the template words in each document, built in a single scan.

    Null and empty texts have no words, and long texts are indexed in full. Invalid or duplicate
    ids and extra columns follow the package conventions.
    """

    def __init__(self, docs: DataFrame, templates: Sequence[Template] = TEMPLATES):
        if not all(
            any(is_key for _, is_key in template.words()) for template in templates
        ):
            raise ValueError("Every template needs a key phrase.")
        self.templates = templates
        vocabulary = sorted(
            {word for template in templates for word, _ in template.words()}
        )

        def build_entry(word: Column, position: Column) -> Column:
            entry = F.struct(position.alias("position"), word.alias("word"))
            return F.when(word.isin(vocabulary), entry)

        words = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD_PATTERN), 0)
        self.files = materialize(
            get_document_texts(docs)
            .select("doc_id", words.alias("words"))
            .select(
                "doc_id",
                F.size("words").cast("long").alias("n_words"),
                F.array_compact(F.transform("words", build_entry)).alias("entries"),
            )
        )

    def matches(self) -> DataFrame:
        """Return one row per match of all of a template's key phrases at their expected offsets.

        The columns are `doc_id`, `label`, `base`, `place` (0-based position of the first keyword)
        and `score`, the matched fraction of the template's total IDF weight. Candidates come from
        intersecting the postings of each template's rarest keywords, so no match is missed.
        """
        spark, idf = self.files.sparkSession, self._idf()
        schema = (
            "template int, offset int, word string, idf long, key boolean, rare boolean"
        )
        postings = _literal_table(spark, list(self._postings(idf)), schema)
        schema = "template int, label string, base boolean, first_key int, keys long, weight long"
        templates = _literal_table(spark, list(self._totals(idf)), schema)

        keywords = (
            [word for word, is_key in template.words() if is_key]
            for template in self.templates
        )
        rarest_words = F.lit(sorted({max(words, key=idf.get) for words in keywords}))
        candidate_docs = self.files.filter(
            F.arrays_overlap("entries.word", rarest_words)
        )
        entries = candidate_docs.select("doc_id", F.inline("entries"))
        candidates = (
            entries.join(postings.filter("rare"), "word")
            .groupBy(
                "doc_id",
                "template",
                (F.col("position") - F.col("offset")).alias("start"),
            )
            .count()
            .join(templates, "template")
            .filter(F.col("count") == F.least("keys", F.lit(RARE_WORDS_PER_TEMPLATE)))
            .select("doc_id", "template", "start")
        )
        return (
            candidates.join(postings, "template")
            .withColumn("position", F.col("start") + F.col("offset"))
            .join(entries, ["doc_id", "position", "word"], "left_semi")
            .groupBy("doc_id", "template", "start")
            .agg(F.count_if("key").alias("keys"), F.sum("idf").alias("found"))
            .join(templates, ["template", "keys"])
            .select(
                "doc_id",
                "label",
                "base",
                (F.col("start") + F.col("first_key")).cast("long").alias("place"),
                (F.col("found") / F.col("weight")).alias("score"),
            )
        )

    def summary(self) -> DataFrame:
        """Return one row per document with its labels, best score and base match positions.

        Unmatched documents have empty label lists, null positions and a score of 0.
        """

        def concat_labels(label: Column) -> Column:
            return F.array_join(F.array_sort(F.collect_set(label)), ",")

        base_position, base_label = (
            F.when(F.col("base"), F.col(name)) for name in ("place", "label")
        )
        match_stats = (
            self.matches()
            .groupBy("doc_id")
            .agg(
                F.count(base_position).alias("n_base"),
                F.min(base_position).alias("first_word"),
                F.max(base_position).alias("last_word"),
                concat_labels(base_label).alias("base_labels"),
                concat_labels(F.col("label")).alias("labels"),
                F.max("score").alias("score"),
            )
        )
        all_docs = self.files.select("doc_id", "n_words").join(
            match_stats, "doc_id", "left"
        )
        return all_docs.fillna(
            {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
        )

    def _idf(self) -> dict[str, int]:
        """Compute each template word's corpus IDF, in integer thousandths so sums are exact."""
        doc_words = self.files.select(
            F.explode(F.array_distinct("entries.word")).alias("word")
        )
        doc_freq = dict(doc_words.groupBy("word").count().collect())
        n_docs = self.files.count()
        return {
            word: 1 + round(1000 * math.log((n_docs + 1) / (doc_freq.get(word, 0) + 1)))
            for template in self.templates
            for word, _ in template.words()
        }

    def _postings(self, idf: dict[str, int]) -> Iterator[tuple]:
        for template_id, template in enumerate(self.templates):
            words = list(enumerate(template.words()))
            by_rarity = sorted(
                (-idf[word], offset) for offset, (word, is_key) in words if is_key
            )
            rare_offsets = {offset for _, offset in by_rarity[:RARE_WORDS_PER_TEMPLATE]}
            for offset, (word, is_key) in words:
                yield template_id, offset, word, idf[
                    word
                ], is_key, offset in rare_offsets

    def _totals(self, idf: dict[str, int]) -> Iterator[tuple]:
        for template_id, template in enumerate(self.templates):
            words, key_flags = zip(*template.words())
            weight = sum(idf[word] for word in words)
            yield template_id, template.label, template.base, key_flags.index(
                True
            ), sum(key_flags), weight


def _literal_table(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    """Embed `rows` in the query plan as a literal, and broadcast them if within the size limit."""
    schema = StructType.fromDDL(schema_ddl)
    literal = json.dumps([dict(zip(schema.names, row)) for row in rows])
    parsed = F.from_json(F.lit(literal), ArrayType(schema))
    table = spark.range(1, numPartitions=1).select(F.inline(parsed))
    return (
        F.broadcast(table)
        if len(literal) <= BROADCAST_LIMIT_BYTES
        else table.hint("merge")
    )
