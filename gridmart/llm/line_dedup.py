"""Deduplicate passages by hashing lines or paragraphs."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.logic import null_to_false
from gridmart.llm.arrays import slice_batches
from gridmart.llm.corpus import deduplicate_by_doc_id, text_or_empty
from gridmart.llm.extension import find_maximal_repeats
from gridmart.llm.line_units import UNIT_SCHEMA, hashed_units
from gridmart.llm.spans import remove_spans, merge_spans
from gridmart.operators import skew
from gridmart.operators.frames import alias_columns
from gridmart.sources.storage import materialize, passing_folder

_UNIT_DELIMITERS = {
    "line": re.compile(r"\n\s*"),
    "paragraph": re.compile(r"\n[^\S\n]*\n\s*"),
}
_MAX_HOT_DIGESTS = 10_000


def remove_repeated_lines(
    docs: DataFrame,
    unit: str = "line",
    rank: Column | None = None,
    min_words: int = 1,
    fold_words: int | None = None,
) -> DataFrame:
    """Deduplicate lines or paragraphs across the corpus, keeping the first occurrence of each.

    Returns `doc_id`, the remaining `text`, the `removed` [start, end) spans as code-point offsets
    into the original text, and their total `n_removed`. A unit is removed together with its
    trailing whitespace.

    Units are compared after Unicode normalisation, case folding and whitespace collapsing.
    Occurrences are ordered by the integer expression `rank` (nulls last), then by `doc_id`, then
    by offset. Duplicate units are removed regardless of length.

    Setting `fold_words` also detects passages embedded in other text. Units with more words than
    that are split into sentences, and sentences that are still too long are split by
    content-defined chunking. Every passage of `fold_words` words also contains an anchor n-gram,
    unless it is mostly a single repeated word. Each match is extended word by word against its
    first occurrence. These partial matches are removed only if they reach `min_words` together
    with adjacent duplicates, which preserves short sentences that recur by chance.

    Null, empty and blank texts have no units, and long texts are processed in full. Invalid or
    duplicate ids and extra columns follow the package conventions. Matches are found by grouping
    digests and offsets alone.
    """
    unit_end = _UNIT_DELIMITERS[unit]
    sort_key = F.coalesce(
        (F.lit(0) if rank is None else rank).cast("long"), F.lit(2**63 - 1)
    )
    ranked = docs.select(F.col("doc_id").cast("long"), sort_key.alias("rank"), "text")
    documents = deduplicate_by_doc_id(ranked).select(
        "doc_id", "rank", text_or_empty("text")
    )

    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield hashed_units(batch, unit_end, fold_words, min_words)

    with passing_folder(docs.sparkSession) as temp_dir:
        units = materialize(
            documents.mapInArrow(hash_units, UNIT_SCHEMA), "units", within=temp_dir
        )
        duplicates = materialize(_find_duplicate_units(units), "repeats")
    if not fold_words:
        return remove_spans(documents, merge_spans(duplicates))
    lines = duplicates.filter("whole").select("doc_id", "start", "end")
    passages = find_maximal_repeats(duplicates, documents, min_words)
    return remove_spans(documents, merge_spans(lines.unionByName(passages)))


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return duplicate units with their `source` and the directions in which a match may extend."""
    no_overlap = (F.col("doc_id") != F.col("source.doc_id")) | (
        F.col("first") >= F.col("source.last")
    )
    duplicates = _with_first_occurrence(units).filter(no_overlap)
    extension_cols = alias_columns(
        source=F.col("source").dropFields("rank", "before", "after"),
        back=null_to_false(F.col("before") == F.col("source.before")),
        ahead=null_to_false(F.col("after") == F.col("source.after")),
    )
    return duplicates.select(
        "doc_id", "start", "end", "first", "last", "whole", *extension_cols
    )


def _with_first_occurrence(units: DataFrame) -> DataFrame:
    """Add a `source` column containing the first occurrence of each unit's digest.

    Hot digests use a broadcast join to avoid skew, and the rest go through a single shuffle. The
    sample used to detect hot digests affects only the query plan, never the result.
    """
    earliest = F.min(
        F.struct("rank", "doc_id", "start", "first", "last", "before", "after")
    )
    sample_counts = (
        units.select("digest")
        .sample(skew.SCOUTED_SHARE, seed=0)
        .groupBy("digest")
        .count()
    )
    hot_digests = (
        sample_counts.filter("count > 1")
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_DIGESTS)
    )
    hot_units = units.join(F.broadcast(hot_digests), "digest", "left_semi")
    hot_sources = F.broadcast(
        materialize(hot_units.groupBy("digest").agg(earliest.alias("source")))
    )
    cold_units = units.join(hot_sources, "digest", "left_anti")
    return units.join(hot_sources, "digest").unionByName(
        cold_units.withColumn("source", earliest.over(Window.partitionBy("digest")))
    )
