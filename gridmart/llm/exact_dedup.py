"""Exact deduplication using a 128-bit content hash and bytewise comparison, all in Spark SQL."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.corpus import get_document_texts, with_text
from gridmart.llm.joins import broadcast_or_salted_join
from gridmart.sources.storage import materialize


def group_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    keep: Callable[[str], Column] = F.min,
    hash_bytes: int = 16,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Documents are duplicates if their texts are byte-identical after `normalise`. The `keep`
    aggregate selects the id to retain, by default the smallest. Null and empty texts are treated
    as equal, and texts are compared in full regardless of length. Null ids are dropped, rows
    sharing an id are deduplicated, and extra columns are ignored.

    Documents are grouped by the first `hash_bytes` of their SHA-256. Only texts that share a hash
    are then compared, by grouping on their bytes, which shuffles one text per group per task.
    """
    documents = get_document_texts(docs)
    content = (normalise(F.col("text")) if normalise else F.col("text")).cast("binary")
    digests = materialize(
        documents.select("doc_id", F.unhex(F.sha2(content, 256)).alias("sha"))
    )
    hashed = digests.withColumn("hash", F.substring("sha", 1, hash_bytes))

    def fetch_contents(hashes: DataFrame) -> DataFrame:
        members = materialize(
            broadcast_or_salted_join(hashed.select("hash", "doc_id"), hashes, "hash")
        )
        return with_text(members, documents).select(
            "hash", content.alias("content"), "doc_id"
        )

    def group_by_content(contents: DataFrame) -> DataFrame:
        return contents.groupBy("hash", "content").agg(
            keep("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )

    groups = materialize(
        group_by_content(fetch_contents(_find_duplicate_hashes(hashed))).drop("content")
    )
    collisions = _find_duplicate_hashes(groups)
    if collisions.isEmpty():
        grouped = broadcast_or_salted_join(hashed, groups, "hash", "left")
    else:
        colliding_docs = materialize(fetch_contents(collisions))
        by_content = broadcast_or_salted_join(
            colliding_docs,
            materialize(group_by_content(colliding_docs).drop("hash")),
            "content",
        )
        by_hash = broadcast_or_salted_join(
            hashed, materialize(groups.join(collisions, "hash", "left_anti")), "hash"
        )
        columns = ["doc_id", "keep_id", "group_size"]
        members = by_content.select(columns).union(by_hash.select(columns))
        grouped = hashed.join(members, "doc_id", "left")
    keep_id = F.coalesce("keep_id", "doc_id")
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.translate(F.hex("sha"), "ABCDEF", "abcdef").alias("text_sha256"),
    )


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    return materialize(
        df.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
