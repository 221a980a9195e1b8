"""Join documents to an id table, using a bitmap prefilter to avoid shuffling unmatched texts.

A table too large to broadcast is summarised as a bitmap of bounded size. Only documents whose bit
is set enter the shuffle join, which resolves false positives, so the bitmap never affects results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.joins import fits_broadcast
from gridmart.operators.frames import union_all
from gridmart.sources.storage import materialize

# Prime, so ids with any stride spread over all bits. Needs at most 500,000 64-bit words.
SIEVE_BITS = 31_999_939


def join_by_id(documents: DataFrame, table: DataFrame, how: str) -> DataFrame:
    """Join `documents` to a materialized table on `doc_id`. `how` must be "left" or "left_anti"."""
    if fits_broadcast(table):
        return documents.join(F.broadcast(table), "doc_id", how)
    candidates, unmatched = split_by_id_bitmap(documents, table)
    return union_all([candidates.join(table, "doc_id", how), unmatched])


def split_by_id_bitmap(
    documents: DataFrame, table: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents by `doc_id` into possible matches in a materialized table and non-matches.

    With more ids than bits the bitmap would be saturated, so all documents count as candidates.
    """
    if table.count() > SIEVE_BITS:
        return documents, documents.limit(0)
    word, bit = _place(F.col("doc_id"))
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    bitmap = materialize(table.groupBy(word.alias("word")).agg(mask.alias("mask")))
    word, bit = _place(documents["doc_id"])
    is_set = (word == bitmap["word"]) & (F.bit_get(bitmap["mask"], bit) == 1)
    return (
        documents.join(F.broadcast(bitmap), is_set, "left_semi"),
        documents.join(F.broadcast(bitmap), is_set, "left_anti"),
    )


def _place(doc_id: Column) -> tuple[Column, Column]:
    position = F.pmod(doc_id.cast("long"), SIEVE_BITS)
    return F.shiftright(position, 6), (position % 64).cast("int")
