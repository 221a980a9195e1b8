"""Corpus loading and the input cleaning rules shared by all operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm.id_sieve import join_by_id, split_by_id_bitmap
from gridmart.llm.joins import broadcast_if_it_fits, fits_broadcast
from gridmart.sources.storage import materialize


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(name: str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by `doc_id`, keeping the row whose text sorts last.

    Detecting duplicates shuffles only the ids; full rows are shuffled only for duplicate ids.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    counts = docs.groupBy("doc_id").count()
    duplicate_ids = counts.filter(F.col("count") > 1).select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_it_fits(materialize(duplicate_ids))
    row_struct = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    deduped = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(
            F.max_by(row_struct, F.struct("text", F.to_json(row_struct))).alias(
                "winner"
            )
        )
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").unionByName(
        deduped.select("winner.*")
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document, with non-null `doc_id` and `text`."""
    deduped = deduplicate_by_doc_id(docs.select(F.col("doc_id").cast("long"), "text"))
    return deduped.select("doc_id", text_or_empty("text"))


def with_text(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Join `text` onto a materialized DataFrame, filtering `documents` by id before the shuffle."""
    doc_ids = materialize(df.select("doc_id").distinct())
    if fits_broadcast(doc_ids):
        documents = documents.join(F.broadcast(doc_ids), "doc_id", "left_semi")
    else:
        documents, _ = split_by_id_bitmap(documents, doc_ids)
    return documents.join(df, "doc_id")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `rejected`, preserving all columns."""
    rejected_ids = materialize(rejected.select("doc_id"))
    filtered_docs = join_by_id(deduplicate_by_doc_id(docs), rejected_ids, "left_anti")
    return filtered_docs.select(*(f"`{name}`" for name in docs.columns))
