"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is materialized as Parquet on the
cluster's shared storage, so losing an executor never forces earlier stages to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm.corpus import read, exclude_documents
from gridmart.llm.decontamination import find_contamination
from gridmart.llm.near_dedup import cluster_near_duplicates
from gridmart.llm.packing import pack_chunks
from gridmart.llm.queries import (
    group_case_insensitive_duplicates,
    build_checksummed_chunks,
    fit_and_score_toxicity,
)
from gridmart.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in `sf_dir`."""
    scored = fit_and_score_toxicity(
        docs, read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return exclude_documents(docs, scored.filter(F.col("predicted") == 1))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of exact duplicates, ignoring case."""
    return exclude_documents(
        docs, group_case_insensitive_duplicates(docs).filter(~F.col("kept"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near duplicates."""
    return exclude_documents(docs, cluster_near_duplicates(docs).filter(~F.col("kept")))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the benchmark in `sf_dir`."""
    return exclude_documents(
        docs, find_contamination(docs, read(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the remaining documents into chunks of token ids and pack them into sequences."""
    return pack_chunks(build_checksummed_chunks(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir` and return the packed chunks."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
