"""Tests for word splitting, lookup joins, connected components and malformed row handling."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridmart.llm.components import find_connected_components
from gridmart.llm.corpus import get_document_texts, exclude_documents
from gridmart.llm.joins import broadcast_or_salted_join
from gridmart.llm.words import build_shingle_bag, build_shingles, split_words
from gridmart.sources.tables import inline_table
from tests.comparison import collect_rows
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, make_edge_case_documents


@given(st.lists(st.text("aAbÉé1 .\n\xa0—。語", max_size=60), max_size=5))
@settings(deadline=None)
def test_shingle_counts_match_regex_reference(texts):
    bag = build_shingle_bag(build_shingles(split_words(pa.array(texts, pa.string()))))
    assert (np.diff(bag.owners) >= 0).all()
    for index, text in enumerate(texts):
        expected = brute_force.shingles(text).values()
        assert sorted(bag.weights[bag.owners == index]) == sorted(expected)


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(split_words(pa.array(words)).hashes)) == len(words)


def test_edge_case_rows_yield_one_text_per_id(spark):
    assert sorted(
        collect_rows(get_document_texts(make_edge_case_documents(spark)))
    ) == list(enumerate(EDGE_CASE_TEXTS))


def test_replaces_invalid_utf8(spark):
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").alias("text")
    )
    assert collect_rows(get_document_texts(docs)) == [(0, "a�b")]


def test_filtering_keeps_all_columns_in_order(spark):
    docs = make_edge_case_documents(spark).select("score", "text", "doc_id", "count")
    filtered_docs = exclude_documents(docs, spark.range(5).toDF("doc_id"))
    assert filtered_docs.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_docs.collect()) == [5, 6, 7]


def test_salted_join_spreads_hot_key_across_partitions_without_aqe(
    spark, no_broadcasts, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 32}
    )
    skewed_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") < 6000, F.col("id")).otherwise(0)
    )
    lookup_df = spark.range(0, 6000, 2).selectExpr("id AS key", "id + 1 AS value")
    joined = (
        broadcast_or_salted_join(skewed_df, lookup_df, "key", "left")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(joined) == 9000
    assert all(row.value == (None if row.key % 2 else row.key + 1) for row in joined)
    assert np.bincount([row.task for row in joined]).max() < 1000


def test_finds_connected_components_in_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 130)),
        (300, 300),
    ]
    nodes = {node for edge in edges for node in edge}
    expected = {
        n: root
        for n, root in brute_force.connected_components(nodes, edges).items()
        if n != root
    }
    assert (
        dict(
            collect_rows(
                find_connected_components(
                    inline_table(spark, edges, "node long, other long")
                )
            )
        )
        == expected
    )
