"""Test skewed lookup joins against tables that are too large to broadcast."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridmart.operators import joins, skew
from gridmart.quality import queries as quality
from gridmart.reports import queries as reports
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def forbid_broadcasts(monkeypatch, configure):
    def disable_broadcasts() -> None:
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
        monkeypatch.setattr(skew, "SCOUTED_SHARE", 0.5)
        configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    return disable_broadcasts


def make_skewed_df(spark, hot_key: int | None):
    """Return 9,000 rows, a third of which share the hot key."""
    key = F.when(F.col("id") < 6000, F.col("id")).otherwise(hot_key)
    return spark.range(9000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [0, 1, None], ids=["known", "unknown", "null"])
def test_salted_join_matches_plain_join_with_mixed_key_types(
    spark, forbid_broadcasts, how, hot_key
):
    skewed_df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(0, 6000, 2).selectExpr("int(id) AS key", "id + 1 AS value")
    expected = collect_rows(skewed_df.join(lookup_df, "key", how))
    forbid_broadcasts()
    assert_same_rows(skew.lookup_join(skewed_df, lookup_df, "key", how), expected)


@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_is_spread_across_partitions_without_aqe(
    spark, forbid_broadcasts, configure, hot_key
):
    forbid_broadcasts()
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 32}
    )
    joined_df = skew.lookup_join(
        make_skewed_df(spark, hot_key), spark.range(99).toDF("key"), "key", "left"
    )
    assert (
        max(Counter(collect_rows(joined_df.select(F.spark_partition_id()))).values())
        < 1000
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.band_compliance,
        reports.feeder_supply_paths,
        reports.outage_cascades,
        quality.check_foreign_keys,
    ],
)
def test_reports_match_with_and_without_broadcast(
    spark, sample_dir, forbid_broadcasts, query
):
    expected = collect_rows(query(spark, sample_dir))
    forbid_broadcasts()
    assert_same_rows(query(spark, sample_dir), expected)
