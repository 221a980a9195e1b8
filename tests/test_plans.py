"""Check physical plans for shuffles, pushdown, broadcasts and skew handling."""

import re
from datetime import datetime, timedelta

import pytest

from gridmart import catalog
from gridmart.operators import joins
from gridmart.warehouse import model
from gridmart.warehouse.live import VirtualStarSchema
from tests import made_up
from tests.comparison import get_physical_plan


@pytest.fixture(autouse=True)
def whole_scan_descriptions(configure):
    configure({"spark.sql.maxMetadataStringLength": 5000})


@pytest.mark.parametrize(
    "name",
    [
        "clean_consumption",
        "clean_outages",
        "demand_projection",
        "read_outage_files",
        "clip_with_custom_rules",
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, sample_dir, name):
    assert not re.search(
        r"\bExchange", get_physical_plan(catalog.QUERIES[name](spark, sample_dir))
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(
        catalog.QUERIES["consumption_reporting_grid"](spark, sample_dir)
    )
    assert "GreaterThanOrEqual(record_date,2019-01-01)" in plan
    assert "energy_injected_mwh" not in plan


def test_outage_facts_push_down_calendar_filter(spark, sample_dir):
    assert "GreaterThanOrEqual(start_datetime,2019" in get_physical_plan(
        VirtualStarSchema(spark, sample_dir).table(model.FACT_OUTAGES)
    )


def test_outages_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        VirtualStarSchema(spark, sample_dir).table(model.FACT_OUTAGES)
    )
    assert re.search(
        r"Exchange hashpartitioning\(outage_id.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_broadcasts_only_when_estimated_size_is_small(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    facts_df = spark.range(10**10)
    assert "Broadcast" in get_physical_plan(
        facts_df.join(joins.broadcast_if_small(spark.range(10**3)), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        facts_df.join(joins.broadcast_if_small(spark.range(10**9)), "id")
    )


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    """Write skewed tables in which half of all reports share one feeder and timestamp.

    That feeder is also upstream of half of the other feeders.
    """
    num_rows = 6000
    hot_key = 1
    start = datetime(2021, 1, 5, 10)

    def get_feeder_id(n: int) -> int:
        return hot_key if n % 2 else n

    def get_start_time(n: int) -> datetime:
        return start + timedelta(seconds=get_feeder_id(n))

    return made_up.write_tables(
        tmp_path_factory.mktemp("skewed"),
        discos=made_up.discos(),
        consumption=[
            made_up.make_consumption_report(n, feeder_id=get_feeder_id(n))
            for n in range(num_rows)
        ],
        outages=[
            made_up.outage_report(
                n, feeder_id=get_feeder_id(n), start_datetime=get_start_time(n)
            )
            for n in range(num_rows)
        ],
        feeders=[
            dict(
                feeder_id=n,
                contracted_band="Band A",
                upstream_feeder_id=0 if n == hot_key else get_feeder_id(n),
            )
            for n in range(num_rows)
        ],
    )


@pytest.mark.parametrize(
    "name", ["band_compliance", "unserved_energy_cost", "outage_cascades"]
)
def test_aqe_splits_skewed_partitions_when_broadcast_is_disabled(
    spark, configure, monkeypatch, skewed_dir, name
):
    expected = sorted(map(str, catalog.QUERIES[name](spark, skewed_dir).collect()))
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    result_df = catalog.QUERIES[name](spark, skewed_dir)
    assert sorted(map(str, result_df.collect())) == expected
    assert re.search(
        r"Join\(skew=true\) \[(feeder_id|root)", get_physical_plan(result_df)
    )
