"""Test that deduplication avoids materializing reports and shuffles existing IDs at most once."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridmart.cleaning import clean_table
from gridmart.operators import joins, versions
from gridmart.sources.storage import ROW_NUMBER
from gridmart.sources.tables import read_numbered, read_table
from gridmart.warehouse.model import FACT_OUTAGES
from tests import made_up
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def repeated_dir(tmp_path) -> str:
    """Write four copies of 50 reports across multi-row-group Parquet files, plus an empty file."""
    table_dir = tmp_path / "two words" / "outages.parquet"
    table_dir.mkdir(parents=True)
    reports = made_up.make_arrow_table(
        "outages", [*map(made_up.outage_report, range(50))] * 2
    )
    for name, table in (
        ("a", reports),
        ("b", reports.slice(0, 0)),
        ("100% c", reports),
    ):
        pq.write_table(table, table_dir / f"{name}.parquet", row_group_size=20)
    return str(table_dir.parent)


def test_row_numbers_are_unique_and_stable_across_file_splits(
    spark, repeated_dir, configure
):
    unsplit_df = read_numbered(spark, repeated_dir, "outages")
    assert_same_rows(
        unsplit_df.drop(ROW_NUMBER), read_table(spark, repeated_dir, "outages")
    )
    numbered_rows = collect_rows(unsplit_df.select(ROW_NUMBER, "report_id"))
    assert len(dict(numbered_rows)) == 200
    configure({"spark.sql.files.maxPartitionBytes": 4096})
    split_df = read_numbered(spark, repeated_dir, "outages")
    assert_same_rows(split_df.select(ROW_NUMBER, "report_id"), numbered_rows)


def test_validates_numbered_reports_without_materializing(
    spark, warehouse, repeated_dir, monkeypatch
):
    monkeypatch.delattr(versions, "materialize")
    clean_df = clean_table(spark, repeated_dir, FACT_OUTAGES.feed, numbered=True)
    expected = [
        (n, reason) for n in range(50) for reason in [None, *["repeated_id"] * 3]
    ]
    assert_same_rows(
        warehouse.judge(FACT_OUTAGES, clean_df).select("report_id", "reason"), expected
    )


@pytest.mark.parametrize("most, is_sifted", [(20, True), (19, False)])
def test_existing_keys_are_prefiltered_only_by_broadcast_join(
    spark, monkeypatch, most, is_sifted
):
    original_mark_rows, plans = versions.mark_rows, []

    def spy_mark_rows(df, selected_df, *args):
        plans.append(get_physical_plan(selected_df))
        return original_mark_rows(df, selected_df, *args)

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(versions, "_BROADCAST_KEYS", most)
    monkeypatch.setattr(versions, "mark_rows", spy_mark_rows)
    df = spark.range(20).withColumn("key", F.col("id") % 10)
    existing_keys = spark.range(3, 100).select(F.nullif("id", F.lit(5)).alias("key"))
    flagged_df = versions.flag_first_per_key(
        df, "key", ["id"], F.lit(True), "won", existing_keys, "id"
    )
    assert_same_rows(
        flagged_df.select("id", "won"), [(n, n in (0, 1, 2, 5)) for n in range(20)]
    )
    assert ("Join" in plans[0], "BroadcastHashJoin" in plans[0]) == (
        is_sifted,
        is_sifted,
    )
