"""Test that published tables and views resolve in any session and reflect all completed loads."""

import re
from datetime import date, datetime

import pytest

from gridmart import cleaning
from gridmart.plans import backfill, monthly
from gridmart.sources.tables import stream_table
from gridmart.streaming.facts import start_fact_stream
from gridmart.warehouse.model import FACT_OUTAGES
from gridmart.warehouse.views import VIEWS
from tests import made_up
from tests.comparison import assert_same_rows, get_file_mtimes, get_physical_plan
from tests.made_up import make_consumption_report, outage_report


def test_views_reflect_backfill_stream_and_reload(
    spark, warehouse, discos, outages, tmp_path
):
    def assert_totals(outage_count: int, injected_mwh: int | None) -> None:
        sql = """SELECT (SELECT sum(total_outages) FROM live.vw_outage_saidi_saifi),
            (SELECT sum(total_energy_injected_mwh) FROM live.vw_disco_performance_monthly)"""
        for session in (spark, dashboard_session, spark.newSession()):
            assert session.sql(sql).first() == (outage_count, injected_mwh)

    warehouse.publish("live")
    dashboard_session = spark.newSession()
    out_of_range_report = outage_report(2, start_datetime=datetime(2025, 1, 1))
    warehouse.load(
        FACT_OUTAGES, outages(outage_report(1), out_of_range_report), "first"
    )
    assert_totals(1, None)
    backfill.extend_calendar(warehouse, date(2025, 12, 31))
    assert_totals(2, None)
    landing_dir = made_up.write_tables(tmp_path / "landing", outages=[outage_report(3)])
    stream_df = cleaning.clean_outages(stream_table(spark, landing_dir, "outages"))
    start_fact_stream(warehouse, FACT_OUTAGES, stream_df).awaitTermination()
    for injected_mwh in (700.0, 800.0):
        reports = [make_consumption_report(1, energy_injected_mwh=injected_mwh)]
        monthly.load_months(
            warehouse, made_up.make_dataframe(spark, "consumption", reports), discos
        )
        assert_totals(3, injected_mwh)

    mtimes_before = get_file_mtimes(warehouse.location)
    warehouse.publish("live")
    assert get_file_mtimes(warehouse.location) == mtimes_before
    for name, view in VIEWS.items():
        assert spark.table(f"live.{name}").dtypes == view(warehouse).dtypes
        assert_same_rows(spark.table(f"live.{name}"), view(warehouse))


def test_year_filter_prunes_partitions(spark, warehouse, outages, configure):
    configure({"spark.sql.maxMetadataStringLength": 5000})
    reports = (
        outage_report(year, start_datetime=datetime(year, 1, 1))
        for year in (2023, 2024)
    )
    warehouse.load(FACT_OUTAGES, outages(*reports), "first")
    warehouse.publish("pruned")
    result_df = spark.sql(
        "SELECT total_outages FROM pruned.vw_outage_saidi_saifi WHERE year = 2024"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*\(fact_year#\d+ = 2024\)",
        get_physical_plan(result_df),
    )
    assert result_df.collect() == [(1,)]


def test_publish_does_not_overwrite_unrelated_tables(spark, warehouse):
    spark.sql("CREATE SCHEMA taken")
    spark.range(3).write.saveAsTable("taken.dim_date")
    with pytest.raises(ValueError, match="belongs to something else"):
        warehouse.publish("taken")
    assert spark.table("taken.dim_date").count() == 3
