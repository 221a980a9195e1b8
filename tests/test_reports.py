"""Test reports on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from gridmart import catalog
from gridmart.plans import backfill, load
from gridmart.reports import commercial, timeline
from gridmart.sources.tables import read_table
from gridmart.warehouse.store import Warehouse
from tests import made_up
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import make_consumption_report, outage_report, make_renewable_report

ALPHA, ALPHO = "Alpha DisCo", "Alpho DisCo"
JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)
BAND_B_CONTRACTS = [
    dict(feeder_id=feeder_id, contracted_band="Band B") for feeder_id in (1, 2, 3)
]

# Consumption defaults: 1000 MWh injected, 600 billed, revenue of 30 with 75% collected,
# 300 customers and 14 supply hours. Outage defaults: two hours, 100 customers affected.
CONSUMPTION_REPORTS = [
    make_consumption_report(1),
    make_consumption_report(
        2,
        record_date=FEBRUARY,
        energy_billed_mwh=800.0,
        loss_rate_pct=20.0,
        revenue_ngn_millions=50.0,
        collection_efficiency_pct=35.0,
        customer_count=500,
    ),
    make_consumption_report(
        3,
        disco=ALPHO,
        feeder_id=2,
        loss_rate_pct=10,
        energy_billed_mwh=900,
        hours_of_supply=3,
    ),
]
OUTAGE_REPORTS = [
    outage_report(1),
    outage_report(2),
    outage_report(3, feeder_id=2, customers_affected=600),
]


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name: str, **tables: list[dict]):
        tables = (
            dict(
                discos=made_up.discos(),
                consumption=CONSUMPTION_REPORTS,
                outages=OUTAGE_REPORTS,
            )
            | tables
        )
        return catalog.QUERIES[name](
            spark, made_up.write_tables(tmp_path / name, **tables)
        )

    return run_query


def make_multi_day_outage_report(
    report_id: int, days: float, year: int = 2021, **overrides
) -> dict:
    start = datetime(year, 1, 1)
    end = start + timedelta(days=days)
    return outage_report(report_id, start_datetime=start, end_datetime=end, **overrides)


def test_heatmap(query):
    heatmap_df = query("disco_year_heatmap").filter("y2021 IS NOT NULL")
    assert_same_rows(
        heatmap_df.select("disco_name", "y2020", "y2021"),
        [(ALPHA, None, 30.0), (ALPHO, None, 10.0)],
    )


def test_loss_trend(query):
    # January: 1 - 1500/2000 * 45/60. February: 1 - 0.8 * 0.35.
    expected = [("North", JANUARY, 2, 25.0, 43.75), ("North", FEBRUARY, 1, 20.0, 72.0)]
    assert_same_rows(query("atc_c_trend_by_region"), expected)


def test_league_table(query):
    # Alpha: 1 - 1400/2000 * 40/80. Alpho: 1 - 0.9 * 0.75.
    expected = [(2021, ALPHA, 65.0, 2, None, None), (2021, ALPHO, 32.5, 1, None, None)]
    assert_same_rows(query("disco_league_table"), expected)


def test_collection_by_band(query):
    expected = [("Band B", 2, 80, 40, 50.0), ("Band E", 1, 30, Decimal("22.5"), 75.0)]
    assert_same_rows(query("collection_by_band"), expected)


def test_rolling_loss(query):
    expected = [(1, JANUARY, 40.0, 40.0, 1, None), (1, FEBRUARY, 20.0, 30.0, 2, None)]
    assert_same_rows(query("feeder_rolling_loss").filter("feeder_id = 1"), expected)


def test_reliability_indices_divide_by_mean_monthly_customer_count(query):
    result_df = query("reliability_indices").select(
        "disco_name", "customers_served", "saidi", "saifi"
    )
    assert_same_rows(result_df, [(ALPHA, 400.0, 800 * 120 / 400, 800 / 400)])


def test_worst_feeders(query):
    result_df = query("worst_feeders").select(
        "feeder_id", "outage_count", "customer_minutes"
    )
    assert_same_rows(result_df, [(1, 2, 24_000), (2, 1, 72_000)])


def test_major_event_day_is_flagged_and_reported_separately(query):
    reports = [
        outage_report(day, start_datetime=datetime(2021, 1, day))
        for day in range(1, 21)
    ]
    reports.append(
        outage_report(
            21, start_datetime=datetime(2021, 1, 21), customers_affected=10_000
        )
    )
    major_events_df = query("major_event_days", outages=reports).filter(
        "is_major_event"
    )
    # Twenty equal logs and one ln 100 higher: mean rises by ln 100 / 21, stddev is ln 100 / sqrt 21.
    threshold = 12_000 * 100 ** (1 / 21 + 2.5 / math.sqrt(21))
    assert_same_rows(
        major_events_df.select("outage_date", "threshold_minutes"),
        [(date(2021, 1, 21), threshold)],
    )
    expected = [(ALPHA, 2021, 1, 600.0, 5.0, 120.0, 3000.0)]
    assert_same_rows(query("underlying_reliability", outages=reports), expected)


def test_repeat_faults_counts_recurrences_1_to_30_days_later(query):
    faults = [
        outage_report(
            report_id, start_datetime=datetime(2021, 1, 1) + timedelta(days=day_offset)
        )
        for report_id, day_offset in enumerate([0, 0, 30, 61])
    ]
    assert_same_rows(
        query("repeat_faults", outages=faults),
        [(ALPHA, 2021, "Cable Fault", 4, 1, 25.0)],
    )


def test_renewable_mix_averages_capacity_over_months(query):
    reports = [
        make_renewable_report(1),
        make_renewable_report(2, record_date=FEBRUARY, installed_capacity_mw=20.0),
        make_renewable_report(3, renewable_type="Wind", generation_mwh=1000.0),
    ]
    expected = [(2021, "Solar_PV", 3000, 75.0, 15.0), (2021, "Wind", 1000, 25.0, 10.0)]
    assert_same_rows(query("renewable_mix", renewable=reports), expected)


def test_calendar_coverage_and_dimension_usage(query):
    coverage_df = query("calendar_coverage").filter(
        "consumption_facts + outages_facts > 0"
    )
    assert_same_rows(
        coverage_df.select("full_date", "consumption_facts", "outages_facts"),
        [(JANUARY, 2, 0), (date(2021, 1, 5), 0, 3), (FEBRUARY, 1, 0)],
    )
    bands_df = (
        query("dimension_usage")
        .filter("dimension = 'dim_tariff_band'")
        .orderBy("member")
    )
    assert [row.fact_count for row in bands_df.collect()] == [0, 2, 0, 0, 1]


def test_duplicated_and_restated_report_is_counted_once(query):
    versions = [make_consumption_report(1)] * 2 + [
        make_consumption_report(2, energy_billed_mwh=650.0)
    ]
    review_df = query("band_review", consumption=versions, feeders=BAND_B_CONTRACTS)
    assert collect_rows(review_df) == [
        (1, 2021, "Band B", 1, 1, 14.0, 30, "Band C", "downgrade")
    ]
    scorecard_df = query("scorecard_current_figures", consumption=versions)
    assert collect_rows(scorecard_df) == [
        (JANUARY, ALPHA, 1, 2, 1000, 650, Decimal("22.5"), 2000)
    ]
    impact_df = query("restatement_impact", consumption=versions)
    assert collect_rows(impact_df) == [(ALPHA, 2021, 1, 1, 1, 0, 50.0)]


def test_imputed_and_superseded_supply_hours_are_ignored(query):
    reports = [
        make_consumption_report(1),
        make_consumption_report(2, feeder_id=2, hours_of_supply=None),
        make_consumption_report(3, feeder_id=3, hours_of_supply=24.0),
        make_consumption_report(4, feeder_id=3, hours_of_supply=11.0),
    ]
    half_month_outages = [
        make_multi_day_outage_report(feeder_id, 15.5, feeder_id=feeder_id)
        for feeder_id in (1, 2, 3)
    ]
    overstated_df = query(
        "overstated_supply", consumption=reports, outages=half_month_outages
    )
    assert collect_rows(overstated_df) == [(1, JANUARY, 372.0, 14.0, 12.0)]
    review_df = query("band_review", consumption=reports, feeders=BAND_B_CONTRACTS)
    assert_same_rows(
        review_df.select("feeder_id", "mean_hours"), [(1, 14.0), (3, 11.0)]
    )


def test_reports_cover_extended_calendar(spark, tmp_path):
    source_dir = made_up.write_tables(
        tmp_path / "tables",
        discos=made_up.discos(),
        consumption=[make_consumption_report(1, record_date=date(2025, 1, 1))],
        outages=[make_multi_day_outage_report(1, 15.5, year=2025)],
    )
    warehouse = load.load_tables(
        Warehouse(spark, str(tmp_path / "warehouse")), source_dir
    )
    backfill.extend_calendar(warehouse, date(2025, 12, 31))
    assert collect_rows(
        commercial.disco_year_heatmap(warehouse).select("y2025").dropna()
    ) == [(40.0,)]
    minutes_df = timeline.outage_minutes_by_month(warehouse).select(
        "report_month", "outage_minutes"
    )
    assert collect_rows(minutes_df) == [(date(2025, 1, 1), 372 * 60)]
    overstated_df = timeline.overstated_supply(
        warehouse, read_table(spark, source_dir, "consumption")
    )
    assert collect_rows(overstated_df) == [(1, date(2025, 1, 1), 372.0, 14.0, 12.0)]
