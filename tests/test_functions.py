"""Test column expressions on hand-picked edge cases."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart import domain
from gridmart.functions import dates, metrics, numbers, planning, text
from gridmart.functions.logic import map_code
from gridmart.sources.tables import inline_table


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, data_type: str, values: list) -> list:
        df = inline_table(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]

    return apply


def test_round_half_even_matches_numpy(evaluate):
    values = np.arange(-5000, 5000) / 1000
    rounded = evaluate(
        lambda x: numbers.round_half_even(x, 2), "double", values.tolist()
    )
    assert rounded == np.round(values, 2).tolist()


def test_clip_preserves_nulls(evaluate):
    clipped = evaluate(
        lambda x: numbers.clip(x, 0, 24), "double", [-1, 0, 24, 25, None]
    )
    assert clipped == [0, 0, 24, 24, None]


def test_non_finite_values_become_null(evaluate):
    assert evaluate(numbers.finite_or_null, "double", [math.nan, -math.inf, 1.5]) == [
        None,
        None,
        1.5,
    ]


def test_tariff_band_excludes_lower_bound(evaluate):
    bands = evaluate(
        metrics.tariff_band, "double", [0, 0.1, 4, 4.1, 8, 12, 16, 16.1, 24, 25, None]
    )
    assert "".join(band[-1] if band else "-" for band in bands) == "-EEDDCBAA--"


def test_earned_band_includes_lower_bound(evaluate):
    bands = evaluate(
        metrics.earned_band, "double", [0, 7.9, 8, 12, 16, 19.9, 20, 24, None]
    )
    assert "".join(band[-1] if band else "-" for band in bands) == "EEDCBBAA-"


def test_severity_increases_only_above_threshold(evaluate):
    levels = evaluate(metrics.severity, "double", [8, 8.1, 24, 24.1, None])
    assert levels == ["Medium", "High", "High", "Critical", None]


def test_unknown_causes_map_to_other(evaluate):
    groups = evaluate(metrics.cause_group, "string", ["Vandalism", "vandalism", None])
    assert groups == ["Non-Technical", "Other", "Other"]


def test_map_code_falls_back_to_default(evaluate):
    assert evaluate(
        lambda x: map_code(x, {"a": 1}, default=0), "string", ["a", "b", None]
    ) == [1, 0, 0]


def test_energy_per_customer_is_null_for_zero_customers(evaluate):
    per_customer = evaluate(
        lambda x: metrics.energy_per_customer(F.lit(100.0), x), "double", [3, 0]
    )
    assert per_customer == [33333.33, None]


def test_day_name_month_name_and_is_weekend(evaluate):
    days = [date(2020, 2, 29), date(2024, 12, 30), None]
    assert evaluate(dates.day_name, "date", days) == ["Saturday", "Monday", None]
    assert evaluate(dates.month_name, "date", days) == ["February", "December", None]
    assert evaluate(dates.is_weekend, "date", days) == [True, False, None]


def test_epoch_month_round_trip_returns_month_start(evaluate):
    days = [date(1969, 12, 31), date(2024, 2, 29)]
    month_starts = evaluate(
        lambda x: dates.from_epoch_month(dates.to_epoch_month(x)), "date", days
    )
    assert month_starts == [date(1969, 12, 1), date(2024, 2, 1)]


def test_wall_clock_arithmetic_ignores_daylight_saving(evaluate):
    start = F.lit("2024-03-10 01:00:00").cast("timestamp_ntz")
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    assert evaluate(
        lambda x: dates.elapsed_seconds(start, x), "timestamp_ntz", [dst_gap_time]
    ) == [5400]
    assert evaluate(lambda x: dates.add_seconds(start, x), "int", [5400]) == [
        dst_gap_time
    ]


def test_feeder_label_pads_without_truncating(evaluate):
    labels = evaluate(
        lambda x: text.feeder_label(x, F.lit("Mill Road")), "int", [7, 230, None]
    )
    assert labels == ["Feeder 07 / Mill Road", "Feeder 230 / Mill Road", None]


def test_split_list_removes_blanks_and_duplicates(evaluate):
    assert evaluate(text.split_list, "string", [" a b , ,c,a b,", "", None]) == [
        ["a b", "c"],
        [],
        None,
    ]


def test_energy_balance(spark):
    balance = planning.energy_balance(F.lit(1000.0), F.lit(0.4), F.lit(50.0))
    assert spark.range(1).select(*balance.values()).first() == (1000, 600, 400, 40, 30)


def test_dry_season_solar_yield_after_two_years_of_growth(spark):
    season = planning.renewable_season_factor(F.lit("Solar_PV"), F.lit(1), F.lit(None))
    growth = planning.growth_factor(F.lit(2021), domain.RENEWABLE_GROWTH_PER_YEAR)
    measures = planning.site_yield(F.lit(100.0), 0.2 * season, growth, F.lit(1.5))
    assert spark.range(1).select(*measures.values()).first() == (
        116,
        22016.8,
        26,
        8161.4,
        150,
    )
