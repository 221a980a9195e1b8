"""Estimate demand growth and seasonality from consumption reports, and forecast a year ahead.

Both models use log energy, which makes level, growth and seasonality additive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart import domain
from gridmart.cleaning import get_latest_reports, filter_licensed_reports
from gridmart.functions.metrics import in_calendar
from gridmart.functions.numbers import clip
from gridmart.operators.frames import cross_join_values, alias_columns
from gridmart.operators.joins import broadcast_if_small
from gridmart.operators.statistics import fixed_effect_slopes
from gridmart.sources.storage import materialize

SERIES_KEY = ["feeder_id", "customer_class"]

# Clip values to between half and twice the series median to limit the effect of kWh entered as MWh.
_MAX_DEVIATION = 0.7

# Ridge penalty on series-specific growth, in squared years: about three years of monthly reports.
_SERIES_GROWTH_PENALTY = 25.0


def fit_growth_and_seasons(consumption: DataFrame, discos: DataFrame) -> DataFrame:
    """Estimate yearly growth and dry and wet season factors per distributor and customer class.

    Feeder fixed effects prevent feeders that start or stop reporting from biasing the growth rate.
    """
    month = F.month("record_date")
    regressors = dict(
        yearly_growth_factor=F.year("record_date") - domain.PLANNING_BASE_YEAR,
        dry_season_factor=month.isin(*domain.DRY_MONTHS).cast("int"),
        wet_season_factor=month.isin(*domain.WET_MONTHS).cast("int"),
    )
    valid_df = consumption.filter(
        F.isnotnull("feeder_id")
        & F.col("customer_class").isin(*domain.CLASS_NAMES)
        & in_calendar("record_date")
        & _is_plausible_energy()
    )
    observations = filter_licensed_reports(valid_df, discos).select(
        "report_id",
        "disco_name",
        *SERIES_KEY,
        *alias_columns(energy=F.ln("energy_injected_mwh"), **regressors),
    )
    group_cols = ["disco_name", "customer_class"]
    slopes = fixed_effect_slopes(
        observations.distinct(), group_cols, "feeder_id", [*regressors], "energy"
    )
    factors = [F.exp(name).alias(name) for name in regressors]
    return slopes.select(
        *group_cols, F.col("row_count").alias("report_count"), *factors
    )


def forecast_demand(
    consumption: DataFrame, year: int = domain.CALENDAR_END.year, min_months: int = 24
) -> DataFrame:
    """Forecast each month of `year` per feeder and class, using earlier years in the calendar.

    Seasonality and growth are pooled by customer class, which gives more stable estimates than a
    single series. Each series has its own level and a regularised growth adjustment. Actual and
    prior-year values for each month are included for evaluating the forecast.
    """
    series_df = materialize(
        _build_monthly_series(consumption, year, min_months), "demand"
    )
    patterns = broadcast_if_small(
        materialize(_fit_class_patterns(series_df), "patterns")
    )

    age = F.col("age")
    centred_age = F.col("centred_age")
    seasonal_effect = F.coalesce(
        F.try_element_at("seasons", F.col("month")), F.lit(0.0)
    )
    residual = F.col("deviation") - seasonal_effect - F.col("growth") * centred_age

    def collect_monthly_mwh(year_offset: int) -> Column:
        return F.map_from_entries(
            F.collect_list(F.when(age == year_offset, F.struct("month", "mwh")))
        )

    series_growth = F.sum(centred_age * residual) / (
        F.sum(centred_age**2) + _SERIES_GROWTH_PENALTY
    )
    growth = F.avg("growth") + series_growth
    level = F.avg(F.col("typical") + residual) - growth * F.avg("mean_age")
    fitted_df = (
        series_df.join(patterns, "customer_class")
        .groupBy(SERIES_KEY)
        .agg(
            *alias_columns(
                level=level,
                actual=collect_monthly_mwh(0),
                last_year=collect_monthly_mwh(-1),
            )
        )
    )
    return cross_join_values(
        fitted_df.join(patterns, "customer_class"), month=range(1, 13)
    ).select(
        *SERIES_KEY,
        *alias_columns(
            forecast_month=F.make_date(F.lit(year), "month", F.lit(1)),
            forecast_mwh=F.exp(F.col("level") + seasonal_effect),
            actual_mwh=F.try_element_at("actual", F.col("month")),
            last_year_mwh=F.try_element_at("last_year", F.col("month")),
        ),
    )


def _is_plausible_energy() -> Column:
    energy = F.col("energy_injected_mwh")
    return (energy > 0) & (
        energy <= domain.CONSUMPTION_RANGES["energy_injected_mwh"][1]
    )


def _build_monthly_series(
    consumption: DataFrame, year: int, min_months: int
) -> DataFrame:
    """Return monthly values for series with enough history. `age` is the year offset from `year`.

    `deviation` and `centred_age` are null in the forecast year, which excludes it from fitting.
    """
    in_date_range = F.col("record_date").between(
        str(domain.CALENDAR_START), f"{year}-12-31"
    )
    monthly_df = (
        get_latest_reports(consumption.filter(in_date_range), SERIES_KEY)
        .filter(_is_plausible_energy())
        .select(
            *SERIES_KEY,
            F.col("energy_injected_mwh").alias("mwh"),
            *alias_columns(
                age=F.year("report_month") - year, month=F.month("report_month")
            ),
        )
    )
    past_age, past_log_energy = (
        F.when(F.col("age") < 0, value) for value in (F.col("age"), F.ln("mwh"))
    )
    series_window = Window.partitionBy(SERIES_KEY)
    series_stats = {
        "history": F.count(past_age).over(series_window),
        "mean_age": F.avg(past_age).over(series_window),
        "typical": F.median(past_log_energy).over(series_window),
    }
    centred_cols = {
        "centred_age": past_age - F.col("mean_age"),
        "deviation": clip(
            past_log_energy - F.col("typical"), -_MAX_DEVIATION, _MAX_DEVIATION
        ),
    }
    return (
        monthly_df.withColumns(series_stats)
        .filter(F.col("history") >= min_months)
        .withColumns(centred_cols)
    )


def _fit_class_patterns(series_df: DataFrame) -> DataFrame:
    """Estimate each class's yearly `growth` and `seasons`, a map from month to seasonal effect."""
    age = F.col("centred_age")
    deviation = F.col("deviation")
    return (
        series_df.groupBy("customer_class", "month")
        .agg(
            *alias_columns(
                season=F.avg(deviation),
                rise=F.sum(age * deviation),
                spread=F.sum(age**2),
            )
        )
        .groupBy("customer_class")
        .agg(
            (F.sum("rise") / (F.sum("spread") + 1)).alias("growth"),
            F.map_from_entries(F.collect_list(F.struct("month", "season"))).alias(
                "seasons"
            ),
        )
    )
