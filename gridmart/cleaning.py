"""Cleaning and enrichment of the three report feeds, plus common filters for raw reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart import domain
from gridmart.functions import metrics
from gridmart.functions.dates import day_name, month_start, quarter_label
from gridmart.functions.logic import all_of
from gridmart.functions.numbers import clip
from gridmart.operators.frames import numeric_columns, nullify_nan
from gridmart.operators.joins import broadcast_if_small
from gridmart.operators.medians import Medians, exact_medians
from gridmart.operators.ranges import RangeRules, get_applicable_rules, log_anomalies
from gridmart.operators.versions import last_per_key
from gridmart.sources import layouts
from gridmart.sources.tables import read_numbered, read_table

# Numeric identifiers are never imputed, because the median would be an incorrect id.
_ID_COLUMNS = ("report_id", "feeder_id")


@dataclass(frozen=True)
class CleanedConsumption:
    """Cleaned consumption rows, with the medians and range rules needed to audit the changes."""

    rows: DataFrame
    medians: Medians
    rules: RangeRules

    def report_anomalies(self) -> int:
        """Log the number of clipped values per rule and in total, and return the total."""
        return log_anomalies(self.medians.outside, self.rules, "consumption")


def get_imputable_columns(reports: DataFrame) -> list[str]:
    return [name for name in numeric_columns(reports) if name not in _ID_COLUMNS]


def clean_consumption(
    reports: DataFrame,
    discos: DataFrame,
    rules: RangeRules = domain.CONSUMPTION_RANGES,
    measures_only: bool = False,
    medians_by: Sequence[str] = (),
) -> CleanedConsumption:
    """Impute missing values with medians, clip to `rules`, then derive revenue, band and region.

    Medians are computed before clipping, so an imputed value can also be clipped. `measures_only`
    skips imputation of year, month and quarter, and `medians_by` computes medians per group.
    Computing the medians scans `reports` eagerly; the returned rows are lazy and need no shuffle.
    """
    quarter = F.quarter("record_date")
    label = quarter_label(quarter, "year")
    with_quarter = reports.withColumns({"quarter": quarter, "quarter_label": label})
    columns = (
        layouts.CONSUMPTION_MEASURES
        if measures_only
        else get_imputable_columns(with_quarter)
    )
    rules = get_applicable_rules(with_quarter.select(*columns), rules)
    medians = exact_medians(
        with_quarter, columns, medians_by, rules, only_for_gaps=not medians_by
    )
    clipped = {name: clip(name, *bounds) for name, bounds in rules.items()}
    enriched = (
        medians.fill(with_quarter)
        .withColumns(clipped)
        .withColumns(
            {
                "atc_c_loss_pct": F.col("loss_rate_pct"),
                "revenue_collected_ngn_m": metrics.revenue_collected(
                    "revenue_ngn_millions", "collection_efficiency_pct"
                ),
                "energy_per_customer_kwh": metrics.energy_per_customer(
                    "energy_billed_mwh", "customer_count"
                ),
                "tariff_band": metrics.tariff_band("hours_of_supply"),
            }
        )
    )
    regions = broadcast_if_small(
        discos.select(F.col("disco_name").alias("disco"), "region")
    )
    rows = enriched.join(regions, "disco", "left").select(*enriched.columns, "region")
    return CleanedConsumption(rows, medians, rules)


def clean_outages(reports: DataFrame) -> DataFrame:
    """Add date parts of the start time, calculated duration, impact metrics and cause group."""
    return nullify_nan(reports).withColumns(
        {
            "year": F.year("start_datetime"),
            "month": F.month("start_datetime"),
            "hour_of_day": F.hour("start_datetime"),
            "day_of_week": day_name("start_datetime"),
            "duration_hours_calc": metrics.outage_hours(
                "start_datetime", "end_datetime"
            ),
            "saidi_minutes": metrics.customer_minutes(
                "duration_hours", "customers_affected"
            ),
            "saifi_events": F.lit(1),
            "cause_grouped": metrics.cause_group("cause_category"),
        }
    )


def clean_renewable(reports: DataFrame) -> DataFrame:
    """Add the quarter, share of grid generation and the technology's levelised cost of energy."""
    return nullify_nan(reports).withColumns(
        {
            "quarter": F.quarter("record_date"),
            "grid_share_pct": metrics.grid_share("generation_mwh"),
            "lcoe_estimate_usd_mwh": metrics.energy_cost("renewable_type"),
        }
    )


def clean_table(
    spark: SparkSession,
    data_dir: str,
    feed: layouts.Feed,
    measures_only: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Read and clean one of the three report tables in `data_dir`.

    `numbered` adds a `ROW_NUMBER`, so a load can distinguish duplicates without copying the data.
    """
    reports = (read_numbered if numbered else read_table)(spark, data_dir, feed.name)
    if feed is layouts.OUTAGES:
        return clean_outages(reports)
    if feed is layouts.RENEWABLE:
        return clean_renewable(reports)
    discos = read_table(spark, data_dir, "discos")
    return clean_consumption(reports, discos, measures_only=measures_only).rows


def filter_licensed_reports(reports: DataFrame, discos: DataFrame) -> DataFrame:
    """Keep reports that exactly match a licensed distributor, renaming `disco` to `disco_name`."""
    licensed = broadcast_if_small(discos.select("disco_name"))
    renamed = reports.withColumnRenamed("disco", "disco_name")
    return renamed.join(licensed, "disco_name", "left_semi")


def get_latest_reports(reports: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Return the latest report by arrival per series and `report_month`, dropping null keys."""
    key = [*series_key, "report_month"]
    monthly = reports.withColumn("report_month", month_start("record_date"))
    return last_per_key(
        monthly.filter(all_of(map(F.isnotnull, key))), key, layouts.ARRIVAL_ORDER
    )
