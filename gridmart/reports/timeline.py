"""Reports that model outages as half-open [start, end) intervals of wall-clock time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.dates import elapsed_hours, month_start
from gridmart.functions.numbers import exact_mean
from gridmart.operators.frames import alias_columns
from gridmart.operators.intervals import daily_peaks, merge_intervals, split_by_month
from gridmart.reports.commercial import get_latest_facts_with_reported_hours
from gridmart.warehouse.model import FACT_CONSUMPTION, FACT_OUTAGES
from gridmart.warehouse.star import StarSchema

# Daily hours are reported to one decimal place, so allow for the maximum rounding error.
CLAIM_TOLERANCE_HOURS = 0.05


def outage_minutes_by_month(star: StarSchema) -> DataFrame:
    """Allocate outage minutes and customer-minutes to the calendar months they occurred in."""
    seconds = F.col("seconds")
    measures = alias_columns(
        outage_count=F.count("*"),
        carried_in_count=F.count_if(F.to_date("start") < F.col("month")),
        outage_minutes=F.sum(seconds) / 60,
        customer_minutes=F.sum(seconds * F.coalesce("customers_affected", F.lit(0)))
        / 60,
    )
    monthly_intervals = split_by_month(_get_outage_intervals(star), star.calendar()[1])
    return monthly_intervals.groupBy(
        "disco_name", F.col("month").alias("report_month")
    ).agg(*measures)


def feeder_outage_episodes(star: StarSchema) -> DataFrame:
    """Merge each feeder's overlapping outages into continuous episodes."""
    outages = (
        _get_outage_intervals(star)
        .filter(F.isnotnull("feeder_id"))
        .withColumn("outage_count", F.lit(1))
    )
    measures = {"outage_count": F.sum, "customers_affected": F.max}
    return merge_intervals(outages, "feeder_id", measures).select(
        "feeder_id",
        F.col("start").alias("episode_start"),
        F.col("end").alias("episode_end"),
        elapsed_hours("start", "end").alias("episode_hours"),
        "outage_count",
        F.col("customers_affected").alias("max_customers_affected"),
    )


def peak_concurrent_outages(star: StarSchema) -> DataFrame:
    """Compute peak concurrent outages and peak affected customers per distributor and month."""
    weights = {
        "outages": F.lit(1),
        "customers": F.coalesce("customers_affected", F.lit(0)),
    }
    measures = alias_columns(
        peak_outages=F.max("outages"),
        peak_at=F.min_by("outages_at", F.struct(-F.col("outages"), "outages_at")),
        peak_customers=F.max("customers"),
    )
    peaks_by_day = daily_peaks(_get_outage_intervals(star), "disco_name", weights)
    return peaks_by_day.groupBy(
        "disco_name", month_start("day").alias("report_month")
    ).agg(*measures)


def overstated_supply(star: StarSchema, reports: DataFrame) -> DataFrame:
    """Find months in which a feeder reports more supply hours than its logged outages allow.

    Each outage is assumed to affect the whole feeder, so results may include false positives.
    Only hours stated in the latest version of each report are checked.
    """
    episodes = feeder_outage_episodes(star).withColumnsRenamed(
        {"episode_start": "start", "episode_end": "end"}
    )
    downtime = (
        split_by_month(episodes, star.calendar()[1])
        .groupBy("feeder_id", F.col("month").alias("report_month"))
        .agg((F.sum("seconds") / 3600).alias("outage_hours"))
    )
    reported_supply = (
        get_latest_facts_with_reported_hours(star.labelled(FACT_CONSUMPTION), reports)
        .groupBy("feeder_id", month_start("full_date").alias("report_month"))
        .agg(exact_mean("hours_of_supply").alias("claimed_daily_hours"))
    )
    max_daily_hours = 24 - F.col("outage_hours") / F.dayofmonth(
        F.last_day("report_month")
    )
    return (
        downtime.join(reported_supply, ["feeder_id", "report_month"])
        .withColumn("possible_daily_hours", max_daily_hours)
        .filter(F.col("claimed_daily_hours") - max_daily_hours > CLAIM_TOLERANCE_HOURS)
    )


def _get_outage_intervals(star: StarSchema) -> DataFrame:
    facts = star.labelled(FACT_OUTAGES).filter(
        F.col("end_datetime") > F.col("start_datetime")
    )
    return facts.withColumnsRenamed({"start_datetime": "start", "end_datetime": "end"})
