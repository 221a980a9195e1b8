"""Service level reports comparing supply hours with tariff band minimums."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.dates import from_epoch_month, to_epoch_month
from gridmart.functions.logic import null_to_false
from gridmart.functions.metrics import earned_band, min_supply_hours
from gridmart.functions.numbers import exact_sum, exact_sum_or_zero, percent, ratio
from gridmart.operators.frames import alias_columns
from gridmart.operators.joins import broadcast_if_small
from gridmart.operators.months import group_consecutive_months
from gridmart.operators.skew import lookup_join
from gridmart.reports.commercial import get_latest_facts_with_reported_hours
from gridmart.warehouse.model import DIM_TARIFF_BAND, FACT_CONSUMPTION
from gridmart.warehouse.star import StarSchema


def get_contracted_hours(feeders: DataFrame) -> DataFrame:
    """Return feeders with a valid contracted band and its daily minimum as `promised_hours`."""
    hours = min_supply_hours("contracted_band").alias("promised_hours")
    return feeders.select("feeder_id", "contracted_band", hours).dropna()


def band_compliance(star: StarSchema, feeders: DataFrame) -> DataFrame:
    """Compute the supply hours compliance rate and mean shortfall per distributor and band.

    Each fact is evaluated against its feeder's contracted band, falling back to its assigned band.
    """
    hours = F.col("hours_of_supply")
    min_hours = F.col("min_hours")
    fact_count = F.count("*")
    compliant_count = F.count_if(hours >= min_hours)
    measures = alias_columns(
        fact_count=fact_count,
        compliant_count=compliant_count,
        compliance_pct=percent(compliant_count, fact_count),
        mean_shortfall_hours=ratio(
            exact_sum(F.greatest(min_hours - hours, F.lit(0)), 1), fact_count
        ),
    )
    readings = star.labelled(FACT_CONSUMPTION).select(
        "report_id", "feeder_id", "disco_name", "band_name", hours
    )
    return (
        lookup_join(
            readings.filter(hours.isNotNull()),
            get_contracted_hours(feeders),
            "feeder_id",
            "left",
        )
        .select(
            "disco_name",
            hours,
            F.coalesce("contracted_band", "band_name").alias("band_name"),
        )
        .join(star.members(DIM_TARIFF_BAND, "min_hours"), "band_name")
        .groupBy("disco_name", "band_name", "min_hours")
        .agg(*measures)
    )


def band_definition_conflicts(star: StarSchema) -> DataFrame:
    """Count facts and sum revenue by the band assigned in cleaning and the band implied by hours."""
    assigned = F.col("band_name")
    earned = earned_band("hours_of_supply")
    band_columns = alias_columns(
        assigned_band=assigned,
        dimension_band=earned,
        bands_agree=null_to_false(assigned == earned),
    )
    measures = alias_columns(
        fact_count=F.count("*"), revenue_ngn_m=exact_sum("revenue_ngn_millions")
    )
    return star.labelled(FACT_CONSUMPTION).groupBy(band_columns).agg(*measures)


def band_shortfall_streaks(
    star: StarSchema, feeders: DataFrame, min_months: int = 3
) -> DataFrame:
    """Find consecutive months in which a feeder's mean supply was below its contracted hours."""
    shortfall_months = _feeder_months(star.labelled(FACT_CONSUMPTION), feeders).filter(
        "is_short"
    )
    streaks = group_consecutive_months(
        shortfall_months,
        "feeder_id",
        "month",
        contracted_band=F.first("contracted_band"),
        lowest_hours=F.min(ratio("total_hours", "readings")),
    )
    return streaks.filter(F.col("month_count") >= min_months).select(
        "feeder_id",
        "first_month",
        "last_month",
        "contracted_band",
        "month_count",
        "lowest_hours",
    )


def band_review(star: StarSchema, feeders: DataFrame, reports: DataFrame) -> DataFrame:
    """Recommend upgrading, downgrading or keeping each feeder's band based on its yearly supply.

    `revenue_while_short_ngn_m` is the revenue billed in shortfall months, which is the basis for
    any refund. Bills are deduplicated to their latest version, and each month is evaluated using
    only the hours present in the raw `reports`.
    """
    mean_hours = ratio(F.sum("total_hours"), F.sum("readings"))
    contracted = F.col("contracted_band")
    measures = alias_columns(
        months_reported=F.count("*"),
        short_months=F.count_if("is_short"),
        mean_hours=mean_hours,
        revenue_while_short_ngn_m=exact_sum_or_zero(
            F.when(F.col("is_short"), F.col("revenue"))
        ),
    )
    # Band names sort alphabetically from best to worst.
    earned = earned_band("mean_hours")
    recommendation = (
        F.when(earned > contracted, "downgrade")
        .when(earned < contracted, "upgrade")
        .otherwise("keep")
    )
    return (
        _feeder_months(
            get_latest_facts_with_reported_hours(
                star.labelled(FACT_CONSUMPTION), reports
            ),
            feeders,
        )
        .groupBy(
            "feeder_id", F.year(from_epoch_month("month")).alias("year"), contracted
        )
        .agg(*measures)
        .withColumns({"earned_band": earned, "verdict": recommendation})
    )


def _feeder_months(facts: DataFrame, feeders: DataFrame) -> DataFrame:
    """Aggregate supply per contracted feeder for each month with readings, flagging shortfalls."""
    monthly_measures = alias_columns(
        total_hours=F.sum("hours_of_supply"),
        readings=F.count("hours_of_supply"),
        revenue=exact_sum("revenue_ngn_millions"),
    )
    return (
        facts.groupBy("feeder_id", to_epoch_month("full_date").alias("month"))
        .agg(*monthly_measures)
        .filter(F.col("readings") > 0)
        .join(broadcast_if_small(get_contracted_hours(feeders)), "feeder_id")
        .withColumn(
            "is_short",
            F.col("total_hours") < F.col("promised_hours") * F.col("readings"),
        )
    )
