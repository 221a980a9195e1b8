"""Supply reliability reports: outage impact by location and cause."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart import domain
from gridmart.functions.dates import DAY_NAMES, day_name
from gridmart.functions.logic import null_to_false
from gridmart.functions.numbers import (
    exact_mean,
    exact_sum,
    exact_sum_or_zero,
    percent,
    ratio,
)
from gridmart.operators.frames import cross_join_values, alias_columns
from gridmart.operators.joins import asof_join
from gridmart.operators.ranking import add_running_totals
from gridmart.operators.versions import top_n_per_key
from gridmart.sources.storage import materialize
from gridmart.warehouse.model import FACT_CONSUMPTION, FACT_OUTAGES
from gridmart.warehouse.star import StarSchema

# Major event day threshold (IEEE Std 1366), in standard deviations above the mean log daily loss.
MAJOR_EVENT_DEVIATIONS = 2.5


def reliability_indices(star: StarSchema) -> DataFrame:
    """Compute yearly SAIDI and SAIFI: outage minutes and interruptions per customer served."""
    interruptions = (
        star.labelled(FACT_OUTAGES)
        .groupBy("disco_name", F.year("full_date").alias("year"))
        .agg(
            exact_sum("saidi_minutes", scale=0).alias("customer_minutes"),
            F.sum("customers_affected").alias("customers_interrupted"),
        )
    )
    return interruptions.join(
        _customers_served(star), ["disco_name", "year"], "left"
    ).withColumns(
        {
            "saidi": ratio("customer_minutes", "customers_served"),
            "saifi": ratio("customers_interrupted", "customers_served"),
        }
    )


def underlying_reliability(
    star: StarSchema, deviations: float = MAJOR_EVENT_DEVIATIONS
) -> DataFrame:
    """Compute yearly SAIDI, SAIFI and CAIDI for normal days, reporting major event days separately.

    A few storms can dominate a year's totals, so targets exclude major event days.
    """
    is_major = F.col("is_major_event")
    minutes, customers = (
        F.sum(F.when(~is_major, F.col(name)))
        for name in ("customer_minutes", "customers")
    )
    yearly_measures = alias_columns(
        major_event_days=F.count_if(is_major),
        minutes=minutes,
        customers=customers,
        major_minutes=exact_sum_or_zero(
            F.when(is_major, F.col("customer_minutes")), scale=0
        ),
    )
    indices = alias_columns(
        saidi=ratio("minutes", "customers_served"),
        saifi=ratio("customers", "customers_served"),
        caidi=ratio("minutes", "customers"),
        major_event_saidi=ratio("major_minutes", "customers_served"),
    )
    return (
        _flag_major_event_days(star, deviations)
        .groupBy("disco_name", F.year("outage_date").alias("year"))
        .agg(*yearly_measures)
        .join(_customers_served(star), ["disco_name", "year"], "left")
        .select("disco_name", "year", "major_event_days", *indices)
    )


def worst_feeders(star: StarSchema, count: int = 10) -> DataFrame:
    """Return the top `count` feeders by customer-minutes lost, per distributor and year."""
    group_keys = ["disco_name", "year"]
    with_totals = (
        _get_customer_impacting_outages(star)
        .filter(F.isnotnull("feeder_id"))
        .withColumn("year", F.year("full_date"))
        .groupingSets(
            [group_keys, [*group_keys, "feeder_id"]], *group_keys, "feeder_id"
        )
        .agg(*_impact_aggregates())
    )
    # The subtotal row has a null feeder_id and sorts first, so the top-N filter retains it.
    order_by = [F.desc("customer_minutes"), F.asc_nulls_first("feeder_id")]
    group_total = F.max("customer_minutes").over(Window.partitionBy(group_keys))
    return (
        top_n_per_key(with_totals, group_keys, order_by, count + 1)
        .select(
            *group_keys,
            (F.col("position") - 1).alias("feeder_rank"),
            "feeder_id",
            "outage_count",
            "customer_minutes",
            percent("customer_minutes", group_total).alias("share_pct"),
        )
        .filter(F.col("feeder_rank") > 0)
    )


def outage_cause_pareto(star: StarSchema) -> DataFrame:
    """Rank causes per distributor by customer-minutes lost, with individual and cumulative shares.

    Causes are high-cardinality free text, so each distributor's ranking is spread across tasks.
    """
    causes = (
        _get_customer_impacting_outages(star)
        .groupBy("disco_name", "cause_category", "cause_grouped")
        .agg(*_impact_aggregates(), F.lit(1).alias("causes"))
    )
    order_by = [F.desc("customer_minutes"), F.asc_nulls_last("cause_category")]
    return add_running_totals(
        causes, ["disco_name"], order_by, ["causes", "customer_minutes"]
    ).select(
        "disco_name",
        F.col("causes_so_far").cast("int").alias("cause_rank"),
        "cause_category",
        "cause_grouped",
        "outage_count",
        "customer_minutes",
        percent("customer_minutes", "customer_minutes_in_all").alias("share_pct"),
        (ratio("customer_minutes_so_far", "customer_minutes_in_all") * 100).alias(
            "cumulative_pct"
        ),
    )


def outage_time_profile(star: StarSchema) -> DataFrame:
    """Aggregate outages and response times for every cause group, start weekday and start hour."""
    dimension_values = dict(
        cause_grouped=[*domain.CAUSE_GROUPS, domain.DEFAULT_CAUSE_GROUP],
        day_of_week=DAY_NAMES,
        hour_of_day=range(24),
    )
    time_keys = alias_columns(
        day_of_week=day_name("full_date"), hour_of_day=F.hour("start_datetime")
    )
    measures = alias_columns(
        outage_count=F.count("*"),
        unresolved_count=F.count_if(~F.col("resolved")),
        avg_duration_hours=exact_mean("duration_hours"),
        avg_response_time_hrs=exact_mean("response_time_hrs"),
    )
    observed = (
        star.labelled(FACT_OUTAGES).groupBy("cause_grouped", *time_keys).agg(*measures)
    )
    spine = cross_join_values(
        star.spark.range(1, numPartitions=1), **dimension_values
    ).drop("id")
    return spine.join(observed, list(dimension_values), "left").fillna(
        0, ["outage_count", "unresolved_count"]
    )


def major_event_days(
    star: StarSchema, deviations: float = MAJOR_EVENT_DEVIATIONS
) -> DataFrame:
    """Return daily outage totals per distributor, flagging high outliers as major event days."""
    return _flag_major_event_days(star, deviations).drop("customers")


def repeat_faults(star: StarSchema, within_days: int = 30) -> DataFrame:
    """Count repeat faults per distributor, year and technical cause.

    A repeat has the same location and cause 1 to `within_days` days later, suggesting a failed repair.
    """
    fault_keys = ["disco_name", "feeder_id", "fault_location", "cause_category"]
    # Reports are aggregated to one row per fault and day before this window is applied.
    previous_date = F.lag("full_date").over(
        Window.partitionBy(fault_keys).orderBy("full_date")
    )
    count = F.col("count")
    repeat_count = F.sum(F.when(F.col("days_held") <= within_days, count).otherwise(0))
    measures = alias_columns(
        fault_count=F.sum(count),
        repeat_count=repeat_count,
        repeat_pct=percent(repeat_count, F.sum(count)),
    )
    return (
        star.labelled(FACT_OUTAGES)
        .filter(
            "cause_grouped = 'Technical' AND feeder_id IS NOT NULL AND fault_location != ''"
        )
        .groupBy(*fault_keys, "full_date")
        .count()
        .withColumn("days_held", F.datediff("full_date", previous_date))
        .groupBy("disco_name", F.year("full_date").alias("year"), "cause_category")
        .agg(*measures)
    )


def unserved_energy_cost(star: StarSchema) -> DataFrame:
    """Price each outage's lost energy at its feeder's latest mean tariff as of the outage date."""
    tariffs = (
        star.labelled(FACT_CONSUMPTION)
        .filter(F.isnotnull("tariff_rate_ngn_kwh"))
        .groupBy("feeder_id", F.col("full_date").alias("tariff_date"))
        .agg(exact_mean("tariff_rate_ngn_kwh").alias("tariff_rate_ngn_kwh"))
    )
    outages = star.labelled(FACT_OUTAGES).select(
        "outage_id", "feeder_id", "mwh_lost", "full_date"
    )
    with_tariffs = asof_join(
        materialize(outages, "outages"),
        tariffs,
        ["feeder_id"],
        "full_date",
        "tariff_date",
    )
    return with_tariffs.select(
        "outage_id",
        "feeder_id",
        "mwh_lost",
        "tariff_date",
        "tariff_rate_ngn_kwh",
        (F.col("mwh_lost") * F.col("tariff_rate_ngn_kwh") / 1000).alias(
            "lost_revenue_ngn_m"
        ),
    )


def _customers_served(star: StarSchema) -> DataFrame:
    """Average monthly customer counts per distributor and year, as the measure is semi-additive."""
    return (
        star.labelled(FACT_CONSUMPTION)
        .groupBy("disco_name", F.year("full_date").alias("year"), F.month("full_date"))
        .agg(F.sum("customer_count").alias("customers"))
        .groupBy("disco_name", "year")
        .agg(F.avg("customers").alias("customers_served"))
    )


def _flag_major_event_days(star: StarSchema, deviations: float) -> DataFrame:
    minutes = F.col("customer_minutes")
    window = Window.partitionBy("disco_name")
    has_variance = F.min(minutes).over(window) < F.max(minutes).over(window)
    log_mean, log_stddev = (
        agg_func(F.ln(minutes)).over(window) for agg_func in (F.avg, F.stddev_samp)
    )
    return (
        _get_customer_impacting_outages(star)
        .groupBy("disco_name", F.col("full_date").alias("outage_date"))
        .agg(*_impact_aggregates(), F.sum("customers_affected").alias("customers"))
        .withColumn(
            "threshold_minutes",
            F.when(has_variance, F.exp(log_mean + deviations * log_stddev)),
        )
        .withColumn(
            "is_major_event", null_to_false(minutes > F.col("threshold_minutes"))
        )
    )


def _get_customer_impacting_outages(star: StarSchema) -> DataFrame:
    return star.labelled(FACT_OUTAGES).filter(F.col("saidi_minutes") > 0)


def _impact_aggregates() -> list[Column]:
    return alias_columns(
        outage_count=F.count("*"), customer_minutes=exact_sum("saidi_minutes", scale=0)
    )
