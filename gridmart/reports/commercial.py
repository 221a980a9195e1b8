"""Loss and revenue reports. Duplicate and superseded records are included unless noted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.dates import to_epoch_month, month_start
from gridmart.functions.metrics import full_atc_c_loss
from gridmart.functions.numbers import exact_mean, exact_sum, exact_sum_or_zero, percent
from gridmart.operators.frames import alias_columns, union_all
from gridmart.operators.joins import broadcast_or_rebalance
from gridmart.operators.versions import last_per_key
from gridmart.sources.layouts import ARRIVAL_ORDER
from gridmart.warehouse.model import DIM_DISCO, FACT_CONSUMPTION
from gridmart.warehouse.star import StarSchema


def disco_year_heatmap(
    star: StarSchema, measure: str = "loss_rate_pct", years: Sequence[int] | None = None
) -> DataFrame:
    """Average a measure over facts, pivoted to one row per distributor and one column per year.

    `years` defaults to the years in the star schema's calendar.
    """
    if years is None:
        first_day, last_day = star.calendar()
        years = range(first_day.year, last_day.year + 1)
    yearly_means = (
        star.labelled(FACT_CONSUMPTION)
        .groupBy("disco_name")
        .agg(
            *(
                exact_mean(_measure_for_year(year, measure)).alias(f"y{year}")
                for year in years
            )
        )
    )
    return (
        star.table(DIM_DISCO)
        .select("disco_name")
        .join(yearly_means, "disco_name", "left")
    )


def atc_c_trend_by_region(star: StarSchema) -> DataFrame:
    """Compute monthly ATC&C loss per region, both as stored and including unpaid bills."""
    measures = alias_columns(
        fact_count=F.count("*"),
        avg_atc_c_loss_pct=exact_mean("atc_c_loss_pct"),
        full_atc_c_loss_pct=full_atc_c_loss(),
    )
    return _monthly_facts(star).groupBy("region", "report_month").agg(*measures)


def collection_by_band(star: StarSchema) -> DataFrame:
    """Compute the revenue collection rate per band. Facts with no band form their own group."""
    gross = exact_sum("revenue_ngn_millions")
    collected = exact_sum("revenue_collected_ngn_m")
    measures = alias_columns(
        fact_count=F.count("*"),
        gross_revenue_ngn_m=gross,
        collected_revenue_ngn_m=collected,
        collection_pct=percent(collected, gross),
    )
    return star.labelled(FACT_CONSUMPTION).groupBy("band_name").agg(*measures)


def revenue_leakage_rollup(star: StarSchema) -> DataFrame:
    """Roll up yearly unpaid bills and the value of unbilled energy from state to national level.

    Subtotals are rolled up from the state totals, so the facts are read and grouped only once.
    """
    rollup_cols = ("region", "disco_name", "state")
    gross = F.col("revenue_ngn_millions")
    state_totals = (
        star.labelled(FACT_CONSUMPTION)
        .groupBy(F.year("full_date").alias("year"), *rollup_cols)
        .agg(
            exact_sum(gross).alias("gross"),
            exact_sum(gross - F.col("revenue_collected_ngn_m")).alias("unpaid"),
            exact_sum(F.col("system_loss_mwh") * F.col("tariff_rate_ngn_kwh"), 4).alias(
                "unbilled"
            ),
        )
    )
    level = F.get(
        F.lit(["state", "disco", "region", "total"]), sum(map(F.grouping, rollup_cols))
    )
    totals = alias_columns(
        rollup_level=level,
        gross_revenue_ngn_m=F.sum("gross"),
        uncollected_ngn_m=F.sum("unpaid"),
        unbilled_ngn_m=F.sum("unbilled").cast("double") / 1000,
    )
    rolled_up = (
        state_totals.rollup("year", *rollup_cols)
        .agg(*totals)
        .filter(F.isnotnull("year"))
    )
    amount_cols = ("gross_revenue_ngn_m", "uncollected_ngn_m", "unbilled_ngn_m")
    return rolled_up.select("year", "rollup_level", *rollup_cols, *amount_cols)


def disco_league_table(star: StarSchema) -> DataFrame:
    """Rank distributors each year by ascending full ATC&C loss, with prior-year loss and rank."""
    ranked = (
        star.labelled(FACT_CONSUMPTION)
        .groupBy(F.year("full_date").alias("year"), "disco_name")
        .agg(full_atc_c_loss().alias("loss_pct"))
        .filter(F.isnotnull("loss_pct"))
        .withColumn(
            "loss_rank", F.rank().over(Window.partitionBy("year").orderBy("loss_pct"))
        )
    )
    prior_year_window = (
        Window.partitionBy("disco_name").orderBy("year").rangeBetween(-1, -1)
    )
    return ranked.withColumns(
        {
            "previous_loss_pct": F.max("loss_pct").over(prior_year_window),
            "previous_rank": F.max("loss_rank").over(prior_year_window),
        }
    )


def feeder_rolling_loss(star: StarSchema) -> DataFrame:
    """Compute each feeder's monthly loss, rolling 12-month loss and prior-year rolling loss."""
    injected = F.col("injected")
    billed = F.col("billed")
    monthly_totals = (
        _monthly_facts(star)
        .filter(F.isnotnull("feeder_id"))
        .groupBy("feeder_id", "report_month")
        .agg(
            F.sum("energy_injected_mwh").alias("injected"),
            F.sum("energy_billed_mwh").alias("billed"),
        )
        .withColumn("month", to_epoch_month("report_month"))
    )
    feeder_window = Window.partitionBy("feeder_id").orderBy("month")
    rolling_window = feeder_window.rangeBetween(-11, 0)
    measures = alias_columns(
        month_loss_pct=percent(injected - billed, injected),
        rolling_loss_pct=percent(
            F.sum(injected - billed).over(rolling_window),
            F.sum(injected).over(rolling_window),
        ),
        months_covered=F.count("*").over(rolling_window).cast("int"),
    )
    prior_year_loss = F.max("rolling_loss_pct").over(
        feeder_window.rangeBetween(-12, -12)
    )
    trend = monthly_totals.select("feeder_id", "report_month", "month", *measures)
    return trend.withColumn("year_ago_loss_pct", prior_year_loss).drop("month")


def get_latest_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate labelled consumption facts, keeping the latest per feeder, class and month.

    Facts with a null feeder or class can't be restated, so only their duplicates are removed.
    """
    fallback_key = F.when(
        F.isnull("feeder_id") | F.isnull("class_name"), F.col("report_id")
    )
    dedup_key = ["feeder_id", "class_name", month_start("full_date"), fallback_key]
    return last_per_key(facts, dedup_key, ARRIVAL_ORDER)


def get_latest_facts_with_reported_hours(
    facts: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the result of `get_latest_facts` with imputed hours of supply set to null.

    Facts don't record which values were imputed, so this is looked up in the raw `reports`.
    """
    missing_hours = reports.filter(
        F.isnull("hours_of_supply") | F.isnan("hours_of_supply")
    )
    imputed_flags = missing_hours.select(
        "report_id", F.lit(True).alias("was_filled")
    ).distinct()
    reported_hours = F.when(F.isnull("was_filled"), F.col("hours_of_supply"))
    flagged_facts = get_latest_facts(facts).join(
        broadcast_or_rebalance(imputed_flags), "report_id", "left"
    )
    return flagged_facts.withColumn("hours_of_supply", reported_hours).drop(
        "was_filled"
    )


def scorecard_current_figures(star: StarSchema) -> DataFrame:
    """Total the latest facts by month, with the surplus from duplicate and superseded facts."""
    facts = _monthly_facts(star)
    all_versions = facts.select(
        "report_month", "disco_name", F.col("energy_injected_mwh").alias("any_injected")
    )
    # Injected energy is never null, so its count is the row count for each side of the union.
    current_count = F.count("energy_injected_mwh")
    injected = exact_sum_or_zero("energy_injected_mwh")
    measures = alias_columns(
        current_facts=current_count,
        surplus_facts=F.count("any_injected") - current_count,
        injected_mwh=injected,
        billed_mwh=exact_sum_or_zero("energy_billed_mwh"),
        collected_ngn_m=exact_sum_or_zero("revenue_collected_ngn_m"),
        surplus_injected_mwh=exact_sum_or_zero("any_injected") - injected,
    )
    combined = union_all([get_latest_facts(facts), all_versions])
    return combined.groupBy("report_month", "disco_name").agg(*measures)


def _monthly_facts(star: StarSchema) -> DataFrame:
    return star.labelled(FACT_CONSUMPTION).withColumn(
        "report_month", month_start("full_date")
    )


def _measure_for_year(year: int, measure: str) -> Column:
    return F.when(F.year("full_date") == year, F.col(measure))
