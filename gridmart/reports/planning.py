"""Projections from plans, design values and call-desk estimates, and comparisons with actuals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart import domain
from gridmart.cleaning import get_latest_reports
from gridmart.functions import metrics, planning
from gridmart.functions.dates import from_epoch_month, add_seconds
from gridmart.functions.numbers import finite_or_null, percent
from gridmart.functions.text import feeder_label, outage_id_from_ticket
from gridmart.operators.frames import (
    cross_join_values,
    alias_columns,
    nullify_non_finite,
)
from gridmart.operators.joins import broadcast_if_small
from gridmart.operators.months import calendar_months
from gridmart.operators.versions import last_per_key

PLAN_SERIES_KEY = ("feeder_id", "customer_class")


def project_demand(
    plans: DataFrame,
    discos: DataFrame,
    growth_per_year: float = domain.DEMAND_GROWTH_PER_YEAR,
) -> DataFrame:
    """Expand each yearly plan into 12 months, scaled for season, distributor size and growth."""
    size_factors = discos.select(
        alias_columns(
            disco=F.col("disco_name"), size_factor=finite_or_null("size_factor")
        )
    )
    plans_with_size = (
        nullify_non_finite(plans)
        .filter(F.isnotnull("plan_year"))
        .join(broadcast_if_small(size_factors), "disco", "left")
    )
    factors = {
        "season_factor": planning.season_factor("month", domain.DEMAND_SEASONS),
        "size_factor": F.coalesce("size_factor", F.lit(1.0)),
        "growth_factor": planning.growth_factor("plan_year", growth_per_year),
    }
    season, size, growth = map(F.col, factors)
    balance = planning.energy_balance(
        F.col("base_mwh") * season * size * growth,
        F.col("loss_rate"),
        F.col("tariff_rate_ngn_kwh"),
    )
    measures = alias_columns(
        **balance,
        customer_count=(F.col("base_customers") * size).try_cast("bigint"),
        voltage_level=metrics.voltage_level("customer_class"),
    )
    monthly_plans = cross_join_values(plans_with_size, month=range(1, 13)).withColumns(
        factors
    )
    return monthly_plans.select(
        *PLAN_SERIES_KEY, "plan_id", "month", "plan_year", *factors, *measures
    )


def compare_demand_to_plan(
    plans: DataFrame, discos: DataFrame, consumption: DataFrame
) -> DataFrame:
    """Compare planned and reported energy for each current plan, over months that have both."""
    plan_key = [*PLAN_SERIES_KEY, "plan_year"]
    current_plans = last_per_key(plans.dropna(subset=plan_key), plan_key, ["plan_id"])
    energy = F.col("energy_injected_mwh")
    actuals = (
        get_latest_reports(consumption, PLAN_SERIES_KEY)
        .filter(energy.between(*domain.CONSUMPTION_RANGES["energy_injected_mwh"]))
        .select(
            *PLAN_SERIES_KEY,
            *alias_columns(
                plan_year=F.year("report_month"),
                month=F.month("report_month"),
                actual=energy,
            ),
        )
    )
    is_comparable = energy.isNotNull() & F.isnotnull("actual")
    planned, actual = (
        F.sum(F.when(is_comparable, value)) for value in (energy, F.col("actual"))
    )
    measures = alias_columns(
        months_compared=F.count_if(is_comparable).cast("int"),
        planned_mwh=planned,
        actual_mwh=actual,
        attainment_pct=percent(actual, planned),
    )
    monthly_comparison = project_demand(current_plans, discos).join(
        actuals, [*plan_key, "month"], "left"
    )
    return monthly_comparison.groupBy("plan_id", *plan_key).agg(*measures)


def project_yield(
    sites: DataFrame, growth_per_year: float = domain.RENEWABLE_GROWTH_PER_YEAR
) -> DataFrame:
    """Project each site's design yield for every calendar month since its commissioning."""
    season = planning.renewable_season_factor(
        "renewable_type", F.month("record_date"), F.col("wind_factor")
    )
    measures = planning.site_yield(
        F.col("capacity_mw"),
        F.col("base_capacity_factor") * season,
        planning.growth_factor(F.year("record_date"), growth_per_year),
        F.col("unit_cost_usd_m"),
    )
    return (
        cross_join_values(
            nullify_non_finite(sites), month=calendar_months("commissioned_on")
        )
        .withColumn("record_date", from_epoch_month("month"))
        .select("site_id", "renewable_type", "record_date", *alias_columns(**measures))
    )


def compare_yield_to_design(sites: DataFrame, renewable: DataFrame) -> DataFrame:
    """Compare reported output and design yield per site and year, over months that have both."""
    generation = F.col("generation_mwh")
    actuals = (
        get_latest_reports(renewable, ["site_id"])
        .filter(generation.between(0, domain.GRID_MONTHLY_MWH))
        .select(
            "site_id",
            *alias_columns(record_date=F.col("report_month"), actual=generation),
        )
    )
    measures = alias_columns(
        months_compared=F.count("*").cast("int"),
        expected_mwh=F.sum(generation),
        actual_mwh=F.sum("actual"),
        performance_pct=percent(F.sum("actual"), F.sum(generation)),
    )
    monthly_comparison = (
        project_yield(sites)
        .filter(generation > 0)
        .join(actuals, ["site_id", "record_date"])
    )
    year = F.year("record_date").alias("year")
    return monthly_comparison.groupBy("site_id", year, "renewable_type").agg(*measures)


def provisional_outages(tickets: DataFrame) -> DataFrame:
    """Build one outage record per call-desk ticket, using the ticket's estimated duration."""
    hours = planning.expected_duration("estimated_hours")
    return (
        tickets.drop("received_at")
        .distinct()
        .select(
            "ticket_ref",
            *alias_columns(
                outage_id=outage_id_from_ticket("ticket_ref"),
                disco=F.col("disco"),
                start_datetime=F.col("opened_at"),
                end_datetime=add_seconds("opened_at", F.rint(hours * 3600).cast("int")),
                duration_hours=hours,
                severity=metrics.severity(hours),
                fault_location=feeder_label("feeder_no", "street"),
            ),
        )
    )
