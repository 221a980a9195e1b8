"""Renewable generation reports and comparisons with grid supply."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart import domain
from gridmart.functions.metrics import energy_cost
from gridmart.functions.numbers import exact_mean, exact_sum, exact_sum_or_zero, percent
from gridmart.operators.frames import alias_columns, union_all
from gridmart.warehouse import model
from gridmart.warehouse.star import StarSchema


def renewable_mix(star: StarSchema) -> DataFrame:
    """Compute yearly output share by technology. Capacity is semi-additive, so months are averaged."""
    year_total = F.sum("generation_mwh").over(Window.partitionBy("year"))
    return (
        _get_facts_with_year(star, model.FACT_RENEWABLE)
        .groupBy(
            "year", F.col("type_name").alias("renewable_type"), F.month("full_date")
        )
        .agg(
            exact_sum("generation_mwh").alias("output"),
            F.sum("installed_capacity_mw").alias("mw"),
        )
        .groupBy("year", "renewable_type")
        .agg(
            F.sum("output").alias("generation_mwh"),
            exact_mean("mw").alias("avg_capacity_mw"),
        )
        .withColumn("share_pct", percent("generation_mwh", year_total))
        .select(
            "year", "renewable_type", "generation_mwh", "share_pct", "avg_capacity_mw"
        )
    )


def renewable_cost_and_emissions(star: StarSchema) -> DataFrame:
    """Compute yearly grid share, energy cost and net avoided emissions per technology."""
    generation_mwh = F.col("generation_mwh").cast("double")
    # kg/kWh equals tonnes/MWh, so no unit conversion is needed.
    emitted_co2 = generation_mwh * F.col("emission_factor_kg_co2_kwh")
    derived_columns = alias_columns(
        grid_share_pct=percent(generation_mwh, F.lit(12 * domain.GRID_MONTHLY_MWH)),
        energy_cost_usd_m=generation_mwh * energy_cost("type_name") / 1_000_000,
        own_co2_tonnes=emitted_co2,
        net_co2_avoided_tonnes=F.col("co2_avoided_tonnes") - emitted_co2,
    )
    sum_columns = ("generation_mwh", "co2_avoided_tonnes")
    return (
        _get_facts_with_year(star, model.FACT_RENEWABLE)
        .groupBy("year", "type_name")
        .agg(*(exact_sum(name).alias(name) for name in sum_columns))
        .join(
            star.members(model.DIM_RENEWABLE_TYPE, "emission_factor_kg_co2_kwh"),
            "type_name",
        )
        .select(
            "year",
            F.col("type_name").alias("renewable_type"),
            *sum_columns,
            *derived_columns,
        )
    )


def state_energy_overview(star: StarSchema) -> DataFrame:
    """Aggregate grid energy, energy lost to outages and renewable output per year and state.

    The three fact tables are unioned rather than joined, so only one aggregation is needed.
    """
    outage_columns = (F.col("affected_state").alias("state"), "outage_id", "mwh_lost")
    all_facts = union_all(
        [
            _get_facts_with_year(star, model.FACT_CONSUMPTION).select(
                "year", "state", "energy_injected_mwh"
            ),
            _get_facts_with_year(star, model.FACT_OUTAGES).select(
                "year", *outage_columns
            ),
            _get_facts_with_year(star, model.FACT_RENEWABLE).select(
                "year", "state", "generation_mwh"
            ),
        ]
    )
    injected, renewable = map(
        exact_sum_or_zero, ("energy_injected_mwh", "generation_mwh")
    )
    measures = alias_columns(
        injected_mwh=injected,
        outage_count=F.count("outage_id"),
        mwh_lost=exact_sum_or_zero("mwh_lost"),
        renewable_mwh=renewable,
        renewable_share_pct=percent(renewable, injected),
    )
    return all_facts.groupBy("year", "state").agg(*measures)


def _get_facts_with_year(star: StarSchema, fact: model.Fact) -> DataFrame:
    return star.labelled(fact).withColumn("year", F.year("full_date"))
