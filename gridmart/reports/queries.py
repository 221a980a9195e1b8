"""Entry points that run the reports on the input tables in a directory."""

from pyspark.sql import DataFrame, SparkSession

from gridmart.reports import (
    commercial,
    estimates,
    network,
    planning,
    reliability,
    renewables,
    service,
    timeline,
)
from gridmart.sources.tables import read_table, read_tables
from gridmart.warehouse.live import VirtualStarSchema


def disco_year_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distributor's average loss rate, pivoted by year."""
    return commercial.disco_year_heatmap(VirtualStarSchema(spark, data_dir))


def atc_c_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly aggregate technical, commercial and collection (ATC&C) loss per region."""
    return commercial.atc_c_trend_by_region(VirtualStarSchema(spark, data_dir))


def collection_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of billed revenue collected in each tariff band."""
    return commercial.collection_by_band(VirtualStarSchema(spark, data_dir))


def revenue_leakage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue lost to unbilled energy and unpaid bills from state to national level."""
    return commercial.revenue_leakage_rollup(VirtualStarSchema(spark, data_dir))


def disco_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank distributors each year by full ATC&C loss, with prior-year loss and rank."""
    return commercial.disco_league_table(VirtualStarSchema(spark, data_dir))


def feeder_rolling_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 12-month loss per feeder and month, with the prior-year value."""
    return commercial.feeder_rolling_loss(VirtualStarSchema(spark, data_dir))


def scorecard_current_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly scorecard, reporting duplicate and superseded facts separately."""
    return commercial.scorecard_current_figures(VirtualStarSchema(spark, data_dir))


def band_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distributor's compliance rate with the supply hours required by each band."""
    feeders = read_table(spark, data_dir, "feeders")
    return service.band_compliance(VirtualStarSchema(spark, data_dir), feeders)


def band_definition_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue whose band label differs from the band derived from its hours of supply."""
    return service.band_definition_conflicts(VirtualStarSchema(spark, data_dir))


def band_shortfall_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeders below their contracted hours for at least three consecutive months."""
    feeders = read_table(spark, data_dir, "feeders")
    return service.band_shortfall_streaks(VirtualStarSchema(spark, data_dir), feeders)


def band_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feeder's billed band with the band its supply qualified for each year."""
    feeders, reports = read_tables(spark, data_dir, "feeders", "consumption")
    return service.band_review(VirtualStarSchema(spark, data_dir), feeders, reports)


def reliability_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly SAIDI and SAIFI per distributor."""
    return reliability.reliability_indices(VirtualStarSchema(spark, data_dir))


def underlying_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly SAIDI, SAIFI and CAIDI per distributor, excluding major event days."""
    return reliability.underlying_reliability(VirtualStarSchema(spark, data_dir))


def worst_feeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten feeders by customer-minutes lost, per distributor and year."""
    return reliability.worst_feeders(VirtualStarSchema(spark, data_dir))


def outage_cause_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank outage causes by impact, with cumulative shares."""
    return reliability.outage_cause_pareto(VirtualStarSchema(spark, data_dir))


def outage_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outage starts and crew response times by time of week."""
    return reliability.outage_time_profile(VirtualStarSchema(spark, data_dir))


def major_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily customer-minutes per distributor and flag major event days, such as storms."""
    return reliability.major_event_days(VirtualStarSchema(spark, data_dir))


def repeat_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often technical faults recur at the same location within 30 days."""
    return reliability.repeat_faults(VirtualStarSchema(spark, data_dir))


def unserved_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue lost to each outage, using the feeder's tariff in effect at the time."""
    return reliability.unserved_energy_cost(VirtualStarSchema(spark, data_dir))


def outage_minutes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate customer-minutes across the months an outage spans, not just its start month."""
    return timeline.outage_minutes_by_month(VirtualStarSchema(spark, data_dir))


def feeder_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping outages per feeder to avoid double-counting downtime."""
    return timeline.feeder_outage_episodes(VirtualStarSchema(spark, data_dir))


def peak_concurrent_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distributor's monthly peak of concurrent outages and affected customers."""
    return timeline.peak_concurrent_outages(VirtualStarSchema(spark, data_dir))


def overstated_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeder-months whose reported hours of supply conflict with the outage log."""
    reports = read_table(spark, data_dir, "consumption")
    return timeline.overstated_supply(VirtualStarSchema(spark, data_dir), reports)


def feeder_supply_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feeder's grid supply point and count its downstream customers."""
    return network.supply_paths(read_table(spark, data_dir, "feeders"))


def outage_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace cascading outages back to their root outage."""
    feeders = read_table(spark, data_dir, "feeders")
    return network.outage_cascades(VirtualStarSchema(spark, data_dir), feeders)


def renewable_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's share of yearly renewable output and its average capacity."""
    return renewables.renewable_mix(VirtualStarSchema(spark, data_dir))


def renewable_cost_and_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly grid share, cost and net avoided emissions per technology."""
    return renewables.renewable_cost_and_emissions(VirtualStarSchema(spark, data_dir))


def state_energy_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize grid energy, outage losses and renewable output per state and year."""
    return renewables.state_energy_overview(VirtualStarSchema(spark, data_dir))


def demand_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand yearly demand plans into monthly energy, losses, revenue and customer counts."""
    plans, discos = read_tables(spark, data_dir, "demand_plans", "discos")
    return planning.project_demand(plans, discos).drop(*planning.PLAN_SERIES_KEY)


def demand_plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feeder's current demand plan with its reported energy."""
    tables = read_tables(spark, data_dir, "demand_plans", "discos", "consumption")
    return planning.compare_demand_to_plan(*tables)


def renewable_yield_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project monthly capacity, output, avoided emissions and investment from site design values."""
    sites = read_table(spark, data_dir, "renewable_sites")
    return planning.project_yield(sites).drop("renewable_type")


def renewable_yield_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's yearly output with its design yield to find underperforming plants."""
    sites, reports = read_tables(spark, data_dir, "renewable_sites", "renewable")
    return planning.compare_yield_to_design(sites, reports)


def fault_ticket_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert call-desk tickets to provisional outage records."""
    return planning.provisional_outages(read_table(spark, data_dir, "fault_tickets"))


def approx_outage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate restoration time percentiles per distributor, year and cause group."""
    return estimates.restoration_percentiles(VirtualStarSchema(spark, data_dir))


def approx_distinct_fault_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct fault locations per distributor and year, and in total."""
    return estimates.distinct_fault_locations(
        *read_tables(spark, data_dir, "outages", "discos")
    )


def frequent_fault_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fault locations that appear in at least 0.1% of outage reports."""
    return estimates.frequent_fault_locations(read_table(spark, data_dir, "outages"))
