"""Query entry points that fit the models to the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gridmart.models import causes, demand, duration, ranges, segments, theft
from gridmart.sources.tables import read_table, read_tables
from gridmart.warehouse.live import VirtualStarSchema


def derive_range_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive validation ranges per customer class by iteratively removing outliers."""
    return ranges.propose_ranges(read_table(spark, data_dir, "consumption"))


def demand_growth_season_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate growth and seasonal factors per distributor and class, to replace assumed values."""
    return demand.fit_growth_and_seasons(
        *read_tables(spark, data_dir, "consumption", "discos")
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the calendar's last year of monthly demand per feeder and class from prior years."""
    return demand.forecast_demand(read_table(spark, data_dir, "consumption"))


def outage_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations of recent incidents, training on earlier ones."""
    return duration.backtest(read_table(spark, data_dir, "outages"))


def outage_cause_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cause groups for outages with an unknown cause, and for recent ones as a test set."""
    return causes.predict_cause_groups(VirtualStarSchema(spark, data_dir))


def feeder_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster feeders into four peer groups by loss, collection efficiency and hours of supply."""
    return segments.segment_feeders(VirtualStarSchema(spark, data_dir))


def energy_theft_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank feeders for inspection by how far their losses deviate from their history and peers."""
    return theft.rank_feeders(
        *read_tables(spark, data_dir, "consumption", "feeders", "outages")
    )


def theft_ranking_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inspection hit rate for each decile of the theft ranking."""
    inspections = read_table(spark, data_dir, "feeder_inspections")
    return theft.compute_hit_rates(energy_theft_ranking(spark, data_dir), inspections)
