"""Entry points that run the data quality checks on the input tables in a directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart import cleaning, domain
from gridmart.operators import medians, ranges
from gridmart.operators.frames import union_all
from gridmart.plans.load import load_tables
from gridmart.quality import audits, checks, completeness, integrity
from gridmart.sources.layouts import CONSUMPTION_MEASURES
from gridmart.sources.storage import new_scratch_path
from gridmart.sources.tables import read_table, read_tables
from gridmart.warehouse import model
from gridmart.warehouse.live import VirtualStarSchema
from gridmart.warehouse.store import Warehouse

# Plausible ranges for outage measures. The rule set is shared with feeds that report supply hours.
OUTAGE_RANGES = {
    "duration_hours": (0, 72),
    "response_time_hrs": (0.5, 12),
    "mwh_lost": (0, 5_000),
    "hours_of_supply": (0, 24),
}

# Maps each input table to its row ID column and the warehouse fields it is validated against.
_FIELD_CONSTRAINTS = {
    "consumption": ("report_id", model.FACT_CONSUMPTION.content),
    "outages": ("report_id", model.FACT_OUTAGES.content),
    "renewable": ("report_id", model.FACT_RENEWABLE.content),
    "disco_filings": ("filing_id", model.DIM_DISCO.attributes),
}
_UNIQUE_KEYS = (
    ("consumption", "report_id"),
    ("outages", "report_id"),
    ("outages", "outage_id"),
    ("renewable", "report_id"),
    ("disco_filings", "disco_name"),
)
_REFERENCE_TABLES = {"feeder_id": "feeders", "site_id": "renewable_sites"}


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and missing value count of each numeric consumption column."""
    reports = read_table(spark, data_dir, "consumption")
    return medians.exact_medians(
        reports, cleaning.get_imputable_columns(reports)
    ).table(spark)


def approx_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate consumption medians for imputation in a single scan, with a small rank error."""
    reports = read_table(spark, data_dir, "consumption")
    return medians.approximate_medians(reports, CONSUMPTION_MEASURES)


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clipped consumption values per rule and in total, including imputed values."""
    reports = read_table(spark, data_dir, "consumption")
    rules = domain.CONSUMPTION_RANGES
    return ranges.count_anomalies(
        medians.exact_medians(reports, list(rules)).fill(reports), rules
    )


def clip_with_custom_rules(
    spark: SparkSession, data_dir: str, rules: ranges.RangeRules = OUTAGE_RANGES
) -> DataFrame:
    """Clip outage reports to the given ranges and count the clipped values in each row."""
    reports = read_table(spark, data_dir, "outages")
    ranges.report_anomalies(reports, rules, "outages")
    clipped = ranges.clip_to_ranges(reports, rules, count_as="cells_clipped")
    return clipped.select(
        "report_id",
        "outage_id",
        *ranges.get_applicable_rules(reports, rules),
        "cells_clipped",
    )


def cleaning_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the before and after values of every change that cleaning makes to consumption data."""
    reports = read_table(spark, data_dir, "consumption")
    return audits.find_cleaning_changes(
        reports, CONSUMPTION_MEASURES, domain.CONSUMPTION_RANGES
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows that are missing a value required by the warehouse."""
    return _union_with_table_name(
        (
            name,
            checks.find_missing_values(
                read_table(spark, data_dir, name), id_col, fields
            ),
        )
        for name, (id_col, fields) in _FIELD_CONSTRAINTS.items()
        if any(field.required for field in fields)
    )


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid voltage levels and raw strings that exceed the warehouse's length limits."""
    voltage_fields = [
        field for field in model.DIM_CUSTOMER_CLASS.attributes if field.allowed
    ]
    violations = []
    for name, (id_col, fields) in _FIELD_CONSTRAINTS.items():
        df = read_table(spark, data_dir, name)
        violations.append(
            (
                name,
                checks.find_domain_violations(df, id_col, [*fields, *voltage_fields]),
            )
        )
    return _union_with_table_name(violations)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique key violations, both exact duplicates and conflicting versions."""
    return _union_with_table_name(
        (
            name,
            checks.duplicate_keys(
                read_table(spark, data_dir, name), key, _FIELD_CONSTRAINTS[name][0]
            ),
        )
        for name, key in _UNIQUE_KEYS
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports referencing an unknown date, distributor, class, technology, feeder or site."""
    star = VirtualStarSchema(spark, data_dir)
    violations = []
    for fact in model.FACTS:
        reports, reporter_col = (
            read_table(spark, data_dir, fact.feed.name),
            fact.feed.reporter_id,
        )
        reference_keys = {
            link.source: star.table(link.dimension).select(
                link.dimension.natural_key.name
            )
            for link in fact.links
            if link.source in reports.columns
        }
        reference_keys[reporter_col] = read_table(
            spark, data_dir, _REFERENCE_TABLES[reporter_col]
        ).select(reporter_col)
        for column, valid_keys in reference_keys.items():
            violations.append(
                (
                    fact.feed.name,
                    checks.find_unmatched_keys(reports, column, valid_keys),
                )
            )
    return _union_with_table_name(violations).distinct()


def disco_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching licensed distributor for each misspelt name."""
    *reports, discos = read_tables(spark, data_dir, "consumption", "outages", "discos")
    return checks.suggest_disco_names(
        union_all(df.select("disco") for df in reports), discos
    )


def energy_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumption reports whose figures don't reconcile."""
    return audits.find_energy_balance_errors(read_table(spark, data_dir, "consumption"))


def outage_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outage reports with inconsistent timestamps, duration and severity."""
    return audits.find_duration_mismatches(read_table(spark, data_dir, "outages"))


def reporting_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting delays per distributor, dataset and year."""
    return completeness.compute_reporting_delays(
        *read_tables(spark, data_dir, "consumption", "outages", "discos")
    )


def consumption_reporting_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected monthly reports per distributor and class, and flag the missing ones."""
    return completeness.build_reporting_grid(
        *read_tables(spark, data_dir, "consumption", "discos")
    )


def renewable_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive months with no reports for each registered generation site."""
    reports, sites = read_tables(spark, data_dir, "renewable", "renewable_sites")
    return completeness.find_reporting_gaps(reports, sites)


def service_area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each distributor's licensed states with the states it reports from."""
    tables = read_tables(spark, data_dir, "consumption", "outages", "discos")
    return completeness.compute_area_coverage(*tables)


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and size of each distributor's billed energy restatements."""
    return audits.restatement_impact(
        *read_tables(spark, data_dir, "consumption", "discos")
    )


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a scratch warehouse and count the rows that violate each declared constraint."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    return integrity.check_warehouse(load_tables(warehouse, data_dir))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily fact counts."""
    return integrity.calendar_coverage(VirtualStarSchema(spark, data_dir))


def dimension_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts that reference each member of the four non-date dimensions."""
    return integrity.dimension_usage(VirtualStarSchema(spark, data_dir))


def _union_with_table_name(results: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results
    )
