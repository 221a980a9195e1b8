"""Batch jobs that run on the input tables in a data directory.

Jobs that write data use a new scratch directory under `spark.checkpoint.dir`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart import cleaning, domain
from gridmart.plans import backfill, gate, intake, licensing, load, merges, monthly
from gridmart.sources import layouts
from gridmart.sources.storage import new_scratch_path
from gridmart.sources.tables import read_table, read_tables
from gridmart.warehouse import model, views
from gridmart.warehouse.live import VirtualStarSchema
from gridmart.warehouse.store import Warehouse


def clean_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and clip consumption reports, and add collected revenue, band and region."""
    cleaned = cleaning.clean_consumption(
        *read_tables(spark, data_dir, "consumption", "discos")
    )
    cleaned.report_anomalies()
    return cleaned.rows


def clean_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date parts, recomputed duration, customer-minutes and cause group to outage reports."""
    return cleaning.clean_outages(read_table(spark, data_dir, "outages"))


def clean_renewable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add quarter, grid share and cost of energy to renewable reports."""
    return cleaning.clean_renewable(read_table(spark, data_dir, "renewable"))


def create_warehouse_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse and list its tables and views. Repeating the creation is a no-op."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.create()
    warehouse.add_discos(read_table(spark, data_dir, "discos"))
    warehouse.create()
    warehouse.publish()
    return load.list_published_objects(spark)


def dim_disco(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the distributor dimension, with surrogate keys assigned in name order."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.add_discos(read_table(spark, data_dir, "discos"))
    return warehouse.table(model.DIM_DISCO).drop("filing_id")


def disco_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply licence filings and return the distributor dimension with each new row's filing ID."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.add_discos(read_table(spark, data_dir, "discos"))
    licensing.apply_filings(warehouse, read_table(spark, data_dir, "disco_filings"))
    return warehouse.table(model.DIM_DISCO).drop("license_number", "is_active")


def load_fact_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the typed, validated consumption facts with their dimension keys."""
    return _load_and_read_facts(spark, data_dir, model.FACT_CONSUMPTION)


def load_fact_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the outage facts, keeping the earliest valid report for each outage."""
    return _load_and_read_facts(spark, data_dir, model.FACT_OUTAGES)


def load_fact_renewable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the typed, validated renewable facts with their dimension keys."""
    return _load_and_read_facts(spark, data_dir, model.FACT_RENEWABLE)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and return the quarantined reports with their rejection reasons."""
    return load.get_rejected_reports(_build_loaded_warehouse(spark, data_dir))


def vw_disco_performance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the SQL view of monthly distributor performance."""
    return views.publish_view(
        VirtualStarSchema(spark, data_dir), "vw_disco_performance_monthly"
    )


def vw_outage_saidi_saifi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the SQL view of monthly outage totals per distributor."""
    return views.publish_view(
        VirtualStarSchema(spark, data_dir), "vw_outage_saidi_saifi"
    )


def vw_renewable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the SQL view of monthly renewable totals per technology and state."""
    return views.publish_view(
        VirtualStarSchema(spark, data_dir), "vw_renewable_summary"
    )


def strict_delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation results per sender's daily delivery, rejecting any with an invalid row."""
    clean_dfs = {
        fact: cleaning.clean_table(spark, data_dir, fact.feed) for fact in model.FACTS
    }
    return gate.stage_deliveries(
        VirtualStarSchema(spark, data_dir),
        clean_dfs,
        new_scratch_path(spark, "staging"),
    )


def monthly_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all months, reload the latest one and return the totals per arrival month."""
    reports, discos = read_tables(spark, data_dir, "consumption", "discos")
    warehouse = _create_scratch_warehouse(spark).prepare(discos)
    batches = monthly.load_months(warehouse, reports, discos)
    monthly.load_months(warehouse, monthly.filter_latest_month(reports), discos)
    return monthly.with_stored_totals(batches, warehouse)


def calendar_extension_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend a loaded warehouse's date dimension by a year and count backfilled facts per day."""
    last_day = date(domain.CALENDAR_END.year + 1, 12, 31)
    return backfill.extend_calendar(_build_loaded_warehouse(spark, data_dir), last_day)


def outage_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert outage reports in yearly batches and return the current state of each outage."""
    status_table = merges.outage_status(spark, new_scratch_path(spark, "outage-status"))
    status_table.merge_by_year(read_table(spark, data_dir, "outages"))
    audit_cols = ("report_id", "received_at", "first_received_at")
    return status_table.read().select(
        *status_table.key, *audit_cols, *status_table.from_last
    )


def consumption_restatement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reports in yearly batches and return current figures per feeder, class and month."""
    consumption_table = merges.consumption_figures(
        spark, new_scratch_path(spark, "consumption-figures")
    )
    consumption_table.merge_by_year(read_table(spark, data_dir, "consumption"))
    return consumption_table.read().select(
        *consumption_table.key,
        "report_id",
        "received_at",
        *consumption_table.from_last,
        "first_report_id",
        "first_billed_mwh",
        (F.col("report_id") != F.col("first_report_id")).alias("restated"),
    )


def read_consumption_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, typed records from all uploaded consumption files."""
    return _read_uploads(spark, data_dir, layouts.CONSUMPTION)


def read_outage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, typed records from all uploaded outage files."""
    return _read_uploads(spark, data_dir, layouts.OUTAGES)


def read_renewable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, typed records from all uploaded renewable files."""
    return _read_uploads(spark, data_dir, layouts.RENEWABLE)


def file_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header mismatches and valid and invalid record counts for each uploaded file."""
    return intake.build_intake_report(read_table(spark, data_dir, "csv_files"))


def infer_file_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred types of each uploaded column, with a file count per type."""
    return intake.summarize_type_drift(read_table(spark, data_dir, "csv_files"))


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def _build_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return load.load_tables(_create_scratch_warehouse(spark), data_dir)


def _load_and_read_facts(
    spark: SparkSession, data_dir: str, fact: model.Fact
) -> DataFrame:
    warehouse = load.load_tables(_create_scratch_warehouse(spark), data_dir, [fact])
    return warehouse.table(fact).select(fact.content_columns)


def _read_uploads(spark: SparkSession, data_dir: str, feed: layouts.Feed) -> DataFrame:
    files = read_table(spark, data_dir, "csv_files")
    return intake.read_uploads(
        files, feed, new_scratch_path(spark, "quarantine"), load.FULL_HISTORY_BATCH_ID
    )
