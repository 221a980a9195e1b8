"""Entry points that run each streaming job over all available data in the input tables.

Each job writes to a new scratch directory under `spark.checkpoint.dir` and processes its backlog
in bounded micro-batches. The two jobs that deduplicate by first arrival read in arrival order.
"""

from pyspark.sql import DataFrame, SparkSession

from gridmart import cleaning
from gridmart.sources.layouts import ARRIVAL_ORDER
from gridmart.sources.storage import new_scratch_path
from gridmart.sources.tables import read_table, stream_in_order, stream_table
from gridmart.streaming.alerts import ConsumptionAlerts
from gridmart.streaming.facts import RenewableSummary, start_fact_stream
from gridmart.streaming.incidents import OpenOutages, OutageWindows
from gridmart.streaming.runner import MAX_BATCH_BYTES
from gridmart.streaming.tickets import TicketConfirmations
from gridmart.streaming.uploads import FileIntake
from gridmart.warehouse.model import FACT_OUTAGES, FACT_RENEWABLE
from gridmart.warehouse.store import Warehouse


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded files and return the status of each: loaded, duplicate or unreadable."""
    intake = FileIntake(spark, new_scratch_path(spark, "file-intake"))
    order_by = ("received_at", "file_id")
    files = stream_in_order(spark, data_dir, "csv_files", order_by, MAX_BATCH_BYTES)
    intake.start(files).awaitTermination()
    return intake.read()


def stream_outage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load outage reports in arrival order and return the facts, deduplicated by incident."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.prepare(read_table(spark, data_dir, "discos"))
    reports = stream_in_order(
        spark, data_dir, "outages", ARRIVAL_ORDER, MAX_BATCH_BYTES
    )
    start_fact_stream(
        warehouse, FACT_OUTAGES, cleaning.clean_outages(reports)
    ).awaitTermination()
    return warehouse.table(FACT_OUTAGES).select(FACT_OUTAGES.content_columns)


def stream_renewable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renewable summary, updated incrementally while the same reports load as facts."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse")).prepare()
    clean_reports = cleaning.clean_renewable(
        _stream_in_micro_batches(spark, data_dir, "renewable")
    )
    summary = RenewableSummary(warehouse)
    for query in (
        summary.start(clean_reports),
        start_fact_stream(warehouse, FACT_RENEWABLE, clean_reports),
    ):
        query.awaitTermination()
    return summary.read()


def stream_outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per distributor in 24-hour windows that slide every six hours."""
    windows = OutageWindows(spark, new_scratch_path(spark, "outage-windows"))
    discos = read_table(spark, data_dir, "discos")
    windows.start(
        _stream_in_micro_batches(spark, data_dir, "outages"), discos
    ).awaitTermination()
    return windows.read()


def stream_open_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents that are still unresolved."""
    open_outages = OpenOutages(spark, new_scratch_path(spark, "open-outages"))
    open_outages.start(
        _stream_in_micro_batches(spark, data_dir, "outages")
    ).awaitTermination()
    return open_outages.read()


def stream_consumption_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for out-of-range values and for supply below the contracted band."""
    alerts = ConsumptionAlerts(spark, new_scratch_path(spark, "alerts"))
    feeders = read_table(spark, data_dir, "feeders")
    alerts.start(
        _stream_in_micro_batches(spark, data_dir, "consumption"), feeders
    ).awaitTermination()
    return alerts.read().drop("received_at")


def stream_ticket_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tickets to confirming reports within the time limit, keeping unmatched tickets."""
    confirmations = TicketConfirmations(spark, new_scratch_path(spark, "confirmations"))
    tickets, reports = (
        _stream_in_micro_batches(spark, data_dir, name)
        for name in ("fault_tickets", "outages")
    )
    confirmations.start(tickets, reports).awaitTermination()
    return confirmations.read()


def _stream_in_micro_batches(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return stream_table(spark, data_dir, name, MAX_BATCH_BYTES)
