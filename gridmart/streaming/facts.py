"""Streaming fact loads and incremental maintenance of the renewable summary."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmart.operators.constraints import conform_to_schema
from gridmart.operators.versions import upsert
from gridmart.sources.snapshots import SnapshotTable
from gridmart.streaming import runner
from gridmart.warehouse import views
from gridmart.warehouse.model import FACT_RENEWABLE, Fact
from gridmart.warehouse.star import REASON
from gridmart.warehouse.store import Warehouse


def start_fact_stream(
    warehouse: Warehouse,
    fact: Fact,
    clean_reports: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load each micro-batch of clean reports as a warehouse batch, quarantining rejected rows.

    Deduplication relies only on the stored facts, so incidents stay unique across all loads.
    """

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        warehouse.load(fact, batch, runner.batch_id(batch_number))

    folder = f"{warehouse.location}/streams/{fact.name}"
    return runner.start(
        clean_reports,
        folder,
        process_batch,
        trigger_interval,
        hold=runner.numbered_copy,
    )


class RenewableSummary:
    """`vw_renewable_summary` materialized as an incrementally updated table."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.folder = f"{warehouse.location}/renewable_summary"
        schema = views.renewable_summary(warehouse).schema
        self._table = SnapshotTable(warehouse.spark, self.folder, schema)

    def read(self) -> DataFrame:
        return self._table.read()

    def start(
        self, clean_reports: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Apply the view's aggregation to the stream and upsert the groups that change."""
        valid_reports = self.warehouse.screen(FACT_RENEWABLE, clean_reports).filter(
            F.isnull(REASON)
        )
        summary = views.renewable_summary(
            self.warehouse, conform_to_schema(valid_reports, FACT_RENEWABLE.content)
        )
        upsert_groups = partial(
            upsert, keys=("year", "month_name", "renewable_type", "state")
        )

        def process_batch(updates: DataFrame, batch_number: int) -> None:
            self._table.update(updates, upsert_groups, version=batch_number)

        return runner.start(
            summary, self.folder, process_batch, trigger_interval, output_mode="update"
        )
