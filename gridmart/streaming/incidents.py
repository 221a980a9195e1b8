"""Streaming views of outage reports: open incidents and 24-hour sliding window counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.streaming import StreamingQuery

from gridmart.cleaning import filter_licensed_reports
from gridmart.functions.logic import null_to_false
from gridmart.operators.frames import alias_columns, union_all
from gridmart.operators.joins import broadcast_if_small
from gridmart.operators.versions import upsert
from gridmart.sources import layouts
from gridmart.sources.batches import BatchTable
from gridmart.sources.snapshots import SnapshotTable
from gridmart.streaming import runner


class OpenOutages:
    """A persisted table of incidents whose latest report is not marked as resolved."""

    _SHOWN = (
        "outage_id",
        "report_id",
        "received_at",
        "disco",
        "start_datetime",
        "severity",
        "customers_affected",
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        report_schema = StructType([layouts.OUTAGES.raw[name] for name in self._SHOWN])
        self._board = SnapshotTable(
            spark,
            folder,
            layouts.extend_schema(report_schema, was_resolved=BooleanType()),
        )

    def read(self) -> DataFrame:
        return self._board.read()

    def start(
        self, reports: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Track each incident's latest report in streaming state and merge changes into the table.

        Resolved incidents remain in state, so a late-arriving older report cannot reopen one.
        """
        # Take the ID from the report struct: Spark 4.1 can't cache a batch sorted by grouping key.
        struct_columns = dict.fromkeys(
            (*layouts.ARRIVAL_ORDER, *self._SHOWN, "resolved")
        )
        incidents = (
            reports.filter(F.isnotnull("outage_id"))
            .withColumn("resolved", null_to_false(F.col("resolved")))
            .groupBy("outage_id")
            .agg(
                *alias_columns(
                    last=F.max(F.struct(*struct_columns)),
                    was_resolved=F.bool_or("resolved"),
                )
            )
            .select("last.*", "was_resolved")
        )

        def merge_updates(open_outages: DataFrame, updates: DataFrame) -> DataFrame:
            unresolved = open_outages.withColumn("resolved", F.lit(False))
            return upsert(unresolved, updates, ["outage_id"]).filter(~F.col("resolved"))

        def process_batch(updates: DataFrame, batch_number: int) -> None:
            self._board.update(updates, merge_updates, version=batch_number)

        return runner.start(
            incidents,
            self.folder,
            process_batch,
            trigger_interval,
            output_mode="update",
        )


class OutageWindows:
    """Persisted counts of distinct incidents per distributor and sliding window on start time."""

    _LAYOUT = layouts.build_schema(
        disco_name=StringType(),
        window_start=TimestampNTZType(),
        window_end=TimestampNTZType(),
        incident_count=LongType(),
        critical_count=LongType(),
    )
    _MENTIONS = layouts.build_schema(
        disco_name=StringType(),
        outage_id=StringType(),
        start_datetime=TimestampNTZType(),
        is_critical=BooleanType(),
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        self.folder = folder
        self.length = length
        self.slide = slide
        self._counts = SnapshotTable(
            spark, folder, self._LAYOUT, section=F.year("window_start")
        )
        self._mentions = BatchTable(spark, f"{folder}/mentions", self._MENTIONS)

    def read(self) -> DataFrame:
        return self._counts.read()

    def start(
        self, reports: DataFrame, discos: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Increment a window's counts when an incident first appears or first becomes critical.

        Late reports are always accepted, so history never expires. It is kept in a narrow table,
        because streaming state would need an entry for every incident in every window.
        """
        events = (
            filter_licensed_reports(
                reports.dropna(subset=["outage_id", "start_datetime"]), discos
            )
            .withColumn("is_critical", null_to_false(F.col("severity") == "Critical"))
            .select(self._MENTIONS.names)
        )

        def process_batch(batch: DataFrame, batch_number: int) -> None:
            batch_id = runner.batch_id(batch_number)
            self._mentions.write(batch, batch_id)
            windowed = self._in_windows(batch)
            self._counts.update(
                windowed, partial(self._add, batch_id), version=batch_number
            )

        return runner.start(events, self.folder, process_batch, trigger_interval)

    def _in_windows(self, events: DataFrame) -> DataFrame:
        windowed = events.withColumn(
            "window", F.window("start_datetime", self.length, self.slide)
        )
        bounds = alias_columns(
            window_start=F.col("window.start"), window_end=F.col("window.end")
        )
        return windowed.select("disco_name", *bounds, "outage_id", "is_critical")

    def _add(
        self, batch_id: str, existing_counts: DataFrame, new_events: DataFrame
    ) -> DataFrame:
        """Add new events to the window counts, excluding anything counted by an earlier batch."""
        window_keys = self._LAYOUT.names[:3]
        count_columns = self._LAYOUT.names[3:]
        event_dfs = [new_events.withColumn("is_old", F.lit(False))]
        if set(self._mentions.batch_ids()) - {batch_id}:
            event_dfs.append(
                self._earlier(batch_id, new_events).withColumn("is_old", F.lit(True))
            )
        was_critical = F.bool_or(F.col("is_critical") & F.col("is_old"))
        increments = alias_columns(
            incident_count=(~F.bool_or("is_old")).cast("long"),
            critical_count=(F.bool_or("is_critical") & ~was_critical).cast("long"),
        )
        incidents = (
            union_all(event_dfs).groupBy(*window_keys, "outage_id").agg(*increments)
        )
        combined = existing_counts.unionByName(incidents.drop("outage_id"))
        return combined.groupBy(window_keys).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )

    def _earlier(self, batch_id: str, new_events: DataFrame) -> DataFrame:
        """Return other batches' events for the same incidents, within the new windows' range."""
        bound_exprs = (
            F.min("window_start").cast("string"),
            F.max("window_end").cast("string"),
        )
        bounds = (
            F.lit(bound).cast("timestamp_ntz")
            for bound in new_events.agg(*bound_exprs).first()
        )
        history = self._mentions.read_except([batch_id])
        events_in_range = history.filter(F.col("start_datetime").between(*bounds))
        outage_ids = broadcast_if_small(new_events.select("outage_id").distinct())
        return self._in_windows(
            events_in_range.join(outage_ids, "outage_id", "left_semi")
        )
