"""Streaming join of call-desk tickets to the outage reports that confirm them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampNTZType
from pyspark.sql.streaming import StreamingQuery

from gridmart.functions.dates import elapsed_seconds, time_bucket
from gridmart.functions.text import outage_id_from_ticket
from gridmart.operators.frames import union_all
from gridmart.sources.batches import BATCH_ID, BatchTable
from gridmart.sources.layouts import build_schema
from gridmart.streaming import runner

CONFIRMATION_HOURS = 168

_ARRIVALS_SCHEMA = build_schema(
    arrival_id=StringType(),
    outage_id=StringType(),
    received_at=TimestampNTZType(),
    ticket_ref=StringType(),
    disco=StringType(),
    report_id=LongType(),
    resolved=BooleanType(),
)
_MATCHES_SCHEMA = build_schema(
    ticket_ref=StringType(),
    report_id=LongType(),
    disco=StringType(),
    lag_seconds=LongType(),
    resolved=BooleanType(),
)


class TicketConfirmations:
    """Persisted matches of tickets and reports by outage ID, received within a time limit.

    Either side can arrive arbitrarily late, so a stream-stream join would need unbounded state.
    Both sides are logged to a table instead, and each micro-batch reads only the range around
    its own arrival times.
    """

    def __init__(
        self, spark: SparkSession, folder: str, within_hours: int = CONFIRMATION_HOURS
    ):
        self.folder = folder
        self.within_seconds = within_hours * 3600
        self._arrivals = BatchTable(spark, f"{folder}/arrivals", _ARRIVALS_SCHEMA)
        self._matches = BatchTable(spark, f"{folder}/matches", _MATCHES_SCHEMA)

    def read(self) -> DataFrame:
        """Return all matches so far, plus a row with null report columns per unmatched ticket."""
        matches = self._matches.read().select(_MATCHES_SCHEMA.names)
        tickets = (
            self._arrivals.read()
            .filter(F.isnotnull("ticket_ref"))
            .select("ticket_ref", "disco")
        )
        confirmed_refs = matches.select("ticket_ref").distinct()
        return union_all(
            [matches, tickets.join(confirmed_refs, "ticket_ref", "left_anti")]
        )

    def start(
        self,
        tickets: DataFrame,
        reports: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        ticket_arrivals = tickets.select(
            "ticket_ref",
            "received_at",
            "disco",
            outage_id_from_ticket("ticket_ref").alias("outage_id"),
        )
        report_arrivals = reports.select(
            "report_id", "received_at", "resolved", "outage_id"
        )
        arrival_id = F.coalesce(
            F.concat(F.lit("ticket "), "ticket_ref"), F.col("report_id").cast("string")
        )
        arrivals = union_all([ticket_arrivals, report_arrivals]).filter(
            F.isnotnull("outage_id")
        )
        return runner.start(
            arrivals.withColumn("arrival_id", arrival_id),
            self.folder,
            self._match,
            trigger_interval,
        )

    def _match(self, batch: DataFrame, batch_number: int) -> None:
        batch_id = runner.batch_id(batch_number)
        time_filter = runner.build_arrival_time_filter(batch, self.within_seconds)
        prior_arrivals = self._arrivals.read_except([batch_id]).filter(time_filter)
        self._arrivals.write(
            runner.deduplicate_new_rows(batch, prior_arrivals, ["arrival_id"]), batch_id
        )
        arrivals = self._arrivals.read().filter(time_filter)
        new_arrivals = arrivals.filter(F.col(BATCH_ID) == batch_id)
        self._matches.write(
            union_all(
                [
                    self._pairs(new_arrivals, arrivals),
                    self._pairs(prior_arrivals, new_arrivals),
                ]
            ),
            batch_id,
        )

    def _pairs(self, ticket_side: DataFrame, report_side: DataFrame) -> DataFrame:
        """Join on outage ID and time bucket to avoid pairing rows that are far apart in time."""
        bucket = time_bucket("received_at", self.within_seconds)
        tickets = (
            ticket_side.filter(F.isnotnull("ticket_ref"))
            .withColumn("slot", F.explode(F.sequence(bucket - 1, bucket + 1)))
            .withColumnRenamed("received_at", "called_at")
            .select("outage_id", "slot", "ticket_ref", "disco", "called_at")
        )
        reports = report_side.filter(F.isnotnull("report_id")).select(
            "outage_id", bucket.alias("slot"), "report_id", "resolved", "received_at"
        )
        lag_seconds = elapsed_seconds("called_at", "received_at")
        return (
            tickets.join(reports, ["outage_id", "slot"])
            .filter(F.abs(lag_seconds) <= self.within_seconds)
            .withColumn("lag_seconds", lag_seconds.cast("long"))
            .select(_MATCHES_SCHEMA.names)
        )
