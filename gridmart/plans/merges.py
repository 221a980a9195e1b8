"""Current-state tables, maintained by upserting reports as they arrive."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.functions.dates import month_start
from gridmart.functions.logic import all_of
from gridmart.operators.frames import nullify_nan
from gridmart.session import run_concurrently
from gridmart.sources import layouts
from gridmart.sources.batches import BatchTable
from gridmart.sources.snapshots import ChangeLogTable
from gridmart.sources.tables import inline_table


@dataclass(frozen=True, eq=False)
class CurrentStateTable:
    """A table with one row per key, built from the latest and earliest reports received for it.

    A merge keeps the latest and earliest values across existing and incoming rows. This is
    order-independent and idempotent, so batches can arrive out of order or be replayed. It also
    allows merge-on-read: a merge writes only its own rows, and reads and compaction resolve them.
    """

    spark: SparkSession
    folder: str
    feed: layouts.Feed
    key: Mapping[str, Column]
    from_last: Sequence[str]
    from_first: Mapping[str, str] = field(default_factory=dict)

    @property
    def quarantine(self) -> BatchTable:
        """The quarantine table for reports with a null in any key column."""
        return BatchTable(self.spark, f"{self.folder}/quarantine", self.feed.raw)

    def read(self) -> DataFrame:
        return self._table().read()

    def merge(self, reports: DataFrame, batch_id: str) -> None:
        has_key = all_of(key_expr.isNotNull() for key_expr in self.key.values())
        run_concurrently(
            self.spark,
            lambda: self.quarantine.write(reports.filter(~has_key), batch_id),
            lambda: self._table().update(self._as_rows(reports.filter(has_key))),
        )

    def merge_by_year(self, reports: DataFrame) -> None:
        """Merge historical reports in one batch per calendar year of arrival."""
        received_at = F.col("received_at")
        for (year,) in sorted(reports.select(F.year(received_at)).distinct().collect()):
            start, end = (
                F.lit(f"{bound:04d}").cast("timestamp_ntz")
                for bound in (year, year + 1)
            )
            self.merge(
                reports.filter((received_at >= start) & (received_at < end)), str(year)
            )

    @property
    def _first_columns(self) -> dict[str, str]:
        return {f"first_{name}": name for name in layouts.ARRIVAL_ORDER} | dict(
            self.from_first
        )

    def _as_rows(self, reports: DataFrame) -> DataFrame:
        """Project each report to the table schema as both the earliest and latest for its key."""
        return nullify_nan(reports).select(
            *(key_expr.alias(name) for name, key_expr in self.key.items()),
            *layouts.ARRIVAL_ORDER,
            *self.from_last,
            *(
                F.col(source_col).alias(name)
                for name, source_col in self._first_columns.items()
            ),
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        latest = F.max(F.struct(*layouts.ARRIVAL_ORDER, *self.from_last)).alias("last")
        earliest = F.min(F.struct(*self._first_columns)).alias("first")
        merged_df = df.groupBy(*self.key).agg(latest, earliest)
        return merged_df.select(*self.key, "last.*", "first.*")

    def _table(self) -> ChangeLogTable:
        schema = self._as_rows(inline_table(self.spark, [], self.feed.raw)).schema
        return ChangeLogTable(
            self.spark, f"{self.folder}/current", schema, self._combine
        )


def outage_status(spark: SparkSession, folder: str) -> CurrentStateTable:
    """Return the table tracking each outage's latest status and when it was first reported."""
    return CurrentStateTable(
        spark,
        folder,
        layouts.OUTAGES,
        key={"outage_id": F.col("outage_id")},
        from_last=(
            "feeder_id",
            "disco",
            "start_datetime",
            "end_datetime",
            "duration_hours",
            "cause_category",
            "severity",
            "customers_affected",
            "resolved",
        ),
    )


def consumption_figures(spark: SparkSession, folder: str) -> CurrentStateTable:
    """Return the table of latest figures and original billed energy per feeder, class and month."""
    return CurrentStateTable(
        spark,
        folder,
        layouts.CONSUMPTION,
        key={
            "feeder_id": F.col("feeder_id"),
            "customer_class": F.col("customer_class"),
            "report_month": month_start("record_date"),
        },
        from_last=(
            "disco",
            "energy_injected_mwh",
            "energy_billed_mwh",
            "revenue_ngn_millions",
        ),
        from_first={"first_billed_mwh": "energy_billed_mwh"},
    )
