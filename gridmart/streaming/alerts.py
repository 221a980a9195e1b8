"""Streaming alerts on consumption reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType
from pyspark.sql.streaming import StreamingQuery

from gridmart import domain
from gridmart.operators.frames import run_row_checks, nullify_nan
from gridmart.operators.ranges import RangeRules, get_applicable_rules, out_of_range
from gridmart.operators.skew import lookup_join
from gridmart.reports.service import get_contracted_hours
from gridmart.sources.batches import BatchTable
from gridmart.sources.layouts import build_schema
from gridmart.streaming import runner

_LAYOUT = build_schema(
    report_id=LongType(),
    received_at=TimestampNTZType(),
    column_name=StringType(),
    alert=StringType(),
    reported_value=DoubleType(),
    limit_value=DoubleType(),
)


def find_alerts(
    reports: DataFrame,
    feeders: DataFrame,
    rules: RangeRules = domain.CONSUMPTION_RANGES,
) -> DataFrame:
    """Flag out-of-range raw values, and in-range supply hours below the feeder's contract."""

    def build_alert(
        column_name: str, alert_type: str, limit: float | Column
    ) -> dict[str, Column]:
        return dict(
            column_name=F.lit(column_name),
            alert=F.lit(alert_type),
            reported_value=F.col(column_name).cast("double"),
            limit_value=F.lit(limit).cast("double"),
        )

    checks = []
    for name, (min_value, max_value) in get_applicable_rules(reports, rules).items():
        checks.append(
            (F.col(name) < min_value, build_alert(name, "below_minimum", min_value))
        )
        checks.append(
            (F.col(name) > max_value, build_alert(name, "above_maximum", max_value))
        )

    hours_column = "hours_of_supply"
    contracted_hours = F.col("promised_hours")
    below_contract = F.col(hours_column) < contracted_hours
    if hours_column in rules:
        below_contract &= ~out_of_range(hours_column, *rules[hours_column])
    checks.append(
        (below_contract, build_alert(hours_column, "below_contract", contracted_hours))
    )

    enriched = lookup_join(
        nullify_nan(reports), get_contracted_hours(feeders), "feeder_id", "left"
    )
    return run_row_checks(enriched, ["report_id", "received_at"], checks)


class ConsumptionAlerts:
    """A persisted table with one alert per report and column, even if a report is redelivered.

    Alerts are deduplicated against the table itself, so the stream is stateless.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._alerts = BatchTable(spark, f"{folder}/alerts", _LAYOUT)

    def read(self) -> DataFrame:
        return self._alerts.read().select(_LAYOUT.names)

    def start(
        self,
        reports: DataFrame,
        feeders: DataFrame,
        rules: RangeRules = domain.CONSUMPTION_RANGES,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_number: int) -> None:
            batch_id = runner.batch_id(batch_number)
            existing = self._alerts.read_except([batch_id]).filter(
                runner.build_arrival_time_filter(batch)
            )
            alerts = find_alerts(batch, feeders, rules)
            new_alerts = runner.deduplicate_new_rows(
                alerts, existing, ["report_id", "column_name"]
            )
            self._alerts.write(new_alerts, batch_id)

        return runner.start(reports, self.folder, process_batch, trigger_interval)
