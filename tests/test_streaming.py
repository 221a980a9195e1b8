"""Test that streaming matches batch output across micro-batch boundaries, restarts and replays."""

from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from gridmart import cleaning, crosscheck
from gridmart.operators import versions
from gridmart.sources import layouts, storage
from gridmart.sources.tables import read_table, stream_in_order, stream_table
from gridmart.streaming.alerts import ConsumptionAlerts
from gridmart.streaming.facts import RenewableSummary, start_fact_stream
from gridmart.streaming.incidents import OpenOutages, OutageWindows
from gridmart.streaming.tickets import TicketConfirmations
from gridmart.streaming.uploads import FileIntake, watch_landing_folder
from gridmart.warehouse.model import FACT_OUTAGES
from tests import brute_force, made_up
from tests.comparison import assert_matches_sql, assert_same_rows

NUM_BATCHES = 3


class IncrementalStreamRunner:
    """Feed the edge-case tables to a stream in batches, restarting the query for each batch."""

    def __init__(self, spark, source: str, work_dir: Path):
        self.spark = spark
        self.source = source
        self.folder = work_dir

    def stream(self, table_name: str):
        return stream_table(self.spark, str(self.folder / "landing"), table_name)

    def run(
        self,
        start_query: Callable[[], StreamingQuery],
        *table_names: str,
        order: tuple[str, ...] = (),
    ) -> None:
        for batch_id in range(NUM_BATCHES):
            for name in table_names:
                rows = sorted(
                    brute_force.table(self.source, name),
                    key=lambda row: [row[c] for c in order],
                )
                batch_rows = rows[
                    batch_id
                    * len(rows)
                    // NUM_BATCHES : (batch_id + 1)
                    * len(rows)
                    // NUM_BATCHES
                ]
                table_dir = self.folder / "landing" / f"{name}.parquet"
                table_dir.mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    made_up.make_arrow_table(name, batch_rows),
                    table_dir / f"{batch_id}.parquet",
                )
            start_query().awaitTermination()
            if batch_id == 1:
                self._forget_commit(batch_id)

    def check(self, result_df, query_name: str) -> None:
        assert not result_df.isEmpty()
        assert_matches_sql(result_df, crosscheck.statement(query_name), self.source)

    def _forget_commit(self, batch_id: int) -> None:
        """Delete a checkpoint commit to simulate a crash between a micro-batch's write and commit."""
        (commit_file,) = self.folder.rglob(f"_checkpoint/commits/{batch_id}")
        commit_file.unlink()
        commit_file.with_name(f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def landing(spark, awkward_dir, tmp_path) -> IncrementalStreamRunner:
    return IncrementalStreamRunner(spark, awkward_dir, tmp_path)


def test_outage_load(landing, warehouse):
    def start_query():
        return start_fact_stream(
            warehouse, FACT_OUTAGES, cleaning.clean_outages(landing.stream("outages"))
        )

    landing.run(start_query, "outages", order=layouts.ARRIVAL_ORDER)
    facts_df = warehouse.table(FACT_OUTAGES)
    rejects_df = warehouse.rejects(FACT_OUTAGES).read()
    landing.check(facts_df.select(FACT_OUTAGES.content_columns), "stream_outage_load")
    reports = brute_force.table(landing.source, "outages")
    assert facts_df.select("outage_key").distinct().count() + rejects_df.count() == len(
        reports
    )


def test_renewable_summary(landing, warehouse):
    summary = RenewableSummary(warehouse)
    landing.run(
        lambda: summary.start(cleaning.clean_renewable(landing.stream("renewable"))),
        "renewable",
    )
    landing.check(summary.read(), "stream_renewable_summary")


def test_outage_windows(spark, landing, discos, tmp_path):
    windows = OutageWindows(spark, str(tmp_path / "out"))
    landing.run(lambda: windows.start(landing.stream("outages"), discos), "outages")
    landing.check(windows.read(), "stream_outage_windows")


def test_outage_windows_count_late_reports_once_without_stream_state(
    spark, discos, tmp_path
):
    windows = OutageWindows(spark, str(tmp_path / "out"))
    table_dir = tmp_path / "outages.parquet"
    table_dir.mkdir()
    for report_id, (hour, severity) in enumerate(
        [(13, "Low"), (7, "Critical"), (8, "Critical")]
    ):
        start = datetime(2021, 5, 2, hour)
        report = made_up.outage_report(
            report_id, outage_id="same", start_datetime=start, severity=severity
        )
        pq.write_table(
            made_up.make_arrow_table("outages", [report]),
            table_dir / f"{report_id}.parquet",
        )
        query = windows.start(stream_table(spark, str(tmp_path), "outages"), discos)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    counts_df = (
        windows.read()
        .orderBy("window_start")
        .select("incident_count", "critical_count")
    )
    assert counts_df.collect() == [(1, 1)] * 4 + [(1, 0)]


def test_open_outages(spark, landing, tmp_path):
    open_outages = OpenOutages(spark, str(tmp_path / "out"))
    landing.run(lambda: open_outages.start(landing.stream("outages")), "outages")
    landing.check(open_outages.read(), "stream_open_outages")


def test_consumption_alerts(spark, landing, tmp_path):
    alerts = ConsumptionAlerts(spark, str(tmp_path / "out"))
    feeders_df = read_table(spark, landing.source, "feeders")
    landing.run(
        lambda: alerts.start(landing.stream("consumption"), feeders_df), "consumption"
    )
    landing.check(alerts.read().drop("received_at"), "stream_consumption_alerts")


def test_ticket_confirmation(spark, landing, tmp_path):
    confirmations = TicketConfirmations(spark, str(tmp_path / "out"))
    sources = ("fault_tickets", "outages")
    landing.run(lambda: confirmations.start(*map(landing.stream, sources)), *sources)
    landing.check(confirmations.read(), "stream_ticket_confirmation")


def test_file_intake(spark, landing, tmp_path):
    intake = FileIntake(spark, str(tmp_path / "out"))
    landing.run(
        lambda: intake.start(landing.stream("csv_files")),
        "csv_files",
        order=("received_at", "file_id"),
    )
    files_by_id = {
        file["file_id"]: file for file in brute_force.table(landing.source, "csv_files")
    }
    expected_statuses = brute_force.expected_file_statuses(list(files_by_id.values()))
    assert {row[2] for row in expected_statuses} == {"loaded", "repeat", "unreadable"}
    assert_same_rows(intake.read(), expected_statuses)
    for feed in layouts.FEEDS:
        processed_files = [
            files_by_id[file_id]
            for file_id, dataset, status, *_ in expected_statuses
            if dataset == feed.name and status != "repeat"
        ]
        uploads = [brute_force.read_upload(file) for file in processed_files]
        assert_same_rows(
            intake.records(feed).read().drop("batch_id"),
            [r for u in uploads for r in u.good],
        )
        expected_quarantine_count = sum(
            upload.ragged + upload.bad_values + (not upload.header)
            for upload in uploads
        )
        assert intake.quarantine(feed).read().count() == expected_quarantine_count


def test_ingests_csv_files_from_landing_folder(spark, tmp_path):
    intake = FileIntake(spark, str(tmp_path / "out"))
    feed_dir = tmp_path / "landing" / "renewable"
    feed_dir.mkdir(parents=True)
    for filename in ("monday.csv", "sent again.csv"):
        (feed_dir / filename).write_text("year,state\n2020,Orbrèn\n", encoding="utf-8")
        intake.start(
            watch_landing_folder(spark, str(feed_dir.parent))
        ).awaitTermination()
    assert_same_rows(
        intake.read().select("status", "records_loaded"), [("loaded", 1), ("repeat", 0)]
    )
    assert_same_rows(
        intake.records(layouts.RENEWABLE).read().select("year", "state"),
        [(2020, "Orbrèn")],
    )


def test_unordered_backlog_loads_in_bounded_batches_in_arrival_order(
    spark, warehouse, awkward_dir
):
    bytes_per_batch = Path(awkward_dir, "outages.parquet").stat().st_size // 2
    reports_df = stream_in_order(
        spark, awkward_dir, "outages", layouts.ARRIVAL_ORDER, bytes_per_batch
    )
    start_fact_stream(
        warehouse, FACT_OUTAGES, cleaning.clean_outages(reports_df)
    ).awaitTermination()
    assert len(warehouse.batches(FACT_OUTAGES)) > 1
    facts_df = warehouse.table(FACT_OUTAGES).select(FACT_OUTAGES.content_columns)
    assert_matches_sql(
        facts_df, crosscheck.statement("stream_outage_load"), awkward_dir
    )


def test_micro_batch_is_materialized_once_and_cleaned_up(
    spark, warehouse, tmp_path, monkeypatch
):
    original_load, calls = warehouse.load, []

    def spy_on_load(fact, reports_df, batch_id):
        calls.append((reports_df.is_cached, reports_df.inputFiles()))
        original_load(fact, reports_df, batch_id)

    monkeypatch.setattr(warehouse, "load", spy_on_load)
    monkeypatch.delattr(versions, "materialize")
    reports = made_up.make_arrow_table(
        "outages", [*map(made_up.outage_report, (1, 1, 2))]
    )
    pq.write_table(reports, tmp_path / "outages.parquet")
    clean_df = cleaning.clean_outages(stream_table(spark, str(tmp_path), "outages"))
    start_fact_stream(warehouse, FACT_OUTAGES, clean_df).awaitTermination()

    ((is_cached, files),) = calls
    assert files and not is_cached
    assert not any(storage.exists(spark, file) for file in files)
    assert_same_rows(warehouse.table(FACT_OUTAGES).select("report_id"), [(1,), (2,)])
    assert_same_rows(warehouse.rejects(FACT_OUTAGES).read().select("report_id"), [(1,)])
