"""Tests for warehouse loads, idempotent reruns, failure recovery and updates."""

import re
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridmart import catalog, crosscheck
from gridmart.operators import joins, versions
from gridmart.plans import backfill, gate, licensing, load, merges, monthly
from gridmart.quality.integrity import check_warehouse
from gridmart.session import splits_of_at_most
from gridmart.sources.batches import BatchTable
from gridmart.sources.tables import read_table
from gridmart.warehouse import model, store
from gridmart.warehouse.live import VirtualStarSchema
from gridmart.warehouse.model import FACT_CONSUMPTION, FACT_OUTAGES
from gridmart.warehouse.store import BatchConflictError, Warehouse
from tests import made_up
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    get_physical_plan,
    collect_rows,
)
from tests.made_up import make_consumption_report, outage_report


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir, tmp_path_factory) -> Warehouse:
    return load.load_tables(
        Warehouse(spark, str(tmp_path_factory.mktemp("loaded"))), awkward_dir
    )


def get_stored_report_ids(warehouse: Warehouse) -> list[int]:
    return sorted(row.report_id for row in warehouse.table(FACT_OUTAGES).collect())


def get_rejected_reports(warehouse: Warehouse) -> list[tuple]:
    return sorted(
        collect_rows(
            warehouse.rejects(FACT_OUTAGES).read().select("report_id", "reason")
        )
    )


def test_date_dimension(warehouse):
    expected = [
        (
            key,
            day.date(),
            day.year,
            day.quarter,
            f"Q{day.quarter} {day.year}",
            day.month,
        )
        + (day.month_name(), day.day, day.day_name(), day.weekday() > 4, day.year)
        for key, day in enumerate(
            pd.date_range("2019", "2025", inclusive="left"), start=1
        )
    ]
    assert_same_rows(warehouse.table(model.DIM_DATE), expected)


def test_table_creation_writes_parquet_schema_and_is_idempotent(
    spark, warehouse, discos
):
    for table in model.TABLES:
        table_df = spark.read.parquet(f"{warehouse.location}/{table.name}")
        assert table_df.drop("batch_id", "fact_year").schema == table.schema
    mtimes_before = get_file_mtimes(warehouse.location)
    warehouse.prepare(discos).create()
    assert get_file_mtimes(warehouse.location) == mtimes_before


@pytest.mark.parametrize("fact", model.FACTS, ids=lambda fact: fact.name)
def test_stored_facts_match_computed_facts_without_data_loss(
    spark, loaded, awkward_dir, fact
):
    computed_df = VirtualStarSchema(spark, awkward_dir).labelled(fact)
    assert_same_rows(loaded.labelled(fact).select(computed_df.columns), computed_df)
    output_ids_df = (
        loaded.table(fact)
        .select("report_id")
        .union(loaded.rejects(fact).read().select("report_id"))
    )
    assert_same_rows(
        output_ids_df,
        read_table(spark, awkward_dir, fact.feed.name).select("report_id"),
    )
    assert loaded.table(fact).where(F.isnull("created_at")).isEmpty()


@pytest.mark.parametrize("name", catalog.REPORTS)
def test_reports_on_stored_warehouse_match_reference(spark, loaded, awkward_dir, name):
    report = catalog.REPORTS[name]
    tables = {"feeders": "feeders", "reports": "consumption"}
    input_tables = [
        table for param, table in tables.items() if catalog.has_parameter(report, param)
    ]
    input_dfs = [read_table(spark, awkward_dir, table) for table in input_tables]
    if crosscheck.has_sql_file(name):
        assert_matches_sql(
            report(loaded, *input_dfs), crosscheck.statement(name), awkward_dir
        )
    else:
        assert_same_rows(report(loaded), report(VirtualStarSchema(spark, awkward_dir)))


def test_integrity_check_has_no_false_positives(loaded):
    violations_df = (
        check_warehouse(loaded).where("violating_rows > 0").drop("rows_checked")
    )
    assert collect_rows(violations_df) == [("dim_disco", "region", "too_long", 1)]


def test_integrity_check_detects_rows_that_bypassed_validation(warehouse, outages):
    warehouse.load(FACT_OUTAGES, outages(outage_report(1)), "proper")
    invalid_df = warehouse.table(FACT_OUTAGES).withColumn("disco_key", F.lit(99))
    warehouse.stored(FACT_OUTAGES).write(invalid_df, "stray")
    violations_df = (
        check_warehouse(warehouse)
        .where("violating_rows > 0")
        .select("column_name", "violation")
    )
    assert dict(collect_rows(violations_df)) == {
        "outage_key": "repeated_key",
        "outage_id": "repeated_key",
        "disco_key": "unknown_key",
        "region": "too_long",
    }


def test_rejected_rows_keep_all_columns_and_first_failure_reason(warehouse, outages):
    overflow_fields = dict(customers_affected=2**31)
    cleaned_df = outages(
        outage_report(1, start_datetime=None, disco="Nobody"),
        outage_report(2, disco="alpha disco", outage_id=None),
        outage_report(3, outage_id=None, severity="S" * 11),
        outage_report(4, severity="S" * 11, **overflow_fields),
        outage_report(5, outage_id="SAME", **overflow_fields),
        *[outage_report(6, outage_id="SAME")] * 2,
    )
    warehouse.load(FACT_OUTAGES, cleaned_df, "monday")
    reasons = [
        "no_date",
        "unknown_disco",
        "missing_value",
        "too_long",
        "overflow",
        "repeated_id",
    ]
    assert get_rejected_reports(warehouse) == list(enumerate(reasons, start=1))
    assert get_stored_report_ids(warehouse) == [6]
    assert_same_rows(
        warehouse.rejects(FACT_OUTAGES).read().select(cleaned_df.columns),
        cleaned_df.distinct(),
    )


def test_stored_outage_takes_precedence_over_late_arriving_duplicate(
    warehouse, outages
):
    warehouse.load(FACT_OUTAGES, outages(outage_report(5, outage_id="SAME")), "first")
    warehouse.load(
        FACT_OUTAGES,
        outages(outage_report(1, outage_id="SAME"), outage_report(2)),
        "second",
    )
    assert get_stored_report_ids(warehouse) == [2, 5]
    assert get_rejected_reports(warehouse) == [(1, "repeated_id")]
    assert warehouse.table(FACT_OUTAGES).select("outage_key").distinct().count() == 2


def test_deduplication_breaks_ties_consistently_across_facts_and_rejects(
    warehouse, outages
):
    null_sort_keys = dict(report_id=None, received_at=None)
    tied_reports = [
        outage_report(n % 5, mwh_lost=float(n)) | null_sort_keys for n in range(60)
    ]
    warehouse.load(FACT_OUTAGES, outages(*tied_reports), "monday")
    facts_df = warehouse.table(FACT_OUTAGES)
    rejects_df = warehouse.rejects(FACT_OUTAGES).read()
    output_df = facts_df.select("mwh_lost").union(rejects_df.select("mwh_lost"))
    assert facts_df.count() == 5
    assert sorted(row.mwh_lost for row in output_df.collect()) == list(range(60))


def test_partial_batch_is_reloaded_and_completed_batch_is_skipped(warehouse, outages):
    cleaned_df = outages(*map(outage_report, range(40)), outage_report(99, disco=None))
    partial_df = cleaned_df.where("report_id < 20").withColumn(
        "batch_id", F.lit("monday")
    )
    warehouse.store_facts(
        FACT_OUTAGES, warehouse.judge(FACT_OUTAGES, partial_df), ["monday"]
    )
    assert len(get_stored_report_ids(warehouse)) == 20

    warehouse.load(FACT_OUTAGES, cleaned_df, "monday")
    assert get_stored_report_ids(warehouse) == list(range(40))
    assert get_rejected_reports(warehouse) == [(99, "unknown_disco")]
    mtimes_before = get_file_mtimes(warehouse.location)
    warehouse.load(FACT_OUTAGES, cleaned_df, "monday")
    assert get_file_mtimes(warehouse.location) == mtimes_before


def test_reloading_a_month_replaces_only_that_month(spark, warehouse, discos):
    def load_months(*reports):
        monthly.load_months(
            warehouse,
            made_up.make_dataframe(spark, "consumption", list(reports)),
            discos,
        )

    march = dict(received_at=datetime(2021, 3, 1))
    load_months(
        make_consumption_report(1),
        make_consumption_report(2, **march),
        make_consumption_report(3, disco="?", **march),
    )
    february_dir = warehouse.stored(FACT_CONSUMPTION).batch_folder("2021-02-01")
    mtimes_before = get_file_mtimes(february_dir)
    rejects = warehouse.rejects(FACT_CONSUMPTION)
    assert collect_rows(rejects.read().select("report_id", "batch_id")) == [
        (3, "2021-03-01")
    ]

    load_months(make_consumption_report(3, **march))
    facts_df = warehouse.table(FACT_CONSUMPTION)
    assert_same_rows(
        facts_df.select("report_id", "batch_id"), [(1, "2021-02-01"), (3, "2021-03-01")]
    )
    assert facts_df.select("consumption_key").distinct().count() == 2
    assert rejects.read().isEmpty()
    assert get_file_mtimes(february_dir) == mtimes_before


def test_extend_calendar_backfills_eligible_rows_exactly_once(warehouse, outages):
    def make_report(year: int, report_id: int, **overrides):
        return outage_report(
            report_id, start_datetime=datetime(year, 1, 1), **overrides
        )

    first_df = outages(
        make_report(2024, 1),
        make_report(2025, 2),
        make_report(2026, 3),
        outage_report(4, start_datetime=None),
    )
    second_df = outages(
        make_report(2025, 5, outage_id="OUT-1"),
        make_report(2025, 6, disco="?"),
        make_report(2025, 7),
    )
    warehouse.load(FACT_OUTAGES, first_df, "first")
    warehouse.load(FACT_OUTAGES, second_df, "second")
    for _ in range(2):
        backfilled_df = backfill.extend_calendar(warehouse, date(2025, 12, 31))
        assert collect_rows(backfilled_df) == [("outages", 2193, date(2025, 1, 1), 2)]
        assert get_stored_report_ids(warehouse) == [1, 2, 7]
        assert get_rejected_reports(warehouse) == [
            (3, "no_date"),
            (4, "no_date"),
            (5, "repeated_id"),
            (6, "unknown_disco"),
        ]
    assert warehouse.table(model.DIM_DATE).agg(
        F.count("*"), F.max("date_key")
    ).first() == (2557, 2557)
    assert warehouse.table(FACT_OUTAGES).select("outage_key").distinct().count() == 3

    warehouse.reload(
        FACT_OUTAGES, first_df.withColumn("batch_id", F.lit("first")), ["first"]
    )
    assert get_stored_report_ids(warehouse) == [1, 2, 7]


def test_backfill_interrupted_before_quarantine_update_creates_no_duplicates(
    warehouse, outages
):
    class FailingWarehouse(Warehouse):
        def store_facts(self, *args):
            super().store_facts(*args)
            raise InterruptedError

    warehouse.load(
        FACT_OUTAGES,
        outages(outage_report(1, start_datetime=datetime(2025, 1, 1))),
        "first",
    )
    with pytest.raises(InterruptedError):
        backfill.extend_calendar(
            FailingWarehouse(warehouse.spark, warehouse.location), date(2025, 12, 31)
        )
    backfill.extend_calendar(warehouse, date(2025, 12, 31))
    assert (get_stored_report_ids(warehouse), get_rejected_reports(warehouse)) == (
        [1],
        [],
    )


def test_apply_filings_is_idempotent(spark, warehouse, awkward_dir):
    filings_df = read_table(spark, awkward_dir, "disco_filings")
    quarantine = warehouse.quarantine("disco_filings", filings_df.schema)
    licensing.apply_filings(warehouse, filings_df)
    dim_mtimes = get_file_mtimes(f"{warehouse.location}/dim_disco")
    rejected_rows = collect_rows(quarantine.read())
    assert {row[-2] for row in rejected_rows} == {"missing_value", "too_long"}
    for replay_df in (filings_df, filings_df.where("filing_id > 5")):
        licensing.apply_filings(warehouse, replay_df)
    assert get_file_mtimes(f"{warehouse.location}/dim_disco") == dim_mtimes
    assert_same_rows(quarantine.read(), rejected_rows)


@pytest.mark.parametrize("table", [merges.outage_status, merges.consumption_figures])
def test_merges_are_idempotent_and_independent_of_batch_order(
    spark, awkward_dir, tmp_path, table
):
    bulk_table = table(spark, str(tmp_path / "a"))
    incremental_table = table(spark, str(tmp_path / "b"))
    reports_df = read_table(spark, awkward_dir, bulk_table.feed.name)
    bulk_table.merge(reports_df, "all")
    for batch_index in (2, 0, 2, 1):
        incremental_table.merge(
            reports_df.where(F.col("report_id") % 3 == batch_index), str(batch_index)
        )
    assert_same_rows(incremental_table.read(), bulk_table.read())
    null_key_count = (
        reports_df.select(*bulk_table.key.values()).toPandas().isna().any(axis=1).sum()
    )
    assert incremental_table.quarantine.read().count() == null_key_count > 0


def test_quality_gate_stages_deliveries_all_or_nothing(
    spark, warehouse, outages, tmp_path
):
    def make_report(day: int, report_id: int, **overrides):
        return outage_report(report_id, received_at=datetime(2021, 1, day), **overrides)

    cleaned_df = outages(
        *(make_report(1, 1), make_report(1, 2), make_report(1, 3, start_datetime=None)),
        *(
            make_report(2, 4),
            make_report(2, 5, mwh_lost=1e9),
            make_report(2, 6, disco="Alpho DisCo"),
        ),
        *(make_report(3, 7), make_report(3, 8, outage_id="OUT-7")),
    )
    results_df = gate.stage_deliveries(
        warehouse, {FACT_OUTAGES: cleaned_df}, str(tmp_path / "staging")
    )
    assert_same_rows(
        results_df.select("row_count", "bad_rows"), [(2, 0), (2, 1), (1, 0), (2, 2)]
    )
    staged_df = spark.read.parquet(str(tmp_path / "staging" / "outages"))
    assert_same_rows(staged_df, cleaned_df.where("report_id IN (1, 2, 6)"))


def test_small_merge_writes_only_incoming_rows(spark, tmp_path):
    status = merges.outage_status(spark, str(tmp_path))
    status.merge(
        made_up.make_dataframe(spark, "outages", list(map(outage_report, range(500)))),
        "history",
    )
    existing_files = set(get_file_mtimes(tmp_path))
    status.merge(
        made_up.make_dataframe(
            spark, "outages", [outage_report(900, outage_id="OUT-1")]
        ),
        "late",
    )
    new_files = get_file_mtimes(tmp_path / "current").keys() - existing_files
    assert (
        spark.read.parquet(
            *(str(p) for p in new_files if p.suffix == ".parquet")
        ).count()
        == 1
    )
    assert collect_rows(status.read().agg(F.count("*"), F.max("report_id"))) == [
        (500, 900)
    ]


def test_conflicting_batch_is_rejected_unless_replace_all_is_set(warehouse, outages):
    warehouse.load(FACT_OUTAGES, outages(outage_report(1)), "monday")
    warehouse.load(
        FACT_OUTAGES, outages(outage_report(2), outage_report(3, disco="?")), "tuesday"
    )
    previous_max_key = warehouse.table(FACT_OUTAGES).agg(F.max("outage_key")).first()[0]
    corrected_df = outages(outage_report(2), outage_report(4))
    with pytest.raises(BatchConflictError, match="other rows as batch monday"):
        warehouse.load(FACT_OUTAGES, corrected_df, "monday")
    assert get_stored_report_ids(warehouse) == [1, 2]

    warehouse.load(FACT_OUTAGES, corrected_df, "monday", replace_all=True)
    assert (get_stored_report_ids(warehouse), get_rejected_reports(warehouse)) == (
        [2, 4],
        [],
    )
    assert (
        warehouse.table(FACT_OUTAGES).agg(F.min("outage_key")).first()[0]
        > previous_max_key
    )


def test_quarantine_write_failure_causes_no_data_loss(warehouse, outages, monkeypatch):
    def failing_replace(table, df, *args, original_replace=BatchTable.replace):
        if "quarantine" in table.folder:
            df = df.withColumn("reason", F.raise_error("disk full").cast("string"))
        original_replace(table, df, *args)

    out_of_range = (
        outage_report(year, start_datetime=datetime(year, 1, 1))
        for year in (2025, 2026)
    )
    warehouse.load(FACT_OUTAGES, outages(*out_of_range), "first")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(BatchTable, "replace", failing_replace)
        backfill.extend_calendar(warehouse, date(2025, 12, 31))
    backfill.extend_calendar(warehouse, date(2025, 12, 31))
    assert (get_stored_report_ids(warehouse), get_rejected_reports(warehouse)) == (
        [2025],
        [(2026, "no_date")],
    )


def test_validation_shuffles_full_rows_at_most_once(
    warehouse, outages, configure, monkeypatch
):
    def count_shuffles() -> int:
        validated_df = warehouse.judge(FACT_OUTAGES, outages(*[outage_report(1)] * 2))
        return len(re.findall(r"\bExchange", get_physical_plan(validated_df)))

    assert count_shuffles() == 0
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    # One shuffle for the full rows and one for the duplicate IDs.
    assert count_shuffles() == 2


def test_rows_are_not_shuffled_when_duplicate_ids_exceed_broadcast_limit(
    warehouse, outages, configure, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 2000)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    validated_df = warehouse.judge(
        FACT_OUTAGES, outages(*[*map(outage_report, range(1000))] * 2)
    )
    assert not re.search(r"\bExchange", get_physical_plan(validated_df))
    expected = [
        (report_id, reason)
        for report_id in range(1000)
        for reason in (None, "repeated_id")
    ]
    assert_same_rows(validated_df.select("report_id", "reason"), expected)


def test_large_file_sort_is_split_across_tasks(
    spark, warehouse, outages, tmp_path, monkeypatch
):
    validated_df = warehouse.judge(
        FACT_OUTAGES, outages(*map(outage_report, range(2000)))
    )
    validated_df.coalesce(1).write.option("parquet.block.size", 8000).parquet(
        f"{tmp_path}/judged"
    )
    batch_df = spark.read.parquet(f"{tmp_path}/judged").withColumn(
        "batch_id", F.lit("all")
    )
    monkeypatch.setattr(store, "SORTED_SPLIT_BYTES", 16_000, raising=False)
    warehouse.store_facts(FACT_OUTAGES, batch_df, ["all"])
    rows_per_file_df = (
        warehouse.table(FACT_OUTAGES).groupBy("_metadata.file_path").count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 1000
    assert get_stored_report_ids(warehouse) == list(range(2000))


@pytest.mark.parametrize(
    "usual, lowered", [("1GB", "4096"), ("2k", "2048"), ("5000b", "4096")]
)
def test_split_size_is_restored_after_overlapping_loads(
    spark, configure, usual, lowered
):
    config_key = "spark.sql.files.maxPartitionBytes"
    configure({config_key: usual})
    first_context = splits_of_at_most(spark, 4096)
    first_context.__enter__()
    with splits_of_at_most(spark, 4096):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == lowered
    assert spark.conf.get(config_key) == usual


def test_tables_load_without_materialization_and_can_be_backfilled(
    spark, tmp_path, monkeypatch
):
    reports = [
        outage_report(1),
        outage_report(2, start_datetime=datetime(2025, 1, 1)),
    ] * 2
    data_dir = made_up.write_tables(tmp_path, outages=reports, discos=made_up.discos())
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with monkeypatch.context() as patch:
        patch.delattr(versions, "materialize")
        load.load_tables(warehouse, data_dir, [FACT_OUTAGES])
    assert get_rejected_reports(warehouse) == [
        (1, "repeated_id"),
        (2, "no_date"),
        (2, "no_date"),
    ]
    backfill.extend_calendar(warehouse, date(2025, 12, 31))
    assert get_stored_report_ids(warehouse) == [1, 2]
    assert get_rejected_reports(warehouse) == [(1, "repeated_id"), (2, "repeated_id")]
