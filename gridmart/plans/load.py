"""Load the star schema from the three cleaned CSV directories or from the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.cleaning import clean_table
from gridmart.functions.numbers import exact_sum
from gridmart.operators.frames import alias_columns, union_all
from gridmart.session import map_concurrently
from gridmart.sources import feeds, layouts
from gridmart.sources.batches import compute_content_id
from gridmart.sources.storage import ROW_NUMBER, materialize, passing_folder
from gridmart.sources.tables import inline_table, read_table
from gridmart.warehouse import model, views
from gridmart.warehouse.star import REASON
from gridmart.warehouse.store import BatchConflictError, Warehouse

# Batch ID for a full load of the input tables.
FULL_HISTORY_BATCH_ID = "history"

APPEND, REPLACE = "append", "replace"


def run_load(
    spark: SparkSession,
    clean_dir: str,
    warehouse_dir: str,
    discos: DataFrame,
    batch_id: str | None = None,
    mode: str | None = None,
) -> DataFrame:
    """Load the cleaned feeds and return the loaded and rejected row counts per warehouse table."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_feeds(warehouse, clean_dir, discos, batch_id, mode)
    return count_table_rows(warehouse)


def load_feeds(
    warehouse: Warehouse,
    clean_dir: str,
    discos: DataFrame,
    batch_id: str | None = None,
    mode: str | None = None,
) -> None:
    """Create missing tables, load dimensions and then facts, and publish tables and views.

    If `batch_id` is omitted, each feed's batch ID is derived from its content. Reloading the same
    rows is then a no-op, even from different files, and an interrupted load is safe to rerun.

    Rows that differ from those already loaded require a `mode`: `APPEND` if the feeds contain only
    new reports (implied by a `batch_id`), or `REPLACE` if they contain the full history. Otherwise
    the load fails before writing anything, because guessing the mode could duplicate the history.
    """
    spark = warehouse.spark
    if mode not in (None, APPEND, REPLACE):
        raise ValueError(f"The mode is {APPEND!r} or {REPLACE!r}, not {mode!r}.")

    def read_batch(
        fact: model.Fact, temp_dir: str
    ) -> tuple[model.Fact, DataFrame, str, bool, str]:
        completed_batches = warehouse.finished(fact)
        # A batch that can only be a rerun or a conflict is read once, so skip materializing it.
        is_rerun_or_conflict = (
            batch_id in completed_batches
            if mode or batch_id
            else bool(completed_batches)
        )
        if is_rerun_or_conflict and mode != REPLACE:
            clean_df = _parse_clean_feed(spark, clean_dir, fact.feed)
        else:
            clean_df = read_clean_feed(spark, clean_dir, fact.feed, temp_dir)
        content_id = compute_content_id(clean_df)
        target_batch_id = batch_id or content_id
        is_additional_batch = warehouse.batches(fact) - {
            target_batch_id
        } and target_batch_id not in warehouse.finished(fact)
        if is_additional_batch and not (mode or batch_id):
            raise BatchConflictError(
                f"{fact.name} already holds other reports. Say whether to {APPEND} or {REPLACE}."
            )
        return fact, clean_df, target_batch_id, mode == REPLACE, content_id

    with passing_folder(spark) as temp_dir:
        batches = map_concurrently(
            spark, lambda fact: read_batch(fact, temp_dir), model.FACTS
        )
        warehouse.prepare(discos)
        map_concurrently(spark, lambda batch: warehouse.load(*batch), batches)
    warehouse.publish()


def read_clean_feed(
    spark: SparkSession,
    clean_dir: str,
    feed: layouts.Feed,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Parse a cleaned CSV feed once and materialize it as a columnar scratch table.

    Adds a `ROW_NUMBER` column so the load can distinguish duplicate rows without a second copy.
    """
    parsed_df = _parse_clean_feed(spark, clean_dir, feed)
    numbered_df = parsed_df.withColumn(ROW_NUMBER, F.monotonically_increasing_id())
    return materialize(numbered_df, feed.name, compact=True, within=scratch_dir)


def _parse_clean_feed(
    spark: SparkSession, clean_dir: str, feed: layouts.Feed
) -> DataFrame:
    source = feeds.locate_feed(spark, clean_dir, feed.name)
    return feeds.read_feed(spark, source, feed.clean, feed.defaults)


def load_tables(
    warehouse: Warehouse, data_dir: str, facts: Sequence[model.Fact] = model.FACTS
) -> Warehouse:
    """Load a new warehouse from the input tables as one batch, without intermediate CSV files."""
    spark = warehouse.spark
    needs_discos = any(fact.sender.dimension is model.DIM_DISCO for fact in facts)
    warehouse.prepare(read_table(spark, data_dir, "discos") if needs_discos else None)

    def load_fact(fact: model.Fact) -> None:
        clean_df = clean_table(spark, data_dir, fact.feed, numbered=bool(fact.unique))
        warehouse.load(fact, clean_df, FULL_HISTORY_BATCH_ID)

    map_concurrently(spark, load_fact, facts)
    return warehouse


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Count the loaded and quarantined rows for each warehouse table."""
    loaded_dfs = {table.name: warehouse.table(table) for table in model.TABLES}
    rejected_dfs = {fact.name: warehouse.rejects(fact).read() for fact in model.FACTS}
    return _count_rows(
        warehouse.spark,
        "table_name",
        rows_loaded=loaded_dfs,
        rows_rejected=rejected_dfs,
    )


def count_surrogate_keys(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct surrogate keys per warehouse table. The two counts must match."""
    key_dfs = {
        table.name: warehouse.table(table).select(table.key) for table in model.TABLES
    }
    distinct_key_dfs = {name: df.distinct() for name, df in key_dfs.items()}
    return _count_rows(
        warehouse.spark, "table_name", row_count=key_dfs, distinct_keys=distinct_key_dfs
    )


def list_published_objects(spark: SparkSession) -> DataFrame:
    """List the warehouse tables and views with their row counts, queried by published name."""
    objects = [(table.name, table.kind, table.key) for table in model.TABLES]
    objects += [(name, "view", None) for name in views.VIEWS]
    counts_df = _count_rows(
        spark, "object_name", row_count={n: spark.table(n) for n, *_ in objects}
    )
    metadata_df = inline_table(
        spark, objects, "object_name string, kind string, key_column string"
    )
    return metadata_df.join(counts_df, "object_name")


def compute_published_totals(spark: SparkSession, schema: str) -> DataFrame:
    """Return the row count of each published object, plus total energy for facts and views."""
    objects = [
        (table.name, table.kind, getattr(table, "energy", None))
        for table in model.TABLES
    ]
    objects += [
        (name, "view", f"total_{view.fact.energy}")
        for name, view in views.VIEWS.items()
    ]
    return union_all(
        spark.table(f"{schema}.{name}").agg(
            *alias_columns(
                object_name=F.lit(name),
                kind=F.lit(kind),
                rows=F.count("*"),
                mwh=exact_sum(energy_col or F.lit(None)),
            )
        )
        for name, kind, energy_col in objects
    )


def get_rejected_reports(warehouse: Warehouse) -> DataFrame:
    """Return each quarantined report with its rejection reason and rejected row count."""
    rejected_df = union_all(
        warehouse.rejects(fact)
        .read()
        .select(F.lit(fact.feed.name).alias("dataset"), "report_id", REASON)
        for fact in model.FACTS
    )
    return rejected_df.groupBy(rejected_df.columns).agg(
        F.count("*").alias("rejected_rows")
    )


def _count_rows(
    spark: SparkSession, name_col: str, **tables_by_metric: dict[str, DataFrame]
) -> DataFrame:
    """Count rows in one aggregation, with a row per table and a column per keyword argument."""
    table_names = {name for tables in tables_by_metric.values() for name in tables}
    indicator_dfs = [
        df.select(alias_columns(**{name_col: F.lit(name), metric: F.lit(True)}))
        for metric, tables in tables_by_metric.items()
        for name, df in tables.items()
    ]
    table_names_df = inline_table(
        spark, [(name,) for name in sorted(table_names)], f"{name_col} string"
    )
    count_exprs = [F.count(metric).alias(metric) for metric in tables_by_metric]
    return (
        union_all([table_names_df, *indicator_dfs]).groupBy(name_col).agg(*count_exprs)
    )
