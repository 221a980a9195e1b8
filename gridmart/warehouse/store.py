"""Warehouse storage: Parquet tables and their quarantine tables under one root directory."""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from gridmart import domain
from gridmart.operators.constraints import conform_to_schema
from gridmart.session import map_concurrently, splits_of_at_most, run_concurrently
from gridmart.sources.batches import (
    BATCH_ID,
    BatchTable,
    cluster_by_batch,
    compute_content_id,
)
from gridmart.sources.layouts import DISCOS, extend_schema
from gridmart.sources.tables import inline_table
from gridmart.warehouse import dimensions, model, publishing
from gridmart.warehouse.star import REASON, StarSchema

log = logging.getLogger(__name__)

# Facts recovered from the quarantine of batch `b` are stored as batch `b~<suffix>`.
RECOVERY_BATCH_MARKER = "~"

# Each task sorts its facts in memory, where they take roughly ten times their on-disk size.
SORTED_SPLIT_BYTES = 32 * 2**20


class BatchConflictError(RuntimeError):
    """Raised when a load would hide or duplicate rows written by an earlier load."""


class Warehouse(StarSchema):
    """A stored star schema with idempotent, resumable operations. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark)
        self.location = location.rstrip("/")

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open a warehouse, raising if it is missing so a mistyped location doesn't look empty."""
        warehouse = cls(spark, location)
        if not warehouse.stored(model.DIM_TARIFF_BAND).batch_ids():
            raise FileNotFoundError(f"There is no warehouse at {location}.")
        return warehouse

    def table(self, table: model.Table) -> DataFrame:
        """Read a stored table. Fact tables include the `batch_id` and `fact_year` columns."""
        df = self.stored(table).read()
        return df if isinstance(table, model.Fact) else df.drop(BATCH_ID)

    def stored(self, table: model.Table) -> BatchTable:
        path = f"{self.location}/{table.name}"
        if isinstance(table, model.Fact):
            return BatchTable(
                self.spark, path, table.schema, model.FACT_YEAR, table.key
            )
        return BatchTable(self.spark, path, table.schema)

    def quarantine(self, name: str, schema: StructType) -> BatchTable:
        """Return the quarantine table, which holds complete rejected rows plus their `reason`."""
        quarantine_schema = extend_schema(schema, **{REASON: StringType()})
        return BatchTable(
            self.spark, f"{self.location}/quarantine/{name}", quarantine_schema
        )

    def rejects(self, fact: model.Fact) -> BatchTable:
        return self.quarantine(fact.feed.name, fact.feed.clean)

    def create(self, tables: Collection[model.Table] = model.TABLES) -> None:
        """Create any missing tables and insert any missing seed rows."""

        def create_table(table: model.Table) -> None:
            if table in dimensions.SEEDS:
                seeds = dimensions.build_seed_members(self.spark, table)
                self.add_members(table, seeds, [dimensions.SERIAL])
            else:
                self.stored(table).create()

        map_concurrently(self.spark, create_table, tables)

    def prepare(self, discos: DataFrame | None = None) -> "Warehouse":
        """Create the warehouse and populate its dimensions so that facts can be loaded."""
        if discos is None:
            discos = inline_table(self.spark, [], DISCOS)
        run_concurrently(
            self.spark,
            lambda: self.add_days(domain.CALENDAR_START, domain.CALENDAR_END),
            lambda: self.add_discos(discos),
            lambda: self.create(set(model.TABLES) - {model.DIM_DATE, model.DIM_DISCO}),
        )
        return self

    def publish(self, schema: str | None = None) -> None:
        """Register the tables and views in the catalog, by default in the current schema.

        Any session sharing the catalog can then query them by name and see all completed loads.
        """
        tables = {table.name: self.stored(table) for table in model.TABLES}
        schema = schema or self.spark.catalog.currentDatabase()
        publishing.publish(self.spark, self.location, tables, schema)

    def add_days(self, start_date: date, end_date: date) -> None:
        dates = dimensions.build_calendar(self.spark, start_date, end_date)
        self.add_members(model.DIM_DATE, dates, [dimensions.SERIAL])

    def add_discos(self, discos: DataFrame) -> None:
        self.add_members(model.DIM_DISCO, discos, ["disco_name"])

    def add_members(
        self, dimension: model.Dimension, members: DataFrame, order: Sequence[str]
    ) -> None:
        """Insert members with new natural keys, assigning the next surrogate keys in `order`.

        `members` must have one row per natural key. Existing rows and their keys never change.
        """
        target, max_key = self.stored(dimension), 0
        target.finish_moves()
        if target.batch_ids():
            members = members.join(
                self.members(dimension), dimension.natural_key.name, "left_anti"
            )
            if members.isEmpty():
                return
            max_key = target.read().agg(F.max(dimension.key)).first()[0] or 0
        target.write(
            dimensions.assign_surrogate_keys(members, dimension, order, max_key),
            f"after-{max_key}",
        )
        publishing.refresh_table(self.spark, self.location, dimension.name)

    def batches(self, fact: model.Fact) -> set[str]:
        """Return the batch ids in the fact table or its quarantine, without recovery suffixes."""
        tables = self.stored(fact), self.rejects(fact)
        for table in tables:
            table.finish_moves()
        return {
            name.partition(RECOVERY_BATCH_MARKER)[0]
            for table in tables
            for name in table.batch_ids()
        }

    def finished(self, fact: model.Fact) -> dict[str, str]:
        """Return the content id of each batch whose `load` completed."""
        return self.stored(fact).notes("content")

    def load(
        self,
        fact: model.Fact,
        clean: DataFrame,
        batch_id: str,
        replace_all: bool = False,
        content: str | None = None,
    ) -> None:
        """Append cleaned reports as one batch, or overwrite all batches if `replace_all` is set.

        Rerunning a completed load is a no-op. Reusing its batch id for different rows raises
        `BatchConflictError`, unless `replace_all` is set. `content` is the result of
        `compute_content_id` for the reports, if already known.
        """
        target = self.stored(fact)
        other_batches = self.batches(fact) - {batch_id}
        superseded = other_batches if replace_all else set()
        if (loaded_content_id := self.finished(fact).get(batch_id)) and not superseded:
            if loaded_content_id == (content or compute_content_id(clean)):
                log.info("%s already holds batch %s", fact.name, batch_id)
                return
            if not replace_all:
                raise BatchConflictError(
                    f"{fact.name} holds other rows as batch {batch_id}."
                )
        batch = clean.withColumn(BATCH_ID, F.lit(batch_id))
        content, _ = run_concurrently(
            self.spark,
            lambda: content or compute_content_id(clean),
            lambda: self.reload(fact, batch, [batch_id], superseded),
        )
        target.note(batch_id, "content", content)

    def reload(
        self,
        fact: model.Fact,
        clean: DataFrame,
        batch_ids: Collection[str],
        superseded: Collection[str] = (),
    ) -> None:
        """Load cleaned reports by `batch_id`, replacing `batch_ids` and the superseded batches.

        Each report is written to either the fact table or its quarantine table.
        """
        if any(RECOVERY_BATCH_MARKER in batch_id for batch_id in batch_ids):
            raise ValueError(
                f"A batch id can't hold {RECOVERY_BATCH_MARKER}, which marks recovered facts."
            )
        target = self.stored(fact)
        replaced_ids = {*batch_ids, *superseded}
        target.finish_moves()
        stale_ids = [
            name
            for name in target.batch_ids()
            if name.split(RECOVERY_BATCH_MARKER)[0] in replaced_ids
        ]
        validated = self.judge(fact, clean, self.kept(fact, stale_ids))
        rejected = cluster_by_batch(validated.filter(F.isnotnull(REASON)), batch_ids)
        run_concurrently(
            self.spark,
            lambda: self.rejects(fact).replace(rejected, replaced_ids),
            lambda: self.store_facts(fact, validated, batch_ids, stale_ids),
        )

    def store_facts(
        self,
        fact: model.Fact,
        validated: DataFrame,
        batch_ids: Collection[str],
        stale_ids: Collection[str] = (),
    ) -> None:
        """Write the reports that passed validation to their batches in the fact table.

        Surrogate keys increase across loads and are never reused. Gaps let each task generate
        keys independently. Files are partitioned by year and sorted by date and sender, enabling
        partition pruning and row group skipping. Small input splits keep the sort from spilling.
        """
        target = self.stored(fact)
        generated = {
            fact.key: F.monotonically_increasing_id() + target.last_key() + 1,
            "created_at": F.localtimestamp(),
            model.FACT_YEAR: F.year(fact.date.source),
        }
        accepted = cluster_by_batch(
            validated.filter(F.isnull(REASON)), batch_ids
        ).withColumns(generated)
        facts = conform_to_schema(
            accepted, fact.fields, keep=[BATCH_ID, model.FACT_YEAR]
        )
        sort_by = (fact.date.dimension.key, fact.sender.dimension.key)
        with splits_of_at_most(facts.sparkSession, SORTED_SPLIT_BYTES):
            target.replace(facts, {*batch_ids, *stale_ids}, sort_by)
        publishing.refresh_table(self.spark, self.location, fact.name)

    def kept(self, fact: model.Fact, replaced_ids: Collection[str]) -> DataFrame | None:
        """Read the facts outside the replaced batches, or return None if no other batch exists."""
        table = self.stored(fact)
        return (
            table.read_except(replaced_ids)
            if set(table.batch_ids()) - set(replaced_ids)
            else None
        )
