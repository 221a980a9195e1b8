"""Parquet tables partitioned by batch ID, so rewriting a batch overwrites only its partition."""

import json
import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType, StringType, StructType

from gridmart.sources import storage
from gridmart.sources.layouts import extend_schema
from gridmart.sources.tables import inline_table

BATCH_ID = "batch_id"

# Empty placeholder batch that lets any Parquet reader infer a new table's schema.
_SCHEMA_BATCH = "_schema"
# Lists the batches in a staged write. Written only after all data files are complete.
_JOURNAL_FILE = "_batches.json"


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by `batch_id` and optionally by the small integer column `section`.

    Data is written to `_staged` and committed by rename, so readers never see a partial batch and
    a failed write leaves the table unchanged. Overwritten data is moved to `_replaced` for a
    retention job to expire, rather than deleted. Concurrent writers are not supported.

    If the table has an integer `key`, each write records its high-water mark before committing.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    section: str | None = None
    key: str | None = None

    @property
    def stored_schema(self) -> StructType:
        """The declared schema followed by the partition columns."""
        subpartition_types = dict.fromkeys(self._sections, ShortType())
        return extend_schema(
            self.schema, **{BATCH_ID: StringType()}, **subpartition_types
        )

    def create(self) -> None:
        """Create the table if it does not exist."""
        if not storage.exists(self.spark, f"{self.folder}/{BATCH_ID}=*"):
            path_parts = [
                self.batch_folder(_SCHEMA_BATCH),
                *(f"{name}=0" for name in self._sections),
            ]
            inline_table(self.spark, [], self.schema).write.parquet(
                "/".join(path_parts)
            )

    def read(self) -> DataFrame:
        """Return all rows with their `batch_id`, or an empty DataFrame if the table is missing."""
        if not storage.exists(self.spark, self.folder):
            return inline_table(self.spark, [], self.stored_schema)
        df = self._scan(self.folder)
        for staging_path, pending_ids in self._unfinished_moves():
            df = df.filter(~F.col(BATCH_ID).isin(pending_ids)).union(
                self._scan(staging_path)
            )
        return df

    def read_except(self, batch_ids: Collection[str]) -> DataFrame:
        """Read the table excluding the given batches. Partition pruning skips their files."""
        return self.read().filter(~F.col(BATCH_ID).isin(*batch_ids))

    def batch_ids(self) -> list[str]:
        return sorted(self._batches_in(self.folder) - {_SCHEMA_BATCH})

    def batch_folder(self, batch_id: str) -> str:
        if not re.fullmatch(r"[\w.~-]+", batch_id, re.ASCII):
            raise ValueError(
                f"A batch id holds only letters, digits and _.~-, not {batch_id!r}."
            )
        return f"{self.folder}/{BATCH_ID}={batch_id}"

    def note(self, batch_id: str, label: str, value: object) -> None:
        """Store batch metadata as a marker file that persists until the batch is overwritten."""
        storage.write_text(
            self.spark, f"{self.batch_folder(batch_id)}/_{label}-{value}", ""
        )

    def notes(self, label: str) -> dict[str, str]:
        """Return each batch's metadata value for `label`, using a single file listing."""
        paths = storage.glob_paths(self.spark, f"{self.folder}/{BATCH_ID}=*/_{label}-*")
        return dict(path.rpartition("=")[2].split(f"/_{label}-") for path in paths)

    def last_key(self) -> int:
        """Return the highest key ever written, including overwritten batches, or 0 if none."""
        if markers := storage.glob_paths(self.spark, f"{self.folder}/_last_key/[0-9]*"):
            return max(int(marker.rpartition("/")[2]) for marker in markers)
        return self._highest_key_in(self.folder) if self.batch_ids() else 0

    def write(self, df: DataFrame, batch_id: str) -> None:
        """Write `df` as a single batch, overwriting any existing data for `batch_id`."""
        self.replace(df.withColumn(BATCH_ID, F.lit(batch_id)), [batch_id])

    def replace(
        self, df: DataFrame, batch_ids: Collection[str], sort_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the given batches in one job, partitioning `df` by its `batch_id` column.

        Any listed batch with no rows in `df` is truncated.
        """
        target_paths = [self.batch_folder(batch_id) for batch_id in batch_ids]
        is_single_new_batch = len(target_paths) == 1 and not (
            storage.exists(self.spark, *target_paths) or any(self._unfinished_moves())
        )
        partition_by = (
            self._sections if is_single_new_batch else [BATCH_ID, *self._sections]
        )
        df = df.select(*self.schema.names, *partition_by)
        if sort_columns := [*partition_by, *sort_by]:
            df = df.sortWithinPartitions(sort_columns)
        staging_path = f"{self.folder}/_staged/{uuid.uuid4().hex}"
        df.write.options(**storage.COMPACT_PARQUET_OPTIONS).parquet(
            staging_path, partitionBy=partition_by or None
        )
        if self.key and (max_key := self._highest_key_in(staging_path)):
            if not storage.exists(
                self.spark, marker := f"{self.folder}/_last_key/{max_key}"
            ):
                storage.write_text(self.spark, marker, "")
        if is_single_new_batch:
            storage.move(self.spark, staging_path, *target_paths)
            return
        self.finish_moves()
        staged_ids = self._batches_in(staging_path)
        journal = {batch_id: batch_id in staged_ids for batch_id in batch_ids}
        storage.write_text(
            self.spark, f"{staging_path}/{_JOURNAL_FILE}", json.dumps(journal)
        )
        self.finish_moves()

    def finish_moves(self) -> None:
        """Move fully staged batches into place, including any left by an interrupted job."""
        for staging_path, pending_ids in self._unfinished_moves():
            for batch_id in pending_ids:
                live_path = self.batch_folder(batch_id)
                name = f"{BATCH_ID}={batch_id}"
                for source, target in (
                    (live_path, f"{staging_path}/_old/{name}"),
                    (f"{staging_path}/{name}", live_path),
                ):
                    if storage.exists(self.spark, source):
                        storage.move(self.spark, source, target)
            storage.move(
                self.spark, staging_path, f"{self.folder}/_replaced/{uuid.uuid4().hex}"
            )

    @property
    def _sections(self) -> list[str]:
        return [self.section] if self.section else []

    def _unfinished_moves(self) -> Iterator[tuple[str, list[str]]]:
        for path in storage.glob_paths(
            self.spark, f"{self.folder}/_staged/*/{_JOURNAL_FILE}"
        ):
            staging_path = path.rpartition("/")[0]
            journal = storage.read_text(self.spark, path)
            staged_ids, has_rows = self._batches_in(staging_path), json.loads(journal)
            yield staging_path, [
                batch
                for batch in has_rows
                if batch in staged_ids or not has_rows[batch]
            ]

    def _highest_key_in(self, folder: str) -> int:
        keys = self.spark.read.schema(StructType([self.schema[self.key]])).parquet(
            folder
        )
        return keys.agg(F.max(self.key)).first()[0] or 0

    def _batches_in(self, folder: str) -> set[str]:
        paths = storage.glob_paths(self.spark, f"{folder}/{BATCH_ID}=*")
        return {path.rpartition("=")[2] for path in paths}

    def _scan(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.stored_schema).parquet(folder)


def cluster_by_batch(df: DataFrame, batch_ids: Collection[str]) -> DataFrame:
    """Rebalance multi-batch data by batch ID to avoid small files. Spark splits skewed batches."""
    return df.hint("rebalance", BATCH_ID) if len(batch_ids) > 1 else df


def collect_batch_ids(df: DataFrame) -> list[str]:
    """Collect the distinct batch IDs in `df`. The result is small, with one ID per load."""
    return sorted(row[BATCH_ID] for row in df.select(BATCH_ID).distinct().collect())


def row_hash(columns: Sequence[str]) -> Column:
    """Hash the column values and their null flags, since `xxhash64` alone skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def compute_content_id(df: DataFrame) -> str:
    """Compute a content-based batch ID that is independent of row order and file layout."""
    df = df.drop(storage.ROW_NUMBER)
    checksum = F.sum(row_hash(df.columns).cast("decimal(38,0)"))
    row_count, checksum = df.agg(F.count("*"), checksum).first()
    return f"{row_count}-{int(checksum or 0) % 2**64:016x}"
