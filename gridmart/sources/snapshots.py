"""Versioned Parquet tables that remain readable during updates."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridmart.sources import storage
from gridmart.sources.tables import inline_table


@dataclass(frozen=True, eq=False)
class SnapshotTable:
    """A copy-on-write table stored in `version=<n>` folders. Concurrent writers are not supported.

    Readers ignore uncommitted versions, so an interrupted update leaves the table unchanged.
    `section` is an optional partition expression: a low-cardinality integer derived from the
    table's key, such as a year. When set, each version contains only the changed partitions.
    A partition must never become empty.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    section: Column | None = None

    def read(self) -> DataFrame:
        return _read_parquet(self.spark, self.schema, self.current_folders())

    def update(
        self,
        changes: DataFrame,
        merge_func: Callable[[DataFrame, DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Write `merge_func(current, changes)` as a new version, reading only affected partitions.

        Passing monotonically increasing `version` numbers applies each update exactly once.
        """
        latest_version = max(self._complete_versions(), default=-1)
        if version is not None and version <= latest_version:
            return
        target_path = f"{self.folder}/version={latest_version + 1 if version is None else version}"
        if self.section is None:
            storage.overwrite_folder(
                merge_func(self.read(), changes).select(self.schema.names), target_path
            )
            return
        folders = self.current_folders()
        if folders:
            affected_partitions = {
                row[0] for row in changes.select(self.section).distinct().collect()
            }
            folders = [
                folder
                for folder in folders
                if _parse_folder_number(folder) in affected_partitions
            ]
        merged_df = merge_func(_read_parquet(self.spark, self.schema, folders), changes)
        output_df = merged_df.select(*self.schema.names, self.section.alias("section"))
        storage.overwrite_folder(output_df, target_path, partition_by=("section",))

    def current_folders(self) -> list[str]:
        """Return the folders in the current snapshot. A retention job may expire all other data."""
        committed = self._complete_versions()
        if self.section is None:
            return [committed[max(committed)]] if committed else []
        latest_by_partition = {}
        for folder in storage.glob_paths(
            self.spark, f"{self.folder}/version=*/section=*"
        ):
            version = _parse_folder_number(folder.rpartition("/")[0])
            partition = _parse_folder_number(folder)
            if version in committed:
                latest_by_partition[partition] = max(
                    latest_by_partition.get(partition, ()), (version, folder)
                )
        return [folder for _, folder in latest_by_partition.values()]

    def _complete_versions(self) -> dict[int, str]:
        return _list_committed_folders(self.spark, f"{self.folder}/version")


@dataclass(frozen=True, eq=False)
class ChangeLogTable:
    """A merge-on-read table stored as the latest `base=<n>` and subsequent `change=<n>` folders.

    `combine` reduces rows to one per key and must be insensitive to row order and duplicates. Each
    update writes only its changes; every `compact_every` updates, the table is compacted into a
    new base. Readers ignore uncommitted folders. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]
    compact_every: int = 16

    def read(self) -> DataFrame:
        folders = self.current_folders()
        df = _read_parquet(self.spark, self.schema, folders)
        return self.combine(df) if len(folders) > 1 else df

    def update(self, changes: DataFrame) -> None:
        folders, prefix = self.current_folders(), "change"
        if len(folders) >= self.compact_every:
            changes = changes.unionByName(
                _read_parquet(self.spark, self.schema, folders)
            )
            prefix = "base"
        next_version = max(map(_parse_folder_number, folders), default=-1) + 1
        storage.overwrite_folder(
            self.combine(changes), f"{self.folder}/{prefix}={next_version}"
        )

    def current_folders(self) -> list[str]:
        """Return the folders in the current snapshot. A retention job may expire all other data."""
        base_folders = _list_committed_folders(self.spark, f"{self.folder}/base")
        folders = base_folders | _list_committed_folders(
            self.spark, f"{self.folder}/change"
        )
        return [
            folder
            for version, folder in folders.items()
            if version >= max(base_folders, default=0)
        ]


def _list_committed_folders(spark: SparkSession, prefix: str) -> dict[int, str]:
    markers = storage.glob_paths(spark, f"{prefix}=*/_SUCCESS")
    folders = [marker.rpartition("/")[0] for marker in markers]
    return {_parse_folder_number(folder): folder for folder in folders}


def _read_parquet(
    spark: SparkSession, schema: StructType, folders: Collection[str]
) -> DataFrame:
    if not folders:
        return inline_table(spark, [], schema)
    return spark.read.schema(schema).parquet(*folders)


def _parse_folder_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])
