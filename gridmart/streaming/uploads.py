"""Streaming ingestion of uploaded CSV files, deduplicated by content."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType
from pyspark.sql.streaming import StreamingQuery

from gridmart.operators.frames import alias_columns, union_all
from gridmart.operators.joins import broadcast_if_small, broadcast_or_rebalance
from gridmart.plans import intake
from gridmart.session import cached, map_concurrently
from gridmart.sources import layouts, uploads
from gridmart.sources.batches import BATCH_ID, BatchTable
from gridmart.streaming import runner

LOADED = "loaded"
DUPLICATE = "repeat"

_LEDGER_SCHEMA = layouts.build_schema(
    file_id=LongType(),
    dataset=StringType(),
    status=StringType(),
    first_file_id=LongType(),
    records_loaded=LongType(),
    digest=StringType(),
)


def watch_landing_folder(
    spark: SparkSession, folder: str, max_batch_bytes: int = runner.MAX_BATCH_BYTES
) -> DataFrame:
    """Stream files matching `<folder>/<dataset>/*.csv` with the `csv_files` table schema."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxBytesPerTrigger", max_batch_bytes)
        .load(f"{folder}/*/*.csv")
    )
    path_parts = F.split("path", "/")
    return files.select(
        alias_columns(
            file_id=F.xxhash64("path"),
            dataset=F.element_at(path_parts, -2),
            file_name=F.element_at(path_parts, -1),
            received_at=F.col("modificationTime").cast("timestamp_ntz"),
            content=F.col("content").cast("string"),
        )
    )


class FileIntake:
    """Loads files into per-dataset typed and quarantine tables, logging each status in a ledger."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.ledger = BatchTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def records(self, feed: layouts.Feed) -> BatchTable:
        schema = StructType([_LEDGER_SCHEMA["file_id"], *feed.plain])
        return BatchTable(self.spark, f"{self.folder}/{feed.name}", schema)

    def quarantine(self, feed: layouts.Feed) -> BatchTable:
        folder = f"{self.folder}/quarantine/{feed.name}"
        return BatchTable(self.spark, folder, intake.QUARANTINE_SCHEMA)

    def read(self) -> DataFrame:
        return self.ledger.read().drop("digest", BATCH_ID)

    def start(
        self, files: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        feed_files = files.filter(
            F.col("dataset").isin([feed.name for feed in layouts.FEEDS])
        )
        return runner.start(feed_files, self.folder, self._take_in, trigger_interval)

    def _take_in(self, files: DataFrame, batch_number: int) -> None:
        """Write a batch's records, then log each file's status and loaded count in the ledger."""
        batch_id = runner.batch_id(batch_number)
        with cached(self._verdicts(files, batch_id)) as file_statuses:
            # Populate the cache so its size is known and the join can avoid shuffling file content.
            file_statuses.count()
            duplicate_ids = file_statuses.filter(F.col("status") == DUPLICATE).select(
                "file_id"
            )
            new_files = files.join(
                broadcast_if_small(duplicate_ids), "file_id", "left_anti"
            )
            write_feed = partial(self._store_records, new_files, batch_id)
            counts = union_all(map_concurrently(self.spark, write_feed, layouts.FEEDS))
            entries = file_statuses.join(counts, "file_id", "left").fillna(
                0, "records_loaded"
            )
            self.ledger.write(entries, batch_id)

    def _store_records(
        self, files: DataFrame, batch_id: str, feed: layouts.Feed
    ) -> DataFrame:
        """Write one dataset's valid and rejected records, and return the loaded count per file."""
        records_table = self.records(feed)
        with cached(uploads.parse_uploads(files, feed).drop("header")) as parsed:
            records_table.write(intake.get_valid_records(parsed, feed), batch_id)
            self.quarantine(feed).write(intake.get_rejected_records(parsed), batch_id)
        loaded_records = records_table.read().filter(F.col(BATCH_ID) == batch_id)
        return loaded_records.groupBy("file_id").agg(
            F.count("*").alias("records_loaded")
        )

    def _verdicts(self, files: DataFrame, batch_id: str) -> DataFrame:
        """Assign file statuses, finding duplicates by SHA-256 digest to avoid shuffling content."""
        dedup_keys = ["dataset", "digest"]
        content = F.col("content")
        file_metadata = files.select(
            "file_id",
            "dataset",
            "received_at",
            *alias_columns(
                digest=F.sha2(content, 256), is_readable=uploads.is_readable(content)
            ),
        )
        # Ledger rows have a null `received_at` after the union, so they sort before all new files.
        loaded_files = self.ledger.read_except([batch_id]).filter(
            F.col("status") == LOADED
        )
        earliest_id = F.min_by("file_id", F.struct("received_at", "file_id")).alias(
            "earliest"
        )
        first_uploads = (
            union_all([file_metadata, loaded_files])
            .groupBy(dedup_keys)
            .agg(earliest_id)
        )
        is_duplicate = F.col("is_readable") & (F.col("earliest") != F.col("file_id"))
        status = F.when(is_duplicate, DUPLICATE).when(F.col("is_readable"), LOADED)
        return file_metadata.join(
            broadcast_or_rebalance(first_uploads), dedup_keys, "left"
        ).select(
            "file_id",
            *dedup_keys,
            status.otherwise(uploads.UNREADABLE).alias("status"),
            F.when(is_duplicate, F.col("earliest")).alias("first_file_id"),
        )
