"""Readers for the regulator's input tables, each a file or directory named `<table>.parquet`."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gridmart import domain
from gridmart.sources import layouts, storage

_BACKLOG_FILE_BYTES = 256 * 2**20
_ROW_NUMBERS_PER_FILE = 2**38


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(layouts.INPUT_TABLES[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_numbered(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, adding a `ROW_NUMBER` derived from each row's file and row index.

    The numbers are deterministic regardless of partitioning, so they need not be materialized.
    Collects one row per file to the driver, which has already listed those files.
    """
    df = read_table(spark, data_dir, name)
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    with_metadata = df.select("*", file_path.alias("_file"), row_index.alias("_place"))
    files = sorted(with_metadata.where(F.col("_place") == 0).select("_file").collect())
    offsets = [(path, i * _ROW_NUMBERS_PER_FILE) for i, (path,) in enumerate(files)]
    offset_lookup = F.broadcast(
        inline_table(spark, offsets, "_file string, _start long")
    )
    row_number = (F.col("_start") + F.col("_place")).alias(storage.ROW_NUMBER)
    return with_metadata.join(offset_lookup, "_file").select(*df.columns, row_number)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a stream, processing files oldest first as they appear."""
    reader = spark.readStream.schema(layouts.INPUT_TABLES[name])
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_in_order(
    spark: SparkSession,
    data_dir: str,
    name: str,
    order_by: Sequence[str],
    max_batch_bytes: int,
) -> DataFrame:
    """Stream an input table's existing rows, with micro-batches sequenced by `order_by`.

    A table that fits in one micro-batch is streamed directly. A larger one is first
    range-partitioned into files whose modification times make the file source read them in order.
    """
    num_batches = math.ceil(
        storage.size(spark, f"{data_dir}/{name}.parquet") / max_batch_bytes
    )
    if num_batches <= 1:
        return stream_table(spark, data_dir, name)
    staging_dir = storage.new_scratch_path(spark, "backlog")
    num_files = math.ceil(num_batches * max(2, max_batch_bytes / _BACKLOG_FILE_BYTES))
    partitioned = read_table(spark, data_dir, name).repartitionByRange(
        num_files, *order_by
    )
    partitioned.write.option("maxRecordsPerFile", 0).parquet(
        f"{staging_dir}/{name}.parquet"
    )
    for path in storage.glob_paths(spark, f"{staging_dir}/{name}.parquet/part-*"):
        storage.set_modification_time(
            spark, path, seconds=1 + int(path.rpartition("/part-")[2].split("-")[0])
        )
    return stream_table(spark, staging_dir, name, max_batch_bytes)


def inline_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame. Arrow embeds the rows in the plan, so their size is known."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def default_discos(spark: SparkSession) -> DataFrame:
    """Return the built-in distributor reference data with the `discos` table schema."""
    return inline_table(spark, domain.NIGERIAN_DISCOS, layouts.DISCOS)
