"""Hadoop file system helpers, and scratch storage under the shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Metadata column that uniquely identifies each row of a staging table, including duplicates.
ROW_NUMBER = "_stored_row"

# Parquet options for input-sized tables. IDs, timestamps and amounts soon overflow the small
# dictionary and fall back to delta encoding. Small row groups let several tasks split a file.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": 2**17,
    "parquet.block.size": 16 * 2**20,
}


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def exists(spark: SparkSession, path: str) -> bool:
    return bool(glob_paths(spark, path))


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def set_modification_time(spark: SparkSession, location: str, seconds: int) -> None:
    """Set a file's modification time, raising `OSError` if the file system silently ignores it."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.setTimes(path, 1000 * seconds, -1)
    if file_system.getFileStatus(path).getModificationTime() != 1000 * seconds:
        raise OSError(f"The store of {location} doesn't let files be dated.")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    (file_system, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"{source} can't be moved to {target}.")


def write_text(spark: SparkSession, target: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{target.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, temp_path)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, target)


def read_text(spark: SparkSession, source: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, source)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def overwrite_folder(
    df: DataFrame, folder: str, partition_by: tuple[str, ...] = ()
) -> None:
    """Overwrite the entire directory with `df`, writing a `_SUCCESS` marker on completion."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(folder, partitionBy=list(partition_by) or None)
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory shared by all executors."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="gridmart-"))
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/gridmart-{context.applicationId}/{label}-{uuid.uuid4().hex}"


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary scratch directory and delete it, with its contents, on exit."""
    temp_dir = new_scratch_path(spark, "passing")
    file_system, path = _resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(path)
    try:
        yield temp_dir
    finally:
        file_system.delete(path, True)


def materialize(
    df: DataFrame,
    label: str = "table",
    compact: bool = False,
    within: str | None = None,
) -> DataFrame:
    """Write `df` to a scratch path, or to the `passing_folder` in `within`, and read it back.

    The result has no lineage, survives executor loss, and has size statistics for join planning.
    `compact` enables stronger compression, which is worthwhile for input-sized tables.
    """
    spark = df.sparkSession
    output_dir = (
        f"{within}/{label}-{uuid.uuid4().hex}"
        if within
        else new_scratch_path(spark, label)
    )
    df.write.options(**(COMPACT_PARQUET_OPTIONS if compact else {})).parquet(output_dir)
    return spark.read.schema(df.schema).parquet(output_dir)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
