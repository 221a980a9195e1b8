"""Session defaults and small helpers for running Spark actions."""

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect job results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Artifact isolation makes executors load and compile generated classes separately per session.
    "spark.sql.artifact.isolation.enabled": "false",
    # Size the codegen cache for the few hundred generated classes that loads reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile larger methods, which wide rows with many checks can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A cached file listing would miss data loaded by other sessions.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    # Late reports are always accepted, so streaming state never expires and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a call site for every column expression makes plans four times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_split_size_lock = threading.Lock()
_split_size_ref_counts: Counter[SparkSession] = Counter()
_original_split_sizes: dict[SparkSession, str] = {}


def build_session(
    app_name: str = "gridmart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item in a thread pool, so independent Spark jobs share the cluster.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables concurrently using `map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` to memory and disk for reuse across actions, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def splits_of_at_most(spark: SparkSession, limit_bytes: int) -> Iterator[None]:
    """Temporarily cap the input partition size at `limit_bytes` for splittable files.

    Contexts may overlap across threads; the last one to exit restores the session's setting.
    """
    with _split_size_lock:
        current_size = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
        spark.conf.set(
            _MAX_PARTITION_BYTES_KEY, min(_parse_byte_size(current_size), limit_bytes)
        )
        _original_split_sizes.setdefault(spark, current_size)
        _split_size_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _split_size_lock:
            _split_size_ref_counts[spark] -= 1
            if not _split_size_ref_counts[spark]:
                del _split_size_ref_counts[spark]
                spark.conf.set(
                    _MAX_PARTITION_BYTES_KEY, _original_split_sizes.pop(spark)
                )


def _parse_byte_size(size: str) -> int:
    digits, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(digits) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
