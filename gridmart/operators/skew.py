"""Lookup joins that handle skewed keys by broadcasting or salting."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.operators.joins import is_broadcastable

# Fraction of rows sampled to detect hot keys. It affects only the plan, never the result.
SCOUTED_SHARE = 0.01
_MAX_HOT_KEYS = 256


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key: broadcast if small, otherwise salted."""
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform a salted inner, left, semi or anti join, where `rows` may be arbitrarily skewed.

    Each hot key is salted in proportion to its row count, and its lookup rows are replicated per
    salt. Detecting hot keys requires a scan of the key column, so streams are joined unsalted. The
    salt is a hash of all the row's columns, which keeps it deterministic across task retries.
    """
    if rows.isStreaming:
        return rows.join(lookup, key, how)
    key_hash = F.xxhash64(F.col(key).try_cast(rows.schema[key].dataType))
    salt_count = F.coalesce(
        F.try_element_at(_build_salt_count_map(rows, key), key_hash), F.lit(1)
    )
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("*"), salt_count))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def _build_salt_count_map(rows: DataFrame, key: str) -> Column:
    """Map each hot key's hash to its salt count, at one salt per half shuffle partition of rows.
    Only the `_MAX_HOT_KEYS` largest are salted; adaptive query execution splits the rest.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled = rows.select(F.xxhash64(key).alias("hash")).sample(SCOUTED_SHARE, seed=0)
    counts = dict(
        sampled.rollup("hash").count().orderBy(F.desc("count")).take(_MAX_HOT_KEYS + 1)
    )
    rows_per_salt = max(counts.pop(None, 0) / (2 * num_partitions), 1)
    hot_keys = {
        key_hash: math.ceil(n / rows_per_salt)
        for key_hash, n in counts.items()
        if n > rows_per_salt
    }
    hashes, salt_counts = (
        F.lit(list(items)).cast("array<long>")
        for items in (hot_keys, hot_keys.values())
    )
    return F.map_from_arrays(hashes, salt_counts)
