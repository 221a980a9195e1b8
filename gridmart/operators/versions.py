"""Deduplication and upserts for records with any number of versions per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.logic import ColumnOrName, all_of, null_to_false
from gridmart.operators.joins import broadcast_if_small, is_broadcastable
from gridmart.operators.marks import mark_rows
from gridmart.sources.storage import materialize

# Approximate number of short keys that fit within the broadcast limit.
_BROADCAST_KEYS = 500_000


def top_n_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `position`.

    Spark plans a row number filter as a window group limit on both sides of the shuffle, so each
    input partition shuffles at most `n` rows per key, regardless of its size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", row_number).filter(F.col("position") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    return top_n_per_key(df, keys, order, 1).drop("position")


def last_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[str]
) -> DataFrame:
    return first_per_key(df, keys, [F.desc(name) for name in order])


def flag_first_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    is_eligible: Column,
    flag_col: str,
    existing: DataFrame | None = None,
    row_id_col: str | None = None,
) -> DataFrame:
    """Keep all rows, and set `flag_col` on the first eligible row per key. `is_eligible` must imply
    a non-null key. Keys present in `existing` are never flagged.

    Rows are materialized with an ID, so ties between duplicates resolve the same way on every
    read. Only the key, sort columns and ID are shuffled, after map-side partial aggregation. The
    selected rows are then flagged in place by ID, regardless of how many keys have duplicates.
    Pass `row_id_col` to skip materialization if the rows are already stored with a unique ID.
    """
    if row_id_col:
        indexed = df.withColumn("_row", F.col(row_id_col))
    else:
        indexed = df.withColumn("_row", F.monotonically_increasing_id())
        indexed = materialize(indexed, "entrants", compact=True)
    candidates = indexed.filter(is_eligible).select(
        key, F.struct(*order, "_row").alias("_entry")
    )
    if existing is not None:
        candidate_keys = candidates.select(key).distinct()
        existing_keys = existing.select(key)
        # Prefilter existing keys only for small inputs; otherwise it shuffles more than it saves.
        # Spark overestimates the size of join output, so also check the row count.
        if is_broadcastable(candidate_keys) or indexed.count() <= _BROADCAST_KEYS:
            existing_keys = existing_keys.join(
                F.broadcast(candidate_keys), key, "left_semi"
            )
        candidates = candidates.unionByName(existing_keys, allowMissingColumns=True)
    first_row_id = F.when(F.count("_entry") == F.count("*"), F.min("_entry")["_row"])
    selected_ids = (
        candidates.groupBy(key)
        .agg(first_row_id.alias("_row"))
        .filter(F.isnotnull("_row"))
    )
    return mark_rows(indexed, selected_ids, "_row", flag_col).drop("_row")


def upsert(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `changes` into `stored`, matching on `keys` with null-safe equality."""
    changed_keys = changes.select([F.col(key).alias(f"_changed_{key}") for key in keys])
    keys_match = all_of(F.col(key).eqNullSafe(F.col(f"_changed_{key}")) for key in keys)
    return stored.join(
        broadcast_if_small(changed_keys), keys_match, "left_anti"
    ).unionByName(changes)
