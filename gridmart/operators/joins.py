"""Size-aware broadcast hints, plus as-of and fuzzy joins that Spark has no operator for."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.dates import add_seconds, time_bucket
from gridmart.operators.frames import cross_join_values, union_all

BROADCAST_LIMIT_BYTES = 10 * 2**20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if Spark's size estimate for `df` is within the limit.

    Larger inputs fall back to a shuffle join, where adaptive query execution (AQE) handles skew.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def broadcast_or_rebalance(grouped: DataFrame) -> DataFrame:
    """Broadcast a DataFrame grouped by the join key if it is small, otherwise rebalance it.

    Without the rebalance, a shuffle join would reuse the aggregation's partitioning, which
    prevents AQE from splitting skewed partitions.
    """
    return (
        F.broadcast(grouped) if is_broadcastable(grouped) else grouped.hint("rebalance")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    strictly_earlier: bool = False,
    within_seconds: int | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key, at or before its time.

    `right` must be unique per key and time, and `left` is read twice. Unmatched left rows get
    nulls. To avoid a range join, the distinct times of both sides are unioned and the latest right
    row is forward-filled per key. With `within_seconds`, older right rows don't match and the
    window is also partitioned into short time buckets. Without it, each key has a single window
    partition, which suits dates because the calendar bounds its size.
    """
    value_cols = [name for name in right.columns if name not in keys]
    left_events = left.select(*keys, F.col(left_time).alias("_at")).dropna().distinct()
    right_events = right.dropna(subset=[*keys, right_time]).select(
        *keys, F.col(right_time).alias("_at"), F.struct(value_cols).alias("_row")
    )
    partition_cols = list(keys)
    within_tolerance = F.lit(True)
    if within_seconds:
        bucket_seconds = 8 * within_seconds
        bucket = time_bucket("_at", bucket_seconds)
        last_bucket = time_bucket(add_seconds("_at", within_seconds), bucket_seconds)
        left_events = left_events.withColumn("_slot", bucket)
        right_events = cross_join_values(
            right_events, _slot=F.sequence(bucket, last_bucket)
        )
        partition_cols.append("_slot")
        within_tolerance = add_seconds(f"_match.{right_time}", within_seconds) >= F.col(
            "_at"
        )

    is_left = F.isnull("_row")
    tiebreaker = is_left.desc() if strictly_earlier else is_left.asc()
    window = Window.partitionBy(*partition_cols).orderBy("_at", tiebreaker)
    matches = (
        union_all([left_events, right_events])
        .withColumn("_match", F.last("_row", ignorenulls=True).over(window))
        .filter(is_left & F.col("_match").isNotNull() & within_tolerance)
        .select(*keys, F.col("_at").alias(left_time), "_match.*")
    )
    return left.join(matches, [*keys, left_time], "left")


def edit_distance_join(
    left: DataFrame, right: DataFrame, left_text: str, right_text: str, max_edits: int
) -> DataFrame:
    """Return all row pairs whose strings are within `max_edits`, with their Levenshtein `distance`.

    Each right string is split into `max_edits + 1` segments, so any match must contain at least
    one of them unchanged and near its original position. An equi-join on segments therefore finds
    every pair, and only strings that share a segment are compared (Li, Deng, Wang and Feng,
    "Pass-Join", VLDB 2011).
    """
    segment_ids = range(max_edits + 1)
    offsets = range(-max_edits, max_edits + 1)

    def extract_segment(text_col: str, shift: Column) -> Column:
        start, end = (
            F.floor(
                (F.col("_piece") + step) * F.col("_length") / len(segment_ids)
            ).cast("int")
            for step in (0, 1)
        )
        return F.substring(text_col, start + shift + 1, end - start)

    join_keys = ["_length", "_piece", "_text"]
    right_segments = (
        cross_join_values(right, _piece=segment_ids)
        .withColumn("_length", F.length(right_text))
        .withColumn("_text", extract_segment(right_text, F.lit(0)))
    )
    left_segments = (
        cross_join_values(left, _piece=segment_ids, _growth=offsets, _shift=offsets)
        .withColumn("_length", F.length(left_text) + F.col("_growth"))
        .withColumn("_text", extract_segment(left_text, F.col("_shift")))
    )
    return (
        left_segments.join(broadcast_if_small(right_segments), join_keys)
        .select(
            *left.columns,
            *right.columns,
            F.levenshtein(left_text, right_text).alias("distance"),
        )
        .filter(F.col("distance") <= max_edits)
        .distinct()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the broadcast limit."""
    estimated_bytes = df._jdf.queryExecution().withCachedData().stats().sizeInBytes()
    return int(estimated_bytes) <= BROADCAST_LIMIT_BYTES
