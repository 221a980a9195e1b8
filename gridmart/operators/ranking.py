"""Ranks and running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.operators.joins import broadcast_if_small
from gridmart.sources.storage import materialize


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], measures: Sequence[str]
) -> DataFrame:
    """Add each measure's running total (`<measure>_so_far`) and group total (`<measure>_in_all`).

    `order` must be unique within a group, and measures must be non-null. Rows are range-partitioned
    and summed per partition, so a huge group sends only one subtotal per partition to a single task.
    """
    grouped = materialize(df, "unranked").withColumn(
        "_group", F.struct(*keys or [F.lit(0)])
    )
    partitioned = grouped.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges")
    range_keys = ["_group", "_range"]
    group_window = Window.partitionBy("_group")
    range_window = Window.partitionBy(range_keys).orderBy(*order)
    offset_cols, running_totals = {}, {}
    for name in measures:
        offset_cols[f"{name}_so_far"] = F.sum(name).over(
            group_window.orderBy("_range")
        ) - F.col(name)
        offset_cols[f"{name}_in_all"] = F.sum(name).over(group_window)
        running_totals[f"{name}_so_far"] = F.col(f"{name}_so_far") + F.sum(name).over(
            range_window
        )
    subtotals = materialized.groupBy(range_keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = materialize(subtotals.withColumns(offset_cols).drop(*measures), "offsets")
    return (
        materialized.join(broadcast_if_small(offsets), range_keys)
        .withColumns(running_totals)
        .drop(*range_keys)
    )


def rank_descending(df: DataFrame, score_col: str, rank_col: str) -> DataFrame:
    """Add `rank_col`, ranking by a non-null score. The highest is rank 1, and ties share a rank.

    `df` is read more than once.
    """
    score_counts = df.groupBy(score_col).agg(F.count("*").alias("_rows"))
    running_counts = add_running_totals(
        score_counts, [], [F.desc(score_col)], ["_rows"]
    )
    rank_expr = F.col("_rows_so_far") - F.col("_rows") + 1
    ranks = materialize(
        running_counts.select(score_col, rank_expr.alias(rank_col)), "ranks"
    )
    return df.join(broadcast_if_small(ranks), score_col)
