"""Merge half-open time intervals, measure their overlap, and split them at month boundaries.

A sweep-line pass is sequential per key. To spread a hot key across tasks, windows are partitioned
by key and day, and only one summary row per day enters the window over the key's full history.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridmart.functions.dates import elapsed_seconds, from_epoch_month, to_epoch_month
from gridmart.operators.frames import cross_join_values, alias_columns
from gridmart.sources.storage import materialize


def merge_intervals(
    df: DataFrame, key: str, measures: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Transitively merge overlapping or adjacent (`start`, `end`) intervals per key.

    `measures` maps each additional column to an aggregate function that can be reapplied to its
    partial results, such as sum or max.
    """

    def aggregate_intervals(intervals: DataFrame, *by: str | Column) -> DataFrame:
        agg_exprs = {name: agg_func(name) for name, agg_func in measures.items()}
        return intervals.groupBy(key, *by).agg(
            *alias_columns(end=F.max("end"), **agg_exprs)
        )

    start = F.col("start")
    day_window = Window.partitionBy(key, "day").orderBy("start")
    prev_max_end = F.max("end").over(_preceding_rows_frame(day_window))
    labeled = (
        aggregate_intervals(df, "start")
        .withColumn("day", F.to_date("start"))
        .withColumn(
            "opening", F.when(prev_max_end.isNull() | (start > prev_max_end), start)
        )
        .withColumn("opening", F.max("opening").over(day_window))
    )
    daily = materialize(
        aggregate_intervals(labeled, "day", F.col("opening").alias("start")),
        "intervals",
    )

    # Carry the latest end time so far across days, along with the start of its merged interval.
    prior_days_window = _preceding_rows_frame(Window.partitionBy(key).orderBy("day"))
    carryover_end = F.col("reach")
    last_start = F.col("last_start")
    carryover = (
        daily.groupBy(key, "day")
        .agg(
            *alias_columns(
                first_start=F.min("start"), last_start=F.max("start"), end=F.max("end")
            )
        )
        .withColumn("reach", F.max("end").over(prior_days_window))
        .withColumn(
            "opening",
            F.when(carryover_end.isNull() | (last_start > carryover_end), last_start),
        )
        .withColumn("open_since", F.max("opening").over(prior_days_window))
        .filter(carryover_end >= F.col("first_start"))
        .select(key, "day", "reach", "open_since")
    )
    merged_start = F.when(start <= carryover_end, F.col("open_since")).otherwise(start)
    return aggregate_intervals(
        daily.join(carryover, [key, "day"], "left"), merged_start.alias("start")
    )


def daily_peaks(df: DataFrame, key: str, weights: Mapping[str, Column]) -> DataFrame:
    """Return the peak total weight of concurrent (`start`, `end`) intervals per key and day.

    Totals are evaluated at interval starts. For each weight `w`, column `w` holds the peak and
    `w_at` the earliest start that reaches it. Days on which no interval starts are omitted.
    """
    events = [
        F.struct(
            F.col(endpoint).alias("instant"),
            F.lit(endpoint == "start").alias("is_start"),
            *(
                (weight.cast("long") * sign).alias(name)
                for name, weight in weights.items()
            ),
        )
        for endpoint, sign in (("start", 1), ("end", -1))
    ]
    deltas = (
        df.select(key, F.inline(F.array(events)))
        .groupBy(key, "instant")
        .agg(
            F.bool_or("is_start").alias("is_start"),
            *(F.sum(name).alias(name) for name in weights),
        )
        .withColumn("day", F.to_date("instant"))
    )

    day_window = Window.partitionBy(key, "day").orderBy("instant")
    prior_days_window = _preceding_rows_frame(Window.partitionBy(key).orderBy("day"))
    running_totals, daily_aggs, peaks = {}, [], []
    for name in weights:
        running_totals[f"{name}_level"] = F.sum(name).over(day_window)
        peak_sort_key = F.struct((-F.col(f"{name}_level")).alias("depth"), "instant")
        daily_aggs.append(
            F.min(F.when(F.col("is_start"), peak_sort_key)).alias(f"{name}_best")
        )
        daily_aggs.append(F.sum(name).alias(f"{name}_change"))
        opening_total = F.coalesce(
            F.sum(f"{name}_change").over(prior_days_window), F.lit(0)
        )
        peaks.append((opening_total - F.col(f"{name}_best.depth")).alias(name))
        peaks.append(F.col(f"{name}_best.instant").alias(f"{name}_at"))
    daily = deltas.withColumns(running_totals).groupBy(key, "day").agg(*daily_aggs)
    return daily.select(key, "day", *peaks).dropna(subset=list(weights))


def split_by_month(df: DataFrame, last_day: date) -> DataFrame:
    """Split each (`start`, `end`) interval into one row per `month`, with the overlap in `seconds`.

    Months after the one containing `last_day` are excluded.
    """
    final_month = F.least(
        to_epoch_month("end"), to_epoch_month(F.lit(str(last_day)).cast("date"))
    )
    months = cross_join_values(
        df.filter(to_epoch_month("start") <= final_month),
        month=F.sequence(to_epoch_month("start"), final_month),
    ).withColumn("month", from_epoch_month("month"))
    month_start, month_end = (
        F.add_months("month", offset).cast("timestamp_ntz") for offset in (0, 1)
    )
    seconds = elapsed_seconds(
        F.greatest("start", month_start), F.least("end", month_end)
    )
    return months.withColumn("seconds", seconds).filter(F.col("seconds") > 0)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
