"""Exact medians of many columns, without sorting or collecting their values.

Spark's `median` merges every distinct value in one task. Here each pass builds a bounded-size
histogram and narrows the search to the bucket containing the median. The first pass uses
log-scale buckets, which need no prior knowledge of the data; each later pass subdivides the median
bucket into fine linear buckets. Values with a few decimal places converge in two passes.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from gridmart.functions.numbers import nan_to_null
from gridmart.operators.frames import run_row_checks
from gridmart.operators.joins import broadcast_if_small
from gridmart.operators.ranges import RangeRules
from gridmart.sources.layouts import extend_schema
from gridmart.sources.tables import inline_table

_BUCKETS_PER_E_FOLD = 64
_FINE_BUCKETS = 2**18


class Median(NamedTuple):
    value_count: int
    missing_count: int
    median_value: float | None


@dataclass(frozen=True)
class Medians:
    """The median of each column, per group. Without grouping, the only group key is `()`.

    `outside` holds the out-of-range count after imputation for each column with a range rule.
    """

    columns: Sequence[str]
    grouping: StructType
    groups: dict[tuple, dict[str, Median]]
    outside: dict[str, int]

    @property
    def fillable_cells(self) -> int:
        """The number of missing values that `fill` imputes."""
        medians = [
            median for group in self.groups.values() for median in group.values()
        ]
        return sum(median.missing_count for median in medians if median.value_count)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per group and column, with its counts and median."""
        schema = extend_schema(
            self.grouping,
            column_name=StringType(),
            value_count=LongType(),
            missing_count=LongType(),
            median_value=DoubleType(),
        )
        rows = [
            (*key, name, *group[name])
            for key, group in self.groups.items()
            for name in self.columns
        ]
        return inline_table(spark, rows, schema)

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute nulls and NaN with the column median, casting the columns to double."""
        medians_by_group = {
            key: [group[name].median_value for name in self.columns]
            for key, group in self.groups.items()
        }
        joined, medians = _with_group_values(
            df, self.grouping, medians_by_group, len(self.columns)
        )
        imputed = {
            name: F.coalesce(_as_double(name), median)
            for name, median in zip(self.columns, medians)
        }
        return joined.withColumns(imputed).select(df.columns)


def exact_medians(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    ranges: RangeRules | None = None,
    only_for_gaps: bool = False,
) -> Medians:
    """Compute the exact median of each column: the middle value, or the mean of the middle two.

    Nulls and NaN count as missing. `by` must name non-null, low-cardinality columns, such as the
    load month, because each pass collects up to two summary rows per group and column. The first
    pass also counts the values outside `ranges`. With `only_for_gaps`, columns without missing
    values get no median and are skipped in later passes.
    """
    group_schema, ranges = df.select(*by).schema, ranges or {}
    values = [_as_double(name) for name in columns]
    groups = defaultdict(dict)
    anomaly_counts = dict.fromkeys(ranges, 0)
    bounds = [ranges.get(name, (-math.inf, math.inf)) for name in columns]
    bucketed = _assign_coarse_buckets(df, by, values)
    while True:
        brackets = defaultdict(dict)
        for (key, col_index), (lower, *upper) in _find_median_buckets(
            bucketed, by, bounds
        ).items():
            # Keep the counts from the first pass, the only one that covers every row.
            counts = groups[key].get(name := columns[col_index], lower)
            if counts is lower and name in anomaly_counts:
                anomaly_counts[name] += lower.outside_count
            candidate = (lower.high + upper[0].low) / 2 if upper else lower.high
            if only_for_gaps and not counts.missing_count:
                candidate = None
            elif not upper and lower.low != lower.high:
                brackets[key][col_index] = lower.low, lower.high, lower.remaining
            groups[key][name] = Median(
                counts.value_count, counts.missing_count, candidate
            )
        if not brackets:
            break
        bucketed = _assign_fine_buckets(df, group_schema, values, brackets)
    if not groups and not by:
        groups[()] = dict.fromkeys(columns, Median(0, 0, None))
    for group, (name, (low, high)) in product(groups.values(), ranges.items()):
        _, imputed_count, median = group[name]
        if median is not None and not low <= median <= high:
            anomaly_counts[name] += imputed_count
    return Medians(columns, group_schema, dict(groups), anomaly_counts)


def approximate_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = 4_000
) -> DataFrame:
    """Estimate each column's median in one scan, with relative rank error up to `1 / accuracy`.

    The quantile sketch retains every value of a small input, so it returns a true middle value.
    """
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(_as_double(name)).alias("value_count"),
            F.percentile_approx(_as_double(name), 0.5, accuracy).alias("approx_median"),
        )
        for name in columns
    ]
    return df.agg(F.array(summaries).alias("lines")).select(F.inline("lines"))


def _as_double(name: str) -> Column:
    return nan_to_null(F.col(name).cast("double"))


def _with_group_values(
    df: DataFrame,
    group_schema: StructType,
    group_values: dict[tuple, list[float | None]],
    width: int,
) -> tuple[DataFrame, list[Column]]:
    """Expose each group's `width` values as columns, via a join or as literals if ungrouped."""
    if not group_schema.names:
        return df, [F.lit(value) for value in group_values[()]]
    names = [f"_number_{i}" for i in range(width)]
    schema = extend_schema(group_schema, **dict.fromkeys(names, DoubleType()))
    lookup = inline_table(
        df.sparkSession, [(*key, *row) for key, row in group_values.items()], schema
    )
    return df.join(broadcast_if_small(lookup), group_schema.names, "left"), [
        *map(F.col, names)
    ]


def _assign_coarse_buckets(
    df: DataFrame, by: Sequence[str], values: list[Column]
) -> DataFrame:
    """Unpivot to one row per value, with its column index (`slot`) and log-scale `bucket`."""
    bucket = F.rint(F.signum("value") * F.log1p(F.abs("value")) * _BUCKETS_PER_E_FOLD)
    unpivoted = df.select(*by, F.posexplode(F.array(values)).alias("slot", "value"))
    return unpivoted.withColumns(
        {"bucket": bucket, "twice_middle": F.lit(None).cast("double")}
    )


def _assign_fine_buckets(
    df: DataFrame,
    group_schema: StructType,
    values: list[Column],
    brackets: dict[tuple, dict[int, tuple]],
) -> DataFrame:
    """Filter values to the range bracketing their median and assign each a linear `bucket`.

    A bracket is a tuple of (minimum, maximum, twice the median's rank within that range).
    """
    col_indices = sorted(
        {col_index for group in brackets.values() for col_index in group}
    )
    flattened = {
        key: [
            field
            for col_index in col_indices
            for field in group.get(col_index, [None] * 3)
        ]
        for key, group in brackets.items()
    }
    df, fields = _with_group_values(df, group_schema, flattened, 3 * len(col_indices))
    checks = []
    for col_index, low, high, twice_rank in zip(
        col_indices, fields[0::3], fields[1::3], fields[2::3]
    ):
        value = values[col_index]
        bucket = F.rint((value - low) / (high - low) * _FINE_BUCKETS)
        details = dict(
            slot=F.lit(col_index), value=value, bucket=bucket, twice_middle=twice_rank
        )
        checks.append((value.between(low, high), details))
    return run_row_checks(df, group_schema.names, checks)


def _find_median_buckets(
    bucketed: DataFrame, by: Sequence[str], bounds: Sequence[tuple[float, float]]
) -> dict[tuple[tuple, int], list[Row]]:
    """Return the bucket containing the median for each group and column index.

    If the median falls between two buckets, both are returned in order. `remaining` is the
    median's rank offset from the start of the bucket, doubled to keep it a whole number.
    """
    partition_cols = [*by, "slot"]
    lower_bound, upper_bound = (
        F.get(F.lit([*map(float, side)]), "slot") for side in zip(*bounds)
    )
    histogram = bucketed.groupBy(*partition_cols, "twice_middle", "bucket").agg(
        F.count("value").alias("size"),
        F.count("*").alias("cells"),
        F.count_if(~F.col("value").between(lower_bound, upper_bound)).alias("outside"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    running_window = Window.partitionBy(*partition_cols).orderBy("bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = F.col("size")
    value_count = F.sum("size").over(full_window)
    preceding_count = F.sum(size).over(running_window) - size
    bucket_stats = histogram.withColumns(
        {
            "remaining": F.coalesce("twice_middle", value_count) - 2 * preceding_count,
            "value_count": value_count,
            "missing_count": F.sum("cells").over(full_window) - value_count,
            "outside_count": F.sum("outside").over(full_window),
        }
    )
    median_buckets = defaultdict(list)
    bucket_rows = bucket_stats.filter(F.col("remaining").between(0, 2 * size)).collect()
    for bucket in sorted(bucket_rows, key=lambda bucket: -bucket.remaining):
        median_buckets[bucket[: len(by)], bucket.slot].append(bucket)
    return median_buckets
