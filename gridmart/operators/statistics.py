"""Statistics computed with distributed aggregations, so no group has to fit on one machine."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, permutations
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from gridmart.operators.frames import alias_columns
from gridmart.operators.joins import broadcast_if_small
from gridmart.sources.layouts import extend_schema
from gridmart.sources.storage import materialize
from gridmart.sources.tables import inline_table

# A determinant this small, relative to the diagonal product, is rounding error on a singular matrix.
_SINGULARITY_TOLERANCE = 1e-11


def trim_outliers(
    df: DataFrame, keys: Sequence[str], num_stddevs: float, max_passes: int
) -> DataFrame:
    """Sigma-clip `value` per key and return summary statistics of the remaining values.

    Each pass drops values more than `num_stddevs` standard deviations from the current mean.
    The input is read once, to count each distinct value. A key's retained values always form one
    range, so no rows are rewritten. Keys must be low-cardinality: each pass collects a row per key.
    """
    group_schema = df.select(*keys).schema
    bounds_schema = extend_schema(
        group_schema,
        **dict.fromkeys(("low", "high", "mean", "tolerance"), DoubleType()),
    )
    inliers = value_counts = materialize(df.groupBy(*keys, "value").count(), "values")
    results, initial_sizes = [], {}
    for passes in range(max_passes + 1):
        unconverged = []
        for *key, low, high, mean, size, stddev in _compute_weighted_stats(
            inliers, keys
        ).collect():
            dropped_count = initial_sizes.setdefault(tuple(key), size) - size
            tolerance = num_stddevs * stddev
            if (
                passes < max_passes
                and low < high
                and max(mean - low, high - mean) > tolerance
            ):
                unconverged.append((*key, low, high, mean, tolerance))
            else:
                results.append((*key, low, high, mean, size, dropped_count, passes))
        if not unconverged:
            break
        bounds = broadcast_if_small(
            inline_table(df.sparkSession, unconverged, bounds_schema)
        )
        inliers = (
            value_counts.join(bounds, list(keys))
            .filter("value BETWEEN low AND high AND abs(value - mean) <= tolerance")
            .select(value_counts.columns)
        )
    result_schema = extend_schema(
        group_schema,
        min_value=DoubleType(),
        max_value=DoubleType(),
        mean_value=DoubleType(),
        kept_count=LongType(),
        dropped_count=LongType(),
        rounds=IntegerType(),
    )
    return inline_table(df.sparkSession, results, result_schema)


def fixed_effect_slopes(
    df: DataFrame,
    group_cols: Sequence[str],
    unit_col: str,
    regressors: Sequence[str],
    target: str,
) -> DataFrame:
    """Fit least-squares slopes per group on up to four integer regressors, with unit fixed effects.

    Demeaning within each unit removes its intercept (the Frisch-Waugh-Lovell theorem), leaving one
    small linear system per group regardless of the number of units. Returns `row_count` and a slope
    named after each regressor; the slopes are null if the system has no unique solution.
    """
    size = F.count("*")
    pairs = [
        *combinations_with_replacement(regressors, 2),
        *((x, target) for x in regressors),
    ]
    demeaned_products = {
        f"{a}_by_{b}": (
            size.cast("double") * F.sum(F.col(a) * F.col(b))
            - F.sum(a).cast("double") * F.sum(b)
        )
        / size
        for a, b in pairs
    }
    moments = (
        df.groupBy(*group_cols, unit_col)
        .agg(size.alias("row_count"), *alias_columns(**demeaned_products))
        .groupBy(*group_cols)
        .agg(*(F.sum(name).alias(name) for name in ("row_count", *demeaned_products)))
    )

    def get_moment(a: str, b: str) -> Column:
        return F.col(f"{a}_by_{b}" if (a, b) in pairs else f"{b}_by_{a}")

    def compute_determinant(replaced_col: str | None = None) -> Column:
        columns = [target if x == replaced_col else x for x in regressors]
        return _determinant(
            [[get_moment(row, column) for column in columns] for row in regressors]
        )

    gram_det = compute_determinant()
    solvable = gram_det > _SINGULARITY_TOLERANCE * prod(
        get_moment(x, x) for x in regressors
    )
    slopes = {
        x: F.when(solvable, F.try_divide(compute_determinant(x), gram_det))
        for x in regressors
    }
    return moments.select(*group_cols, "row_count", *alias_columns(**slopes))


def _compute_weighted_stats(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute min, max, mean, row count and standard deviation per key, weighted by `count`.

    Spark's numerically stable variance doesn't support weights. Values are therefore stratified by
    count, which yields few strata, and the within- and between-stratum variances are added.
    """
    strata = value_counts.groupBy(*keys, "count").agg(
        *alias_columns(low=F.min("value"), high=F.max("value"), size=F.sum("count")),
        *alias_columns(own_mean=F.avg("value"), own_variance=F.var_pop("value")),
    )
    size = F.col("size")
    group_window = Window.partitionBy(*keys)
    mean = F.sum(size * F.col("own_mean")).over(group_window) / F.sum(size).over(
        group_window
    )
    sum_of_squares = size * (
        F.col("own_variance") + (F.col("own_mean") - F.col("mean")) ** 2
    )
    stddev = F.sqrt(F.sum(sum_of_squares) / F.sum(size))
    agg_exprs = (F.min("low"), F.max("high"), F.first("mean"), F.sum(size), stddev)
    return strata.withColumn("mean", mean).groupBy(*keys).agg(*agg_exprs)


def _determinant(matrix: list[list[Column]]) -> Column:
    terms = []
    for perm in permutations(range(len(matrix))):
        inversions = sum(a > b for i, a in enumerate(perm) for b in perm[i:])
        terms.append(
            prod(
                (row[column] for row, column in zip(matrix, perm)),
                start=(-1) ** inversions,
            )
        )
    return sum(terms)
