"""DataFrame transformations that require no shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gridmart.functions.logic import any_of
from gridmart.functions.numbers import finite_or_null, nan_to_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select`, `agg` and `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def nullify_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise treat it as the largest number."""
    return df.withColumns({name: nan_to_null(name) for name in _double_columns(df)})


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null."""
    return df.withColumns({name: finite_or_null(name) for name in _double_columns(df)})


def cross_join_values(
    df: DataFrame, **values_by_column: Sequence | Column
) -> DataFrame:
    """Repeat every row for each value of each short list, such as the months of a year."""
    for name, values in values_by_column.items():
        array = values if isinstance(values, Column) else F.lit(list(values))
        df = df.withColumn(name, F.explode(array))
    return df


def run_row_checks(
    df: DataFrame,
    keep_cols: Sequence[str | Column],
    checks: Sequence[tuple[Column, dict[str, Column]]],
) -> DataFrame:
    """Run (condition, details) checks in one scan, emitting a row per input row and true condition."""
    findings = F.array(
        [
            F.when(failed, F.struct(alias_columns(**details)))
            for failed, details in checks
        ]
    )
    exploded = (
        df.filter(any_of(failed for failed, _ in checks))
        .select(*keep_cols, F.explode(findings).alias("finding"))
        .filter(F.col("finding").isNotNull())
    )
    return exploded.select("*", "finding.*").drop("finding")


def _double_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "double"]
