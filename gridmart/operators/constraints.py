"""Column and key constraints, which Parquet tables can declare but don't enforce."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from gridmart.functions.logic import any_of
from gridmart.operators.skew import lookup_join

_INTEGER_LIMITS = {"smallint": 2**15, "int": 2**31}


@dataclass(frozen=True)
class Field:
    """A column definition. `default` applies when the column is missing, not to null values."""

    name: str
    data_type: DataType
    required: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    default: object = None

    def breaches(self) -> dict[str, Column]:
        """Return the violation condition for each of this field's constraints, keyed by reason."""
        value, checks = F.col(self.name), {}
        if self.required:
            checks["missing_value"] = value.isNull()
        if self.allowed:
            checks["not_allowed"] = ~value.isin(*self.allowed)
        if self.max_length:
            checks["too_long"] = F.length(value) > self.max_length
        # Comparing with the first value that rounds out of range is far cheaper than trying a cast.
        if isinstance(self.data_type, DecimalType):
            unscaled_limit = Decimal(10) ** self.data_type.precision - Decimal("0.5")
            checks["overflow"] = F.abs(value) >= float(
                unscaled_limit.scaleb(-self.data_type.scale)
            )
        elif limit := _INTEGER_LIMITS.get(self.data_type.simpleString()):
            checks["overflow"] = (value <= -limit - 0.5) | (value >= limit - 0.5)
        return checks


def build_schema(fields: Sequence[Field]) -> StructType:
    return StructType([StructField(field.name, field.data_type) for field in fields])


def row_violation_checks(
    df: DataFrame, fields: Sequence[Field]
) -> list[tuple[Column, str]]:
    """Return (condition, reason) pairs for the declared columns of `df`, most severe first."""
    field_checks = [field.breaches() for field in fields if field.name in df.columns]
    return [
        (any_of(checks[reason] for checks in field_checks if reason in checks), reason)
        for reason in ("missing_value", "not_allowed", "too_long", "overflow")
    ]


def conform_to_schema(
    df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the declared columns, cast to their declared types, followed by the `keep` columns.

    Numbers are rounded half away from zero and become null on overflow; apply
    `row_violation_checks` first if that isn't acceptable. Missing columns take their default.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    fractional_cols = {
        name
        for name, dtype in source_types.items()
        if isinstance(dtype, FractionalType)
    }

    def conform_column(field: Field) -> Column | str:
        if source_types.get(field.name) == field.data_type:
            return field.name
        if field.name not in source_types:
            value = F.lit(field.default)
        elif (
            isinstance(field.data_type, IntegralType) and field.name in fractional_cols
        ):
            value = F.round(field.name)
        else:
            value = F.col(field.name)
        return value.try_cast(field.data_type.simpleString()).alias(field.name)

    return df.select(*map(conform_column, fields), *keep)


def find_duplicate_keys(df: DataFrame, key: str, row_id: str) -> DataFrame:
    """Return duplicated `key` values with their row count and distinct `row_id` count."""
    version_count = F.lit(1).cast("long") if key == row_id else F.count_distinct(row_id)
    return (
        df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("row_count"), version_count.alias("version_count"))
        .filter(F.col("row_count") > 1)
    )


def count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return one row with `row_count` and `repeats`, the non-null key count minus distinct keys.

    Integer keys are aggregated into exact bitmaps of 64 consecutive values, so sequentially
    generated keys shuffle one row per bitmap instead of one per key.
    """
    row_count = F.count("*").alias("row_count")
    non_null_count = F.count(key)
    if not isinstance(df.schema[key].dataType, IntegralType):
        return df.agg(
            row_count, (non_null_count - F.count_distinct(key)).alias("repeats")
        )
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key, 64).cast("int")
    )
    duplicate_count = (non_null_count - F.bit_count(F.bit_or(bit))).alias("repeats")
    bucket_counts = df.groupBy(F.shiftright(key, 6)).agg(row_count, duplicate_count)
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("row_count", "repeats")
    ]
    return bucket_counts.agg(*totals)


def find_orphan_rows(df: DataFrame, key: str, parent_keys: DataFrame) -> DataFrame:
    """Return rows whose non-null `key` has no match in the single-column `parent_keys`."""
    return lookup_join(
        df.filter(F.isnotnull(key)), parent_keys.toDF(key), key, "left_anti"
    )
