"""Rounding, null and NaN handling, and exact aggregates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart.functions.logic import ColumnOrName, as_column


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even at `digits` decimal places, scaling in double precision.

    This matches NumPy and pandas, so results agree exactly with analysts' own calculations.
    Spark's `round` and `bround` use the decimal representation and differ near ties.
    """
    scale = 10.0**digits
    return F.rint(value * scale) / scale


def nan_to_null(value: ColumnOrName) -> Column:
    return F.nanvl(value, F.lit(None))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip a value to [low, high], preserving nulls, which `least` and `greatest` would skip."""
    return F.when(
        F.isnotnull(value), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double; null if `denominator` is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `100 * numerator / denominator` as a double; null if `denominator` is zero."""
    return ratio(as_column(numerator).cast("double") * 100, denominator)


def exact_sum(amount: ColumnOrName, scale: int = 2) -> Column:
    """Sum a decimal column at maximum precision to avoid overflow on large inputs."""
    return F.sum(as_column(amount).cast(f"decimal(38,{scale})"))


def exact_sum_or_zero(amount: ColumnOrName, scale: int = 2) -> Column:
    return F.coalesce(exact_sum(amount, scale), F.lit(0))


def exact_mean(amount: ColumnOrName) -> Column:
    """Return the unrounded mean of a decimal column; `avg` keeps only four extra decimal places."""
    return ratio(F.sum(amount), F.count(amount))
