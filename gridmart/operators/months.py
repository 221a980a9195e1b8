"""Monthly time series. Each key has at most one row per month, so window partitions stay small."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart import domain
from gridmart.functions.dates import from_epoch_month, to_epoch_month
from gridmart.functions.logic import ColumnOrName
from gridmart.operators.frames import alias_columns


def calendar_months(min_date: ColumnOrName | None = None) -> Column:
    """Return an array of the calendar's epoch months, excluding months before `min_date`."""
    first, last = (
        to_epoch_month(F.lit(str(day)).cast("date"))
        for day in (domain.CALENDAR_START, domain.CALENDAR_END)
    )
    if min_date is not None:
        first = F.greatest(first, to_epoch_month(min_date))
    return F.when(first <= last, F.sequence(first, last))


def group_consecutive_months(
    df: DataFrame, key: str, month_col: str, **measures: Column
) -> DataFrame:
    """Group each key's consecutive epoch months into runs (gaps and islands).

    Each run has a `first_month`, a `last_month`, a `month_count` and the given aggregates.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(month_col))
    agg_exprs = alias_columns(
        first_month=from_epoch_month(F.min(month_col)),
        last_month=from_epoch_month(F.max(month_col)),
        month_count=F.count("*").cast("int"),
        **measures,
    )
    runs = df.withColumn("_run", F.col(month_col) - row_number)
    return runs.groupBy(key, "_run").agg(*agg_exprs).drop("_run")
