"""Calendar arithmetic on dates and wall-clock (`timestamp_ntz`) timestamps.

Spark's `date_format`, `date_trunc` and `timestamp_diff` convert wall-clock timestamps through the
session time zone, which shifts them around daylight-saving transitions. These helpers avoid that.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart.functions.logic import ColumnOrName, as_column

_MONTHS = "January February March April May June July August September October November December"
_DAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
DAY_NAMES = tuple(_DAYS.split())


def month_name(day: ColumnOrName) -> Column:
    return F.get(F.split(F.lit(_MONTHS), " "), F.month(day) - 1)


def day_name(day: ColumnOrName) -> Column:
    return F.get(F.split(F.lit(_DAYS), " "), F.weekday(day))


def is_weekend(day: ColumnOrName) -> Column:
    return F.weekday(day) >= DAY_NAMES.index("Saturday")


def quarter_label(quarter: ColumnOrName, year: ColumnOrName) -> Column:
    """Return a label such as 'Q1 2023', or null if either input is null."""
    return F.concat(F.lit("Q"), quarter, F.lit(" "), year)


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or wall-clock timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def to_epoch_month(timestamp: ColumnOrName) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return (F.year(timestamp) - 1970) * 12 + F.month(timestamp) - 1


def from_epoch_month(epoch_month: ColumnOrName) -> Column:
    """Convert a `to_epoch_month` value to the first day of that month."""
    return F.add_months(F.lit("1970-01-01").cast("date"), as_column(epoch_month))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional wall-clock seconds from `start` to `end`; negative if `end` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    return elapsed_seconds(start, end) / 3600


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    return as_column(timestamp) + F.make_dt_interval(secs=F.lit(seconds))


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a wall-clock timestamp."""
    since_epoch = as_column(timestamp) - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.floor(since_epoch.cast("long") / bucket_seconds)
