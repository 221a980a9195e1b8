"""Dimension member generation and surrogate key assignment."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart import domain
from gridmart.functions import dates
from gridmart.operators.constraints import conform_to_schema
from gridmart.operators.frames import alias_columns
from gridmart.sources.tables import inline_table
from gridmart.warehouse import model

SEEDS = {
    model.DIM_CUSTOMER_CLASS: domain.CUSTOMER_CLASSES,
    model.DIM_TARIFF_BAND: domain.TARIFF_BANDS,
    model.DIM_RENEWABLE_TYPE: domain.RENEWABLE_TYPES,
}

# Column holding the 1-based sequence number of calendar days and seed rows.
SERIAL = "serial"


def build_calendar(
    spark: SparkSession,
    start_date: date = domain.CALENDAR_START,
    end_date: date = domain.CALENDAR_END,
) -> DataFrame:
    """Build one row per day in the inclusive date range. The fiscal year is the calendar year."""
    day_numbers = spark.range(
        1, (end_date - start_date).days + 2, numPartitions=1
    ).toDF(SERIAL)
    day = F.date_add(F.lit(start_date.isoformat()), F.col(SERIAL).cast("int") - 1)
    attributes = alias_columns(
        full_date=day,
        year=F.year(day),
        quarter=F.quarter(day),
        quarter_label=dates.quarter_label(F.quarter(day), F.year(day)),
        month=F.month(day),
        month_name=dates.month_name(day),
        day_of_month=F.dayofmonth(day),
        day_of_week=dates.day_name(day),
        is_weekend=dates.is_weekend(day),
        fiscal_year=F.year(day),
    )
    return day_numbers.select(SERIAL, *attributes)


def build_seed_members(spark: SparkSession, dimension: model.Dimension) -> DataFrame:
    members = SEEDS[dimension]
    column_defs = [
        f"{name} {'string' if isinstance(value, str) else 'double'}"
        for name, value in members[0]._asdict().items()
    ]
    rows = [(serial, *member) for serial, member in enumerate(members, start=1)]
    return inline_table(spark, rows, ", ".join([f"{SERIAL} int", *column_defs]))


def assign_surrogate_keys(
    members: DataFrame,
    dimension: model.Dimension,
    order_by: Sequence[str],
    key_offset: int = 0,
) -> DataFrame:
    """Return dimension rows with consecutive keys from `key_offset + 1`, assigned by `order_by`.

    Unless they are already numbered, this needs one global sort of the new members (days or
    licensed companies). Fact tables grow with the data, so they are never keyed this way.
    """
    if list(order_by) == [SERIAL] and key_offset == 0:
        key = F.col(SERIAL)
    else:
        key = F.row_number().over(Window.orderBy(*order_by)) + key_offset
    return conform_to_schema(members.withColumn(dimension.key, key), dimension.fields)
