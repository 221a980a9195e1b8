"""Skew-resistant joins against materialized intermediate tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.operators.joins import is_broadcastable
from gridmart.operators.skew import salted_join

BROADCAST_LIMIT_ROWS = 500_000


def fits_broadcast(table: DataFrame) -> bool:
    """Check both byte size and row count, because ids and flags compress very well in Parquet."""
    return is_broadcastable(table) and table.count() <= BROADCAST_LIMIT_ROWS


def broadcast_if_it_fits(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if fits_broadcast(table) else table


def broadcast_or_salted_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join `rows` to a materialized table, or use `salted_join` if it is too large."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)
    return salted_join(rows, table, key, how)
