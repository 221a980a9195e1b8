"""Helpers for order-insensitive row comparison, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(root: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under `root`, to verify that none changed."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the input tables and return its (name, type) columns and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        result = connection.execute(sql)
        types = [(name, str(dtype).lower()) for name, dtype, *_ in result.description]
        return [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in types
        ], result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.dtypes == columns, f"{df.dtypes} instead of {columns}"
    assert_same_rows(df, rows)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        rows_match = len(got) == len(wanted) and all(map(_values_match, got, wanted))
        assert rows_match, f"{got} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
    return non_floats, floats


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
