"""Warehouse integrity checks: coverage, and the constraints that Parquet doesn't enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.operators.constraints import count_duplicates
from gridmart.operators.frames import alias_columns, union_all
from gridmart.warehouse import model
from gridmart.warehouse.star import StarSchema


def check_warehouse(star: StarSchema) -> DataFrame:
    """Return checked and violating row counts per table, column and constraint."""
    results = []
    for table in model.TABLES:
        unique_key = (
            table.unique if isinstance(table, model.Fact) else table.natural_key.name
        )
        results.append(_check_row_constraints(star, table))
        results += [
            _check_uniqueness(star, table, column)
            for column in (table.key, unique_key)
            if column
        ]
    return union_all(results)


def calendar_coverage(star: StarSchema) -> DataFrame:
    """Count each fact table's rows for every calendar day, to reveal gaps and spikes."""
    count_col_to_fact = {f"{fact.feed.name}_facts": fact for fact in model.FACTS}
    fact_dates = union_all(
        star.table(fact).select("date_key", F.lit(1).alias(name))
        for name, fact in count_col_to_fact.items()
    )
    daily_counts = fact_dates.groupBy("date_key").agg(
        *(F.count(name).alias(name) for name in count_col_to_fact)
    )
    return (
        star.table(model.DIM_DATE)
        .join(daily_counts, "date_key", "left")
        .fillna(0, list(count_col_to_fact))
    )


def dimension_usage(star: StarSchema) -> DataFrame:
    """Count the facts that reference each distributor, class, band and technology.

    Unreferenced members get a count of 0. Facts with a null key are counted under a null member.
    """
    results = []
    for fact in model.FACTS:
        dimensions = [link.dimension for link in fact.links if link is not fact.date]
        foreign_keys = star.table(fact).select(
            [F.col(dim.key).alias(dim.name) for dim in dimensions]
        )
        references = foreign_keys.unpivot(
            [], foreign_keys.columns, "dimension", "member_key"
        )
        members = [
            star.table(dim)
            .select(F.lit(dim.name), dim.key, dim.natural_key.name)
            .toDF("dimension", "member_key", "member")
            for dim in dimensions
        ]
        fact_counts = references.groupBy("dimension", "member_key").agg(
            F.count("*").alias("fact_count")
        )
        usage = union_all(members).join(
            fact_counts, ["dimension", "member_key"], "full"
        )
        results.append(
            usage.select(F.lit(fact.name).alias("table_name"), "*").fillna(
                0, "fact_count"
            )
        )
    return union_all(results)


def _check_row_constraints(star: StarSchema, table: model.Table) -> DataFrame:
    """Check not-null, allowed-value, length and foreign key constraints in a single scan."""
    df = star.table(table)
    violations = {
        (field.name, reason): condition
        for field in table.fields
        for reason, condition in field.breaches().items()
        if reason != "overflow"
    }
    for link in table.links if isinstance(table, model.Fact) else ():
        foreign_key = link.dimension.key
        natural_key = link.dimension.natural_key.name
        df = df.join(star.members(link.dimension), foreign_key, "left")
        is_allowed_null = F.isnull(foreign_key) & F.lit(link.reject_as is None)
        violations[foreign_key, "unknown_key"] = (
            F.isnull(natural_key) & ~is_allowed_null
        )
    result_structs = [
        F.struct(
            _build_check_result_columns(
                table, column, reason, F.count("*"), F.count_if(condition)
            )
        )
        for (column, reason), condition in violations.items()
    ]
    return df.agg(F.array(result_structs).alias("lines")).select(F.inline("lines"))


def _check_uniqueness(star: StarSchema, table: model.Table, column: str) -> DataFrame:
    result_cols = _build_check_result_columns(
        table, column, "repeated_key", F.col("row_count"), F.col("repeats")
    )
    return count_duplicates(star.table(table), column).select(result_cols)


def _build_check_result_columns(
    table: model.Table,
    column: str,
    violation: str,
    row_count: Column,
    violation_count: Column,
) -> list[Column]:
    return alias_columns(
        table_name=F.lit(table.name),
        column_name=F.lit(column),
        violation=F.lit(violation),
        rows_checked=row_count,
        violating_rows=violation_count,
    )
