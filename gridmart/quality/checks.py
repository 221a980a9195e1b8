"""Constraint checks that return the violating rows so senders can correct them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.text import normalise_name
from gridmart.operators.constraints import Field, find_orphan_rows, find_duplicate_keys
from gridmart.operators.frames import run_row_checks, alias_columns, nullify_nan
from gridmart.operators.joins import edit_distance_join
from gridmart.sources.storage import materialize


def find_missing_values(
    df: DataFrame, id_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Find nulls and NaNs in required columns, counting occurrences per row ID and column."""
    checks = [
        (F.isnull(field.name), {"column_name": F.lit(field.name)})
        for field in fields
        if field.required and field.name in df.columns
    ]
    violations_df = run_row_checks(
        nullify_nan(df), [F.col(id_col).alias("row_id")], checks
    )
    return violations_df.groupBy("row_id", "column_name").agg(
        F.count("*").alias("copies")
    )


def find_domain_violations(
    df: DataFrame, id_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Find strings that exceed their column's maximum length or are not in its allowed values."""
    checks = [
        (
            is_violated,
            {
                "column_name": F.lit(field.name),
                "violation": F.lit(violation),
                "bad_value": F.col(field.name),
            },
        )
        for field in fields
        if field.name in df.columns and (field.max_length or field.allowed)
        for violation, is_violated in field.breaches().items()
        if violation in ("not_allowed", "too_long")
    ]
    violations_df = run_row_checks(df, [F.col(id_col).alias("row_id")], checks)
    return violations_df.distinct().withColumn("value_length", F.length("bad_value"))


def duplicate_keys(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Find duplicate keys. A `version_count` of 1 means the key's rows are exact duplicates."""
    detail_cols = alias_columns(
        column_name=F.lit(key_col), key_value=F.col(key_col).cast("string")
    )
    return find_duplicate_keys(df, key_col, id_col).select(
        *detail_cols, "row_count", "version_count"
    )


def find_unmatched_keys(
    reports: DataFrame, key_col: str, lookup_df: DataFrame
) -> DataFrame:
    """Find rows whose key has no match in the single-column `lookup_df` once cast to its type."""
    join_key = F.col(key_col).cast(lookup_df.schema[0].dataType).alias("key")
    detail_cols = alias_columns(
        column_name=F.lit(key_col), key_value=F.col("key").cast("string")
    )
    return find_orphan_rows(
        reports.select("report_id", join_key), "key", lookup_df
    ).select("report_id", *detail_cols)


def suggest_disco_names(
    reports: DataFrame, discos: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Count rows per unlicensed `disco` name and suggest the closest licensed name, if any.

    Matches must be within `max_edits`, ignoring case and whitespace. Ties are broken by name.
    """
    name_counts_df = reports.groupBy(F.col("disco").alias("reported_name")).agg(
        F.count("*").alias("row_count")
    )
    unmatched_df = materialize(
        find_orphan_rows(name_counts_df, "reported_name", discos.select("disco_name")),
        "names",
    )
    candidates_df = edit_distance_join(
        unmatched_df.select(
            "reported_name", normalise_name("reported_name").alias("typed")
        ),
        discos.select("disco_name", normalise_name("disco_name").alias("licensed")),
        "typed",
        "licensed",
        max_edits,
    )
    best_matches_df = candidates_df.groupBy("reported_name").agg(
        F.min_by("disco_name", F.struct("distance", "disco_name")).alias(
            "suggested_name"
        ),
        F.min("distance").alias("distance"),
    )
    return unmatched_df.join(best_matches_df, "reported_name", "left")
