"""Ingest uploaded CSV files: parse typed rows, quarantine bad records and report to senders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from gridmart.functions import parsing
from gridmart.functions.logic import null_to_false
from gridmart.operators.frames import alias_columns, union_all
from gridmart.sources import layouts, uploads
from gridmart.sources.batches import BatchTable

QUARANTINE_SCHEMA = layouts.build_schema(
    file_id=LongType(), record_no=IntegerType(), reason=StringType(), text=StringType()
)


def read_uploads(
    files: DataFrame, feed: layouts.Feed, quarantine_dir: str, batch_id: str
) -> DataFrame:
    """Parse one dataset's files, quarantine invalid input and return the valid records."""
    parsed_df = uploads.parse_uploads(files, feed)
    quarantine = BatchTable(
        files.sparkSession, f"{quarantine_dir}/{feed.name}", QUARANTINE_SCHEMA
    )
    quarantine.write(get_rejected_records(parsed_df), batch_id)
    return get_valid_records(parsed_df, feed)


def get_valid_records(parsed_df: DataFrame, feed: layouts.Feed) -> DataFrame:
    return parsed_df.where(F.col("outcome") == uploads.VALID).select(
        "file_id", *feed.plain.names
    )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per invalid record or unreadable file, with its raw text."""
    is_rejected = F.col("outcome").isin(
        uploads.RAGGED, uploads.BAD_VALUE, uploads.UNREADABLE
    )
    detail_cols = alias_columns(
        reason=F.col("outcome"), text=F.coalesce("record", "unreadable_content")
    )
    return parsed_df.where(is_rejected).select("file_id", "record_no", *detail_cols)


def build_intake_report(files: DataFrame) -> DataFrame:
    """Report each file's missing and extra columns and its record counts by parse outcome."""
    outcome = F.col("outcome")
    header = F.col("header")
    expected = F.col("expected")
    records_df = union_all(
        uploads.parse_uploads(files, feed).select(
            "file_id",
            "header",
            "outcome",
            *alias_columns(dataset=F.lit(feed.name), expected=F.lit(feed.plain.names)),
        )
        for feed in layouts.FEEDS
    )
    count_exprs = dict(
        good_records=F.count_if(outcome == uploads.VALID),
        ragged_records=F.count_if(outcome == uploads.RAGGED),
        bad_value_records=F.count_if(outcome == uploads.BAD_VALUE),
    )
    return (
        records_df.groupBy("file_id", "dataset", "header", "expected")
        .agg(*alias_columns(**count_exprs))
        .select(
            "file_id",
            "dataset",
            header.isNotNull().alias("readable"),
            *count_exprs,
            F.array_except(expected, header).alias("missing_columns"),
            F.filter(header, lambda name: ~F.array_contains(expected, name)).alias(
                "extra_columns"
            ),
        )
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the type of each column in each file, as a reader without a schema would.

    As in pandas, a single missing value promotes an integer column to double and a boolean
    column to string.
    """
    text = F.col("text")
    cells_df = (
        uploads.explode_records(
            uploads.split_header_and_records(
                files.select("file_id", "dataset", "content")
            )
        )
        .where(F.array_size("fields") == F.array_size("header"))
        .select(
            "file_id",
            "dataset",
            "header",
            F.posexplode("fields").alias("place", "text"),
        )
        .withColumns(
            {
                "column_name": F.get("header", "place"),
                "text": parsing.null_if_token(text),
            }
        )
        .where(F.array_position("header", F.col("column_name")) == F.col("place") + 1)
    )
    is_integer = null_to_false(
        parsing.matches(text, parsing.DIGITS) & text.try_cast("bigint").isNotNull()
    )
    inferred_type = (
        F.when(F.bool_and(is_integer), "bigint")
        .when(
            F.bool_and(text.isNull() | parsing.matches(text, parsing.NUMBER)), "double"
        )
        .when(
            F.bool_and(null_to_false(parsing.matches(text, parsing.BOOLEAN))), "boolean"
        )
        .otherwise("string")
    )
    return cells_df.groupBy("file_id", "dataset", "column_name").agg(
        inferred_type.alias("inferred_type")
    )


def summarize_type_drift(files: DataFrame) -> DataFrame:
    """Count files by dataset, column and inferred type."""
    is_numeric = F.col("inferred_type").isin("bigint", "double").alias("is_numeric")
    return (
        infer_column_types(files)
        .groupBy("dataset", "column_name", "inferred_type", is_numeric)
        .agg(F.count("*").alias("file_count"))
    )
