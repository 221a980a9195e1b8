"""Parsing of uploaded CSV files, stored one per row with the full text in a `content` column.

Each upload has its own header and may be malformed, so Spark's CSV source is unsuitable: it
applies one header to all files and guesses at invalid quoting. Regular expressions split files
into records and fields instead, within the scan stage and without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.functions.logic import any_of, null_to_false
from gridmart.functions.parsing import matches, null_if_token, parse_strictly
from gridmart.sources.layouts import Feed

# Parse outcomes for a record, or for a file with no records.
VALID = "good"
RAGGED = "ragged"
BAD_VALUE = "bad_value"
HEADER_ONLY = "header_only"
UNREADABLE = "unreadable"

# RFC 4180. Possessive quantifiers keep matching linear and avoid stack overflow at any file size.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_FIELD_PATTERN = r'(?:[^",\r\n]++|\r(?!\n))*+'
_VALID_CSV_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})(?:(?:,|\r?\n)(?:{_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN}))*+"
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_FIELD_AND_COMMA_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"


def is_readable(content: Column) -> Column:
    """Return whether the content is non-null, has a non-empty line and is correctly quoted."""
    text = _strip_byte_order_mark(content)
    return null_to_false(
        text.rlike(r"[^\r\n]|\r(?!\n)") & matches(text, _VALID_CSV_PATTERN)
    )


def split_header_and_records(files: DataFrame) -> DataFrame:
    """Replace `content` with arrays of `header` names and data `records`.

    For an unreadable file both are null, and its text is kept in `unreadable_content`.
    """
    content = F.col("content")
    records = F.regexp_extract_all(
        _strip_byte_order_mark(content), F.lit(_RECORD_PATTERN), 0
    )
    return (
        files.withColumn("records", F.when(is_readable(content), records))
        .withColumns(
            {
                "header": split_fields(F.get("records", 0)),
                "records": F.slice("records", 2, F.array_size("records")),
                "unreadable_content": F.when(F.isnull("records"), content),
            }
        )
        .drop("content")
    )


def explode_records(split_files: DataFrame) -> DataFrame:
    """Return one row per `record`, with its number and `fields`. Files with none keep one row."""
    return (
        split_files.select(
            "*", F.posexplode_outer("records").alias("record_no", "record")
        )
        .drop("records")
        .withColumns(
            {
                "record_no": F.col("record_no") + 1,
                "fields": split_fields(F.col("record")),
            }
        )
    )


def split_fields(record: Column) -> Column:
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    unquoted = F.transform(fields, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def parse_uploads(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse one dataset's files into the `feed.plain` schema, with an `outcome` for each record.

    Fields are matched by exact header name. A column missing from a file takes the feed's default,
    or null. The typed columns are only meaningful when the outcome is `VALID`.
    """
    column_names = feed.plain.names
    header_indices = F.transform(
        F.lit(column_names),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    raw_values = F.transform(
        "places", lambda index: null_if_token(F.get("fields", index))
    )
    parsed_values = {
        field.name: parse_strictly(F.col("texts")[i], field.dataType)
        for i, field in enumerate(feed.plain)
    }
    split_files = split_header_and_records(
        files.filter(F.col("dataset") == feed.name).select("file_id", "content")
    )
    parsed_records = (
        explode_records(split_files.withColumn("places", header_indices))
        .withColumn("texts", raw_values)
        .withColumns(parsed_values)
    )
    parse_failures = (
        F.col("texts")[i].isNotNull() & F.isnull(name)
        for i, name in enumerate(column_names)
    )
    outcome = (
        F.when(F.isnull("header"), UNREADABLE)
        .when(F.isnull("record"), HEADER_ONLY)
        .when(F.size("fields") != F.size("header"), RAGGED)
        .when(any_of(parse_failures), BAD_VALUE)
        .otherwise(VALID)
    )
    defaults = {
        name: F.when(F.array_contains("header", name), F.col(name)).otherwise(default)
        for name, default in feed.defaults.items()
    }
    # The explode blocks predicate pushdown, which would repeat the parsing in filters on outcome.
    exploded_outcome = F.explode(F.array(outcome)).alias("outcome")
    source_columns = ("file_id", "header", "record_no", "record", "unreadable_content")
    return parsed_records.select(
        *source_columns, exploded_outcome, *column_names
    ).withColumns(defaults)


def _strip_byte_order_mark(content: Column) -> Column:
    return F.when(content.startswith("\ufeff"), F.substr(content, F.lit(2))).otherwise(
        content
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
