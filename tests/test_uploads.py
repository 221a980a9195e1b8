"""Tests for CSV upload ingestion, checked against a character-by-character reference parser."""

import re
from collections import Counter

import pytest

from gridmart.plans import intake, queries
from gridmart.sources import layouts
from gridmart.sources.tables import read_table
from tests import brute_force, made_up
from tests.comparison import assert_same_rows, collect_rows

READERS = {
    "consumption": queries.read_consumption_files,
    "outages": queries.read_outage_files,
    "renewable": queries.read_renewable_files,
}


def load_uploads(data_dir: str) -> list[tuple[dict, brute_force.ParsedUpload]]:
    files = brute_force.table(data_dir, "csv_files")
    return [
        (file, brute_force.read_upload(file))
        for file in files
        if file["dataset"] in READERS
    ]


@pytest.mark.parametrize("dataset", READERS)
def test_valid_records_match_reference_parser(spark, data_dir, dataset):
    uploads = [
        upload for file, upload in load_uploads(data_dir) if file["dataset"] == dataset
    ]
    expected = [record for upload in uploads for record in upload.good]
    assert expected
    assert_same_rows(READERS[dataset](spark, data_dir), expected)


def test_intake_report(spark, data_dir):
    expected = []
    for file, upload in load_uploads(data_dir):
        expected_columns, header = (
            brute_force.FEEDS[file["dataset"]].plain.names,
            upload.header,
        )
        counts = len(upload.good), upload.ragged, upload.bad_values
        missing = header and [name for name in expected_columns if name not in header]
        extra = header and [name for name in header if name not in expected_columns]
        expected.append(
            (file["file_id"], file["dataset"], bool(header), *counts, missing, extra)
        )
    assert_same_rows(queries.file_intake_report(spark, data_dir), expected)


def infer_column_type(values: list[str | None]) -> str:
    if all(
        v and re.fullmatch("[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63
        for v in values
    ):
        return "bigint"
    if all(v is None or brute_force.NUMBER.fullmatch(v) for v in values):
        return "double"
    return (
        "boolean"
        if all(v and v.lower() in ("true", "false") for v in values)
        else "string"
    )


def test_inferred_column_types(spark, data_dir):
    type_counts = Counter()
    for file in brute_force.table(data_dir, "csv_files"):
        header, *records = brute_force.parse_csv_records(file["content"]) or [[]]
        well_formed = [record for record in records if len(record) == len(header)]
        for name in set(header) if well_formed else ():
            dtype = infer_column_type(
                [
                    brute_force.or_null(record[header.index(name)])
                    for record in well_formed
                ]
            )
            type_counts[
                file["dataset"], name, dtype, dtype in ("bigint", "double")
            ] += 1
    expected = [(*key, count) for key, count in type_counts.items()]
    assert_same_rows(queries.infer_file_column_types(spark, data_dir), expected)


def test_invalid_records_and_unreadable_files_are_quarantined(
    spark, awkward_dir, tmp_path
):
    files_df = read_table(spark, awkward_dir, "csv_files")
    intake.read_uploads(files_df, layouts.OUTAGES, str(tmp_path), "monday")
    expected = []
    for file, upload in load_uploads(awkward_dir):
        reason_counts = Counter(
            ragged=upload.ragged,
            bad_value=upload.bad_values,
            unreadable=not upload.header,
        )
        if file["dataset"] == "outages":
            expected += [
                (file["file_id"], reason) for reason in reason_counts.elements()
            ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/outages").select("file_id", "reason"), expected
    )


def test_quarantine_preserves_raw_text(spark, tmp_path):
    # Synthetic files, intentionally malformed.
    contents = ["year,state\n2020,Ash\nsoon,Ash\n", 'year\n"cut off']
    rows = [
        dict(file_id=n, dataset="renewable", content=text)
        for n, text in enumerate(contents)
    ]
    intake.read_uploads(
        made_up.make_dataframe(spark, "csv_files", rows),
        layouts.RENEWABLE,
        str(tmp_path),
        "b",
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/renewable").drop("batch_id"),
        [(0, 2, "bad_value", "soon,Ash"), (1, None, "unreadable", contents[1])],
    )


def test_large_file_with_long_quoted_field_is_not_truncated(spark, tmp_path):
    long_field = 'a "b",\n' * 100_000
    content = (
        "year,state\n"
        + '2020,"Ash"\n' * 50_000
        + '2021,"'
        + long_field.replace('"', '""')
        + '"'
    )
    files_df = made_up.make_dataframe(
        spark, "csv_files", [dict(file_id=1, dataset="renewable", content=content)]
    )
    records_df = intake.read_uploads(files_df, layouts.RENEWABLE, str(tmp_path), "b")
    counts = sorted(collect_rows(records_df.groupBy("year", "state").count()))
    assert counts == [(2020, "Ash", 50_000), (2021, long_field, 1)]
