"""Brute-force reference implementations of the library's computations, in plain Python."""

import math
import re
from dataclasses import dataclass, field
from datetime import datetime
from fractions import Fraction

import pyarrow.parquet as pq
from pandas._libs.parsers import STR_NA_VALUES

from gridmart.sources import layouts

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
FEEDS = {feed.name: feed for feed in layouts.FEEDS}


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def parse_csv_records(content: str | None) -> list[list[str]]:
    """Parse CSV content character by character. Return no records if the quoting is malformed."""
    text = (content or "").removeprefix("\ufeff")
    records, fields, state = [], [""], "line start"
    for position, char in enumerate(text):
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif text.startswith("\r\n", position):
            continue
        elif char == "\n":
            records += [fields] * (state != "line start")
            fields, state = [""], "line start"
        elif char == ",":
            fields, state = [*fields, ""], "field start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            return []
        else:
            fields[-1] += char
            state = "plain"
    return [] if state == "quoted" else records + [fields] * (state != "line start")


def or_null(text: str) -> str | None:
    return None if text in STR_NA_VALUES else text


def parse_typed_value(text: str | None, data_type: str) -> object:
    """Parse `text` as `data_type`, raising ValueError if it is invalid for that type."""
    if text is None or data_type == "string":
        return text
    if data_type == "boolean":
        return bool(["false", "true"].index(text.lower()))
    if data_type in ("date", "timestamp_ntz"):
        timestamp = datetime.fromisoformat(text)
        value = (
            timestamp.date()
            if data_type == "date"
            else timestamp.replace(microsecond=0)
        )
        is_valid = str(value) == text
    elif not NUMBER.fullmatch(text):
        raise ValueError(text)
    elif data_type == "double":
        value = float(text)
        is_valid = math.isfinite(value)
    else:
        value = int(Fraction(text))
        limit = 2 ** (31 if data_type == "int" else 63)
        is_valid = value == Fraction(text) and -limit <= value < limit
    if not is_valid:
        raise ValueError(text)
    return value


@dataclass
class ParsedUpload:
    header: list[str] | None = None
    good: list[tuple] = field(default_factory=list)
    ragged: int = 0
    bad_values: int = 0


def read_upload(file: dict) -> ParsedUpload:
    feed = FEEDS[file["dataset"]]
    records = parse_csv_records(file["content"])
    upload = ParsedUpload(records[0] if records else None)
    for record in records[1:]:
        if len(record) != len(upload.header):
            upload.ragged += 1
            continue
        raw_values = dict(reversed(list(zip(upload.header, map(or_null, record)))))
        try:
            values = [
                (
                    parse_typed_value(
                        raw_values[column.name], column.dataType.simpleString()
                    )
                    if column.name in raw_values
                    else feed.defaults.get(column.name)
                )
                for column in feed.plain
            ]
        except ValueError:
            upload.bad_values += 1
        else:
            upload.good.append((file["file_id"], *values))
    return upload


def expected_file_statuses(files: list[dict]) -> list[tuple]:
    """Return the status that streaming ingestion should report for each file."""
    statuses, first_file_ids = [], {}
    for file in sorted(files, key=lambda file: (file["received_at"], file["file_id"])):
        if file["dataset"] not in FEEDS:
            continue
        upload = read_upload(file)
        first_id = first_file_ids.setdefault(
            (file["dataset"], file["content"]), file["file_id"]
        )
        if upload.header is None:
            status = "unreadable", None, 0
        elif first_id != file["file_id"]:
            status = "repeat", first_id, 0
        else:
            status = "loaded", None, len(upload.good)
        statuses.append((file["file_id"], file["dataset"], *status))
    return statuses
