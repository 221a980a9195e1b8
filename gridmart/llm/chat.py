"""Chat transcripts with a loss mask, assembled column-wise in one Arrow buffer per batch."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.llm.arrays import (
    byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from gridmart.llm.corpus import text_or_empty
from gridmart.llm.joins import broadcast_or_salted_join
from gridmart.sources.storage import materialize

# A turn is written as OPEN role SEPARATOR text CLOSE.
OPEN, SEPARATOR, CLOSE = "### ", ": ", "</turn>\n"
TURNS_PER_PART = 1024
_CONTROL_STRINGS = (OPEN, CLOSE.rstrip())
_TURN_PATTERN = re.compile(f"{OPEN}(.*?){SEPARATOR}(.*?){CLOSE}", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_SORT_COLUMNS = ("conv_id", "part", "first_row")
_TRANSCRIPT_SCHEMA = (
    "conv_id long, part long, first_row long, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as transcripts.

    Returns `conv_id`, `part`, `first_row`, `text`, and `loss_spans`: the [start, end) byte ranges
    of the `loss_role` messages. A conversation is normally one row. Longer ones are split by turn
    number into rows of at most `turns_per_part` turns to spread the work across tasks; sort by
    `part` and `first_row` to restore their order.

    Backslashes and control strings are backslash-escaped, so message text cannot inject a turn
    and `parse_turns` recovers the input. Null texts and roles become empty strings, null turn
    numbers sort last, ties are broken by role and text, and duplicate rows are kept as separate
    turns. Rows with a null `conv_id` are dropped, extra columns are ignored, texts are never
    truncated, and empty input produces empty output.
    """
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    sorted_turns = (
        _clean_turns(turns, turns_per_part)
        .withColumn("first_row", F.row_number().over(turn_window).cast("long") - 1)
        .withColumn("opens", F.col("first_row") % turns_per_part == 0)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            assemble_transcripts(batch, loss_role)
            for batch in _rebatch_by_transcript(slice_batches(batches))
        )

    return sorted_turns.mapInArrow(format_batches, _TRANSCRIPT_SCHEMA)


def assemble_transcripts(turns: pa.RecordBatch, loss_role: str) -> pa.RecordBatch:
    """Build transcripts from sorted turns, where `opens` marks each transcript's first turn.

    Offsets are computed from the segment lengths, then each segment type is scattered into a
    preallocated buffer in one vectorised write. The result references that buffer without copying.
    """
    roles = byte_buffer(_escape(turns["role"], (*_CONTROL_STRINGS, SEPARATOR)))
    contents = byte_buffer(_escape(turns["text"], _CONTROL_STRINGS))
    opening, separator, closing = (
        byte_buffer(pa.repeat(delimiter, len(turns)))
        for delimiter in (OPEN, SEPARATOR, CLOSE)
    )
    segments = [opening, roles, separator, contents, closing]
    lengths = np.stack([np.diff(offsets) for _, offsets in segments], axis=1)
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)
    buffer = pa.allocate_buffer(offsets[-1])
    target = np.frombuffer(buffer, np.uint8)
    for (data, _), segment_starts, segment_lengths in zip(
        segments, starts.T, lengths.T
    ):
        target[concat_ranges(segment_starts, segment_lengths)] = data

    is_first_turn = turns["opens"].to_numpy(zero_copy_only=False)
    text_offsets = np.append(starts[is_first_turn, 0], offsets[-1])
    text = pa.LargeStringArray.from_buffers(
        is_first_turn.sum(), pa.py_buffer(text_offsets), buffer
    )
    is_loss_turn = pc.equal(turns["role"], loss_role).to_numpy(zero_copy_only=False)
    span_bounds = (starts[:, -2:] - text_offsets[np.cumsum(is_first_turn) - 1, None])[
        is_loss_turn
    ]
    spans = pa.ListArray.from_arrays(
        lengths_to_offsets(is_loss_turn)[np.append(is_first_turn, True)],
        pa.StructArray.from_arrays(list(span_bounds.T), ["start", "end"]),
    )
    keys = turns.select(_SORT_COLUMNS).filter(is_first_turn)
    return keys.append_column("text", text.cast(pa.string())).append_column(
        "loss_spans", spans
    )


def parse_turns(transcript: str) -> list[tuple[str, str]]:
    """Parse a transcript back into its original (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(transcript)
    ]


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def audit_formatting(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format and re-parse each conversation, returning counts and digests of turns and loss text.

    SHA-256 is sequential, so each multipart conversation is streamed through a single task in
    constant memory. Single-part conversations are audited in place, without another shuffle.
    """
    turns = _clean_turns(turns, turns_per_part)
    multipart_flags = turns.groupBy("conv_id").agg(
        (F.min("part") < F.max("part")).alias("in_parts")
    )
    multipart_ids = materialize(multipart_flags.filter("in_parts"))
    single_part, multipart = (
        format_conversations(
            broadcast_or_salted_join(turns, multipart_ids, "conv_id", how),
            turns_per_part=turns_per_part,
        )
        for how in ("left_anti", "left_semi")
    )
    sorted_parts = multipart.repartition("conv_id").sortWithinPartitions(*_SORT_COLUMNS)
    return single_part.mapInArrow(_audit_batches, _AUDIT_SCHEMA).union(
        sorted_parts.mapInArrow(_audit_batches, _AUDIT_SCHEMA)
    )


def _clean_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    part = F.coalesce(
        F.floor(F.col("turn") / turns_per_part), F.lit(2**63 - 1)
    ).alias("part")
    return turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        part,
        "turn",
        text_or_empty("role"),
        text_or_empty("text"),
    )


def _escape(strings: pa.Array, control_strings: Iterable[str]) -> pa.Array:
    strings = pc.replace_substring(strings, "\\", "\\\\")
    for control in control_strings:
        strings = pc.replace_substring(strings, control, f"{control[0]}\\{control[1:]}")
    return strings


def _rebatch_by_transcript(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no transcript is split across batches."""
    pending = []
    for batch in batches:
        starts = np.flatnonzero(batch["opens"].to_numpy(zero_copy_only=False))
        if len(starts) and (pending or starts[-1]):
            yield pa.concat_batches([*pending, batch.slice(0, starts[-1])])
            pending, batch = [], batch.slice(starts[-1])
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
    results = []
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        results.append({"conv_id": conv_id, **_compute_digests(parts)})
        if len(results) == 4096:
            yield pa.RecordBatch.from_pylist(results)
            results = []
    if results:
        yield pa.RecordBatch.from_pylist(results)


def _compute_digests(parts: Iterable[dict]) -> dict[str, int | str]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        data = part["text"].encode()
        for span in part["loss_spans"]:
            text = unescape(data[span["start"] : span["end"]].decode())
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
