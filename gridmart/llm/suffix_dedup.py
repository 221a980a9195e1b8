"""Exact substring deduplication using a distributed sparse suffix array.

A *window* is a `length`-byte substring of a text. Its *anchor* is its minimizer, the q-gram with
the smallest hash, so identical windows have the same anchor at the same offset. Consecutive
windows that share an anchor form a *segment*. Spark buckets segments by anchor, and tasks refine
the buckets with multiple distinct segments to find the identical windows. Most anchors occur only
once, and the bytes of their segments are never shuffled.
"""

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.arrays import (
    byte_buffer,
    run_start_mask,
    sliding_uint64,
    concat_ranges,
    slice_batches,
)
from gridmart.llm.corpus import get_document_texts, with_text
from gridmart.llm.spans import remove_spans, merge_spans
from gridmart.llm.suffix_buckets import GRAM_BYTES, find_repeated_windows
from gridmart.llm.words import hash_spans
from gridmart.operators.frames import alias_columns, union_all
from gridmart.operators.skew import salted_join
from gridmart.sources.storage import materialize

_DIGEST_BYTES = 16
_SCAN_BYTES = 2**20
_SEGMENTS_PER_SORT = 2048
# Windows per block at each level of recursively splitting an oversized bucket.
_BLOCK_WINDOWS = (64, 8, 1)
_OCCURRENCE_SCHEMA = (
    "doc_id long, start long, windows long, lead long, bucket long, digest binary"
)
_RUN_SCHEMA = "digest binary, first long, windows long"


def remove_repeated_strings(
    docs: DataFrame, length: int = 400, bucket_limit: int = 512
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that occurs more than once.

    Returns `doc_id`, the remaining bytes as `text`, the `removed` [start, end) spans as byte
    offsets into the original, and their total length `n_removed`. All occurrences are removed,
    including the first and any that overlap within a document. Matches never cross documents, and
    a span boundary may split a multi-byte character. Nothing is removed from null, empty or short
    texts, and long texts are scanned in full. Irregular document ids and extra columns follow the
    package conventions.

    Identical segments are deduplicated before sorting. A bucket with more than `bucket_limit`
    distinct segments is split on longer substrings that identical windows share, so the result
    stays exact.
    """
    if length < 2 * GRAM_BYTES or length % GRAM_BYTES:
        raise ValueError(
            f"The length must be a multiple of {GRAM_BYTES}, and at least twice that."
        )
    documents = get_document_texts(docs).withColumn(
        "text", F.col("text").cast("binary")
    )

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=_SCAN_BYTES // 4):
            for scan_start in range(0, batch["text"].nbytes, _SCAN_BYTES):
                yield _extract_segments(batch, scan_start, length)

    occurrences = materialize(documents.mapInArrow(segment_batches, _OCCURRENCE_SCHEMA))
    candidate_buckets = _non_singleton_bucket_sizes(occurrences)
    candidates = materialize(
        salted_join(occurrences, candidate_buckets, "bucket", "left_semi")
    )
    first_occurrence = F.min(F.struct("doc_id", "start")).alias("example")
    segments = materialize(
        candidates.groupBy("digest", "bucket", "lead", "windows").agg(
            first_occurrence, F.count("*").alias("copies")
        )
    )
    runs = _find_repeated_runs(
        segments,
        lambda df: _fetch_bytes(df, documents, length),
        length,
        bucket_limit,
        [block_size for block_size in _BLOCK_WINDOWS if block_size < length],
    )
    start = F.col("start") + F.col("first")
    spans = salted_join(candidates.drop("windows"), runs, "digest").select(
        "doc_id", *alias_columns(start=start, end=start + F.col("windows") + length - 1)
    )
    return remove_spans(documents, merge_spans(spans))


def _find_repeated_runs(
    segments: DataFrame,
    with_bytes: Callable[[DataFrame], DataFrame],
    length: int,
    bucket_limit: int,
    block_sizes: Sequence[int],
) -> DataFrame:
    """Return the runs of repeated windows (`digest`, `first`, `windows`) in distinct segments."""
    bucket_sizes = _non_singleton_bucket_sizes(segments)
    candidates = materialize(salted_join(segments, bucket_sizes, "bucket"))
    is_oversized = (F.col("size") > bucket_limit) & F.lit(bool(block_sizes))
    sortable = candidates.filter(~is_oversized)
    runs = [
        segments.filter(F.col("copies") > 1).select(
            "digest", F.lit(0).alias("first"), "windows"
        ),
        _sort_buckets(with_bytes(sortable), sortable.count(), length),
    ]
    if not bucket_sizes.filter(is_oversized).isEmpty():
        blocks = materialize(
            _split_segments(
                with_bytes(candidates.filter(is_oversized)), length, block_sizes[0]
            )
        )
        grouped_blocks = blocks.groupBy("digest", "bucket", "lead", "windows", "bytes")
        children = materialize(grouped_blocks.agg(F.sum("copies").alias("copies")))
        child_runs = _find_repeated_runs(
            children, lambda df: df, length, bucket_limit, block_sizes[1:]
        )
        joined = salted_join(
            blocks.select("digest", "parent", "shift"), child_runs, "digest"
        )
        runs.append(
            joined.selectExpr("parent AS digest", "first + shift AS first", "windows")
        )
    return materialize(union_all(runs))


def _non_singleton_bucket_sizes(segments: DataFrame) -> DataFrame:
    bucket_sizes = segments.groupBy("bucket").agg(F.count("*").alias("size"))
    return materialize(bucket_sizes.filter(F.col("size") > 1))


def _sort_buckets(segments: DataFrame, num_segments: int, length: int) -> DataFrame:
    def find_group_runs(group: pa.Table) -> pa.Table:
        runs = find_repeated_windows(
            group["bytes"].combine_chunks(), group["lead"].to_numpy(), length
        )
        is_unique_segment = group["copies"].to_numpy()[runs[0]] == 1
        segment_idx, starts, counts = (values[is_unique_segment] for values in runs)
        return pa.table(
            dict(digest=group["digest"].take(segment_idx), first=starts, windows=counts)
        )

    num_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_groups = max(math.ceil(num_segments / _SEGMENTS_PER_SORT), 4 * num_partitions)
    sort_input = segments.select("bucket", "digest", "lead", "copies", "bytes")
    return sort_input.groupBy(F.pmod("bucket", num_groups)).applyInArrow(
        find_group_runs, _RUN_SCHEMA
    )


def _split_segments(segments: DataFrame, length: int, block_size: int) -> DataFrame:
    """Split segments into blocks of windows by their distance from the anchor.

    All windows in a block share a substring of `length - block_size + 1` bytes around the anchor.
    It is hashed into the new bucket key, so identical windows stay in the same bucket.
    """
    lead = F.col("lead")
    min_lead = F.col("lead") - F.col("windows") + 1
    block_min_lead = F.col("block") * block_size
    new_lead = F.least(block_min_lead + block_size - 1, lead)
    num_windows = new_lead - F.greatest(block_min_lead, min_lead) + 1
    block_bytes = F.substring("bytes", lead - new_lead + 1, num_windows + length - 1)
    common_bytes = F.substring(
        "bytes", lead - block_min_lead + 1, length - block_size + 1
    )
    block_ids = F.sequence(F.floor(min_lead / block_size), F.floor(lead / block_size))
    return segments.withColumn("block", F.explode(block_ids)).select(
        "copies",
        *alias_columns(
            parent=F.col("digest"),
            shift=lead - new_lead,
            digest=F.substring(F.unhex(F.sha2(block_bytes, 256)), 1, _DIGEST_BYTES),
            bucket=F.xxhash64("block", common_bytes),
            lead=new_lead,
            windows=num_windows,
            bytes=block_bytes,
        ),
    )


def _fetch_bytes(segments: DataFrame, documents: DataFrame, length: int) -> DataFrame:
    """Add each segment's `bytes`, read from its `example` occurrence.

    Segments are grouped by document first, so each text is joined only once.
    """
    segment_list = F.collect_list(
        F.struct("example.start", *segments.drop("example").columns)
    )
    segments_by_doc = materialize(
        segments.groupBy("example.doc_id").agg(segment_list.alias("wanted"))
    )

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            exploded = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            data, offsets = byte_buffer(batch["text"])
            starts = (
                np.repeat(offsets[:-1], batch["wanted"].value_lengths())
                + exploded["start"]
            )
            ends, data = starts + exploded["windows"] + length - 1, data.tobytes()
            segment_bytes = [
                data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield exploded.append_column("bytes", pa.array(segment_bytes, pa.binary()))

    schema = segments_by_doc.select(
        F.inline("wanted"), F.lit(b"").alias("bytes")
    ).schema
    return with_text(segments_by_doc, documents).mapInArrow(extract_bytes, schema)


def _extract_segments(
    batch: pa.RecordBatch, scan_start: int, length: int
) -> pa.RecordBatch:
    """Extract segments for the windows starting in the `_SCAN_BYTES` bytes from `scan_start`."""
    data, offsets = byte_buffer(batch["text"])
    data = data[scan_start : scan_start + _SCAN_BYTES + length - 1]
    offsets = offsets - scan_start
    doc_bounds = offsets.clip(0, len(data))
    anchor_bytes = max(4, 2 ** ((length // 4).bit_length() - 1))
    window_counts = np.maximum(np.diff(doc_bounds) - length + 1, 0)
    window_starts = concat_ranges(doc_bounds[:-1], window_counts)
    anchors = _anchor_offsets(data, anchor_bytes, length)[window_starts]
    run_starts = np.flatnonzero(run_start_mask(anchors))
    starts = window_starts[run_starts]
    sizes = np.diff(run_starts, append=len(window_starts))
    anchors = anchors[run_starts].astype(np.int64)
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    view = memoryview(data)
    digests = [
        hashlib.sha256(view[start : start + size + length - 1]).digest()[:_DIGEST_BYTES]
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_idx),
            "start": starts - offsets[row_idx],
            "windows": sizes,
            "lead": anchors - starts,
            "bucket": hash_spans(
                data, anchors, np.full(len(anchors), anchor_bytes)
            ).view(np.int64),
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _anchor_offsets(data: np.ndarray, anchor_bytes: int, length: int) -> np.ndarray:
    """Return the offset of each window's minimum-hash q-gram, taking the leftmost on ties."""
    hashes = sliding_uint64(data).astype(np.uint32)
    width = 4
    while width < anchor_bytes:
        mixed = hashes[:-width] * np.uint32(0x9E3779B1)
        hashes = (mixed ^ mixed >> 15) + hashes[width:]
        width = 2 * width
    min_keys = (hashes * np.uint32(0x85EBCA6B)).astype(np.uint64) << 32
    min_keys |= np.arange(len(min_keys), dtype=np.uint64)
    grams_covered = 1
    grams_per_window = length - anchor_bytes + 1
    while grams_covered < grams_per_window:
        step = min(grams_covered, grams_per_window - grams_covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        grams_covered = grams_covered + step
    return min_keys.astype(np.uint32)
