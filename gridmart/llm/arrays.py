"""Ragged array, hashing and Arrow buffer utilities for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 256
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit word.
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with a small integer to produce a new hash."""
    return mix64(hashes + (values.astype(np.uint64) + 1) * GOLDEN_GAMMA)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run."""
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array that has no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def python_values(array: pa.Array) -> list:
    """Convert an Arrow array with no nulls at any depth to a list, with structs as tuples.

    Converts whole columns at a time, whereas `to_pylist` creates an Arrow scalar per value.
    """
    if pa.types.is_struct(array.type):
        return list(zip(*map(python_values, array.flatten())))
    if pa.types.is_list(array.type):
        values = python_values(array.flatten())
        offsets = lengths_to_offsets(array.value_lengths())
        return [values[start:end] for start, end in pairwise(offsets.tolist())]
    return array.to_numpy(zero_copy_only=False).tolist()


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit word at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `size` bytes of `column`, not counting the last row.

    Each row adds a fixed byte overhead, which also bounds the work when there are many short texts.
    """
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_OVERHEAD_BYTES
        )[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(offsets // size)), len(batch)]
        ):
            yield batch.slice(start, end - start)
