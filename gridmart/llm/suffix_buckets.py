"""Find repeated windows in a batch of text segments using bucket-pointer refinement.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
"""

import numpy as np
import pyarrow as pa

from gridmart.llm.arrays import (
    LOW_BYTE_MASKS,
    byte_buffer,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    run_start_indices,
)

GRAM_BYTES = 8


def refine_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort complete buckets of suffixes by `keys` and split them where the keys differ.

    A suffix's pointer is the start index of its bucket in the suffix array and is updated in
    place. The keys must sort by bucket first. Returns the suffixes that still share a bucket.
    """
    order = np.argsort(keys)
    suffixes = suffixes[order]
    is_bucket_start = run_start_mask(keys[order])
    old_pointers = pointers[suffixes]
    pointers[suffixes] = (
        old_pointers
        + run_start_indices(is_bucket_start)
        - run_start_indices(run_start_mask(old_pointers))
    )
    return suffixes[~(is_bucket_start & np.roll(is_bucket_start, -1))]


def compute_bucket_pointers(
    grams: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of a sequence of q-grams by their first `depth` q-grams.

    Returns each suffix's 1-based bucket pointer and the suffixes in non-singleton buckets.
    Suffixes are initially bucketed by their first q-gram. Each pass sorts the tied suffixes by the
    pointer at a later offset, which reflects all earlier passes, so the sorted depth doubles.
    """
    pointers = np.zeros(len(grams) + depth, np.int64)
    pointers[: len(grams)] = 1
    tied = refine_buckets(pointers, np.arange(len(grams)), grams)
    sorted_depth = 1
    while sorted_depth < depth and len(tied):
        offset = min(sorted_depth, depth - sorted_depth)
        tied = refine_buckets(
            pointers, tied, pointers[tied] << 32 | pointers[tied + offset]
        )
        sorted_depth += offset
    return pointers[: len(grams)], tied


def find_repeated_windows(
    segments: pa.Array, anchor_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the runs of duplicated `length`-byte windows as (segment index, start, count) arrays.

    `anchor_offsets` gives the byte offset of each segment's anchor, and identical windows start
    the same distance before it. Aligning anchors to q-gram boundaries means only every eighth
    suffix needs sorting. That sort compares the full q-grams inside each window; a final
    refinement compares the remaining eight bytes, which are split between its two ends.
    """
    data, offsets = byte_buffer(segments)
    sizes = np.diff(offsets)
    padding = -anchor_offsets % GRAM_BYTES
    padded_offsets = GRAM_BYTES * lengths_to_offsets(
        (padding + sizes) // GRAM_BYTES + 1
    )
    starts = padded_offsets[:-1] + padding
    text = np.zeros(padded_offsets[-1], np.uint8)
    text[concat_ranges(starts, sizes)] = data
    is_window_start = np.zeros(len(text), bool)
    is_window_start[concat_ranges(starts, sizes - length + 1)] = True

    grams = text.view("<u8")
    depth = length // GRAM_BYTES - 1
    pointers, tied = compute_bucket_pointers(grams.byteswap(), depth)
    tied = tied[tied > 0]
    is_repeated = np.zeros(len(text), bool)
    for shift in range(GRAM_BYTES):
        candidates = tied[is_window_start[GRAM_BYTES * (tied - 1) + shift]]
        edge_bytes = (
            grams[candidates - 1] & ~LOW_BYTE_MASKS[shift]
            | grams[candidates + depth] & LOW_BYTE_MASKS[shift]
        )
        edge_pointers = np.zeros(len(candidates), np.int64)
        edge_ties = refine_buckets(
            edge_pointers, np.arange(len(candidates)), edge_bytes
        )
        matches = refine_buckets(
            edge_pointers,
            edge_ties,
            edge_pointers[edge_ties] << 32 | pointers[candidates[edge_ties]],
        )
        is_repeated[GRAM_BYTES * (candidates[matches] - 1) + shift] = True

    run_bounds = np.flatnonzero(np.diff(is_repeated, prepend=False))
    segment_idx = np.searchsorted(starts, run_bounds[::2], side="right") - 1
    return (
        segment_idx,
        run_bounds[::2] - starts[segment_idx],
        run_bounds[1::2] - run_bounds[::2],
    )
