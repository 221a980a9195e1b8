"""Vectorised tokenisation and word shingling of texts into 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridmart.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    byte_buffer,
    combine,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)

SHINGLE_WORDS = 5
_IS_WORD_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])


class Words(NamedTuple):
    """Word `counts` per text, and each word's hash and byte span in `data`, in input order."""

    counts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    data: np.ndarray


class Shingles(NamedTuple):
    """Shingle `counts` per text, and all shingle hashes in input order."""

    counts: np.ndarray
    hashes: np.ndarray


class ShingleBag(NamedTuple):
    """The distinct shingles of each text with their weights, ordered by text."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Lowercase the texts and split them on whitespace and punctuation."""
    lowered = pc.utf8_lower(texts).cast(pa.string())
    data, offsets = byte_buffer(pc.binary_join_element_wise("", lowered, "", " "))
    word_mask = _word_byte_mask(data)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(counts, hash_spans(data, starts, lengths), starts, lengths, data)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each non-empty byte span."""
    blocks = sliding_uint64(data)
    hashes = mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[span_ids] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, combine(mix64(tail_blocks), offsets))
    return hashes


def build_shingles(words: Words, size: int = SHINGLE_WORDS) -> Shingles:
    """Hash every `size`-word shingle. A shorter text yields one, or none if it has no words."""
    text_starts = lengths_to_offsets(words.counts + size - 1)
    padded = np.zeros(text_starts[-1] + size, np.uint64)
    padded[concat_ranges(text_starts[:-1], words.counts)] = words.hashes
    rolling_hashes = np.zeros(text_starts[-1], np.uint64)
    for offset in range(size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + padded[offset : offset + len(rolling_hashes)]
        )
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    return Shingles(
        counts, mix64(rolling_hashes[concat_ranges(text_starts[:-1], counts)])
    )


def build_shingle_bag(shingles: Shingles) -> ShingleBag:
    """Return each text's distinct shingles, weighted by their frequency in that text."""
    text_ids = lengths_to_run_ids(shingles.counts)
    pair_ids = pc.dictionary_encode(
        combine(shingles.hashes, text_ids)
    ).indices.to_numpy()
    weights = np.bincount(pair_ids)
    occurrence_idx = np.empty(len(weights), np.int64)
    occurrence_idx[pair_ids] = np.arange(len(pair_ids))
    return ShingleBag(
        text_ids[occurrence_idx], shingles.hashes[occurrence_idx], weights
    )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Mark ASCII alphanumerics and non-ASCII bytes, except Latin-1, general and CJK punctuation."""
    word_mask = _IS_WORD_BYTE[data]
    lead_idx = np.flatnonzero((data == 0xC2) | (data == 0xE2) | (data == 0xE3))
    first, second = data[lead_idx], data[lead_idx + 1]
    latin = lead_idx[first == 0xC2]
    general_or_cjk = lead_idx[
        (first == 0xE2) & (second <= 0x81) | (first == 0xE3) & (second == 0x80)
    ]
    word_mask[latin[:, None] + np.arange(2)] = False
    word_mask[general_or_cjk[:, None] + np.arange(3)] = False
    return word_mask
