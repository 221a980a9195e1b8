"""Split batches of texts into lines, sentences and anchor n-grams, and hash each unit's words."""

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from gridmart.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from gridmart.llm.spellings import (
    NormalisedWords,
    phrase_checksums,
    extract_phrases,
    split_and_normalise,
)

UNIT_SCHEMA = (
    "doc_id long, rank long, start long, end long, first int, last int, whole boolean, "
    "before tinyint, after tinyint, digest binary"
)
_SENTENCE_ENDS = [ord(mark) for mark in ".!?"]
# Window size, in gaps between words, for choosing split points in a long sentence.
_SPLIT_WINDOW_GAPS = 15
# Minimum anchor length in words, long enough to make chance matches unlikely.
_ANCHOR_WORDS = 20


def hashed_units(
    batch: pa.RecordBatch, unit_end: re.Pattern, fold_words: int | None, min_words: int
) -> pa.RecordBatch:
    """Split a batch of `doc_id`, `rank` and `text` into hashed units matching `UNIT_SCHEMA`.

    A unit spans the code points [`start`, `end`) and the words [`first`, `last`) of its text.
    `whole` marks a complete line or paragraph. `before` and `after` are short hashes of the
    adjacent words, or null at the ends of the text.
    """
    texts = batch["text"].to_pylist()
    joined = " ".join(texts)
    char_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    words = split_and_normalise(joined)
    starts = words.starts
    word_offsets = np.searchsorted(words.starts, char_offsets)
    hashes = phrase_checksums(words, np.arange(len(starts))).astype(np.uint64)

    unit_ends = [match.end() for match in unit_end.finditer(joined)]
    bounds = _merge_boundaries(word_offsets, np.searchsorted(starts, unit_ends))
    in_long_unit = np.zeros(len(starts) + 1, bool)
    anchors = np.empty(0, np.int64)
    anchor_words = 0
    if fold_words:
        in_long_unit[:-1] = np.repeat(np.diff(bounds) > fold_words, np.diff(bounds))
        sentence_ends = np.flatnonzero(np.isin(words.finals, _SENTENCE_ENDS)) + 1
        bounds = _merge_boundaries(bounds, sentence_ends[in_long_unit[sentence_ends]])
        oversized = np.flatnonzero(
            np.diff(bounds) > max(fold_words, _SPLIT_WINDOW_GAPS)
        )
        bounds = _merge_boundaries(
            bounds,
            _find_sentence_splits(words, bounds[oversized], bounds[oversized + 1]),
        )
        anchor_words = min(max(min_words, _ANCHOR_WORDS), fold_words)
        anchors = _find_anchors(hashes, word_offsets, anchor_words, fold_words)

    first = np.append(bounds[:-1], anchors)
    last = np.append(bounds[1:], anchors + anchor_words)
    doc_idx = np.searchsorted(word_offsets, first, "right") - 1
    is_segment = np.arange(len(first)) < len(bounds) - 1
    starts_doc = first == word_offsets[doc_idx]
    ends_doc = last == word_offsets[doc_idx + 1]
    start = starts[first] - char_offsets[doc_idx]
    end = (
        np.where(
            ends_doc, char_offsets[doc_idx + 1] - 1, starts.take(last, mode="clip")
        )
        - char_offsets[doc_idx]
    )
    # Leading whitespace belongs to the text's first unit, unless it contains a unit delimiter.
    for i in np.flatnonzero(is_segment & starts_doc & (start > 0)):
        if not unit_end.search(texts[doc_idx[i]], 0, start[i]):
            start[i] = 0
    short_hashes = hashes.astype(np.int8)
    digests = [
        blake2b(unit, digest_size=16).digest()
        for unit in extract_phrases(words, first, last)
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "rank": batch["rank"].take(doc_idx),
            "start": start,
            "end": end,
            "first": (first - word_offsets[doc_idx]).astype(np.int32),
            "last": (last - word_offsets[doc_idx]).astype(np.int32),
            "whole": is_segment & ~in_long_unit[first],
            "before": pa.array(short_hashes[first - 1], mask=starts_doc),
            "after": pa.array(short_hashes.take(last, mode="clip"), mask=ends_doc),
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _merge_boundaries(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Both inputs are sorted, so a stable sort merges them much faster than `np.union1d`.
    merged = np.sort(np.append(left, right), kind="stable")
    return merged[run_start_mask(merged)]


def _find_anchors(
    hashes: np.ndarray, word_offsets: np.ndarray, anchor_words: int, passage_words: int
) -> np.ndarray:
    """Return the start of the minimum-hash n-gram in each `passage_words` window (winnowing).

    All copies of a passage therefore share an anchor, regardless of line and sentence boundaries.
    As in `_find_sentence_splits`, runs of a single repeated word are skipped.
    """
    window_starts = concat_ranges(
        word_offsets[:-1], np.maximum(np.diff(word_offsets) - passage_words + 1, 0)
    )
    if not len(window_starts):
        return window_starts
    ngram_hashes = mix64(
        np.correlate(hashes, mix64(np.arange(1, anchor_words + 1, dtype=np.uint64)))
    )
    anchors = _sliding_argmin(ngram_hashes, passage_words - anchor_words + 1)[
        window_starts
    ]
    anchors = anchors[run_start_mask(anchors)]
    run_ids = np.cumsum(run_start_mask(hashes))
    return anchors[run_ids[anchors] != run_ids[anchors + anchor_words - 1]]


def _find_sentence_splits(
    words: NormalisedWords, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the word indices at which to split long sentences into content-defined chunks.

    Each window of `_SPLIT_WINDOW_GAPS` gaps is split at the gap with the lowest bigram hash, so all
    copies of a passage split identically, except within that many words of either end. Ties produce
    no split, because a run of one repeated word would otherwise become one unit per word.
    """
    gaps = concat_ranges(first + 1, last - first - 1)
    sentence_ids = lengths_to_run_ids(last - first - 1)
    hashes = phrase_checksums(words, gaps - 1, 2)
    first_min = _sliding_argmin(hashes, _SPLIT_WINDOW_GAPS)
    last_min = len(hashes) - 1 - _sliding_argmin(hashes[::-1], _SPLIT_WINDOW_GAPS)[::-1]
    in_one_sentence = (
        sentence_ids[: len(first_min)] == sentence_ids[_SPLIT_WINDOW_GAPS - 1 :]
    )
    return gaps[first_min[in_one_sentence & (first_min == last_min)]]


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` values, using doubling."""
    indices = np.arange(len(values), dtype=np.int32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        left, right = values[:-step], values[step:]
        indices = np.maximum(indices[:-step], indices[step:] * (right < left))
        values = np.minimum(left, right)
        current_width = current_width + step
    return indices
