"""Benchmark contamination detection using a size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is too low for MinHash to detect. Items
are therefore partitioned by size, as in LSH Ensemble (Zhu et al., VLDB 2016), and each partition is
searched with document windows twice as long as its longest item. Within a window, containment gives
a lower bound on similarity, which determines the partition's number of hash functions. Items with
too few distinct shingles for the available hash functions fall back to a direct shingle lookup.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    slice_batches,
)
from gridmart.llm.corpus import get_document_texts
from gridmart.llm.words import (
    SHINGLE_WORDS,
    Shingles,
    build_shingle_bag,
    build_shingles,
    split_words,
)
from gridmart.operators.frames import union_all
from gridmart.sources.storage import materialize

MISS_PROBABILITY = 1e-5
_SMALLEST_BLOCK = 8
_HASH_MULTIPLIERS = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32) | 1
_MATCH_SCHEMA = "doc_id long, item_id long, containment double"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = SHINGLE_WORDS,
    shard_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return `doc_id`, `item_id` and `containment` for each benchmark item found in a document.

    Containment is the exact fraction of the item's distinct word shingles present in the document,
    and must be at least `threshold`. Case and punctuation are ignored. An item quoted contiguously
    is missed with a probability of at most `MISS_PROBABILITY`, however repetitive it is.

    `benchmark` has `item_id` and `text`. It is indexed in shards of about `shard_bytes` to bound
    the broadcast size, and each shard costs one scan of the texts and no shuffle. Items with a null
    id or fewer than `shingle_words` words never match, nor do null or empty documents. Both inputs
    are deduplicated by id, and extra columns are ignored.
    """
    documents = get_document_texts(docs)
    items = get_document_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)

    def search_shard(shard: int) -> DataFrame:
        shard_items = items.filter(
            F.pmod(F.xxhash64("doc_id"), num_shards) == shard
        ).toArrow()
        index = ItemIndex(
            shard_items["doc_id"], shard_items["text"], threshold, shingle_words
        )
        matches = documents.mapInArrow(
            lambda batches: map(index.search, slice_batches(batches)), _MATCH_SCHEMA
        )
        return materialize(matches)

    return union_all(map(search_shard, range(num_shards)))


class SizePartition:
    """Inverted MinHash index for the items assigned to one block size."""

    def __init__(self, items: np.ndarray, shingle_sets: Shingles, num_hashes: int):
        self.functions = num_hashes
        values = shingle_sets.hashes.astype(np.uint32)
        starts = lengths_to_offsets(shingle_sets.counts)[:-1]
        min_hashes = np.stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in _HASH_MULTIPLIERS[: self.functions]
            ]
        )
        keys = (np.arange(self.functions)[:, None] << 32 | min_hashes).ravel()
        order = np.argsort(keys)
        self._keys, self._items = keys[order], np.tile(items, self.functions)[order]
        self._occupied = np.zeros(2 ** min(len(keys).bit_length() + 6, 23), bool)
        self._occupied[min_hashes & (len(self._occupied) - 1)] = True

    def candidates(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows (columns of `signatures`) and items that collide on any hash."""
        signatures = signatures[: self.functions]
        filter_hits = np.flatnonzero(
            self._occupied.take(signatures & (len(self._occupied) - 1))
        )
        hash_idx, window_idx = np.divmod(filter_hits, max(signatures.shape[1], 1))
        keys = hash_idx << 32 | signatures[hash_idx, window_idx]
        start, end = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        return (
            np.repeat(window_idx, end - start),
            self._items[concat_ranges(start, end - start)],
        )


class ShinglePostings:
    """Inverted shingle index for items whose MinHash false negative rate would be too high."""

    def __init__(self, items: np.ndarray, shingle_sets: Shingles):
        order = np.argsort(shingle_sets.hashes)
        self._keys = shingle_sets.hashes[order]
        self._items = np.repeat(items, shingle_sets.counts)[order]

    def candidates(self, shingles: Shingles) -> tuple[np.ndarray, np.ndarray]:
        """Return the (document, item) pairs that share a shingle."""
        bag = build_shingle_bag(shingles)
        start, end = (
            np.searchsorted(self._keys, bag.elements, side)
            for side in ("left", "right")
        )
        return (
            np.repeat(bag.owners, end - start),
            self._items[concat_ranges(start, end - start)],
        )


class ItemIndex:
    """Search index for one benchmark shard, holding its size partitions and item shingle sets."""

    def __init__(
        self,
        ids: pa.ChunkedArray,
        texts: pa.ChunkedArray,
        threshold: float,
        shingle_words: int,
    ):
        self._ids = ids.to_numpy()
        self._threshold = threshold
        self._shingle_words = shingle_words
        words = split_words(texts.combine_chunks())
        shingles = build_shingles(words, shingle_words)
        bag = build_shingle_bag(shingles)
        self._elements = bag.elements
        self._sizes = np.bincount(bag.owners, minlength=len(ids))
        self._starts = lengths_to_offsets(self._sizes)
        valid_items = np.flatnonzero(words.counts >= shingle_words)
        levels = np.ceil(
            np.log2(np.maximum(shingles.counts[valid_items] / _SMALLEST_BLOCK, 1))
        )
        hash_counts = _required_hash_counts(
            self._sizes[valid_items], _SMALLEST_BLOCK * 2**levels, threshold
        )
        use_minhash = hash_counts <= len(_HASH_MULTIPLIERS)
        fallback_items = valid_items[~use_minhash]
        self._postings = (
            ShinglePostings(fallback_items, self._sets_of(fallback_items))
            if len(fallback_items)
            else None
        )
        self._partitions = {}
        for level in map(int, np.unique(levels[use_minhash])):
            in_partition = use_minhash & (levels == level)
            self._partitions[level] = SizePartition(
                valid_items[in_partition],
                self._sets_of(valid_items[in_partition]),
                int(hash_counts[in_partition].max()),
            )

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = build_shingles(split_words(batch["text"]), self._shingle_words)
        rows, items = self._candidates(shingles)
        containment = self._containment(shingles, rows, items)
        is_match = containment >= self._threshold
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows[is_match]),
                "item_id": self._ids[items[is_match]],
                "containment": containment[is_match],
            }
        )

    def _sets_of(self, items: np.ndarray) -> Shingles:
        sizes = self._sizes[items]
        return Shingles(
            sizes, self._elements[concat_ranges(self._starts[items], sizes)]
        )

    def _candidates(self, shingles: Shingles) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (document, item) pairs, sorted by document. A window spans two adjacent
        blocks, and alternate windows become the next level's blocks, so shingles are hashed once.
        """
        pairs = [np.empty(0, np.int64)]
        if self._postings:
            row, item = self._postings.candidates(shingles)
            pairs.append(row << 32 | item)
        if self._partitions:
            num_hashes = max(
                partition.functions for partition in self._partitions.values()
            )
            counts, blocks = _block_signatures(shingles, num_hashes)
            for level in range(max(self._partitions) + 1):
                doc_idx = lengths_to_run_ids(counts)
                block_idx = concat_ranges(0, counts)
                next_block = np.arange(len(doc_idx)) + (block_idx + 1 < counts[doc_idx])
                windows = np.minimum(blocks, blocks.take(next_block, axis=1))
                if level in self._partitions:
                    window_idx, item = self._partitions[level].candidates(windows)
                    pairs.append(doc_idx[window_idx] << 32 | item)
                counts = (counts + 1) // 2
                blocks = windows.compress(block_idx % 2 == 0, axis=1)
        return np.divmod(np.unique(np.concatenate(pairs)), 2**32)

    def _containment(
        self, shingles: Shingles, rows: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        offsets = lengths_to_offsets(shingles.counts)
        overlap_counts = np.zeros(len(rows))
        run_starts = np.flatnonzero(run_start_mask(rows))
        for start, end in zip(run_starts, [*run_starts[1:], len(rows)]):
            item_sets = self._sets_of(items[start:end])
            row = rows[start]
            is_present = np.isin(
                item_sets.hashes, shingles.hashes[offsets[row] : offsets[row + 1]]
            )
            overlap_counts[start:end] = np.bincount(
                lengths_to_run_ids(item_sets.counts), is_present
            )
        return overlap_counts / self._sizes[items]


def _required_hash_counts(
    set_sizes: np.ndarray, block_sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the number of hash functions each item needs to stay within `MISS_PROBABILITY`."""
    min_similarity = (
        threshold * set_sizes / (2 * block_sizes + (1 - threshold) * set_sizes)
    )
    return np.ceil(math.log(MISS_PROBABILITY) / np.log1p(-min_similarity))


def _block_signatures(
    shingles: Shingles, num_hashes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's count of minimum-size blocks, and one signature column per block."""
    counts = -(-shingles.counts // _SMALLEST_BLOCK)
    offsets = lengths_to_offsets(shingles.counts)
    doc_idx = lengths_to_run_ids(counts)
    starts = offsets[doc_idx] + _SMALLEST_BLOCK * concat_ranges(0, counts)
    shingle_idx = np.minimum(
        starts + np.arange(_SMALLEST_BLOCK)[:, None], offsets[doc_idx + 1] - 1
    )
    values = shingles.hashes.astype(np.uint32)[shingle_idx]
    return counts, np.stack(
        [
            (values * multiplier).min(axis=0)
            for multiplier in _HASH_MULTIPLIERS[:num_hashes]
        ]
    )
