"""Cluster near-duplicate documents using DartMinHash LSH and exact verification.

Documents that share a band form a bucket, whose smallest id is its *pivot*. Buckets with the same
pivot form a *candidate group*, so every candidate pair falls in some group and each text is
shuffled about once instead of once per band. Each task compares the texts in one bounded *tile*
of a group and returns a spanning forest rather than all matching pairs.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.arrays import (
    combine,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    slice_batches,
)
from gridmart.llm.components import find_connected_components, map_to_roots
from gridmart.llm.corpus import get_document_texts, with_text
from gridmart.llm.dart_minhash import band_keys, dart_signatures
from gridmart.llm.joins import broadcast_or_salted_join
from gridmart.llm.words import (
    SHINGLE_WORDS,
    build_shingle_bag,
    build_shingles,
    split_words,
)
from gridmart.sources.storage import materialize

# Shingles per block slot. A document's slot count is rounded up.
_SHINGLES_PER_PLACE = 4096
# With at least this many blocks, counting a group's shingles is cheaper than comparing its tiles.
_PRUNE_FROM_BLOCKS = 16
# Maximum number of a group's tiles served by one joined copy of a text.
_ASSIGNMENTS_PER_ROW = 256
_COLUMNS_PER_PRODUCT = 4096


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = 25,
    rows_per_band: int = 5,
    block_size: int = 256,
) -> DataFrame:
    """Return one row per document: `doc_id`, `class_id` (its cluster's smallest id) and `kept`.

    Two documents are linked if the count-weighted Jaccard similarity of their word shingles is at
    least `threshold`. Clusters are the connected components. Every link is verified, and the
    default bands have a false-negative probability of 5e-5 at the threshold. Buckets are never
    capped: large ones are split into blocks of about `block_size` documents, and blocks are
    compared pairwise wherever they still contain different clusters.

    A text shorter than a shingle counts as one shingle. Texts without words, including null and
    empty ones, are linked only if identical. Long texts are compared in full. Invalid or duplicate
    ids and extra columns follow the package conventions.
    """
    documents = get_document_texts(docs)
    signatures = materialize(
        _compute_signatures(documents, shingle_words, bands, rows_per_band)
    )
    exact_matches = broadcast_or_salted_join(
        signatures, _select_pivots(signatures, "fingerprint"), "fingerprint"
    )
    duplicates = materialize(
        exact_matches.filter("doc_id != pivot").selectExpr("doc_id node", "pivot root")
    )
    distinct = broadcast_or_salted_join(
        signatures, duplicates.selectExpr("node AS doc_id"), "doc_id", "left_anti"
    )
    entries = distinct.select("doc_id", "shingles", F.explode("bands").alias("bucket"))
    candidates = broadcast_or_salted_join(
        entries, _select_pivots(entries, "bucket"), "bucket"
    )
    members = materialize(candidates.select("pivot", "doc_id", "shingles").distinct())

    roots = _SimilarityLinker(documents, threshold, shingle_words, block_size).classes(
        members
    )
    singletons = signatures.select("doc_id", F.col("doc_id").alias("class_id"))
    clusters = map_to_roots(
        map_to_roots(singletons, "class_id", duplicates), "class_id", roots
    )
    return clusters.withColumn("kept", F.col("doc_id") == F.col("class_id"))


class _SimilarityLinker:
    """Finds all links within candidate groups, given rows of `pivot`, `doc_id` and `shingles`."""

    def __init__(
        self,
        documents: DataFrame,
        threshold: float,
        shingle_words: int,
        block_size: int,
    ):
        self._documents = documents
        self._threshold = threshold
        self._shingle_words = shingle_words
        self._block_size = block_size

    def classes(self, members: DataFrame) -> DataFrame:
        """Cluster within blocks that each include the pivot, resolving true duplicates in linear
        time. Then compare pairs of blocks only for groups that still span multiple clusters.
        """
        block_counts = materialize(
            members.groupBy("pivot").agg(self._blocks().alias("blocks"))
        )
        members = broadcast_or_salted_join(members, block_counts, "pivot")
        is_pivot = F.col("doc_id") == F.col("pivot")
        tiles = F.when(is_pivot, _index_sequence("blocks")).otherwise(
            F.array(_assign_block("blocks"))
        )
        tiled = members.withColumn("partner", F.explode(tiles)).withColumn(
            "tile", F.col("partner")
        )
        roots = find_connected_components(self._links(tiled))
        if block_counts.filter(F.col("blocks") > 1).isEmpty():
            return roots
        large_groups = members.filter(F.col("blocks") > 1).withColumn(
            "class_id", F.col("doc_id")
        )
        candidates = self._pruned(
            materialize(map_to_roots(large_groups, "class_id", roots))
        )
        return find_connected_components(
            self._links(self._pairs_of_blocks(candidates)), roots
        )

    def _blocks(self, condition: Column | None = None) -> Column:
        slots = F.ceil(F.col("shingles") / _SHINGLES_PER_PLACE)
        included_slots = (
            slots if condition is None else F.when(condition, slots).otherwise(0)
        )
        return F.ceil(F.sum(included_slots) / self._block_size)

    def _pairs_of_blocks(self, members: DataFrame) -> DataFrame:
        """Assign tiles pairing each member outside its group's largest cluster with all others."""
        cluster_sizes = members.groupBy("pivot", "class_id").count()
        largest_clusters = cluster_sizes.groupBy("pivot").agg(
            F.max(F.struct("count", "class_id")).alias("main")
        )
        is_minority = F.col("class_id") != F.col("main.class_id")
        members = broadcast_or_salted_join(
            members.drop("blocks"), materialize(largest_clusters), "pivot"
        )
        block_counts = members.groupBy("pivot").agg(
            self._blocks(is_minority).alias("stray_blocks"),
            self._blocks(~is_minority).alias("main_blocks"),
        )
        members = broadcast_or_salted_join(
            members,
            materialize(block_counts.filter(F.col("stray_blocks") > 0)),
            "pivot",
        )
        main_block_id = F.col("stray_blocks") + _assign_block("main_blocks")
        block_id = F.when(is_minority, _assign_block("stray_blocks")).otherwise(
            main_block_id
        )
        n_partners = F.col("stray_blocks") + F.when(
            is_minority, F.col("main_blocks")
        ).otherwise(0)
        return members.withColumn(
            "partner", F.explode(_index_sequence(n_partners))
        ).withColumn(
            "tile",
            F.shiftleft(F.least(block_id, "partner"), 32)
            + F.greatest(block_id, "partner"),
        )

    def _pruned(self, members: DataFrame) -> DataFrame:
        """Drop members of very large groups that cannot link to another cluster.

        A link requires at least a `threshold` fraction of a document's shingles to occur in another
        cluster. Documents that share only boilerplate fail this check, however many there are.
        """
        needs_pruning = F.col("blocks") >= _PRUNE_FROM_BLOCKS
        if members.filter(needs_pruning).isEmpty():
            return members
        shingle_words = self._shingle_words

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                row, elements = _enumerate_shingles(batch["text"], shingle_words)
                exploded = batch.select(["doc_id", "class_id"]).take(row)
                yield exploded.append_column(
                    "element", pa.array(elements.view(np.int64))
                )

        candidates = materialize(
            members.filter(needs_pruning).select("doc_id", "class_id").distinct()
        )
        elements = materialize(
            with_text(candidates, self._documents).mapInArrow(
                explode_shingles, "doc_id long, class_id long, element long"
            )
        )
        element_flags = elements.groupBy("element").agg(
            (F.min("class_id") != F.max("class_id")).alias("shared")
        )
        shared = broadcast_or_salted_join(
            elements,
            materialize(element_flags.filter("shared")),
            "element",
            "left_semi",
        )
        with_counts = members.join(shared.groupBy("doc_id").count(), "doc_id", "left")
        may_link = F.col("count") / F.col("shingles") >= self._threshold
        return materialize(with_counts.filter(~needs_pruning | may_link).drop("count"))

    def _links(self, tiled: DataFrame) -> DataFrame:
        """Return spanning edges per `tile`, where a document is compared with block `partner`."""
        threshold = self._threshold
        shingle_words = self._shingle_words

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            ids = tile["doc_id"].to_numpy()
            adjacency = (
                pairwise_jaccard(tile["text"].combine_chunks(), shingle_words)
                >= threshold
            )
            root_ids = _min_component_ids(ids, adjacency)
            return pa.table(
                {"node": ids[ids != root_ids], "other": root_ids[ids != root_ids]}
            )

        assignments = F.collect_list(F.struct("pivot", "tile")).alias("seats")
        chunk_id = F.floor(F.col("partner") / _ASSIGNMENTS_PER_ROW).alias("share")
        assigned_docs = with_text(
            materialize(tiled.groupBy("doc_id", chunk_id).agg(assignments)),
            self._documents,
        )
        tiles = assigned_docs.select("doc_id", "text", F.inline("seats")).groupBy(
            "pivot", "tile"
        )
        return materialize(tiles.applyInArrow(find_tile_edges, "node long, other long"))


def pairwise_jaccard(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the exact weighted Jaccard matrix for a bounded batch of texts that contain words."""
    row, elements = _enumerate_shingles(texts, shingle_words)
    sizes = np.bincount(row, minlength=len(texts))
    order = np.argsort(elements)
    row = row[order]
    doc_freq = np.unique(elements, return_counts=True)[1]
    row = row[np.repeat(doc_freq > 1, doc_freq)]
    column = lengths_to_run_ids(doc_freq[doc_freq > 1])
    intersections = np.zeros((len(texts), len(texts)))
    chunk_starts = lengths_to_offsets(doc_freq[doc_freq > 1])[:-1:_COLUMNS_PER_PRODUCT]
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(row)]):
        incidence = np.zeros(
            (len(texts), column[end - 1] - column[start] + 1), np.float32
        )
        incidence[row[start:end], column[start:end] - column[start]] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes + sizes[:, None] - intersections)


def _enumerate_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, element) pairs, with a distinct element for each repeat of a shingle in
    a text. The Jaccard similarity of these sets equals the weighted similarity of the shingles.
    """
    bag = build_shingle_bag(build_shingles(split_words(texts), shingle_words))
    entry_idx = lengths_to_run_ids(bag.weights)
    return bag.owners[entry_idx], combine(
        bag.elements[entry_idx], concat_ranges(0, bag.weights)
    )


def _min_component_ids(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    root_ids = ids.copy()
    unvisited = np.ones(len(ids), bool)
    for root in np.argsort(ids):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            root_ids[frontier], unvisited[frontier] = ids[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return root_ids


def _compute_signatures(
    documents: DataFrame, shingle_words: int, bands: int, rows_per_band: int
) -> DataFrame:
    """Compute each document's band keys, shingle count and a fingerprint of all its words."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=2**17):
            words = split_words(batch["text"])
            shingles = build_shingles(words, shingle_words)
            signatures = dart_signatures(
                build_shingle_bag(shingles), len(batch), bands * rows_per_band
            )
            keys = band_keys(signatures, bands)[words.counts > 0].ravel()
            contents = [
                (
                    b"w" + hashes.tobytes()
                    if len(hashes)
                    else b"t" + batch["text"][row].as_buffer()
                )
                for row, hashes in enumerate(
                    np.split(words.hashes, lengths_to_offsets(words.counts)[1:-1])
                )
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": [
                        hashlib.sha256(content).digest()[:16] for content in contents
                    ],
                    "shingles": shingles.counts,
                    "bands": pa.ListArray.from_arrays(
                        lengths_to_offsets((words.counts > 0) * bands), keys
                    ),
                }
            )

    schema = "doc_id long, fingerprint binary, shingles long, bands array<long>"
    return documents.mapInArrow(hash_batches, schema)


def _select_pivots(df: DataFrame, key: str) -> DataFrame:
    """Return the smallest `doc_id` for each key shared by multiple documents."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    return materialize(id_ranges.filter(F.col("pivot") != F.col("last")).drop("last"))


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("pivot", "doc_id"), block_count_col)


def _index_sequence(count: str | Column) -> Column:
    return F.sequence(F.lit(0), (F.col(count) if isinstance(count, str) else count) - 1)
