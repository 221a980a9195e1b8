"""Weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each element's hash seeds a Poisson process that generates points ("darts") in the weight-rank
plane. A dart hits a weighted set if it lies below its element's weight. Each dart maps to one
signature coordinate, which stores the minimum rank among its hits. Two sets agree in a coordinate
with a probability equal to their weighted Jaccard similarity.
"""

import math

import numpy as np

from gridmart.llm.arrays import (
    GOLDEN_GAMMA,
    combine,
    mix64,
    lengths_to_run_ids,
    concat_ranges,
)
from gridmart.llm.words import ShingleBag

_NO_DART = np.iinfo(np.uint64).max
_RANK_FRACTION_BITS = 44
# CDF of the Poisson distribution with mean 1, scaled to the range of a 32-bit hash.
_POISSON_CDF = (
    np.cumsum([2**32 / math.e / math.factorial(n) for n in range(12)])
).astype(np.uint32)


def dart_signatures(bag: ShingleBag, num_sets: int, num_hashes: int) -> np.ndarray:
    """Compute one row of `num_hashes` dart ranks per weighted set. A rank identifies its dart.

    Only the low-rank regions needed to fill all coordinates are visited, so a set costs about
    `num_hashes * log(num_hashes)` darts plus its total weight, instead of `num_hashes` hashes per
    element. More darts are sampled for the few sets that still have an empty coordinate.
    """
    signatures = np.full((num_sets, num_hashes), _NO_DART)
    total_weights = np.bincount(bag.owners, bag.weights, num_sets)
    strips_per_element = np.ceil(bag.weights).astype(np.int64)
    element_idx = lengths_to_run_ids(strips_per_element)
    weight_offset = concat_ranges(0, strips_per_element)
    strip_hashes = combine(bag.elements[element_idx], weight_offset)
    set_idx = bag.owners[element_idx]
    coverage = np.minimum(bag.weights[element_idx] - weight_offset, 1)

    next_rank = np.zeros(len(strip_hashes), np.int64)
    target_darts = num_hashes * (math.log(num_hashes) + 1)
    while len(strip_hashes):
        rank_counts = np.ceil(target_darts / total_weights[set_idx]).astype(np.int64)
        strip_idx = lengths_to_run_ids(rank_counts)
        rank = concat_ranges(next_rank, rank_counts)
        region_hashes = combine(strip_hashes[strip_idx], rank)
        dart_counts = np.searchsorted(_POISSON_CDF, region_hashes.astype(np.uint32))
        region_idx = lengths_to_run_ids(dart_counts)
        darts = combine(region_hashes[region_idx], concat_ranges(0, dart_counts))
        strip_idx = strip_idx[region_idx]
        position_hash = mix64(darts)
        is_hit = position_hash.astype(np.uint32) < coverage[strip_idx] * 2**32
        coordinate = ((position_hash >> 32) * num_hashes >> 32).astype(np.int64)
        rank_bits = rank[region_idx].astype(np.uint64) << _RANK_FRACTION_BITS
        dart_ranks = np.where(
            is_hit, rank_bits | darts >> (64 - _RANK_FRACTION_BITS), _NO_DART
        )
        np.minimum.at(
            signatures.ravel(), set_idx[strip_idx] * num_hashes + coordinate, dart_ranks
        )

        unfilled = (signatures == _NO_DART).any(axis=1)[set_idx]
        strip_hashes = strip_hashes[unfilled]
        set_idx = set_idx[unfilled]
        coverage = coverage[unfilled]
        next_rank = (next_rank + rank_counts)[unfilled]
        target_darts = 2 * num_hashes
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one 64-bit LSH key per set and band, seeded by band index to keep bands distinct."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for rows in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys * GOLDEN_GAMMA + rows)
    return keys.view(np.int64)
