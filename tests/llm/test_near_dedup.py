from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridmart.llm import queries
from gridmart.llm.arrays import mix64
from gridmart.llm.dart_minhash import dart_signatures
from gridmart.llm.near_dedup import cluster_near_duplicates, pairwise_jaccard
from gridmart.llm.words import ShingleBag
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    apply_random_edits,
    prose,
    read_sample_texts,
)


def assert_matches_brute_force(result, texts: dict[int, str]) -> None:
    clusters = brute_force.near_duplicate_clusters(texts)
    assert_same_rows(
        result, [(doc_id, root, doc_id == root) for doc_id, root in clusters.items()]
    )


def compute_signatures(weights: np.ndarray, num_hashes: int) -> np.ndarray:
    doc_indices, elements = np.nonzero(weights)
    bag = ShingleBag(
        doc_indices, mix64(elements.astype(np.uint64)), weights[doc_indices, elements]
    )
    return dart_signatures(bag, len(weights), num_hashes)


@pytest.mark.parametrize("elements, heaviest", [(2, 0.7), (20, 9), (50_000, 2)])
def test_signature_match_rate_approximates_weighted_jaccard(elements, heaviest):
    weights = np.random.default_rng(1).uniform(0, heaviest, (2, elements))
    first, second = compute_signatures(weights, 4096)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (first == second).mean() == pytest.approx(similarity, abs=0.03)
    assert len(set(first)) == 4096
    assert (compute_signatures(weights[:1], 4096)[0] == first).all()


def test_pairwise_jaccard_weights_shingles_by_frequency():
    texts = [
        "a b " * 9,
        "a b " * 30,
        prose(0, 9000),
        apply_random_edits(prose(0, 9000), 1, 99),
        "a b",
    ]
    bags: list[Counter] = list(map(brute_force.shingles, texts))
    expected = [
        [brute_force.weighted_jaccard(left, right) for right in bags] for left in bags
    ]
    assert pairwise_jaccard(pa.array(texts), 5).tolist() == expected


def test_sample_matches_brute_force(spark, sample_dir):
    assert_matches_brute_force(
        queries.near_duplicates(spark, sample_dir), read_sample_texts(sample_dir)
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = prose("edge", 104).split()
    chain = prose("chain", 400).split()
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    texts += [" ".join(chain[start : start + 100]) for start in range(300, 0, -10)]
    rows = (
        cluster_near_duplicates(make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.class_id for row in rows] == [0, 0, 2] + [3] * 30


@pytest.mark.parametrize("block_size", [4, 32])
def test_finds_all_duplicates_when_buckets_exceed_block_size(spark, block_size):
    boilerplate = prose("boilerplate", 150)
    original = prose("original", 100)
    texts = [
        f"{boilerplate} {apply_random_edits(prose(seed % 70, 45), seed, 1)}"
        for seed in range(100)
    ]
    texts += [
        apply_random_edits(original, seed, 1 + seed % 3) for seed in range(60)
    ] + [original] * 40
    result = cluster_near_duplicates(
        make_documents(spark, texts), bands=8, rows_per_band=1, block_size=block_size
    )
    assert_matches_brute_force(result, dict(enumerate(texts)))


def test_shuffle_join_produces_same_clusters(spark, no_broadcasts):
    texts = [
        apply_random_edits(prose(seed % 4, 200), seed % 30, 1) for seed in range(90)
    ]
    assert_matches_brute_force(
        cluster_near_duplicates(make_documents(spark, texts), block_size=8),
        dict(enumerate(texts)),
    )


def test_handles_edge_cases_and_empty_input(spark):
    assert_matches_brute_force(
        cluster_near_duplicates(make_edge_case_documents(spark)),
        dict(enumerate(EDGE_CASE_TEXTS)),
    )
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []
