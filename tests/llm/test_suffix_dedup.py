import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmart.llm import queries
from gridmart.llm.suffix_buckets import compute_bucket_pointers
from gridmart.llm.suffix_dedup import remove_repeated_strings
from tests.comparison import assert_same_rows
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    prose,
    read_sample_texts,
)


def assert_matches_brute_force(
    docs, texts: list[str], min_length: int = 400, **options
) -> None:
    rows = remove_repeated_strings(docs, min_length, **options).collect()
    actual = {
        row.doc_id: (bytes(row.text), list(map(tuple, row.removed))) for row in rows
    }
    assert len(rows) == len(texts)
    assert actual == remove_repeated_substrings(dict(enumerate(texts)), min_length)


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 70))
@settings(deadline=None)
def test_bucket_pointers_match_sorted_suffix_ranks(ngrams, depth):
    prefixes = [ngrams[start : start + depth] for start in range(len(ngrams))]
    pointers, tied_positions = compute_bucket_pointers(
        np.array(ngrams, np.uint64), depth
    )
    assert pointers.tolist() == [
        sorted(prefixes).index(prefix) + 1 for prefix in prefixes
    ]
    assert sorted(tied_positions) == [
        start for start, prefix in enumerate(prefixes) if prefixes.count(prefix) > 1
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(removed_spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (deduplicated, removed_spans) in remove_repeated_substrings(
            texts, 400
        ).items()
        for size in [len(texts[doc_id].encode())]
    ]
    assert_same_rows(queries.repeated_strings(spark, sample_dir), expected)


def test_handles_length_threshold_overlaps_and_document_boundaries(spark):
    a, b, c = (random.Random(seed).randbytes(400).hex() for seed in range(3))
    texts = [f"<{a[:399]}>", f"[{a[:399]}]", f"<{b[:400]}>", f"[{b[:400]}]"]
    texts += ["x" * 400, "y" * 401, "éa" * 2000, c[:300], c[300:600], c[:600], b[:400]]
    assert_matches_brute_force(make_documents(spark, texts), texts)


@pytest.mark.parametrize("length, bucket_limit", [(16, 2048), (24, 3)])
def test_deduplicates_low_entropy_texts(spark, length, bucket_limit):
    texts = [
        "".join(random.Random(seed).choices("aab", k=10 * seed)) for seed in range(30)
    ]
    assert_matches_brute_force(
        make_documents(spark, texts), texts, length, bucket_limit=bucket_limit
    )


def test_bucket_splitting_is_exact_for_passage_in_many_contexts(spark, no_broadcasts):
    passage = prose("shared", 70)
    texts = [
        prose(seed, 80) + passage[seed:] + prose(-seed, 80) for seed in range(1, 120, 2)
    ]
    texts += texts[:1] * 30
    assert_matches_brute_force(make_documents(spark, texts), texts, bucket_limit=8)


def test_finds_duplicate_across_scan_chunk_boundary(spark):
    large_text = random.Random(0).randbytes(600_000).hex()
    texts = [large_text, large_text[2**20 - 500 : 2**20 + 500]]
    assert_matches_brute_force(make_documents(spark, texts).coalesce(1), texts)


def test_handles_edge_cases_and_empty_input(spark):
    assert_matches_brute_force(make_edge_case_documents(spark), EDGE_CASE_TEXTS)
    assert_matches_brute_force(make_documents(spark, []), [])
    with pytest.raises(ValueError, match="multiple"):
        remove_repeated_strings(make_documents(spark, []), 50)
