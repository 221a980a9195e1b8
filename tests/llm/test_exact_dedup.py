import hashlib
import re

import pytest

from gridmart.llm import queries
from gridmart.llm.exact_dedup import group_exact_duplicates
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.made_up import EDGE_CASE_TEXTS, make_edge_case_documents, make_documents


def expected_groups(texts: list[str]) -> list[tuple]:
    digests = {text: hashlib.sha256(text.encode()).hexdigest() for text in texts}
    return [
        (
            doc_id,
            texts.index(text),
            texts.count(text),
            texts.index(text) == doc_id,
            digests[text],
        )
        for doc_id, text in enumerate(texts)
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    result = queries.exact_copies(spark, sample_dir)
    assert_matches_sql(result, queries.EXACT_DUPLICATES_SQL, sample_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))


def test_ignores_only_ascii_case_and_keeps_highest_id(spark):
    docs = make_documents(spark, ["Ké", "ké", "kÉ", "Ké", "ké "])
    rows = queries.group_case_insensitive_duplicates(docs).orderBy("doc_id").collect()
    assert [row.keep_id for row in rows] == [1, 1, 2, 3, 4]


@pytest.mark.parametrize("hash_bytes", [1, 16])
def test_handles_hash_collisions_and_skewed_group(spark, no_broadcasts, hash_bytes):
    texts = [f"text {index % 300}" for index in range(400)] + ["hot"] * 200
    result = group_exact_duplicates(make_documents(spark, texts), hash_bytes=hash_bytes)
    assert_same_rows(result, expected_groups(texts))


def test_handles_edge_cases_and_empty_input(spark):
    assert_same_rows(
        group_exact_duplicates(make_edge_case_documents(spark)),
        expected_groups(EDGE_CASE_TEXTS),
    )
    assert group_exact_duplicates(make_documents(spark, [])).collect() == []
