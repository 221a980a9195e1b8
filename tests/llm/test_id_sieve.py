import pytest

from gridmart.llm import id_sieve
from gridmart.llm.corpus import with_text, exclude_documents
from gridmart.sources.storage import materialize
from gridmart.sources.tables import inline_table
from tests.comparison import assert_same_rows
from tests.llm.made_up import make_edge_case_documents

IDS = [-(2**63), 2**63 - 1, *range(-150, 150)]


@pytest.mark.parametrize(
    "bits", [id_sieve.SIEVE_BITS, 131, 7], ids=["ample", "shared", "too few"]
)
def test_joins_are_exact_for_any_bitmap_size(spark, no_broadcasts, monkeypatch, bits):
    monkeypatch.setattr(id_sieve, "SIEVE_BITS", bits)
    notes = {doc_id: f"note {doc_id}" for doc_id in IDS[::5]}
    docs = inline_table(
        spark, [(doc_id, "text") for doc_id in IDS], "doc_id long, text string"
    )
    lookup_df = materialize(
        inline_table(spark, list(notes.items()), "doc_id long, note string")
    )
    expected = [(doc_id, "text", notes.get(doc_id)) for doc_id in IDS]
    assert_same_rows(id_sieve.join_by_id(docs, lookup_df, "left"), expected)
    assert_same_rows(with_text(lookup_df, docs), [row for row in expected if row[2]])
    assert_same_rows(
        exclude_documents(docs, lookup_df), [row[:2] for row in expected if not row[2]]
    )


@pytest.mark.parametrize("stride", [1, 64, 2**32])
def test_only_ids_in_lookup_table_are_join_candidates(spark, stride):
    docs, lookup_df = (
        spark.range(0, 3000 * stride, step * stride).toDF("doc_id") for step in (1, 10)
    )
    candidate_docs, unmatched_docs = id_sieve.split_by_id_bitmap(docs, lookup_df)
    assert (candidate_docs.count(), unmatched_docs.count()) == (300, 2700)


@pytest.mark.parametrize("rejected", [0, 5])
def test_preserves_columns_with_conflicting_names(spark, no_broadcasts, rejected):
    docs = make_edge_case_documents(spark).selectExpr(
        "text", "1 word", "2 mask", "3 `a.b`", "doc_id"
    )
    filtered_docs = exclude_documents(docs, spark.range(rejected).toDF("doc_id"))
    assert_same_rows(
        filtered_docs.drop("text"), [(1, 2, 3, doc_id) for doc_id in range(rejected, 8)]
    )
