from gridmart.llm import queries
from gridmart.llm.decontamination import find_contamination
from gridmart.sources.tables import inline_table
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    apply_random_edits,
    prose,
    read_sample_rows,
    read_sample_texts,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_sample_matches_brute_force(spark, sample_dir):
    items = {
        row["item_id"]: row["text"] for row in read_sample_rows(sample_dir, "benchmark")
    }
    expected = brute_force.leaks(read_sample_texts(sample_dir), items)
    assert expected
    assert_same_rows(queries.benchmark_leaks(spark, sample_dir), expected)


def test_finds_items_of_varying_size_and_offset_across_shards(spark):
    items = {
        size: prose(size, size)
        for size in (5, 6, 12, 13, 20, 21, 37, 68, 69, 300, 1100)
    }
    texts = [
        f"{prose(-offset, offset)} {apply_random_edits(item, offset, offset % 3).upper()}, {prose(0, 90)}"
        for size, item in items.items()
        for offset in range(70)
    ]
    expected = brute_force.leaks(dict(enumerate(texts)), items)
    assert len(texts) / 2 < len(expected) < len(texts)
    benchmark = inline_table(spark, list(items.items()), ITEMS_SCHEMA)
    assert_same_rows(
        find_contamination(make_documents(spark, texts), benchmark, shard_bytes=3000),
        expected,
    )


def test_finds_both_repetitive_and_regular_items(spark):
    items = {seed: f"tick{seed} tock{seed} " * 260 for seed in range(100)} | {
        100: prose(0, 100)
    }
    texts = [
        f"{prose((seed, 0), 2000)} {items[seed]} {prose((seed, 1), 2000)}"
        for seed in items
    ]
    single_shingle_text = "tick0 tock0 tick0 tock0 tick0"
    docs = make_documents(spark, [*texts, single_shingle_text])
    benchmark = inline_table(spark, list(items.items()), ITEMS_SCHEMA)
    assert_same_rows(
        find_contamination(docs, benchmark), [(seed, seed, 1.0) for seed in items]
    )


def test_handles_edge_cases_and_empty_input_on_either_side(spark):
    suffix = " ".join(EDGE_CASE_TEXTS[-1].split()[-15:])
    rows = [
        (1, suffix),
        (1, suffix),
        (2, suffix),
        (None, suffix),
        (3, None),
        (4, ""),
        (5, "b"),
    ]
    docs = make_edge_case_documents(spark)
    benchmark = inline_table(spark, rows, ITEMS_SCHEMA)
    assert_same_rows(find_contamination(docs, benchmark), [(7, 1, 1.0), (7, 2, 1.0)])
    assert find_contamination(docs, benchmark.limit(0)).collect() == []
    assert find_contamination(make_documents(spark, []), benchmark).collect() == []
