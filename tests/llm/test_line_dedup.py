from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from gridmart.llm import extension, queries
from gridmart.llm.corpus import read
from gridmart.llm.line_dedup import remove_repeated_lines
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    prose,
    read_sample_texts,
)


def remaining(result) -> list[str]:
    return [row.text for row in result.orderBy("doc_id").collect()]


def test_removes_later_occurrences_and_reports_original_offsets(spark):
    docs = make_documents(
        spark, ["Café  one\ntwo\ncafé one", "née\n CAFÉ one \r\nTwo\nend"]
    )
    first, second = remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert (first.text, first.removed, first.n_removed) == (
        "Café  one\ntwo\n",
        [(14, 22)],
        8,
    )
    assert (second.text, second.removed, second.n_removed) == (
        "née\n end",
        [(5, 21)],
        16,
    )


def test_rank_determines_which_occurrence_is_kept(spark):
    rank = F.when(F.col("doc_id") > 0, 1)
    docs = make_documents(spark, ["same"] * 3)
    assert remaining(remove_repeated_lines(docs, rank=rank)) == ["", "same", ""]


def test_cleans_up_intermediate_unit_digest_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    result = remove_repeated_lines(make_documents(spark, ["same"] * 2))
    assert not list(checkpoint_dir.rglob("units-*"))
    assert remaining(result) == ["same", ""]


def test_paragraph_mode_compares_whole_paragraphs(spark):
    docs = make_documents(spark, ["a\nb\n\nc", "a b\n \nc\nd"])
    assert remaining(remove_repeated_lines(docs, unit="paragraph")) == [
        "a\nb\n\nc",
        "c\nd",
    ]


@pytest.mark.parametrize("route", [[], ["no_broadcasts"]])
def test_sample_matches_sequential_reference(spark, sample_dir, request, route):
    list(map(request.getfixturevalue, route))
    seen, expected = set(), []
    for _, text in sorted(read_sample_texts(sample_dir).items()):
        expected.append([])
        for line in text.split("\n"):
            if (key := tuple(line.casefold().split())) not in seen:
                expected[-1] += line.split()
                seen.add(key)
    result = remove_repeated_lines(read(spark, sample_dir, "documents"))
    assert [text.split() for text in remaining(result)] == expected


def test_query_deduplicates_inline_passages_and_short_lines(spark, tmp_path):
    passage = "".join(f"{prose(seed, 11)}. " for seed in range(5))
    prefix = f"{prose('a', 30)}. "
    suffix = f"{prose('b', 30)}."
    short_line = "\nThank you."
    texts = [
        f"{passage}{short_line}",
        f"{prefix}{passage}{suffix}",
        prose("c", 80) + short_line,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.repeated_lines(spark, str(tmp_path))
    assert remaining(result) == [texts[0], prefix + suffix, prose("c", 80) + "\n"]


def remove_repeated_passages(spark, texts: list[str]) -> list[str]:
    return remaining(
        remove_repeated_lines(make_documents(spark, texts), min_words=20, fold_words=50)
    )


@pytest.mark.parametrize("route", [[], ["no_broadcasts"]])
def test_fully_removes_passages_that_start_and_end_mid_sentence(spark, request, route):
    list(map(request.getfixturevalue, route))
    texts, expected = [], []
    for case, sizes in enumerate(
        [(24, 8, 28), (30, 30), (49, 1), (7, 6, 7), (20, 12, 12, 20)] * 8
    ):
        passage = ". ".join(
            prose((case, part), size) for part, size in enumerate(sizes)
        )
        a, b, c, d = (
            f"{marker} {prose((case, marker), 18)} {marker}" for marker in "abcd"
        )
        texts += [f"{a} {passage} {b}", f"{c} {passage.upper().replace(' ', '  ')} {d}"]
        expected += [texts[-2], f"{c} {d}"]
    assert remove_repeated_passages(spark, texts) == expected


def test_coincidental_sentence_match_is_kept_and_does_not_mask_duplicate_passage(spark):
    unrelated_texts = [
        f"{prose(seed, 30)} {seed}. Thank you. {seed} {prose(-seed, 30)}"
        for seed in (1, 2)
    ]
    passage = f"{prose('a', 24)}. Thank you. {prose('b', 24)}"
    texts = [*unrelated_texts, f"one {passage} two", f"three {passage} four"]
    assert remove_repeated_passages(spark, texts) == [*texts[:3], "three four"]


def test_match_extension_has_no_length_limit(spark):
    quoted = "".join(f"{prose(seed, 15)}. " for seed in range(100))
    passage = f"{prose('own', 12)}. {quoted}last"
    texts = [quoted, f"One. {passage} two", f"Three. {passage} four"]
    assert remove_repeated_passages(spark, texts)[2] == "Three. four"


@pytest.fixture
def fetched(monkeypatch) -> list[int]:
    """Record the JSON length of each row passed to `mapInArrow`, excluding its `text` column."""
    sizes = []

    def map_in_arrow_spy(df, *args, original=DataFrame.mapInArrow):
        size = F.length(F.to_json(F.struct(df.drop("text").columns)))
        sizes.extend(row[0] for row in df.select(size).collect())
        return original(df, *args)

    monkeypatch.setattr(DataFrame, "mapInArrow", map_in_arrow_spy)
    return sizes


def test_fetches_source_text_once_for_repeated_line(spark, fetched):
    text = "the same line\n" * 300 + "end"
    assert remove_repeated_passages(spark, [text]) == ["the same line\nend"]
    assert max(fetched) < 10 * len(text)


def test_skips_source_text_fetch_when_adjacent_words_differ(spark, fetched):
    texts = [f"{word * 500}\nThank you.\n{word * 501}" for word in "ab"]
    assert remove_repeated_passages(spark, texts) == [
        texts[0],
        texts[1].replace("Thank you.\n", ""),
    ]
    assert max(fetched) < 500


def test_removes_all_duplicates_when_sources_exceed_row_limit(spark, monkeypatch):
    monkeypatch.setattr(extension, "_ROW_WORDS", 80)
    passages = [prose(("passage", seed), 55) for seed in range(7)]
    combined_text = "".join(
        f"own{seed} {passage} " for seed, passage in enumerate(passages)
    )
    expected = [*passages, "".join(f"own{seed} " for seed in range(7))]
    assert remove_repeated_passages(spark, [*passages, combined_text]) == expected


def test_finds_unpunctuated_passages_and_preserves_surrounding_text(spark):
    passages = [prose(("passage", seed), 51) for seed in range(100)]
    prefixes = [f"{prose(('opening', seed), seed)} " for seed in range(100)]
    texts = [
        f"{prefix}{passage.upper()} {prose(prefix, 40)}"
        for prefix, passage in zip(prefixes, passages)
    ]
    docs = make_documents(spark, passages + texts)
    rows = (
        remove_repeated_lines(docs, min_words=20, fold_words=50)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows[:100]] == passages
    for row, text, prefix, passage in zip(
        rows[100:], texts, prefixes, passages, strict=True
    ):
        [(start, end)] = row.removed
        assert len(prefix.lstrip()) <= start < end <= len(prefix) + len(passage) + 1
        assert len(text[start:end].split()) > 20


def test_run_of_identical_words_is_a_single_unit(spark):
    docs = make_documents(spark, ["la " * 500, "la " * 500, "la " * 400])
    assert remaining(remove_repeated_lines(docs, fold_words=50)) == [
        "la " * 500,
        "",
        "la " * 400,
    ]


def test_handles_edge_cases_and_empty_input(spark):
    expected = [*EDGE_CASE_TEXTS[:5], "", *EDGE_CASE_TEXTS[6:]]
    assert remaining(remove_repeated_lines(make_edge_case_documents(spark))) == expected
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []
    assert remove_repeated_passages(spark, EDGE_CASE_TEXTS) == expected
    assert remove_repeated_passages(spark, []) == []
