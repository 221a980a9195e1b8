import re

import pytest

from gridmart.llm import queries
from gridmart.llm.licenses import LicenseIndex, Template
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    prose,
    read_sample_texts,
)

LICENSE_PHRASES = {
    "gpl": b"gnu general public license",
    "apache": b"apache license",
    "cc-by": b"cc by",
    "mit": b"mit license",
}
BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def expected_base_matches(doc_id: int, text: str) -> tuple:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    matches = [
        (position, label)
        for label, phrase in LICENSE_PHRASES.items()
        for position in range(len(words))
        if words[position : position + len(phrase.split())] == phrase.split()
    ]
    positions = [position for position, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(positions, default=None)
    last = max(positions, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_sample_matches_sliding_window_reference(spark, sample_dir):
    result = queries.license_scan(spark, sample_dir)
    expected = [
        expected_base_matches(*document)
        for document in read_sample_texts(sample_dir).items()
    ]
    assert_same_rows(result.select(BASE_COLUMNS), expected)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))


def test_phrases_match_whole_consecutive_words_only(spark):
    texts = [
        "CC_BY cc\nby, cc cc by by",
        "MIT license; Apache-License",
        "éMIT license, mit licensed, MİT license, cc\xa0by, gnu general license public",
        f"{prose(0, 50_000)} GNU General Public License",
        "cc by " * 3000,
    ]
    result = LicenseIndex(make_documents(spark, texts)).summary()
    assert_same_rows(
        result.select(BASE_COLUMNS),
        [expected_base_matches(*document) for document in enumerate(texts)],
    )


def test_specific_licenses_require_all_key_phrases(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0.",
        "An Apache license, rev. 2.0",
        "Apache License, Version 1.1",
        "All rights reserved.",
        "Licensed under the Version 2.0",
    ]
    rows = (
        LicenseIndex(make_documents(spark, texts)).summary().orderBy("doc_id").collect()
    )
    apache_labels = "apache,apache-2.0"
    assert [row.labels for row in rows] == [
        apache_labels,
        apache_labels,
        "apache",
        "all-rights-reserved",
        "",
    ]
    assert 1 == rows[0].score > rows[1].score > rows[2].score > rows[4].score == 0


def test_supports_custom_templates(spark):
    docs = make_documents(spark, ["a free beerware clause"])
    matches = LicenseIndex(docs, [Template("beer", "the {beerware} clause")]).matches()
    assert [(row.label, row.place) for row in matches.collect()] == [("beer", 2)]
    with pytest.raises(ValueError, match="key phrase"):
        LicenseIndex(docs, [Template("vague", "anything goes")])


def test_handles_edge_cases_and_empty_input(spark):
    result = (
        LicenseIndex(make_edge_case_documents(spark)).summary().select(BASE_COLUMNS)
    )
    assert_same_rows(
        result,
        [expected_base_matches(*document) for document in enumerate(EDGE_CASE_TEXTS)],
    )
    assert LicenseIndex(make_documents(spark, [])).summary().collect() == []
