import cProfile
import pstats
import re
import zlib
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmart.llm.arrays import python_values
from gridmart.llm.line_units import hashed_units
from gridmart.llm.spellings import (
    phrase_checksums,
    extract_phrases,
    split_and_normalise,
)
from tests.llm.made_up import prose

# Synthetic input: unusual whitespace and characters that normalisation decomposes, composes or pads.
TEXT_FRAGMENTS = [*"aZ.  \n\x00\x1f\x85\xa0　ßİΣﬁ΅ﷺ😀", "X" * 29]


@given(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=80).map("".join),
    st.integers(1, 3),
)
@settings(deadline=None, max_examples=300)
def test_normalised_phrases_and_checksums_match_per_word_reference(text, ngram_size):
    matches = list(re.finditer(r"\S+", text))
    normalised = [
        normalize("NFKC", match[0]).casefold().strip().encode() for match in matches
    ]
    words = split_and_normalise(text)
    start_indices = np.arange(len(normalised) - ngram_size + 1)
    expected = [
        b" ".join(normalised[start : start + ngram_size]) for start in start_indices
    ]
    assert words.starts.tolist() == [match.start() for match in matches]
    assert words.finals.tolist() == [ord(match[0][-1]) for match in matches]
    assert extract_phrases(words, start_indices, start_indices + ngram_size) == expected
    assert phrase_checksums(words, start_indices, ngram_size).tolist() == list(
        map(zlib.crc32, expected)
    )


def test_hashing_avoids_per_word_python_calls():
    word_count, profile = 20_000, cProfile.Profile()
    batch = pa.record_batch(
        {"doc_id": [0], "rank": [0], "text": [prose(0, word_count)]}
    )
    warmup_result = hashed_units(batch, re.compile(r"\n\s*"), 50, 20)
    assert (
        profile.runcall(hashed_units, batch, re.compile(r"\n\s*"), 50, 20)
        == warmup_result
    )
    assert pstats.Stats(profile).total_calls < word_count / 2


def test_converts_sliced_nested_structs_to_tuples():
    struct_type = pa.struct(
        {"text": pa.string(), "spans": pa.list_(pa.struct({"start": pa.int64()}))}
    )
    rows = [("a", [(1,)]), ("é", []), ("", [(2**63 - 1,), (-3,)]), ("d", [(4,)])]
    assert python_values(pa.array(rows, struct_type)[1:3]) == rows[1:3]
    assert python_values(pa.array([], struct_type)) == []
