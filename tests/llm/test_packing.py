import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridmart.llm import queries
from gridmart.llm.packing import (
    chunk_documents,
    karmarkar_karp,
    pack_bins,
    pack_chunks,
    build_sequences,
)
from gridmart.llm.tokens import Encoder, get_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    prose,
    read_sample_texts,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(get_tokenizer_path().read_text("utf-8"))


@given(st.text())
@example("a <|endoftext|> b")
@example("it's  " + " " * 5000 + "x" * 5000 + "\n\n y")
@settings(deadline=None)
def test_encoder_matches_reference_tokenizer(encoder, ids_of, text):
    assert encoder.encode(text) == ids_of(text)


def test_encoder_supports_other_tokenizer_types():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "Some  WORDS, then more."
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert Encoder(path.read_text("utf-8")).encode(text) == expected


@pytest.mark.parametrize("count, loads", [(2, [14, 16]), (3, [8, 11, 11])])
def test_karmarkar_karp_matches_known_partitions(count, loads):
    assert (
        sorted(
            load for load, _ in karmarkar_karp(dict(enumerate([8, 7, 6, 5, 4])), count)
        )
        == loads
    )


def test_adds_bins_until_all_items_fit():
    assert len(pack_bins([6, 6, 6], capacity=10)) == 3
    with pytest.raises(ValueError, match="can't fit"):
        pack_bins([11], capacity=10)


@given(st.lists(st.integers(1, 32), min_size=1, max_size=80))
@settings(deadline=None)
def test_assigns_each_item_to_one_bin_within_capacity(lengths):
    bins = pack_bins(lengths, capacity=32)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(lengths))
    )
    assert all(sum(lengths[item] for item in bin_items) <= 32 for bin_items in bins)


def test_sample_chunks_cover_every_token_once_with_little_padding(
    spark, sample_dir, ids_of
):
    token_ids = {
        doc_id: [*ids_of(text), 0]
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in queries.packed_pieces(spark, sample_dir).collect():
        chunk_tokens = np.array(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length], "<u4"
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(chunk_tokens),
            len(token_ids[chunk.doc_id]),
        )
        by_document[chunk.doc_id].append((chunk.start, chunk.length))
        by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))

    def sum_contiguous_lengths(spans):
        starts, lengths = zip(*sorted(spans))
        assert list(starts) == [0, *accumulate(lengths[:-1])]
        return sum(lengths)

    assert all(
        sum_contiguous_lengths(by_document[doc_id]) == len(token_ids[doc_id])
        for doc_id in token_ids
    )
    sequence_lengths = list(map(sum_contiguous_lengths, by_sequence.values()))
    assert max(sequence_lengths) <= 1024 and np.mean(sequence_lengths) > 0.99 * 1024


def test_edge_case_documents_round_trip_through_sequences(spark, ids_of):
    packed_chunks = pack_chunks(
        chunk_documents(make_edge_case_documents(spark), get_tokenizer_path()),
        pieces_per_group=50,
    )
    sequences = {
        row.sequence_id: row for row in build_sequences(packed_chunks).collect()
    }
    restored = defaultdict(list)
    for chunk in packed_chunks.drop("ids").orderBy("start").collect():
        sequence = sequences[chunk.sequence_id]
        assert chunk.offset in sequence.boundaries
        restored[chunk.doc_id] += np.frombuffer(
            sequence.ids, "<u4", chunk.length, 4 * chunk.offset
        ).tolist()
    assert restored == {
        doc_id: [*ids_of(text), 0] for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_tie_breaking_is_independent_of_partitioning(spark):
    docs = make_documents(spark, [prose(seed % 3, 30) for seed in range(60)])
    assert_same_rows(
        *(
            queries.build_packing_manifest(docs.repartition(num_partitions))
            for num_partitions in (1, 5)
        )
    )


def test_empty_input_produces_no_chunks(spark):
    assert queries.build_packing_manifest(make_documents(spark, [])).collect() == []
