"""A binary classifier that flags a text if any of its overlapping word windows is positive.

Each word is represented by its word embedding concatenated with the mean embedding of its character
n-grams, so the model generalises to known stems with unseen suffixes. Labels are only available
per text, so training uses multiple-instance learning: it alternates between selecting each text's
highest-scoring window and fitting on the selected windows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridmart.llm.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from gridmart.llm.recurrent import (
    Adam,
    Weights,
    backward,
    forward,
    init_weights,
    sigmoid,
)
from gridmart.llm.words import build_shingles, split_words

WINDOW_WORDS = 24
WINDOW_STRIDE = 16
GRAM_BYTES = (4, 6, 8)
EMBEDDING_SIZE = 4
HIDDEN_SIZE = 8
_WINDOWS_PER_PASS = 1024
_EPOCHS = 4
_STEPS_PER_EPOCH = 120
_WINDOWS_PER_KIND = 48
_RATE, _EMBEDDING_RATE = 0.02, 0.3
_WORD_DROPOUT = 0.5
# Fraction of lowest-scoring positive texts excluded from each epoch, as they may be mislabelled.
_DOUBTED_SHARE = 0.05
_MIN_OCCURRENCES = 3
# Smoothing: pseudo-count of negative texts per feature, so a few positives carry little weight.
_BENEFIT_OF_DOUBT = 20


class Windows(NamedTuple):
    """Texts encoded as sliding windows of word IDs. The padding ID equals the vocabulary size."""

    word_hashes: np.ndarray
    gram_counts: np.ndarray
    grams: np.ndarray
    counts: np.ndarray
    words: np.ndarray


class Embedding(NamedTuple):
    """An embedding table with one column per feature, plus a final zero column for unknown ones."""

    features: np.ndarray
    vectors: np.ndarray

    def columns_of(self, features: np.ndarray) -> np.ndarray:
        indices = pc.index_in(features, value_set=pa.array(self.features))
        return indices.fill_null(len(self.features)).to_numpy()

    def descend(self, columns: np.ndarray, updates: np.ndarray) -> None:
        for vector, update in zip(self.vectors, updates):
            np.subtract.at(vector, columns, update)
        self.vectors[:, -1] = 0


class WindowClassifier(NamedTuple):
    words: Embedding
    grams: Embedding
    network: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum window probability for each text, or 0 for a text without words."""
        windows = build_windows(texts)
        scores = np.zeros(len(texts))
        logits = _WindowFeatures(self, windows).logits().astype(np.float64)
        np.maximum.at(scores, lengths_to_run_ids(windows.counts), sigmoid(logits))
        return scores


class _WindowFeatures:
    """Windows with their words and n-grams mapped to columns of a model's embedding tables."""

    def __init__(self, model: WindowClassifier, windows: Windows):
        self._model, self._windows = model, windows.words
        self._word_columns = np.append(model.words.columns_of(windows.word_hashes), -1)
        self._gram_columns = np.append(
            model.grams.columns_of(windows.grams), np.int32(-1)
        )
        self._gram_counts = np.append(windows.gram_counts, 1)
        self._gram_starts = lengths_to_offsets(self._gram_counts)

    def logits(self) -> np.ndarray:
        vectors = self._vectors(
            self._word_columns, self._gram_columns, self._gram_counts
        )
        logits = np.empty(self._windows.shape[1], np.float32)
        for start in range(0, len(logits), _WINDOWS_PER_PASS):
            batch = slice(start, start + _WINDOWS_PER_PASS)
            logits[batch] = forward(
                self._model.network, vectors[self._windows[:, batch]].mT
            ).logits
        return logits

    def first_guess(self) -> np.ndarray:
        """Return each window's initial score: the maximum label association among its words."""
        vectors = self._vectors(
            self._word_columns, self._gram_columns, self._gram_counts
        )
        return (vectors[:, 0] + vectors[:, EMBEDDING_SIZE])[self._windows].max(axis=0)

    def learn(
        self,
        batch: np.ndarray,
        labels: np.ndarray,
        optimiser: Adam,
        lr_scale: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one gradient descent step on the cross-entropy loss of a batch of windows.

        Word dropout masks some word embeddings, so the network learns to handle unseen words.
        """
        words = self._windows[:, batch].ravel()
        counts = self._gram_counts[words]
        word_columns = self._word_columns[words]
        gram_columns = self._gram_columns[
            concat_ranges(self._gram_starts[words], counts)
        ]
        word_columns[rng.random(len(word_columns)) < _WORD_DROPOUT] = -1
        vectors = self._vectors(word_columns, gram_columns, counts)
        trace = forward(
            self._model.network, vectors.reshape(WINDOW_WORDS, len(batch), -1).mT
        )
        d_logits = (sigmoid(trace.logits) - labels) / len(batch)
        gradients, d_inputs = backward(self._model.network, trace, d_logits)
        optimiser.step(gradients, lr_scale * _RATE)
        updates = (
            lr_scale * _EMBEDDING_RATE * d_inputs.swapaxes(0, 1).reshape(-1, len(words))
        )
        self._model.words.descend(word_columns, updates[:EMBEDDING_SIZE])
        gram_updates = updates[EMBEDDING_SIZE:] / counts.astype(np.float32)
        self._model.grams.descend(gram_columns, np.repeat(gram_updates, counts, axis=1))

    def _vectors(
        self, words: np.ndarray, grams: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        starts = lengths_to_offsets(counts)[:-1]
        word_vectors = [row[words] for row in self._model.words.vectors]
        gram_means = [
            np.add.reduceat(row[grams], starts) / counts
            for row in self._model.grams.vectors
        ]
        return np.stack(word_vectors + gram_means, axis=1, dtype=np.float32)


def build_windows(texts: pa.Array) -> Windows:
    """Split each text into overlapping windows that cover all of its words."""
    words = split_words(texts)
    encoded = pc.dictionary_encode(words.hashes)
    word_ids = encoded.indices.to_numpy()
    vocab = encoded.dictionary.to_numpy()
    occurrence_idx = np.empty(len(vocab), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    gram_counts, grams = _extract_char_ngrams(
        words.data, words.starts[occurrence_idx], words.lengths[occurrence_idx]
    )

    overlap = WINDOW_WORDS - WINDOW_STRIDE
    counts = np.maximum(-((overlap - words.counts) // WINDOW_STRIDE), words.counts > 0)
    offsets = lengths_to_offsets(words.counts)
    text_ids = lengths_to_run_ids(counts)
    positions = (
        offsets[text_ids]
        + WINDOW_STRIDE * concat_ranges(0, counts)
        + np.arange(WINDOW_WORDS)[:, None]
    )
    padded = np.where(
        positions < offsets[text_ids + 1],
        word_ids.take(positions, mode="clip"),
        len(vocab),
    )
    return Windows(vocab, gram_counts, grams, counts, padded)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> WindowClassifier:
    """Fit a classifier to texts with boolean labels. It scores 0.5 if either class is missing."""
    rng = np.random.default_rng(seed)
    unique_idx = _deduplicate_by_minhash(texts)
    windows = build_windows(texts.take(unique_idx))
    labels = labels[unique_idx]
    network = init_weights(2 * EMBEDDING_SIZE, HIDDEN_SIZE, rng)
    model = WindowClassifier(*_init_embeddings(windows, labels), network)
    if labels.all() or not labels.any():
        network["output"][:] = 0
        return model

    features = _WindowFeatures(model, windows)
    optimiser = Adam(network)
    text_ids = lengths_to_run_ids(windows.counts)
    negative_windows = np.flatnonzero(~labels[text_ids])
    last_idx = lengths_to_offsets(windows.counts)[1:] - 1
    for epoch in range(_EPOCHS):
        scores = features.logits() if epoch else features.first_guess()
        top_windows = np.lexsort((scores, text_ids))[last_idx]
        is_confident = scores[top_windows] >= np.quantile(
            scores[top_windows[labels]], _DOUBTED_SHARE
        )
        strata = (
            top_windows[labels & is_confident],
            top_windows[~labels],
            negative_windows,
        )
        for _ in range(_STEPS_PER_EPOCH):
            batch = np.concatenate(
                [rng.choice(stratum, _WINDOWS_PER_KIND) for stratum in strata]
            )
            features.learn(
                batch, labels[text_ids[batch]], optimiser, 1 - epoch / _EPOCHS, rng
            )
    return model


def _extract_char_ngrams(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's n-gram count and bytes, after adding a leading space and zero padding."""
    offsets = lengths_to_offsets(lengths + max(GRAM_BYTES))[:-1]
    padded = np.zeros((lengths + max(GRAM_BYTES)).sum(), np.uint8)
    padded[offsets] = ord(" ")
    padded[concat_ranges(offsets + 1, lengths)] = data[concat_ranges(starts, lengths)]
    num_positions = np.maximum(lengths + 2 - min(GRAM_BYTES), 1)
    grams = (
        sliding_uint64(padded)[concat_ranges(offsets, num_positions), None]
        & LOW_BYTE_MASKS[list(GRAM_BYTES)]
    )
    return num_positions * len(GRAM_BYTES), grams.ravel()


def _deduplicate_by_minhash(texts: pa.Array) -> np.ndarray:
    """Return one text index per MinHash value, so near-duplicates don't inflate word counts."""
    shingles = build_shingles(split_words(texts))
    non_empty_idx = np.flatnonzero(shingles.counts)
    min_hashes = np.minimum.reduceat(
        shingles.hashes, lengths_to_offsets(shingles.counts)[non_empty_idx]
    )
    return non_empty_idx[np.unique(min_hashes, return_index=True)[1]]


def _init_embeddings(
    windows: Windows, labels: np.ndarray
) -> tuple[Embedding, Embedding]:
    """Initialise the word and n-gram embeddings from total and positive document frequencies."""
    vocab_size = len(windows.word_hashes)
    text_word_pairs = pc.unique(
        (lengths_to_run_ids(windows.counts) << 32 | windows.words).ravel()
    ).to_numpy()
    text_ids, word_ids = np.divmod(text_word_pairs, 2**32)
    word_totals, word_positives = (
        np.bincount(word_ids, weights, vocab_size + 1)[:-1]
        for weights in (None, labels[text_ids])
    )
    grams = pc.dictionary_encode(windows.grams)
    gram_totals, gram_positives = (
        np.bincount(grams.indices.to_numpy(), np.repeat(counts, windows.gram_counts))
        for counts in (word_totals, word_positives)
    )
    return (
        _build_embedding(windows.word_hashes, word_totals, word_positives),
        _build_embedding(grams.dictionary.to_numpy(), gram_totals, gram_positives),
    )


def _build_embedding(
    features: np.ndarray, totals: np.ndarray, positives: np.ndarray
) -> Embedding:
    """Build an embedding whose first dimension is initialised to each feature's label association.
    With a few hundred texts, counting estimates this much faster than gradient descent does.
    """
    base_rate = positives.sum() / (totals.sum() + 1)
    association = np.maximum(
        positives / (totals + _BENEFIT_OF_DOUBT) - base_rate, 0
    ) / (1 - base_rate)
    in_vocab = totals >= _MIN_OCCURRENCES
    vectors = np.zeros((EMBEDDING_SIZE, in_vocab.sum() + 1), np.float32)
    vectors[0, :-1] = 4 * association[in_vocab]
    return Embedding(features[in_vocab], vectors)
