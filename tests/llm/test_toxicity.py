import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridmart.llm import queries, toxicity
from gridmart.llm.recurrent import backward, forward, init_weights
from gridmart.llm.toxicity import fit_toxicity, is_held_out, score_toxicity
from gridmart.llm.window_classifier import build_windows, train
from gridmart.sources.tables import inline_table
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    prose,
    read_sample_rows,
)

# Synthetic insults that share a stem and differ by suffix.
INSULTS = [f"grubnak{prose(seed, 1)}" for seed in range(80)]
TOXIC_LABELS = np.arange(400) % 5 == 0
TEXTS = [
    f"{prose(seed, seed % 40)} {INSULTS[seed // 5] * bool(toxic)} {prose(-seed, 30)}"
    for seed, toxic in enumerate(TOXIC_LABELS)
]


@pytest.fixture(scope="module")
def model():
    return train(pa.array(TEXTS), TOXIC_LABELS)


@pytest.fixture
def labels(spark):
    rows = [(doc_id, int(toxic)) for doc_id, toxic in enumerate(TOXIC_LABELS)]
    return inline_table(
        spark, [*rows, (0, 0), (1, None), (None, 1)], "doc_id long, toxic int"
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape) for name, w in init_weights(3, 2, rng).items()
    }
    windows = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    gradients, d_windows = backward(weights, forward(weights, windows), d_logits)
    for values, gradient in [
        *((weights[n], gradients[n]) for n in weights),
        (windows, d_windows),
    ]:
        step = 1e-7 * rng.normal(size=values.shape)
        baseline = forward(weights, windows).logits
        values += step
        finite_diff = (forward(weights, windows).logits - baseline) @ d_logits
        assert finite_diff == pytest.approx((gradient * step).sum(), rel=1e-4)


@pytest.mark.parametrize("count", [1, 8, 24, 25, 40, 41, 1000])
def test_windows_overlap_and_cover_every_word(count):
    windows = build_windows(pa.array([" ".join(f"w{i}" for i in range(count))])).words.T
    for start in range(count):
        phrase = set(range(start, min(start + 9, count)))
        assert any(phrase <= set(window) for window in windows)


def test_detects_unseen_inflection_at_end_of_long_text(model):
    clean = prose("long", 30_000)
    scores = model.score(
        pa.array([clean, f"{clean} GRUBNAKISH!", f"{clean} grubnakest"])
    )
    assert scores[0] < 0.3 and scores[1:].min() > 0.7


def test_held_out_recall_and_precision_on_sample(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(sample_dir, "labels")
    }
    scored = queries.toxicity_scores(spark, sample_dir).filter("held_out").collect()
    pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored
        if row.doc_id in true_labels
    ]
    tp, fn, fp = map(pairs.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) >= 0.7 and tp / (tp + fp) >= 0.85


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark, labels):
    docs = make_documents(spark, TEXTS)
    flipped_labels = labels.withColumn(
        "toxic", F.when(is_held_out(), 1 - labels.toxic).otherwise(labels.toxic)
    )
    assert_same_rows(
        queries.fit_and_score_toxicity(docs, docs, labels),
        queries.fit_and_score_toxicity(docs, docs.repartition(5), flipped_labels),
    )


def test_training_sample_respects_row_and_byte_limits(spark, labels, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train", lambda texts, toxic, seed: (texts.to_pylist(), toxic)
    )
    texts, toxic = fit_toxicity(
        make_documents(spark, TEXTS), labels, (30, 1000), (10**6, 2000)
    )
    assert (~toxic).sum() == 30
    assert 1500 < sum(len(text.encode()) for text in np.array(texts)[toxic]) <= 2000


def test_scoring_handles_edge_case_documents_and_empty_input(spark, model):
    rows = (
        score_toxicity(make_edge_case_documents(spark), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_TEXTS)
    assert [row.score for row in rows[:4]] == [0, 0, 0, 0]
    assert score_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize("texts", [[], [None], TEXTS[:1]])
def test_rejects_nothing_when_training_data_lacks_a_class(spark, labels, texts):
    untrained_model = fit_toxicity(make_documents(spark, texts), labels)
    assert untrained_model.score(pa.array([TEXTS[0], ""])).tolist() == [0.5, 0]
