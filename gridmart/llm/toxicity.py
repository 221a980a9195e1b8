"""Score document toxicity with a recurrent network over word windows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.arrays import slice_batches
from gridmart.llm.corpus import get_document_texts
from gridmart.llm.window_classifier import WindowClassifier, train
from gridmart.operators.frames import union_all
from gridmart.sources.storage import materialize
from gridmart.sources.tables import inline_table

TOXICITY_THRESHOLD = 0.7


def is_held_out() -> Column:
    """Return a predicate selecting the one-third of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: tuple[int, int] = (6000, 2000),
    bytes_per_class: tuple[int, int] = (6_000_000, 1_500_000),
    seed: int = 0,
) -> WindowClassifier:
    """Train a classifier on a bounded sample of the documents in `labels` (`doc_id`, `toxic`).

    Up to `rows_per_class` documents are sampled by hash from each class (clean, toxic). The
    shortest are then used, untruncated, up to the `bytes_per_class` budget, because labels are
    most informative for short texts. Null labels are ignored, and a document with conflicting
    labels is treated as toxic. If either class has no examples, the model scores every text
    containing words as 0.5, so none is rejected.
    """
    deduped_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = union_all(
        deduped_labels.filter(F.col("toxic") == toxic)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        for toxic, max_rows in zip((False, True), rows_per_class)
    )
    examples = materialize(
        get_document_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    )
    doc_sizes = examples.select(F.octet_length("text"), "doc_id", "toxic").collect()
    remaining_bytes = list(bytes_per_class)
    selected_ids = []
    for size, doc_id, toxic in sorted(doc_sizes):
        remaining_bytes[toxic] -= size
        if remaining_bytes[toxic] >= 0:
            selected_ids.append((doc_id,))
    selected_ids_df = F.broadcast(
        inline_table(docs.sparkSession, selected_ids, "doc_id long")
    )
    sample = examples.join(selected_ids_df, "doc_id").toArrow().sort_by("doc_id")
    return train(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), seed)


def score_toxicity(
    docs: DataFrame, model: WindowClassifier, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return each document's `score` in [0, 1] and `predicted`, which is 1 if `score >= threshold`.

    The score is the maximum over the document's windows and depends only on its own text, so
    toxic content at the end of a very long text is not diluted. Texts that are null, empty or have
    no words score 0. Irregular document ids and extra columns follow the package conventions. No
    text is shuffled.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=2**21):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.score(batch["text"])}
            )

    scored = get_document_texts(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
