"""Merge overlapping text spans and remove them from documents."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.llm.arrays import slice_batches
from gridmart.llm.id_sieve import join_by_id
from gridmart.sources.storage import materialize


def merge_spans(spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge overlapping and adjacent [`start`, `end`) spans within each `doc_id`."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *extra_aggs)
        .drop("run")
    )


def remove_spans(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Remove the merged spans in `runs` from each document's `text` (string or binary).

    The output lists the spans in `removed` and their total length in `n_removed`.
    """
    removed = F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed")
    runs_by_doc = materialize(runs.groupBy("doc_id").agg(removed))
    joined = join_by_id(documents, runs_by_doc, "left").select(
        "doc_id", "text", F.coalesce("removed", F.array()).alias("removed")
    )
    n_removed = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, run: acc + run.end - run.start
    )
    return joined.mapInArrow(_remove_spans_from_batches, joined.schema).withColumn(
        "n_removed", n_removed
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        cleaned_texts = map(
            _remove_spans_from_text,
            batch["text"].to_pylist(),
            batch["removed"].to_pylist(),
        )
        columns = [
            batch["doc_id"],
            pa.array(cleaned_texts, batch["text"].type),
            batch["removed"],
        ]
        yield pa.record_batch(columns, schema=batch.schema)


def _remove_spans_from_text(text: str | bytes, runs: list[dict]) -> str | bytes:
    starts = [0, *(run["end"] for run in runs)]
    ends = [*(run["start"] for run in runs), None]
    return text[:0].join(text[start:end] for start, end in zip(starts, ends))
