from pyspark.sql import functions as F

import corpus_pipeline
from gridmart.llm.corpus import read
from gridmart.sources.storage import materialize
from gridmart.sources.tables import inline_table
from tests.llm.made_up import (
    make_edge_case_documents,
    make_documents,
    apply_random_edits,
    prose,
)

BENCHMARK_ITEM = prose("item", 25)


def write_tables(spark, data_dir, docs, labels) -> str:
    tables = {
        "documents": docs,
        "labels": inline_table(spark, labels, "doc_id long, toxic int"),
        "benchmark": inline_table(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    # Append a synthetic toxic word to every fifth text.
    texts = [prose(seed, 90) + " grubnak" * (seed % 5 == 0) for seed in range(200)]
    texts += [
        texts[1].capitalize(),
        texts[1],
        apply_random_edits(texts[2], 0, 1),
        f"{prose('host', 500)} {BENCHMARK_ITEM}",
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(180)]
    docs = make_documents(spark, texts).withColumn("source", F.lit("web"))
    data_dir = write_tables(spark, tmp_path, docs, labels)
    docs, remaining_ids, dropped_by_stage = (
        read(spark, data_dir, "documents"),
        set(range(len(texts))),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        assert name == "packing" or docs.columns == ["doc_id", "text", "source"]
        dropped_by_stage.append(remaining_ids - {row.doc_id for row in docs.collect()})
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [set(range(0, 200, 5)), {1, 200}, {202}, {203}, set()]


def test_handles_edge_case_documents_without_labels(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, make_edge_case_documents(spark), [])
    first_chunks = corpus_pipeline.run(spark, data_dir).filter("start = 0").collect()
    assert sorted(row.doc_id for row in first_chunks) == [1, 2, 3, 5, 6, 7]


def test_handles_empty_input(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, make_documents(spark, []), [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
