"""Test CSV feeds, table storage and temporary directories."""

import csv
import gzip
import math
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from gridmart.operators.versions import upsert
from gridmart.sources import layouts, storage
from gridmart.sources.batches import BatchTable, cluster_by_batch, compute_content_id
from gridmart.sources.snapshots import ChangeLogTable, SnapshotTable
from gridmart.sources.tables import inline_table
from tests.comparison import assert_same_rows

KEY_VALUE_SCHEMA = layouts.build_schema(key=IntegerType(), value=StringType())


def test_temp_dir_is_deleted_on_failure_without_affecting_other_data(spark):
    with pytest.raises(InterruptedError), storage.passing_folder(spark) as temp_dir:
        retained_df = storage.materialize(
            storage.materialize(spark.range(3), within=temp_dir)
        )
        raise InterruptedError
    assert not storage.exists(spark, temp_dir) and retained_df.count() == 3


def test_sequential_ids_compress_well_in_batch_and_materialized_tables(spark, tmp_path):
    ids_df = spark.range(200_000, numPartitions=1)
    table = BatchTable(spark, str(tmp_path), ids_df.schema)
    table.write(ids_df, "all")
    for df in (table.read(), storage.materialize(ids_df, compact=True)):
        assert df.agg(F.sum("id")).first() == (sum(range(200_000)),)
        assert sum(storage.size(spark, file) for file in df.inputFiles()) < 20_000


@pytest.mark.parametrize("moves_before_the_stop", range(7))
def test_batch_replacement_is_atomic_for_readers(
    spark, tmp_path, monkeypatch, moves_before_the_stop
):
    def make_batches_df(*rows):
        return inline_table(spark, rows, "key int, value string, batch_id string")

    def move_or_fail(
        *args, move=storage.move, remaining_moves=iter(range(moves_before_the_stop))
    ):
        if next(remaining_moves, None) is None:
            raise InterruptedError
        move(*args)

    old_rows = [(1, "old", "a"), (2, "old", "b"), (3, "old", "c")]
    new_rows = [(4, "new", "a"), (5, "new", "b")]
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.replace(make_batches_df(*old_rows), ["a", "b", "c"])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "move", move_or_fail)
        table.replace(make_batches_df(*new_rows), ["a", "b", "c"])
    expected = new_rows if moves_before_the_stop else old_rows
    assert_same_rows(table.read(), expected)
    table.write(make_batches_df((6, "next", "d")), "d")
    assert_same_rows(spark.read.parquet(str(tmp_path)), [*expected, (6, "next", "d")])


def test_change_log_compacts_and_ignores_uncommitted_updates(spark, tmp_path):
    def get_max_per_key(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    table = ChangeLogTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, get_max_per_key, compact_every=2
    )
    for row in [(1, "b"), (1, "a"), (2, "c"), (1, "z")]:
        table.update(inline_table(spark, [row], KEY_VALUE_SCHEMA))
    assert sorted(Path(folder).name for folder in table.current_folders()) == [
        "base=2",
        "change=3",
    ]
    assert_same_rows(table.read(), [(1, "z"), (2, "c")])
    (tmp_path / "change=3" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(1, "b"), (2, "c")])


def test_replace_clears_batches_without_rows_and_preserves_unlisted_batches(
    spark, tmp_path
):
    def make_batches_df(*rows):
        return inline_table(spark, rows, "key int, value string, batch_id string")

    table = BatchTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    table.replace(
        make_batches_df((1, "old", "01"), (2, "old", "b"), (3, "old", "c")),
        ["01", "b", "c"],
    )
    table.replace(make_batches_df((4, "new", "b")), ["b", "c"])
    assert_same_rows(table.read(), [(1, "old", "01"), (4, "new", "b")])


def test_only_large_batches_are_split_across_write_tasks(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m"})
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "int(id) AS key",
        "'text' AS value",
        "if(id % 1000 = 0, 'tiny', 'huge') AS batch_id",
    )
    # These IDs hash to different shuffle partitions. Batches that share one are split together.
    batch_ids = ["tiny", "huge"]
    BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).replace(
        cluster_by_batch(df, batch_ids), batch_ids
    )
    tiny_file_count, huge_file_count = (
        len(list(tmp_path.glob(f"batch_id={batch_id}/part-*")))
        for batch_id in batch_ids
    )
    assert tiny_file_count == 1 and huge_file_count >= 4


def test_rejects_path_traversal_in_batch_id(spark, tmp_path):
    with pytest.raises(ValueError, match="batch id"):
        BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).write(
            inline_table(spark, [], KEY_VALUE_SCHEMA), "x/../.."
        )


def test_content_id_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def hash_rows(*rows):
        return compute_content_id(inline_table(spark, rows, "a int, b int"))

    assert hash_rows((1, 2), (3, None)) == hash_rows((3, None), (1, 2))
    assert (
        len(
            {
                hash_rows((3, None)),
                hash_rows((None, 3)),
                hash_rows((3, None), (3, None)),
                hash_rows(),
            }
        )
        == 4
    )


@pytest.mark.parametrize("sectioned", [False, True])
def test_uncommitted_snapshot_update_is_ignored_and_can_be_retried(
    spark, tmp_path, sectioned
):
    table = SnapshotTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, F.col("key") % 2 if sectioned else None
    )

    def upsert_rows(*rows, version=None):
        table.update(
            inline_table(spark, rows, KEY_VALUE_SCHEMA),
            lambda old_df, new_df: upsert(old_df, new_df, ["key"]),
            version,
        )

    upsert_rows((1, "old"), (2, "old"), (3, "old"))
    upsert_rows((1, "new"))
    (tmp_path / "version=1" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(1, "old"), (2, "old"), (3, "old")])
    upsert_rows((1, "new"))
    upsert_rows((2, "replayed"), version=1)
    assert_same_rows(table.read(), [(1, "new"), (2, "old"), (3, "old")])
    assert not (tmp_path / "version=1" / "section=0").exists()


def test_materialize_writes_to_checkpoint_dir(spark):
    df = storage.materialize(spark.range(3), "numbers")
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert df.inputFiles() and all(
        file.startswith(checkpoint_uri) for file in df.inputFiles()
    )
