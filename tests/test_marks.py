"""Test that mark_rows flags exactly the selected rows, whether or not the bitmap is broadcast."""

import pytest
from pyspark.sql import functions as F

from gridmart.operators import joins
from gridmart.operators.marks import mark_rows


@pytest.mark.parametrize("limit", [joins.BROADCAST_LIMIT_BYTES, 0])
@pytest.mark.parametrize(
    "choice", ["id % 7 = 0", "id IN (0, 63, 64, 4095, 4096, 29999)", "false"]
)
def test_flags_only_selected_rows(spark, monkeypatch, limit, choice):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    df = spark.range(30_000, numPartitions=3).withColumn(
        "n", F.monotonically_increasing_id()
    )
    flagged_df = mark_rows(df, df.filter(choice), "n", "chosen")
    correct_count = F.count_if(F.col("chosen") == F.expr(choice))
    assert flagged_df.agg(F.count("*"), correct_count).first() == (30_000, 30_000)
