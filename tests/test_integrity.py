"""Test that duplicate counts are exact and surrogate keys are checked without a per-key shuffle."""

import re

import pytest

from gridmart.operators.constraints import count_duplicates
from gridmart.quality.integrity import check_warehouse
from gridmart.sources.tables import inline_table
from gridmart.warehouse import model
from tests.comparison import get_physical_plan

BOUNDARY_VALUES = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**33, 2**63 - 1]


@pytest.mark.parametrize(
    "kind, keys, repeats",
    [
        ("long", [*BOUNDARY_VALUES, *BOUNDARY_VALUES[::2], 63, 63, None, None], 8),
        ("int", [-1, -1, 0, 31, 63, 64], 1),
        ("long", [None, None], 0),
        ("long", [], 0),
        ("string", ["a", "a", "A", None, None], 1),
    ],
)
def test_count_duplicates_is_exact(spark, kind, keys, repeats):
    df = inline_table(spark, [(key,) for key in keys], f"key {kind}").repartition(3)
    assert count_duplicates(df, "key").collect() == [(len(keys), repeats)]


def test_check_warehouse_does_not_shuffle_on_fact_keys(warehouse):
    shuffle_keys = set(
        re.findall(
            r"hashpartitioning\((\w+)#", get_physical_plan(check_warehouse(warehouse))
        )
    )
    assert "outage_id" in shuffle_keys
    assert not shuffle_keys & {fact.key for fact in model.FACTS}
