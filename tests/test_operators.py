"""Test the generic operators against brute-force Python implementations."""

import math
import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from gridmart.operators import (
    constraints,
    intervals,
    joins,
    medians,
    paths,
    ranges,
    versions,
)
from gridmart.operators.ranking import rank_descending, add_running_totals
from gridmart.sources.tables import inline_table
from tests.brute_force import edit_distance
from tests.comparison import assert_same_rows, collect_rows

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)
BASE_TIMESTAMP = datetime(2024, 3, 8)


@few_examples
@given(
    st.lists(
        st.none() | st.floats(-1e300, 1e300) | st.sampled_from([math.nan, 1.0]),
        max_size=30,
    )
)
@example([1.0, 2.0, 3.0, 10.0, None])
@example([math.inf, math.inf, -math.inf])
@example([1 + step * 2.0**-52 for step in range(9)] + [1 + 1e-9, 1 + 1e-4, 1 - 1e-4])
@example([5e-324, -5e-324, 0.0, -0.0, 1e-320])
def test_exact_median(spark, values):
    numbers = [value for value in values if value is not None and not math.isnan(value)]
    result = medians.exact_medians(
        inline_table(spark, [(v,) for v in values], "x double"), ["x"]
    )
    median = statistics.median(numbers) if numbers else None
    assert result.groups[()]["x"] == (len(numbers), len(values) - len(numbers), median)


def test_exact_median_on_large_skewed_input(spark):
    num_rows = 300_000
    df = spark.range(num_rows).select(
        F.expr("if(id % 3 = 0, 7.0, sqrt(id))").alias("x")
    )
    expected = statistics.median(
        7.0 if n % 3 == 0 else math.sqrt(n) for n in range(num_rows)
    )
    assert medians.exact_medians(df, ["x"]).groups[()]["x"].median_value == expected


def test_imputes_nulls_with_group_median(spark):
    df = inline_table(
        spark, [("a", 1), ("a", 2), ("a", None), ("b", None)], "g string, x int"
    )
    result = medians.exact_medians(df, ["x"], by=["g"])
    assert_same_rows(result.fill(df), [("a", 1.0), ("a", 2.0), ("a", 1.5), ("b", None)])
    assert result.fillable_cells == 1


def test_exact_medians_counts_out_of_range_values_and_skips_complete_columns(spark):
    rows = [(1.0, 1.0001), (30.0, 1.0002), (40.0, 1.0003), (None, 99.0)]
    df = inline_table(spark, rows, "gappy double, complete double")
    rules = dict.fromkeys(df.columns, (0, 24))
    result = medians.exact_medians(df, df.columns, ranges=rules, only_for_gaps=True)
    assert result.groups[()] == {"gappy": (3, 1, 30.0), "complete": (4, 0, None)}
    assert result.outside == {"gappy": 3, "complete": 1}


def test_clipping_skips_missing_columns_and_is_idempotent(spark, caplog):
    rules = {"hours": (0, 24), "absent": (0, 1)}
    df = inline_table(spark, [(-1,), (0,), (25,), (None,), (math.nan,)], "hours double")
    clipped_df = ranges.clip_to_ranges(df, rules, count_as="clipped")
    assert collect_rows(clipped_df) == [(0, 1), (0, 0), (24, 1), (None, 0), (None, 0)]
    assert collect_rows(ranges.clip_to_ranges(clipped_df, rules)) == collect_rows(
        clipped_df
    )
    with caplog.at_level("INFO", "gridmart"):
        assert ranges.report_anomalies(df, rules, "feed") == 2
    assert "feed: 2 values of hours lie outside 0..24" in caplog.text


def test_clipping_rejects_minimum_above_maximum(spark):
    with pytest.raises(ValueError, match="minimum"):
        ranges.clip_to_ranges(spark.range(1), {"id": (2, 1)})


@pytest.mark.parametrize("precision, scale", [(4, 1), (8, 4), (12, 2), (12, 0)])
def test_overflow_check_matches_decimal_rounding(spark, precision, scale):
    limit = float((Decimal(10) ** precision - Decimal("0.5")).scaleb(-scale))
    edge_cases = [
        math.nextafter(limit, 0),
        limit,
        math.nextafter(limit, math.inf),
        1.005,
        2.675,
        0.5,
    ]
    values = edge_cases + [-value for value in edge_cases]
    field = constraints.Field("x", DecimalType(precision, scale))
    df = inline_table(spark, [(value,) for value in values], "x double")
    conformed_df = constraints.conform_to_schema(
        df.withColumn("over", field.breaches()["overflow"]), [field], ["over"]
    )
    rounded = [
        Decimal(repr(value)).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
        for value in values
    ]
    expected = [
        (x, False) if abs(x) < 10 ** (precision - scale) else (None, True)
        for x in rounded
    ]
    assert collect_rows(conformed_df) == expected


def test_default_fills_missing_column_but_preserves_nulls(spark):
    fields = [
        constraints.Field(name, IntegerType(), default=1)
        for name in ("given", "absent")
    ]
    df = inline_table(
        spark, [(None, "x"), (2.5, "x"), (-2.5, "x")], "given double, extra string"
    )
    assert collect_rows(constraints.conform_to_schema(df, fields)) == [
        (None, 1),
        (3, 1),
        (-3, 1),
    ]


def test_flags_one_row_per_key_with_duplicates_across_partitions(spark):
    rows = [("hot", 2, True)] * 50 + [
        ("hot", 1, False),
        ("hot", 3, True),
        ("barred", 1, False),
    ]
    df = inline_table(spark, rows, "key string, turn int, allowed boolean").repartition(
        7
    )
    flagged_df = versions.flag_first_per_key(
        df, "key", ["turn"], F.col("allowed"), "first"
    )
    expected = [(*rows[0], True)] + [(*row, False) for row in rows[1:]]
    assert Counter(collect_rows(flagged_df)) == Counter(expected)


def test_upsert_matches_null_keys(spark):
    target_df = inline_table(spark, [("a", 1), (None, 1)], "key string, value int")
    updates_df = inline_table(spark, [(None, 2), ("b", 2)], "key string, value int")
    assert_same_rows(
        versions.upsert(target_df, updates_df, ["key"]), [("a", 1), (None, 2), ("b", 2)]
    )


@pytest.mark.parametrize(
    "strictly_earlier, within", [(False, None), (True, 900), (False, 300)]
)
def test_asof_join(spark, strictly_earlier, within):
    rng = random.Random(1)

    def make_event() -> tuple:
        return rng.choice([1, 1, 2, None]), BASE_TIMESTAMP + timedelta(
            minutes=5 * rng.randrange(80)
        )

    left = [make_event() for _ in range(200)] + [(1, None)]
    right = list({make_event() for _ in range(60)})
    expected = []
    for key, ts in left:
        lags = [
            (ts - right_ts).total_seconds()
            for right_key, right_ts in right
            if ts and key and right_key == key
        ]
        valid_lags = [
            lag for lag in lags if strictly_earlier <= lag <= (within or math.inf)
        ]
        expected.append(
            (key, ts, ts - timedelta(seconds=min(valid_lags)) if valid_lags else None)
        )
    joined_df = joins.asof_join(
        inline_table(spark, left, "key int, asked timestamp_ntz"),
        inline_table(spark, right, "key int, seen timestamp_ntz"),
        ["key"],
        "asked",
        "seen",
        strictly_earlier,
        within,
    )
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_finds_all_pairs_within_max_edits(spark, max_edits):
    rng = random.Random(2)
    left, right = (
        {"".join(rng.choices("ab\U0001f50c", k=rng.randrange(9))) for _ in range(60)}
        for _ in range(2)
    )
    pairs_df = joins.edit_distance_join(
        inline_table(spark, [(text,) for text in left], "a string"),
        inline_table(spark, [(text,) for text in right], "b string"),
        "a",
        "b",
        max_edits,
    )
    distances = [(a, b, edit_distance(a, b)) for a in left for b in right]
    assert_same_rows(pairs_df, [pair for pair in distances if pair[2] <= max_edits])


def random_intervals(seed: int) -> list[tuple]:
    """Generate intervals in 3-hour steps, so many touch, coincide, end at midnight or span days."""
    rng, rows = random.Random(seed), []
    for _ in range(150):
        start = BASE_TIMESTAMP + timedelta(hours=3 * rng.randrange(400))
        duration = timedelta(hours=3 * rng.choice([1, 1, 1, 1, 1, 2, 2, 3, 8, 30]))
        rows.append(
            (rng.choice([1, 1, 2]), start, start + duration, rng.randint(-3, 9))
        )
    return rows


INTERVALS_SCHEMA = "key int, start timestamp_ntz, end timestamp_ntz, weight int"


@pytest.mark.parametrize("seed", range(3))
def test_merge_intervals(spark, seed):
    rows, merged = random_intervals(seed), []
    for key, start, end, weight in sorted(rows):
        if merged and merged[-1][0] == key and start <= merged[-1][2]:
            merged[-1][2:] = max(merged[-1][2], end), merged[-1][3] + weight
        else:
            merged.append([key, start, end, weight])
    df = inline_table(spark, rows, INTERVALS_SCHEMA)
    assert_same_rows(intervals.merge_intervals(df, "key", {"weight": F.sum}), merged)


def test_daily_peaks(spark):
    rows, peaks = random_intervals(9), {}
    for key, ts, *_ in sorted(rows):
        load = sum(
            weight
            for other_key, start, end, weight in rows
            if other_key == key and start <= ts < end
        )
        if (key, ts.date()) not in peaks or load > peaks[key, ts.date()][0]:
            peaks[key, ts.date()] = load, ts
    result_df = intervals.daily_peaks(
        inline_table(spark, rows, INTERVALS_SCHEMA), "key", {"load": F.col("weight")}
    )
    assert_same_rows(
        result_df, [(*group_key, *peak) for group_key, peak in peaks.items()]
    )


def _random_parents(seed: int) -> dict[int, int | None]:
    rng = random.Random(seed)
    return {
        node: rng.randrange(80) if rng.random() < 0.95 else None for node in range(80)
    }


@pytest.mark.parametrize(
    "parents",
    [
        pytest.param(
            {node: node - 1 if node else None for node in range(300)}, id="deep chain"
        ),
        pytest.param({node: (node + 7) % 37 for node in range(37)}, id="one long loop"),
        pytest.param(
            {node: node - 1 for node in range(1, 70)} | {0: 3, 99: 99},
            id="tail into a loop",
        ),
        pytest.param(_random_parents(3), id="random"),
    ],
)
def test_trace_paths(spark, parents):
    paths_by_node = {}
    for node in parents:
        path = paths_by_node[node] = [node]
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
    expected = []
    for node, path in paths_by_node.items():
        root_info = (
            (path[-1], len(path) - 1, False)
            if parents[path[-1]] is None
            else (None, None, True)
        )
        subtree = [other for other in paths_by_node if node in paths_by_node[other]]
        expected.append((node, *root_info, len(subtree), sum(subtree)))
    rows = [(node, parent, node) for node, parent in parents.items()]
    assert_same_rows(
        paths.trace_paths(
            inline_table(spark, rows, "node long, parent long, weight int")
        ),
        expected,
    )


def test_find_roots_on_deep_chain_and_star_graph(spark):
    edges = [(n, n - 1) for n in range(1, 100)] + [(n, 1000) for n in range(1001, 1100)]
    expected = [(n, 0, n) for n in range(1, 100)] + [
        (n, 1000, 1) for n in range(1001, 1100)
    ]
    assert_same_rows(
        paths.find_roots(inline_table(spark, edges, "node int, parent int")), expected
    )


def test_rank_is_global_across_range_partitions_and_handles_ties(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    scores = [random.Random(n).randrange(80) / 7 for n in range(300)]
    ranked_df = rank_descending(
        inline_table(spark, list(zip(scores)), "score double"), "score", "rank"
    )
    assert_same_rows(
        ranked_df,
        [(score, 1 + sum(other > score for other in scores)) for score in scores],
    )


def test_running_totals_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    sizes = {"large": 900, None: 300, "single": 1}
    rows = [(name, n) for name, size in sizes.items() for n in range(1, size + 1)]
    df = inline_table(spark, rows, "name string, n long")
    expected = [
        (name, n, sum(range(n + 1)), sum(range(sizes[name] + 1))) for name, n in rows
    ]
    assert_same_rows(add_running_totals(df, ["name"], [F.asc("n")], ["n"]), expected)
    assert (
        add_running_totals(df.limit(0), ["name"], [F.asc("n")], ["n"]).collect() == []
    )
