"""Test sketch estimates against their error bounds and name suggestions against brute force."""

import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from gridmart import crosscheck
from gridmart.quality import queries as quality
from gridmart.reports import queries as reports
from gridmart.sources.layouts import CONSUMPTION_MEASURES
from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows, run_sql


def assert_near_rank(
    estimate: float, values: np.ndarray, quantile: float, error: float
) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + error) * len(values)
    assert (values > estimate).sum() <= (1 - quantile + error) * len(values)


def test_approximate_medians(spark, data_dir):
    consumption = pd.read_parquet(f"{data_dir}/consumption.parquet")
    rows = collect_rows(quality.approx_column_medians(spark, data_dir))
    assert [name for name, *_ in rows] == list(CONSUMPTION_MEASURES)
    for name, count, estimate in rows:
        values = consumption[name].dropna().to_numpy()
        assert count == len(values)
        assert_near_rank(estimate, values, 0.5, error=0.001)


def test_restoration_percentiles(spark, data_dir):
    _, groups = run_sql(
        f"""
        SELECT disco_name, year(start_datetime), cause_grouped, list(duration_hours::DOUBLE)
        FROM ({crosscheck.statement("outage_facts")}) WHERE duration_hours >= 0 GROUP BY ALL
        """,
        data_dir,
    )
    durations = {group[:3]: np.array(group[3]) for group in groups}
    for row in collect_rows(reports.approx_outage_percentiles(spark, data_dir)):
        values = durations.pop(row[:3])
        count = row[3]
        estimates = list(row[4:])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert_near_rank(estimate, values, quantile, error=0.005)
    assert not durations


def test_distinct_fault_locations(spark, data_dir):
    licensed = {disco["disco_name"] for disco in brute_force.table(data_dir, "discos")}
    locations_by_group = defaultdict(list)
    for report in brute_force.table(data_dir, "outages"):
        disco, start = report["disco"], report["start_datetime"]
        if (
            disco in licensed
            and report["fault_location"]
            and start
            and 2019 <= start.year <= 2024
        ):
            for key in ((disco, start.year), (disco, None), (None, None)):
                locations_by_group[key].append(report["fault_location"])
    for disco, year, count, estimate in collect_rows(
        reports.approx_distinct_fault_locations(spark, data_dir)
    ):
        locations = locations_by_group.pop((disco, year))
        assert count == len(locations)
        assert abs(estimate - len(set(locations))) <= max(2, 0.05 * len(set(locations)))
    assert not locations_by_group


def test_name_suggestions(spark, data_dir):
    def normalize(name: str) -> str:
        return re.sub("[ \t\u00a0]+", " ", name.lower()).strip(" ")

    licensed = [disco["disco_name"] for disco in brute_force.table(data_dir, "discos")]
    all_reports = brute_force.table(data_dir, "consumption") + brute_force.table(
        data_dir, "outages"
    )
    expected = []
    for name, count in Counter(report["disco"] for report in all_reports).items():
        if name is not None and name not in licensed:
            distance, nearest = min(
                (
                    brute_force.edit_distance(normalize(name), normalize(candidate)),
                    candidate,
                )
                for candidate in licensed
            )
            expected.append(
                (name, count, nearest, distance)
                if distance <= 2
                else (name, count, None, None)
            )
    assert_same_rows(quality.disco_name_suggestions(spark, data_dir), expected)
