"""Test that each query with reference SQL matches the result of running that SQL in DuckDB."""

import re

import pytest

from gridmart import catalog, crosscheck
from tests import made_up
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = [name for name in catalog.QUERIES if crosscheck.has_sql_file(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = catalog.QUERIES[name](spark, data_dir)
    assert_matches_sql(result, crosscheck.statement(name), data_dir)
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoopJoin", get_physical_plan(result)
    )


@pytest.mark.parametrize(
    "name",
    [
        "column_medians",
        "load_rejects",
        "monthly_batch_load",
        "outage_cascades",
        "outage_time_profile",
    ],
)
def test_query_handles_empty_tables(spark, tmp_path, name):
    input_dir = made_up.write_tables(tmp_path, discos=made_up.discos())
    assert_matches_sql(
        catalog.QUERIES[name](spark, input_dir), crosscheck.statement(name), input_dir
    )


@pytest.mark.parametrize(
    "name", ["clean_outages", "vw_disco_performance_monthly", "demand_projection"]
)
def test_result_is_unchanged_without_ansi_mode_or_adaptive_execution(
    spark, configure, awkward_dir, name
):
    configure(
        {
            "spark.sql.ansi.enabled": False,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    result = catalog.QUERIES[name](spark, awkward_dir)
    assert_matches_sql(result, crosscheck.statement(name), awkward_dir)
