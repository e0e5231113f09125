"""Tests that each query with a reference SQL statement returns the same results as that SQL."""

import pytest

from monthlake.catalog import QUERIES
from monthlake.sql_files import load_sql
from tests.comparison import assert_matches_sql

SQL = load_sql()
ORDER_DEPENDENT_QUERIES = [
    "cluster_config_history",
    "cluster_owner_cost",
    "cluster_rightsizing",
    "job_reliability",
    "unmatched_retractions",
    "warehouse_daily_uptime",
    "warehouse_idle_time",
    "warehouse_peak_concurrency",
]


@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL])
def test_query_matches_reference_sql(spark, tables, name):
    assert_matches_sql(QUERIES[name](spark, tables), SQL[name], tables)


@pytest.mark.parametrize("name", ORDER_DEPENDENT_QUERIES)
def test_query_matches_reference_sql_when_keys_span_partitions(
    spark, odd, many_tasks, name
):
    assert_matches_sql(QUERIES[name](spark, odd), SQL[name], odd)
