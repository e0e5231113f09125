"""Tests that approximate counts and percentiles are within tolerance of the exact values."""

from math import ceil

from monthlake.compute.queries import approx_node_load, approx_query_latency
from monthlake.costs.queries import approx_active_resources
from monthlake.sql_files import load_sql
from tests.comparison import require_data_folder, run_sql

SQL = load_sql()


def index_by_key(table, num_key_columns):
    return {tuple(row.values())[:num_key_columns]: row for row in table.to_pylist()}


def is_within_one_percentile(estimate, percentile, sorted_values):
    low, high = (
        sorted_values[ceil(len(sorted_values) * (percentile + offset) / 100) - 1]
        for offset in (-1, 1)
    )
    return low <= estimate <= high


def check_active_resources(spark, folder):
    approx = index_by_key(approx_active_resources(spark, folder).toArrow(), 1)
    exact = index_by_key(run_sql(SQL["exact_active_resources"], folder), 1)
    assert approx.keys() == exact.keys()
    for key, exact_row in exact.items():
        assert approx[key]["row_count"] == exact_row["row_count"]
        for column in ("cluster_count", "run_count", "user_count"):
            assert (
                abs(approx[key][column] - exact_row[column]) <= 0.05 * exact_row[column]
            )


def test_active_resources(spark, tables):
    check_active_resources(spark, tables)


def test_active_resources_once_sketches_are_no_longer_exact(spark):
    check_active_resources(spark, require_data_folder("sf0.1"))


def test_query_latency(spark, tables):
    approx = index_by_key(approx_query_latency(spark, tables).toArrow(), 3)
    exact = index_by_key(run_sql(SQL["statement_durations"], tables), 3)
    assert approx.keys() == exact.keys()
    for key, row in approx.items():
        durations = exact[key]["durations"]
        assert (row["statements"], row["max_ms"]) == (len(durations), durations[-1])
        for percentile in (50, 95, 99):
            assert is_within_one_percentile(
                row[f"p{percentile}_ms"], percentile, durations
            )


def test_node_load(spark, tables):
    approx = index_by_key(approx_node_load(spark, tables).toArrow(), 3)
    exact = index_by_key(run_sql(SQL["weekly_node_readings"], tables), 3)
    assert approx.keys() == exact.keys()
    for key, row in approx.items():
        assert row["samples"] == len(exact[key]["cpu"])
        for metric in ("cpu", "mem"):
            for percentile in (50, 95):
                estimate = row[f"p{percentile}_{metric}"]
                assert is_within_one_percentile(
                    estimate, percentile, exact[key][metric]
                )
