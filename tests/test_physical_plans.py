"""Tests for physical plan properties that determine whether jobs scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, current_timestamp, md5, when

from monthlake.catalog import QUERIES
from monthlake.export import Cutoff
from monthlake.export.selection import filter_export_months
from monthlake.export.snapshot import filter_recent_rows
from monthlake.operators.joins import BROADCAST_ROWS_SETTING, lookup_join
from monthlake.operators.pricing import with_prices
from monthlake.session import settings
from monthlake.sources import read_table
from monthlake.sql_files import load_sql
from monthlake.storage import writes
from tests.comparison import assert_matches_sql
from tests.rows import create_system_table_df, make_price_row

# The first config disables Spark's automatic broadcasts; the second also disables the library's.
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_BROADCAST_CONF = NO_AUTO_BROADCAST_CONF | {BROADCAST_ROWS_SETTING: "0"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "40",
}
REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("costs", "compute", "lake")
]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_report_has_no_cross_join_python_udf_or_forced_broadcast(
    spark, generated, plan_of, name
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(QUERIES[name](spark, generated))
    assert not re.search("CartesianProduct|Broadcast|Python|Pandas", plan)


@pytest.mark.parametrize("name", ["monthly_cost_rollup", "billing_export_multi_region"])
def test_lookup_joins_match_sql_without_broadcast(spark, odd, name):
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(QUERIES[name](spark, odd), load_sql()[name], odd)


def test_export_month_filter_is_pushed_down_as_date_ranges(spark, generated, plan_of):
    usage_df = read_table(spark, generated, "billing_usage")
    corrected_months = [date(2024, 11, 1), date(2024, 12, 1)]
    plan = plan_of(
        filter_export_months(
            usage_df, Cutoff(date(2025, 5, 1), "given"), corrected_months
        )
    )
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert re.findall(r"usage_date,([\d-]+)", pushed_filters) == [
        "2025-05-01",
        "2024-11-01",
        "2025-01-01",
    ]


def test_metric_lookback_filter_is_pushed_down(spark, generated, plan_of):
    timeline_df = read_table(spark, generated, "node_timeline")
    plan = plan_of(filter_recent_rows(timeline_df, "start_time", date(2025, 5, 16)))
    assert "GreaterThanOrEqual(start_time," in plan


def test_cost_report_prunes_unused_nested_fields(spark, generated, plan_of):
    plan = plan_of(QUERIES["cluster_idle_cost"](spark, generated))
    assert "usage_metadata:struct<cluster_id:string>" in plan
    assert "custom_tags" not in plan


@pytest.mark.parametrize(
    "name", ["cost_line_export", "open_cost_format_export", "usage_load_validation"]
)
def test_monthly_partitioned_write_shuffles_records_once(
    spark, odd, plan_of, monkeypatch, name
):
    plans = []
    replace_partitions = writes.replace_partitions

    def capture_plan_and_write(df, *args):
        plans.append(plan_of(df))
        replace_partitions(df, *args)

    monkeypatch.setattr(writes, "replace_partitions", capture_plan_and_write)
    QUERIES[name](spark, odd)

    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)", plans[0])
    (record_shuffle_key,) = [
        key for key in shuffle_keys if re.search("record_id|billing_period", key)
    ]
    assert "bucket" in record_shuffle_key


def test_lookup_join_splits_skewed_partition(spark, plan_of):
    join_key = when(col("id") < 20_000, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(60_000, numPartitions=24).select(
        join_key, md5(col("id").cast("string"))
    )
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    ("row_limit", "join"), [("2", "BroadcastHashJoin"), ("1", "skew=true")]
)
def test_pricing_switches_from_broadcast_to_skew_join_above_row_limit(
    spark, plan_of, row_limit, join
):
    prices_df = create_system_table_df(
        spark, "list_prices", [make_price_row("0", "2"), make_price_row("other", "3")]
    )
    usage_df = spark.range(60_000, numPartitions=24).select(
        when(col("id") < 20_000, 0)
        .otherwise(col("id"))
        .cast("string")
        .alias("sku_name"),
        current_timestamp().alias("usage_start_time"),
        col("id").alias("usage_quantity"),
        md5(col("id").cast("string")).alias("record_id"),
    )
    with settings(
        spark,
        NO_AUTO_BROADCAST_CONF
        | LOW_SKEW_THRESHOLD_CONF
        | {BROADCAST_ROWS_SETTING: row_limit},
    ):
        priced_df = with_prices(usage_df, prices_df)
        assert sum(row.cost is not None for row in priced_df.collect()) == 20_000
    assert join in plan_of(priced_df)
