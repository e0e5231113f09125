"""Entry points for the cost reports. Each reads the system tables at ``source``."""

import json
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from monthlake.costs import (
    activity,
    allocation,
    breakdown,
    corrections,
    orphans,
    prices,
    trends,
)
from monthlake.defaults import AS_OF, METASTORE_ID
from monthlake.operators.regions import Regions
from monthlake.periods import lookback_start_date, run_day
from monthlake.sources import read_table, read_tables
from monthlake.storage.partitioned import overwrite_by_month
from monthlake.storage.scratch import work_folder

# Default workspace-to-region overrides for the cost rollup.
REPORTING_REGIONS = json.dumps(
    {
        "https://ws-001.example.test": "us-west-2",
        "https://ws-002.example.test": "eu-west-1",
    }
)

_BILLING_TABLES = ("billing_usage", "list_prices")


def net_daily_usage(spark: SparkSession, source: str) -> DataFrame:
    """Return daily usage per workspace and SKU, net of retractions and restatements."""
    return corrections.compute_net_usage(read_table(spark, source, "billing_usage"))


def unmatched_retractions(spark: SparkSession, source: str) -> DataFrame:
    """Return retractions that reduce the bill without a matching charge."""
    return corrections.find_unmatched_retractions(
        read_table(spark, source, "billing_usage")
    )


def restatement_impact(spark: SparkSession, source: str) -> DataFrame:
    """Return the cost impact of records and corrections ingested after each month closed."""
    return corrections.compute_cost_after_close(
        *read_tables(spark, source, *_BILLING_TABLES)
    )


def ingestion_lag_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return ingestion lag percentiles for billing records, in days."""
    return corrections.compute_ingestion_lags(
        read_table(spark, source, "billing_usage")
    )


def monthly_cost_rollup(
    spark: SparkSession,
    source: str,
    metastore_id: str = METASTORE_ID,
    region_map: str = REPORTING_REGIONS,
) -> DataFrame:
    """Return list cost by month, region and product, with subtotals and a grand total."""
    tables = read_tables(spark, source, *_BILLING_TABLES, "workspaces")
    return breakdown.compute_cost_rollup(
        *tables, Regions.parse(metastore_id, region_map)
    )


def top_cost_resources(
    spark: SparkSession, source: str, how_many: int = 10
) -> DataFrame:
    """Return each month's top jobs, pipelines, warehouses and clusters by cost."""
    return breakdown.get_top_resources_by_cost(
        *read_tables(spark, source, *_BILLING_TABLES), how_many
    )


def cluster_owner_cost(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly cluster cost by owner at the time of usage."""
    return breakdown.compute_cost_by_cluster_owner(
        *read_tables(spark, source, *_BILLING_TABLES, "clusters")
    )


def orphaned_usage(spark: SparkSession, source: str) -> DataFrame:
    """Return billed resources that were already deleted or are missing from the change logs."""
    return orphans.find_orphaned_resources(partial(read_table, spark, source))


def price_list_faults(spark: SparkSession, source: str) -> DataFrame:
    """Return gaps and overlaps in the price list, with the usage affected by each."""
    return prices.find_price_gaps_and_overlaps(
        *read_tables(spark, source, *_BILLING_TABLES)
    )


def cost_change_causes(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each SKU's monthly cost change into volume and price effects."""
    return prices.compute_price_volume_effects(
        *read_tables(spark, source, *_BILLING_TABLES)
    )


def commitment_sizing(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    days: int = 30,
    discounts: Sequence[int] = (10, 20, 30),
) -> DataFrame:
    """Return the optimal hourly commitment per product and discount, based on recent usage."""
    tables = read_tables(spark, source, *_BILLING_TABLES)
    return prices.find_optimal_commitments(
        *tables, lookback_start_date(as_of, days), days, discounts
    )


def cost_by_tag(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly cost per custom tag, ignoring case and surrounding spaces."""
    return allocation.compute_tag_costs(*read_tables(spark, source, *_BILLING_TABLES))


def team_chargeback(spark: SparkSession, source: str) -> DataFrame:
    """Return each team's monthly cost, including its share of the cost without a team tag."""
    return allocation.compute_chargeback(*read_tables(spark, source, *_BILLING_TABLES))


def frequent_tag_pairs(
    spark: SparkSession, source: str, min_percent: float = 1.0
) -> DataFrame:
    """Return tags that are frequent enough to use for cost allocation."""
    return allocation.find_frequent_tags(
        read_table(spark, source, "billing_usage"), min_percent
    )


def month_over_month_cost(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly cost per workspace and SKU, with its change and year-to-date total."""
    return trends.compute_monthly_cost_changes(
        *read_tables(spark, source, *_BILLING_TABLES)
    )


def daily_cost_anomalies(
    spark: SparkSession, source: str, baseline_days: int = 28, deviations: float = 3.0
) -> DataFrame:
    """Return daily cost per workspace, flagging spikes above a rolling baseline."""
    daily_cost = trends.compute_workspace_daily_cost(
        *read_tables(spark, source, *_BILLING_TABLES)
    )
    return trends.detect_cost_spikes(daily_cost, baseline_days, deviations)


def workspace_usage_freshness(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return completeness and freshness metrics for each workspace's billing data."""
    tables = read_tables(spark, source, "billing_usage", "workspaces")
    return trends.compute_usage_freshness(*tables, run_day(as_of))


def approx_active_resources(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write daily sketches, then estimate distinct clusters, job runs and users per month."""
    sketches = activity.build_daily_sketches(read_table(spark, source, "billing_usage"))
    rebalanced = sketches.hint("rebalance", "billing_period")
    stored_sketches = overwrite_by_month(
        rebalanced, target or work_folder(spark, "sketches")
    )
    return activity.estimate_active_counts(stored_sketches.read())
