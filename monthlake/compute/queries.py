"""Entry points for the compute reports. Each reads the system tables at ``source``."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from monthlake.compute import clusters, nodes, runs, savings, statements, warehouses
from monthlake.defaults import AS_OF, METRIC_LOOKBACK_DAYS
from monthlake.periods import lookback_start_date
from monthlake.sources import read_table, read_tables

_BILLING_TABLES = ("billing_usage", "list_prices")


def cluster_config_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each cluster's configuration history with validity periods."""
    return clusters.build_config_periods(read_table(spark, source, "clusters"))


def cluster_daily_utilization(spark: SparkSession, source: str) -> DataFrame:
    """Return daily CPU, memory and network utilization per cluster."""
    return clusters.compute_daily_utilization(
        read_table(spark, source, "node_timeline")
    )


def cluster_idle_periods(
    spark: SparkSession, source: str, min_minutes: int = 10
) -> DataFrame:
    """Return periods in which a running cluster was idle for at least ``min_minutes``."""
    cluster_minutes = clusters.aggregate_cluster_minutes(
        read_table(spark, source, "node_timeline")
    )
    return clusters.find_idle_periods(cluster_minutes, min_minutes)


def cluster_rightsizing(spark: SparkSession, source: str) -> DataFrame:
    """Recommend a worker count for each cluster based on p95 CPU and memory utilization."""
    return clusters.recommend_worker_counts(
        *read_tables(spark, source, "node_timeline", "clusters")
    )


def cluster_idle_cost(spark: SparkSession, source: str) -> DataFrame:
    """Return the cost of idle time per cluster."""
    return clusters.compute_idle_cost(
        *read_tables(spark, source, "node_timeline", *_BILLING_TABLES)
    )


def cluster_metric_coverage(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    days: int = METRIC_LOOKBACK_DAYS,
) -> DataFrame:
    """Return node metric coverage of billed cluster hours per workspace in the lookback window."""
    tables = read_tables(spark, source, "node_timeline", *_BILLING_TABLES)
    return clusters.compute_metric_coverage(*tables, lookback_start_date(as_of, days))


def approx_node_load(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate weekly load percentiles per node type, to identify oversized types."""
    return nodes.compute_weekly_node_load(read_table(spark, source, "node_timeline"))


def warehouse_daily_uptime(spark: SparkSession, source: str) -> DataFrame:
    """Return daily uptime and cluster usage per SQL warehouse."""
    return warehouses.compute_daily_uptime(
        read_table(spark, source, "warehouse_events")
    )


def warehouse_idle_time(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    days: int = METRIC_LOOKBACK_DAYS,
) -> DataFrame:
    """Return each SQL warehouse's uptime with no running statements in the lookback window."""
    tables = read_tables(spark, source, "warehouse_events", "query_history")
    return warehouses.compute_idle_time(*tables, lookback_start_date(as_of, days))


def warehouse_peak_concurrency(spark: SparkSession, source: str) -> DataFrame:
    """Return daily peak statement concurrency per SQL warehouse, for sizing its cluster limits."""
    return statements.compute_daily_concurrency(
        read_table(spark, source, "query_history")
    )


def query_cost_attribution(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    days: int = METRIC_LOOKBACK_DAYS,
) -> DataFrame:
    """Allocate each SQL warehouse's daily cost in the lookback window to its users."""
    tables = read_tables(spark, source, *_BILLING_TABLES, "query_history")
    return statements.allocate_cost_by_user(*tables, lookback_start_date(as_of, days))


def recurring_statements(spark: SparkSession, source: str) -> DataFrame:
    """Return repeated statements, ignoring literals, as candidates for caching or tuning."""
    return statements.find_recurring_statements(
        read_table(spark, source, "query_history")
    )


def approx_query_latency(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate median and tail latency per SQL warehouse and statement type."""
    return statements.compute_latency_percentiles(
        read_table(spark, source, "query_history")
    )


def job_run_cost(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per job run with its duration, final result and cost."""
    return runs.compute_run_costs(
        *read_tables(spark, source, "job_run_timeline", *_BILLING_TABLES)
    )


def job_reliability(spark: SparkSession, source: str) -> DataFrame:
    """Return the failure rate, repaired run count and longest failure streak per job."""
    return runs.compute_job_reliability(read_table(spark, source, "job_run_timeline"))


def failed_run_cost(spark: SparkSession, source: str) -> DataFrame:
    """Return the monthly cost of failed job runs per workspace and termination code."""
    return runs.compute_failure_costs(
        *read_tables(spark, source, "job_run_timeline", *_BILLING_TABLES)
    )


def run_chain_cost(spark: SparkSession, source: str) -> DataFrame:
    """Return the cost of each chain of parent and child runs, rolled up to the root run."""
    return runs.compute_run_chain_costs(
        *read_tables(spark, source, "job_run_timeline", *_BILLING_TABLES)
    )


def shared_compute_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group jobs by shared clusters. A group's cost can only be charged or moved as a whole."""
    return runs.group_jobs_by_shared_clusters(
        read_table(spark, source, "job_run_timeline")
    )


def savings_recommendations(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    days: int = METRIC_LOOKBACK_DAYS,
) -> DataFrame:
    """Rank node type, autoscaling, idle timeout and compute type changes by estimated savings."""
    return savings.build_recommendations(
        partial(read_table, spark, source), lookback_start_date(as_of, days)
    )
