"""Ranked cost-saving recommendations for clusters and SQL warehouses.

Each rule estimates the fraction of a resource's recent cost that one configuration change would
save, based on the assumptions in the constants below. Recommendations whose savings cannot be
estimated are still returned, with a null estimate, and are ranked last.
"""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    format_string,
    greatest,
    inline,
    lit,
    make_dt_interval,
    nullif,
    nullifzero,
    product,
    replace,
    struct,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from monthlake.compute import clusters, warehouses
from monthlake.compute.nodes import get_utilization_samples
from monthlake.compute.statements import filter_warehouse_statements
from monthlake.functions.amounts import total_cost
from monthlake.functions.dates import (
    MINUTE,
    date_literal,
    midnight_literal,
    time_bucket_index,
)
from monthlake.functions.maps import constant_map
from monthlake.operators.joins import lookup_join
from monthlake.operators.ordered import with_window_measures, position
from monthlake.operators.pricing import priced_records, with_prices
from monthlake.operators.versions import get_latest_version
from monthlake.schemas import CLUSTER_KEY, JOB_KEY, RESOURCE_KEY, WAREHOUSE_KEY
from monthlake.sources import Source
from monthlake.storage.scratch import materialize, materialize_if_readable

# Node types are named family.size. Each size has half the capacity and cost of the next.
NODE_SIZES = ["small", "medium", "large", "xlarge"]

# SKU names for shared and job compute of the same tier differ only in this substring.
SHARED_SKU = "SHARED_COMPUTE"
JOB_SKU = "JOBS_COMPUTE"

AUTO_TERMINATION_MINUTES = 20
AUTO_STOP_MINUTES = 10
AUTOSCALING_REACTION_MINUTES = 10


def build_recommendations(source: Source, start_date: date) -> DataFrame:
    """Rank recommendations for non-deleted resources by estimated savings since ``start_date``."""
    usage = source("billing_usage").filter(
        col("usage_date") >= date_literal(start_date)
    )
    timeline = source("node_timeline").filter(
        col("start_time") >= midnight_literal(start_date)
    )

    cluster_settings = _get_current_settings(
        source("clusters"),
        CLUSTER_KEY,
        "cluster_name",
        "cluster_source",
        "worker_node_type",
        "worker_count",
        "max_autoscale_workers",
        "auto_termination_minutes",
    )
    cluster_metrics = (
        _compute_cluster_cost(usage, source("list_prices"), source("jobs"))
        .join(cluster_settings, CLUSTER_KEY)
        .join(_compute_worker_load(timeline), CLUSTER_KEY, "left")
        .join(_compute_excess_idle_share(timeline), CLUSTER_KEY, "left")
    )
    warehouse_metrics = _compute_warehouse_metrics(source, usage, start_date)
    cluster_rules = [
        _downsize_nodes_rule(),
        _autoscaling_rule(),
        _auto_termination_rule(),
        _job_compute_rule(),
    ]
    recommendations = _apply_rules(cluster_metrics, "cluster", cluster_rules)
    return _rank_recommendations(
        recommendations.unionByName(
            _apply_rules(warehouse_metrics, "warehouse", [_auto_stop_rule()])
        )
    )


def _get_current_settings(
    change_log: DataFrame, key: list[str], *config_cols: str
) -> DataFrame:
    is_deleted = col("delete_time").isNotNull().alias("deleted")
    latest = get_latest_version(
        change_log, key, "change_time", is_deleted, *config_cols
    )
    return latest.filter(~col("deleted")).select(*key, *config_cols)


def _get_priced_resource_usage(
    usage: DataFrame, prices: DataFrame, id_field: str, *columns: str
) -> DataFrame:
    resource_id = col(f"usage_metadata.{id_field}")
    resource_usage = usage.filter(resource_id.isNotNull())
    return priced_records(
        resource_usage, prices, "account_id", "workspace_id", resource_id, *columns
    )


def _compute_cluster_cost(
    usage: DataFrame, prices: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Compute each cluster's cost and its premium over job compute pricing.

    The premium only includes usage by identities that also run jobs in the workspace.
    """
    identity_key = ["workspace_id", "run_as"]
    priced_usage = _get_priced_resource_usage(
        usage, prices, "cluster_id", "identity_metadata.run_as"
    )
    job_sku_usage = priced_usage.select(
        "account_id",
        *CLUSTER_KEY,
        "run_as",
        "usage_start_time",
        "usage_quantity",
        col("cost").alias("paid"),
        replace("sku_name", lit(SHARED_SKU), lit(JOB_SKU)).alias("sku_name"),
    )
    cost_by_identity = (
        with_prices(job_sku_usage, prices)
        .groupBy("account_id", *CLUSTER_KEY, "run_as")
        .agg(
            F.sum("paid").alias("paid"),
            F.sum(col("paid") - col("cost")).alias("premium"),
        )
    )
    job_counts = (
        _get_current_settings(jobs, JOB_KEY, "run_as")
        .dropna()
        .groupBy(*identity_key)
        .count()
    )
    return (
        lookup_join(cost_by_identity, job_counts, identity_key)
        .groupBy("account_id", *CLUSTER_KEY)
        .agg(
            total_cost("paid").alias("recent_cost"),
            F.sum(when(col("count") > 0, col("premium")))
            .cast("double")
            .alias("premium"),
        )
    )


def _compute_worker_load(timeline: DataFrame) -> DataFrame:
    """Compute peak and mean worker load per cluster, bucketed by the autoscaling reaction time."""
    time_bucket = time_bucket_index("start_time", AUTOSCALING_REACTION_MINUTES * MINUTE)
    return (
        get_utilization_samples(timeline.filter(~col("driver")))
        .groupBy(*CLUSTER_KEY, time_bucket)
        .agg(
            count("*").alias("samples"), greatest(avg("cpu"), avg("mem")).alias("load")
        )
        .groupBy(*CLUSTER_KEY)
        .agg(
            F.sum("samples").alias("samples"),
            F.max("load").alias("peak_load"),
            avg("load").alias("mean_load"),
        )
        .filter(col("samples") >= clusters.MIN_RIGHTSIZING_SAMPLES)
    )


def _compute_excess_idle_share(timeline: DataFrame) -> DataFrame:
    """Compute the fraction of each cluster's reported minutes idle past the suggested timeout."""
    cluster_minutes = clusters.aggregate_cluster_minutes(timeline)
    excess_minutes = F.sum(col("idle_minutes") - AUTO_TERMINATION_MINUTES).alias(
        "excess_minutes"
    )
    idle_periods = clusters.find_idle_periods(cluster_minutes, AUTO_TERMINATION_MINUTES)
    excess_idle = idle_periods.groupBy(*CLUSTER_KEY).agg(excess_minutes)
    return excess_idle.join(
        cluster_minutes.groupBy(*CLUSTER_KEY).count(), CLUSTER_KEY
    ).select(
        *CLUSTER_KEY, (col("excess_minutes") / col("count")).alias("excess_idle_share")
    )


def _compute_warehouse_metrics(
    source: Source, usage: DataFrame, start_date: date
) -> DataFrame:
    """Compute each warehouse's cost, uptime, stop count and, if it has query history, idle time.

    A warehouse still running after its last event is assumed to run until its billed usage ends.
    """
    costs = materialize(
        _get_priced_resource_usage(
            usage, source("list_prices"), "warehouse_id", "usage_end_time"
        )
        .groupBy("account_id", *WAREHOUSE_KEY)
        .agg(
            total_cost().alias("recent_cost"),
            F.max("usage_end_time").alias("billed_until"),
        ),
        "warehouse-cost",
    )
    logged_events = source("warehouse_events").select(
        *WAREHOUSE_KEY, "event_type", "event_time"
    )
    event_time = col("event_time")
    is_stop = col("event_type") == warehouses.STOPPED
    stop_count = count_distinct(
        when(is_stop & (event_time >= midnight_literal(start_date)), event_time)
    ).alias("stops")
    event_stats = logged_events.groupBy(*WAREHOUSE_KEY).agg(
        stop_count, F.max(event_time).alias("last_event")
    )
    metrics = costs.join(event_stats, WAREHOUSE_KEY, "left")
    billed_after_last_event = metrics.filter(col("billed_until") > col("last_event"))
    events = logged_events.union(
        billed_after_last_event.select(
            *WAREHOUSE_KEY, lit(warehouses.STOPPED), "billed_until"
        )
    )
    simulated_uptime = _simulate_uptime_intervals(source, logged_events, start_date)
    history_coverage = (
        filter_warehouse_statements(simulated_uptime)
        .groupBy(*WAREHOUSE_KEY)
        .agg(F.max("measured").alias("measured"))
    )
    settings = _get_current_settings(
        source("warehouses"), WAREHOUSE_KEY, "warehouse_name", "auto_stop_minutes"
    )
    return (
        metrics.join(settings, WAREHOUSE_KEY)
        .join(
            warehouses.compute_idle_time(events, simulated_uptime, start_date),
            WAREHOUSE_KEY,
            "left",
        )
        .join(history_coverage, WAREHOUSE_KEY, "left")
    )


def _simulate_uptime_intervals(
    source: Source, events: DataFrame, start_date: date
) -> DataFrame:
    """Simulate uptime by extending each start event and statement by the suggested timeout."""

    def read_statements() -> DataFrame:
        recent_history = source("query_history").filter(
            col("end_time") > midnight_literal(start_date)
        )
        return filter_warehouse_statements(recent_history).select(
            *WAREHOUSE_KEY, "start_time", "end_time"
        )

    start_events = events.filter(col("event_type") == "STARTING")
    intervals = start_events.select(
        *WAREHOUSE_KEY, "event_time", "event_time", lit(False)
    )
    if (
        statements := materialize_if_readable(read_statements, "statements")
    ) is not None:
        intervals = intervals.union(statements.withColumn("measured", lit(True)))
    timeout = make_dt_interval(mins=lit(AUTO_STOP_MINUTES))
    return intervals.toDF(
        *WAREHOUSE_KEY, "start_time", "end_time", "measured"
    ).withColumns(
        {"compute": struct("warehouse_id"), "end_time": col("end_time") + timeout}
    )


def _build_rule(
    action: str,
    current_setting: Column,
    suggested_setting: Column,
    saving_share: Column,
    evidence: Column,
    condition: Column | None = None,
) -> Column:
    """Build a recommendation struct, which by default applies when ``saving_share`` is positive.

    A share above 1 exceeds the total cost, so it is treated as invalid and set to null.
    """
    return struct(
        lit(action).alias("action"),
        current_setting.alias("current_setting"),
        suggested_setting.alias("suggested_setting"),
        evidence.alias("evidence"),
        when(saving_share <= 1, saving_share).cast("double").alias("saving_share"),
        (saving_share > 0 if condition is None else condition).alias("applies"),
    )


def _format_minutes(minutes: Column) -> Column:
    return when(minutes > 0, format_string("%d minutes", minutes)).otherwise("never")


def _downsize_nodes_rule() -> Column:
    """Recommend halving the worker node size if peak load would stay within the target."""
    node_type = col("worker_node_type")
    worker_count = coalesce("worker_count", "max_autoscale_workers")
    downsize_map = constant_map(dict(pairwise(reversed(NODE_SIZES))))
    smaller_size = downsize_map[substring_index(node_type, ".", -1)]
    can_downsize = smaller_size.isNotNull() & (
        2 * col("peak_load") <= clusters.TARGET_LOAD_PERCENT
    )
    return _build_rule(
        "smaller_node_type",
        node_type,
        concat_ws(".", substring_index(node_type, ".", 1), smaller_size),
        when(can_downsize & (worker_count > 0), worker_count / (worker_count + 1) / 2),
        format_string("worker load peaked at %.0f%%", "peak_load"),
    )


def _autoscaling_rule() -> Column:
    """Recommend autoscaling for fixed-size clusters that are overprovisioned on average."""
    worker_count = col("worker_count")
    excess_workers = worker_count - clusters.required_workers(
        worker_count, col("mean_load")
    )
    return _build_rule(
        "enable_autoscaling",
        format_string("%d workers", worker_count),
        format_string("1 to %d workers", worker_count),
        when(worker_count > 1, excess_workers / (worker_count + 1)),
        format_string("worker load averaged %.0f%%", "mean_load"),
    )


def _auto_termination_rule() -> Column:
    """Recommend earlier auto-termination for interactive clusters with excess idle time."""
    timeout = col("auto_termination_minutes")
    idle_share = col("excess_idle_share")
    needs_shorter_timeout = ~zeroifnull(timeout).between(1, AUTO_TERMINATION_MINUTES)
    return _build_rule(
        "shorter_auto_termination",
        _format_minutes(timeout),
        _format_minutes(lit(AUTO_TERMINATION_MINUTES)),
        when(
            needs_shorter_timeout & ~col("cluster_source").eqNullSafe("JOB"), idle_share
        ),
        format_string(
            "idle beyond that for %.0f%% of its reported time", idle_share * 100
        ),
    )


def _job_compute_rule() -> Column:
    """Recommend job compute for shared cluster usage by identities that also run jobs."""
    return _build_rule(
        "move_to_job_compute",
        lit("shared compute"),
        lit("job compute"),
        try_divide("premium", "recent_cost"),
        lit("billed to an identity that also runs jobs in this workspace"),
    )


def _auto_stop_rule() -> Column:
    """Recommend a shorter auto-stop timeout for a warehouse.

    Idle time is measured from the gaps between statements. Without query history, the warehouse
    is assumed to have been idle for its full timeout before each stop. This fallback gives no
    estimate for a warehouse that never auto-stops.
    """
    timeout = col("auto_stop_minutes")
    stop_count = col("stops")
    up_seconds = col("up_seconds")
    measured_share = col("idle_seconds") / when(col("measured"), up_seconds)
    inferred_share = (
        nullifzero(stop_count)
        * (nullifzero(timeout) - AUTO_STOP_MINUTES)
        * MINUTE
        / up_seconds
    )
    saving_share = coalesce(measured_share, inferred_share)
    evidence = (
        when(
            measured_share.isNotNull(),
            format_string(
                "idle beyond that for %.0f%% of its up time", measured_share * 100
            ),
        )
        .when(
            up_seconds.isNotNull(),
            format_string(
                "%d stops in %.0f minutes of up time", stop_count, up_seconds / MINUTE
            ),
        )
        .otherwise("billed without any recorded up time")
    )
    condition = ~timeout.between(1, AUTO_STOP_MINUTES) & (
        saving_share.isNull() | (saving_share > 0)
    )
    suggested_setting = _format_minutes(lit(AUTO_STOP_MINUTES))
    return _build_rule(
        "shorter_auto_stop",
        _format_minutes(timeout),
        suggested_setting,
        saving_share,
        evidence,
        condition,
    )


def _apply_rules(
    metrics: DataFrame, resource_type: str, rules: list[Column]
) -> DataFrame:
    recommendations = metrics.filter(col("recent_cost") > 0).select(
        "account_id",
        "workspace_id",
        lit(resource_type).alias("resource_type"),
        col(f"{resource_type}_id").alias("resource_id"),
        coalesce(
            nullif(col(f"{resource_type}_name"), lit("")), f"{resource_type}_id"
        ).alias("resource_name"),
        "recent_cost",
        inline(array(*rules)),
    )
    return recommendations.filter("applies").drop("applies")


def _rank_recommendations(recommendations: DataFrame) -> DataFrame:
    """Rank recommendations by estimated savings within each account.

    To avoid double counting, each share is applied to the cost remaining after the larger savings
    for the same resource.
    """
    saving_share = col("saving_share")
    estimated_saving = col("estimated_saving")
    preceding_window = (
        Window.partitionBy("account_id", *RESOURCE_KEY)
        .orderBy(saving_share.desc(), "action")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_cost = col("recent_cost") * coalesce(
        product(1 - saving_share).over(preceding_window), lit(1.0)
    )
    savings = materialize(
        recommendations.withColumn("estimated_saving", remaining_cost * saving_share),
        "savings",
    )
    order_by = [estimated_saving.desc(), *RESOURCE_KEY, "action"]
    ranked = with_window_measures(
        savings, ["account_id"], order_by, saving_rank=position()
    )
    return ranked.select("saving_rank", *savings.columns)
