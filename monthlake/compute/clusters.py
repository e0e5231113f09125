"""Cluster configuration, utilization and idle time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    greatest,
    lit,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from monthlake.compute.nodes import get_utilization_samples, get_node_samples, total_cpu
from monthlake.functions.amounts import sum_or_zero, total_cost
from monthlake.functions.dates import (
    HOUR,
    MINUTE,
    midnight_literal,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from monthlake.operators.ordered import (
    with_window_measures,
    next_value,
    sessionize,
    position,
)
from monthlake.operators.percentiles import banded_percentiles
from monthlake.operators.pricing import priced_records
from monthlake.operators.versions import get_latest_version
from monthlake.schemas import CLUSTER_KEY
from monthlake.storage.scratch import materialize

IDLE_CPU_PERCENT = 5
TARGET_LOAD_PERCENT = 80
MIN_RIGHTSIZING_SAMPLES = 30


def build_config_periods(clusters: DataFrame) -> DataFrame:
    """Build contiguous SCD Type 2 periods from the change log. The latest is open-ended."""
    config_cols = ["owned_by", "worker_node_type", "worker_count", "deleted"]
    changes = clusters.withColumns(
        {"valid_from": col("change_time"), "deleted": col("delete_time").isNotNull()}
    )
    periods = with_window_measures(
        get_latest_version(
            changes, [*CLUSTER_KEY, "valid_from"], *reversed(config_cols)
        ),
        CLUSTER_KEY,
        ["valid_from"],
        valid_to=next_value("valid_from"),
        version=position(),
    )
    return periods.select(
        *CLUSTER_KEY, "valid_from", "valid_to", col("version").cast("int"), *config_cols
    )


def compute_daily_utilization(timeline: DataFrame) -> DataFrame:
    """Aggregate CPU, memory, network traffic and node counts per cluster and UTC day."""
    day_key = [*CLUSTER_KEY, "metric_date"]
    dated_timeline = timeline.withColumn("metric_date", utc_date("start_time"))
    network_bytes = zeroifnull("network_sent_bytes") + zeroifnull(
        "network_received_bytes"
    )
    timestamp_stats = (
        get_node_samples(
            timeline, "mem_used_percent", network_bytes.alias("network_bytes")
        )
        .groupBy(*CLUSTER_KEY, "start_time")
        .agg(
            count("*").alias("samples"),
            *_partial_statistics("cpu", "cpu"),
            *_partial_statistics("mem_used_percent", "mem"),
            F.sum("network_bytes").alias("network_bytes"),
        )
    )
    daily_stats = timestamp_stats.groupBy(
        *CLUSTER_KEY, utc_date("start_time").alias("metric_date")
    ).agg(
        F.sum("samples").alias("samples"),
        F.max("samples").alias("peak_nodes"),
        *_merged_statistics("cpu"),
        *_merged_statistics("mem"),
        F.sum("network_bytes").alias("network_bytes"),
    )
    node_counts = dated_timeline.groupBy(*day_key).agg(
        count_distinct("instance_id").alias("nodes")
    )
    return daily_stats.join(node_counts, day_key).select(
        *day_key,
        "samples",
        "nodes",
        "peak_nodes",
        "avg_cpu",
        "max_cpu",
        "avg_mem",
        "max_mem",
        "network_bytes",
    )


def _partial_statistics(column: str, metric: str) -> list[Column]:
    return [
        F.sum(column).alias(f"sum_{metric}"),
        count(column).alias(f"count_{metric}"),
        F.max(column).alias(f"max_{metric}"),
    ]


def _merged_statistics(metric: str) -> list[Column]:
    return [
        try_divide(F.sum(f"sum_{metric}"), F.sum(f"count_{metric}")).alias(
            f"avg_{metric}"
        ),
        F.max(f"max_{metric}").alias(f"max_{metric}"),
    ]


def aggregate_cluster_minutes(timeline: DataFrame) -> DataFrame:
    """Return one row per cluster and reported ``minute``, with an ``idle`` flag.

    A minute is idle if it has CPU readings and all are below the idle threshold. ``samples`` is
    only set for idle minutes, so busy samples (the majority) do not need their sample key and
    are deduplicated to one row per minute before the shuffle.
    """
    minute = time_bucket_start("start_time", MINUTE).alias("minute")
    is_busy = total_cpu() >= IDLE_CPU_PERCENT
    idle_sample_key = when(is_busy, None).otherwise(struct("instance_id", "start_time"))
    return (
        timeline.select(
            *CLUSTER_KEY, minute, is_busy.alias("busy"), idle_sample_key.alias("sample")
        )
        .distinct()
        .groupBy(*CLUSTER_KEY, "minute")
        .agg(
            count("*").alias("samples"), bool_or("busy").eqNullSafe(False).alias("idle")
        )
        .withColumn("samples", when(col("idle"), col("samples")))
    )


def find_idle_periods(cluster_minutes: DataFrame, min_minutes: int) -> DataFrame:
    """Sessionize consecutive idle minutes into periods lasting at least ``min_minutes``.

    Expects the output of ``aggregate_cluster_minutes``.
    """
    return (
        sessionize(
            cluster_minutes.filter("idle"), CLUSTER_KEY, "minute", "minute", MINUTE
        )
        .groupBy(*CLUSTER_KEY, "session")
        .agg(
            F.min("minute").alias("idle_start"),
            timestamp_seconds(unix_seconds(F.max("minute")) + MINUTE).alias("idle_end"),
            count("*").alias("idle_minutes"),
            F.sum("samples").alias("node_minutes"),
        )
        .filter(col("idle_minutes") >= min_minutes)
        .drop("session")
    )


def compute_worker_p95_load(timeline: DataFrame) -> DataFrame:
    """Compute exact p95 worker CPU and memory utilization for clusters with enough samples."""
    samples = get_utilization_samples(timeline.filter(~col("driver")))
    worker_samples = materialize(
        samples.select(*CLUSTER_KEY, "cpu", "mem"), "worker-load"
    )
    readings = worker_samples.unpivot(CLUSTER_KEY, ["cpu", "mem"], "reading", "percent")
    percentiles = banded_percentiles(
        readings,
        [*CLUSTER_KEY, "reading"],
        "percent",
        {"p95": 95},
        band=floor("percent"),
    )
    by_cluster = percentiles.groupBy(*CLUSTER_KEY).agg(
        F.max("row_count").alias("samples"),
        F.max(when(col("reading") == "cpu", col("p95"))).alias("p95_cpu"),
        F.max(when(col("reading") == "mem", col("p95"))).alias("p95_mem"),
    )
    return by_cluster.filter(col("samples") >= MIN_RIGHTSIZING_SAMPLES)


def required_workers(worker_count: Column, load_percent: Column) -> Column:
    """Return the minimum worker count (at least 1) that keeps the load within the target."""
    fractional_count = F.round(worker_count * load_percent / TARGET_LOAD_PERCENT, 6)
    return when(
        fractional_count.isNotNull(), greatest(ceil(fractional_count), lit(1))
    ).cast("int")


def recommend_worker_counts(timeline: DataFrame, clusters: DataFrame) -> DataFrame:
    """Recommend a worker count from each cluster's p95 load and compare it to the current count."""
    configured_workers = coalesce("worker_count", "max_autoscale_workers").alias(
        "workers"
    )
    current_config = get_latest_version(
        clusters, CLUSTER_KEY, "change_time", configured_workers
    ).drop("change_time")
    current_workers = col("workers")
    suggested_workers = col("suggested_workers")
    recommendation = (
        when(suggested_workers < current_workers, "shrink")
        .when(suggested_workers == current_workers, "keep")
        .when(suggested_workers > current_workers, "grow")
        .otherwise("unknown")
    )
    return (
        compute_worker_p95_load(timeline)
        .join(current_config, CLUSTER_KEY, "left")
        .withColumn(
            "suggested_workers",
            required_workers(current_workers, greatest("p95_cpu", "p95_mem")),
        )
        .withColumn("advice", recommendation)
    )


def compute_idle_cost(
    timeline: DataFrame, usage: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute each cluster's cost for hours with metrics, and the portion due to idle samples.

    Metrics have a much shorter retention than usage, so usage before the first sampled hour is
    skipped.
    """
    first_hour = timeline.select(time_bucket_start(F.min("start_time"), HOUR)).scalar()
    billed_hours = _aggregate_billed_hours(
        usage.filter(col("usage_start_time") >= first_hour), prices
    )
    measured_hours = (
        get_node_samples(timeline)
        .filter(col("cpu").isNotNull())
        .groupBy(*CLUSTER_KEY, time_bucket_index("start_time", HOUR).alias("hour"))
        .agg(avg((col("cpu") < IDLE_CPU_PERCENT).cast("int")).alias("idle_share"))
    )
    return (
        measured_hours.join(billed_hours, [*CLUSTER_KEY, "hour"], "left")
        .groupBy(*CLUSTER_KEY)
        .agg(
            count("*").alias("measured_hours"),
            total_cost().alias("measured_cost"),
            sum_or_zero(col("cost") * col("idle_share")).alias("idle_cost"),
        )
    )


def compute_metric_coverage(
    timeline: DataFrame, usage: DataFrame, prices: DataFrame, start_date: date
) -> DataFrame:
    """Compute node metric coverage of billed cluster hours per workspace since ``start_date``.

    The idle time and rightsizing reports only use hours with metrics, so their reliability
    depends on this coverage.
    """
    billed_hours = _aggregate_billed_hours(
        usage.filter(col("usage_start_time") >= midnight_literal(start_date)), prices
    )
    measured_hours = (
        timeline.filter(col("start_time") >= midnight_literal(start_date))
        .select(*CLUSTER_KEY, time_bucket_index("start_time", HOUR).alias("hour"))
        .distinct()
        .withColumn("measured", lit(True))
    )
    return (
        billed_hours.join(measured_hours, [*CLUSTER_KEY, "hour"], "left")
        .groupBy("workspace_id")
        .agg(
            count("*").alias("billed_hours"),
            count("measured").alias("measured_hours"),
            total_cost().alias("cost"),
            total_cost(when(col("measured"), col("cost"))).alias("measured_cost"),
        )
    )


def _aggregate_billed_hours(usage: DataFrame, prices: DataFrame) -> DataFrame:
    cluster_id = col("usage_metadata.cluster_id")
    return (
        priced_records(
            usage.filter(cluster_id.isNotNull()), prices, "workspace_id", cluster_id
        )
        .groupBy(
            *CLUSTER_KEY, time_bucket_index("usage_start_time", HOUR).alias("hour")
        )
        .agg(total_cost().alias("cost"))
    )
