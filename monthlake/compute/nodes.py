"""Per-minute node metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from monthlake.functions.dates import utc_week
from monthlake.operators.percentiles import approx_percentiles
from monthlake.operators.versions import deduplicate_by
from monthlake.schemas import SAMPLE_KEY


def total_cpu() -> Column:
    """Return user plus system CPU utilization in percent, or null if either is null."""
    return col("cpu_user_percent") + col("cpu_system_percent")


def get_node_samples(timeline: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate samples, keeping cluster, node, ``start_time``, total ``cpu`` and ``columns``."""
    return deduplicate_by(
        timeline, SAMPLE_KEY, "workspace_id", total_cpu().alias("cpu"), *columns
    )


def get_utilization_samples(timeline: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated node samples where both ``cpu`` and ``mem`` are non-null."""
    samples = get_node_samples(timeline, col("mem_used_percent").alias("mem"), *columns)
    return samples.filter(col("cpu").isNotNull() & col("mem").isNotNull())


def compute_weekly_node_load(timeline: DataFrame) -> DataFrame:
    """Compute approximate p50 and p95 CPU and memory utilization per node type, role and week."""
    node_type = coalesce("node_type", lit("unknown")).alias("node_type")
    return (
        get_utilization_samples(timeline, node_type, "driver")
        .groupBy("node_type", "driver", utc_week("start_time").alias("week_start"))
        .agg(
            count("*").alias("samples"),
            *approx_percentiles("cpu", {"p50_cpu": 50, "p95_cpu": 95}),
            *approx_percentiles("mem", {"p50_mem": 50, "p95_mem": 95}),
        )
    )
