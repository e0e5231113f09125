"""Aggregate streaming node metrics into cluster utilization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    sequence,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from monthlake import schemas
from monthlake.compute.nodes import total_cpu
from monthlake.functions.dates import MINUTE, time_bucket_index, utc_date
from monthlake.schemas import CLUSTER_KEY, SAMPLE_KEY
from monthlake.storage.partitioned import PartitionedTable
from monthlake.streaming.runner import StreamOptions, start_daily_totals

LOAD_WINDOW_SCHEMA = schemas.struct(
    workspace_id=schemas.LONG,
    cluster_id=schemas.STRING,
    window_start=schemas.TIMESTAMP,
    samples=schemas.LONG,
    avg_cpu=schemas.DOUBLE,
    max_mem=schemas.DOUBLE,
    day=schemas.DATE,
)


def load_window_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of average CPU and peak memory per cluster and window."""
    return PartitionedTable(spark, path, LOAD_WINDOW_SCHEMA, "day")


def start_cluster_load(
    timeline_df: DataFrame,
    table: PartitionedTable,
    options: StreamOptions,
    window_minutes: int = 15,
    slide_minutes: int = 5,
) -> StreamingQuery:
    """Start a stream that aggregates deduplicated samples over sliding windows.

    Late samples update their windows. Windows are partitioned by start date, so a sample just
    after midnight contributes to two partitions.
    """
    epoch_seconds = unix_seconds("start_time")
    slide_seconds = slide_minutes * MINUTE
    latest_start = time_bucket_index("start_time", slide_seconds) * slide_seconds
    earliest_start = (
        floor((epoch_seconds - window_minutes * MINUTE) / slide_seconds + 1)
        * slide_seconds
    )
    days = sequence(
        *[
            utc_date(timestamp_seconds(start))
            for start in (earliest_start, latest_start)
        ]
    )
    samples_df = timeline_df.select(
        *SAMPLE_KEY,
        "workspace_id",
        total_cpu().alias("cpu"),
        "mem_used_percent",
        explode(days).alias("day"),
    )

    def write_totals(deduplicated_df: DataFrame) -> None:
        window = F.window(
            "start_time", f"{window_minutes} minutes", f"{slide_minutes} minutes"
        )
        table.replace(
            deduplicated_df.withColumn("window_start", window["start"])
            .filter(utc_date("window_start") == col("day"))
            .groupBy("day", *CLUSTER_KEY, "window_start")
            .agg(
                count("*").alias("samples"),
                avg("cpu").alias("avg_cpu"),
                F.max("mem_used_percent").alias("max_mem"),
            )
            .hint("rebalance", "day")
        )

    return start_daily_totals(
        samples_df, "day", SAMPLE_KEY, write_totals, table, options
    )
