"""Sessionize SQL statements into bursts per warehouse. A warehouse could stop between bursts.

Spark's session windows either drop late rows or emit all sessions in every batch. The burst table
therefore serves as the state, and each batch rewrites only the affected weekly partitions.
"""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    explode,
    lit,
    timestamp_seconds,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from monthlake import schemas
from monthlake.compute.statements import filter_warehouse_statements
from monthlake.functions.dates import MINUTE, time_bucket_index, utc_week
from monthlake.operators.ordered import sessionize
from monthlake.schemas import WAREHOUSE_KEY
from monthlake.session import cached
from monthlake.storage.partitioned import PartitionedTable
from monthlake.streaming.runner import StreamOptions, start_foreach_batch

BURST_SCHEMA = schemas.struct(
    workspace_id=schemas.LONG,
    warehouse_id=schemas.STRING,
    burst_start=schemas.TIMESTAMP,
    last_start=schemas.TIMESTAMP,
    statements=schemas.LONG,
    task_ms=schemas.LONG,
    last_week=schemas.DATE,
)


def burst_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table with one row per burst, partitioned by the week of its last statement."""
    return PartitionedTable(spark, path, BURST_SCHEMA, "last_week")


def start_bursts(
    history_df: DataFrame,
    table: PartitionedTable,
    options: StreamOptions,
    gap_minutes: int = 10,
) -> StreamingQuery:
    """Start a stream that groups statements starting at most ``gap_minutes`` apart into bursts.

    A late-arriving statement can merge two existing bursts.
    """

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        merge_statements(table, batch_df, gap_minutes * MINUTE, {"batch": batch_key})

    started_df = filter_warehouse_statements(history_df).filter(
        col("start_time").isNotNull()
    )
    statements_df = started_df.select(
        *WAREHOUSE_KEY, "start_time", "total_task_duration_ms"
    )
    return start_foreach_batch(statements_df, process_batch, options)


def merge_statements(
    table: PartitionedTable, statements_df: DataFrame, gap_seconds: int, position: dict
) -> None:
    """Merge a batch into the burst table, skipping it if the table is already at ``position``."""
    if table.position() == position:
        return
    lower_bound = timestamp_seconds(unix_seconds(F.min("start_time")) - gap_seconds)
    upper_bound = unix_seconds(F.max("start_time")) + gap_seconds + 1
    first_week, cutoff_seconds = statements_df.select(
        utc_week(lower_bound), upper_bound
    ).first()
    if first_week is None:
        return
    # Pre-aggregate: statements in the same gap-sized time bucket always belong to the same burst.
    new_bursts_df = (
        statements_df.select(
            *WAREHOUSE_KEY,
            time_bucket_index("start_time", gap_seconds).alias("slot"),
            col("start_time").alias("burst_start"),
            col("start_time").alias("last_start"),
            lit(1).alias("statements"),
            zeroifnull("total_task_duration_ms").alias("task_ms"),
        )
        .groupBy(*WAREHOUSE_KEY, "slot")
        .agg(*_burst_merge_aggregates())
        .withColumns({"last_week": utc_week("last_start"), "new": lit(True)})
        .drop("slot")
    )

    def group_by_session(existing_df: DataFrame) -> GroupedData:
        union_df = existing_df.unionByName(new_bursts_df, allowMissingColumns=True)
        sessions_df = sessionize(
            union_df, WAREHOUSE_KEY, "burst_start", "last_start", gap_seconds
        )
        return sessions_df.groupBy(*WAREHOUSE_KEY, "session")

    def merge_bursts(existing_df: DataFrame) -> DataFrame:
        merged_df = group_by_session(existing_df).agg(*_burst_merge_aggregates())
        return merged_df.withColumn("last_week", utc_week("last_start"))

    with cached(new_bursts_df):
        pruned_df = table.read(
            [week for week in table.partitions() if week >= str(first_week)]
        )
        candidates_df = pruned_df.filter(
            col("burst_start") < timestamp_seconds(lit(cutoff_seconds))
        )
        changed_df = (
            group_by_session(
                candidates_df.join(new_bursts_df, WAREHOUSE_KEY, "left_semi")
            )
            .agg(
                bool_or("new").alias("changes"), collect_set("last_week").alias("weeks")
            )
            .filter("changes")
        )
        weeks = table.partitions_of(
            changed_df.select(explode("weeks").alias("last_week"))
        )
        table.rewrite(weeks, merge_bursts, position)


def _burst_merge_aggregates() -> list[Column]:
    return [
        F.min("burst_start").alias("burst_start"),
        F.max("last_start").alias("last_start"),
        F.sum("statements").alias("statements"),
        F.sum("task_ms").alias("task_ms"),
    ]
