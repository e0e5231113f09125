"""Track the current state of each SQL warehouse from streaming events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from monthlake import schemas
from monthlake.compute.warehouses import STOPPED
from monthlake.schemas import WAREHOUSE_KEY
from monthlake.storage.partitioned import PartitionedTable, shard_of
from monthlake.streaming.runner import StreamOptions, start_foreach_batch

# Warehouse states in lifecycle order. When timestamps tie, the later state takes precedence.
LIFECYCLE_STATES = [
    "STARTING",
    "RUNNING",
    "SCALED_UP",
    "SCALED_DOWN",
    "STOPPING",
    "STOPPED",
]

WAREHOUSE_STATE_SCHEMA = schemas.struct(
    workspace_id=schemas.LONG,
    warehouse_id=schemas.STRING,
    state=schemas.STRING,
    cluster_count=schemas.INT,
    state_time=schemas.TIMESTAMP,
    is_up=schemas.BOOLEAN,
    last_start=schemas.TIMESTAMP,
    shard=schemas.INT,
)


def warehouse_state_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the state table, which has one row per warehouse."""
    return PartitionedTable(spark, path, WAREHOUSE_STATE_SCHEMA, "shard")


def start_warehouse_state(
    events_df: DataFrame, table: PartitionedTable, options: StreamOptions
) -> StreamingQuery:
    """Start a stream that upserts each warehouse's latest state by event time.

    Late or duplicate events cannot overwrite a newer state. The table holds all required state, so
    the streaming query itself is stateless.
    """
    event_type = col("event_type")
    event_time = col("event_time")
    states_df = events_df.filter(event_time.isNotNull()).select(
        *WAREHOUSE_KEY,
        event_type.alias("state"),
        "cluster_count",
        event_time.alias("state_time"),
        (event_type != STOPPED).alias("is_up"),
        when(event_type == "STARTING", event_time).alias("last_start"),
        shard_of(*WAREHOUSE_KEY).alias("shard"),
    )
    return start_foreach_batch(
        states_df,
        lambda batch_df, _: table.merge(batch_df, _merge_latest_states),
        options,
    )


def _merge_latest_states(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    lifecycle_rank = array_position(lit(LIFECYCLE_STATES), col("state")).alias("stage")
    event = struct("state_time", lifecycle_rank, "state", "cluster_count", "is_up")
    return (
        stored.unionByName(arrived)
        .groupBy("shard", *WAREHOUSE_KEY)
        .agg(F.max(event).alias("current"), F.max("last_start").alias("last_start"))
        .select("*", "current.*")
    )
