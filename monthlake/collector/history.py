"""History tables built from snapshots that each export overwrites.

Both merges use only min and max aggregates, so loads are idempotent and may arrive in any order.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from monthlake import schemas
from monthlake.functions.dates import date_literal, utc_date
from monthlake.schemas import JOB_KEY, SAMPLE_KEY
from monthlake.storage.partitioned import PartitionedTable, shard_of

METRIC_HISTORY_SCHEMA = schemas.extend_schema(
    schemas.NODE_TIMELINE,
    first_loaded=schemas.DATE,
    last_loaded=schemas.DATE,
    day=schemas.DATE,
)

JOB_CATALOG_SCHEMA = schemas.struct(
    workspace_id=schemas.LONG,
    job_id=schemas.STRING,
    name=schemas.STRING,
    run_as=schemas.STRING,
    change_time=schemas.TIMESTAMP,
    deleted=schemas.BOOLEAN,
    first_batch=schemas.INT,
    last_batch=schemas.INT,
    shard=schemas.INT,
)


def get_metric_history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the node metric history table. A merge rewrites only its snapshot's day partitions."""
    return PartitionedTable(spark, path, METRIC_HISTORY_SCHEMA, "day")


def merge_metric_snapshot(
    history: PartitionedTable, snapshot: DataFrame, run_date: date
) -> None:
    """Upsert the snapshot's samples, marking them as loaded on ``run_date``."""
    load_date = date_literal(run_date)
    updates = snapshot.select(*schemas.NODE_TIMELINE.names).withColumns(
        {
            "first_loaded": load_date,
            "last_loaded": load_date,
            "day": utc_date("start_time"),
        }
    )
    value_columns = [
        name for name in schemas.NODE_TIMELINE.names if name not in SAMPLE_KEY
    ]

    def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        merged = (
            existing.unionByName(incoming)
            .groupBy("day", *SAMPLE_KEY)
            .agg(
                max_by(struct(*value_columns), "last_loaded").alias("latest"),
                F.min("first_loaded").alias("first_loaded"),
                F.max("last_loaded").alias("last_loaded"),
            )
        )
        return merged.select("*", "latest.*")

    history.merge(updates, upsert)


def get_job_catalog_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table holding the latest version of every job, including deleted jobs."""
    return PartitionedTable(spark, path, JOB_CATALOG_SCHEMA, "shard")


def merge_job_changes(
    catalog: PartitionedTable, changes: DataFrame, batch_id: int
) -> None:
    """Upsert job change log rows into the catalog. Deletes win ties on ``change_time``."""
    updates = changes.withColumns(
        {
            "deleted": col("delete_time").isNotNull(),
            "first_batch": lit(batch_id),
            "last_batch": lit(batch_id),
            "shard": shard_of(*JOB_KEY),
        }
    )

    def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        merged = (
            existing.unionByName(incoming)
            .groupBy("shard", *JOB_KEY)
            .agg(
                F.max(struct("change_time", "deleted", "name", "run_as")).alias(
                    "current"
                ),
                F.min("first_batch").alias("first_batch"),
                F.max("last_batch").alias("last_batch"),
            )
        )
        return merged.select("*", "current.*")

    catalog.merge(updates.select(*JOB_CATALOG_SCHEMA.names), upsert)


def with_latest_batch_action(
    catalog: PartitionedTable, latest_batch_id: int
) -> DataFrame:
    """Read the catalog and add an ``action`` column with the latest batch's effect on each job."""
    action = (
        when(col("first_batch") == latest_batch_id, "inserted")
        .when(col("last_batch") == latest_batch_id, "updated")
        .otherwise("unchanged")
    )
    return (
        catalog.read()
        .withColumn("action", action)
        .drop("first_batch", "last_batch", "shard")
    )
