"""Detect duplicate lookup keys that would fan out billing rows in a join."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from monthlake.sources import Source

# The column that identifies a row of each lookup table within its workspace.
LOOKUP_ID_COLUMNS = {
    "workspaces": "workspace_id",
    "clusters": "cluster_id",
    "warehouses": "warehouse_id",
    "jobs": "job_id",
    "pipelines": "pipeline_id",
}

_KEY_COLUMNS = ["table_name", "workspace_id", "entity_id"]


def find_duplicate_keys(source: Source) -> DataFrame:
    """Return the duplicate keys of each lookup table, with their row count as ``key_rows``."""
    key_dfs = [
        source(table)
        .select(lit(table), "workspace_id", col(column).cast("string"))
        .toDF(*_KEY_COLUMNS)
        for table, column in LOOKUP_ID_COLUMNS.items()
    ]
    key_counts = (
        reduce(DataFrame.union, key_dfs)
        .groupBy(*_KEY_COLUMNS)
        .agg(count("*").alias("key_rows"))
    )
    return key_counts.filter(col("key_rows") > 1)


def compute_join_fan_out(usage: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Count the usage rows for each duplicate key and the extra rows a join on it would add."""
    id_columns = [
        col(column if table == "workspaces" else f"usage_metadata.{column}")
        .cast("string")
        .alias(table)
        for table, column in LOOKUP_ID_COLUMNS.items()
    ]
    usage_counts = (
        usage.select("workspace_id", *id_columns)
        .unpivot("workspace_id", list(LOOKUP_ID_COLUMNS), "table_name", "entity_id")
        .groupBy(*_KEY_COLUMNS)
        .agg(count("*").alias("usage_rows"))
    )
    return (
        duplicate_keys.join(usage_counts, _KEY_COLUMNS, "left")
        .fillna({"usage_rows": 0})
        .withColumn("extra_rows", col("usage_rows") * (col("key_rows") - 1))
    )
