"""Resolve the ids in usage records to display names."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

from monthlake.operators.joins import broadcast_if_small, lookup_join
from monthlake.operators.versions import get_latest_version
from monthlake.schemas import RESOURCE_KEY
from monthlake.sources import Source
from monthlake.storage.scratch import materialize_if_readable

# Maps each resource type to its change log table and name column.
CHANGE_LOGS: Mapping[str, tuple[str, str]] = {
    "job": ("jobs", "name"),
    "pipeline": ("pipelines", "name"),
    "warehouse": ("warehouses", "warehouse_name"),
    "cluster": ("clusters", "cluster_name"),
}


def read_resource_versions(
    source: Source, resource_type: str, *columns: Column | str
) -> DataFrame:
    """Read the change log of one resource type, with the same resource key as usage records."""
    table, _ = CHANGE_LOGS[resource_type]
    return source(table).select(
        "workspace_id",
        lit(resource_type).alias("resource_type"),
        col(f"{resource_type}_id").alias("resource_id"),
        "change_time",
        *columns,
    )


def read_available_change_logs(
    source: Source, get_column: Callable[[str], Column | str]
) -> dict[str, DataFrame]:
    """Read the change log of each resource type, with the column ``get_column`` returns for it.

    Pipelines are exported on a best-effort basis, and are skipped if their log cannot be read.
    """

    def read_versions(resource_type: str) -> DataFrame:
        return read_resource_versions(source, resource_type, get_column(resource_type))

    logs = {
        resource_type: read_versions(resource_type)
        for resource_type in CHANGE_LOGS
        if resource_type != "pipeline"
    }
    pipelines = materialize_if_readable(lambda: read_versions("pipeline"), "pipelines")
    return logs if pipelines is None else logs | {"pipeline": pipelines}


def get_current_names(source: Source) -> DataFrame:
    """Return the latest ``name`` of every resource in the available change logs, even if deleted."""
    logs = read_available_change_logs(
        source, lambda resource_type: col(CHANGE_LOGS[resource_type][1]).alias("name")
    )
    versions = reduce(DataFrame.unionByName, logs.values())
    return get_latest_version(versions, RESOURCE_KEY, "change_time", "name").drop(
        "change_time"
    )


def with_resource_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``resource_name`` and ``named``. Without a name, use the raw id and set ``named`` to false.

    Rows with a null ``resource_id`` bypass the join, as they cannot match and would cause skew.
    """
    has_resource = col("resource_id").isNotNull()
    name = nullif(col("name"), lit(""))
    joined = lookup_join(df.filter(has_resource), names, RESOURCE_KEY)
    return joined.unionByName(
        df.filter(~has_resource), allowMissingColumns=True
    ).select(
        *df.columns,
        coalesce(name, "resource_id").alias("resource_name"),
        name.isNotNull().alias("named"),
    )


def with_workspace_names(df: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Add ``workspace_name``, falling back to the id as a string for unknown or unnamed workspaces."""
    names = broadcast_if_small(workspaces.select("workspace_id", "workspace_name"))
    joined = df.join(names, "workspace_id", "left")
    name = coalesce("workspace_name", col("workspace_id").cast("string"))
    return joined.select(*df.columns, name.alias("workspace_name"))
