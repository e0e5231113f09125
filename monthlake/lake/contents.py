"""Summaries of exported data, computed from stored files and manifests."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    flatten,
    lit,
    map_keys,
    size,
    when,
)

from monthlake.functions.amounts import sum_or_zero, total_quantity
from monthlake.functions.dates import utc_date
from monthlake.schemas import EXPORTED_USAGE, TABLES
from monthlake.session import create_empty_dataframe
from monthlake.sources import Source, read_table
from monthlake.storage.billing_lake import BillingLake, partition_billing_period
from monthlake.storage.folders import Folder
from monthlake.storage.layout import table_path
from monthlake.storage.manifest import Manifest

# Dimension tables that are exported in full, mapped to their effective timestamp columns.
DIMENSION_TIME_COLUMNS = {
    "list_prices": "price_start_time",
    "clusters": "change_time",
    "warehouses": "change_time",
    "jobs": "change_time",
    "pipelines": "change_time",
    "workspaces": "create_time",
}


def summarize_manifests(lake: BillingLake) -> DataFrame:
    """Return one flattened row per stored manifest."""
    return lake.manifest_table().select(
        "billing_period",
        col("assemblyId").alias("assembly_id"),
        col("table").alias("table_name"),
        "run_ts",
        "lookback_days",
        col("date_range.from").cast("date").alias("date_from"),
        col("date_range.to").cast("date").alias("date_to"),
        "row_count",
        size(flatten("dataFiles.paths")).alias("file_count"),
    )


def classify_manifest_changes(
    lake: BillingLake, previous_manifests: Iterable[Manifest]
) -> DataFrame:
    """Label each month ``retracted``, ``rewritten`` or ``kept`` against ``previous_manifests``."""
    has_files = col("file_count") > 0
    state = (
        when(~has_files, "retracted")
        .when(_is_new_version(previous_manifests), "rewritten")
        .otherwise("kept")
    )
    return summarize_manifests(lake).select(
        "billing_period",
        state.alias("state"),
        "row_count",
        "date_from",
        "date_to",
        has_files.alias("has_files"),
    )


def compute_published_totals(
    lake: BillingLake, *group_columns: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Compute the row count, net quantity and ``extra_aggs`` per group over all published files."""
    return _aggregate_totals(
        lake.read(schema=EXPORTED_USAGE), *group_columns, **extra_aggs
    )


def published_months(lake: BillingLake) -> DataFrame:
    """Return each manifest with the ``data_rows`` and ``net_quantity`` of the files it lists."""
    totals_df = compute_published_totals(
        lake, partition_billing_period()
    ).withColumnRenamed("row_count", "data_rows")
    months_df = summarize_manifests(lake).join(totals_df, "billing_period", "left")
    return months_df.fillna(0, ["data_rows", "net_quantity"])


def node_type_totals(lake: BillingLake) -> DataFrame:
    """Aggregate monthly usage by usage type and node type.

    These fields are null for months that were exported without them.
    """
    return compute_published_totals(
        lake,
        partition_billing_period(),
        "usage_type",
        "usage_metadata.node_type",
        cluster_rows=count("usage_metadata.cluster_id"),
    )


def summarize_stored_months(
    lake: BillingLake, previous_manifests: Iterable[Manifest] = ()
) -> DataFrame:
    """Compute totals over all files in each month partition, published or not.

    Each row also has the manifest's row count and whether the manifest is a new version.
    """
    totals_df = _aggregate_totals(
        lake.read_folders(schema=EXPORTED_USAGE),
        partition_billing_period(),
        last_ingestion=F.max("ingestion_date"),
    )
    manifests_df = summarize_manifests(lake).select(
        "billing_period",
        col("row_count").alias("manifest_rows"),
        _is_new_version(previous_manifests).alias("rewritten"),
    )
    return totals_df.join(manifests_df, "billing_period", "left")


def file_layout(lake: BillingLake) -> DataFrame:
    """Return each month's totals, file count and maximum rows per file."""
    totals_df = _aggregate_totals(
        lake.read_folders(schema=EXPORTED_USAGE),
        partition_billing_period(),
        records=count_distinct("record_id"),
    )
    file_stats_df = lake.file_statistics(
        [lake.month_folder(month).path for month in lake.months()]
    )
    layout_df = file_stats_df.groupBy(partition_billing_period()).agg(
        count("*").cast("int").alias("file_count"),
        F.max("row_count").alias("largest_file_rows"),
    )
    return totals_df.join(layout_df, "billing_period")


def open_exported_tables(spark: SparkSession, root: str) -> Source:
    """Return a reader for exported tables. Tables that were never written are read as empty."""
    if not Folder(spark, root).exists():
        raise FileNotFoundError(f"nothing has been exported to {root}")

    def read(name: str) -> DataFrame:
        table_exists = Folder(spark, table_path(root, name)).exists()
        return (
            read_table(spark, root, name)
            if table_exists
            else create_empty_dataframe(spark, TABLES[name])
        )

    return read


def table_sizes(exported: Source, tables: Iterable[str]) -> DataFrame:
    """Return the ``row_count`` of each table."""
    return _union_tables(
        {name: exported(name).agg(count("*").alias("row_count")) for name in tables}
    )


def dimension_entities(exported: Source) -> DataFrame:
    """Return the version count, latest change time and tag count for each dimension entity."""

    def select_versions(df: DataFrame, time_column: str) -> DataFrame:
        tag_count = array_size(map_keys("tags")) if "tags" in df.columns else lit(0)
        return df.select(
            df[0].cast("string").alias("entity_id"),
            col(time_column).alias("time"),
            tag_count.alias("tag_entries"),
        )

    versions_df = _union_tables(
        {
            name: select_versions(exported(name), column)
            for name, column in DIMENSION_TIME_COLUMNS.items()
        }
    )
    return versions_df.groupBy("table_name", "entity_id").agg(
        count("*").alias("row_count"),
        F.max("time").alias("latest_time"),
        sum_or_zero("tag_entries").alias("tag_entries"),
    )


def snapshot_days(exported: Source, time_columns: Mapping[str, str]) -> DataFrame:
    """Return the row count and time range per UTC date for each lookback snapshot."""
    timestamps_df = _union_tables(
        {
            name: exported(name).select(column).toDF("time")
            for name, column in time_columns.items()
        }
    )
    return timestamps_df.groupBy(
        "table_name", utc_date("time").alias("event_date")
    ).agg(
        count("*").alias("row_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def _aggregate_totals(
    usage_df: DataFrame, *group_columns: Column | str, **extra_aggs: Column
) -> DataFrame:
    return usage_df.groupBy(*group_columns).agg(
        count("*").alias("row_count"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        total_quantity().alias("net_quantity"),
    )


def _is_new_version(previous_manifests: Iterable[Manifest]) -> Column:
    return ~col("assembly_id").isin(
        [manifest.assembly_id for manifest in previous_manifests]
    )


def _union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    labeled_dfs = (
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)
