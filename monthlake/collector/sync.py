"""Incrementally sync a downstream billing table with the lake."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from monthlake import schemas
from monthlake.functions.amounts import total_quantity
from monthlake.lake.contents import published_months
from monthlake.session import create_small_dataframe
from monthlake.storage.billing_lake import (
    MONTH_COLUMNS,
    BillingLake,
    partition_billing_period,
)
from monthlake.storage.manifest import Manifest
from monthlake.storage.partitioned import PartitionedTable
from monthlake.storage.retry import RetryPolicy

COLLECTED_USAGE_SCHEMA = schemas.extend_schema(
    schemas.EXPORTED_USAGE, billing_period=schemas.STRING
)


def get_collected_usage_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the downstream usage table, partitioned by billing period."""
    return PartitionedTable(spark, path, COLLECTED_USAGE_SCHEMA, "billing_period")


def sync_months(
    lake: BillingLake, table: PartitionedTable, retry: RetryPolicy | None = None
) -> dict[str, str]:
    """Load the months whose version has changed since the last sync.

    Returns ``added``, ``changed``, ``removed`` or ``unchanged`` per published billing period.

    An export may run concurrently. A month without a manifest keeps its loaded rows, and if files
    are deleted mid-read, the sync retries from the new manifests. Versions are committed after the
    data, so a sync interrupted in between overwrites the same months on the next run.
    """
    return (retry or RetryPolicy()).run(
        table.folder.path, lambda: _sync_once(lake, table)
    )


def summarize_loaded_months(table: PartitionedTable) -> DataFrame:
    """Return ``row_count`` and ``net_quantity`` per billing period in the downstream table."""
    months = table.read(table.partitions()).groupBy("billing_period")
    return months.agg(
        count("*").alias("row_count"), total_quantity().alias("net_quantity")
    )


def sync_and_report(lake: BillingLake, table: PartitionedTable) -> DataFrame:
    """Run ``sync_months`` and report each month's row count before and after the sync."""
    counts_before = dict(
        summarize_loaded_months(table).select("billing_period", "row_count").collect()
    )
    changes = sync_months(lake, table)
    changes_df = create_small_dataframe(
        table.spark,
        [
            (period, change, counts_before.get(period, 0))
            for period, change in changes.items()
        ],
        schemas.struct(
            billing_period=schemas.STRING,
            change=schemas.STRING,
            rows_before=schemas.LONG,
        ),
    )
    summary_after = summarize_loaded_months(table).withColumnRenamed(
        "row_count", "rows_after"
    )
    return changes_df.join(summary_after, "billing_period", "left").fillna(0)


def reconcile_reader_table(lake: BillingLake, table: PartitionedTable) -> DataFrame:
    """Compare row counts across each manifest, its data files and the downstream table."""
    reader_counts = summarize_loaded_months(table).select(
        "billing_period", col("row_count").alias("reader_rows")
    )
    months = (
        published_months(lake).join(reader_counts, "billing_period", "left").fillna(0)
    )
    expected_rows = col("row_count")
    return months.select(
        "billing_period",
        expected_rows.alias("manifest_rows"),
        "data_rows",
        "reader_rows",
        (
            (col("data_rows") == expected_rows) & (col("reader_rows") == expected_rows)
        ).alias("consistent"),
    )


def classify_month_change(
    manifest: Manifest, loaded_versions: Mapping[str, str]
) -> str:
    """Return a month's change type by comparing its manifest with ``loaded_versions``."""
    if loaded_versions.get(manifest.period) == manifest.assembly_id:
        return "unchanged"
    if manifest.retracted:
        return "removed"
    return "changed" if manifest.period in loaded_versions else "added"


def _sync_once(lake: BillingLake, table: PartitionedTable) -> dict[str, str]:
    loaded_versions = table.position()
    manifests = lake.manifests().values()
    changes = {
        manifest.period: classify_month_change(manifest, loaded_versions)
        for manifest in manifests
    }
    pending = [
        manifest for manifest in manifests if changes[manifest.period] != "unchanged"
    ]
    if pending:
        table.replace(
            lake.read(pending)
            .select("*", partition_billing_period())
            .drop(*MONTH_COLUMNS),
            clear=[manifest.period for manifest in pending if manifest.retracted],
            position=loaded_versions
            | {manifest.period: manifest.assembly_id for manifest in pending},
        )
    return changes
