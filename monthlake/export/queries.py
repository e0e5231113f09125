"""Entry points for previewing or running a single-table export.

Entry points that write data return the result read back from the lake. They accept the arguments
of ``build_export_config`` and perform a trial run if ``target`` is omitted.
"""

import json
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    transform,
)

from monthlake import schemas
from monthlake.defaults import AS_OF, CORRECTION_LOOKBACK_DAYS, METASTORE_ID
from monthlake.export import selection
from monthlake.export.billing import export_billing, export_live_billing
from monthlake.export.config import ExportConfig, build_export_config
from monthlake.export.cutoff import WHOLE_HISTORY, Cutoff, billing_cutoff
from monthlake.export.snapshot import export_snapshot
from monthlake.functions.tags import tag_entries
from monthlake.lake.contents import published_months, compute_published_totals
from monthlake.lake.listing import build_month_inventory
from monthlake.operators.regions import Regions
from monthlake.periods import lookback_start_date, run_day
from monthlake.sources import open_source, read_table
from monthlake.storage.billing_lake import BillingLake, partition_billing_period
from monthlake.storage.layout import BILLING_TABLE

# Default region overrides for workspaces outside the metastore's region.
WORKSPACE_REGIONS = json.dumps(
    {
        "https://ws-001.example.test": "us-west-2",
        "https://ws-002.example.test": "eu-west-1",
        "https://ws-003.example.test": "eu-west-1",
        "https://ws-004.example.test": "ap-south-1",
    }
)

_RECORD_COLUMNS = [
    "record_id",
    "workspace_id",
    "sku_name",
    "usage_date",
    "ingestion_date",
    "record_type",
    "usage_quantity",
]


def export_month_plan(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Dry run: report whether a daily export would rewrite each source month, and why."""
    usage_df = read_table(spark, source, BILLING_TABLE)
    correction_cutoff = lookback_start_date(as_of, CORRECTION_LOOKBACK_DAYS)
    return selection.build_month_plan(
        usage_df, billing_cutoff(run_day(as_of), None), correction_cutoff
    )


def late_corrections(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Dry run: return the rows a daily run would export for open and recently corrected months."""
    usage_df = read_table(spark, source, BILLING_TABLE)
    cutoff = billing_cutoff(run_day(as_of), None)
    correction_cutoff = lookback_start_date(as_of, CORRECTION_LOOKBACK_DAYS)
    corrected_months = selection.list_corrected_months(
        usage_df, cutoff, correction_cutoff
    )
    return selection.filter_export_months(usage_df, cutoff, corrected_months).select(
        *_RECORD_COLUMNS
    )


def region_override(
    spark: SparkSession,
    source: str,
    metastore_id: str = METASTORE_ID,
    region_map: str = WORKSPACE_REGIONS,
) -> DataFrame:
    """Dry run: return the resolved region and row count for each billed workspace."""
    usage_by_workspace = read_table(spark, source, BILLING_TABLE).groupBy(
        "workspace_id"
    )
    return Regions.parse(metastore_id, region_map).attach(
        usage_by_workspace.agg(count("*").alias("row_count")),
        read_table(spark, source, "workspaces"),
    )


def billing_export_first_run(spark: SparkSession, source: str, **run: Any) -> DataFrame:
    """Export the open and recently corrected billing months, and return the stored records."""
    lake = _export_billing_to_lake(spark, source, build_export_config(spark, **run))
    stored_df = lake.read(schema=schemas.EXPORTED_USAGE)
    return stored_df.select(*_RECORD_COLUMNS, "region", "year", "month")


def billing_export_multi_region(
    spark: SparkSession, source: str, region_map: str = WORKSPACE_REGIONS, **run: Any
) -> DataFrame:
    """Export all billing with per-workspace regions, and return totals by month and workspace."""
    config = build_export_config(spark, region_map=region_map, **run)
    lake = _export_billing_to_lake(spark, source, config, WHOLE_HISTORY)
    return compute_published_totals(
        lake, partition_billing_period(), "workspace_id", "region"
    )


def billing_month_manifests(spark: SparkSession, source: str, **run: Any) -> DataFrame:
    """Export all billing, and return each stored manifest with its files' actual row count."""
    lake = _export_billing_to_lake(
        spark, source, build_export_config(spark, **run), WHOLE_HISTORY
    )
    months_df = published_months(lake).drop("net_quantity")
    return months_df.withColumnRenamed("data_rows", "rows_in_files")


def exported_months(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Dry run: list the month partitions a daily billing export would create in an empty lake."""
    trial_config = build_export_config(spark, as_of=as_of)
    _export_billing_to_lake(spark, source, trial_config)
    months_df = build_month_inventory(
        read_table(spark, trial_config.root, "lake_listing")
    )
    return months_df.select(
        "billing_period", "data_files", "data_bytes", "has_manifest"
    )


def billing_nested_roundtrip(spark: SparkSession, source: str, **run: Any) -> DataFrame:
    """Export all billing, validate the stored schema, and flatten the nested fields read back."""
    usage_df = open_source(spark, source)(BILLING_TABLE)
    config = build_export_config(spark, **run)
    export_billing(usage_df, config, cutoff=WHOLE_HISTORY)
    stored_df = BillingLake.under(spark, config.root).read()
    expected_df = usage_df.withColumns(
        dict.fromkeys(["region", "year", "month"], lit(""))
    )
    if stored_df.dtypes != expected_df.dtypes:
        raise schemas.SchemaError(
            f"the lake holds {stored_df.dtypes} instead of {expected_df.dtypes}"
        )
    tags = transform(
        tag_entries(),
        lambda tag: concat_ws("=", tag["key"], coalesce(tag["value"], lit("<null>"))),
    )
    return stored_df.select(
        "record_id",
        array_join(tags, ";").alias("tag_text"),
        col("usage_metadata").isNotNull().alias("has_metadata"),
        "usage_metadata.cluster_id",
        "usage_metadata.job_run_id",
        "identity_metadata.run_as",
        "product_features.is_serverless",
    )


def node_timeline_snapshot(spark: SparkSession, source: str, **run: Any) -> DataFrame:
    """Export the recent per-minute node metrics, and return the stored samples."""
    stored_df = _export_and_read_snapshot(
        spark, source, "node_timeline", build_export_config(spark, **run)
    )
    return stored_df.select(
        "cluster_id",
        "workspace_id",
        "instance_id",
        "start_time",
        "driver",
        "node_type",
        "cpu_user_percent",
        "mem_used_percent",
        "network_sent_bytes",
        col("disk_free_bytes_per_mount_point")["/scratch"].alias("scratch_free_bytes"),
    )


def query_history_snapshot(spark: SparkSession, source: str, **run: Any) -> DataFrame:
    """Export the recent SQL statements with their full text, and return the stored records."""
    stored_df = _export_and_read_snapshot(
        spark, source, "query_history", build_export_config(spark, **run)
    )
    return stored_df.select(
        "statement_id",
        "workspace_id",
        "compute.warehouse_id",
        "execution_status",
        "start_time",
        "end_time",
        "statement_text",
        "error_message",
        "total_duration_ms",
    )


def _export_billing_to_lake(
    spark: SparkSession, source: str, config: ExportConfig, cutoff: Cutoff | None = None
) -> BillingLake:
    export_live_billing(spark, open_source(spark, source), config, cutoff)
    return BillingLake.under(spark, config.root)


def _export_and_read_snapshot(
    spark: SparkSession, source: str, table: str, config: ExportConfig
) -> DataFrame:
    export_snapshot(
        partial(open_source(spark, source), table), table, config, "start_time"
    )
    return read_table(spark, config.root, table)
