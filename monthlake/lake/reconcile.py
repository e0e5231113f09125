"""Reconcile a billing lake against its manifests and its source."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, when, xxhash64

from monthlake import schemas
from monthlake.export import NO_WINDOW
from monthlake.export.selection import filter_export_months
from monthlake.functions.dates import billing_period, month_start
from monthlake.storage.billing_lake import (
    MONTH_COLUMNS,
    BillingLake,
    partition_billing_period,
)

_DATED_IDS_SCHEMA = schemas.struct(record_id=schemas.STRING, usage_date=schemas.DATE)


def reconcile_months(lake: BillingLake) -> DataFrame:
    """Compare each manifest's row count with the actual row count of its partition.

    Leftover files in a ``retracted`` month are not an error, since no manifest references them.
    """
    expected_df = lake.manifest_table().select(
        "billing_period",
        col("row_count").alias("manifest_rows"),
        (size("dataFiles") == 0).alias("retracted"),
    )
    counts_df = (
        lake.read_folders(schema=_DATED_IDS_SCHEMA).groupBy(*MONTH_COLUMNS).count()
    )
    actual_df = counts_df.select(
        partition_billing_period(), col("count").alias("data_rows")
    )
    status = (
        when(col("manifest_rows").isNull(), "no_manifest")
        .when(col("retracted"), "retracted")
        .when(col("data_rows") == 0, "no_data")
        .when(col("data_rows") != col("manifest_rows"), "mismatch")
        .otherwise("ok")
    )
    return (
        expected_df.join(actual_df, "billing_period", "full")
        .fillna({"data_rows": 0})
        .select("billing_period", "manifest_rows", "data_rows", status.alias("status"))
    )


def find_drifted_months(usage_df: DataFrame, lake: BillingLake) -> DataFrame:
    """Return each ``month`` whose published records differ from the source, with both row counts.

    Months are compared by row count and by the sum of 64-bit record ID hashes. Both support partial
    aggregation, so only two columns are read and no individual records are shuffled.
    """
    source_df = _compute_month_checksums(
        usage_df.filter(col("usage_date").isNotNull()), "source"
    )
    lake_df = _compute_month_checksums(lake.read(schema=_DATED_IDS_SCHEMA), "lake")
    checksums_df = source_df.join(lake_df, "month", "full").fillna(0)
    has_drift = (col("source_rows") != col("lake_rows")) | (
        col("source_hashes") != col("lake_hashes")
    )
    return checksums_df.filter(has_drift).select("month", "source_rows", "lake_rows")


def find_missing_records(usage_df: DataFrame, lake: BillingLake) -> DataFrame:
    """Return deduplicated source records that have a usage date but are not published in the lake.

    These are late-arriving records for closed months that no run picked up; a repair backfills them.
    Only the months returned by ``find_drifted_months`` are compared record by record.
    """
    months = [row.month for row in find_drifted_months(usage_df, lake).collect()]
    records_df = filter_export_months(usage_df, NO_WINDOW, months).select(
        "record_id",
        "usage_date",
        "workspace_id",
        "record_type",
        "ingestion_date",
        "usage_quantity",
    )
    return (
        exclude_exported_records(records_df.dropDuplicates(["record_id"]), lake, months)
        .withColumn("usage_date", billing_period("usage_date"))
        .withColumnRenamed("usage_date", "billing_period")
    )


def exclude_exported_records(
    df: DataFrame, lake: BillingLake, months: Iterable[date]
) -> DataFrame:
    """Drop rows whose ``record_id`` already exists in any of the given months of the lake."""
    exported_df = lake.read(filter(None, map(lake.manifest, months)), _DATED_IDS_SCHEMA)
    exported_ids_df = exported_df.select("record_id").distinct()
    return df.join(exported_ids_df, "record_id", "left_anti").select(*df.columns)


def _compute_month_checksums(usage_df: DataFrame, prefix: str) -> DataFrame:
    return usage_df.groupBy(month_start("usage_date").alias("month")).agg(
        count("*").alias(f"{prefix}_rows"),
        F.sum(xxhash64("record_id").cast("decimal(28,0)")).alias(f"{prefix}_hashes"),
    )
