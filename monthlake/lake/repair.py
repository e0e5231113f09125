"""Repair closed billing months that have drifted from the source.

The daily export only reprocesses a closed month if it received a record in the last few days. It
misses records that arrive during a longer outage and rows that are deleted from the source.
"""

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from monthlake.export import NO_WINDOW, BillingExport, ExportConfig, export_billing
from monthlake.export.selection import filter_export_months
from monthlake.lake.appending import append_batch, get_last_batch_prefix
from monthlake.lake.reconcile import find_drifted_months, exclude_exported_records
from monthlake.storage.billing_lake import BillingLake
from monthlake.storage.manifest import Manifest

_REPAIR_FILE_PREFIX = "repair-"


def repair_drift(
    usage_df: DataFrame, config: ExportConfig, workspaces_df: DataFrame | None = None
) -> BillingExport:
    """Repair only the months that differ from the source.

    The source is complete from ``config.retained_from`` onwards, so those months are re-exported, or
    retracted if empty. The lake may hold the only copy of earlier months, so their repair is
    append-only: missing records are added and nothing is deleted.
    """
    if config.retained_from is None:
        raise ValueError(
            "a repair needs retained_from, the first month the source holds in full"
        )
    lake = BillingLake.under(usage_df.sparkSession, config.root)
    if (last_prefix := get_last_batch_prefix(lake)).startswith(_REPAIR_FILE_PREFIX):
        append_batch(lake, usage_df.limit(0), last_prefix, config.lookback)
    drifted_months = {
        row.month for row in find_drifted_months(usage_df, lake).collect()
    }
    expired_months = {month for month in drifted_months if month < config.retained_from}
    result = export_billing(
        usage_df, config, workspaces_df, NO_WINDOW, also=drifted_months - expired_months
    )
    appended = (
        _append_missing_records(usage_df, lake, config, workspaces_df, expired_months)
        if expired_months
        else []
    )
    return replace(result, published=(*appended, *result.published))


def _append_missing_records(
    usage_df: DataFrame,
    lake: BillingLake,
    config: ExportConfig,
    workspaces_df: DataFrame | None,
    months: set[date],
) -> list[Manifest]:
    missing_df = exclude_exported_records(
        filter_export_months(usage_df, NO_WINDOW, months), lake, months
    )
    batch_df = config.regions.attach(missing_df, workspaces_df)
    prefix = f"{_REPAIR_FILE_PREFIX}{uuid.uuid4().hex}-"
    return config.retry.run(
        prefix, lambda: append_batch(lake, batch_df, prefix, config.lookback)
    )
