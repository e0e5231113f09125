"""Entry point of the daily job."""

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from monthlake.export.config import build_export_config
from monthlake.plans.run import run_export
from monthlake.sources import open_source


def export_run_daily(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime | None = None,
    metastore_id: str | None = None,
    catalog_names: Mapping[str, str] | None = None,
    **parameters: Any,
) -> DataFrame:
    """Export all eleven system tables and return the status and row count for each.

    With a ``target``, the account's ``metastore_id`` is required and ``as_of`` defaults to the
    current time. Without one, this is a trial run. ``catalog_names`` maps tables outside ``source``
    to their catalog names. Remaining ``parameters`` are passed to ``ExportConfig``: org, cloud,
    lookback, metric_lookback, backfill_months, correction_lookback, region_map and retained_from.
    """
    config = build_export_config(
        spark, target, as_of, metastore_id=metastore_id, **parameters
    )
    summary = run_export(spark, open_source(spark, source, catalog_names), config)
    return summary.outcome_table(spark).drop("error")
