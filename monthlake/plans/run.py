"""Execute an export plan."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from monthlake.export import Cutoff, ExportConfig
from monthlake.export.billing import resolve_cutoff
from monthlake.export.cutoff import billing_cutoff
from monthlake.plans.daily import DAILY_PLAN, TableExport
from monthlake.plans.summary import Outcome, RunSummary, write_marker
from monthlake.sources import Source
from monthlake.storage.billing_lake import BillingLake
from monthlake.storage.retry import describe_error

log = logging.getLogger(__name__)


class ExportFailed(RuntimeError):
    """Raised when a required table fails to export. ``summary`` holds the outcome of every table."""

    def __init__(self, summary: RunSummary):
        causes = ", ".join(
            f"{outcome.table.name} ({outcome.error})"
            for outcome in summary.having("failed")
        )
        super().__init__(f"could not export {causes}\n{summary.to_json()}")
        self.summary = summary


def run_export(
    spark: SparkSession,
    source: Source,
    config: ExportConfig,
    plan: Sequence[TableExport] = DAILY_PLAN,
) -> RunSummary:
    """Export every table in the plan, then overwrite the success marker.

    Raises:
        ExportFailed: A required table failed. The remaining tables are still exported, and the
            marker from the last successful run is left unchanged.
    """
    summary = export_tables(spark, source, config, plan)
    try:
        write_marker(spark, summary)
    except Exception as error:
        log.warning(
            "the data is complete, but its marker is missing: %s", describe_error(error)
        )
    return summary


def export_tables(
    spark: SparkSession,
    source: Source,
    config: ExportConfig,
    plan: Sequence[TableExport],
) -> RunSummary:
    """Export tables without writing the success marker, e.g. for a refresh between daily runs.

    Exports run concurrently, so small tables can use executors that large ones leave idle.
    """
    cutoff = _cutoff_for_summary(spark, config)
    with ThreadPoolExecutor(max(len(plan), 1), thread_name_prefix="export") as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(_try_export_table),
                spark,
                table,
                source,
                config,
            )
            for table in plan
        ]
    summary = RunSummary(config, cutoff, tuple(future.result() for future in futures))
    if summary.having("failed"):
        raise ExportFailed(summary)
    return summary


def _cutoff_for_summary(spark: SparkSession, config: ExportConfig) -> Cutoff:
    """Resolve the billing cutoff for the summary, treating the lake as empty on error.

    A billing folder that cannot be listed fails the billing export but must not block other tables.
    """
    try:
        return resolve_cutoff(BillingLake.under(spark, config.root), config)
    except Exception as error:
        log.warning(
            "could not find the newest billing month: %s", describe_error(error)
        )
        return billing_cutoff(config.run_day, None, config.backfill_months)


def _try_export_table(
    spark: SparkSession, table: TableExport, source: Source, config: ExportConfig
) -> Outcome:
    try:
        return Outcome(table, rows=table.run(spark, source, config))
    except Exception as error:
        log.warning("could not export %s: %s", table.name, error)
        return Outcome(table, error=describe_error(error))
