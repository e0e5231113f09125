"""Incremental export of billing usage.

A run overwrites every month from its cutoff onward and every recently corrected older month, then
publishes their manifests. Exported rows are read from the source once, and manifests are computed
from the written files, so the two stay consistent even if the source changes concurrently.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from monthlake import schemas
from monthlake.export.config import ExportConfig
from monthlake.export.cutoff import Cutoff, billing_cutoff
from monthlake.export.selection import list_corrected_months, filter_export_months
from monthlake.periods import parse_period, period_name
from monthlake.session import create_small_dataframe
from monthlake.sources import LiveRows, Source, current
from monthlake.storage.billing_lake import (
    BillingLake,
    rebalance_by_month,
    find_colocated_months,
)
from monthlake.storage.layout import BILLING_TABLE
from monthlake.storage.manifest import Manifest, MonthContents
from monthlake.storage.writes import without_sorting

log = logging.getLogger(__name__)

# Write-ahead record of the months a run will overwrite, cleared once they are published. A crash
# while swapping partition directories can leave a newer month updated and an older one stale, and
# the watermark alone would never trigger a re-export of the older month.
_UNFINISHED_FILE = "_unfinished.json"


@dataclass(frozen=True)
class WrittenMonths:
    """Export state after the data is written and before the manifests are published."""

    cutoff: Cutoff
    also: frozenset[date]
    months: tuple[date, ...]

    def found_empty(self, month: date) -> bool:
        """Return whether the full month was requested and the source had no rows for it."""
        return (
            month >= self.cutoff.start or month in self.also
        ) and month not in self.months


@dataclass(frozen=True)
class BillingExport:
    """The result of a completed billing export."""

    cutoff: Cutoff
    published: tuple[Manifest, ...]
    retracted: tuple[Manifest, ...]

    @property
    def row_count(self) -> int:
        """The total number of rows written."""
        return sum(manifest.contents.row_count for manifest in self.published)

    def month_table(self, spark: SparkSession) -> DataFrame:
        """Return one summary row per written month, built from its manifest."""
        schema = schemas.struct(
            billing_period=schemas.STRING,
            billing_cutoff=schemas.DATE,
            cutoff_mode=schemas.STRING,
            row_count=schemas.LONG,
            date_to=schemas.DATE,
        )
        cutoff = (self.cutoff.start, self.cutoff.mode)
        rows = [
            (
                manifest.period,
                *cutoff,
                manifest.contents.row_count,
                manifest.contents.date_to,
            )
            for manifest in self.published
        ]
        return create_small_dataframe(spark, rows, schema)


def export_billing(
    usage: DataFrame,
    config: ExportConfig,
    workspaces: DataFrame | None = None,
    cutoff: Cutoff | None = None,
    also: Collection[date] = (),
) -> BillingExport:
    """Update the lake's monthly billing partitions from ``usage``. Safe to rerun.

    ``workspaces`` is only required with a region map. ``cutoff`` overrides the cutoff derived from
    the configuration and the lake, e.g. ``WHOLE_HISTORY`` for an initial load. ``also`` lists
    months before the cutoff to re-export.
    """
    lake = BillingLake.under(usage.sparkSession, config.root)
    return publish_months(
        write_months(usage, lake, config, workspaces, cutoff, also), lake, config
    )


def export_live_billing(
    spark: SparkSession,
    source: Source,
    config: ExportConfig,
    cutoff: Cutoff | None = None,
) -> BillingExport:
    """Export like ``export_billing``, from a source whose files may be replaced mid-read."""
    lake = BillingLake.under(spark, config.root)
    usage = partial(source, BILLING_TABLE)
    workspaces = partial(source, "workspaces")
    return publish_months(
        write_months(usage, lake, config, workspaces, cutoff), lake, config
    )


def resolve_cutoff(
    lake: BillingLake, config: ExportConfig, override: Cutoff | None = None
) -> Cutoff:
    """Return the cutoff for a new run, using an unfinished run's cutoff if it is earlier.

    The result is clamped to exclude months that the source no longer retains in full.
    """
    watermark = max(lake.months(), default=None)
    cutoff = override or billing_cutoff(
        config.run_day, watermark, config.backfill_months
    )
    unfinished = lake.folder.read_json(_UNFINISHED_FILE)
    if unfinished and parse_period(unfinished["cutoff"]) < cutoff.start:
        cutoff = Cutoff(parse_period(unfinished["cutoff"]), unfinished["cutoff_mode"])
    return Cutoff(max(cutoff.start, config.retained_from or date.min), cutoff.mode)


def write_months(
    usage: LiveRows,
    lake: BillingLake,
    config: ExportConfig,
    workspaces: LiveRows | None = None,
    cutoff: Cutoff | None = None,
    also: Collection[date] = (),
) -> WrittenMonths:
    """Overwrite all months due for export, including any left unfinished by a previous run.

    Each attempt reopens the source. Files are listed only for the target months, and only months
    that are sparsely distributed across the input splits are shuffled.
    """
    cutoff, stored = resolve_cutoff(lake, config, cutoff), lake.months()
    unfinished = lake.folder.read_json(_UNFINISHED_FILE)
    requested = frozenset(
        [*also, *map(parse_period, unfinished.get("named_months", []))]
    )
    unpublished = [
        m for m in stored if not lake.manifest(m) and lake.month_folder(m).data_files()
    ]
    candidates = {
        *requested,
        *unpublished,
        *map(parse_period, unfinished.get("older_months", [])),
    }

    def attempt_write() -> WrittenMonths:
        usage_df = current(usage)
        schemas.require_columns(
            usage_df.schema, schemas.struct(usage_date=schemas.DATE)
        )
        candidates.update(
            list_corrected_months(usage_df, cutoff, config.correction_cutoff)
        )
        older_months = {
            m for m in candidates if m >= (config.retained_from or date.min)
        }
        intent = {
            "cutoff": period_name(cutoff.start),
            "cutoff_mode": cutoff.mode,
            "older_months": sorted(map(period_name, older_months)),
            "named_months": sorted(map(period_name, requested & older_months)),
        }
        log.info("exporting billing to %s: %s", lake.folder.path, intent)

        def list_target_files() -> dict[date, list[str]]:
            target_months = (
                m for m in lake.months() if m >= cutoff.start or m in older_months
            )
            return {
                month: lake.month_folder(month).data_files() for month in target_months
            }

        workspace_lookup = config.regions.workspaces_for(
            usage_df, lambda _: current(workspaces)
        )
        export_df = filter_export_months(usage_df, cutoff, older_months)
        enriched_df = config.regions.attach(export_df, workspace_lookup)
        concentrated, colocated = find_colocated_months(export_df)
        before = list_target_files()
        lake.folder.write_json(_UNFINISHED_FILE, intent)
        with without_sorting(usage_df.sparkSession, len(concentrated)):
            lake.replace_months(rebalance_by_month(enriched_df, colocated))
        replaced = [
            m
            for m, files in list_target_files().items()
            if files and files != before.get(m)
        ]
        return WrittenMonths(cutoff, requested & older_months, tuple(replaced))

    return config.retry.run(lake.folder.path, attempt_write)


def publish_months(
    written: WrittenMonths, lake: BillingLake, config: ExportConfig
) -> BillingExport:
    """Publish manifests for the written months, then retract target months that are now empty.

    A retracted month gets an empty manifest, which tells readers to clear it. Its files are not
    deleted. A month before the cutoff is only retracted if it was explicitly requested.
    """

    def publish(contents: MonthContents) -> Manifest:
        return config.retry.run(
            f"the manifest of {period_name(contents.month)}",
            lambda: lake.publish(contents, config.run_time, config.lookback),
        )

    folders = [lake.month_folder(month).path for month in written.months]
    published = tuple(map(publish, lake.measure(folders)))
    retracted = tuple(
        publish(MonthContents.empty(month))
        for month in sorted(lake.months() + lake.lost_months())
        if written.found_empty(month) and _had_rows(lake, month)
    )
    config.retry.run(
        _UNFINISHED_FILE, lambda: lake.folder.write_json(_UNFINISHED_FILE, {})
    )
    result = BillingExport(written.cutoff, published, retracted)
    log.info("%s: %d rows written", lake.folder.path, result.row_count)
    return result


def _had_rows(lake: BillingLake, month: date) -> bool:
    """Return whether a downstream reader may still have rows for the month."""
    manifest = lake.manifest(month)
    folder = lake.month_folder(month)
    return (
        not manifest.retracted
        if manifest
        else not folder.exists() or bool(folder.data_files())
    )
