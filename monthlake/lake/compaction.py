"""Small-file compaction for billing month partitions, such as those written by streaming."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from monthlake.functions.maps import constant_map
from monthlake.storage.billing_lake import (
    MONTH_COLUMNS,
    BillingLake,
    partition_billing_period,
)
from monthlake.storage.manifest import Manifest
from monthlake.storage.writes import add_files

log = logging.getLogger(__name__)

MAX_ROWS_PER_FILE = 1_000_000

# Records the backup path and the months it covers while their partitions are being overwritten.
_RECOVERY_FILE = "_compaction.json"


def compact(
    lake: BillingLake, run_time: datetime, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> list[Manifest]:
    """Compact every fragmented month and return the new manifests.

    A month within the row limit is written as one file; a larger one uses at most twice the minimum
    file count. Partitions are backed up before they are overwritten. If the job is interrupted, the
    backup is retained and the next call uses it to restore any months left without a manifest.

    Months with files not listed in their manifest are skipped. Those files may be an uncommitted
    batch from a stopped stream, and overwriting the partition would delete them.
    """
    if max_rows_per_file < 1:
        raise ValueError("a file must be allowed at least one row")
    restored = _restore_interrupted(lake, run_time, max_rows_per_file)
    candidates = find_fragmented_months(lake, max_rows_per_file)
    fragmented = [
        manifest for manifest in candidates if _manifest_lists_all_files(lake, manifest)
    ]
    if not fragmented:
        return restored
    with lake.folder.staging() as backup_folder:
        fragmented_df = lake.read(fragmented)
        add_files(fragmented_df, backup_folder.path)
        recovery = {
            "copy": backup_folder.path,
            "manifests": [manifest.to_json() for manifest in fragmented],
        }
        lake.folder.write_json(_RECOVERY_FILE, recovery)
        backup_df = lake.spark.read.schema(fragmented_df.schema).parquet(
            backup_folder.path
        )
        return restored + _replace_months_from_copy(
            backup_df, lake, fragmented, run_time, max_rows_per_file
        )


def is_compaction_in_progress(lake: BillingLake) -> bool:
    """Check whether a compaction has started overwriting months but not yet published them all."""
    return bool(lake.folder.read_json(_RECOVERY_FILE))


def find_fragmented_months(lake: BillingLake, max_rows_per_file: int) -> list[Manifest]:
    """Return the manifests of months with too many files or a file over the row limit."""
    manifests = [
        manifest for manifest in lake.manifests().values() if not manifest.retracted
    ]

    def has_too_many_files(manifest: Manifest) -> bool:
        min_files = _min_file_count(manifest, max_rows_per_file)
        return len(manifest.contents.paths) > (1 if min_files == 1 else 2 * min_files)

    to_inspect = [
        manifest
        for manifest in manifests
        if manifest.contents.row_count > max_rows_per_file
        and not has_too_many_files(manifest)
    ]
    oversized_months = _find_months_with_oversized_files(
        lake, to_inspect, max_rows_per_file
    )
    return [
        m
        for m in manifests
        if has_too_many_files(m) or m.contents.month in oversized_months
    ]


def _manifest_lists_all_files(lake: BillingLake, manifest: Manifest) -> bool:
    listed_files = {path.rpartition("/")[2] for path in manifest.contents.paths}
    unlisted_files = (
        set(lake.month_folder(manifest.contents.month).data_files()) - listed_files
    )
    if unlisted_files:
        log.warning(
            "%s is not compacted: %d files are unpublished",
            manifest.period,
            len(unlisted_files),
        )
    return not unlisted_files


def _min_file_count(manifest: Manifest, max_rows_per_file: int) -> int:
    return max(1, ceil(manifest.contents.row_count / max_rows_per_file))


def _find_months_with_oversized_files(
    lake: BillingLake, manifests: Sequence[Manifest], max_rows_per_file: int
) -> set[date]:
    if not manifests:
        return set()
    file_stats_df = lake.file_statistics(
        [path for manifest in manifests for path in manifest.contents.paths]
    )
    months_df = (
        file_stats_df.filter(col("row_count") > max_rows_per_file)
        .select(*MONTH_COLUMNS)
        .distinct()
    )
    return {date(int(year), int(month), 1) for year, month in months_df.collect()}


def _restore_interrupted(
    lake: BillingLake, run_time: datetime, max_rows_per_file: int
) -> list[Manifest]:
    recovery = lake.folder.read_json(_RECOVERY_FILE)
    if not recovery:
        return []
    backup_manifests = map(Manifest.from_json, recovery["manifests"])
    to_restore = [
        manifest
        for manifest in backup_manifests
        if lake.manifest(manifest.contents.month) is None
    ]
    backup_df = lake.spark.read.parquet(recovery["copy"])
    return _replace_months_from_copy(
        backup_df, lake, to_restore, run_time, max_rows_per_file
    )


def _replace_months_from_copy(
    backup_df: DataFrame,
    lake: BillingLake,
    manifests: Sequence[Manifest],
    run_time: datetime,
    max_rows_per_file: int,
) -> list[Manifest]:
    previous_manifests = {manifest.contents.month: manifest for manifest in manifests}
    if previous_manifests:
        repartitioned_df = _repartition_for_output_files(
            backup_df, manifests, max_rows_per_file
        )
        lake.replace_months(repartitioned_df, max_rows_per_file)
    published = [
        lake.publish(
            contents, run_time, previous_manifests[contents.month].lookback_days
        )
        for contents in lake.measure(
            [lake.month_folder(month).path for month in previous_manifests]
        )
    ]
    lake.folder.write_json(_RECOVERY_FILE, {})
    return published


def _repartition_for_output_files(
    backup_df: DataFrame, manifests: Sequence[Manifest], max_rows_per_file: int
) -> DataFrame:
    """Repartition each month evenly, with one task per required output file.

    Rows are hashed by their file name and row index in the backup, which is deterministic across
    task retries and also distributes duplicate rows. A task that slightly exceeds the row limit
    writes a second file.
    """
    file_counts = {
        manifest.period: _min_file_count(manifest, max_rows_per_file)
        for manifest in manifests
    }
    *task_offsets, task_count = accumulate(file_counts.values(), initial=0)
    task_offset = constant_map(dict(zip(file_counts, task_offsets, strict=True)))[
        partition_billing_period()
    ]
    month_task_count = constant_map(file_counts)[partition_billing_period()]
    position_hash = F.hash("_metadata.file_name", "_metadata.row_index")
    return (
        backup_df.filter(partition_billing_period().isin(*file_counts))
        .withColumn("_task", task_offset + pmod(position_hash, month_task_count))
        .repartitionById(task_count, "_task")
        .drop("_task")
    )
