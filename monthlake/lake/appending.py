"""Idempotent appends to billing month partitions."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from monthlake.lake.compaction import is_compaction_in_progress
from monthlake.storage.billing_lake import (
    MONTH_COLUMNS,
    BillingLake,
    IncompleteLakeError,
    rebalance_by_month,
)
from monthlake.storage.manifest import Manifest
from monthlake.storage.writes import add_files

# Records the prefix and staging path of the last fully staged batch.
_STAGED_FILE = "_last_batch.json"


def append_batch(
    lake: BillingLake, batch_df: DataFrame, prefix: str, lookback_days: int
) -> list[Manifest]:
    """Append a batch exactly once, regardless of where or how often previous attempts failed.

    The batch's file names start with ``prefix``. A month whose manifest lists such a file is
    already committed. Files are only moved into a partition once the entire batch is staged, so a
    retry resumes from the same staging folder and never mixes files from different attempts.

    Raises:
        IncompleteLakeError: A month has existing unpublished rows, which a manifest listing only
            this batch would hide.
    """
    if is_compaction_in_progress(lake):
        raise IncompleteLakeError(
            f"the compaction of {lake.folder.path} has to be finished first"
        )
    lake.require_all_folders()
    last_batch = lake.folder.read_json(_STAGED_FILE)
    if last_batch.get("prefix") == prefix:
        return _commit_staged_files(
            lake, BillingLake(lake.spark, last_batch["stage"]), prefix, lookback_days
        )
    with lake.folder.staging() as staging_folder:
        add_files(rebalance_by_month(batch_df), staging_folder.path, MONTH_COLUMNS)
        lake.folder.write_json(
            _STAGED_FILE, {"prefix": prefix, "stage": staging_folder.path}
        )
        return _commit_staged_files(
            lake, BillingLake(lake.spark, staging_folder.path), prefix, lookback_days
        )


def get_last_batch_prefix(lake: BillingLake) -> str:
    """Return the prefix of the last staged batch, committed or not, or an empty string if none."""
    return lake.folder.read_json(_STAGED_FILE).get("prefix", "")


def _commit_staged_files(
    lake: BillingLake, staging_lake: BillingLake, prefix: str, lookback_days: int
) -> list[Manifest]:
    """Move staged files into their month partitions, then add them to the manifests."""
    manifests = {month: lake.manifest(month) for month in staging_lake.months()}
    added_paths, published = [], []
    for month, manifest in manifests.items():
        if manifest and _contains_batch(manifest, prefix):
            continue
        folder = lake.month_folder(month)
        if not manifest and folder.data_files() != folder.data_files(prefix):
            raise IncompleteLakeError(
                f"{folder.path} has earlier files but no manifest to extend"
            )
        staging_lake.month_folder(month).move_data_files(folder, prefix)
        added_paths += [f"{folder.path}/{name}" for name in folder.data_files(prefix)]
    for contents in lake.measure(added_paths):
        previous_manifest = manifests[contents.month]
        merged_contents = (
            previous_manifest.contents.plus(contents) if previous_manifest else contents
        )
        published.append(
            lake.publish(merged_contents, datetime.now(timezone.utc), lookback_days)
        )
    return published


def _contains_batch(manifest: Manifest, prefix: str) -> bool:
    return any(f"/{prefix}" in path for path in manifest.contents.paths)
