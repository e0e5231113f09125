"""Tests for billing lake reconciliation, repair and compaction."""

import shutil
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from monthlake.export import WHOLE_HISTORY, export_billing
from monthlake.lake.appending import append_batch
from monthlake.lake.compaction import compact
from monthlake.lake.reconcile import (
    find_drifted_months,
    find_missing_records,
    reconcile_months,
)
from monthlake.lake.repair import repair_drift
from monthlake.storage.billing_lake import BillingLake, IncompleteLakeError
from monthlake.storage.manifest import MonthContents
from tests.faults import crash_at
from tests.rows import delete_files, read_files, create_usage_df, make_usage_row, values

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2025, month, 1) for month in range(1, 6))


def test_reconciliation_classifies_each_inconsistency(spark, config, lake):
    rows = [make_usage_row(str(month), f"2025-0{month}-10") for month in range(1, 6)]
    export_billing(create_usage_df(spark, *rows), config, cutoff=WHOLE_HISTORY)
    delete_files(lake.month_folder(JANUARY).path, "*.parquet")
    # Deliberately truncate the manifest to simulate corruption.
    lake.month_folder(FEBRUARY).write_text(
        "manifest.json", lake.manifest(FEBRUARY).to_json()[:-1]
    )
    (march_file,) = lake.manifest(MARCH).contents.paths
    shutil.copy(march_file, f"{lake.month_folder(MARCH).path}/copy.parquet")
    lake.publish(MonthContents.empty(APRIL), config.run_time, config.lookback)

    assert sorted(reconcile_months(lake).collect()) == [
        ("2025-01", 1, 0, "no_data"),
        ("2025-02", None, 1, "no_manifest"),
        ("2025-03", 1, 2, "mismatch"),
        ("2025-04", 0, 1, "retracted"),
        ("2025-05", 1, 1, "ok"),
    ]


def test_missing_records_outside_lookback_are_reported_once(spark, config, lake):
    late_row = make_usage_row("missed", "2025-01-10", "2025-06-07")
    usage_df = create_usage_df(
        spark,
        late_row,
        late_row,
        make_usage_row("new", "2025-06-01"),
        make_usage_row("x", None),
    )
    assert values(find_missing_records(usage_df, lake)) == ["missed", "new"]
    export_billing(usage_df, config)
    assert values(find_missing_records(usage_df, lake)) == ["missed"]


@pytest.fixture
def closed(spark, config):
    """Export two rows per month for January to April and return them keyed by record ID."""
    rows_by_id = {
        record_id: make_usage_row(record_id, f"2025-0{record_id[0]}-10")
        for record_id in "1a 1b 2a 2b 3a 3b 4a 4b".split()
    }
    export_billing(
        create_usage_df(spark, *rows_by_id.values()), config, cutoff=WHOLE_HISTORY
    )
    return rows_by_id


def test_repair_updates_only_drifted_months(spark, config, lake, closed):
    january_files = read_files(lake.month_folder(JANUARY).path)
    source_rows = [closed[record_id] for record_id in "1a 1b 2a 4a 4b 4b".split()]
    usage_df = create_usage_df(
        spark,
        *source_rows,
        make_usage_row("2c", "2025-02-10"),
        make_usage_row("undated", None),
    )

    result = repair_drift(usage_df, replace(config, retained_from=JANUARY))

    assert [manifest.period for manifest in result.published] == ["2025-02", "2025-04"]
    assert [manifest.period for manifest in result.retracted] == ["2025-03"]
    assert values(lake.read()) == "1a 1b 2a 2c 4a 4b 4b".split()
    assert read_files(lake.month_folder(JANUARY).path) == january_files
    assert find_drifted_months(usage_df, lake).isEmpty()


@pytest.mark.parametrize(
    ("remaining", "retained_from"), [("2b 3a 3b 4a 4b", MARCH), ("", MAY)]
)
def test_repair_preserves_records_past_source_retention(
    spark, config, lake, closed, remaining, retained_from
):
    usage_df = create_usage_df(
        spark, *[closed[record_id] for record_id in remaining.split()]
    )
    assert not repair_drift(
        usage_df, replace(config, retained_from=retained_from)
    ).published
    assert values(lake.read()) == list(closed)


@pytest.mark.parametrize("dies", [False, True])
def test_repair_adds_late_correction_to_expired_month(
    spark, config, lake, closed, dies
):
    late_row = make_usage_row("1c", "2025-01-20", "2025-06-01")
    usage_df = create_usage_df(
        spark, closed["1b"], late_row, closed["4a"], closed["4b"]
    )
    retention_config = replace(config, retained_from=APRIL)
    if dies:
        with crash_at(BillingLake, "publish"):
            repair_drift(usage_df, retention_config)

    assert not repair_drift(usage_df, retention_config).retracted
    assert values(lake.read()) == values(lake.read_folders()) == sorted([*closed, "1c"])


def test_daily_export_completes_retraction_after_interrupted_repair(
    spark, config, lake, closed
):
    usage_df = create_usage_df(
        spark, *[row for record_id, row in closed.items() if record_id[0] != "2"]
    )
    with crash_at(BillingLake, "publish"):
        repair_drift(usage_df, replace(config, retained_from=JANUARY))
    assert [
        manifest.period for manifest in export_billing(usage_df, config).retracted
    ] == ["2025-02"]


def test_daily_export_completes_interrupted_repair(spark, config, lake, closed):
    usage_df = create_usage_df(
        spark, *closed.values(), make_usage_row("2c", "2025-02-10")
    )
    with crash_at(BillingLake, "replace_months"):
        repair_drift(usage_df, replace(config, retained_from=JANUARY))
    assert export_billing(usage_df, config).cutoff.start == APRIL
    assert values(lake.read()) == values(usage_df)


@pytest.fixture
def fragmented(spark, lake):
    """Write one file for January and three each for February (small) and March (large)."""
    for batch_id in range(3):
        rows = [
            make_usage_row(f"feb-{batch_id}", "2025-02-01"),
            *[make_usage_row("copy", "2025-03-01")] * 50,
        ]
        rows += [make_usage_row("jan", "2025-01-01")] * (batch_id == 0)
        append_batch(lake, create_usage_df(spark, *rows), f"batch-{batch_id}-", 3)
    return values(lake.read())


def test_compaction_limits_file_size_and_preserves_rows(config, lake, fragmented):
    january_files = read_files(lake.month_folder(JANUARY).path)
    schema = lake.read().dtypes

    february_manifest, march_manifest = compact(
        lake, config.run_time, max_rows_per_file=40
    )

    assert values(lake.read()) == values(lake.read_folders()) == fragmented
    assert lake.read().dtypes == schema
    assert read_files(lake.month_folder(JANUARY).path) == january_files
    assert len(february_manifest.contents.paths) == 1
    row_counts = [
        pq.read_metadata(path).num_rows for path in march_manifest.contents.paths
    ]
    assert max(row_counts) <= 40 and len(row_counts) <= 8
    assert compact(lake, config.run_time, max_rows_per_file=40) == []


def test_compaction_skips_month_with_uncommitted_stream_files(
    spark, config, lake, fragmented
):
    late_df = create_usage_df(spark, make_usage_row("late", "2025-02-02"))
    with crash_at(BillingLake, "publish"):
        append_batch(lake, late_df, "batch-3-", 3)

    compacted_manifests = compact(lake, config.run_time)
    append_batch(lake, late_df, "batch-3-", 3)

    assert values(lake.read()) == [*fragmented, "late"]
    assert [manifest.period for manifest in compacted_manifests] == ["2025-03"]


def test_compaction_crash_before_swap_leaves_lake_readable(config, lake, fragmented):
    with crash_at(BillingLake, "replace_months"):
        compact(lake, config.run_time)
    assert values(lake.read()) == fragmented
    assert len(compact(lake, config.run_time)) == 2


def test_compaction_retry_restores_missing_partition(config, lake, fragmented):
    with crash_at(BillingLake, "publish"):
        compact(lake, config.run_time)
    delete_files(lake.month_folder(MARCH).path)

    compact(lake, config.run_time)

    assert values(lake.read()) == fragmented
    assert [len(manifest.contents.paths) for manifest in lake.manifests().values()] == [
        1,
        1,
        1,
    ]


def test_append_fails_until_compaction_restores_missing_partition(
    spark, config, lake, fragmented
):
    with crash_at(BillingLake, "publish"):
        compact(lake, config.run_time)
    delete_files(lake.month_folder(MARCH).path)
    late_df = create_usage_df(spark, make_usage_row("late", "2025-03-02"))

    with pytest.raises(IncompleteLakeError, match="compaction"):
        append_batch(lake, late_df, "batch-3-", 3)
    compact(lake, config.run_time)
    append_batch(lake, late_df, "batch-3-", 3)

    assert values(lake.read()) == [*fragmented, "late"]
