"""Tests for billing exports into lakes left by completed or interrupted runs."""

import json
import shutil
import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5, when

from monthlake.export import (
    WHOLE_HISTORY,
    export_billing,
    export_live_billing,
    export_snapshot,
)
from monthlake.export.billing import publish_months, write_months
from monthlake.export.queries import billing_month_manifests
from monthlake.lake.reading import materialize_with_retry
from monthlake.session import settings
from monthlake.sources import read_table
from monthlake.sql_files import load_sql
from monthlake.storage import billing_lake
from monthlake.storage.billing_lake import (
    BillingLake,
    IncompleteLakeError,
    rebalance_by_month,
)
from monthlake.storage.folders import Folder
from tests.comparison import assert_matches_sql
from tests.faults import crash_at
from tests.rows import (
    create_arrow_table,
    parse_utc,
    delete_files,
    read_files,
    create_usage_df,
    make_usage_row,
    values,
)

JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE = (
    date(2025, month, 1) for month in range(1, 7)
)

USAGE_HISTORY = [
    make_usage_row("jan", "2025-01-31"),
    make_usage_row("mar", "2025-03-01"),
    make_usage_row("may", "2025-05-01"),
    make_usage_row("jun", "2025-06-03"),
]


def get_manifest_months(manifests):
    return [manifest.contents.month for manifest in manifests]


@pytest.fixture
def filled(spark, config):
    return export_billing(
        create_usage_df(spark, *USAGE_HISTORY), config, cutoff=WHOLE_HISTORY
    )


def test_first_run_writes_expected_layout_and_manifest(spark, config):
    rows = [
        *USAGE_HISTORY,
        USAGE_HISTORY[3],
        make_usage_row("later", "2025-06-09"),
        make_usage_row("undated", None),
    ]

    result = export_billing(create_usage_df(spark, *rows), config)

    assert (get_manifest_months(result.published), result.row_count) == ([MAY, JUNE], 4)
    root = Path(config.target, "org=1/cloud=aws/source=system_tables")
    folder = root / "table=billing_usage/year=2025/month=06"
    manifest = json.loads((folder / "manifest.json").read_text())
    assert uuid.UUID(manifest.pop("assemblyId")).version == 4
    paths = [str(path) for path in folder.glob("*.parquet")]
    assert manifest == {
        "billing_period": "2025-06",
        "table": "billing_usage",
        "run_ts": "2025-06-15T18:00:00Z",
        "lookback_days": 3,
        "date_range": {"from": "2025-06-03", "to": "2025-06-09"},
        "row_count": 3,
        "dataFiles": [{"month": "2025-06", "paths": paths, "row_count": 3}],
    }


def test_manifests_match_source_data(spark, tables):
    manifests_df = billing_month_manifests(spark, tables)
    contents_df = manifests_df.drop("assembly_id", "file_count")
    assert_matches_sql(contents_df, load_sql()["manifest_contents"], tables)
    assert len(set(values(manifests_df, "assembly_id"))) == manifests_df.count()
    assert set(values(manifests_df, "file_count")) <= {1}


def test_only_open_and_corrected_months_are_rewritten(spark, config, lake, filled):
    march_before = read_files(lake.month_folder(MARCH).path)
    late_rows = [
        make_usage_row("fix", "2025-01-02", "2025-06-08"),
        make_usage_row("old", "2025-03-02", "2025-06-07"),
    ]

    result = export_billing(create_usage_df(spark, *USAGE_HISTORY, *late_rows), config)

    assert get_manifest_months(result.published) == [JANUARY, MAY, JUNE]
    assert not {m.assembly_id for m in result.published} & {
        m.assembly_id for m in filled.published
    }
    assert read_files(lake.month_folder(MARCH).path) == march_before
    assert values(lake.read_folders()) == ["fix", "jan", "jun", "mar", "may"]


def test_run_after_outage_resumes_from_watermark(spark, config, lake):
    export_billing(
        create_usage_df(spark, USAGE_HISTORY[0]), config, cutoff=WHOLE_HISTORY
    )
    for invalid_partition in (
        "year=2025/month=13",
        "year=soon/month=06",
        "_temporary/year=2025/month=06",
    ):
        Path(lake.folder.path, invalid_partition).mkdir(parents=True)

    result = export_billing(create_usage_df(spark, *USAGE_HISTORY), config)

    assert result.cutoff.mode == "watermark(2025-01-01)"
    assert values(lake.read()) == ["jan", "jun", "mar", "may"]


def test_emptied_month_is_retracted_once_and_can_be_republished(
    spark, config, lake, filled
):
    remaining_df = create_usage_df(spark, USAGE_HISTORY[0], USAGE_HISTORY[3])

    (tombstone,) = export_billing(remaining_df, config).retracted

    stored_manifest = json.loads(lake.month_folder(MAY).read_text("manifest.json"))
    assert (stored_manifest["row_count"], stored_manifest["dataFiles"]) == (0, [])
    assert stored_manifest["date_range"] == {"from": "2025-05-01", "to": "2025-05-01"}
    assert values(lake.read()) == ["jan", "jun", "mar"]
    assert not export_billing(remaining_df, config).retracted
    assert lake.manifest(MAY) == tombstone
    export_billing(create_usage_df(spark, *USAGE_HISTORY), config)
    assert values(lake.read_folders([MAY])) == ["may"]


def test_months_are_published_even_if_write_leaves_stale_manifests(
    spark, config, lake, filled, monkeypatch
):
    replace_months = BillingLake.replace_months

    def replace_only_data(*args):
        replace_months(*args)
        for old_manifest in filled.published:
            lake.month_folder(old_manifest.contents.month).write_text(
                "manifest.json", old_manifest.to_json()
            )

    monkeypatch.setattr(BillingLake, "replace_months", replace_only_data)
    result = export_billing(create_usage_df(spark, *USAGE_HISTORY), config)

    assert (get_manifest_months(result.published), result.retracted) == (
        [MAY, JUNE],
        (),
    )


def test_interrupted_run_leaves_no_manifest_for_rewritten_months(
    spark, config, lake, filled
):
    with crash_at(BillingLake, "publish"):
        export_billing(create_usage_df(spark, *USAGE_HISTORY), config)
    assert list(lake.manifests()) == [JANUARY, MARCH]


def test_reading_lake_with_unpublished_month_raises(spark, config, lake, filled):
    write_result = write_months(create_usage_df(spark, *USAGE_HISTORY), lake, config)
    with pytest.raises(IncompleteLakeError, match="month=05"):
        read_table(spark, config.root, "billing_usage")
    publish_months(write_result, lake, config)
    assert read_table(spark, config.root, "billing_usage").count() == len(USAGE_HISTORY)


def test_delayed_restart_applies_corrections_from_interrupted_run(
    spark, config, lake, filled
):
    usage_df = create_usage_df(
        spark, *USAGE_HISTORY, make_usage_row("fix", "2025-01-02", "2025-06-08")
    )
    with crash_at(BillingLake, "replace_months"):
        export_billing(usage_df, config)

    export_billing(usage_df, replace(config, run_time=parse_utc("2025-07-20")))

    assert values(lake.read()) == ["fix", "jan", "jun", "mar", "may"]


def test_restart_recovers_from_crash_between_partition_swaps(spark, config, lake):
    export_billing(
        create_usage_df(spark, USAGE_HISTORY[0]), config, cutoff=WHOLE_HISTORY
    )
    usage_df = create_usage_df(
        spark, *USAGE_HISTORY, make_usage_row("rest of jan", "2025-01-31", "2025-02-01")
    )
    with crash_at(BillingLake, "replace_months"):
        export_billing(usage_df, config)
    lake.replace_months(rebalance_by_month(create_usage_df(spark, USAGE_HISTORY[3])))

    assert export_billing(usage_df, config).cutoff.start == JANUARY
    assert values(lake.read()) == values(usage_df)
    assert export_billing(usage_df, config).cutoff.start == MAY


def test_closed_month_with_corrupt_manifest_is_reexported(spark, config, lake, filled):
    # A synthetic, deliberately corrupted manifest.
    lake.month_folder(MARCH).write_text("manifest.json", "{")
    assert MARCH in get_manifest_months(
        export_billing(create_usage_df(spark, *USAGE_HISTORY), config).published
    )


def test_orphaned_files_are_not_published_without_source_rows(
    spark, config, lake, filled
):
    for month in (MARCH, MAY):
        delete_files(lake.month_folder(month).path, "manifest.json")

    result = export_billing(create_usage_df(spark, USAGE_HISTORY[3]), config)

    assert (
        get_manifest_months(result.published),
        get_manifest_months(result.retracted),
    ) == ([JUNE], [MAY])
    assert lake.manifest(MARCH) is None


def test_manifest_matches_written_files_after_source_changes(
    spark, config, lake, tmp_path
):
    source_path = tmp_path / "usage.parquet"
    pq.write_table(create_arrow_table("billing_usage", USAGE_HISTORY), source_path)
    write_result = write_months(spark.read.parquet(str(source_path)), lake, config)
    pq.write_table(
        create_arrow_table("billing_usage", [USAGE_HISTORY[3]] * 5), source_path
    )

    result = publish_months(write_result, lake, config)

    assert (result.row_count, result.retracted) == (2, ())
    assert values(lake.read()) == ["jun", "may"]


def test_read_merges_schemas_across_months(spark, config, lake):
    fields = {
        "usage_type": "TIME",
        "usage_metadata": {"cluster_id": "c", "node_type": "n"},
    }
    old_df = create_usage_df(spark, make_usage_row("old", "2025-01-01", **fields)).drop(
        "usage_type"
    )
    old_df = old_df.withColumn(
        "usage_metadata", col("usage_metadata").dropFields("node_type")
    )
    export_billing(old_df, config, cutoff=WHOLE_HISTORY)
    new_df = create_usage_df(spark, make_usage_row("new", "2025-06-01", **fields))
    export_billing(new_df, replace(config, backfill_months=1))

    for stored_df in (lake.read(), read_table(spark, config.root, "billing_usage")):
        actual_df = stored_df.select(
            "usage_type", "usage_metadata.node_type", "usage_metadata.cluster_id"
        )
        assert set(actual_df.collect()) == {(None, None, "c"), ("TIME", "n", "c")}


def test_large_month_is_written_by_several_tasks(spark, config, lake):
    usage_df = spark.range(40_000, numPartitions=8).select(
        md5(col("id").cast("string")).alias("record_id"), lit(JUNE).alias("usage_date")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        (manifest,) = export_billing(usage_df, config).published
    assert len(manifest.contents.paths) > 1
    assert manifest.contents.row_count == lake.read().count() == 40_000


def test_small_month_is_compacted_to_one_file_despite_skew(spark, config):
    usage_df = spark.range(1_100_000, numPartitions=16).withColumn(
        "usage_date", when(col("id") % 1000 == 0, lit(MAY)).otherwise(lit(JUNE))
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m"}):
        small_month, large_month = (
            manifest.contents for manifest in export_billing(usage_df, config).published
        )
    assert (len(small_month.paths), small_month.row_count, large_month.row_count) == (
        1,
        1100,
        1_098_900,
    )
    assert 1 < len(large_month.paths) < 16


def test_daily_run_lists_files_only_in_months_being_exported(
    spark, config, filled, monkeypatch
):
    listed_partitions = set()
    data_files = Folder.data_files

    def spy_data_files(folder, *args):
        listed_partitions.add(folder.path.rpartition("/")[2])
        return data_files(folder, *args)

    monkeypatch.setattr(Folder, "data_files", spy_data_files)
    export_billing(create_usage_df(spark, *USAGE_HISTORY), config)
    assert listed_partitions == {"month=05", "month=06"}


def test_source_is_reopened_when_its_files_are_overwritten(
    spark, config, lake, tmp_path
):
    source_path = str(tmp_path / "usage")
    pending_batches = [USAGE_HISTORY]
    create_usage_df(spark, USAGE_HISTORY[2]).write.parquet(source_path)

    def open_then_overwrite_source():
        source_df = spark.read.parquet(source_path)
        if pending_batches:
            create_usage_df(spark, *pending_batches.pop()).write.parquet(
                source_path, mode="overwrite"
            )
        return source_df

    export_live_billing(spark, lambda _: open_then_overwrite_source(), config)
    assert values(lake.read()) == ["jun", "may"]
    pending_batches.append(USAGE_HISTORY[:3])
    assert export_snapshot(open_then_overwrite_source, "copy", config) == 3


def test_report_retries_after_concurrent_export(spark, config, filled):
    pending_exports = [
        create_usage_df(spark, *USAGE_HISTORY, make_usage_row("new", "2025-06-14"))
    ]

    def plan_read_then_export():
        usage_df = read_table(spark, config.root, "billing_usage")
        if pending_exports:
            export_billing(pending_exports.pop(), config)
        return usage_df

    report_df = materialize_with_retry(plan_read_then_export, config.retry)
    assert values(report_df) == ["jan", "jun", "mar", "may", "new"]


def test_partition_lost_during_swap_fails_reads_until_next_run(
    spark, config, lake, filled
):
    with crash_at(billing_lake, "replace_partitions"):
        export_billing(create_usage_df(spark, *USAGE_HISTORY), config)
    shutil.rmtree(lake.month_folder(MAY).path)

    with pytest.raises(IncompleteLakeError, match="month=05"):
        read_table(spark, config.root, "billing_usage")
    assert get_manifest_months(
        export_billing(create_usage_df(spark, USAGE_HISTORY[3]), config).retracted
    ) == [MAY]
    assert values(read_table(spark, config.root, "billing_usage")) == [
        "jan",
        "jun",
        "mar",
    ]


def test_correction_does_not_overwrite_month_outside_retention(
    spark, config, lake, filled
):
    usage_df = create_usage_df(
        spark, *USAGE_HISTORY[2:], make_usage_row("fix", "2025-01-02", "2025-06-14")
    )
    export_billing(usage_df, replace(config, retained_from=MAY, backfill_months=12))
    assert values(lake.read()) == ["jan", "jun", "mar", "may"]
