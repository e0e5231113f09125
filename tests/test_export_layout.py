"""Tests for the shuffle behavior and output file layout of billing exports."""

from collections import namedtuple
from datetime import date

import pyarrow.parquet as pq
import pytest

from monthlake.export import WHOLE_HISTORY, export_billing
from monthlake.export.billing import write_months
from monthlake.session import settings
from monthlake.storage import billing_lake
from tests.faults import crash_at
from tests.rows import create_arrow_table, read_files, make_usage_row, values

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each source file is read by its own task, and about 50 billing rows fill a partition.
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.files.maxPartitionBytes": "1m",
}

Write = namedtuple("Write", "plan open_files")


def records(usage_date, count):
    return [
        make_usage_row(f"{usage_date}/{index}", usage_date) for index in range(count)
    ]


def get_row_and_file_counts(result):
    return {
        m.period: (m.contents.row_count, len(m.contents.paths))
        for m in result.published
    }


@pytest.fixture
def source(spark, tmp_path_factory):
    def create_source_df(*rows_per_file):
        folder = tmp_path_factory.mktemp("usage")
        for index, rows in enumerate(rows_per_file):
            pq.write_table(
                create_arrow_table("billing_usage", rows), folder / f"{index}.parquet"
            )
        return spark.read.parquet(str(folder))

    with settings(spark, SMALL_PARTITIONS_CONF):
        yield create_source_df


@pytest.fixture
def writes(spark, monkeypatch, capsys):
    captured_writes = []
    replace_partitions = billing_lake.replace_partitions

    def spy_replace_partitions(df, *args):
        df.explain()
        captured_writes.append(
            Write(capsys.readouterr().out, int(spark.conf.get(MAX_WRITERS_SETTING)))
        )
        replace_partitions(df, *args)

    monkeypatch.setattr(billing_lake, "replace_partitions", spy_replace_partitions)
    return captured_writes


def test_interrupted_run_and_restart_do_not_shuffle_clustered_months(
    config, lake, source, writes
):
    usage_df = source(
        records("2025-05-01", 90), records("2025-05-31", 60) + records("2025-06-01", 70)
    )

    write_months(usage_df, lake, config)
    result = export_billing(usage_df, config)

    assert len(writes) == 2
    for write in writes:
        assert "Exchange" not in write.plan and write.plan.count("FileScan") == 1
        assert write.open_files > 2
    assert get_row_and_file_counts(result) == {"2025-05": (150, 2), "2025-06": (70, 1)}
    assert values(lake.read_folders()) == values(usage_df)


def test_daily_run_overwrites_open_and_corrected_months_without_shuffle(
    config, lake, source, writes
):
    closed_month_rows = records("2025-01-31", 120) + records("2025-03-01", 60)
    export_billing(
        source(closed_month_rows, records("2025-05-01", 60)),
        config,
        cutoff=WHOLE_HISTORY,
    )
    march_path = lake.month_folder(date(2025, 3, 1)).path
    march_before = read_files(march_path)
    late_rows = [
        make_usage_row("fix", "2025-01-02", "2025-06-08"),
        make_usage_row("missed", "2025-03-02"),
    ]

    result = export_billing(
        source(closed_month_rows, records("2025-05-01", 80) + late_rows), config
    )

    assert ["Exchange" in write.plan for write in writes] == [False, False]
    assert get_row_and_file_counts(result) == {"2025-01": (121, 2), "2025-05": (80, 1)}
    assert (read_files(march_path), lake.read_folders().count()) == (march_before, 261)


def test_fragmented_months_are_compacted_in_one_scan(config, source, writes):
    usage_df = source(*[records("2025-05-31", 3) + records("2025-06-01", 2)] * 3)

    assert get_row_and_file_counts(export_billing(usage_df, config)) == {
        "2025-05": (9, 1),
        "2025-06": (6, 1),
    }
    assert [(write.plan.count("FileScan"), write.open_files) for write in writes] == [
        (1, 0)
    ]


def test_edge_case_rows_are_exported_consistently_with_and_without_shuffle(
    config, lake, source
):
    large_month_rows = (
        records("2024-02-01", 40)
        + records("2024-02-29", 40)
        + records("9999-12-31", 70)
    )
    small_month_rows = records("2024-01-31", 1) + [make_usage_row(None, "2024-03-01")]
    usage_df = source(
        *[large_month_rows + small_month_rows + records(None, 80)] * 2, []
    )

    result = export_billing(usage_df, config, cutoff=WHOLE_HISTORY)

    assert get_row_and_file_counts(result) == {
        "2024-01": (2, 1),
        "2024-02": (160, 2),
        "2024-03": (2, 1),
        "9999-12": (140, 2),
    }
    stored_rows = lake.read().select(*usage_df.columns).collect()
    assert sorted(stored_rows, key=str) == sorted(
        usage_df.dropna(subset="usage_date").collect(), key=str
    )


def test_empty_source_writes_no_partitions(config, lake, source):
    assert (export_billing(source([]), config).published, lake.months()) == ((), [])


def test_failed_write_restores_session_config(spark, config, source):
    with crash_at(billing_lake, "replace_partitions"):
        export_billing(source(records("2025-06-01", 90)), config)
    assert spark.conf.get(MAX_WRITERS_SETTING, None) is None
