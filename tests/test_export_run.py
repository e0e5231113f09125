"""Tests for snapshot exports and the daily run that orchestrates all tables."""

import json
from dataclasses import replace
from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit, raise_error

from monthlake.export import export_snapshot
from monthlake.export.snapshot import filter_recent_rows
from monthlake.plans import DAILY_PLAN, ExportFailed, run_export
from monthlake.plans.daily import get_plan_for_tables
from monthlake.plans.queries import export_run_daily
from monthlake.plans.summary import SUMMARY_SCHEMA, read_marker
from monthlake.sources import open_source, read_table
from monthlake.storage.billing_lake import BillingLake
from monthlake.storage.layout import table_path
from monthlake.storage.retry import RetryPolicy
from tests.faults import make_rows_failing_once
from tests.rows import parse_utc, create_system_table_df, read_files, values


def make_failing_reader(source, *failing_tables):
    def read(name):
        if name in failing_tables:
            raise OSError("x" * 500)
        return source(name)

    return read


def test_recent_rows_begin_at_utc_midnight(spark):
    event_times = {
        "before": parse_utc("2025-05-15 23:59:59.999999"),
        "on": parse_utc("2025-05-16"),
        "untimed": None,
    }
    rows = [
        {"warehouse_id": name, "event_time": time} for name, time in event_times.items()
    ]
    recent_df = filter_recent_rows(
        create_system_table_df(spark, "warehouse_events", rows),
        "event_time",
        date(2025, 5, 16),
    )
    assert values(recent_df, "warehouse_id") == ["on"]


@pytest.mark.parametrize("kind", ["date", "timestamp_ntz"])
def test_timezone_naive_values_are_treated_as_utc(spark, kind):
    text_col = explode(lit(["2025-05-15 23:59:59", "2025-05-16 00:00:00"])).alias(
        "text"
    )
    df = spark.range(1).select(text_col).withColumn("time", col("text").cast(kind))
    assert values(filter_recent_rows(df, "time", date(2025, 5, 16)), "text") == [
        "2025-05-16 00:00:00"
    ]


def test_empty_snapshot_overwrites_previous_snapshot(spark, config, odd):
    events_df = read_table(spark, odd, "warehouse_events")
    assert export_snapshot(events_df, "warehouse_events", config) == events_df.count()

    future_config = replace(config, run_time=parse_utc("2030-01-01"))
    assert (
        export_snapshot(events_df, "warehouse_events", future_config, "event_time") == 0
    )

    stored_df = open_source(spark, config.root)("warehouse_events")
    assert (stored_df.count(), stored_df.dtypes) == (0, events_df.dtypes)


def test_source_read_failure_preserves_existing_snapshot(spark, config, odd):
    jobs_df = read_table(spark, odd, "jobs")
    export_snapshot(jobs_df, "jobs", config)
    files_before = read_files(config.root)
    failing_df = jobs_df.withColumn("name", raise_error("unreadable").cast("string"))
    with pytest.raises(PySparkException, match="unreadable"):
        export_snapshot(failing_df, "jobs", config)
    assert read_files(config.root) == files_before


def test_snapshot_writes_one_file_per_input_partition(spark, config):
    assert export_snapshot(spark.range(100, numPartitions=3), "jobs", config) == 100
    assert len(list(Path(table_path(config.root, "jobs")).glob("*.parquet"))) == 3
    assert [entry.name for entry in Path(config.root).iterdir()] == ["table=jobs"]


def test_run_restores_session_config(spark, config, odd):
    conf_before = spark.conf.getAll
    run_export(
        spark,
        open_source(spark, odd),
        config,
        get_plan_for_tables("billing_usage", "jobs"),
    )
    assert spark.conf.getAll == conf_before


def test_run_preserves_schemas_and_writes_success_marker(spark, config, odd):
    read_source = open_source(spark, odd)
    read_exported = open_source(spark, config.root)
    assert read_marker(spark, config.root).isEmpty()

    summary = run_export(spark, read_source, config)

    for outcome in summary.outcomes:
        stored_df = read_exported(outcome.table.name)
        assert stored_df.drop("region").dtypes == read_source(outcome.table.name).dtypes
        assert stored_df.count() == outcome.rows > 0
    run_time, summary_json = Path(config.root, "_SUCCESS").read_text().split("\n")
    assert run_time == "2025-06-15T18:00:00Z"
    assert list(json.loads(summary_json)) == SUMMARY_SCHEMA.names
    marker = read_marker(spark, config.root).first()
    assert [entry.table for entry in marker.exported] == [
        table.name for table in DAILY_PLAN
    ]
    assert (marker.status, marker.billing_cutoff) == ("SUCCESS", date(2025, 5, 1))


def test_failed_best_effort_table_is_skipped_and_error_recorded(spark, config, odd):
    source = make_failing_reader(open_source(spark, odd), "pipelines")
    run_export(spark, source, config, get_plan_for_tables("jobs", "pipelines"))
    marker = read_marker(spark, config.root).first()
    assert (marker.status, marker.skipped) == (
        "SUCCESS",
        [("pipelines", "OSError: " + "x" * 120)],
    )


def test_required_table_failure_fails_run_without_blocking_other_tables(
    spark, config, odd
):
    source = open_source(spark, odd)
    plan = get_plan_for_tables("workspaces", "billing_usage")
    run_export(spark, source, replace(config, run_time=parse_utc("2025-06-14")), plan)
    marker_before = Path(config.root, "_SUCCESS").read_text()
    workspace_files = read_files(table_path(config.root, "workspaces"))

    with pytest.raises(ExportFailed, match=r"workspaces \(OSError") as exc_info:
        run_export(spark, make_failing_reader(source, "workspaces"), config, plan)

    summary = exc_info.value.summary
    assert [outcome.status for outcome in summary.outcomes] == ["failed", "ok"]
    assert summary.status == "FAILED"
    assert Path(config.root, "_SUCCESS").read_text() == marker_before
    assert read_files(table_path(config.root, "workspaces")) == workspace_files


def test_billing_listing_failure_does_not_block_other_tables(
    spark, config, odd, monkeypatch
):
    def raise_access_denied(_):
        raise OSError("access denied")

    monkeypatch.setattr(BillingLake, "months", raise_access_denied)
    with pytest.raises(ExportFailed, match="access denied") as exc_info:
        run_export(
            spark,
            open_source(spark, odd),
            config,
            get_plan_for_tables("billing_usage", "jobs"),
        )
    assert [outcome.status for outcome in exc_info.value.summary.outcomes] == [
        "failed",
        "ok",
    ]


def test_task_retries_do_not_duplicate_rows(spark, config, lake):
    flaky_df = make_rows_failing_once(spark, 1000).withColumn(
        "usage_date", lit(date(2025, 6, 1))
    )
    no_retry_config = replace(config, retry=RetryPolicy(attempts=1))

    summary = run_export(
        spark,
        lambda _: flaky_df,
        no_retry_config,
        get_plan_for_tables("billing_usage", "jobs"),
    )

    for outcome in summary.outcomes:
        stored_df = open_source(spark, config.root)(outcome.table.name)
        assert (outcome.rows, values(stored_df, "id")) == (1000, list(range(1000)))
    assert lake.read_folders().count() == 1000


def test_marker_write_failure_only_logs_warning(
    spark, config, odd, monkeypatch, caplog
):
    def raise_read_only(*_):
        raise OSError("read-only")

    monkeypatch.setattr("monthlake.plans.run.write_marker", raise_read_only)
    assert (
        run_export(
            spark, open_source(spark, odd), config, get_plan_for_tables("jobs")
        ).status
        == "SUCCESS"
    )
    assert "read-only" in caplog.text


def test_production_run_uses_current_time_and_requires_metastore_id(
    spark, empty, odd, tmp_path
):
    with pytest.raises(ValueError, match="metastore_id"):
        export_run_daily(spark, empty, str(tmp_path), cloud="azure")
    assert not read_files(tmp_path)
    read_table(spark, odd, "jobs").limit(2).createOrReplaceTempView("scheduled")
    start_time = datetime.now(timezone.utc).replace(microsecond=0)

    outcomes_df = export_run_daily(
        spark,
        empty,
        str(tmp_path),
        metastore_id="aws:home:id",
        catalog_names={"jobs": "scheduled"},
    )

    (marker_path,) = tmp_path.glob("*/*/*/_SUCCESS")
    assert datetime.fromisoformat(marker_path.read_text().split("\n")[0]) >= start_time
    assert values(outcomes_df.filter("row_count > 0"), "table_name") == ["jobs"]


def test_run_reads_tables_from_catalog(spark, config, odd):
    jobs_df = read_table(spark, odd, "jobs")
    pipelines_df = read_table(spark, odd, "pipelines").limit(3)
    jobs_df.createOrReplaceGlobalTempView("jobs")
    pipelines_df.createOrReplaceTempView("data_flows")
    source = open_source(spark, "catalog:global_temp", {"pipelines": "data_flows"})

    summary = run_export(
        spark, source, config, get_plan_for_tables("jobs", "pipelines")
    )

    assert [outcome.rows for outcome in summary.outcomes] == [jobs_df.count(), 3]
