"""Streaming tests for late data, duplicate records, restarts and batch replay."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from monthlake.compute.statements import filter_warehouse_statements
from monthlake.lake.appending import append_batch
from monthlake.storage.billing_lake import BillingLake, IncompleteLakeError
from monthlake.storage.folders import Folder
from monthlake.streaming import billing, bursts, cost, utilization, warehouse_state
from monthlake.streaming.runner import StreamOptions, read_file_stream
from tests.faults import crash_at
from tests.rows import (
    create_arrow_table,
    parse_utc,
    create_system_table_df,
    delete_files,
    make_price_row,
    read_files,
    create_usage_df,
    make_usage_row,
    values,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes an input file, runs the stream and replays the batch once.

    The replay adds a trailing slash to the checkpoint path, since another script might
    refer to the same location that way.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    options = StreamOptions(str(tmp_path / "progress"))

    def process_and_replay(table_name, rows, start_stream):
        batch_id = len(list(input_dir.iterdir()))
        pq.write_table(
            create_arrow_table(table_name, rows), input_dir / f"{batch_id}.parquet"
        )
        start_stream(
            read_file_stream(spark, str(input_dir), table_name), options
        ).awaitTermination()
        assert Path(options.progress, "commits", str(batch_id)).exists()
        delete_files(f"{options.progress}/commits", f"*{batch_id}*")
        replay_options = StreamOptions(f"{options.progress}/")
        start_stream(
            read_file_stream(spark, str(input_dir), table_name), replay_options
        ).awaitTermination()

    return process_and_replay


def test_billing_export_updates_only_affected_months(config, lake, deliver):
    def start_stream(stream_df, options):
        return billing.start_billing_export(stream_df, config, options)

    may_row = make_usage_row("may", "2025-05-20")
    june_row = make_usage_row("june", "2025-06-01")
    deliver(
        "billing_usage",
        [may_row, june_row, make_usage_row("undated", None)],
        start_stream,
    )
    manifests_before = lake.manifests()
    deliver(
        "billing_usage",
        [may_row, make_usage_row("late", "2025-05-02", "2025-12-01")],
        start_stream,
    )

    may_manifest, june_manifest = lake.manifests().values()
    assert (
        values(lake.read())
        == values(lake.read_folders())
        == ["june", "late", "may", "may"]
    )
    assert set(values(lake.read(), "region")) == {"us-east-1"}
    assert june_manifest == manifests_before[date(2025, 6, 1)]
    assert may_manifest.assembly_id != manifests_before[date(2025, 5, 1)].assembly_id
    contents = may_manifest.contents
    assert (contents.row_count, contents.date_from.day, contents.date_to.day) == (
        3,
        2,
        20,
    )


@pytest.mark.parametrize(
    "step",
    [
        (Folder, "write_json", 1),
        (Folder, "move", 2),
        (BillingLake, "publish", 1),
        (BillingLake, "publish", 2),
    ],
    ids=lambda step: f"{step[1]}-{step[2]}",
)
def test_append_batch_is_idempotent_after_crash(spark, lake, step):
    usage_df = create_usage_df(
        spark, make_usage_row("a", "2025-05-01"), make_usage_row("b", "2025-06-01")
    )
    append_batch(lake, usage_df, "batch-1-", 3)
    with crash_at(*step):
        append_batch(lake, usage_df, "batch-10-", 3)
    assert lake.read().count() == sum(
        m.contents.row_count for m in lake.manifests().values()
    )

    append_batch(lake, usage_df, "batch-10-", 3)

    assert values(lake.read()) == values(lake.read_folders()) == ["a", "a", "b", "b"]


def test_append_batch_raises_when_existing_data_has_no_manifest(spark, lake):
    usage_df = create_usage_df(spark, make_usage_row("a", "2025-05-01"))
    append_batch(lake, usage_df, "batch-1-", 3)
    delete_files(lake.month_folder(date(2025, 5, 1)).path, "manifest.json")

    with pytest.raises(IncompleteLakeError, match="month=05"):
        append_batch(lake, usage_df, "batch-2-", 3)
    assert not lake.manifests()


def test_daily_cost_deduplicates_redelivered_records(spark, tmp_path, deliver):
    table = cost.daily_cost_table(spark, str(tmp_path / "table"))
    prices_df = create_system_table_df(
        spark, "list_prices", [make_price_row("COMPUTE", "2")]
    )

    def start_stream(stream_df, options):
        return cost.start_daily_cost(stream_df, prices_df, table, options)

    original = make_usage_row("first", "2025-01-10", workspace_id=None)
    retraction = {
        **original,
        "record_id": "undo",
        "usage_quantity": -original["usage_quantity"],
    }
    deliver(
        "billing_usage",
        [original, original, make_usage_row("newer", "2025-06-10")],
        start_stream,
    )
    deliver("billing_usage", [original, retraction], start_stream)

    assert sorted(table.read().drop("month").collect()) == [
        (date(2025, 1, 10), None, "UNKNOWN", 2, 0),
        (date(2025, 6, 10), 1, "UNKNOWN", 1, 2),
    ]


def test_daily_cost_recomputes_only_affected_days_and_adds_one_file_per_month(
    spark, tmp_path, deliver
):
    table = cost.daily_cost_table(spark, str(tmp_path / "table"))

    def make_stream_starter(price):
        prices_df = create_system_table_df(
            spark, "list_prices", [make_price_row("COMPUTE", price)]
        )
        return lambda stream_df, options: cost.start_daily_cost(
            stream_df, prices_df, table, options
        )

    initial_rows = [
        make_usage_row(f"day-{day}", f"2025-06-0{day}") for day in (1, 2, 3)
    ]
    deliver("billing_usage", initial_rows, make_stream_starter("2"))
    deliver(
        "billing_usage", [make_usage_row("undated", None)], make_stream_starter("3")
    )
    deliver(
        "billing_usage",
        [make_usage_row("late", "2025-06-02")],
        make_stream_starter("5"),
    )

    totals_df = table.read().orderBy("usage_date").select("records", "cost")
    assert totals_df.collect() == [(1, 2), (2, 10), (1, 2)]
    assert len(list(Path(table.folder.path, "_seen").rglob("*.parquet"))) == 2


def test_daily_cost_updates_only_affected_months_without_stateful_operators(
    spark, tmp_path
):
    table = cost.daily_cost_table(spark, str(tmp_path / "table"))
    prices_df = create_system_table_df(spark, "list_prices", [])
    input_dir = tmp_path / "inbox"
    options = StreamOptions(str(tmp_path / "progress"))
    input_dir.mkdir()

    def ingest_and_list_june_files(file_stem, *rows):
        pq.write_table(
            create_arrow_table("billing_usage", rows),
            input_dir / f"{file_stem}.parquet",
        )
        usage_df = read_file_stream(spark, str(input_dir), "billing_usage")
        query = cost.start_daily_cost(usage_df, prices_df, table, options)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
        return {path for path in read_files(table.folder.path) if "=2025-06-01" in path}

    late_row = make_usage_row("late", "2020-01-10")
    files_before = ingest_and_list_june_files(
        "first", make_usage_row("june", "2025-06-01"), late_row
    )
    assert (
        files_before
        and ingest_and_list_june_files("copies", *[late_row] * 5000) == files_before
    )
    assert values(table.read(), "records") == [1, 1]


@pytest.mark.parametrize("step", ["merge", "_install"])
def test_rows_marked_seen_before_crash_are_counted_after_restart(
    spark, tmp_path, monkeypatch, step
):
    table = cost.daily_cost_table(spark, str(tmp_path / "table"))
    create_usage_df(spark, make_usage_row("a", "2025-06-01")).write.parquet(
        str(tmp_path / "inbox")
    )

    def run_stream():
        usage_df = read_file_stream(spark, str(tmp_path / "inbox"), "billing_usage")
        prices_df = create_system_table_df(spark, "list_prices", [])
        options = StreamOptions(str(tmp_path / "progress"))
        cost.start_daily_cost(usage_df, prices_df, table, options).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table, step, None)
        run_stream()
    run_stream()
    assert values(table.read(), "records") == [1]


def test_late_sample_updates_three_overlapping_windows(spark, tmp_path, deliver):
    table = utilization.load_window_table(spark, str(tmp_path / "table"))

    def start_stream(stream_df, options):
        return utilization.start_cluster_load(stream_df, table, options)

    def make_sample(start_time, cpu_percent):
        node = {
            "workspace_id": 1,
            "cluster_id": "c",
            "instance_id": "i",
            "cpu_system_percent": 0.0,
        }
        return {
            **node,
            "start_time": parse_utc(start_time),
            "cpu_user_percent": cpu_percent,
        }

    on_time_sample = make_sample("2025-06-09 00:05", 10.0)
    deliver("node_timeline", [on_time_sample], start_stream)
    deliver(
        "node_timeline",
        [on_time_sample, make_sample("2025-06-09 00:04:59", 30.0)],
        start_stream,
    )

    windows_df = (
        table.read().orderBy("window_start").select("samples", "avg_cpu", "max_mem")
    )
    assert windows_df.collect() == [
        (1, 30, None),
        (2, 20, None),
        (2, 20, None),
        (1, 10, None),
    ]


def test_out_of_order_event_does_not_overwrite_newer_state(spark, tmp_path, deliver):
    table = warehouse_state.warehouse_state_table(spark, str(tmp_path / "table"))

    def start_stream(stream_df, options):
        return warehouse_state.start_warehouse_state(stream_df, table, options)

    def make_event(event_type, event_time):
        return {
            "workspace_id": 1,
            "warehouse_id": "w",
            "event_type": event_type,
            "event_time": event_time,
        }

    earlier = parse_utc("2025-06-01")
    later = parse_utc("2025-06-02")
    deliver(
        "warehouse_events",
        [make_event("STOPPED", later), make_event("STARTING", None)],
        start_stream,
    )
    deliver(
        "warehouse_events",
        [make_event("STARTING", earlier), make_event("STOPPING", later)],
        start_stream,
    )

    (state,) = table.read().toArrow().to_pylist()
    assert (state["state"], state["is_up"], state["last_start"]) == (
        "STOPPED",
        False,
        earlier,
    )


def test_late_statement_merges_two_bursts_across_week_boundary(
    spark, tmp_path, deliver
):
    table = bursts.burst_table(spark, str(tmp_path / "table"))

    def start_stream(stream_df, options):
        return bursts.start_bursts(stream_df, table, options)

    def make_statement(offset_minutes):
        start_time = parse_utc("2025-06-09") + timedelta(minutes=offset_minutes)
        return {
            "workspace_id": 1,
            "compute": {"warehouse_id": "w"},
            "start_time": start_time,
        }

    deliver(
        "query_history",
        [make_statement(-10), make_statement(10), make_statement(20.001)],
        start_stream,
    )
    assert values(table.read(), "statements") == [1, 1, 1]
    deliver("query_history", [make_statement(0)], start_stream)
    assert values(table.read(), "statements") == [1, 3]


def test_late_statement_rewrites_only_affected_week_partition(spark, tmp_path):
    table = bursts.burst_table(spark, str(tmp_path / "table"))

    def merge_and_list_files(batch_id, warehouse_id, *day_offsets):
        base_row = {"workspace_id": 1, "compute": {"warehouse_id": warehouse_id}}
        rows = [
            {**base_row, "start_time": parse_utc("2025-04-07") + timedelta(offset)}
            for offset in day_offsets
        ]
        statements_df = filter_warehouse_statements(
            create_system_table_df(spark, "query_history", rows)
        )
        bursts.merge_statements(table, statements_df, 600, {"batch": batch_id})
        return {path for path in read_files(table.folder.path) if "last_week" in path}

    files_before = merge_and_list_files(1, "w", *range(0, 70, 7))
    merge_and_list_files(2, "unrelated", 1)
    files_after = merge_and_list_files(3, "w", 2)

    assert {Path(path).parent.name for path in files_before ^ files_after} == {
        "last_week=2025-04-07"
    }
    assert table.read().count() == 12
