"""Command-line interface with one subcommand per schedulable job."""

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Collection, Sequence
from dataclasses import fields
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from monthlake.catalog import QUERIES
from monthlake.collector import history
from monthlake.collector.sync import (
    get_collected_usage_table,
    reconcile_reader_table,
    sync_months,
)
from monthlake.export import ExportConfig
from monthlake.lake import compaction, contents
from monthlake.lake.reading import materialize_with_retry
from monthlake.lake.reconcile import find_missing_records, reconcile_months
from monthlake.lake.repair import repair_drift
from monthlake.periods import parse_period, run_day
from monthlake.plans import DAILY_PLAN, ExportFailed, run_export
from monthlake.plans.summary import summarize_last_run
from monthlake.sources import open_source, read_table
from monthlake.storage.billing_lake import BillingLake
from monthlake.storage.swaps import IncompleteTableError
from monthlake.streaming.billing import start_billing_export
from monthlake.streaming.bursts import burst_table, start_bursts
from monthlake.streaming.cost import daily_cost_table, start_daily_cost
from monthlake.streaming.runner import StreamOptions, read_file_stream
from monthlake.streaming.utilization import load_window_table, start_cluster_load
from monthlake.streaming.warehouse_state import (
    start_warehouse_state,
    warehouse_state_table,
)

log = logging.getLogger(__name__)

# The source table of each stream.
_STREAM_SOURCE_TABLES = {
    "billing": "billing_usage",
    "daily-cost": "billing_usage",
    "cluster-load": "node_timeline",
    "warehouse-state": "warehouse_events",
    "bursts": "query_history",
}

# Views that ``inspect`` offers for the billing lake and for the other exported tables.
_BILLING_VIEWS = {
    "months": contents.published_months,
    "files": contents.file_layout,
    "node-types": contents.node_type_totals,
}
_SNAPSHOT_VIEWS = {
    "tables": partial(
        contents.table_sizes, tables=[table.name for table in DAILY_PLAN]
    ),
    "entities": contents.dimension_entities,
    "days": partial(
        contents.snapshot_days,
        time_columns={
            table.name: table.time_column for table in DAILY_PLAN if table.time_column
        },
    ),
}

_RUN_PARAMETERS = {"as_of"} | {field.name for field in fields(ExportConfig)} - {
    "run_time",
    "retry",
}
_DEFAULT_REGION_OPTIONS = {"metastore_id": "", "region_map": "{}"}

_LOCATION_HELP = {
    "source": "the system tables: a folder of extracts, catalog:NAMESPACE or an export's root",
    "root": "the root of an export, ending in source=system_tables",
    "target": "where to write",
    "inbox": "the folder in which new Parquet files arrive",
    "progress": "the shared folder that keeps the stream's offsets",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("monthlake").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (ExportFailed, IncompleteTableError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def _export(options: Namespace) -> None:
    """Export all system tables to the lake and print the run summary."""
    config = _build_config(options)
    spark = _get_spark_session()
    source = open_source(spark, options.source, dict(options.table))
    print(run_export(spark, source, config).to_json())


def _sync(options: Namespace) -> None:
    """Sync changed billing months from the lake to a downstream table."""
    lake = _open_lake(options)
    table = get_collected_usage_table(lake.spark, options.target)
    for period, change in sync_months(lake, table).items():
        print(period, change)
    if options.verify:
        _write_or_show(reconcile_reader_table(lake, table), options)


def _keep_history(options: Namespace) -> None:
    """Merge the current node metric and job snapshots into history tables."""
    spark = _get_spark_session()
    run_date = run_day(options.as_of)
    metrics = history.get_metric_history_table(spark, f"{options.target}/node_timeline")
    history.merge_metric_snapshot(
        metrics, read_table(spark, options.root, "node_timeline"), run_date
    )
    jobs = history.get_job_catalog_table(spark, f"{options.target}/jobs")
    history.merge_job_changes(
        jobs, read_table(spark, options.root, "jobs"), run_date.toordinal()
    )


def _compact(options: Namespace) -> None:
    """Compact fragmented billing months into fewer files."""
    for manifest in compaction.compact(
        _open_lake(options), options.as_of, options.max_rows_per_file
    ):
        print(manifest.period, len(manifest.contents.paths), "files")


def _reconcile(options: Namespace) -> None:
    """Check each month's manifest against its stored rows."""
    _write_or_show(reconcile_months(_open_lake(options)), options)


def _drift(options: Namespace) -> None:
    """List source billing records that are missing from the lake."""
    usage = read_table(_get_spark_session(), options.source, "billing_usage")
    _write_or_show(find_missing_records(usage, _open_lake(options)), options)


def _repair(options: Namespace) -> None:
    """Repair the billing months that differ from the source."""
    config = _build_config(options)
    source = open_source(_get_spark_session(), options.source, dict(options.table))
    usage = source("billing_usage")
    repaired = repair_drift(usage, config, config.regions.workspaces_for(usage, source))
    for manifest in repaired.published + repaired.retracted:
        print(manifest.period, manifest.contents.row_count, "rows")


def _inspect(options: Namespace) -> None:
    """Show the contents of an export."""
    spark = _get_spark_session()
    if options.view in _BILLING_VIEWS:
        result = _BILLING_VIEWS[options.view](_open_lake(options))
    elif options.view in _SNAPSHOT_VIEWS:
        result = _SNAPSHOT_VIEWS[options.view](
            contents.open_exported_tables(spark, options.root)
        )
    else:
        result = summarize_last_run(spark, options.root)
    _write_or_show(result, options)


def _stream(options: Namespace) -> None:
    """Update the billing lake or a target table from a stream of incoming files."""
    table = _STREAM_SOURCE_TABLES[options.name]
    stream_df = read_file_stream(
        _get_spark_session(), options.inbox, table, options.files_per_batch
    )
    _start_stream(stream_df, options).awaitTermination()


def _start_stream(stream_df: DataFrame, options: Namespace) -> StreamingQuery:
    spark = stream_df.sparkSession
    target = options.target
    stream_options = StreamOptions(options.progress, options.interval)
    if options.name == "billing":
        workspaces = (
            read_table(spark, options.source, "workspaces") if options.source else None
        )
        return start_billing_export(
            stream_df, _build_config(options), stream_options, workspaces
        )
    if options.name == "warehouse-state":
        return start_warehouse_state(
            stream_df, warehouse_state_table(spark, target), stream_options
        )
    if options.name == "bursts":
        return start_bursts(stream_df, burst_table(spark, target), stream_options)
    if options.name == "cluster-load":
        return start_cluster_load(
            stream_df, load_window_table(spark, target), stream_options
        )
    if not options.source:
        raise SystemExit("monthlake: daily-cost needs --source for its prices")
    read_prices = partial(read_table, spark, options.source, "list_prices")
    return start_daily_cost(
        stream_df, read_prices, daily_cost_table(spark, target), stream_options
    )


def _query(options: Namespace) -> None:
    """Run one query by name."""
    query = QUERIES[options.name]
    signature = inspect.getfullargspec(query)
    valid_params = {*signature.args, *(_RUN_PARAMETERS if signature.varkw else ())}
    overrides = {name: json.loads(value) for name, value in options.set}
    if unknown := overrides.keys() - valid_params:
        raise SystemExit(
            f"monthlake: {options.name} has no parameter {', '.join(sorted(unknown))}"
        )
    # Without region options, reports show no region instead of the sample data's defaults.
    defaults = (
        {}
        if signature.varkw or "metastore_id" not in valid_params
        else _DEFAULT_REGION_OPTIONS
    )
    kwargs = defaults | _get_provided_options(options, valid_params) | overrides
    _write_or_show(
        materialize_with_retry(partial(query, _get_spark_session(), **kwargs)), options
    )


def _list(_: Namespace) -> None:
    """List all queries."""
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("monthlake")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )


def _open_lake(options: Namespace) -> BillingLake:
    return BillingLake.existing(_get_spark_session(), options.root)


def _build_config(options: Namespace) -> ExportConfig:
    kwargs = {"metastore_id": ""} | _get_provided_options(options, _RUN_PARAMETERS)
    try:
        return ExportConfig(run_time=kwargs.pop("as_of"), **kwargs)
    except ValueError as error:
        raise SystemExit(f"monthlake: {error}") from error


def _get_provided_options(options: Namespace, names: Collection[str]) -> dict[str, Any]:
    """Return the named options that are set, so that unset ones keep their defaults."""
    return {
        name: value
        for name in names
        if (value := getattr(options, name, None)) is not None
    }


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not value:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="monthlake", fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *locations: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        return subparser

    export = add_command("export", _export, "source", "target")
    sync = add_command("sync", _sync, "root", "target")
    keep_history = add_command("history", _keep_history, "root", "target")
    compact = add_command("compact", _compact, "root")
    reconcile = add_command("reconcile", _reconcile, "root")
    drift = add_command("drift", _drift, "root", "source")
    repair = add_command("repair", _repair, "source", "target")
    inspection = add_command("inspect", _inspect, "root")
    stream = add_command("stream", _stream, "inbox", "target", "progress")
    query = add_command("query", _query, "source")
    add_command("list", _list)

    export.add_argument(
        "--metric-lookback", type=int, help="days of metrics and events to keep"
    )
    export.add_argument(
        "--backfill-months", type=int, help="whole months to export again"
    )
    export.add_argument(
        "--correction-lookback", type=int, help="days in which to seek corrections"
    )
    sync.add_argument(
        "--verify", action="store_true", help="then count each month on both sides"
    )
    inspection.add_argument(
        "view", choices=[*_BILLING_VIEWS, *_SNAPSHOT_VIEWS, "last-run"]
    )
    compact.add_argument(
        "--max-rows-per-file", type=int, default=compaction.MAX_ROWS_PER_FILE
    )
    stream.add_argument("name", choices=_STREAM_SOURCE_TABLES)
    stream.add_argument("--source", help="where prices and workspaces are read from")
    stream.add_argument(
        "--interval", help="time between batches; without it, catch up and end"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="splits a backlog into several batches"
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--target", help="where a query that stores a table puts it")
    query.add_argument(
        "--set", type=_parse_key_value, action="append", default=[], metavar="NAME=JSON"
    )

    now = datetime.now(timezone.utc)
    for subparser in (export, repair):
        subparser.add_argument(
            "--table",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="NAME=CATALOG_TABLE",
        )
        subparser.add_argument(
            "--retained-from",
            type=parse_period,
            required=subparser is repair,
            help="the first month, yyyy-MM, that the source still holds in full",
        )
    for subparser in (export, repair, stream):
        subparser.add_argument("--org")
        subparser.add_argument("--cloud")
        subparser.add_argument(
            "--lookback", type=int, help="days to record in manifests"
        )
    for subparser in (export, repair, stream, query):
        subparser.add_argument(
            "--metastore-id", help="cloud:region:id; gives the default region"
        )
        subparser.add_argument(
            "--region-map", help="JSON object of workspace URL to region"
        )
    for subparser in (export, repair, keep_history, compact, stream, query):
        subparser.add_argument(
            "--as-of", type=_parse_timestamp, default=now, help="ISO time; default now"
        )
    for subparser in (sync, reconcile, drift, inspection, query):
        subparser.add_argument(
            "--output", help="a new folder for the result; without it, preview"
        )
    return parser
