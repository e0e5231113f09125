"""Tests for querying and auditing the output of a daily export."""

from dataclasses import replace
from datetime import date

import pytest

from monthlake.defaults import AS_OF, METASTORE_ID
from monthlake.export import WHOLE_HISTORY, ExportConfig, export_billing
from monthlake.export.queries import exported_months
from monthlake.lake import contents, queries
from monthlake.lake.listing import check_table_coverage
from monthlake.plans import run_export
from monthlake.sources import open_source
from monthlake.storage.billing_lake import BillingLake
from tests.rows import (
    parse_utc,
    create_system_table_df,
    delete_files,
    make_price_row,
    create_usage_df,
    make_usage_row,
    values,
    write_tables,
)

CLUSTER_USAGE_FIELDS = {
    "usage_type": "TIME",
    "usage_metadata": {"cluster_id": "c", "node_type": "large"},
}
APRIL = make_usage_row("april", "2025-04-30")
MAY = make_usage_row("may", "2025-05-20")
JUNE_USAGE_ROW = make_usage_row("june", "2025-06-02", **CLUSTER_USAGE_FIELDS)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Run one export and return its output root."""
    base_dir = tmp_path_factory.mktemp("run")
    event_times = [
        "2025-05-15 23:59",
        "2025-06-01 00:00",
        "2025-06-01 23:59",
        "2025-06-02 00:00",
    ]
    source = write_tables(
        base_dir / "source",
        billing_usage=[APRIL, MAY, JUNE_USAGE_ROW, JUNE_USAGE_ROW],
        list_prices=[make_price_row("COMPUTE", "1")],
        jobs=[
            {
                "job_id": "j",
                "change_time": parse_utc("2025-01-01"),
                "tags": [("a", "1"), ("b", None)],
            },
            {"job_id": "j", "change_time": parse_utc("2025-02-01")},
        ],
        warehouse_events=[{"event_time": parse_utc(time)} for time in event_times],
    )
    config = ExportConfig(str(base_dir / "the lake"), METASTORE_ID, run_time=AS_OF)
    run_export(spark, open_source(spark, source), config)
    return config.root


def collect_sorted_rows(df):
    return sorted(tuple(row.values()) for row in df.toArrow().to_pylist())


def test_billing_views(spark, root):
    lake = BillingLake.under(spark, root)
    assert collect_sorted_rows(contents.file_layout(lake)) == [
        ("2025-05", 1, 1, 1, 1, 1),
        ("2025-06", 2, 1, 2, 1, 2),
    ]
    assert collect_sorted_rows(contents.node_type_totals(lake)) == [
        ("2025-05", None, None, 1, 0, 1),
        ("2025-06", "TIME", "large", 2, 2, 2),
    ]


def test_snapshot_views(spark, root):
    exported_tables = contents.open_exported_tables(spark, root)
    sizes_df = contents.table_sizes(exported_tables, ["jobs", "clusters"])
    assert collect_sorted_rows(sizes_df) == [("clusters", 0), ("jobs", 2)]
    assert collect_sorted_rows(contents.dimension_entities(exported_tables)) == [
        ("jobs", "j", 2, parse_utc("2025-02-01"), 2),
        ("list_prices", "COMPUTE", 1, parse_utc("2020-01-01"), 0),
    ]
    days_df = contents.snapshot_days(
        exported_tables, {"warehouse_events": "event_time"}
    )
    assert collect_sorted_rows(days_df.drop("table_name")) == [
        (
            date(2025, 6, 1),
            2,
            parse_utc("2025-06-01 00:00"),
            parse_utc("2025-06-01 23:59"),
        ),
        (date(2025, 6, 2), 1, parse_utc("2025-06-02"), parse_utc("2025-06-02")),
    ]


def test_unexported_table_has_no_rows(spark, config):
    with pytest.raises(FileNotFoundError):
        contents.open_exported_tables(spark, config.root)
    export_billing(create_usage_df(spark, JUNE_USAGE_ROW), config)
    exported_tables = contents.open_exported_tables(spark, config.root)
    sizes_df = contents.table_sizes(exported_tables, ["billing_usage", "pipelines"])
    assert collect_sorted_rows(sizes_df) == [("billing_usage", 1), ("pipelines", 0)]


def test_reports_changes_since_previous_manifests(spark, config, lake):
    first_export = export_billing(
        create_usage_df(spark, APRIL, MAY, JUNE_USAGE_ROW), config, cutoff=WHOLE_HISTORY
    )
    second_export = export_billing(
        create_usage_df(spark, JUNE_USAGE_ROW, JUNE_USAGE_ROW), config
    )

    changes_df = contents.classify_manifest_changes(
        lake, first_export.published
    ).orderBy("billing_period")
    assert [row.state for row in changes_df.collect()] == [
        "kept",
        "retracted",
        "rewritten",
    ]
    summary_df = contents.summarize_stored_months(lake, first_export.published).drop(
        "net_quantity", "last_ingestion"
    )
    assert collect_sorted_rows(summary_df) == [
        ("2025-04", 1, 1, False),
        ("2025-05", 1, 0, True),
        ("2025-06", 2, 2, True),
    ]
    assert collect_sorted_rows(second_export.month_table(spark)) == [
        ("2025-06", date(2025, 5, 1), "watermark(2025-06-01)", 2, date(2025, 6, 2))
    ]


def test_export_passes_file_listing_audits(spark, root):
    assert queries.lake_file_audit(spark, root).isEmpty()
    assert values(queries.lake_manifest_catalog(spark, root), "row_count") == [1, 2]
    assert values(queries.lake_billing_cutoffs(spark, root), "watermark") == [
        date(2025, 6, 1)
    ]
    freshness_df = queries.lake_marker_freshness(spark, root)
    assert collect_sorted_rows(freshness_df) == [(f"{root}/", "fresh", AS_OF, 11, 0, 9)]


def test_coverage_flags_missing_and_stale_tables(spark):
    modified_time_by_path = {
        "table=jobs/a.parquet": "2025-06-15",
        "table=clusters/a.parquet": "2025-06-14",
        "table=billing_usage/year=2025/month=06/a.parquet": "2025-06-13 23:59",
        "table=pipelines/": "2025-06-15",
        "table=unplanned/a.parquet": "2025-07-01",
    }
    entries = [
        {
            "path": f"s3://b/source=system_tables/{path}",
            "size_bytes": 1,
            "modified_time": parse_utc(time),
        }
        for path, time in modified_time_by_path.items()
    ]
    tables = dict.fromkeys(["billing_usage", "clusters", "jobs", "pipelines"], True)

    coverage_df = check_table_coverage(
        create_system_table_df(spark, "lake_listing", entries), tables
    ).orderBy("table_name")

    assert [row.state for row in coverage_df.collect()] == [
        "behind",
        "current",
        "current",
        "missing",
    ]


def test_audits_detect_missing_files_and_suggested_backfill_restores_them(
    spark, config, lake
):
    usage_df = create_usage_df(spark, make_usage_row("march", "2025-03-01"), APRIL, MAY)
    export_billing(usage_df, config, cutoff=WHOLE_HISTORY)
    delete_files(lake.month_folder(date(2025, 4, 1)).path, "manifest.json")
    delete_files(lake.month_folder(date(2025, 5, 1)).path, "*.parquet")

    findings_df = queries.lake_file_audit(spark, config.root)
    assert values(findings_df, "finding") == ["missing", "no_manifest"]
    (gap,) = queries.lake_month_gaps(spark, config.root).collect()
    backfill_result = export_billing(
        usage_df, replace(config, backfill_months=gap.backfill_months)
    )
    assert backfill_result.published[0].period == gap.first_missing == "2025-04"
    assert queries.lake_file_audit(spark, config.root).isEmpty()


def test_exported_months_match_files_on_disk(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr("monthlake.export.config.work_folder", lambda *_: str(tmp_path))
    months_df = exported_months(spark, tables)
    expected = [
        (f"{file.parts[-3][-4:]}-{file.parts[-2][-2:]}", 1, file.stat().st_size, True)
        for file in tmp_path.rglob("part-*.parquet")
    ]
    assert collect_sorted_rows(months_df) == sorted(expected)
