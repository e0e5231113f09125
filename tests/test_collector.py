"""Tests for loading from the lake: sync, validation, pricing and history tables."""

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from monthlake.collector import history, queries
from monthlake.collector.sync import (
    get_collected_usage_table,
    reconcile_reader_table,
    sync_and_report,
    sync_months,
)
from monthlake.collector.validation import load_records
from monthlake.costs.queries import approx_active_resources, monthly_cost_rollup
from monthlake.export import WHOLE_HISTORY, export_billing
from monthlake.plans import run_export
from monthlake.schemas import SchemaError
from monthlake.sources import open_source, read_tables
from monthlake.sql_files import load_sql
from monthlake.storage.billing_lake import BillingLake
from monthlake.storage.folders import Folder
from monthlake.storage.retry import RetryPolicy
from tests.comparison import assert_matches_sql
from tests.faults import crash_at
from tests.rows import (
    parse_utc,
    create_system_table_df,
    make_price_row,
    read_files,
    create_usage_df,
    make_usage_row,
    values,
    write_tables,
)

MARCH, APRIL, MAY, JUNE = (
    make_usage_row(str(month), f"2025-0{month}-10") for month in range(3, 7)
)
CHECK_INPUTS = ("billing_usage", "workspaces", "list_prices")


@pytest.fixture
def reader(spark, config, lake, tmp_path):
    """Return a reader table synced with March through May."""
    export_billing(
        create_usage_df(spark, MARCH, APRIL, MAY), config, cutoff=WHOLE_HISTORY
    )
    table = get_collected_usage_table(spark, str(tmp_path / "reader"))
    sync_months(lake, table)
    return table


def test_sync_loads_only_months_with_a_new_version(spark, config, lake, reader):
    march_files = read_files(f"{reader.folder.path}/billing_period=2025-03")
    correction = make_usage_row("fix", "2025-04-01", "2025-06-14")
    export_billing(create_usage_df(spark, MARCH, APRIL, correction, JUNE), config)

    assert list(sync_months(lake, reader).values()) == [
        "unchanged",
        "changed",
        "removed",
        "added",
    ]
    assert values(reader.read()) == ["3", "4", "6", "fix"]
    assert read_files(f"{reader.folder.path}/billing_period=2025-03") == march_files
    assert set(sync_months(lake, reader).values()) == {"unchanged"}


def test_sync_reconciles_reader_and_reports_changes(spark, config, lake, reader):
    export_billing(create_usage_df(spark, JUNE, JUNE), config)
    inconsistent_df = reconcile_reader_table(lake, reader).filter("NOT consistent")
    assert sorted(inconsistent_df.collect()) == [
        ("2025-05", 0, 0, 1, False),
        ("2025-06", 2, 2, 0, False),
    ]

    report = sorted(sync_and_report(lake, reader).collect())

    assert report[1:] == [
        ("2025-04", "unchanged", 1, 1, 1),
        ("2025-05", "removed", 1, 0, 0),
        ("2025-06", "added", 0, 2, 2),
    ]
    assert values(reconcile_reader_table(lake, reader), "consistent") == [True] * 4


def test_restarted_sync_does_not_duplicate_rows(spark, config, lake, reader):
    export_billing(create_usage_df(spark, MAY, JUNE), config)
    with crash_at(Folder, "write_json"):
        sync_months(lake, reader)
    assert sync_months(lake, reader)["2025-06"] == "added"
    assert values(reader.read()) == ["3", "4", "5", "6"]


def test_sync_keeps_loaded_rows_while_month_is_being_rewritten(
    spark, config, lake, reader
):
    with crash_at(BillingLake, "publish"):
        export_billing(create_usage_df(spark, MAY, MAY), config)
    assert "2025-05" not in sync_months(lake, reader)
    assert values(reader.read()) == ["3", "4", "5"]


def test_sync_loads_only_complete_versions_during_concurrent_export(
    spark, config, lake, reader
):
    versions = [[make_usage_row(f"v{n}", "2025-05-10")] * n for n in (2, 3, 4)]
    ids_per_version = [["5"]] + [
        [row["record_id"] for row in rows] for rows in versions
    ]
    with ThreadPoolExecutor(1) as executor:
        futures = [
            executor.submit(export_billing, create_usage_df(spark, *v), config)
            for v in versions
        ]
        while not futures[-1].done():
            sync_months(lake, reader, RetryPolicy(attempts=5, pause_seconds=0))
            assert values(reader.read(["2025-05"])) in ids_per_version
    assert [future.result().row_count for future in futures] == [2, 3, 4]
    sync_months(lake, reader)
    assert values(reader.read(["2025-05"])) == ids_per_version[-1]


def test_every_record_is_stored_unchanged_with_exactly_one_outcome(
    spark, odd, tmp_path
):
    usage_df, workspaces_df, prices_df = read_tables(spark, odd, *CHECK_INPUTS)
    (tmp_path / "unrelated.txt").write_text("kept")
    load_records(usage_df, workspaces_df, prices_df.limit(0), str(tmp_path))

    stored_df = load_records(usage_df, workspaces_df, prices_df, str(tmp_path))

    assert (tmp_path / "unrelated.txt").exists()
    assert values(stored_df) == sorted(set(values(usage_df)))
    assert set(values(stored_df, "outcome")) == {"accepted", "quarantined"}
    source_rows_by_id = {row.record_id: row for row in usage_df.collect()}
    assert all(
        row == source_rows_by_id[row.record_id]
        for row in stored_df.select(usage_df.columns).collect()
    )


def test_schema_error_lists_invalid_columns_before_any_write(spark, odd, tmp_path):
    usage_df, *lookup_dfs = read_tables(spark, odd, *CHECK_INPUTS)
    invalid_columns = {
        "usage_quantity": col("usage_quantity").cast("double"),
        "usage_metadata": col("usage_metadata").dropFields("job_id"),
    }
    with pytest.raises(
        SchemaError, match="quantity is double.*usage_metadata.job_id is missing"
    ):
        load_records(usage_df.withColumns(invalid_columns), *lookup_dfs, str(tmp_path))
    assert not read_files(tmp_path)


@pytest.mark.parametrize(
    "query",
    [
        queries.cost_line_export,
        queries.open_cost_format_export,
        approx_active_resources,
    ],
)
def test_rerun_adds_no_duplicates_and_removes_stale_months(spark, tmp_path, query):
    target = tmp_path / "stored"
    query(
        spark,
        write_tables(tmp_path / "before", billing_usage=[APRIL, MAY]),
        str(target),
    )
    query(
        spark,
        write_tables(tmp_path / "after", billing_usage=[APRIL, JUNE]),
        str(target),
    )
    assert values(spark.read.parquet(str(target)), "billing_period") == [
        "2025-04",
        "2025-06",
    ]


def test_failed_load_preserves_accepted_records(spark, odd, tmp_path):
    usage_df, *lookup_dfs = read_tables(spark, odd, *CHECK_INPUTS)
    stored_df = load_records(usage_df, *lookup_dfs, str(tmp_path))
    failing_df = usage_df.withColumn("cloud", raise_error("unreadable").cast("string"))
    with pytest.raises(PySparkException, match="unreadable"):
        load_records(failing_df, *lookup_dfs, str(tmp_path))
    assert values(stored_df) == sorted(set(values(usage_df)))


# The second case is a synthetic, deliberately corrupted file.
@pytest.mark.parametrize(
    "damage", [Path.unlink, lambda path: path.write_text("not Parquet")]
)
def test_unreadable_pipelines_table_falls_back_to_raw_ids(spark, tmp_path, damage):
    job_version = {
        "workspace_id": 1,
        "change_time": parse_utc("2025-01-01"),
        "name": "nightly",
    }
    source = write_tables(
        tmp_path,
        billing_usage=[
            make_usage_row("a", "2025-06-01", usage_metadata={"pipeline_id": "p"}),
            make_usage_row("b", "2025-06-01", usage_metadata={"job_id": "j"}),
        ],
        jobs=[{"job_id": "j", **job_version}],
    )
    damage(tmp_path / "pipelines.parquet")
    assert values(queries.usage_resource_names(spark, source), "resource_name") == [
        "nightly",
        "p",
    ]


def test_open_format_has_one_charge_per_record_at_its_list_cost(spark, tables):
    charges_df = queries.open_cost_format_export(spark, tables)
    expected_sql = f"SELECT record_id, cost FROM ({load_sql()['priced_records']})"
    list_costs_df = charges_df.select("x_RecordId", "ListCost").toDF(
        "record_id", "cost"
    )
    assert_matches_sql(list_costs_df, expected_sql, tables)


def test_open_format_maps_late_arriving_discounted_retraction(spark, tmp_path):
    price = make_price_row("COMPUTE", "2")
    price["pricing"]["effective_list"] = {"default": Decimal("1.5")}
    retraction = make_usage_row(
        "r",
        "2024-12-31",
        "2025-01-02",
        record_type="RETRACTION",
        usage_quantity=Decimal(-4),
        billing_origin_product="SQL",
        usage_metadata={"warehouse_id": "w"},
        custom_tags=[("team", "sales")],
    )
    source = write_tables(
        tmp_path,
        billing_usage=[retraction],
        list_prices=[price],
        workspaces=[
            {"workspace_id": 1, "workspace_name": "main", "workspace_url": "url"}
        ],
        warehouses=[
            {"workspace_id": 1, "warehouse_id": "w", "warehouse_name": "reports"}
        ],
    )
    expected = {
        "BillingPeriodStart": parse_utc("2024-12-01"),
        "BillingPeriodEnd": parse_utc("2025-01-01"),
        "ChargeClass": "Correction",
        "ListCost": -8,
        "BilledCost": -6,
        "RegionId": "far",
        "SubAccountName": "main",
        "ResourceName": "reports",
        "ServiceCategory": "Databases",
    }

    charges_df = queries.open_cost_format_export(
        spark, source, region_map='{"url": "far"}'
    )

    (charge,) = charges_df.toArrow().to_pylist()
    assert {name: charge[name] for name in expected} == expected
    assert json.loads(charge["Tags"]) == {"team": "sales"}


def test_reports_on_exported_data_preserve_exported_regions(spark, odd, config):
    region_map = '{"https://ws-001.example.test": "far"}'
    multi_region_config = replace(
        config, metastore_id="aws:home:id", region_map=region_map
    )
    run_export(spark, open_source(spark, odd), multi_region_config)

    charges_df = queries.open_cost_format_export(spark, config.root)
    rollup_df = monthly_cost_rollup(spark, config.root).filter(col("grain") == "region")

    assert (
        set(values(charges_df, "RegionId"))
        == set(values(rollup_df, "region"))
        == {"far", "home"}
    )


def test_metric_history_deduplicates_samples(spark, tmp_path):
    def create_snapshot_df(*days):
        sample = {"cluster_id": "c", "instance_id": "i", "node_type": "gp.large"}
        return create_system_table_df(
            spark,
            "node_timeline",
            [{**sample, "start_time": parse_utc(day)} for day in days],
        )

    table = history.get_metric_history_table(spark, str(tmp_path))
    may, june = date(2025, 5, 20), date(2025, 6, 10)
    history.merge_metric_snapshot(
        table, create_snapshot_df("2025-05-01", "2025-05-19", "2025-05-19"), may
    )
    for _ in range(2):
        history.merge_metric_snapshot(
            table, create_snapshot_df("2025-05-19", "2025-06-09"), june
        )

    stored_df = table.read().orderBy("start_time").select("first_loaded", "last_loaded")
    assert stored_df.collect() == [(may, may), (may, june), (june, june)]
    assert values(table.read(), "node_type") == ["gp.large"] * 3


def test_job_catalog_merge_is_idempotent_and_order_independent(spark, tmp_path):
    job_key = {"workspace_id": 1, "job_id": "j"}
    older_df = create_system_table_df(
        spark,
        "jobs",
        [{**job_key, "name": "old", "change_time": parse_utc("2025-01-01")}],
    )
    newer_version = {**job_key, "change_time": parse_utc("2025-04-01")}
    deletion = {**newer_version, "delete_time": parse_utc("2025-04-01")}
    newer_df = create_system_table_df(
        spark, "jobs", [{**newer_version, "name": "z"}, deletion]
    )
    catalog = history.get_job_catalog_table(spark, str(tmp_path))

    for batch_id, changes_df in ((2, newer_df), (1, older_df), (2, newer_df)):
        history.merge_job_changes(catalog, changes_df, batch_id)

    jobs_df = history.with_latest_batch_action(catalog, 2)
    assert jobs_df.select("name", "deleted", "action").collect() == [
        (None, True, "updated")
    ]
