"""Report tests using small datasets with hand-calculated expected results."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from monthlake.catalog import QUERIES
from monthlake.costs.corrections import compute_net_usage
from tests.rows import (
    parse_utc,
    make_price_row,
    create_usage_df,
    make_usage_row,
    write_tables,
)

ROOT = "bucket/org=1/cloud=aws/source=system_tables/"


@pytest.fixture
def report(spark, tmp_path):
    """Return a helper that runs a query on the given tables. The unit price defaults to 1."""

    def run_query(query_name, columns, missing_table=None, parameters=None, **tables):
        source = write_tables(
            tmp_path, **{"list_prices": [make_price_row("COMPUTE", "1")]} | tables
        )
        if missing_table:
            (tmp_path / f"{missing_table}.parquet").unlink()
        result_df = QUERIES[query_name](spark, source, **parameters or {})
        return sorted(result_df.select(*columns.split()).collect())

    return run_query


def make_usage_with_quantity(quantity, usage_date, **columns):
    record_id = f"{usage_date} {quantity} {columns}"
    return make_usage_row(
        record_id, usage_date, usage_quantity=Decimal(quantity), **columns
    )


def make_manifest_entry(year, month, content=None):
    path = f"{ROOT}table=billing_usage/year={year}/month={month:02d}/manifest.json"
    return {"path": path, "size_bytes": 1, "content": content}


def test_monthly_cost_changes_sum_to_final_month_cost(report):
    usage = [
        make_usage_with_quantity(100, "2025-01-10"),
        make_usage_with_quantity(100, "2025-03-10"),
    ]
    usage += [make_usage_with_quantity(1, "2025-04-10", sku_name="NEW")]
    prices = [
        make_price_row("COMPUTE", "1"),
        make_price_row("COMPUTE", "1.5", "2025-03-01"),
    ]
    columns = "sku_name billing_period cost_change volume_effect price_effect"
    assert report(
        "cost_change_causes", columns, billing_usage=usage, list_prices=prices
    ) == [
        ("COMPUTE", "2025-01", 100, 100, 0),
        ("COMPUTE", "2025-02", -100, -100, 0),
        ("COMPUTE", "2025-03", 150, 100, 50),
        ("COMPUTE", "2025-04", -150, -150, 0),
        ("NEW", "2025-04", 0, 0, 0),
    ]


def test_price_gap_is_not_attributed_to_volume_effect(report):
    usage = [
        make_usage_with_quantity(100, f"2025-0{month}-{day}")
        for month in (1, 2, 3)
        for day in (10, 20)
    ]
    prices = [
        make_price_row("COMPUTE", "1", end="2025-02-15"),
        make_price_row("COMPUTE", "1", "2025-03-01"),
    ]
    columns = "billing_period net_quantity volume_effect unpriced_effect price_effect"
    assert report(
        "cost_change_causes", columns, billing_usage=usage, list_prices=prices
    )[1:] == [
        ("2025-02", 200, 0, -100, 0),
        ("2025-03", 200, 0, 100, 0),
    ]


def test_reports_affected_usage_for_each_price_list_fault(report):
    prices = [
        make_price_row("COMPUTE", "1", "2025-02-01", "2025-04-01"),
        make_price_row("COMPUTE", "2", "2025-03-01", "2025-04-01"),
        make_price_row("COMPUTE", None, "2025-05-01"),
    ]
    usage = [
        make_usage_with_quantity(month, f"2025-0{month}-01")
        for month in (1, 2, 3, 4, 4, 5)
    ]
    columns = "fault records net_quantity"
    assert report(
        "price_list_faults", columns, billing_usage=usage, list_prices=prices
    ) == [
        ("gap", 1, 4),
        ("no_amount", 1, 5),
        ("not_listed", 1, 1),
        ("overlap", 1, 3),
    ]


def test_commitment_is_sized_to_peak_usage_only_at_high_discount(report):
    usage = [
        make_usage_with_quantity(
            10 if hour < 16 else 4,
            "2025-06-14",
            usage_start_time=parse_utc(f"2025-06-14 {hour:02d}:00"),
        )
        for hour in range(24)
    ]
    actual = report(
        "commitment_sizing",
        "discount_percent hourly_commitment saving",
        parameters={"days": 1, "discounts": [25, 50]},
        billing_usage=usage,
    )
    assert actual == [(25, 4, 24), (50, 10, 72)]


@pytest.mark.parametrize(("lacking", "pipelines"), [(None, 1), ("pipelines", 0)])
def test_usage_of_deleted_and_unlogged_resources_is_orphaned(
    report, lacking, pipelines
):
    job = {"workspace_id": 1, "job_id": "j", "change_time": parse_utc("2025-03-01")}
    usage = [
        make_usage_with_quantity(1, "2025-02-10", usage_metadata={"job_id": "j"}),
        make_usage_with_quantity(2, "2025-03-10", usage_metadata={"job_id": "j"}),
        make_usage_with_quantity(
            4, "2025-03-10", usage_metadata={"job_id": "j"}, workspace_id=2
        ),
        make_usage_with_quantity(8, "2025-03-10", usage_metadata={"pipeline_id": "p"}),
        make_usage_with_quantity(16, "2025-03-10"),
    ]
    tables = {
        "billing_usage": usage,
        "jobs": [{**job, "delete_time": parse_utc("2025-03-01")}],
    }
    assert report("orphaned_usage", "resource_id finding cost", lacking, **tables) == [
        ("j", "after_deletion", 2),
        ("j", "never_logged", 4),
        *[("p", "never_logged", 8)] * pipelines,
    ]


def test_failed_run_cost_excludes_successfully_repaired_runs(report):
    def make_timeline_row(run_id, end_time, result_state):
        ids = {"workspace_id": 1, "job_id": "j", "run_id": run_id}
        return {
            **ids,
            "period_end_time": parse_utc(end_time),
            "result_state": result_state,
        }

    timeline = [
        make_timeline_row("repaired", "2025-05-01", "FAILED"),
        make_timeline_row("repaired", "2025-05-02", "SUCCEEDED"),
        make_timeline_row("failed", "2025-05-31 23:00", "FAILED"),
        make_timeline_row("unbilled", "2025-05-03", "TIMED_OUT"),
    ]
    usage = [
        make_usage_with_quantity(
            quantity, "2025-05-01", usage_metadata={"job_id": "j", "job_run_id": run_id}
        )
        for quantity, run_id in [(1, "repaired"), (2, "failed"), (4, "failed")]
    ]
    columns = "billing_period termination_code failed_runs billed_runs cost"
    actual = report(
        "failed_run_cost", columns, billing_usage=usage, job_run_timeline=timeline
    )
    assert actual == [("2025-05", "UNKNOWN", 2, 1, 6)]


def test_billed_hour_with_any_sample_counts_as_measured(report):
    usage_dates = ["2025-04-01", "2025-06-01", "2025-06-02"]
    usage = [
        make_usage_with_quantity(quantity, day, usage_metadata={"cluster_id": "c"})
        for quantity, day in enumerate(usage_dates, 1)
    ]
    sample_times = ["2025-06-01 12:00", "2025-06-01 12:59", "2025-06-02 13:00"]
    samples = [
        {"workspace_id": 1, "cluster_id": "c", "start_time": parse_utc(time)}
        for time in sample_times
    ]
    columns = "billed_hours measured_hours cost measured_cost"
    actual = report(
        "cluster_metric_coverage", columns, billing_usage=usage, node_timeline=samples
    )
    assert actual == [(2, 1, 5, 2)]


def test_missing_months_before_future_dated_month_are_reported_as_gap(report):
    listing = [
        make_manifest_entry(2025, 2),
        make_manifest_entry(2026, 1),
        make_manifest_entry(2026, 5),
    ]
    columns = "first_missing last_missing missing_months backfill_months"
    actual = report("lake_month_gaps", columns, lake_listing=listing)
    assert actual == [("2025-03", "2025-06", 4, 4)]


def test_manifest_with_trailing_data_is_corrupt(report):
    valid_json = '{"assemblyId": "a", "row_count": 0, "dataFiles": []}'
    # Deliberately corrupt the manifest by appending synthetic data after the JSON object.
    corrupt_json = valid_json + ',"end of document"]junk'
    listing = [
        make_manifest_entry(2025, 1, valid_json),
        make_manifest_entry(2025, 2, corrupt_json),
    ]
    assert report("lake_manifest_catalog", "state", lake_listing=listing) == [
        ("corrupt",),
        ("retracted",),
    ]


def test_net_usage_deduplicates_when_input_has_column_named_copies(spark):
    duplicated_df = create_usage_df(
        spark, *[make_usage_with_quantity(1, "2025-06-01")] * 2
    ).withColumn("copies", lit(1))
    assert compute_net_usage(duplicated_df).first().net_quantity == 1
