"""Tests for each savings rule, using cases that can be verified by hand."""

from datetime import timedelta
from decimal import Decimal

import pytest

from monthlake.compute.queries import savings_recommendations
from tests.rows import parse_utc, make_price_row, make_usage_row, write_tables

START = parse_utc("2025-06-01")


def cluster(name, **settings):
    defaults = {
        "cluster_source": "JOB",
        "worker_node_type": "gp.small",
        "max_autoscale_workers": 3,
    }
    return {
        "workspace_id": 1,
        "cluster_id": name,
        "change_time": START,
        **defaults,
        **settings,
    }


def samples(name, cpu_by_minute, mem_percent=30.0):
    worker_fields = {
        "workspace_id": 1,
        "cluster_id": name,
        "instance_id": "i",
        "driver": False,
    }
    metrics = {"cpu_system_percent": 0.0, "mem_used_percent": mem_percent}
    return [
        {
            **worker_fields,
            **metrics,
            "cpu_user_percent": cpu,
            "start_time": START + timedelta(minutes=minute),
        }
        for minute, cpu in enumerate(cpu_by_minute)
    ]


def charge(name, kind="cluster", sku="PLUS_JOBS_COMPUTE", **columns):
    metadata = {f"{kind}_id": name}
    return make_usage_row(
        name,
        "2025-06-01",
        sku_name=sku,
        usage_quantity=Decimal(100),
        usage_metadata=metadata,
        **columns,
    )


def test_savings_rules_flag_only_inefficient_resources(spark, tmp_path):
    warehouse_key = {"workspace_id": 1, "warehouse_id": "lingering"}
    source = write_tables(
        tmp_path,
        list_prices=[
            make_price_row("PLUS_JOBS_COMPUTE", "1"),
            make_price_row("PLUS_SHARED_COMPUTE", "3"),
        ],
        billing_usage=[
            *map(charge, ["oversized", "idle", "busy", "deleted"]),
            charge(
                "shared",
                sku="PLUS_SHARED_COMPUTE",
                identity_metadata={"run_as": "robot"},
            ),
            charge(
                "personal",
                sku="PLUS_SHARED_COMPUTE",
                identity_metadata={"run_as": "ana"},
            ),
            charge("lingering", "warehouse"),
        ],
        clusters=[
            cluster("oversized", worker_node_type="mem.large", worker_count=3),
            cluster("idle", cluster_source="UI", auto_termination_minutes=120),
            cluster("busy", worker_node_type="mem.large", worker_count=3),
            cluster("deleted", worker_count=3, delete_time=START),
            *map(cluster, ["shared", "personal"]),
        ],
        node_timeline=[
            *samples("oversized", [20.0] * 40),
            *samples("idle", [90.0] * 20 + [1.0] * 80),
            *samples("busy", [75.0] * 40),
            *samples("deleted", [20.0] * 40),
        ],
        jobs=[
            {"workspace_id": 1, "job_id": "j", "run_as": "robot", "change_time": START}
        ],
        warehouses=[{**warehouse_key, "auto_stop_minutes": 30, "change_time": START}],
        warehouse_events=[
            {**warehouse_key, "event_type": "RUNNING", "event_time": START},
            {
                **warehouse_key,
                "event_type": "STOPPED",
                "event_time": START + timedelta(minutes=100),
            },
        ],
    )

    recommendations = sorted(savings_recommendations(spark, source).collect())

    assert [
        (r.resource_id, r.action, r.suggested_setting, r.estimated_saving)
        for r in recommendations
    ] == [
        ("shared", "move_to_job_compute", "job compute", pytest.approx(200)),
        ("idle", "shorter_auto_termination", "20 minutes", pytest.approx(60)),
        ("oversized", "smaller_node_type", "mem.medium", pytest.approx(37.5)),
        ("lingering", "shorter_auto_stop", "10 minutes", pytest.approx(20)),
        ("oversized", "enable_autoscaling", "1 to 3 workers", pytest.approx(62.5 / 4)),
    ]


@pytest.mark.parametrize("has_history", [True, False])
def test_always_on_warehouse_gets_recommendation(spark, tmp_path, has_history):
    window_start = parse_utc("2025-05-16")
    warehouse_ids = ["measured", "unqueried", "by_hand", "prompt"]

    def make_timestamp(offset_minutes):
        return window_start + timedelta(minutes=offset_minutes)

    def make_warehouse_row(name, **columns):
        return {"workspace_id": 1, "warehouse_id": name, **columns}

    source = write_tables(
        tmp_path,
        list_prices=[make_price_row("PLUS_JOBS_COMPUTE", "1")],
        billing_usage=[
            charge(name, "warehouse", usage_end_time=make_timestamp(1000))
            for name in warehouse_ids
        ],
        warehouses=[
            make_warehouse_row(
                name, auto_stop_minutes=auto_stop_minutes, change_time=START
            )
            for name, auto_stop_minutes in zip(warehouse_ids, [0, 0, 5000, 5])
        ],
        warehouse_events=[
            *[
                make_warehouse_row(
                    name, event_type="RUNNING", event_time=make_timestamp(-9000)
                )
                for name in warehouse_ids
            ],
            make_warehouse_row(
                "by_hand", event_type="STOPPED", event_time=make_timestamp(30)
            ),
        ],
        query_history=[
            make_warehouse_row(
                "measured",
                compute=make_warehouse_row("measured"),
                start_time=make_timestamp(100),
                end_time=make_timestamp(290),
            )
        ],
    )
    if not has_history:
        (tmp_path / "query_history.parquet").unlink()

    recommendations = savings_recommendations(spark, source).collect()

    assert {row.resource_id: row.estimated_saving for row in recommendations} == {
        "measured": pytest.approx(80) if has_history else None,
        "unqueried": None,
        "by_hand": None,
    }


def test_recommendations_are_ranked_and_savings_do_not_exceed_cost(spark, tables):
    recommendations_pdf = (
        savings_recommendations(spark, tables).toPandas().sort_values("saving_rank")
    )
    assert recommendations_pdf.saving_rank.tolist() == list(
        range(1, len(recommendations_pdf) + 1)
    )
    assert recommendations_pdf.estimated_saving.fillna(0).is_monotonic_decreasing
    estimates_pdf = recommendations_pdf.dropna(subset="estimated_saving")
    for _, resource_pdf in estimates_pdf.groupby(
        ["workspace_id", "resource_type", "resource_id"]
    ):
        assert (
            0
            < resource_pdf.estimated_saving.sum()
            <= float(resource_pdf.recent_cost.iloc[0])
        )
