"""Tests that compare models with baselines on held-out data and check for target leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from monthlake.costs.trends import compute_workspace_daily_cost
from monthlake.models import queries
from monthlake.models.failure_risk import score_failure_risk
from monthlake.models.forecast import forecast_daily_cost
from monthlake.models.segments import segment_clusters_by_load
from monthlake.models.team_inference import infer_teams
from monthlake.sources import read_tables
from monthlake.sql_files import load_sql
from tests.comparison import assert_matches_sql, require_data_folder, run_sql
from tests.rows import (
    parse_utc,
    create_system_table_df,
    create_usage_df,
    make_usage_row,
    values,
)

SQL = load_sql()
MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)
larger_scales = pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])


def test_forecast_covers_every_workspace_and_day(spark, tables):
    forecast_df = queries.daily_cost_forecast(spark, tables)
    assert_matches_sql(
        forecast_df.drop("forecast_cost"), SQL["forecast_baselines"], tables
    )
    assert all(0 <= cost < np.inf for cost in values(forecast_df, "forecast_cost"))


@larger_scales
def test_forecast_outperforms_eight_week_mean(spark, scale):
    forecast_pdf = queries.daily_cost_forecast(
        spark, require_data_folder(scale)
    ).toPandas()
    actual = forecast_pdf.actual_cost.astype(float)
    assert ((forecast_pdf.forecast_cost - actual) ** 2).sum() < (
        (forecast_pdf.baseline_cost - actual) ** 2
    ).sum()


def test_forecast_does_not_leak_holdout_data(spark, generated):
    daily_cost_df = compute_workspace_daily_cost(
        *read_tables(spark, generated, "billing_usage", "list_prices")
    )
    with_holdout, without_holdout = (
        sorted(forecast_daily_cost(df, JUNE, 14).drop("actual_cost").collect())
        for df in (daily_cost_df, daily_cost_df.filter(col("usage_date") < JUNE))
    )
    assert with_holdout == without_holdout


def check_segments(clusters_pdf):
    points = clusters_pdf[["avg_cpu", "avg_mem"]].to_numpy()
    by_segment = clusters_pdf.groupby("segment")
    centroids = by_segment[["center_cpu", "center_mem"]].first().to_numpy()
    assert list(by_segment.groups) == list(
        range(min(4, len(np.unique(points, axis=0))))
    )
    assert centroids.tolist() == sorted(centroids.tolist())
    assert (
        np.abs(by_segment[["avg_cpu", "avg_mem"]].mean().to_numpy() - centroids).max()
        <= 0.5
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(
        squared_distances[np.arange(len(points)), clusters_pdf.segment],
        squared_distances.min(axis=1),
    )
    quartiles = [
        group
        for group in np.array_split(points[points[:, 0].argsort()], 4)
        if len(group)
    ]
    assert squared_distances.min(axis=1).sum() <= 1.05 * sum(
        q.var(axis=0).sum() * len(q) for q in quartiles
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_converge_and_meet_quartile_baseline(spark, scale):
    check_segments(
        queries.cluster_load_segments(spark, require_data_folder(scale)).toPandas()
    )


@pytest.mark.parametrize(
    "loads",
    [
        [7.0],
        [7.0, 7.0, 50.0],
        [0.125, 0.25, 0.375, 0.5, 0.5],
        [0.0] * 30 + [1.0, 2.0, 99.0],
    ],
)
def test_segmentation_handles_few_or_near_identical_clusters(spark, loads):
    metrics = {"cpu_system_percent": 0.0, "mem_used_percent": 10.0}
    rows = [
        {"cluster_id": str(index), "cpu_user_percent": cpu, **metrics}
        for index, cpu in enumerate(loads)
    ]
    check_segments(
        segment_clusters_by_load(
            create_system_table_df(spark, "node_timeline", rows), 4
        ).toPandas()
    )


def test_failure_risk_scores_every_recent_run(spark, tables):
    risk_df = queries.run_failure_risk(spark, tables)
    assert_matches_sql(risk_df.drop("risk"), SQL["failure_baselines"], tables)
    assert all(0 <= risk <= 1 for risk in values(risk_df, "risk"))


@larger_scales
def test_failure_risk_auc_meets_baseline_within_tolerance(spark, scale):
    runs_pdf = queries.run_failure_risk(spark, require_data_folder(scale)).toPandas()

    def compute_auc(scores):
        positive_scores = scores[runs_pdf.failed].to_numpy()
        negative_scores = scores[~runs_pdf.failed].to_numpy()
        return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2

    assert compute_auc(runs_pdf.risk) >= max(
        0.6, compute_auc(runs_pdf.baseline_risk) - 0.01
    )


def test_failure_risk_has_no_target_leakage(spark):
    def make_run_row(run_id, day, result_state):
        period_fields = {
            "period_start_time": parse_utc(day),
            "period_end_time": parse_utc(day),
        }
        return {
            "workspace_id": 1,
            "job_id": "j",
            "run_id": run_id,
            "result_state": result_state,
            **period_fields,
        }

    outcomes = [
        (day, result_state)
        for day in ("2025-04-30", "2025-05-01")
        for result_state in ("FAILED", "OK")
    ]
    timeline_df = create_system_table_df(
        spark,
        "job_run_timeline",
        [make_run_row(str(outcome), *outcome) for outcome in outcomes],
    )
    assert values(score_failure_risk(timeline_df, MAY), "risk") == [0.5, 0.5]


def test_team_inference_covers_every_recent_record(spark, tables):
    predictions_df = queries.untagged_team_inference(spark, tables)
    expected_sql = f"SELECT record_id, tagged_team FROM ({SQL['team_baselines']})"
    assert_matches_sql(
        predictions_df.select("record_id", "tagged_team"), expected_sql, tables
    )
    assert all(
        row.predicted_team and 0 < row.confidence < 1
        for row in predictions_df.collect()
    )


@larger_scales
def test_team_inference_outperforms_workspace_majority_baseline(spark, scale):
    data_dir = require_data_folder(scale)
    predictions_pdf = queries.untagged_team_inference(spark, data_dir).toPandas()
    baseline_pdf = run_sql(SQL["team_baselines"], data_dir).to_pandas()
    correct_count = (
        predictions_pdf.predicted_team == predictions_pdf.tagged_team
    ).sum()
    assert correct_count > (baseline_pdf.guessed_team == baseline_pdf.tagged_team).sum()


def test_team_inference_uses_strongest_feature_without_target_leakage(spark):
    def make_tagged_row(record_id, day, team, job_id):
        return make_usage_row(
            record_id,
            day,
            custom_tags=[("team", team)],
            usage_metadata={"job_id": job_id},
        )

    train_rows = [
        make_tagged_row(record_id, "2025-04-30", team, team)
        for record_id, team in zip("abc", "xxy", strict=True)
    ]
    holdout_rows = [
        make_tagged_row("known", "2025-05-01", "z", "y"),
        make_tagged_row("new", "2025-05-01", "z", "other"),
    ]

    predictions_df = infer_teams(
        create_usage_df(spark, *train_rows, *holdout_rows), MAY
    )
    assert sorted(predictions_df.collect()) == [
        ("known", "z", "y", 0.5),
        ("new", "z", "x", 0.5),
    ]
    assert infer_teams(create_usage_df(spark, holdout_rows[0]), MAY).collect() == [
        ("known", "z", None, 0)
    ]
