"""Entry points for the models.

Predictions cover a holdout period and are returned alongside the actual outcomes, so every run also
serves as an evaluation of the model.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from monthlake.costs.trends import compute_workspace_daily_cost
from monthlake.defaults import AS_OF
from monthlake.models.failure_risk import score_failure_risk
from monthlake.models.forecast import forecast_daily_cost
from monthlake.models.segments import segment_clusters_by_load
from monthlake.models.team_inference import infer_teams
from monthlake.periods import month_of, run_day
from monthlake.sources import read_table, read_tables


def daily_cost_forecast(
    spark: SparkSession, source: str, as_of: datetime = AS_OF, days: int = 14
) -> DataFrame:
    """Forecast each workspace's cost for the first days of the month from earlier months."""
    daily_cost = compute_workspace_daily_cost(
        *read_tables(spark, source, "billing_usage", "list_prices")
    )
    return forecast_daily_cost(daily_cost, month_of(run_day(as_of)), days)


def cluster_load_segments(
    spark: SparkSession, source: str, segments: int = 4
) -> DataFrame:
    """Group clusters into load profiles as a basis for sizing policies."""
    return segment_clusters_by_load(
        read_table(spark, source, "node_timeline"), segments
    )


def run_failure_risk(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score the failure risk of each run since the start of last month, training on older runs."""
    timeline = read_table(spark, source, "job_run_timeline")
    return score_failure_risk(timeline, month_of(run_day(as_of), -1))


def untagged_team_inference(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict a team for each record since the start of last month, training on older tags."""
    return infer_teams(
        read_table(spark, source, "billing_usage"), month_of(run_day(as_of), -1)
    )
