"""Predict at start time whether a job run will fail."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, try_divide, zeroifnull

from monthlake.compute.runs import get_finished_runs
from monthlake.functions.dates import midnight_literal
from monthlake.operators.joins import lookup_join
from monthlake.schemas import JOB_KEY, RUN_KEY

# Prior strength: the account-wide failure rate has the weight of this many of the job's own runs.
PRIOR_RUNS = 2


def score_failure_risk(timeline: DataFrame, cutoff_date: date) -> DataFrame:
    """Score runs that started on or after ``cutoff_date``, using earlier runs as training data.

    ``baseline_risk`` is the job's unsmoothed failure rate. ``risk`` is the posterior mean of a
    beta-binomial model, which shrinks the rate of jobs with few runs towards the account-wide rate.
    """
    runs = get_finished_runs(timeline)
    is_train = col("started") < midnight_literal(cutoff_date)
    train_by_job = runs.filter(is_train).groupBy(*JOB_KEY)
    job_stats = train_by_job.agg(
        count("*").alias("past_runs"), count_if("failed").alias("past_failures")
    )
    account_stats = job_stats.select(
        zeroifnull(F.sum("past_failures") / F.sum("past_runs"))
    )
    account_rate = account_stats.scalar()
    num_failures = zeroifnull("past_failures")
    num_runs = zeroifnull("past_runs")
    return lookup_join(runs.filter(~is_train), job_stats, JOB_KEY).select(
        *RUN_KEY,
        "failed",
        coalesce(try_divide(num_failures, num_runs), account_rate).alias(
            "baseline_risk"
        ),
        ((num_failures + PRIOR_RUNS * account_rate) / (num_runs + PRIOR_RUNS)).alias(
            "risk"
        ),
    )
