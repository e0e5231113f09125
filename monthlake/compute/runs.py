"""Job run results, costs and dependencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from monthlake.functions.amounts import total_cost
from monthlake.functions.dates import (
    MICROS_PER_SECOND,
    billing_period,
    micros_between,
    utc_date,
)
from monthlake.operators.graphs import connected_components, find_forest_roots
from monthlake.operators.joins import lookup_join
from monthlake.operators.ordered import with_window_measures, running_total
from monthlake.operators.pricing import priced_records
from monthlake.operators.versions import get_latest_version
from monthlake.schemas import JOB_KEY, RUN_KEY

FAILURE_STATES = ("FAILED", "TIMED_OUT")


def aggregate_job_runs(timeline: DataFrame) -> DataFrame:
    """Aggregate hourly slices to one row per run. ``repaired`` runs ended more than once."""
    start = col("period_start_time")
    end = col("period_end_time")
    state = col("result_state")
    completion_time = when(state.isNotNull(), end)
    return timeline.groupBy(*RUN_KEY).agg(
        F.min(start).alias("started"),
        F.max(end).alias("ended"),
        F.max(struct(completion_time, state))["result_state"].alias("result"),
        (F.min(completion_time) < F.max(completion_time)).alias("repaired"),
        (F.sum(micros_between(start, end)) / MICROS_PER_SECOND).alias("slice_seconds"),
    )


def get_finished_runs(timeline: DataFrame) -> DataFrame:
    """Return the job runs that have a result, with a ``failed`` flag."""
    runs = aggregate_job_runs(timeline).filter(col("result").isNotNull())
    return runs.withColumn("failed", col("result").isin(*FAILURE_STATES))


def compute_run_costs(
    timeline: DataFrame, usage: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute each run's duration, result and cost. Cost is null for runs with no billed usage."""
    slices = timeline.groupBy(*RUN_KEY, "period_start_time", "period_end_time").agg(
        F.max("result_state").alias("result_state")
    )
    runs = aggregate_job_runs(slices).select(
        *RUN_KEY,
        "started",
        "ended",
        col("slice_seconds").alias("active_seconds"),
        "result"
    )
    return runs.join(_aggregate_billed_cost(usage, prices, RUN_KEY), RUN_KEY, "left")


def compute_failure_costs(
    timeline: DataFrame, usage: DataFrame, prices: DataFrame
) -> DataFrame:
    """Aggregate the cost of failed runs by end month, workspace and termination code.

    A run only counts as failed if its final result is a failure.
    """
    results = timeline.filter(col("result_state").isNotNull())
    final_results = get_latest_version(
        results, RUN_KEY, "period_end_time", "result_state", "termination_code"
    )
    return (
        final_results.filter(col("result_state").isin(*FAILURE_STATES))
        .join(_aggregate_billed_cost(usage, prices, RUN_KEY), RUN_KEY, "left")
        .groupBy(
            billing_period(utc_date("period_end_time")).alias("billing_period"),
            "workspace_id",
            coalesce("termination_code", lit("UNKNOWN")).alias("termination_code"),
        )
        .agg(
            count("*").alias("failed_runs"),
            count("cost").alias("billed_runs"),
            total_cost().alias("cost"),
        )
    )


def compute_job_reliability(timeline: DataFrame) -> DataFrame:
    """Compute the failure rate, repaired run count and longest failure streak per job."""
    # Gaps and islands: consecutive failures share the same running count of non-failed runs.
    runs_with_streak_id = with_window_measures(
        get_finished_runs(timeline),
        JOB_KEY,
        ["started", "run_id"],
        series=running_total((~col("failed")).cast("int")),
    )
    streaks = runs_with_streak_id.groupBy(*JOB_KEY, "series").agg(
        count("*").alias("runs"),
        count_if("failed").alias("failed"),
        count_if("repaired").alias("repaired"),
        F.max(struct("started", "run_id", "result")).alias("last_run"),
    )
    return streaks.groupBy(*JOB_KEY).agg(
        F.sum("runs").alias("runs"),
        F.sum("failed").alias("failed_runs"),
        F.sum("repaired").alias("repaired_runs"),
        (F.sum("failed") / F.sum("runs")).alias("failure_rate"),
        F.max("failed").alias("longest_failure_streak"),
        F.max("last_run")["result"].alias("last_result"),
    )


def compute_run_chain_costs(
    timeline: DataFrame, usage: DataFrame, prices: DataFrame
) -> DataFrame:
    """Roll up the cost of each root run (one with no known parent) and all its descendants."""
    join_key = ["workspace_id", "run_id"]
    runs = timeline.select(*join_key).distinct()
    edges = (
        timeline.filter(col("parent_run_id").isNotNull())
        .groupBy("workspace_id", col("run_id").alias("node"))
        .agg(F.min("parent_run_id").alias("parent"))
    )
    parents = runs.withColumnRenamed("run_id", "parent")
    edges = lookup_join(edges, parents, parents.columns, "left_semi")
    descendants = find_forest_roots(edges, ["workspace_id"]).withColumnRenamed(
        "node", "run_id"
    )
    is_root = col("depth").isNull()
    return (
        runs.join(descendants, join_key, "left")
        .filter(is_root | col("root").isNotNull())
        .join(_aggregate_billed_cost(usage, prices, join_key), join_key, "left")
        .groupBy("workspace_id", coalesce("root", "run_id").alias("root_run_id"))
        .agg(
            count("*").alias("runs"),
            zeroifnull(F.max("depth")).cast("int").alias("max_depth"),
            total_cost(when(is_root, col("cost"))).alias("own_cost"),
            total_cost().alias("chain_cost"),
        )
    )


def group_jobs_by_shared_clusters(timeline: DataFrame) -> DataFrame:
    """Group jobs into connected components, where jobs that share a cluster are connected.

    Each job is linked to the lowest job ID on the cluster, which avoids generating all job pairs.
    """
    cluster_key = ["workspace_id", "cluster_id"]
    group_key = ["workspace_id", "group_job_id"]
    job_clusters = timeline.select(
        *JOB_KEY, explode("compute_ids").alias("cluster_id")
    ).dropna()
    job_clusters = job_clusters.distinct()
    anchor_jobs = job_clusters.groupBy(*cluster_key).agg(
        F.min("job_id").alias("anchor")
    )
    edges = lookup_join(job_clusters, anchor_jobs, cluster_key).withColumnsRenamed(
        {"job_id": "a", "anchor": "b"}
    )
    components = connected_components(edges, ["workspace_id"]).withColumnRenamed(
        "node", "job_id"
    )
    cluster_counts = anchor_jobs.groupBy(
        "workspace_id", col("anchor").alias("job_id")
    ).count()
    members = (
        timeline.select(*JOB_KEY)
        .distinct()
        .join(components, JOB_KEY, "left")
        .select(*JOB_KEY, coalesce("leader", "job_id").alias("group_job_id"))
    )
    group_sizes = (
        members.join(cluster_counts, JOB_KEY, "left")
        .groupBy(*group_key)
        .agg(
            count("*").alias("group_jobs"),
            zeroifnull(F.sum("count")).alias("group_clusters"),
        )
    )
    return lookup_join(members, group_sizes, group_key)


def _aggregate_billed_cost(
    usage: DataFrame, prices: DataFrame, group_key: list[str]
) -> DataFrame:
    usage_with_ids = usage.withColumns(
        {
            "job_id": col("usage_metadata.job_id"),
            "run_id": col("usage_metadata.job_run_id"),
        }
    )
    priced_usage = priced_records(
        usage_with_ids.filter(col("run_id").isNotNull()), prices, *group_key
    )
    return priced_usage.groupBy(*group_key).agg(total_cost().alias("cost"))
