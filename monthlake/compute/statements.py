"""SQL statement concurrency, latency, recurrence and cost attribution."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from monthlake.functions.amounts import sum_or_zero, total_cost
from monthlake.functions.dates import date_literal, midnight_literal, utc_date
from monthlake.functions.statements import normalize_statement
from monthlake.operators.joins import apportion
from monthlake.operators.ordered import with_window_measures, running_total
from monthlake.operators.percentiles import approx_percentiles
from monthlake.operators.pricing import priced_records
from monthlake.schemas import WAREHOUSE_KEY

UNKNOWN_USER = "(unknown)"
IDLE_USER = "(idle)"


def filter_warehouse_statements(history: DataFrame) -> DataFrame:
    """Filter to statements that ran on a warehouse and add a ``warehouse_id`` column."""
    warehouse_id = col("compute.warehouse_id")
    return history.filter(warehouse_id.isNotNull()).withColumn(
        "warehouse_id", warehouse_id
    )


def build_concurrency_deltas(history: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each statement into (``instant``, ``change``) rows: +1 at start and -1 at end."""
    deltas = array(
        struct(col("start_time").alias("instant"), lit(1).alias("change")),
        struct(col("end_time").alias("instant"), lit(-1).alias("change")),
    )
    valid_statements = filter_warehouse_statements(history).filter(
        col("end_time") > col("start_time")
    )
    return valid_statements.select(*WAREHOUSE_KEY, inline(deltas), *columns)


def compute_daily_concurrency(history: DataFrame) -> DataFrame:
    """Compute peak concurrency, peak time and queued statement count per warehouse and UTC day."""
    is_start = col("change") > 0
    net_deltas = (
        build_concurrency_deltas(
            history, (col("waiting_at_capacity_duration_ms") > 0).alias("waited")
        )
        .groupBy(*WAREHOUSE_KEY, "instant")
        .agg(
            F.sum("change").alias("change"),
            count_if(is_start).alias("started"),
            count_if(is_start & col("waited")).alias("queued"),
        )
    )
    timeline = with_window_measures(
        net_deltas, WAREHOUSE_KEY, ["instant"], running=running_total("change")
    )
    return (
        timeline.filter(col("started") > 0)
        .groupBy(*WAREHOUSE_KEY, utc_date("instant").alias("query_date"))
        .agg(
            F.sum("started").alias("statements"),
            F.max("running").alias("peak_concurrency"),
            min_by("instant", struct(-col("running"), "instant")).alias("peak_time"),
            F.sum("queued").alias("queued_statements"),
        )
    )


def allocate_cost_by_user(
    usage: DataFrame, prices: DataFrame, history: DataFrame, start_date: date
) -> DataFrame:
    """Allocate each warehouse's daily cost to users in proportion to statement task time."""
    day_key = [*WAREHOUSE_KEY, "usage_date"]
    warehouse_usage = usage.filter(
        (col("usage_date") >= date_literal(start_date))
        & col("workspace_id").isNotNull()
        & col("usage_metadata.warehouse_id").isNotNull()
    )
    daily_costs = (
        priced_records(
            warehouse_usage, prices, "workspace_id", "usage_metadata.warehouse_id"
        )
        .groupBy(*day_key)
        .agg(total_cost().alias("cost"))
    )
    task_ms = col("total_task_duration_ms")
    user_task_time = (
        filter_warehouse_statements(history)
        .filter((task_ms > 0) & (col("start_time") >= midnight_literal(start_date)))
        .withColumn("usage_date", utc_date("start_time"))
        .fillna({"executed_by": UNKNOWN_USER})
        .groupBy(*day_key, "executed_by")
        .agg(count("*").alias("statements"), F.sum(task_ms).alias("task_ms"))
    )
    allocations = apportion(daily_costs, user_task_time, day_key, "cost", "task_ms")
    return allocations.fillna({"executed_by": IDLE_USER, "statements": 0, "task_ms": 0})


def find_recurring_statements(history: DataFrame) -> DataFrame:
    """Find statements that ran more than once in a workspace, ignoring literal values."""
    # Exclude empty normalized statements with a conditional sum. A filter would be pushed down
    # below the aggregation, causing every statement to be normalized twice.
    by_user = history.groupBy(
        "workspace_id",
        normalize_statement("statement_text").alias("shape"),
        "executed_by",
    ).agg(
        count("*").alias("statements"),
        F.sum("total_task_duration_ms").alias("task_ms"),
        F.sum("read_bytes").alias("read_bytes"),
    )
    by_statement = by_user.groupBy("workspace_id", "shape").agg(
        F.sum(when(col("shape") != "", col("statements"))).alias("statements"),
        count("executed_by").alias("user_count"),
        sum_or_zero("task_ms").alias("task_ms"),
        sum_or_zero("read_bytes").alias("read_bytes"),
    )
    return by_statement.filter(col("statements") > 1)


def compute_latency_percentiles(history: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles of finished statements per warehouse and type."""
    duration_col = "total_duration_ms"
    return (
        filter_warehouse_statements(history)
        .filter((col("execution_status") == "FINISHED") & col(duration_col).isNotNull())
        .fillna({"statement_type": "UNKNOWN"})
        .groupBy(*WAREHOUSE_KEY, "statement_type")
        .agg(
            count("*").alias("statements"),
            F.max(duration_col).alias("max_ms"),
            *approx_percentiles(
                duration_col, {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
            ),
        )
    )
