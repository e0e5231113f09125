"""Cost trends over time.

Usage is aggregated by day or month before applying window functions, so window partition size
depends on the date range rather than on a workspace's usage volume.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    months_between,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
    when,
    year,
    zeroifnull,
)

from monthlake.functions.amounts import cost_difference, total_cost
from monthlake.functions.dates import billing_period, date_literal, month_start
from monthlake.operators.pricing import priced_records


def compute_workspace_daily_cost(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute ``cost`` per workspace for each day that has records."""
    records = priced_records(
        usage.dropna(subset="workspace_id"), prices, "workspace_id"
    )
    return records.groupBy("workspace_id", "usage_date").agg(total_cost().alias("cost"))


def compute_monthly_cost_changes(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute month-over-month cost changes per workspace and SKU, filling gaps with zero cost."""
    keys = ["workspace_id", "sku_name"]
    monthly_costs = (
        priced_records(usage, prices, "workspace_id")
        .groupBy(*keys, month_start("usage_date").alias("billed_month"))
        .agg(total_cost().alias("cost"))
    )
    next_billed = lead("billed_month").over(
        Window.partitionBy(*keys).orderBy("billed_month")
    )
    cost = col("cost")
    previous_cost = col("previous_cost")
    filled_months = (
        monthly_costs.withColumn(
            "gap_end", coalesce(add_months(next_billed, -1), "billed_month")
        )
        .withColumn("gap", months_between("gap_end", "billed_month").cast("int"))
        .select("*", explode(sequence(lit(0), "gap")).alias("shift"))
        .select(
            *keys,
            add_months("billed_month", "shift").alias("month"),
            when(col("shift") == 0, cost).otherwise(0).alias("cost"),
        )
    )
    month_window = Window.partitionBy(*keys).orderBy("month")
    ytd_window = Window.partitionBy(*keys, year("month")).orderBy("month")
    change = cost_difference(cost, previous_cost)
    return filled_months.withColumn(
        "previous_cost", lag(cost).over(month_window)
    ).select(
        *keys,
        billing_period("month").alias("billing_period"),
        cost,
        previous_cost,
        change.alias("cost_change"),
        try_divide(change.cast("double"), previous_cost.cast("double")).alias(
            "change_ratio"
        ),
        F.sum(cost).over(ytd_window).alias("year_to_date"),
    )


def detect_cost_spikes(
    daily_cost: DataFrame, baseline_days: int, z_threshold: float
) -> DataFrame:
    """Flag daily costs more than ``z_threshold`` standard deviations above the rolling mean.

    The baseline covers the preceding ``baseline_days`` calendar days, with missing days counted as
    zero cost. Days are reported once their workspace has a full baseline, and are never flagged if
    the baseline has zero variance.
    """
    epoch_day = unix_date("usage_date")
    workspace_window = Window.partitionBy("workspace_id").orderBy(epoch_day)
    baseline_window = workspace_window.rangeBetween(-baseline_days, -1)
    cost = col("cost")
    rolling_stats = daily_cost.select(
        "*",
        (epoch_day - F.min(epoch_day).over(workspace_window)).alias("age"),
        (count(cost).over(baseline_window) / baseline_days).alias("billed_share"),
        F.sum(cost).over(baseline_window).cast("double").alias("billed_total"),
        avg(cost.cast("double")).over(baseline_window).alias("billed_mean"),
        var_pop(cost).over(baseline_window).alias("billed_variance"),
    )
    # Combine billed days and missing (zero-cost) days using the law of total variance.
    share = col("billed_share")
    variance = share * (col("billed_variance") + (1 - share) * col("billed_mean") ** 2)
    mean = zeroifnull("billed_total") / baseline_days
    stddev = sqrt(zeroifnull(variance))
    return rolling_stats.filter(col("age") >= baseline_days).select(
        *daily_cost.columns,
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        ((stddev > 0) & (cost - mean > z_threshold * stddev)).alias("is_anomaly"),
    )


def compute_usage_freshness(
    usage: DataFrame, workspaces: DataFrame, today: date
) -> DataFrame:
    """Compute the usage date range and longest gap per workspace, including unlisted workspaces."""
    dates = (
        usage.select("workspace_id", "usage_date")
        .dropna(subset="workspace_id")
        .distinct()
    )
    prior_date = lag("usage_date").over(
        Window.partitionBy("workspace_id").orderBy("usage_date")
    )
    gap_days = greatest(datediff("usage_date", prior_date) - 1, lit(0))
    usage_stats = (
        dates.withColumn("gap", when(col("usage_date").isNotNull(), gap_days))
        .groupBy("workspace_id")
        .agg(
            F.min("usage_date").alias("first_date"),
            F.max("usage_date").alias("last_date"),
            count("usage_date").cast("int").alias("active_days"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    return (
        workspaces.select("workspace_id", lit(True).alias("listed"))
        .join(usage_stats, "workspace_id", "full")
        .fillna({"listed": False, "active_days": 0})
        .withColumn("days_behind", datediff(date_literal(today), "last_date"))
    )
