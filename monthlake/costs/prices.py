"""Price list validation, price-volume analysis and commitment sizing."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    last,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from monthlake.functions.amounts import cost_difference, total_cost, total_quantity
from monthlake.functions.dates import (
    HOUR,
    billing_period,
    midnight_literal,
    month_start,
    time_bucket_index,
)
from monthlake.functions.usage import product
from monthlake.operators.pricing import (
    deduplicate_dated_records,
    priced_records,
    with_price_spans,
)
from monthlake.schemas import COST
from monthlake.storage.scratch import materialize


def find_price_gaps_and_overlaps(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Return price list intervals in which billed usage has no price or multiple prices.

    The ``fault`` is ``not_listed`` before a SKU's first period, ``gap`` between or after periods,
    ``no_amount`` for a period without a list price and ``overlap`` where several periods apply.
    Valid rows are filtered out before deduplication, so only the affected records are shuffled.
    """
    period_count = col("periods_in_force")
    fault = (
        when(period_count.isNull(), "not_listed")
        .when(period_count == 0, "gap")
        .when(col("price.unit_price").isNull(), "no_amount")
        .when(period_count > 1, "overlap")
    )
    affected = with_price_spans(usage, prices).filter(fault.isNotNull())
    bounds = [
        col("priced_from").alias("fault_start"),
        col("priced_until").alias("fault_end"),
    ]
    return (
        deduplicate_dated_records(
            affected, "sku_name", fault.alias("fault"), *bounds, "usage_quantity"
        )
        .groupBy("sku_name", "fault", "fault_start", "fault_end")
        .agg(count("*").alias("records"), total_quantity().alias("net_quantity"))
    )


def compute_price_volume_effects(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Decompose each SKU's month-over-month cost change into volume, unpriced and price effects.

    Each SKU has a row for every month from its first through the last in the dataset, so its
    changes sum to its latest cost. ``volume_effect`` is the change in quantity, priced or not, at
    the SKU's previous average price. ``unpriced_effect`` is the change due to price list gaps at
    that price, and ``price_effect`` is the residual. Without a previous price, the current one is
    used.
    """
    totals = (
        priced_records(usage, prices)
        .groupBy("sku_name", month_start("usage_date").alias("month"))
        .agg(
            total_quantity().alias("net_quantity"),
            total_quantity(when(isnull("cost"), col("usage_quantity"))).alias(
                "unpriced"
            ),
            total_cost().alias("cost"),
        )
    )
    sku_months = materialize(totals, "sku-months")
    last_month = lit(sku_months.agg(F.max("month")).first()[0]).cast("date")
    month_range = sequence(F.min("month"), last_month, expr("INTERVAL 1 MONTH"))
    calendar = sku_months.groupBy("sku_name").agg(explode(month_range).alias("month"))
    filled_months = calendar.join(sku_months, ["sku_name", "month"], "left").fillna(0)

    sku_window = Window.partitionBy("sku_name").orderBy("month")
    priced_quantity = (col("net_quantity") - col("unpriced")).cast("double")
    price = try_divide(col("cost").cast("double"), priced_quantity)
    prior_window = sku_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_price = coalesce(
        last(price, ignorenulls=True).over(prior_window), price, lit(0.0)
    )

    def compute_quantity_effect(column: str) -> Column:
        return (col(column) - lag(column, 1, 0).over(sku_window)).cast(
            "double"
        ) * prior_price

    effects = filled_months.select(
        billing_period("month").alias("billing_period"),
        "sku_name",
        "net_quantity",
        col("unpriced").alias("unpriced_quantity"),
        "cost",
        cost_difference(col("cost"), lag("cost", 1, 0).over(sku_window)).alias(
            "cost_change"
        ),
        compute_quantity_effect("net_quantity").alias("volume_effect"),
        (0 - compute_quantity_effect("unpriced")).alias("unpriced_effect"),
    )
    residual = col("cost_change") - col("volume_effect") - col("unpriced_effect")
    return effects.withColumn("price_effect", F.round(residual, COST.scale))


def find_optimal_commitments(
    usage: DataFrame,
    prices: DataFrame,
    start_date: date,
    days: int,
    discounts: Sequence[int],
) -> DataFrame:
    """Find the hourly commitment that maximizes historical savings per product and discount.

    Discounts are percentages. A commitment is billed at the discounted rate every hour, used or
    not, and overage is billed at list price. Raising it saves money while the fraction of hours
    that reach it exceeds the fraction of list price paid, so the optimum is the hourly spend at
    the break-even rank.
    """
    if not all(0 < percent < 100 for percent in discounts):
        raise ValueError(
            f"discounts must lie between 0 and 100 percent, but are {discounts}"
        )
    hours = 24 * days
    start = col("usage_start_time")
    recent_usage = usage.filter(
        (start >= midnight_literal(start_date))
        & (start < midnight_literal(start_date + timedelta(days)))
    )
    rank_window = Window.partitionBy("product").orderBy(desc("spend"))
    hourly_spend = (
        priced_records(recent_usage, prices, product().alias("product"))
        .groupBy("product", time_bucket_index(start, HOUR))
        .agg(greatest(total_cost(), lit(0)).alias("spend"))
        .withColumn("rank", row_number().over(rank_window))
    )
    rank = col("rank")
    spend = col("spend")
    paid_percent = 100 - col("discount_percent")
    break_even_rank = ceil(paid_percent * hours / 100)
    scenarios = (
        hourly_spend.withColumn(
            "discount_percent", explode(lit(sorted(set(discounts))))
        )
        .groupBy("product", "discount_percent")
        .agg(
            total_cost(spend).alias("list_cost"),
            total_cost(when(rank == break_even_rank, spend)).alias("hourly_commitment"),
            total_cost(when(rank > break_even_rank, spend))
            .cast("double")
            .alias("in_quieter_hours"),
        )
    )
    commitment = col("hourly_commitment").cast("double")
    covered_cost = commitment * break_even_rank + col("in_quieter_hours")
    return scenarios.withColumns(
        {
            "covered_cost": covered_cost,
            "utilization": try_divide(covered_cost, commitment * hours),
            "saving": covered_cost - commitment * hours * paid_percent / 100,
        }
    ).drop("in_quieter_hours")
