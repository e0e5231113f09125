"""Cost breakdowns by region and product, by resource and by owner."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    lit,
    row_number,
    when,
)

from monthlake.functions.amounts import sum_or_zero, total_cost
from monthlake.functions.dates import billing_period, month_start
from monthlake.functions.usage import product, resource_id, resource_type
from monthlake.operators.joins import lookup_join
from monthlake.operators.ordered import as_of_join
from monthlake.operators.pricing import priced_records
from monthlake.operators.regions import Regions

UNKNOWN_OWNER = "(unknown)"


def compute_cost_rollup(
    usage: DataFrame, prices: DataFrame, workspaces: DataFrame, regions: Regions
) -> DataFrame:
    """Roll up cost by month, region and product; ``grain`` is each row's aggregation level.

    Records are pre-aggregated by workspace (or region, if present) to keep the region lookup and
    the rollup small.
    """
    location_col = "region" if "region" in usage.columns else "workspace_id"
    location_costs = (
        priced_records(usage, prices, location_col, product().alias("product"))
        .groupBy(month_start("usage_date").alias("month"), location_col, "product")
        .agg(
            count("*").alias("records"),
            count_if(col("unit_price").isNull()).alias("unpriced_records"),
            total_cost().alias("cost"),
        )
    )
    grain = (
        when(grouping("product") == 0, "product")
        .when(grouping("region") == 0, "region")
        .when(grouping("month") == 0, "month")
        .otherwise("total")
    )
    # Spark's rollup returns no rows for empty input. A placeholder row guarantees a grand total.
    placeholder_row = usage.sparkSession.range(1).select()
    totals = (
        regions.fill_in(location_costs, workspaces)
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("month", "region", "product")
        .agg(
            grain.alias("grain"),
            sum_or_zero("records").alias("records"),
            sum_or_zero("unpriced_records").alias("unpriced_records"),
            total_cost().alias("cost"),
        )
        .filter((col("records") > 0) | (col("grain") == "total"))
    )
    return totals.select(
        "grain",
        billing_period("month").alias("billing_period"),
        "region",
        "product",
        "records",
        "unpriced_records",
        "cost",
    )


def get_top_resources_by_cost(
    usage: DataFrame, prices: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` resources by cost per month and type, with the type's total cost.

    Spark applies the limit within each task before the final ranking, which avoids sorting an
    entire month.
    """
    records = priced_records(
        usage.filter(resource_id().isNotNull()),
        prices,
        "workspace_id",
        resource_type().alias("resource_type"),
        resource_id().alias("resource_id"),
    )
    group_keys = ["month", "resource_type"]
    resource_costs = (
        records.withColumn("month", month_start("usage_date"))
        .groupBy(*group_keys, "workspace_id", "resource_id")
        .agg(total_cost().alias("cost"))
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("cost"), asc_nulls_last("workspace_id"), "resource_id"
    )
    ranked = resource_costs.withColumn("cost_rank", row_number().over(rank_window))
    type_costs = resource_costs.groupBy(*group_keys).agg(
        total_cost().alias("type_cost")
    )
    return lookup_join(
        ranked.filter(col("cost_rank") <= top_n), type_costs, group_keys
    ).select(
        billing_period("month").alias("billing_period"),
        "resource_type",
        "cost_rank",
        "workspace_id",
        "resource_id",
        "cost",
        "type_cost",
    )


def compute_cost_by_cluster_owner(
    usage: DataFrame, prices: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Compute monthly cluster cost per owner, using the owner as of each record's end time."""
    join_keys = ["workspace_id", "cluster_id"]
    cluster_usage = usage.filter(col("usage_metadata.cluster_id").isNotNull())
    records = priced_records(
        cluster_usage,
        prices,
        "workspace_id",
        "usage_metadata.cluster_id",
        "usage_end_time",
    )
    hourly_costs = records.groupBy(
        *join_keys, "usage_end_time", month_start("usage_date").alias("month")
    ).agg(count("*").alias("records"), total_cost().alias("cost"))
    owners = clusters.select(*join_keys, "change_time", "owned_by")
    return (
        as_of_join(hourly_costs, owners, join_keys, "usage_end_time", "change_time")
        .groupBy("month", coalesce("owned_by", lit(UNKNOWN_OWNER)).alias("owner"))
        .agg(
            F.sum("records").alias("records"),
            count_distinct("cluster_id").alias("cluster_count"),
            total_cost().alias("cost"),
        )
        .withColumn("month", billing_period("month"))
        .withColumnRenamed("month", "billing_period")
    )
