"""Cost allocation by custom tags.

Many records have identical tags, so records are pre-aggregated by raw tag set and each set is
normalized and exploded only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    explode,
    inline_outer,
    lit,
    when,
)

from monthlake.functions.amounts import total_cost
from monthlake.functions.dates import billing_period, month_start
from monthlake.functions.tags import normalize_tags, tag_entries, extract_team
from monthlake.operators.joins import lookup_join
from monthlake.operators.pricing import priced_records


def compute_cost_by_tag_set(
    usage: DataFrame, prices: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate ``records`` and ``cost`` by billing period, raw ``tags`` and ``extra_keys``."""
    return (
        priced_records(usage, prices, tag_entries().alias("tags"), *extra_keys)
        .groupBy(month_start("usage_date").alias("billing_period"), "tags", *extra_keys)
        .agg(count("*").alias("records"), total_cost().alias("cost"))
        .withColumn("billing_period", billing_period("billing_period"))
    )


def compute_tag_costs(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute monthly cost per tag.

    A record counts in full toward each of its tags. Untagged records are grouped under null.
    """
    return (
        compute_cost_by_tag_set(usage, prices)
        .select(
            "billing_period", inline_outer(normalize_tags("tags")), "records", "cost"
        )
        .groupBy("billing_period", "tag_key", "tag_value")
        .agg(F.sum("records").alias("records"), total_cost().alias("cost"))
    )


def compute_chargeback(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each team's monthly direct cost plus a proportional share of unassigned cost.

    Only teams with a positive cost receive a share. If there are none, the unassigned cost stays on
    a row with a null team, so monthly totals still reconcile.
    """
    team_costs = (
        compute_cost_by_tag_set(usage, prices)
        .groupBy("billing_period", extract_team("tags").alias("team"))
        .agg(total_cost().alias("cost"))
    )
    cost = col("cost")
    is_unassigned = col("team").isNull()
    monthly_totals = team_costs.groupBy("billing_period").agg(
        total_cost(when(is_unassigned, cost)).cast("double").alias("to_share"),
        total_cost(when(~is_unassigned & (cost > 0), cost))
        .cast("double")
        .alias("sharing_cost"),
    )
    share = (
        when(is_unassigned, 1.0)
        .when(cost > 0, cost.cast("double") / col("sharing_cost"))
        .otherwise(0.0)
    )
    return (
        lookup_join(team_costs, monthly_totals, ["billing_period"])
        .filter(~is_unassigned | (col("sharing_cost") == 0))
        .select(
            "billing_period",
            "team",
            when(is_unassigned, 0).otherwise(cost).alias("direct_cost"),
            (share * col("to_share")).alias("shared_cost"),
        )
        .withColumn(
            "total_cost", col("direct_cost").cast("double") + col("shared_cost")
        )
    )


def find_frequent_tags(usage: DataFrame, min_percent: float) -> DataFrame:
    """Return tags present on at least ``min_percent`` of all records, with exact counts."""
    tag_sets = (
        usage.select("record_id", tag_entries().alias("tags"))
        .distinct()
        .groupBy("tags")
    )
    # Append a null sentinel tag to every tag set, so the maximum count is the total record count.
    tags = array_append(coalesce(normalize_tags("tags"), array()), lit(None))
    counts = (
        tag_sets.count()
        .select(explode(tags).alias("tag"), "count")
        .groupBy("tag")
        .agg(F.sum("count").alias("records"))
    )
    total = counts.select(F.max("records")).scalar()
    return counts.select("tag.*", "records", total.alias("total_records")).filter(
        col("tag_key").isNotNull()
        & (col("records") * 100 >= col("total_records") * min_percent)
    )
