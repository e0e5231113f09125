"""Late-arriving records, retractions and restatements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    last_day,
    lit,
    struct,
    when,
    zeroifnull,
)

from monthlake.functions.amounts import total_cost, total_quantity
from monthlake.functions.dates import billing_period, month_start
from monthlake.functions.usage import RETRACTION, is_correction, product
from monthlake.operators.joins import lookup_join
from monthlake.operators.ordered import with_window_measures, position
from monthlake.operators.percentiles import exact_percentiles
from monthlake.operators.pricing import deduplicate_dated_records, priced_records


def compute_net_usage(usage: DataFrame) -> DataFrame:
    """Compute net daily usage per workspace and SKU. Corrections apply to the date they amend."""
    group_keys = ["workspace_id", "sku_name", "usage_unit"]
    quantity = col("usage_quantity")
    correction_flag = col("corrects")
    return (
        deduplicate_dated_records(
            usage, *group_keys, quantity, is_correction().alias("corrects")
        )
        .groupBy("usage_date", *group_keys)
        .agg(
            count("*").alias("records"),
            total_quantity(when(~correction_flag, quantity)).alias("original_quantity"),
            total_quantity(when(correction_flag, quantity)).alias(
                "correction_quantity"
            ),
            total_quantity().alias("net_quantity"),
        )
    )


def find_unmatched_retractions(usage: DataFrame) -> DataFrame:
    """Return retractions whose original charge is missing or already retracted.

    Identical charges are interchangeable, so matching uses counts instead of pairing rows: the n-th
    retraction of a charge is unmatched if the charge occurs fewer than n times.
    """
    is_retraction = col("record_type") == RETRACTION
    quantity = col("usage_quantity")
    charge_key = struct(
        "workspace_id",
        "sku_name",
        "usage_start_time",
        "usage_metadata.*",
        when(is_retraction, -quantity).otherwise(quantity).alias("quantity"),
    ).alias("charge")
    retractions = (
        usage.filter(is_retraction)
        .select(charge_key, "ingestion_date", "record_id")
        .distinct()
    )
    ranked = with_window_measures(
        retractions, ["charge"], ["ingestion_date", "record_id"], turn=position()
    )
    retracted_keys = ranked.filter(col("turn") == 1).select("charge")
    charges = usage.filter(~is_retraction).select(charge_key, "record_id")
    charge_counts = (
        lookup_join(charges, retracted_keys, ["charge"], "left_semi")
        .groupBy("charge")
        .agg(count_distinct("record_id").alias("counterparts"))
    )
    match_count = zeroifnull("counterparts")
    return (
        lookup_join(ranked, charge_counts, ["charge"])
        .filter(col("turn") > match_count)
        .select(
            "record_id",
            "charge.workspace_id",
            "charge.sku_name",
            "charge.usage_start_time",
            (-col("charge.quantity")).alias("usage_quantity"),
            when(match_count == 0, "no_original")
            .otherwise("already_retracted")
            .alias("reason"),
        )
    )


def compute_cost_after_close(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Split monthly cost per product into cost at month end, late usage and late corrections."""
    records = priced_records(
        usage,
        prices,
        "ingestion_date",
        product().alias("product"),
        is_correction().alias("corrects"),
    )
    is_late = coalesce(col("ingestion_date") > last_day("usage_date"), lit(False))
    cost = col("cost")
    correction_flag = col("corrects")
    totals = records.groupBy(
        month_start("usage_date").alias("billing_period"), "product"
    ).agg(
        total_cost(when(~is_late, cost)).alias("cost_at_close"),
        total_cost(when(is_late & ~correction_flag, cost)).alias("late_cost"),
        total_cost(when(is_late & correction_flag, cost)).alias("correction_cost"),
        total_cost().alias("final_cost"),
        F.max("ingestion_date").alias("last_change"),
    )
    return totals.withColumn("billing_period", billing_period("billing_period"))


def compute_ingestion_lags(usage: DataFrame) -> DataFrame:
    """Compute ingestion lag percentiles in days, per month and record type.

    ``after_window`` counts records ingested after their month left the daily export window.
    """
    ingested = usage.filter(col("ingestion_date").isNotNull())
    window_end = last_day(add_months("usage_date", 1))
    lags = deduplicate_dated_records(ingested, "ingestion_date", "record_type").select(
        month_start("usage_date").alias("month"),
        "record_type",
        datediff("ingestion_date", "usage_date").alias("lag"),
        (col("ingestion_date") > window_end).cast("int").alias("after_window"),
    )
    percentiles = {"p50_days": 50, "p95_days": 95, "p99_days": 99, "max_days": 100}
    profile = exact_percentiles(
        lags, ["month", "record_type"], "lag", percentiles, also_sum=["after_window"]
    )
    return profile.select(
        billing_period("month").alias("billing_period"),
        "record_type",
        col("row_count").alias("records"),
        *percentiles,
        "after_window",
    )
