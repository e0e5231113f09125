"""Price usage records. All cost calculations in the library originate in this module."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_union,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
)

from monthlake.functions.dates import billing_period
from monthlake.operators.joins import broadcast_if_small
from monthlake.operators.versions import deduplicate_by

MONTH_PARTITION_COLUMNS = ("billing_period", "bucket")

# One month of data uses about a quarter of the tasks; a full year writes about three files per task.
_TASKS_PER_BUCKET = 4


def build_price_spans(prices_df: DataFrame) -> DataFrame:
    """Split the price list into non-overlapping spans so that joins cannot duplicate usage rows.

    Price periods are half-open intervals ``[start, end)``, with a null end for the current price.
    Where periods overlap, the one with the latest start applies. Gaps are not filled. The number of
    periods per SKU is bounded by its price changes, regardless of account size.
    """
    period = struct(
        col("price_start_time").alias("start"),
        col("price_end_time").alias("end"),
        col("pricing.default").alias("unit_price"),
        col("pricing.effective_list.default").alias("effective_price"),
        "currency_code",
    )
    boundaries = sort_array(array_compact(array_union("periods.start", "periods.end")))
    sku_periods_df = prices_df.groupBy("sku_name").agg(
        collect_set(period).alias("periods")
    )
    spans_df = sku_periods_df.withColumn("edges", boundaries).select(
        "*", posexplode("edges").alias("edge_number", "priced_from")
    )
    active_periods = F.filter(
        "periods",
        lambda p: _interval_contains(p["start"], p["end"], col("priced_from")),
    )
    return spans_df.select(
        col("sku_name").alias("priced_sku"),
        "priced_from",
        get("edges", col("edge_number") + 1).alias("priced_until"),
        array_max(active_periods).alias("price"),
        size(active_periods).alias("periods_in_force"),
    )


def with_price_spans(usage_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Left join price spans by SKU and usage start time. Usage before a SKU's first span gets nulls."""
    join_condition = (col("sku_name") == col("priced_sku")) & _interval_contains(
        col("priced_from"), col("priced_until"), col("usage_start_time")
    )
    return usage_df.join(
        broadcast_if_small(build_price_spans(prices_df), origin=prices_df),
        join_condition,
        "left",
    )


def with_prices(usage_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Add the list ``cost`` and the price in effect at the usage start time.

    The price columns are ``unit_price``, ``effective_price``, ``currency_code`` and
    ``price_start_time``. All are null if the SKU had no price at that time.
    """
    return with_price_spans(usage_df, prices_df).select(
        *usage_df.columns,
        "price.unit_price",
        "price.effective_price",
        "price.currency_code",
        col("price.start").alias("price_start_time"),
        (col("usage_quantity") * col("price.unit_price")).alias("cost"),
    )


def deduplicate_dated_records(usage_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct ``record_id``, ``usage_date`` and ``columns`` for rows with a non-null date.

    Rows sharing an ID are redeliveries of the same record. Only the selected columns are shuffled.
    """
    dated_df = usage_df.filter(col("usage_date").isNotNull())
    return deduplicate_by(dated_df, ["record_id"], "usage_date", *columns)


def repartition_by_month_and_record(usage_df: DataFrame) -> DataFrame:
    """Add ``MONTH_PARTITION_COLUMNS`` and repartition by them ahead of a month-partitioned write.

    This colocates duplicate records, so deduplication needs no further shuffle as long as these
    columns are retained. Each task also writes to only a few months.
    """
    num_partitions = int(usage_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(
        F.hash("record_id"), lit(math.ceil(num_partitions / _TASKS_PER_BUCKET))
    )
    period = coalesce(billing_period("usage_date"), lit("none"))
    bucketed_df = usage_df.withColumns({"billing_period": period, "bucket": bucket})
    return bucketed_df.repartition(*MONTH_PARTITION_COLUMNS)


def priced_records(
    usage_df: DataFrame, prices_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return deduplicated, dated records with their SKU, start time, quantity, prices and cost."""
    records_df = deduplicate_dated_records(
        usage_df, "sku_name", "usage_start_time", "usage_quantity", *columns
    )
    return with_prices(records_df, prices_df)


def _interval_contains(start: Column, end: Column, timestamp: Column) -> Column:
    return (start <= timestamp) & (end.isNull() | (timestamp < end))
