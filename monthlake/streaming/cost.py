"""Aggregate streaming usage records into daily cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, trunc
from pyspark.sql.streaming import StreamingQuery

from monthlake import schemas
from monthlake.functions.amounts import total_cost
from monthlake.functions.usage import product
from monthlake.operators.pricing import with_prices
from monthlake.session import cached
from monthlake.sources import LiveRows, current
from monthlake.storage.partitioned import PartitionedTable
from monthlake.streaming.runner import StreamOptions, start_daily_totals

DAILY_COST_SCHEMA = schemas.struct(
    usage_date=schemas.DATE,
    workspace_id=schemas.LONG,
    product=schemas.STRING,
    records=schemas.LONG,
    cost=schemas.COST,
    month=schemas.DATE,
)


def daily_cost_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of record counts and cost per day, workspace and product.

    It is partitioned by month because a batch of corrections can affect hundreds of days.
    """
    return PartitionedTable(spark, path, DAILY_COST_SCHEMA, "month")


def start_daily_cost(
    usage_df: DataFrame,
    prices: LiveRows,
    table: PartitionedTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a stream that deduplicates records across batches and totals cost by usage date.

    A day is repriced with the current price list whenever it receives a record.
    """
    records_df = usage_df.filter(col("usage_date").isNotNull()).select(
        "record_id",
        "usage_date",
        "workspace_id",
        product().alias("product"),
        "sku_name",
        "usage_start_time",
        "usage_quantity",
        trunc("usage_date", "month").alias("month"),
    )

    def write_totals(deduplicated_df: DataFrame) -> None:
        priced_df = with_prices(deduplicated_df, current(prices))
        grouped = priced_df.groupBy("month", "usage_date", "workspace_id", "product")
        with cached(
            grouped.agg(count("*").alias("records"), total_cost().alias("cost"))
        ) as daily_df:
            table.merge(daily_df, _upsert_days)

    return start_daily_totals(
        records_df, "usage_date", ["record_id"], write_totals, table, options
    )


def _upsert_days(stored: DataFrame, days: DataFrame) -> DataFrame:
    return stored.join(days, "usage_date", "left_anti").unionByName(days)
