"""Cost line items, one per billing record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from monthlake.functions.usage import is_correction
from monthlake.operators.names import with_workspace_names
from monthlake.operators.pricing import (
    MONTH_PARTITION_COLUMNS,
    repartition_by_month_and_record,
    priced_records,
)
from monthlake.schemas import COST


def build_cost_line_items(
    usage: DataFrame, prices: DataFrame, workspaces: DataFrame
) -> DataFrame:
    """Compute list and effective cost for each dated record. Unpriced records have null costs."""
    columns = [
        *MONTH_PARTITION_COLUMNS,
        "workspace_id",
        is_correction().alias("is_correction"),
    ]
    records = priced_records(repartition_by_month_and_record(usage), prices, *columns)
    return with_workspace_names(records, workspaces).select(
        "record_id",
        "billing_period",
        "workspace_name",
        "sku_name",
        "is_correction",
        "usage_quantity",
        "unit_price",
        col("cost").cast(COST).alias("list_cost"),
        (col("usage_quantity") * col("effective_price"))
        .cast(COST)
        .alias("effective_cost"),
    )
