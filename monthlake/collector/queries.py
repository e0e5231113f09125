"""Entry points for the load jobs. Without a ``target`` they write to a new scratch directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from monthlake.collector.cost_lines import build_cost_line_items
from monthlake.collector.keys import compute_join_fan_out, find_duplicate_keys
from monthlake.collector.open_format import build_open_format_charges
from monthlake.collector.validation import QUARANTINED, load_records
from monthlake.defaults import METASTORE_ID
from monthlake.functions.usage import resource_id, resource_type
from monthlake.operators.names import get_current_names, with_resource_names
from monthlake.operators.regions import Regions
from monthlake.sources import open_source, read_table
from monthlake.storage.partitioned import overwrite_by_month
from monthlake.storage.scratch import work_folder


def dimension_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate lookup keys and how many billing rows a join on each would add."""
    load_table = partial(read_table, spark, source)
    return compute_join_fan_out(
        load_table("billing_usage"), find_duplicate_keys(load_table)
    )


def usage_resource_names(spark: SparkSession, source: str) -> DataFrame:
    """List each billed job, pipeline, warehouse and cluster with its current name and row count."""
    load_table = partial(read_table, spark, source)
    billed_resources = (
        load_table("billing_usage")
        .filter(resource_id().isNotNull())
        .groupBy(
            "workspace_id",
            resource_type().alias("resource_type"),
            resource_id().alias("resource_id"),
        )
        .agg(count("*").alias("row_count"))
    )
    return with_resource_names(billed_resources, get_current_names(load_table)).select(
        "workspace_id",
        "resource_type",
        "resource_id",
        "resource_name",
        "named",
        "row_count",
    )


def usage_load_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate, validate and load billing records, and return the quarantined ones."""
    loaded_records = load_records(
        open_source(spark, source)("billing_usage"),
        read_table(spark, source, "workspaces"),
        read_table(spark, source, "list_prices"),
        target or work_folder(spark, "checked-usage"),
    )
    quarantined = loaded_records.filter(col("outcome") == QUARANTINED)
    return quarantined.select(
        "record_id", "reasons", "copies", "sku_name", "usage_quantity"
    )


def cost_line_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return one cost line item per billing record, partitioned by month."""
    load_table = partial(read_table, spark, source)
    line_items = build_cost_line_items(
        load_table("billing_usage"), load_table("list_prices"), load_table("workspaces")
    )
    return overwrite_by_month(
        line_items, target or work_folder(spark, "cost-lines")
    ).read()


def open_cost_format_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    metastore_id: str | None = None,
    region_map: str = "{}",
) -> DataFrame:
    """Write usage as FOCUS charges partitioned by month, and return them.

    Exported usage keeps its regions. Other usage has no default region when written to a
    ``target`` without a ``metastore_id``.
    """
    metastore_id = metastore_id or ("" if target else METASTORE_ID)
    load_table = partial(read_table, spark, source)
    workspaces = load_table("workspaces")
    usage = Regions.parse(metastore_id, region_map).fill_in(
        load_table("billing_usage"), workspaces
    )
    charges = build_open_format_charges(
        usage, load_table("list_prices"), workspaces, get_current_names(load_table)
    )
    charges_table = overwrite_by_month(charges, target or work_folder(spark, "charges"))
    return charges_table.read().drop("billing_period")
