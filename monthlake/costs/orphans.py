"""Usage billed to resources that are deleted or missing from the change logs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from monthlake.functions.amounts import total_cost
from monthlake.functions.usage import resource_id, resource_type
from monthlake.operators.joins import lookup_join
from monthlake.operators.names import read_available_change_logs
from monthlake.operators.pricing import priced_records
from monthlake.operators.versions import get_latest_version
from monthlake.schemas import RESOURCE_KEY
from monthlake.sources import Source


def find_orphaned_resources(source: Source) -> DataFrame:
    """Return the cost of each resource that was ``never_logged`` or ran ``after_deletion``.

    Orphaned usage has no owner to stop it. Filtering runs before deduplication to reduce the rows
    compared. Resource types whose change log cannot be read are skipped.
    """
    usage = source("billing_usage")
    prices = source("list_prices")
    change_logs = read_available_change_logs(source, lambda _: "delete_time")
    versions = reduce(DataFrame.unionByName, change_logs.values())
    latest_versions = get_latest_version(
        versions, RESOURCE_KEY, "change_time", "delete_time"
    )
    billed_usage = usage.filter(resource_type().isin(*change_logs)).withColumns(
        {"resource_type": resource_type(), "resource_id": resource_id()}
    )
    finding = when(col("change_time").isNull(), "never_logged").when(
        col("usage_start_time") >= col("delete_time"), "after_deletion"
    )
    orphaned = lookup_join(billed_usage, latest_versions, RESOURCE_KEY).filter(
        finding.isNotNull()
    )
    return (
        priced_records(orphaned, prices, *RESOURCE_KEY, finding.alias("finding"))
        .groupBy(*RESOURCE_KEY, "finding")
        .agg(
            count("*").alias("records"),
            F.min("usage_date").alias("first_date"),
            F.max("usage_date").alias("last_date"),
            total_cost().alias("cost"),
        )
    )
