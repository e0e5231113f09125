"""Validate billing records, accepting them for costing or quarantining them for review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from monthlake import schemas
from monthlake.operators.joins import broadcast_if_small
from monthlake.operators.pricing import repartition_by_month_and_record, with_prices
from monthlake.operators.versions import COPIES_COLUMN, count_copies
from monthlake.storage.writes import rebuild_table

CHECKED_TABLE = "checked_usage"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def validate_records(
    usage: DataFrame, workspaces: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return distinct records with a ``copies`` count and comma-separated failure ``reasons``.

    Raises:
        SchemaError: A declared column is missing from the source or has a different type.
    """
    schemas.require_columns(usage.schema, schemas.BILLING_USAGE)
    known_workspaces = broadcast_if_small(
        workspaces.select("workspace_id", lit(True).alias("listed"))
    )
    records = with_prices(count_copies(usage), prices).join(
        known_workspaces, "workspace_id", "left"
    )
    failure_conditions = {
        "no_date": col("usage_date").isNull(),
        "unknown_workspace": col("workspace_id").isNotNull() & col("listed").isNull(),
        "no_price": col("unit_price").isNull(),
    }
    reasons = concat_ws(
        ",", *[when(condition, name) for name, condition in failure_conditions.items()]
    )
    return records.select(*usage.columns, COPIES_COLUMN, reasons.alias("reasons"))


def load_records(
    usage: DataFrame, workspaces: DataFrame, prices: DataFrame, target: str
) -> DataFrame:
    """Write and return validated records, partitioned by ``outcome`` and month under ``target``.

    Both outcomes are overwritten, so a rerun that accepts a previously quarantined record does not
    leave it in both partitions. A failed load leaves the previous table intact.
    """
    schemas.require_columns(usage.schema, schemas.BILLING_USAGE)
    validated = validate_records(
        repartition_by_month_and_record(usage), workspaces, prices
    ).drop("bucket")
    outcome = when(col("reasons") == "", ACCEPTED).otherwise(QUARANTINED)
    partition_columns = ["outcome", "billing_period"]
    return rebuild_table(
        validated.withColumn("outcome", outcome),
        target,
        CHECKED_TABLE,
        partition_columns,
    )
