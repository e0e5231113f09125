"""Convert usage to charges in FOCUS, the FinOps Open Cost and Usage Specification.

Cloud providers export billing data in this format, so these charges can be unioned with theirs.
Column names and fixed values follow the specification; the ``x_`` prefix marks custom columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    concat_ws,
    last_day,
    lit,
    map_from_entries,
    to_json,
    unix_seconds,
    when,
    zeroifnull,
)

from monthlake.functions.dates import day_start, month_start
from monthlake.functions.maps import constant_map
from monthlake.functions.tags import tag_entries
from monthlake.functions.usage import is_correction, product, resource_id, resource_type
from monthlake.operators.names import with_resource_names, with_workspace_names
from monthlake.operators.pricing import (
    MONTH_PARTITION_COLUMNS,
    repartition_by_month_and_record,
    priced_records,
)
from monthlake.schemas import COST

# The FOCUS service category for each billed product. Unlisted products map to "Other".
SERVICE_CATEGORIES = {
    "ALL_PURPOSE": "Analytics",
    "FLOWS": "Analytics",
    "JOBS": "Analytics",
    "NETWORKING": "Networking",
    "SERVING": "AI and Machine Learning",
    "SQL": "Databases",
    "STORAGE": "Storage",
}


def build_open_format_charges(
    usage: DataFrame,
    prices: DataFrame,
    workspaces: DataFrame,
    resource_names: DataFrame,
    provider: str = "Data Platform",
    currency: str = "USD",
) -> DataFrame:
    """Build one charge per dated record of ``usage``, which must already have a ``region`` column.

    FOCUS does not allow null costs, so an unpriced record costs 0 in ``currency`` and has
    ``x_Priced`` set to false. ``billing_period`` is added for partitioning by month.
    """
    endpoint = col("usage_metadata.endpoint_name")
    endpoint_type = when(endpoint.isNotNull(), "endpoint")
    resource_columns = {
        "resource_type": coalesce(resource_type(), endpoint_type),
        "resource_id": coalesce(resource_id(), endpoint),
    }
    records = priced_records(
        repartition_by_month_and_record(
            with_resource_names(usage.withColumns(resource_columns), resource_names)
        ),
        prices,
        *MONTH_PARTITION_COLUMNS,
        "account_id",
        "workspace_id",
        "cloud",
        "region",
        "record_type",
        "usage_end_time",
        "usage_unit",
        "ingestion_date",
        product().alias("product"),
        *resource_columns,
        "resource_name",
        tag_entries().alias("tags"),
    )
    enriched = with_workspace_names(records, workspaces)
    columns = (
        _account_columns(provider)
        | _charge_columns()
        | _pricing_columns(currency)
        | _resource_columns()
        | _extension_columns()
    )
    return enriched.select(*[value.alias(name) for name, value in columns.items()])


def _account_columns(provider: str) -> dict[str, Column]:
    return {
        "BillingAccountId": col("account_id"),
        "BillingAccountName": lit(None).cast("string"),
        "SubAccountId": col("workspace_id").cast("string"),
        "SubAccountName": col("workspace_name"),
        "ProviderName": lit(provider),
        "PublisherName": lit(provider),
        "InvoiceIssuerName": lit(provider),
    }


def _charge_columns() -> dict[str, Column]:
    month = month_start("usage_date")
    # FOCUS classifies a change as a correction only if its period has already been invoiced.
    is_after_invoice = col("ingestion_date") > last_day("usage_date")
    return {
        "BillingPeriodStart": day_start(month),
        "BillingPeriodEnd": day_start(add_months(month, 1)),
        "ChargePeriodStart": col("usage_start_time"),
        "ChargePeriodEnd": col("usage_end_time"),
        "ChargeCategory": lit("Usage"),
        "ChargeClass": when(is_correction() & is_after_invoice, "Correction"),
        "ChargeFrequency": lit("Usage-Based"),
        "ChargeDescription": concat_ws(" of ", "usage_unit", "sku_name"),
    }


def _pricing_columns(currency: str) -> dict[str, Column]:
    quantity = col("usage_quantity")
    list_price = col("unit_price")
    contracted_price = coalesce("effective_price", list_price)
    contracted_cost = zeroifnull(quantity * contracted_price).cast(COST)
    price_version = unix_seconds("price_start_time").cast("string")
    return {
        "SkuId": col("sku_name"),
        "SkuPriceId": concat("sku_name", lit("@"), price_version),
        "ConsumedQuantity": quantity,
        "ConsumedUnit": col("usage_unit"),
        "PricingCategory": lit("Standard"),
        "PricingQuantity": quantity,
        "PricingUnit": col("usage_unit"),
        "BillingCurrency": coalesce("currency_code", lit(currency)),
        "ListUnitPrice": list_price,
        "ListCost": zeroifnull("cost").cast(COST),
        "ContractedUnitPrice": contracted_price,
        "ContractedCost": contracted_cost,
        "EffectiveCost": contracted_cost,
        "BilledCost": contracted_cost,
    }


def _resource_columns() -> dict[str, Column]:
    category = constant_map(SERVICE_CATEGORIES)[col("product")]
    return {
        "ServiceName": col("product"),
        "ServiceCategory": coalesce(category, lit("Other")),
        "RegionId": col("region"),
        "RegionName": col("region"),
        "ResourceId": col("resource_id"),
        "ResourceName": col("resource_name"),
        "ResourceType": col("resource_type"),
        "Tags": to_json(map_from_entries("tags")),
    }


def _extension_columns() -> dict[str, Column]:
    return {
        "x_RecordId": col("record_id"),
        "x_RecordType": col("record_type"),
        "x_Cloud": col("cloud"),
        "x_Priced": col("unit_price").isNotNull(),
        "billing_period": col("billing_period"),
    }
