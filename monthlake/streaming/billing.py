"""Append streaming usage records to the billing lake."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from monthlake.export import ExportConfig
from monthlake.lake.appending import append_batch
from monthlake.storage.billing_lake import BillingLake
from monthlake.streaming.runner import StreamOptions, start_foreach_batch


def start_billing_export(
    usage_df: DataFrame,
    config: ExportConfig,
    options: StreamOptions,
    workspaces_df: DataFrame | None = None,
) -> StreamingQuery:
    """Start a stream that appends usage to monthly partitions and updates their manifests.

    Late rows are always accepted, and rows with a null ``usage_date`` are dropped. The stream
    replaces the daily billing export; the two must not write to the same lake.
    """
    lake = BillingLake.under(usage_df.sparkSession, config.root)

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        enriched_df = config.regions.attach(batch_df, workspaces_df)
        prefix = f"batch-{batch_key}-"
        config.retry.run(
            prefix, lambda: append_batch(lake, enriched_df, prefix, config.lookback)
        )

    return start_foreach_batch(
        usage_df.filter(col("usage_date").isNotNull()), process_batch, options
    )
