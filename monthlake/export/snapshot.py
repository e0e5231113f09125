"""Snapshot exports for tables that are fully overwritten on each run."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from monthlake import schemas
from monthlake.export.config import ExportConfig
from monthlake.functions.dates import date_literal, midnight_literal
from monthlake.sources import LiveRows, current
from monthlake.storage.layout import table_path
from monthlake.storage.writes import replace_table

log = logging.getLogger(__name__)


def filter_recent_rows(df: DataFrame, time_column: str, start_date: date) -> DataFrame:
    """Keep rows at or after 00:00 UTC on ``start_date``.

    Dates and timestamps without a time zone are interpreted as UTC.
    """
    data_type = df.schema[time_column].dataType
    start = (
        midnight_literal(start_date)
        if data_type == schemas.TIMESTAMP
        else date_literal(start_date).cast(data_type)
    )
    return df.filter(col(time_column) >= start)


def export_snapshot(
    rows: LiveRows, table: str, config: ExportConfig, time_column: str | None = None
) -> int:
    """Overwrite a table with ``rows``, preserving nested columns, and return the row count.

    If ``time_column`` is set, rows are filtered to the configured metric lookback. Output files
    follow the source's input splits, so a small table produces one file and a large table many.
    The previous snapshot is retained until the new one is complete.
    """

    def write_snapshot() -> int:
        source_df = current(rows)
        snapshot_df = (
            filter_recent_rows(source_df, time_column, config.metric_cutoff)
            if time_column
            else source_df
        )
        return replace_table(snapshot_df, config.root, table)

    path = table_path(config.root, table)
    row_count = config.retry.run(path, write_snapshot)
    log.info("%s: %d rows written", path, row_count)
    return row_count
