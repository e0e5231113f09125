"""Table definitions for the daily export."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from monthlake.export import ExportConfig, export_live_billing, export_snapshot
from monthlake.sources import Source
from monthlake.storage.layout import BILLING_TABLE


@dataclass(frozen=True)
class TableExport:
    """Export definition for a single table.

    Attributes:
        name: The table's name in the source and in the lake.
        required: Whether a failed export fails the run. Cost reports do not need optional tables.
        time_column: Column used to filter a snapshot to the metric lookback window.
    """

    name: str
    required: bool = True
    time_column: str | None = None

    def run(self, spark: SparkSession, source: Source, config: ExportConfig) -> int:
        """Export the table and return the number of rows written. Each attempt reopens the source."""
        if self.name == BILLING_TABLE:
            return export_live_billing(spark, source, config).row_count
        return export_snapshot(
            partial(source, self.name), self.name, config, self.time_column
        )


DAILY_PLAN = (
    TableExport(BILLING_TABLE),
    TableExport("list_prices"),
    TableExport("clusters"),
    TableExport("warehouses"),
    TableExport("jobs"),
    TableExport("pipelines", required=False),
    TableExport("workspaces"),
    TableExport("node_timeline", time_column="start_time"),
    TableExport("warehouse_events", time_column="event_time"),
    TableExport("job_run_timeline", required=False, time_column="period_start_time"),
    TableExport("query_history", required=False, time_column="start_time"),
)


def get_plan_for_tables(*table_names: str) -> tuple[TableExport, ...]:
    """Return the daily plan entries for the given tables."""
    exports_by_name = {table.name: table for table in DAILY_PLAN}
    return tuple(exports_by_name[name] for name in table_names)
