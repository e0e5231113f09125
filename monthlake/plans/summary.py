"""Run summaries, returned to the caller and stored in the success marker."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_join, from_json, lit, size
from pyspark.sql.types import ArrayType

from monthlake.export import Cutoff, ExportConfig
from monthlake.periods import format_run_timestamp
from monthlake.plans.daily import TableExport
from monthlake.schemas import DATE, BOOLEAN, TIMESTAMP, INT, LONG, STRING, struct
from monthlake.session import create_small_dataframe
from monthlake.storage.folders import Folder
from monthlake.storage.layout import MARKER_FILE

# Schema of the JSON summary in the success marker. Downstream readers depend on these keys.
SUMMARY_SCHEMA = struct(
    run_ts=TIMESTAMP,
    bucket=STRING,
    org=STRING,
    cloud=STRING,
    lookback=INT,
    metric_lookback=INT,
    backfill_months=INT,
    correction_lookback=INT,
    billing_cutoff=DATE,
    cutoff_mode=STRING,
    base=STRING,
    exported=ArrayType(struct(table=STRING, rows=LONG)),
    skipped=ArrayType(struct(table=STRING, error=STRING)),
    failed=ArrayType(struct(table=STRING, error=STRING)),
    status=STRING,
)


@dataclass(frozen=True)
class Outcome:
    """The result of a table export: the number of rows written, or the error if it failed."""

    table: TableExport
    rows: int | None = None
    error: str | None = None

    @property
    def status(self) -> str:
        """``ok`` on success; otherwise ``failed`` if the table is required or ``skipped`` if optional."""
        if self.error is None:
            return "ok"
        return "failed" if self.table.required else "skipped"

    def to_dict(self) -> dict[str, Any]:
        """Serialize the outcome as an entry in the run summary."""
        detail = {"rows": self.rows} if self.error is None else {"error": self.error}
        return {"table": self.table.name, **detail}


@dataclass(frozen=True)
class RunSummary:
    """The parameters of a run and the outcome of each table, in plan order."""

    config: ExportConfig
    cutoff: Cutoff
    outcomes: tuple[Outcome, ...]

    @property
    def status(self) -> str:
        """``FAILED`` if a required table failed, else ``SUCCESS``."""
        return "FAILED" if self.having("failed") else "SUCCESS"

    def having(self, status: str) -> list[Outcome]:
        """Return the outcomes with the given status."""
        return [outcome for outcome in self.outcomes if outcome.status == status]

    def outcome_table(self, spark: SparkSession) -> DataFrame:
        """Return the outcomes as a DataFrame with one row per table."""
        schema = struct(
            table_name=STRING,
            required=BOOLEAN,
            status=STRING,
            row_count=LONG,
            error=STRING,
        )
        rows = [
            (o.table.name, o.table.required, o.status, o.rows, o.error)
            for o in self.outcomes
        ]
        return create_small_dataframe(spark, rows, schema)

    def to_json(self) -> str:
        """Serialize the summary as a JSON object matching ``SUMMARY_SCHEMA``."""
        config = self.config
        return json.dumps(
            {
                "run_ts": format_run_timestamp(config.run_time),
                "bucket": config.target,
                "org": config.org,
                "cloud": config.cloud,
                "lookback": config.lookback,
                "metric_lookback": config.metric_lookback,
                "backfill_months": config.backfill_months,
                "correction_lookback": config.correction_lookback,
                "billing_cutoff": self.cutoff.start.isoformat(),
                "cutoff_mode": self.cutoff.mode,
                "base": config.root,
                "exported": self.having("ok"),
                "skipped": self.having("skipped"),
                "failed": self.having("failed"),
                "status": self.status,
            },
            default=Outcome.to_dict,
        )


def write_marker(spark: SparkSession, summary: RunSummary) -> None:
    """Overwrite the success marker with two lines: the run timestamp and the JSON summary."""
    marker_text = (
        f"{format_run_timestamp(summary.config.run_time)}\n{summary.to_json()}"
    )
    Folder(spark, summary.config.root).write_text(MARKER_FILE, marker_text)


def read_marker(spark: SparkSession, root: str) -> DataFrame:
    """Return the last successful run's summary as one row, or an empty DataFrame if there is none."""
    text = Folder(spark, root).read_text(MARKER_FILE)
    raw_df = create_small_dataframe(
        spark, [text.partition("\n")[2:]] if text else [], struct(summary=STRING)
    )
    return raw_df.select(from_json("summary", SUMMARY_SCHEMA).alias("run")).select(
        "run.*"
    )


def summarize_last_run(spark: SparkSession, root: str) -> DataFrame:
    """Summarize the last successful run, including export totals and skipped tables."""
    total_rows = aggregate("exported.rows", lit(0).cast("long"), lambda acc, x: acc + x)
    return read_marker(spark, root).select(
        "org",
        "cloud",
        "billing_cutoff",
        "cutoff_mode",
        "status",
        size("exported").alias("exported_tables"),
        total_rows.alias("exported_rows"),
        array_join("skipped.table", ",").alias("skipped_tables"),
        size("failed").alias("failed_tables"),
    )
