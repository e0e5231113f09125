"""Cutoff rules that determine the first month of a billing export window."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, least, month, when, year

from monthlake.functions.dates import date_literal
from monthlake.periods import month_of

# Cutoff mode labels used in run summaries.
FIRST_RUN_MODE = "first-run(prev+current month)"
WATERMARK_MODE = "watermark(%s)"
BACKFILL_MODE = "backfill(%dmo)"


@dataclass(frozen=True)
class Cutoff:
    """The first month of the export window and the mode used to determine it."""

    start: date
    mode: str

    def __post_init__(self) -> None:
        if self.start.day != 1:
            raise ValueError(
                f"a cutoff on {self.start} would replace its month by a part of it"
            )


WHOLE_HISTORY = Cutoff(date.min, "whole-history")
NO_WINDOW = Cutoff(month_of(date.max), "chosen-months")


def billing_cutoff(
    run_date: date, watermark: date | None, backfill_months: int = 0
) -> Cutoff:
    """Compute a run's cutoff from ``watermark``, the latest month in the lake.

    A daily run always includes the previous month, whose data can still change after month end.
    After an outage it resumes from the watermark, so no month is skipped. A backfill ignores the
    watermark.
    """
    if backfill_months < 0:
        raise ValueError(f"cannot backfill {backfill_months} months")
    if backfill_months:
        return Cutoff(
            month_of(run_date, 1 - backfill_months), BACKFILL_MODE % backfill_months
        )
    previous_month = month_of(run_date, -1)
    if watermark is None:
        return Cutoff(previous_month, FIRST_RUN_MODE)
    return Cutoff(min(watermark, previous_month), WATERMARK_MODE % watermark)


def with_daily_cutoffs(lakes_df: DataFrame, run_date: date) -> DataFrame:
    """Apply the daily ``billing_cutoff`` rule to each lake, using the ``watermark`` column."""
    watermark = col("watermark")
    start = least(watermark, date_literal(month_of(run_date, -1)))
    watermark_mode = format_string(WATERMARK_MODE, watermark.cast("string"))
    months_back = (run_date.year - year(start)) * 12 + run_date.month - month(start)
    return lakes_df.withColumns(
        {
            "billing_cutoff": start,
            "cutoff_mode": when(watermark.isNull(), FIRST_RUN_MODE).otherwise(
                watermark_mode
            ),
            "window_months": months_back + 1,
        }
    )
