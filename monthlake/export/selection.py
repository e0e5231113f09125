"""Which billing rows a run exports.

A correction carries the date of the usage it amends and a recent ingestion date. Since a month is
replaced as a whole, one such record brings all rows of its month into the export.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from monthlake.export.cutoff import Cutoff
from monthlake.functions.dates import billing_period, date_literal, month_start
from monthlake.periods import month_of


def find_corrected_months(
    usage: DataFrame, cutoff: Cutoff, ingested_from: date | None
) -> DataFrame:
    """Each ``month`` before the cutoff that got a record on or after ``ingested_from``."""
    late = usage.filter(
        ~_in_window(cutoff) & _is_recently_ingested(usage, ingested_from)
    )
    return late.select(month_start("usage_date").alias("month")).distinct()


def list_corrected_months(
    usage: DataFrame, cutoff: Cutoff, ingested_from: date | None
) -> set[date]:
    """``corrected_months`` as dates. Finding them reads only the two date columns."""
    if cutoff.start == date.min:
        return set()
    return {
        row.month
        for row in find_corrected_months(usage, cutoff, ingested_from).collect()
    }


def filter_export_months(
    usage: DataFrame, cutoff: Cutoff, older: Iterable[date] = ()
) -> DataFrame:
    """All rows from the cutoff on and of the ``older`` months. Rows without a date are in none.

    The months become date ranges in one filter. Unlike a join with the months, this reaches the
    scan, so the files of untouched months are skipped instead of being read and thrown away.
    """
    wanted = _in_window(cutoff)
    for first, after in _merge_consecutive_months(older):
        day = col("usage_date")
        wanted |= (day >= date_literal(first)) & (day < date_literal(after))
    return usage.filter(wanted)


def build_month_plan(
    usage: DataFrame, cutoff: Cutoff, ingested_from: date | None
) -> DataFrame:
    """What a run would do with each month of the source, without writing anything."""
    months = usage.groupBy(month_start("usage_date").alias("month")).agg(
        count("*").alias("row_count"),
        count_if(_is_recently_ingested(usage, ingested_from)).alias("recent_rows"),
        F.min("usage_date").alias("date_from"),
        F.max("usage_date").alias("date_to"),
    )
    action = (
        when(col("month").isNull(), "dropped")
        .when(col("month") >= date_literal(cutoff.start), "window")
        .when(col("recent_rows") > 0, "corrected")
        .otherwise("untouched")
    )
    return months.select(
        coalesce(billing_period("month"), lit("none")).alias("billing_period"),
        action.alias("action"),
        "row_count",
        "recent_rows",
        "date_from",
        "date_to",
    )


def _in_window(cutoff: Cutoff) -> Column:
    return col("usage_date") >= date_literal(cutoff.start)


def _is_recently_ingested(usage: DataFrame, ingested_from: date | None) -> Column:
    if ingested_from is None or "ingestion_date" not in usage.columns:
        return lit(False)
    return col("ingestion_date") >= date_literal(ingested_from)


def _merge_consecutive_months(months: Iterable[date]) -> list[tuple[date, date]]:
    """Each stretch of neighbouring months, as its first day and the day after its last."""
    stretches: list[tuple[date, date]] = []
    for month in sorted(set(months)):
        first = stretches.pop()[0] if stretches and stretches[-1][1] == month else month
        stretches.append((first, month_of(month, 1)))
    return stretches
