"""Skew-resistant running totals, lead values and as-of joins.

A standard window sorts all rows of a key in one task. Here the rows are first range-partitioned into
blocks of about equal size, so a hot key spans many blocks regardless of its distribution over time.
Windows run within each block, and a second window over one summary row per block adds the
contribution of the key's other blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from monthlake.functions.dates import MICROS_PER_SECOND, micros_between
from monthlake.storage.scratch import materialize


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation split into a within-block part and a cross-block part."""

    summary: Column
    across_blocks: Callable[[Column, WindowSpec], Column]
    within_block: Callable[[WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_total(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda window: F.sum(value).over(_cumulative_frame(window)),
        lambda in_block, cross_block: in_block + coalesce(cross_block, lit(0)),
    )


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within each key."""
    return running_total(lit(1))


def running_max(value: Column | str) -> WindowMeasure:
    """Return a measure for the maximum non-null value up to and including the current row."""
    return WindowMeasure(
        F.max(value),
        lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        lambda window: F.max(value).over(_cumulative_frame(window)),
        greatest,
    )


def next_value(order_col: str) -> WindowMeasure:
    """Return a measure for the next value of the ascending sort column; null for the last row."""
    return WindowMeasure(
        F.min(order_col),
        lambda summary, window: lead(summary).over(window),
        lambda window: lead(order_col).over(window),
        coalesce,
    )


def partition_aggregate(
    agg_func: Callable[[Column | str], Column], value: Column | str
) -> WindowMeasure:
    """Return a measure that applies ``F.sum``, ``F.min`` or ``F.max`` over all rows of the key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        agg_func(value),
        lambda summary, window: agg_func(summary).over(
            window.rowsBetween(*unbounded_frame)
        ),
        lambda window: lit(None),
        lambda in_block, cross_block: cross_block,
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and ordered by ``order_by``.

    The key columns must not be null. Rows with equal key and sort values share a block, so
    aggregate them first. The blocks are materialized because Spark picks range boundaries by
    sampling, and both windows must see the same boundaries.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_block", spark_partition_id()
    )
    blocks = materialize(partitioned, "ordered-blocks")
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    in_block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)

    summaries = blocks.groupBy(*keys, "_block").agg(
        *[measure.summary.alias(name) for name, measure in measures.items()]
    )
    cross_block_df = summaries.select(
        *keys,
        "_block",
        *[
            measure.across_blocks(col(name), cross_block_window).alias(
                f"_outside_{name}"
            )
            for name, measure in measures.items()
        ],
    )
    in_block_df = blocks.withColumns(
        {
            name: measure.within_block(in_block_window)
            for name, measure in measures.items()
        }
    )
    return in_block_df.join(cross_block_df, [*keys, "_block"]).select(
        *df.columns,
        *[
            measure.combine(col(name), col(f"_outside_{name}")).alias(name)
            for name, measure in measures.items()
        ],
    )


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    fact_time: str,
    version_time: str,
) -> DataFrame:
    """Join each fact to the latest version of its key that is strictly before ``fact_time``.

    Facts and versions are unioned into one timeline instead of joined pairwise, so the work is
    linear. Ties on ``version_time`` resolve to the version with the greatest values. Facts without
    a version get nulls. ``fact_time`` must not be null.
    """
    value_cols = [
        name for name in versions.columns if name not in (*keys, version_time)
    ]
    key_struct = struct(*keys).alias("_key")
    changes = versions.dropna(subset=[*keys, version_time]).select(
        key_struct,
        col(version_time).alias("_time"),
        struct(version_time, *value_cols).alias("_version"),
    )
    timeline = facts.select("*", key_struct, col(fact_time).alias("_time")).unionByName(
        changes.groupBy("_key", "_time").agg(F.max("_version").alias("_version")),
        allowMissingColumns=True,
    )
    is_version = col("_version").isNotNull()
    filled = with_window_measures(
        timeline, ["_key"], ["_time", is_version], _latest=running_max("_version")
    )
    return filled.filter(~is_version).select(
        *facts.columns, *[col("_latest")[name].alias(name) for name in value_cols]
    )


def sessionize(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Number each key's sessions, starting a new one after more than ``gap_seconds`` of inactivity.

    Pre-aggregate events to one span per time bucket. The window size is then bounded by the number
    of buckets, regardless of the key's event volume.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    gap_micros = micros_between(
        F.max(end_col).over(_preceding_frame(window)), start_col
    )
    new_session_flag = when(gap_micros <= gap_seconds * MICROS_PER_SECOND, 0).otherwise(
        1
    )
    flagged = spans.withColumn("session", new_session_flag)
    return flagged.withColumn("session", F.sum("session").over(window))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
