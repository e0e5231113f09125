"""Compute percentiles without collecting a group's values in memory."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from monthlake.operators.joins import lookup_join
from monthlake.operators.ordered import with_window_measures, running_total

# The relative rank error of an estimate is at most 1 / _ACCURACY.
_ACCURACY = 1000


def approx_percentiles(value_col: str, percentiles: Mapping[str, int]) -> list[Column]:
    """Return aggregates that share one sketch. ``percentiles`` maps output columns to percentages."""
    sketch = percentile_approx(
        value_col, [percent / 100 for percent in percentiles.values()], _ACCURACY
    )
    return [sketch[index].alias(name) for index, name in enumerate(percentiles)]


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    also_sum: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``row_count`` and exact nearest-rank percentiles for each key.

    ``percentiles`` maps output columns to percentages. A key's distinct values are sorted in one
    task, so use this for low-cardinality values, such as days.
    """
    sums = [F.sum(name).alias(name) for name in also_sum]
    ranked = _with_cumulative_counts(
        df.groupBy(*keys, value_col).agg(_row_count(), *sums), keys, value_col
    )
    return ranked.groupBy(*keys).agg(
        *_nearest_rank_aggregates(value_col, percentiles), *sums
    )


def banded_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    band: Column,
) -> DataFrame:
    """Compute ``exact_percentiles`` for high-cardinality values. ``df`` is scanned twice.

    ``band`` is a low-cardinality bucketing of the value, such as its floor. Row counts per band
    identify the bands that contain a percentile, and only the values in those bands are sorted.
    """
    banded = df.withColumn("_band", band)
    band_keys = [*keys, "_band"]
    count_below = col("reached") - col("row_count")
    contains_percentile = [
        _reaches_percentile(col("reached"), p) & ~_reaches_percentile(count_below, p)
        for p in percentiles.values()
    ]
    bands = (
        _with_cumulative_counts(
            banded.groupBy(*band_keys).agg(_row_count()), keys, "_band"
        )
        .filter(reduce(or_, contains_percentile))
        .select(*band_keys, count_below.alias("below"), "total")
    )
    by_value = lookup_join(banded, bands, band_keys, "inner").groupBy(
        *bands.columns, value_col
    )
    cumulative_counts = with_window_measures(
        by_value.agg(_row_count()),
        band_keys,
        [value_col],
        in_band=running_total("row_count"),
    )
    ranked = cumulative_counts.withColumn("reached", col("below") + col("in_band"))
    return ranked.groupBy(*keys).agg(*_nearest_rank_aggregates(value_col, percentiles))


def _row_count() -> Column:
    return count("*").alias("row_count")


def _with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each value's inclusive cumulative row count, ``reached``, and the key's ``total``."""
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "reached": F.sum("row_count").over(window.orderBy(value_col)),
            "total": F.sum("row_count").over(window),
        }
    )


def _reaches_percentile(row_count: Column, percent: int) -> Column:
    return row_count * 100 >= col("total") * percent


def _nearest_rank_aggregates(
    value_col: str, percentiles: Mapping[str, int]
) -> list[Column]:
    return [F.max("total").alias("row_count")] + [
        F.min(when(_reaches_percentile(col("reached"), percent), col(value_col))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
