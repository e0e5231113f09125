"""Forecast each workspace's daily cost.

The baseline is the workspace's mean over the last eight weeks. It is adjusted by three signals: the
deviations from that mean of the same weekday, the same day type (working day or weekend) and the
last two weeks. Signal weights are fitted across all workspaces by backtesting on earlier weeks
whose costs are known.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
    zeroifnull,
)

from monthlake.functions.amounts import sum_or_zero, total_cost
from monthlake.functions.dates import date_literal
from monthlake.schemas import COST
from monthlake.storage.scratch import materialize

BASELINE_WEEKS = 8
RECENT_DAYS = 14
SIGNALS = ("weekday_signal", "day_kind_signal", "recent_signal")

# Each backtest starts a whole number of weeks before the requested forecast.
_NUM_BACKTESTS = 8
# With this many days of backtest data, a signal's weight is shrunk to half its fitted value.
_SHRINKAGE_PRIOR_DAYS = 500


def forecast_daily_cost(
    daily_cost: DataFrame, start_date: date, days: int
) -> DataFrame:
    """Forecast ``days`` days from ``start_date`` for every workspace billed before that date.

    Costs on or after ``start_date`` only populate ``actual_cost`` and never leak into the forecast.
    """
    features = materialize(
        _build_forecast_features(daily_cost, start_date, days), "forecast-cases"
    )
    weights = _fit_weights(features.filter(col("backtest") > 0))
    forecast = sum(
        (col(name) * weight for name, weight in weights.items()), col("baseline")
    )
    return features.filter(col("backtest") == 0).select(
        "workspace_id",
        date_add(date_literal(start_date), "ahead").alias("forecast_date"),
        "actual_cost",
        col("baseline").alias("baseline_cost"),
        greatest(forecast, lit(0.0)).alias("forecast_cost"),
    )


def _build_forecast_features(
    daily_cost: DataFrame, start_date: date, days: int
) -> DataFrame:
    """Compute each day's baseline, signals and actual cost. Backtest 0 is the requested forecast."""
    stride_days = 7 * -(-days // 7)
    offset = col("offset")
    cost = col("cost")
    days_ahead = col("ahead")
    in_baseline = offset.between(-7 * BASELINE_WEEKS, -1)
    weekday_totals = [
        total_cost(when(in_baseline & (F.weekday("usage_date") == day), cost)).cast(
            "double"
        )
        for day in range(7)
    ]
    days_from_start = datediff("usage_date", date_literal(start_date))
    actual_entry = when(offset.between(0, days - 1), struct(offset, cost))
    histories = (
        daily_cost.withColumn(
            "backtest", explode(sequence(lit(0), lit(_NUM_BACKTESTS)))
        )
        .withColumn("offset", days_from_start + col("backtest") * stride_days)
        .groupBy("workspace_id", "backtest")
        .agg(
            F.min(offset).alias("first_offset"),
            array(*[total / BASELINE_WEEKS for total in weekday_totals]).alias(
                "weekdays"
            ),
            total_cost(when(offset.between(-RECENT_DAYS, -1), cost)).alias(
                "recent_total"
            ),
            collect_list(actual_entry).alias("due"),
        )
        .filter(col("first_offset") < 0)
    )
    weekday = (days_ahead + start_date.weekday()) % 7
    baseline = _mean_of_weekdays(range(7))
    day_type_mean = when(weekday < 5, _mean_of_weekdays(range(5))).otherwise(
        _mean_of_weekdays(range(5, 7))
    )
    recent_mean = col("recent_total").cast("double") / RECENT_DAYS
    means = (col("weekdays")[weekday], day_type_mean, recent_mean)
    return histories.withColumn(
        "ahead", explode(sequence(lit(0), lit(days - 1)))
    ).select(
        "workspace_id",
        "backtest",
        "ahead",
        zeroifnull(map_from_entries("due")[days_ahead]).cast(COST).alias("actual_cost"),
        baseline.alias("baseline"),
        *[
            (mean - baseline).alias(name)
            for name, mean in zip(SIGNALS, means, strict=True)
        ],
    )


def _mean_of_weekdays(weekdays: range) -> Column:
    return sum(col("weekdays")[day] for day in weekdays) / len(weekdays)


def _fit_weights(backtests: DataFrame) -> dict[str, float]:
    """Solve the least-squares normal equations, shrinking weights towards zero for small samples."""
    residual = col("actual_cost").cast("double") - col("baseline")
    terms = [*map(col, SIGNALS), residual]
    products = [sum_or_zero(col(name) * term) for name in SIGNALS for term in terms]
    num_samples, *sums = backtests.agg(count("*"), *products).first()
    equations = np.reshape(sums, (len(SIGNALS), len(terms)))
    coefficients = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-9)[0]
    weights = (
        coefficients.clip(0, 1) * num_samples / (num_samples + _SHRINKAGE_PRIOR_DAYS)
    )
    return dict(zip(SIGNALS, weights.round(4).tolist(), strict=True))
