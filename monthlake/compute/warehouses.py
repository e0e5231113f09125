"""SQL warehouse uptime, reconstructed from warehouse events.

A warehouse is considered up from each event timestamp with no stop event until its next event.
Stop events can be missing, so no uptime is assumed after the last event.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    date_add,
    date_from_unix_date,
    explode,
    greatest,
    least,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from monthlake.compute.statements import build_concurrency_deltas
from monthlake.functions.amounts import sum_or_zero
from monthlake.functions.dates import (
    DAY,
    MICROS_PER_SECOND,
    day_start,
    micros_between,
    midnight_literal,
    time_bucket_index,
)
from monthlake.operators.ordered import (
    with_window_measures,
    next_value,
    partition_aggregate,
    running_max,
    running_total,
)
from monthlake.schemas import WAREHOUSE_KEY

STOPPED = "STOPPED"


def build_uptime_intervals(events: DataFrame) -> DataFrame:
    """Build uptime intervals from ``up_from`` to ``up_until``, each with a ``clusters`` count."""
    states = (
        events.filter(col("event_time").isNotNull())
        .groupBy(*WAREHOUSE_KEY, col("event_time").alias("up_from"))
        .agg(
            bool_and(col("event_type") != STOPPED).alias("up"),
            zeroifnull(F.max("cluster_count")).alias("clusters"),
        )
    )
    intervals = with_window_measures(
        states, WAREHOUSE_KEY, ["up_from"], up_until=next_value("up_from")
    )
    return intervals.filter(col("up") & col("up_until").isNotNull()).drop("up")


def compute_daily_uptime(events: DataFrame) -> DataFrame:
    """Compute uptime seconds and cluster-seconds per warehouse and UTC day."""
    epoch_days = sequence(
        time_bucket_index("up_from", DAY), time_bucket_index("up_until", DAY)
    )
    overlap_micros = micros_between(
        greatest("up_from", day_start("up_date")),
        least("up_until", day_start(date_add("up_date", 1))),
    )
    return (
        build_uptime_intervals(events)
        .withColumn("day_number", explode(epoch_days))
        .withColumn("up_date", date_from_unix_date(col("day_number").cast("int")))
        .withColumn("micros", overlap_micros)
        .filter(col("micros") > 0)
        .groupBy(*WAREHOUSE_KEY, "up_date")
        .agg(
            _total_seconds(col("micros")).alias("up_seconds"),
            _total_seconds(col("micros") * col("clusters")).alias("cluster_seconds"),
            F.max("clusters").alias("peak_clusters"),
        )
    )


def compute_idle_time(
    events: DataFrame, history: DataFrame, start_date: date
) -> DataFrame:
    """Compute each warehouse's uptime with no running statements since ``start_date``.

    Uses a sweep line over warehouse events and statement start and end times. State is constant
    between consecutive timestamps, so no range join on overlapping intervals is needed.
    """
    # Clamp earlier events to one timestamp. The latest sets the state; ties go to stop events.
    initial_state_time = timestamp_micros(unix_micros(midnight_literal(start_date)) - 1)
    stop_flag = (col("event_type") == STOPPED).cast("long")
    states = events.filter(col("event_time").isNotNull()).select(
        *WAREHOUSE_KEY,
        greatest("event_time", initial_state_time).alias("instant"),
        (2 * unix_micros("event_time") + stop_flag).alias("precedence"),
    )
    deltas = build_concurrency_deltas(
        history.filter(col("end_time") > midnight_literal(start_date))
    )
    state_changes = (
        states.unionByName(deltas, allowMissingColumns=True)
        .groupBy(*WAREHOUSE_KEY, "instant")
        .agg(
            (F.max("precedence") % 2 == 0).alias("up"),
            sum_or_zero("change").alias("change"),
        )
    )
    is_event = col("up").isNotNull()
    timeline = with_window_measures(
        state_changes,
        WAREHOUSE_KEY,
        ["instant"],
        until=next_value("instant"),
        running=running_total("change"),
        latest_event=running_max(when(is_event, col("instant"))),
        latest_up_event=running_max(when(col("up"), col("instant"))),
        final_event=partition_aggregate(F.max, when(is_event, col("instant"))),
    )
    is_up = (col("latest_up_event") == col("latest_event")) & (
        col("instant") < col("final_event")
    )
    duration_micros = micros_between(
        greatest("instant", midnight_literal(start_date)), "until"
    )
    is_busy = col("running") > 0
    return (
        timeline.filter(is_up & (duration_micros > 0))
        .groupBy(*WAREHOUSE_KEY)
        .agg(
            _total_seconds(duration_micros).alias("up_seconds"),
            _total_seconds(when(is_busy, duration_micros)).alias("busy_seconds"),
            _total_seconds(when(~is_busy, duration_micros)).alias("idle_seconds"),
        )
    )


def _total_seconds(micros: Column) -> Column:
    return sum_or_zero(micros) / MICROS_PER_SECOND
