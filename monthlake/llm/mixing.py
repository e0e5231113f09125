"""Data mixing with source weights that vary over training.

A source's ``schedule`` lists its weights at evenly spaced points from the start to the end of
training, with linear interpolation in between. Its integral is the source's cumulative token
demand. The total demand determines how much is sampled from the source, and each document is
scheduled at the time when cumulative demand reaches the number of tokens queued before it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from monthlake.llm.documents import bind, unwrap_columns, wrap_columns
from monthlake.operators.joins import lookup_join
from monthlake.operators.ordered import with_window_measures, position, running_total
from monthlake.storage.scratch import materialize

# All sources start with equal weights and then diverge, giving mean weights of 3, 1 and 2.
DEFAULT_WEIGHT_SCHEDULES = ((2.0, 4.0), (2.0, 0.0), (2.0, 2.0))


def assign_schedules(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = DEFAULT_WEIGHT_SCHEDULES
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, ordered by code point with nulls last."""
    sources = materialize(docs.select("source").distinct(), "sources")
    keyed = sources.withColumns({"corpus": lit(0), "unnamed": isnull("source")})
    ranked = with_window_measures(
        keyed, ["corpus"], ["unnamed", "source"], turn=position()
    )
    schedule_array = array(
        *[lit([float(weight) for weight in weights]) for weights in schedules]
    )
    return ranked.select(
        "source", schedule_array[(col("turn") - 1) % len(schedules)].alias("schedule")
    )


def plan_mix(
    docs: DataFrame,
    size: Column,
    schedules: DataFrame,
    volume: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each row of ``docs`` is sampled. Requires a ``source`` column.

    The token budget, ``volume`` times the total size, is allocated to sources by mean weight. Each
    target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by
    weight. Each source is read in an order determined by ``seed`` and the ids, wrapping around when
    exhausted. Documents are never split. When the next one would exceed the target, the remaining
    document that best fills the gap is sampled last, so a source misses its target by at most half
    a document, and usually far less.

    Adds ``size``, ``source_size``, ``target``, ``taken`` and ``positions``, the training progress
    (0 to 1) at each occurrence. A null source is treated as a regular value, and duplicate rows as
    separate documents. Rows with a null or non-positive size and sources without a schedule are not
    sampled. Null or negative weights count as 0. If a source has several schedules, the
    lexicographically greatest is used.
    """
    if volume < 0 or max_epochs < 1:
        raise ValueError("need a volume that is not negative and at least one epoch")
    rows = wrap_columns(
        docs,
        number=monotonically_increasing_id(),
        origin=struct("source"),
        size=greatest(size.cast("long"), lit(0)),
        lot=xxhash64(lit(seed), "doc_id"),
    )
    materialized = materialize(rows, "mix-input", bulky=True)
    sources = _compute_source_targets(materialized, schedules, volume, max_epochs)
    running_totals = with_window_measures(
        materialized.drop("row"),
        ["origin"],
        ["lot", "size", "number"],
        through=running_total("size"),
    )
    queued = materialize(running_totals.drop("lot"), "mix-queue")

    end_offsets = array(
        *[col("through") + epoch * col("source_size") for epoch in range(max_epochs)]
    )
    ends_within_target = F.filter(
        end_offsets, lambda end: (col("size") > 0) & (end <= col("target"))
    )
    midpoints = transform(ends_within_target, lambda end: end - col("size") / 2)
    gap_midpoint = when(col("number") == col("closer"), col("target") - col("gap") / 2)
    sample_offsets = array_compact(array_append(midpoints, gap_midpoint))
    positions = transform(
        sample_offsets, lambda offset: _time_at_demand_share(offset / col("target"))
    )
    plan = lookup_join(queued, _with_gap_fillers(sources, queued), ["origin"]).select(
        "number", "source_size", "target", positions.alias("positions")
    )
    return unwrap_columns(
        materialized.join(plan, "number"),
        "size",
        "source_size",
        "target",
        taken=col("size") * F.size("positions"),
        positions=col("positions"),
    )


def training_order(plan: DataFrame) -> DataFrame:
    """Explode the ``plan_mix`` output to one row per occurrence, sorted by ``position``."""
    samples = plan.withColumn("position", explode("positions")).drop("positions")
    return samples.orderBy("position", "doc_id")


def _compute_source_targets(
    docs: DataFrame, schedules: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target, ``weights`` and cumulative ``demand`` at each weight."""
    clamped_weights = transform(
        "schedule", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    source_schedules = schedules.groupBy(struct("source").alias("origin")).agg(
        F.max(clamped_weights).alias("given")
    )
    sizes = docs.groupBy("origin").agg(F.sum("size").alias("source_size"))
    constant_schedule = array_repeat(coalesce(get("given", 0), lit(0.0)), 2)
    weights = col("weights")
    num_segments = F.size("weights") - 1
    demand = aggregate(
        sequence(lit(1), num_segments),
        array(lit(0.0)),
        lambda acc, i: array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2
        ),
    )
    source_demand = (
        sizes.join(source_schedules, "origin", "left")
        .withColumn(
            "weights",
            when(F.size("given") > 1, col("given")).otherwise(constant_schedule),
        )
        .withColumn("demand", demand)
        .withColumn("weight", col("demand")[num_segments] / num_segments)
        .withColumn("cap", col("source_size") * max_epochs)
    )
    sources = materialize(source_demand, "mix-sources")
    target = least(col("weight") * _solve_tokens_per_weight(sources, volume), "cap")
    return sources.select(
        "origin", "source_size", "weights", "demand", target.alias("target")
    )


def _with_gap_fillers(sources: DataFrame, queued: DataFrame) -> DataFrame:
    """Add each source's remaining ``gap`` to its target and ``closer``, the row that best fills it.

    ``closer`` is chosen from the rows not yet sampled in the last epoch. It is null if none of them
    would bring the total nearer to the target.
    """
    size = col("size")
    cumulative_size = col("through")
    gap = col("gap")
    last_epoch_targets = sources.select(
        "origin", try_mod("target", "source_size").alias("wanted")
    )
    remaining = lookup_join(queued, last_epoch_targets, ["origin"]).filter(
        cumulative_size > col("wanted")
    )
    gaps = remaining.groupBy("origin").agg(
        F.max(col("wanted") - (cumulative_size - size)).alias("gap")
    )
    gap_fillers = (
        lookup_join(remaining, materialize(gaps, "mix-gaps"), ["origin"])
        .filter((size > 0) & (size < 2 * gap))
        .groupBy("origin", "gap")
        .agg(
            min_by("number", struct(F.abs(size - gap), cumulative_size)).alias("closer")
        )
    )
    return materialize(sources.join(gap_fillers, "origin", "left"), "mix-closers")


def _solve_tokens_per_weight(sources: DataFrame, volume: float) -> float:
    """Find the tokens per unit weight by water-filling, redistributing capped sources' excess."""
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("cap") < col("weight") * tokens_per_weight
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * volume
            - F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return tokens_per_weight
        tokens_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _time_at_demand_share(share: Column) -> Column:
    """Return the training progress at which a source reaches ``share`` of its total demand.

    Cumulative demand is quadratic within each schedule segment.
    """
    weights = col("weights")
    demand = col("demand")
    num_segments = F.size("weights") - 1
    target_demand = share * demand[num_segments]

    def solve_in_segment(i: Column) -> Column:
        remaining = target_demand - demand[i]
        intercept = weights[i]
        slope = weights[i + 1] - weights[i]
        root = sqrt(greatest(intercept * intercept + 2 * slope * remaining, lit(0.0)))
        return (
            i + zeroifnull(try_divide(2 * remaining, intercept + root))
        ) / num_segments

    num_points_reached = F.size(F.filter(demand, lambda value: value <= target_demand))
    return bind(least(num_points_reached, num_segments) - 1, solve_in_segment)
