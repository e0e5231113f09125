"""Range partitioning into shards of equal byte size, using histogram sort.

Spark's built-in range partitioning balances row counts from a sample. Here, each pass computes the
exact byte size between probe keys and adds probes only within ranges that are still too coarse.
These passes read only keys and sizes. Full rows are shuffled once, at the end.

See Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993).
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
)

from monthlake.llm.documents import nested_array_literal, unwrap_columns, wrap_columns
from monthlake.storage.scratch import materialize

Probe = tuple[int, ...]

_MIN_KEY = -(2**63)
_PROBES_PER_SPLIT = 16
# Ranges are hash-partitioned across tasks, so the load is balanced only if each task gets several.
_RANGES_PER_TASK = 4


@dataclass(frozen=True)
class _KeyRange:
    """Statistics for the rows between adjacent probes, including min and max per key component."""

    number: int
    bytes_before: int
    size: int
    rows: int
    least: list[int]
    greatest: list[int]

    def probes(self, n_splits: int) -> set[Probe]:
        """Return evenly spaced probes along the first key component that varies in this range."""
        part_index = next(
            i for i, low in enumerate(self.least) if low != self.greatest[i]
        )
        low = self.least[part_index]
        high = self.greatest[part_index]
        return {
            (*self.least[:part_index], low + 1 + (high - low) * i // n_splits)
            for i in range(1, n_splits)
        }


def shard_by_bytes(
    rows: DataFrame,
    key: Sequence[Column],
    size: Column,
    shards: int,
    tolerance: float = 0.005,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and ordered by ``key``.

    ``key`` is a list of integer columns, sorted with nulls first. Ties, including duplicate rows,
    are broken by read order, so any key can be split across shards. A ``size`` that is null or
    less than one is treated as one byte.

    Shard sizes are within a relative ``tolerance`` of an even split, or as close as row boundaries
    allow, so a few large rows can leave a shard empty. Empty input produces empty output.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError("need at least one shard and a tolerance that is not negative")
    key_parts = [coalesce(part.cast("long"), lit(_MIN_KEY)) for part in key]
    unique_key = array(*key_parts, monotonically_increasing_id())
    keyed_df = wrap_columns(
        rows, key=unique_key, size=F.greatest(size.cast("long"), lit(1))
    )
    materialized_df = materialize(keyed_df, "shard-input")
    probes, ranges = _refine_probes(materialized_df, len(key) + 1, shards, tolerance)

    total_bytes = sum(key_range.size for key_range in ranges)
    shard_row_counts = [0] * shards
    assignments = [(0, 0)] * (len(probes) + 1)
    for key_range in ranges:
        shard = (
            (2 * key_range.bytes_before + key_range.size) * shards // (2 * total_bytes)
        )
        assignments[key_range.number] = (shard, shard_row_counts[shard])
        shard_row_counts[shard] += key_range.rows

    assignment = nested_array_literal(assignments)[col("range")]
    rank_in_range = row_number().over(Window.partitionBy("range").orderBy("key"))
    bucketed_df = materialized_df.withColumn("range", _range_index(probes))
    return unwrap_columns(
        bucketed_df,
        shard=assignment[0].cast("int"),
        slot=assignment[1] + rank_in_range - 1,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``shard_by_bytes`` to a new Parquet directory, partitioned by shard.

    Multiple tasks write to each shard, and each file is sorted by slot.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _refine_probes(
    df: DataFrame, n_key_parts: int, shards: int, tolerance: float
) -> tuple[list[Probe], list[_KeyRange]]:
    """Add probes until one is near each ideal shard boundary and no range would overload a task."""
    target_range_count = _RANGES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probes: list[Probe] = []
    while True:
        ranges = _build_histogram(df, n_key_parts, probes)
        total_bytes, total_rows = sum(key_range.size for key_range in ranges), sum(
            key_range.rows for key_range in ranges
        )
        boundaries = [total_bytes * shard / shards for shard in range(1, shards)] + [
            math.inf
        ]
        tolerance_bytes = tolerance * total_bytes / shards / 2
        new_probes = set()
        for key_range in ranges:
            next_boundary = boundaries[
                bisect_right(boundaries, key_range.bytes_before + tolerance_bytes)
            ]
            contains_boundary = (
                next_boundary
                < key_range.bytes_before + key_range.size - tolerance_bytes
            )
            load = target_range_count * max(
                key_range.size / total_bytes, key_range.rows / total_rows
            )
            if key_range.rows > 1 and (contains_boundary or load > 1):
                new_probes |= key_range.probes(
                    max(_PROBES_PER_SPLIT, math.ceil(2 * load))
                )
        if not new_probes:
            return probes, ranges
        active_probes = {
            probes[key_range.number - 1] for key_range in ranges if key_range.number
        }
        probes = sorted(active_probes | new_probes)


def _build_histogram(
    df: DataFrame, n_key_parts: int, probes: list[Probe]
) -> list[_KeyRange]:
    """Collect non-empty ranges in key order. Their count scales with tasks and shards, not rows."""
    key_parts = [col("key")[i] for i in range(n_key_parts)]
    histogram = df.groupBy(_range_index(probes)).agg(
        F.sum("size"),
        count("*"),
        array(*map(F.min, key_parts)),
        array(*map(F.max, key_parts)),
    )
    ranges, bytes_before = [], 0
    for range_index, size, *stats in sorted(histogram.collect()):
        ranges.append(_KeyRange(range_index, bytes_before, size, *stats))
        bytes_before += size
    return ranges


def _range_index(probes: list[Probe]) -> Column:
    """Count the probes less than or equal to the row's key, using binary search."""
    steps = [lit(1 << bit) for bit in reversed(range(len(probes).bit_length() or 1))]
    sorted_probes = nested_array_literal(probes)

    def advance(index: Column, step: Column) -> Column:
        can_advance = get(sorted_probes, index + step - 1) <= col("key")
        return when(can_advance, index + step).otherwise(index)

    return aggregate(array(*steps), lit(0), advance)
