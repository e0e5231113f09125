"""Sequence packing of training examples under multiple capacity constraints.

Each example consumes tokens, one segment and loss tokens. A sequence is filled greedily with the
example whose demand vector has the largest dot product with the remaining capacity, so a sequence
that is low on one resource favours examples that use the others.

See Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    floor,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    unhex,
)

from monthlake.llm.documents import alias_columns, unwrap_columns, wrap_columns
from monthlake.llm.tokens import ID_BYTES, concat_binary
from monthlake.operators.ordered import with_window_measures, position
from monthlake.storage.scratch import materialize


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096


def pack_examples(
    examples: DataFrame,
    tokens: Column,
    loss_tokens: Column,
    order: Sequence[Column | str],
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 2048,
) -> DataFrame:
    """Add each row's ``sequence_id`` and token ``offset``, packing rows contiguously from offset 0.

    Rows are packed in pools of ``pool_size`` consecutive rows in ``order``. Sequence ids increase
    across pools, with gaps, which preserves curriculum order. The result is independent of input
    partitioning. Only the rows' resource demands are sorted and packed; the other columns are
    joined back once.

    Every row is assigned, including duplicates. Ties in ``order`` are broken by read order. Null or
    negative token counts are treated as 0, and a row that exceeds a limit gets its own sequence.
    """
    if min(*limits, pool_size) < 1:
        raise ValueError("the limits and the size of a pool must be positive")
    rows = wrap_columns(
        examples,
        number=monotonically_increasing_id(),
        order=struct(*order),
        tokens=greatest(tokens.cast("long"), lit(0)),
        loss_tokens=greatest(loss_tokens.cast("long"), lit(0)),
    )
    materialized = materialize(rows, "examples", bulky=True)
    ranked = with_window_measures(
        materialized.drop("row").withColumn("queue", lit(0)),
        ["queue"],
        ["order", "number"],
        turn=position(),
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("turn")
        demands = np.column_stack(
            [pool["tokens"], np.ones(len(pool), int), pool["loss_tokens"]]
        )
        bins, offsets = dot_product_fit(demands, np.array(limits))
        sequence_ids = pool["turn"][0].as_py() - 1 + bins
        return pa.table(
            {"number": pool["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    pool_id = floor((col("turn") - 1) / pool_size).alias("pool")
    pools = ranked.select(pool_id, "turn", "number", "tokens", "loss_tokens").groupBy(
        "pool"
    )
    assignments = pools.applyInArrow(
        pack_pool, "number long, sequence_id long, offset long"
    )
    return unwrap_columns(
        materialized.join(assignments, "number"), "sequence_id", "offset"
    )


def dot_product_fit(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin for each row of ``demands`` and its offset along that bin's first resource.

    Resources are weighted by mean demand, so that an abundant resource does not skew the selection.
    Ties go to the first row.
    """
    normalized_demands = demands / capacity
    weighted_demands = normalized_demands * normalized_demands.mean(axis=0) / capacity
    demands_by_resource = np.ascontiguousarray(demands.T)
    bins, offsets = np.zeros((2, len(demands)), np.int64)
    unassigned = np.ones(len(demands), bool)
    bin_id = 0
    while unassigned.any():
        remaining, fits = capacity.copy(), unassigned
        while fits.any():
            best = np.where(fits, weighted_demands @ remaining, -1).argmax()
            bins[best], offsets[best], unassigned[best] = (
                bin_id,
                capacity[0] - remaining[0],
                False,
            )
            remaining -= demands[best]
            fits = unassigned & (demands_by_resource <= remaining[:, None]).all(axis=0)
        bin_id += 1
    return bins, offsets


def assemble_sequences(
    packed: DataFrame,
    pad_id: int,
    limits: SequenceLimits = SequenceLimits(),
    loss_mask: str | None = None,
) -> DataFrame:
    """Concatenate packed examples into one training row per ``sequence_id``.

    Each row has ``ids`` padded to the token limit, the ``segment_starts`` where attention must
    reset, and a ``loss_mask`` with one byte per token. The mask is read from the named input column
    if one is given, and otherwise is 1 for all non-padding tokens.
    """
    default_mask = unhex(repeat(lit("01"), (length("ids") / ID_BYTES).cast("int")))
    segment = struct(
        "offset",
        "ids",
        *alias_columns(mask=col(loss_mask) if loss_mask else default_mask)
    )
    segments = sort_array(collect_list(segment)).alias("segments")
    ids = concat_binary(col("segments.ids"))
    mask = concat_binary(col("segments.mask"))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(segments)
        .select(
            "sequence_id",
            call_function("rpad", ids, lit(limits.tokens * ID_BYTES), padding).alias(
                "ids"
            ),
            col("segments.offset").alias("segment_starts"),
            call_function("rpad", mask, lit(limits.tokens)).alias("loss_mask"),
        )
    )
