"""Many-to-one joins that stay parallel when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

BROADCAST_ROWS_SETTING = "spark.monthlake.maxBroadcastRows"
_DEFAULT_MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, origin: DataFrame | None = None) -> DataFrame:
    """Prepare a narrow table, such as prices, to be the right side of a join.

    The table is broadcast if its row count is within ``spark.monthlake.maxBroadcastRows``. Spark's
    own check needs statistics, which shared catalog tables often lack. A larger table is
    rebalanced in a separate shuffle, so that adaptive query execution can split skewed join keys.

    Pass ``origin`` to count it instead, if ``df`` is derived from it and is about the same size.
    """
    max_rows = int(
        df.sparkSession.conf.get(
            BROADCAST_ROWS_SETTING, str(_DEFAULT_MAX_BROADCAST_ROWS)
        )
    )
    is_small = (df if origin is None else origin).offset(max_rows).isEmpty()
    return broadcast(df) if is_small else df.hint("rebalance")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed key across tasks only if both sides of the join come
    directly from a shuffle. An aggregate on the join key does not, as the join reuses its
    partitioning. Packing the join key into a struct forces a separate shuffle of the lookup table.
    """
    joined = _pack_join_key(df, keys).join(
        _pack_join_key(lookup_df, keys), "_lookup_key", how
    )
    lookup_cols = [
        name for name in joined.columns if name not in (*df.columns, "_lookup_key")
    ]
    return joined.select("*", "_lookup_key.*").select(*df.columns, *lookup_cols)


def _pack_join_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    return df.select(struct(*keys).alias("_lookup_key"), *value_cols)


def apportion(
    totals: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    weight_col: str,
) -> DataFrame:
    """Allocate each key's ``amount_col`` to its targets, pro rata by their positive ``weight_col``.

    The result has the keys, the targets' other columns and the amount as a double. An amount with
    no targets is kept on one row with null target columns, so allocations always sum to the totals.
    """
    total_weights = targets.groupBy(*keys).agg(F.sum(weight_col).alias("_all_weight"))
    with_weights = lookup_join(
        totals.select(*keys, col(amount_col).cast("double")), total_weights, keys
    )
    allocation = col(amount_col) * (col(weight_col) / col("_all_weight"))
    allocated = lookup_join(targets, with_weights, keys, "inner").withColumn(
        amount_col, allocation
    )
    unallocated = with_weights.filter(col("_all_weight").isNull())
    return allocated.unionByName(unallocated, allowMissingColumns=True).drop(
        "_all_weight"
    )
