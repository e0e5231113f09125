"""A skew-resistant join of rows to their per-key counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)

MAX_HOT_KEYS = 50_000


def skew_join_counts(df: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` to a materialized table with one narrow row per key and its row ``count``.

    A key is hot if it has more than ``1 / MAX_HOT_KEYS`` of all rows, so at most ``MAX_HOT_KEYS``
    keys can be hot. These are resolved by a broadcast join and their rows are salted across
    partitions, so that no key sends more than that fraction of the rows to a single task.
    """
    total_rows = counts.agg(F.sum("count")).first()[0] or 0
    value = struct(*[name for name in counts.columns if name != key])
    hot_keys = counts.filter(col("count") > total_rows // MAX_HOT_KEYS).select(
        key, value.alias("_hot")
    )
    salted_key = xxhash64(*df.columns).cast(df.schema[key].dataType)
    return (
        df.join(broadcast(hot_keys), key, "left")
        .withColumn("_route", when(isnull("_hot"), col(key)).otherwise(salted_key))
        .join(
            counts.select(col(key).alias("_route"), value.alias("_any")),
            "_route",
            "left",
        )
        .withColumn("_found", coalesce("_hot", "_any"))
        .filter(isnotnull("_found"))
        .select(*df.columns, "_found.*")
    )
