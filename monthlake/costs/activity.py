"""Approximate active resource counts, using daily sketches to avoid rescanning usage history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from monthlake.functions.amounts import sum_or_zero
from monthlake.functions.dates import billing_period

DISTINCT_ID_COLUMNS = {
    "cluster": "usage_metadata.cluster_id",
    "run": "usage_metadata.job_run_id",
    "user": "identity_metadata.run_as",
}

# 2^14 registers per sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def build_daily_sketches(usage: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of each ID column per usage date."""
    # Sketches ignore empty strings, which are valid IDs here, so prefix every ID.
    sketches = [
        hll_sketch_agg(concat(lit("#"), column), _SKETCH_BITS).alias(f"{name}_sketch")
        for name, column in DISTINCT_ID_COLUMNS.items()
    ]
    return (
        usage.filter(col("usage_date").isNotNull())
        .groupBy("usage_date")
        .agg(count("*").alias("row_count"), *sketches)
        .withColumn("billing_period", billing_period("usage_date"))
    )


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ID counts per billing period, plus an ``all`` row across periods."""
    aggregations = [sum_or_zero("row_count").alias("row_count")] + [
        hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(f"{name}_count")
        for name in DISTINCT_ID_COLUMNS
    ]
    overall = sketches.agg(lit("all").alias("billing_period"), *aggregations)
    return sketches.groupBy("billing_period").agg(*aggregations).unionByName(overall)
