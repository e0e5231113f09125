"""Tests for histogram sort sharding: size balance, ordering and slot assignment."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, octet_length, when

from monthlake.llm.sharding import shard_by_bytes, write_shards
from tests.llm.corpus import (
    assert_extra_columns_survive,
    make_documents,
    make_edge_case_rows,
)


def in_order(sharded_df):
    """Collect rows sorted by shard and slot, asserting that each shard's slots are contiguous."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    counts = Counter(row.shard for row in rows)
    assert [row.slot for row in rows] == [
        slot for n in counts.values() for slot in range(n)
    ]
    return rows


@pytest.mark.parametrize("tolerance", [0.02, 0])
def test_shard_sizes_are_balanced_despite_key_skew(spark, tolerance):
    row_id = col("id")
    key = when(row_id % 3 == 0, 77).otherwise(row_id * row_id * row_id - 10**9)
    size = (row_id % 50 + row_id / 100 + 1).cast("int")
    df = spark.range(6000).select(key.alias("k"), size.alias("n"))

    actual = in_order(shard_by_bytes(df, [col("k")], col("n"), 8, tolerance))

    assert [row.k for row in actual] == sorted(row.k for row in df.collect())
    sizes = [sum(row.n for row in actual if row.shard == shard) for shard in range(8)]
    max_deviation = max(tolerance * sum(sizes) / 8, max(row.n for row in actual))
    assert all(abs(size - sum(sizes) / 8) <= max_deviation for size in sizes)


def test_extreme_null_and_duplicate_keys_round_trip_through_parquet(spark, tmp_path):
    rows = [(2**63 - 1, "last"), (-(2**63) + 1, "first"), *make_edge_case_rows()]
    sharded_df = shard_by_bytes(
        make_documents(spark, rows), [col("doc_id")], octet_length("text"), 4
    )

    write_shards(sharded_df, str(tmp_path / "shards"))

    actual = in_order(spark.read.parquet(str(tmp_path / "shards")))
    assert_extra_columns_survive(actual)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(r[0] for r in rows if r[0] is not None),
    ]


def test_empty_input(spark):
    assert shard_by_bytes(
        make_documents(spark, []), [col("doc_id")], lit(1), 8
    ).isEmpty()
