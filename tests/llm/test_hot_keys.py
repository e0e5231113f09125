"""Test that skew joins to counts stay correct and balanced when one key has a third of the rows."""

from pyspark.sql.functions import col, spark_partition_id, when

from monthlake.llm.hot_keys import skew_join_counts
from monthlake.session import settings

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_hot_key_rows_are_balanced_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("monthlake.llm.hot_keys.MAX_HOT_KEYS", 10)
    join_key = when(col("id") < 2000, -1).otherwise(col("id") % 3000)
    skewed_df = spark.range(6000).withColumn("key", join_key)
    counts_df = skewed_df.groupBy("key").count().filter("count > 1")

    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = skew_join_counts(skewed_df, counts_df, "key")
        result = joined_df.withColumn("task", spark_partition_id()).collect()

    expected = skewed_df.join(counts_df, "key").select("id", "key", "count").collect()
    assert sorted(row[:3] for row in result) == sorted(expected)
    assert all(
        400 < sum(row.task == partition_id for row in result) < 600
        for partition_id in range(8)
    )
