"""Tests for hot key detection and skewed joins."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from crewledger import settings
from crewledger.operators.skew import adaptive_join, find_hot_keys, salted_join
from tests.support import (
    TINY_LIMITS,
    assert_same_rows,
    configured,
    create_df,
    get_physical_plan,
    collect_rows,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    keys = [1] * 20 + [None] * 10 + [4] * 10 + [2, 3]
    left_df = create_df(
        spark, [*zip(keys, range(len(keys))), (1, 0)], "key bigint, row int"
    )
    right_df = create_df(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (9, "e")],
        "key int, tag string",
    )
    with configured(spark, TINY_LIMITS):
        salted_rows = collect_rows(salted_join(left_df, right_df, "key", how))
    assert_same_rows(left_df.join(right_df, "key", how), salted_rows)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    left_df = spark.range(40_000).withColumn("key", col("id") * (col("id") % 2))
    right_df = left_df.groupBy("key").count()
    salting_only_conf = {
        settings.HOT_KEY_ROWS.key: 1_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with configured(spark, salting_only_conf):
        assert find_hot_keys(left_df, "key").table.count() == 1
        joined_df = salted_join(left_df, right_df, "key").select(
            spark_partition_id().alias("task")
        )
        partition_sizes = [
            count for _, count in collect_rows(joined_df.groupBy("task").count())
        ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 10_000


def test_detects_hot_key_in_highly_compressed_file(spark, tmp_path):
    spark.range(2_000_000, numPartitions=1).select(lit(7).alias("key")).write.parquet(
        str(tmp_path / "keys")
    )
    assert sum(file.stat().st_size for file in (tmp_path / "keys").iterdir()) < 50_000
    assert find_hot_keys(spark.read.parquet(str(tmp_path / "keys")), "key")


def test_salts_every_hot_key_according_to_its_row_count(spark):
    key = when(col("id") < 7_500, col("id") % 1_500).otherwise(0)
    left_df = spark.range(7_600).withColumn("key", key)
    right_df = left_df.groupBy("key").count()
    with configured(spark, TINY_LIMITS):
        hot_keys = find_hot_keys(left_df, "key")
        bucket_counts = dict(
            collect_rows(hot_keys.with_parts(right_df, "key").select("key", "_parts"))
        )
        joined_rows = collect_rows(salted_join(left_df, right_df, "key", hot=hot_keys))
    assert len(bucket_counts) == 1_500 and min(bucket_counts.values()) > 1
    assert bucket_counts[0] > bucket_counts[1]
    assert_same_rows(left_df.join(right_df, "key"), joined_rows)


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert not find_hot_keys(spark.range(200_000), "id")


def test_salted_join_rejects_right_join(spark):
    with pytest.raises(ValueError, match="right"):
        salted_join(spark.range(1), spark.range(1), "id", "right")


def test_adaptive_join_handles_skew_when_right_side_is_grouped_by_join_key(spark):
    key = (
        when(col("id") % 2 == 0, 0).when(col("id") % 5 > 0, col("id") % 50).alias("key")
    )
    left_df = spark.range(4_000, numPartitions=4).select(key, "id")
    right_df = left_df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 100,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 100,
    }
    with configured(spark, skew_join_conf):
        joined_df = adaptive_join(left_df, right_df, "key", "left")
        assert_same_rows(
            joined_df.collect(), left_df.join(right_df, "key", "left").collect()
        )
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("kind", ["int", "double", "string"])
def test_adaptive_join_coerces_key_types_like_plain_join(spark, kind):
    right_df = create_df(spark, [(1, 10), (None, 20)], "key bigint, total int")
    left_df = right_df.select(col("key").cast(kind))
    assert_same_rows(
        adaptive_join(left_df, right_df, "key"),
        collect_rows(left_df.join(right_df, "key")),
    )
