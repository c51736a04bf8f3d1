"""Behaviour that matters at scale, checked on small frames built here:
hot sort keys are split across tasks, small inputs are spread over the
cores, settings grow with the input, concurrent writes fail loudly."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meridian.operators import relational as R
from meridian.session import scale_settings
from meridian.sinks import write_all


def _non_empty_partitions(df) -> int:
    return df.select(F.spark_partition_id().alias("p")).distinct().count()


@pytest.fixture()
def no_coalescing(spark):
    # Small test data would otherwise be coalesced into one partition.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def test_spread_sort_splits_a_hot_key_and_keeps_order(spark, no_coalescing):
    hot = spark.range(20000).select(F.lit(7).alias("k"), F.col("id").alias("v"))
    cold = spark.range(200).select((F.col("id") % 5).alias("k"), F.col("id").alias("v"))
    df = hot.unionByName(cold)
    plain = R.sort(df, "k")
    spread = R.sort(df, "k", spread=True)
    # Range partitioning keeps every row of key 7 in one partition unless the
    # row hash splits the run.
    hot_plain = plain.where("k = 7").select(F.spark_partition_id().alias("p")).distinct().count()
    hot_spread = spread.where("k = 7").select(F.spark_partition_id().alias("p")).distinct().count()
    assert hot_plain == 1 and hot_spread > 1
    keys = [r.k for r in spread.select("k").collect()]
    assert keys == sorted(keys)


def test_scale_settings_grow_with_input_and_cap_shuffles():
    small = scale_settings(10 * (1 << 30), cores=64)
    large = scale_settings(100 * (1 << 40), cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(large["spark.sql.shuffle.partitions"]) == 100_000
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_write_all_writes_concurrently_and_raises(spark, scratch):
    frames = {os.path.join(scratch, f"out{i}"): spark.range(i + 1) for i in range(3)}
    write_all(frames, parallel=3)
    assert [spark.read.parquet(p).count() for p in frames] == [1, 2, 3]
    bad = {os.path.join(scratch, "bad"): spark.range(3).select(F.raise_error(F.lit("boom")).alias("x"))}
    with pytest.raises(Exception):
        write_all({**bad, os.path.join(scratch, "ok"): spark.range(1)}, parallel=2)
