"""Running totals and ranks over a whole table, without one task that sorts it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.sinks import saved


def running_total(df: DataFrame, order: Sequence[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over this row and all rows before it.

    Rows are dealt to tasks by ranges of ``order``, summed per range, and each
    range starts from the total of the ranges before it. Only one row per range
    meets in one place. Rows equal in ``order`` fall in one range, so aggregate
    repeated keys first.
    """
    dealt = saved(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = dealt.groupBy("_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    so_far = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per range of the shuffle: bounded by the number of partitions.
    return (
        dealt.join(F.broadcast(starts), "_range")
        .withColumn(name, F.sum(value).over(so_far) + F.col("_start"))
        .drop("_range", "_start")
    )
