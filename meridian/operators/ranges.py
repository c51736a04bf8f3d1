"""Statistics of the values in a range, for many ranges at once, without pairing rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Positions lie below 2 to this power, which covers twice any 32-bit number.
TOP_LEVEL = 33


def _part(at: Column, level: Column) -> Column:
    return F.call_function("shiftright", at, level)


def _parts_of(low: Column, high: Column) -> Column:
    """The fewest parts (level, part) that make up the range, both ends included: part
    p of a level holds the positions from p * 2^level to (p + 1) * 2^level - 1."""

    def ends(level: Column) -> Column:
        first, end = -_part(-low, level), _part(high + 1, level)
        part = lambda p: F.struct(level.alias("level"), p.alias("part"))
        # An even first part and the odd one after it are one part of the next level.
        odd = lambda p: (first < end) & (F.pmod(p, F.lit(2)) == 1)
        return F.array(F.when(odd(first), part(first)), F.when(odd(end), part(end - 1)))

    return F.filter(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(TOP_LEVEL)), ends)), lambda p: p.isNotNull())


def range_stats(rows: DataFrame, ranges: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """(key, low, high, n, mean, least, greatest): for each distinct row (key, low, high) of
    ``ranges``, the statistics of ``value`` over the ``rows`` of the same key whose position
    ``at`` is in it, both ends included. Ranges without rows are left out.

    Positions are whole numbers from 0 to 2^33 - 1. Values are added up in parts of every power of two.
    A range is made up of at most two parts of each size, so the work grows with the rows
    plus the ranges, not with their product.
    """
    position = F.col(at).cast("long")
    sums = [F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"), F.min(value).alias("least"), F.max(value).alias("greatest")]
    merged = [F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("least").alias("least"), F.max("greatest").alias("greatest")]
    points = rows.groupBy(key, position.alias("at")).agg(*sums)
    filed = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL))))
    parts = filed.groupBy(key, "level", _part(F.col("at"), F.col("level")).alias("part")).agg(*merged)
    asked = ranges.select(key, "low", "high").distinct()
    asked = asked.select("*", F.inline(_parts_of(F.col("low").cast("long"), F.col("high").cast("long"))))
    found = asked.join(parts, [key, "level", "part"]).groupBy(key, "low", "high").agg(*merged)
    return found.select(key, "low", "high", "n", (F.col("total") / F.col("n")).alias("mean"), "least", "greatest")
