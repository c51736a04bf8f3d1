"""Per-key latest state and exact deduplication.

The newest row per key is one partial aggregate: the max of a struct led by
the ordering column. Ties on the ordering column are broken by the remaining
struct fields, so batch and streaming runs choose the same row. A hot key
(one device sending a large share of all readings) is reduced map-side before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: str, order: str, values: Sequence[str], last: str = "last", count: str | None = "n"
) -> DataFrame:
    """One row per key: the greatest ``order`` value (as ``last``), the
    ``values`` of one row holding it, and optionally the row count."""
    newest = F.max(F.struct(F.col(order).alias("_o"), *[F.col(v) for v in values])).alias("_s")
    aggs = [newest] + ([F.count(F.lit(1)).alias(count)] if count else [])
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, F.col("_s._o").alias(last), *[F.col(f"_s.{v}").alias(v) for v in values], *([count] if count else []))


def merge_latest(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    last: str,
    values: Sequence[str],
    count: str | None = None,
    accumulate: bool = False,
) -> DataFrame:
    """Merge a batch of per-key states into a stored state table.

    A stored row is replaced only by an incoming row with a strictly greater
    ``last``, so merging the same input twice changes nothing. With
    ``accumulate`` the ``count`` column adds up (each batch is new data, as in a
    stream); without it the input is the whole history, and its count is taken
    for every key that it holds, whichever row wins.
    """
    cols = [last, *values]
    s = stored.select(key, F.struct(*cols).alias("_s"), *([F.col(count).alias("_sc")] if count else []))
    i = incoming.select(F.col(key).alias("_ik"), F.struct(*cols).alias("_i"), *([F.col(count).alias("_ic")] if count else []))
    j = s.join(i, s[key].eqNullSafe(i["_ik"]), "full")
    take_new = F.col("_s").isNull() | (F.col("_i")[last] > F.col("_s")[last])
    winner = F.when(take_new, F.col("_i")).otherwise(F.col("_s"))
    out = [F.coalesce(F.col(key), F.col("_ik")).alias(key)] + [winner[c].alias(c) for c in cols]
    if count:
        if accumulate:
            out.append((F.coalesce(F.col("_sc"), F.lit(0)) + F.coalesce(F.col("_ic"), F.lit(0))).alias(count))
        else:
            out.append(F.coalesce(F.col("_ic"), F.col("_sc")).alias(count))
    return j.select(*out)


def dedup(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with exact repeats removed (null equals null); a hash aggregate on
    all columns, so repeats meet in one task whatever their distance."""
    return df.dropDuplicates(list(subset)) if subset else df.distinct()
