"""Tables behind distribution charts: map values, box plots, histograms,
quantile and Q-Q curves, shares and log-log density grids.

Exact quantiles go by rank: values are counted per group, the counts are added
up in sorted order across the cluster, and only the values at the wanted ranks
are picked. No task ever holds all distinct values of a group. The ``approx_*``
variants use sketches of a fixed size and skip the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.sinks import saved

# Cumulative probabilities 0, 0.05, ..., 1 (21 values, two decimals).
DEFAULT_PROBS = [round(i * 0.05, 2) for i in range(21)]


def _same_group(a: str, b: str, keys: Sequence[str]) -> Column:
    """Join condition between the frames aliased ``a`` and ``b``; a null key is a
    group of its own. Still an equi-join on (coalesce(key), isnull(key))."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{a}.`{k}`").eqNullSafe(F.col(f"{b}.`{k}`"))
    return cond


def present(df: DataFrame, value: str) -> DataFrame:
    """Rows whose value is neither null nor NaN."""
    c = F.col(value)
    if isinstance(df.schema[value].dataType, (T.DoubleType, T.FloatType)):
        return df.where(c.isNotNull() & ~F.isnan(c))
    return df.where(c.isNotNull())


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """(group..., value, weight): how often each value occurs per group."""
    return present(df, value).groupBy(*by, value).agg(F.count(F.lit(1)).alias("weight"))


def ranked_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``value_counts`` with ``_n``, how many values the group has, and
    ``_before``, how many of them are smaller.

    The counts are dealt to tasks by ranges of group and value. One small table, a row
    per range and group in it, tells what a group has in earlier ranges and in all."""
    order = [*[F.col(k).asc_nulls_first() for k in by], F.col(value).asc()]
    dealt = value_counts(df, value, by).repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    dealt = saved(dealt, "value-ranges")
    group = Window.partitionBy(*by)
    sums = dealt.groupBy(*by, "_range").agg(F.sum("weight").alias("_sum"))
    sums = sums.select(
        *by, "_range", F.sum("_sum").over(group).alias("_n"),
        (F.sum("_sum").over(group.orderBy("_range")) - F.col("_sum")).alias("_earlier"),
    )
    so_far = Window.partitionBy("_range", *by).orderBy(value)
    ranked = dealt.withColumn("_upto", F.sum("weight").over(so_far)).alias("c")
    joined = ranked.join(sums.alias("s"), (F.col("c._range") == F.col("s._range")) & _same_group("c", "s", by))
    return joined.select("c.*", "s._n", (F.col("s._earlier") + F.col("c._upto") - F.col("c.weight")).alias("_before")).drop("_upto", "_range")


def _share(p: Column) -> Column:
    """How much a row of ``ranked_counts`` counts towards the value at position
    p * (n - 1) of its group's sorted values, interpolated linearly between the two
    neighbours of that position; null if it is neither."""
    position = p * (F.col("_n") - 1)
    low, end = F.floor(position), F.col("_before") + F.col("weight")
    # The lower neighbour has the rank ``low``; if it is the group's last value, the position is whole.
    has_low, has_next = (low >= F.col("_before")) & (low < end), (low + 1 >= F.col("_before")) & (low + 1 < end)
    above = position - low
    return F.when(has_low, F.when(has_next, 1.0).otherwise(1 - above)).when(has_next & (above > 0), above)


def quantile_at(value: str, p: float) -> Column:
    """Aggregate over ``ranked_counts``: the group's value at ``p``."""
    return F.sum(F.col(value).cast("double") * _share(F.lit(float(p))))


def quantile_rows(counts: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """(group..., p, value) for every ``p``, from ``ranked_counts``. Only the neighbours
    of the wanted positions are kept and added up."""
    grid = F.array(*[F.lit(float(p)) for p in probs])
    shares = F.filter(F.transform(grid, lambda p: F.struct(p.alias("p"), _share(p).alias("_share"))), lambda s: s["_share"].isNotNull())
    near = counts.select(*by, F.col(value).cast("double").alias("_value"), F.inline(shares))
    return near.groupBy(*by, "p").agg(F.sum(F.col("_value") * F.col("_share")).alias("value"))


def region_values(df: DataFrame, region: str, value: str | None = None, agg: str = "avg", name: str = "value") -> DataFrame:
    """One row per region for a map: ``n`` rows and the aggregate of ``value``
    (``avg``, ``sum``, ``min``, ``max`` or ``count_distinct``)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if value is not None:
        fn = {"count_distinct": F.count_distinct}.get(agg) or getattr(F, agg)
        aggs.append(fn(F.col(value)).alias(name))
    return df.groupBy(region).agg(*aggs)


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Box plot table per group: n, mean, min, q1, median, q3, max, the
    whiskers (furthest values within 1.5 IQR of the box) and the outlier count.

    Quartiles interpolate linearly at position p*(n-1) of the sorted values.
    The fences of each group are joined back to its value counts (adaptive
    execution broadcasts them when small) for the whiskers and outliers.
    """
    by = list(by)
    counts = ranked_counts(df, value, by)
    v, w = F.col(value).cast("double"), F.col("weight")
    stats = counts.groupBy(*by).agg(
        F.sum(w).alias("n"),
        (F.sum(v * w) / F.sum(w)).alias("mean"),
        F.min(v).alias("min"),
        quantile_at(value, 0.25).alias("q1"),
        quantile_at(value, 0.5).alias("median"),
        quantile_at(value, 0.75).alias("q3"),
        F.max(v).alias("max"),
    )
    reach = F.lit(1.5) * (F.col("q3") - F.col("q1"))
    fences = stats.select(*by, (F.col("q1") - reach).alias("_lo"), (F.col("q3") + reach).alias("_hi"))
    joined = counts.alias("c").join(fences.alias("f"), _same_group("c", "f", by))
    cv = F.col(f"c.{value}").cast("double")
    whiskers = joined.groupBy(*[F.col(f"c.{k}").alias(k) for k in by]).agg(
        F.min(F.when(cv >= F.col("f._lo"), cv)).alias("whisker_low"),
        F.max(F.when(cv <= F.col("f._hi"), cv)).alias("whisker_high"),
        F.sum(F.when((cv < F.col("f._lo")) | (cv > F.col("f._hi")), F.col("c.weight")).otherwise(0)).alias("n_outliers"),
    )
    return stats.alias("s").join(whiskers.alias("w"), _same_group("s", "w", by)).select(
        *[F.col(f"s.{k}").alias(k) for k in by],
        "s.n", "s.mean", "s.min", "s.q1", "s.median", "s.q3", "s.max",
        "w.whisker_low", "w.whisker_high", F.col("w.n_outliers").cast("bigint").alias("n_outliers"),
    )


def value_range(df: DataFrame, value: str) -> tuple[float | None, float | None]:
    """Global (min, max) of a column, as driver scalars (one tiny aggregate)."""
    row = present(df, value).agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    return (None, None) if row is None or row["lo"] is None else (float(row["lo"]), float(row["hi"]))


def bin_index(v: Column, lo: float, hi: float, bins: int) -> Column:
    """Equal-width bin of ``v`` over [lo, hi]: the top edge falls in the last
    bin, and every value is bin 0 when hi equals lo."""
    if hi == lo:
        return F.lit(0)
    raw = F.floor((v.cast("double") - F.lit(lo)) / (F.lit(hi) - F.lit(lo)) * F.lit(bins))
    return F.least(raw, F.lit(bins - 1)).cast("int")


def histogram(df: DataFrame, value: str, bins: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Bin counts per group over ``bins`` equal-width bins whose edges are
    shared by all groups; empty bins are omitted. The rows are read once: both
    the edges and the bins follow from how often each value occurs."""
    by = list(by)
    counts = saved(value_counts(df, value, by), "value-counts")
    lo, hi = value_range(counts, value)
    lo, hi = (0.0, 0.0) if lo is None else (lo, hi)
    width = (hi - lo) / bins
    binned = counts.groupBy(*by, bin_index(F.col(value), lo, hi, bins).alias("bin")).agg(F.sum("weight").alias("n"))
    return binned.select(
        *by,
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_low"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_high"),
        "n",
    )


def quantiles(df: DataFrame, value: str, probs: Sequence[float] = DEFAULT_PROBS, by: Sequence[str] = ()) -> DataFrame:
    """Exact, linearly interpolated quantile curve per group: one row per
    (group, p). Values never decrease as p grows."""
    return quantile_rows(ranked_counts(df, value, by), value, probs, by)


def qq(df: DataFrame, value: str, in_a: Column, probs: Sequence[float] = DEFAULT_PROBS) -> DataFrame:
    """Two-sample Q-Q pairs: quantiles of the rows where ``in_a`` holds
    (``value_a``) and where it is false (``value_b``) on the same grid; a side
    with no rows gives nulls."""
    flagged = present(df, value).select(F.col(value).cast("double").alias("v"), in_a.alias("a"))
    sides = quantile_rows(ranked_counts(flagged, "v", ["a"]), "v", probs, ["a"])
    # Both curves in one row, so that positions without a value still get a pair.
    curve = lambda is_a: F.map_from_entries(F.collect_list(F.when(F.col("a") == is_a, F.struct("p", "value"))))
    both = sides.agg(curve(True).alias("qa"), curve(False).alias("qb"))
    grid = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    return both.select("qa", "qb", grid).select("p", F.try_element_at("qa", F.col("p")).alias("value_a"), F.try_element_at("qb", F.col("p")).alias("value_b"))


def shares(df: DataFrame, by: Sequence[str], value: str | None = None) -> DataFrame:
    """Each group's total (sum of ``value``, or row count) and its share of the
    grand total; share is null when the grand total is zero.

    The grand total is a window over the already grouped rows, one per group,
    so only the group table (never the input) meets in one task.
    """
    by = list(by)
    total = F.sum(F.col(value)).cast("bigint") if value else F.count(F.lit(1))
    grouped = df.groupBy(*by).agg(total.alias("total"))
    grand = F.sum("total").over(Window.partitionBy())
    return grouped.select(*by, "total", F.try_divide(F.col("total").cast("double"), grand.cast("double")).alias("share"))


def log_bin(v: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin of log10(v) over the closed range [lo, hi] split into ``bins``
    equal steps in log space; the top edge falls in the last bin."""
    llo, lhi = F.log10(F.lit(float(lo))), F.log10(F.lit(float(hi)))
    raw = F.floor((F.log10(v.cast("double")) - llo) / (lhi - llo) * F.lit(bins))
    return F.least(raw, F.lit(bins - 1)).cast("int")


def log_grid(
    df: DataFrame,
    x: str,
    y: str,
    x_range: tuple[float, float],
    y_range: tuple[float, float],
    bins: int = 20,
) -> DataFrame:
    """Log-log scatter in a closed viewport reduced to counts per grid cell
    (x_bin, y_bin, n). The viewport excludes zero, so no log of zero is taken."""
    inside = df.where(
        F.col(x).between(x_range[0], x_range[1]) & F.col(y).between(y_range[0], y_range[1])
    )
    return inside.groupBy(
        log_bin(F.col(x), *x_range, bins).alias("x_bin"),
        log_bin(F.col(y), *y_range, bins).alias("y_bin"),
    ).agg(F.count(F.lit(1)).alias("n"))


def approx_quantiles(
    df: DataFrame, value: str, probs: Sequence[float] = DEFAULT_PROBS, by: Sequence[str] = (), accuracy: int = 10000
) -> DataFrame:
    """Quantile curve from fixed-size sketches: each value is a data value
    whose rank is within n/accuracy of p*n."""
    by = list(by)
    curve = present(df, value).groupBy(*by).agg(
        F.percentile_approx(F.col(value), list(probs), accuracy).alias("_q")
    )
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    return curve.select(*by, F.posexplode("_q").alias("_i", "value")).select(
        *by, F.element_at(probs_col, F.col("_i") + 1).alias("p"), "value"
    )


def approx_median(df: DataFrame, value: str, by: Sequence[str], name: str = "median", accuracy: int = 10000) -> DataFrame:
    """Median per group from a fixed-size sketch (rank error n/accuracy); keeps
    the input type."""
    return present(df, value).groupBy(*by).agg(F.percentile_approx(F.col(value), 0.5, accuracy).alias(name))


def approx_distinct(df: DataFrame, by: Sequence[str], col: str, name: str = "approx_distinct", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count per group (relative standard error
    ``rsd``); repeated values never change it."""
    return df.groupBy(*by).agg(F.approx_count_distinct(F.col(col), rsd).cast("double").alias(name))
