"""Projections, filters, counts, grouped aggregates, sorts and top-k.

All of these compile to built-in plan nodes: filters and projections reach the
Parquet scan, aggregates are partial-then-final (map-side combine, so a hot
key is reduced before it is shuffled), and ``limit`` next to ``orderBy``
becomes a top-k without a full sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str) -> Column:
    """A column by its exact name, spaces and leading digits included."""
    return F.col("`" + name.replace("`", "``") + "`")


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pick columns by exact name, even names with spaces or leading digits."""
    return df.select([_q(c) for c in cols])


def rename(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename the columns in ``names`` (old to new), keeping column order."""
    return df.select([_q(c).alias(names.get(c, c)) for c in df.columns])


def normalize_names(df: DataFrame) -> DataFrame:
    """Turn every space in every column name into an underscore. Case and
    leading digits stay. Raises when two names collide."""
    names = [c.replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        dup = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"column names collide after normalizing: {dup}")
    return df.toDF(*names)


def to_tuple(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Reshape each record into a positional tuple; names default to
    ``_1``, ``_2``, ..."""
    names = list(names) if names else [f"_{i + 1}" for i in range(len(cols))]
    return df.select([_q(c).alias(n) for c, n in zip(cols, names)])


def complete(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """Predicate: no null in the columns, and no NaN in floating columns."""
    cols = list(subset) if subset else df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = F.lit(True)
    for c in cols:
        cond = cond & _q(c).isNotNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(_q(c))
    return cond


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column (or in ``subset``).

    Same rows as ``dropna(how="any")``, written as plain predicates so the
    null checks are pushed into the Parquet scan. Empty strings are kept.
    """
    return df.where(complete(df, subset))


def where_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows where ``col`` equals ``value`` exactly (case and spaces matter)."""
    return df.where(_q(col) == F.lit(value))


def where_above(df: DataFrame, col: str, bound, inclusive: bool = False) -> DataFrame:
    """Rows above a lower bound, strict unless ``inclusive``; null is out."""
    c = _q(col)
    return df.where(c >= F.lit(bound) if inclusive else c > F.lit(bound))


def where_all_above(df: DataFrame, bounds: Mapping[str, float]) -> DataFrame:
    """Rows strictly above every bound at once."""
    cond = F.lit(True)
    for c, b in bounds.items():
        cond = cond & (_q(c) > F.lit(b))
    return df.where(cond)


def row_counts(**tables: DataFrame) -> DataFrame:
    """One row per named table: (table, n). Each count is a partial
    aggregate; the single-row results are stacked with a union, so no join
    is needed."""
    out = None
    for name, frame in tables.items():
        one = frame.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table"), "n")
        out = one if out is None else out.unionByName(one)
    return out


def group_means(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean of every numeric column per key (numeric keys included, as a
    bare ``avg()`` does); null keys form their own group."""
    numeric = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType)
    ]
    return df.groupBy(*keys).agg(*[F.avg(_q(c)).alias(f"avg({c})") for c in numeric])


def group_distinct(df: DataFrame, keys: Sequence[str], col: str, name: str = "n_distinct") -> DataFrame:
    """Exact distinct non-null count of ``col`` per key. Spark plans it as
    two aggregations, the first keyed by (key, value), so a hot key is spread
    over many tasks before the final count."""
    return df.groupBy(*keys).agg(F.count_distinct(_q(col)).alias(name))


def sort(df: DataFrame, by: str | Sequence[str], descending: bool = False, spread: bool = False) -> DataFrame:
    """Global sort (range-partitioned, spills to disk). Ascending puts nulls
    first, descending puts them last.

    With ``spread``, a hash of the whole row is added as the last sort key.
    Range partitioning keeps equal keys together, so a key value (or null)
    held by a large share of rows would land in one task; the hash splits
    such runs across partitions while the order by ``by`` is unchanged (the
    order among equal keys is then arbitrary but stable).
    """
    cols = [by] if isinstance(by, str) else list(by)
    keys = [(_q(c).desc_nulls_last() if descending else _q(c).asc_nulls_first()) for c in cols]
    if spread:
        keys.append(F.xxhash64(*[_q(c) for c in df.columns]).asc())
    return df.orderBy(*keys)


def first_n(df: DataFrame, n: int, order_by: Sequence[Column] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in ``order_by`` when given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[Column] | None = None) -> list[Row]:
    """Bring a bounded set of whole records to the caller."""
    return first_n(df, n, order_by).take(n)


def top_k(df: DataFrame, by: str | Column, k: int, tiebreak: Iterable[Column] = ()) -> DataFrame:
    """The ``k`` largest rows by ``by``: each task keeps its own top ``k`` and
    only those are merged (no full sort)."""
    c = _q(by) if isinstance(by, str) else by
    return df.orderBy(c.desc_nulls_last(), *tiebreak).limit(k)


def top_groups(
    df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], by: str, k: int, tiebreak: Iterable[Column] = ()
) -> DataFrame:
    """The ``k`` largest groups by the aggregate named ``by``."""
    return top_k(df.groupBy(*keys).agg(*aggs), by, k, tiebreak)
