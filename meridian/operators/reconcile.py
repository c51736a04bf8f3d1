"""Reconciling desired records with existing ones by key.

These are the table forms of "fetch the listing, then match each record by
name": joins on the key that adaptive execution turns into broadcast joins
when the listing is small and keeps as sort-merge joins (with skew splitting)
when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_matches(dim: DataFrame, name: str, id_col: str) -> DataFrame:
    """Per name in ``dim``: how many rows carry it and, when exactly one, its id."""
    return dim.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("_name")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.when(F.count(F.lit(1)) == 1, F.min(F.col(id_col))).alias("_id"),
    )


def resolve(df: DataFrame, dim: DataFrame, ref: str, name: str, id_col: str, out: str = "resolved_id") -> DataFrame:
    """Swap an optional natural key ``ref`` for the surrogate id of the one
    ``dim`` row whose ``name`` equals it. Adds ``n_matches`` and ``out``:
    the id for one match, ``ref`` unchanged for none (unknown names pass
    through), null for a null ref or several matches."""
    m = key_matches(dim, name, id_col)
    j = df.join(m, df[ref] == m["_name"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    resolved = (
        F.when(F.col(ref).isNull(), F.lit(None))
        .when(n == 1, F.col("_id").cast("string"))
        .when(n == 0, F.col(ref))
    )
    return j.withColumn("n_matches", n).withColumn(out, resolved).drop("_name", "_n", "_id")


def unmatched(df: DataFrame, dim: DataFrame, ref: str, name: str) -> DataFrame:
    """Rows whose non-null ``ref`` matches no ``dim`` name (an absent
    reference is legal and not reported)."""
    names = dim.select(F.col(name).alias("_name")).where(F.col("_name").isNotNull())
    return df.where(F.col(ref).isNotNull()).join(names, F.col(ref) == F.col("_name"), "left_anti")


def matched(actual: DataFrame, desired: DataFrame, key: str, desired_key: str | None = None) -> DataFrame:
    """Existing rows whose key the desired set names; each at most once."""
    dk = desired_key or key
    names = desired.select(F.col(dk).alias("_k"))
    return actual.join(names, actual[key] == names["_k"], "left_semi")


def plan_changes(desired: DataFrame, actual: DataFrame, key: str, id_col: str, update: str = "update") -> DataFrame:
    """Label each desired row ``create`` (no existing row), ``update`` (one) or
    ``ambiguous`` (several) and attach the existing id for an update."""
    m = key_matches(actual.withColumnRenamed(key, "_k"), "_k", id_col)
    j = desired.join(m, desired[key] == m["_name"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    action = F.when(n == 0, "create").when(n == 1, update).otherwise("ambiguous")
    return j.withColumn("n_existing", n).withColumn("action", action).withColumnRenamed("_id", "existing_id").drop("_name", "_n")


def upsert(actual: DataFrame, desired: DataFrame, key: str, id_col: str, fields: Sequence[str]) -> DataFrame:
    """The table after inserting or replacing every desired record by key.

    One full outer join: an existing row named by a desired record keeps its
    id and takes every field from the record, nulls included (the whole
    record is sent); a desired record with no existing row is added with a
    null id; other existing rows pass through. Nothing is deleted. ``origin``
    tells which side each row's fields came from. Desired keys must be unique.
    """
    d = desired.select(F.col(key).alias("_dk"), F.lit(True).alias("_in_d"), *[F.col(f).alias(f"_d_{f}") for f in fields])
    j = actual.join(d, actual[key] == d["_dk"], "full")
    from_spec = F.coalesce(F.col("_in_d"), F.lit(False))
    cols = [
        F.col(id_col),
        F.when(from_spec, F.col("_dk")).otherwise(F.col(key)).alias(key),
        *[F.when(from_spec, F.col(f"_d_{f}")).otherwise(F.col(f)).alias(f) for f in fields],
        F.when(from_spec, "spec").otherwise("listing").alias("origin"),
    ]
    return j.select(*cols)
