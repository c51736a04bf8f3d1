"""Joins on keys that a large share of the rows may hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_counted(rows: DataFrame, table: DataFrame, key: str | list[str], times: str, most: int = 10_000) -> DataFrame:
    """Inner join of ``rows`` with ``table``, one row per key, whose column ``times``
    says how many rows hold the key.

    Keys that more than one in ``most`` of the rows hold are at most ``most``, so they
    are broadcast and their rows stay where they are. Only rows with rarer keys are
    shuffled, and no task gets a large share of them. Write ``table`` first: it is read
    several times.
    """
    total = table.agg(F.sum(times)).first()[0] or 0
    common = F.broadcast(table.where(F.col(times) * most > total))
    rare = table.where(F.col(times) * most <= total)
    left = rows.join(common.select(key), key, "left_anti")
    return rows.join(common, key).unionByName(left.join(rare.hint("merge"), key))
