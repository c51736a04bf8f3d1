"""Column expressions over the words and lines of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses
    it. Without this, an expression used inside a lambda is computed again for
    every array element."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")


def plain_words(text: Column) -> Column:
    """Lower-case words without punctuation, for comparing texts."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def windows(items: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` consecutive items, in order; empty
    when there are fewer items. ``items`` should be bound (see ``bind``)."""
    return F.when(
        F.size(items) >= size,
        F.transform(
            F.sequence(F.lit(0), F.size(items) - size),
            lambda i: F.xxhash64(*[F.get(items, i + j) for j in range(size)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
