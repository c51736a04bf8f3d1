"""Scalar column helpers: unit scaling, threshold labels and vector slots."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scale(col: Column | str, divisor: float) -> Column:
    """Fractional division by a constant (1234 / 1000 gives 1.234).

    ``try_divide`` keeps ANSI mode on while giving null, not an error, for a
    zero divisor."""
    return F.try_divide(_col(col).cast("double"), F.lit(float(divisor)))


def band(col: Column | str, cut: float, upper: str, lower: str) -> Column:
    """Label values at or above ``cut`` with ``upper`` and below it with
    ``lower``; null stays null."""
    c = _col(col)
    return F.when(c >= F.lit(cut), F.lit(upper)).when(c < F.lit(cut), F.lit(lower))


def element(col: Column | str, i: int) -> Column:
    """Slot ``i`` of an ML vector (or array) column, as a double."""
    c = _col(col)
    return vector_to_array(c)[i]
