"""Division that never raises and percentages built on it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str | int | float) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c) if isinstance(c, str) else F.lit(c)


def safe_divide(numerator, denominator, default=0) -> Column:
    """``numerator / denominator``, or ``default`` when the denominator is 0 or NULL.

    A NULL numerator over a usable denominator stays NULL. The CASE is
    evaluated per row, so ANSI mode never sees a division by zero.
    """
    n, d = _col(numerator), _col(denominator)
    return F.when(d.isNull() | (d == 0), _col(default)).otherwise(n / d)


def percentage(part, whole) -> Column:
    """``100 * part / whole`` as a double, 0 when ``whole`` is 0 or NULL; not rounded."""
    return safe_divide(_col(part).cast("double"), _col(whole).cast("double"), 0.0) * F.lit(100.0)


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double, 0 when the denominator is 0 or NULL."""
    return safe_divide(_col(numerator).cast("double"), _col(denominator).cast("double"), 0.0)
