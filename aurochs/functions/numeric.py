"""Exact numeric helpers.

Means reported "rounded halves away from zero" are rounded from the exact
ratio of integral sums, not from a binary double, so ties round the same way
on every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num, den, places: int = 2) -> Column:
    """``num / den`` rounded to ``places`` decimals, halves away from zero.

    ``num`` and ``den`` are integral; ``den`` must be positive.  The result is
    a double; null when ``den`` is null or not positive."""
    scale = 10 ** places
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    q = F.call_function("div", F.abs(n) * (2 * scale) + d, d * 2)
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast("double") / scale)


def round_half_away_div(num, den) -> Column:
    """Integer nearest to ``num / den`` for integral ``num`` and ``den``,
    halves away from zero, as a long; null when ``den`` is null or 0."""
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    q = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative, -q).otherwise(q))


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double, null when ``den`` is null or 0."""
    d = _col(den)
    return F.when(d != 0, _col(num).cast("double") / d.cast("double"))


def rate_per_1000(items, total) -> Column:
    """``round(1000 * size(items) / total)`` as an integer; null for total 0."""
    return F.when(_col(total) > 0,
                  F.round(F.size(_col(items)) * 1000.0 / _col(total)).cast("int"))
