"""Aggregate helpers that round on the exact value.

Means of doubles are accumulated as decimals, so ``round(mean, 2)`` rounds the
exact mean of the values as written (half away from zero) instead of a binary
approximation that can fall on either side of a tie. Groups that hold a value too large
for that are averaged as doubles. Any NaN input makes the
result NaN, as IEEE arithmetic does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .._util import col as _col

_EXACT = "decimal(28,10)"
_COUNT = "decimal(20,0)"


def has_nan(x) -> Column:
    """Aggregate: true when any input is NaN."""
    return F.coalesce(F.bool_or(F.isnan(_col(x))), F.lit(False))


def mean_rounded(x, places: int = 2, nan_aware: bool = True) -> Column:
    """Aggregate: mean of non-NULL inputs rounded half away from zero; NULL when none."""
    c = _col(x)
    exact = c.try_cast(_EXACT)
    # One value beyond the decimal's range makes the whole mean a binary one.
    fits = F.count(exact) == F.count(c)
    exact = F.when(fits, F.round(F.avg(exact), places).cast("double")).otherwise(F.round(F.avg(c), places))
    if not nan_aware:
        return exact
    return F.when(has_nan(c), F.lit(float("nan"))).otherwise(exact)


def nan_min(x) -> Column:
    """Aggregate minimum that is NaN when any input is NaN (Spark orders NaN above all numbers)."""
    c = _col(x)
    return F.when(has_nan(c), F.lit(float("nan"))).otherwise(F.min(c))


def nan_max(x) -> Column:
    """Aggregate maximum; NaN when any input is NaN."""
    c = _col(x)
    return F.when(has_nan(c), F.lit(float("nan"))).otherwise(F.max(c))


def share_percent(part, total, places: int = 2) -> Column:
    """``part * 100 / total`` rounded half away from zero; NULL when the total is 0 or NULL."""
    p, t = _col(part), _col(total)
    ratio = F.lit(100).cast(_COUNT) * p.cast(_COUNT) / t.cast(_COUNT)
    return F.when(t != 0, F.round(ratio, places).cast("double"))
