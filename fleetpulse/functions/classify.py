"""Per-ping derived fields: position validity, speed band and total capacity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import preset
from .._util import col as _col


def flag_bbox(lat, lon, lat_range=preset.LAT_RANGE, lon_range=preset.LON_RANGE) -> Column:
    """True iff the position lies inside the box, all edges inclusive; never NULL.

    NaN coordinates compare greater than every number in Spark, so they are
    excluded explicitly.
    """
    la, lo = _col(lat), _col(lon)
    inside = (
        la.between(float(lat_range[0]), float(lat_range[1]))
        & lo.between(float(lon_range[0]), float(lon_range[1]))
        & ~F.isnan(la)
        & ~F.isnan(lo)
    )
    return F.coalesce(inside, F.lit(False))


def speed_band(speed, edges=preset.SPEED_EDGES) -> Column:
    """Exactly 0 stopped; (0, 20] slow; (20, 60] moderate; above 60 fast; NULL, NaN or negative unknown."""
    s = _col(speed)
    zero, slow, moderate = (float(e) for e in edges)
    return (
        F.when(s.isNull() | F.isnan(s), F.lit(preset.BAND_UNKNOWN))
        .when(s == zero, F.lit(preset.BAND_STOPPED))
        .when((s > zero) & (s <= slow), F.lit(preset.BAND_SLOW))
        .when((s > slow) & (s <= moderate), F.lit(preset.BAND_MODERATE))
        .when(s > moderate, F.lit(preset.BAND_FAST))
        .otherwise(F.lit(preset.BAND_UNKNOWN))
    )


def total_capacity(standing, seated) -> Column:
    """Standing plus seated capacity; NULL when either is unknown or the sum is too large."""
    return F.try_add(_col(standing), _col(seated))
