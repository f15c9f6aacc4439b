"""Distances on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def distance_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle metres between two positions in degrees (column names or columns); NaN and NULL carry over."""
    a, b, c, d = (F.radians(x) for x in (lat1, lon1, lat2, lon2))
    chord = F.pow(F.sin((c - a) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((d - b) / 2), 2)
    # Rounding can lift the chord of opposite places just above 1.
    return F.asin(F.sqrt(F.when(chord.between(1, 1.01), 1.0).otherwise(chord))) * (2 * EARTH_RADIUS_M)
