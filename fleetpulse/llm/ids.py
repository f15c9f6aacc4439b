"""Whole-number ids of rows that may lack one: inside Python tasks such rows carry the last number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LAST = 2**63 - 1


def id_or_last(name: str) -> Column:
    """The id, or the last number for a row without one; pandas would turn a gap and all its neighbours into floats."""
    return F.coalesce(F.col(name).cast("long"), F.lit(LAST))


def id_or_null(name: str) -> Column:
    """Back from :func:`id_or_last`."""
    return F.nullif(F.col(name), F.lit(LAST))
