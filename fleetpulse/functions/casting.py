"""Tolerant text-to-type conversions: a value that does not parse becomes NULL.

Plain casts throw under ANSI mode and accept more shapes than the landed format
allows (for example ``'10.0'`` or surrounding spaces), so every conversion first
checks the exact text shape and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .._util import col as _col

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
GPS_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$"
GPS_TIME_FRACTION_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?[+-][0-9]{2}:[0-9]{2}$"
)
CAPTURE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"

_OFFSET_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"
_FRACTION_OFFSET_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def safe_integer(text) -> Column:
    """BIGINT from text made only of an optional sign and digits, else NULL."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def safe_double(text) -> Column:
    """DOUBLE from decimal number text; ``'NaN'`` gives NaN; anything else NULL."""
    c = _col(text)
    return F.when(c == F.lit("NaN"), F.lit(float("nan"))).when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def parse_gps_time(text, allow_fraction: bool = False) -> Column:
    """Instant from ``yyyy-MM-ddTHH:mm:ss±HH:MM``; fractional seconds give NULL unless allowed."""
    c = _col(text)
    if allow_fraction:
        return F.when(c.rlike(GPS_TIME_FRACTION_TEXT), F.try_to_timestamp(c, F.lit(_FRACTION_OFFSET_PATTERN)))
    return F.when(c.rlike(GPS_TIME_TEXT), F.try_to_timestamp(c, F.lit(_OFFSET_PATTERN)))


def parse_capture_time(text) -> Column:
    """UTC instant from ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction of up to six digits."""
    c = _col(text)
    # An explicit +00:00 makes the result independent of the session time zone.
    return F.when(
        c.rlike(CAPTURE_TIME_TEXT),
        F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit(_FRACTION_OFFSET_PATTERN)),
    )
