"""Column functions: native Spark expressions applied to whole tables."""

from .casting import parse_capture_time, parse_gps_time, safe_double, safe_integer
from .classify import flag_bbox, speed_band, total_capacity
from .rounding import has_nan, mean_rounded, nan_max, nan_min, share_percent
from .timefmt import (
    calendar_parts,
    capture_delay,
    day_period,
    epoch_ms_to_instant,
    iso_text_at_offset,
    iso_text_in_zone,
    local_date,
    utc_iso_text,
)

__all__ = [
    "calendar_parts",
    "capture_delay",
    "day_period",
    "epoch_ms_to_instant",
    "flag_bbox",
    "has_nan",
    "iso_text_at_offset",
    "iso_text_in_zone",
    "local_date",
    "mean_rounded",
    "nan_max",
    "nan_min",
    "parse_capture_time",
    "parse_gps_time",
    "safe_double",
    "safe_integer",
    "share_percent",
    "speed_band",
    "total_capacity",
    "utc_iso_text",
]
