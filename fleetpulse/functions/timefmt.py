"""Time conversions and calendar fields.

Calendar fields and periods are computed in UTC by default; jobs pin the session
time zone to UTC (see :func:`fleetpulse.session.prepare`) so that ``F.hour`` and
``F.to_date`` read UTC wall time. A different zone is applied by shifting the
instant to that zone's wall clock first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import preset
from .._util import col as _col


#: Timestamps are microseconds in 64 bits; a few days are left for offsets.
_LAST_MS = 2**63 / 1000 - 1e9


def _wall_clock(ts, tz: str) -> Column:
    c = _col(ts)
    return c if tz == "UTC" else F.from_utc_timestamp(c, tz)


def epoch_ms_to_instant(ms) -> Column:
    """Instant ``ms`` milliseconds after 1970-01-01 UTC; NULL beyond the range of timestamps."""
    c = _col(ms)
    return F.when(F.abs(c.cast("double")) < _LAST_MS, F.timestamp_millis(c))


def _fraction_suffix(ts: Column) -> Column:
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))


def _offset_text(minutes: Column) -> Column:
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    m = F.abs(minutes)
    return F.concat(
        sign,
        F.lpad((m / 60).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((m % 60).cast("int").cast("string"), 2, "0"),
    )


def iso_text_at_offset(ts, offset_hours: int = preset.LOCAL_OFFSET_HOURS) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.ffffff]±HH:MM`` wall-clock text at a fixed UTC offset.

    The six-digit fraction appears only when it is non-zero. NULL stays NULL.
    """
    c = _col(ts)
    shifted = F.timestamp_add("HOUR", F.lit(offset_hours), c)
    body = F.date_format(shifted, "yyyy-MM-dd'T'HH:mm:ss")
    return F.concat(body, _fraction_suffix(c), F.lit(_fixed_offset_text(offset_hours)))


def _fixed_offset_text(offset_hours: int) -> str:
    sign = "-" if offset_hours < 0 else "+"
    return f"{sign}{abs(offset_hours):02d}:00"


def iso_text_in_zone(ts, tz: str = preset.LOCAL_ZONE) -> Column:
    """Wall-clock text of an instant in a named zone, with that zone's offset at the instant."""
    c = _col(ts)
    local = F.from_utc_timestamp(c, tz)
    offset_minutes = ((F.unix_micros(local) - F.unix_micros(c)) / 60_000_000).cast("bigint")
    return F.concat(
        F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), _fraction_suffix(c), _offset_text(offset_minutes)
    )


def utc_iso_text(ts) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.ffffff]`` UTC wall-clock text without an offset."""
    c = _col(ts)
    return F.concat(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"), _fraction_suffix(c))


def capture_delay(gps, captured) -> Column:
    """Whole seconds from fix to capture, truncated toward zero; may be negative or NULL."""
    return F.timestamp_diff("SECOND", _col(gps), _col(captured))


def calendar_parts(ts, tz: str = "UTC") -> dict[str, Column]:
    """Date, hour 0-23, weekday (Sunday = 1) and full English weekday name of an instant."""
    w = _wall_clock(ts, tz)
    return {
        "data_gps": F.to_date(w),
        "hora_gps": F.hour(w).cast("bigint"),
        "dia_semana": F.dayofweek(w).cast("bigint"),
        "nome_dia_semana": F.date_format(w, "EEEE"),
    }


def day_period(
    ts,
    morning=preset.MORNING_PEAK,
    evening=preset.EVENING_PEAK,
    tz: str = "UTC",
) -> Column:
    """Time-of-day period from the hour of an instant: morning peak, evening peak or off-peak."""
    h = F.hour(_wall_clock(ts, tz))
    return (
        F.when(h.between(*morning), F.lit(preset.PERIOD_MORNING))
        .when(h.between(*evening), F.lit(preset.PERIOD_EVENING))
        .when(h.isNotNull(), F.lit(preset.PERIOD_OFF_PEAK))
    )


def local_date(ts, offset_hours: int = preset.LOCAL_OFFSET_HOURS) -> Column:
    """Calendar date of an instant at a fixed UTC offset."""
    return F.to_date(F.timestamp_add("HOUR", F.lit(offset_hours), _col(ts)))
