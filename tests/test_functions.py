"""Column functions on small hand-made rows, including the odd cases."""

from __future__ import annotations

import datetime as dt
import math

from fleetpulse.functions import (
    calendar_parts,
    capture_delay,
    day_period,
    flag_bbox,
    iso_text_at_offset,
    iso_text_in_zone,
    parse_capture_time,
    parse_gps_time,
    safe_double,
    safe_integer,
    speed_band,
    total_capacity,
    utc_iso_text,
)

UTC = dt.timezone.utc


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_safe_integer_accepts_only_digits(spark):
    vals = [("10",), ("+5",), ("-7",), ("10.0",), ("1.0",), ("22A",), (" 3",), (None,), ("99999999999999999999",)]
    got = _one(spark, vals, "t string", safe_integer("t"))
    assert got == [10, 5, -7, None, None, None, None, None, None]


def test_safe_double_decimal_and_nan(spark):
    vals = [("29.8",), ("-1",), ("NaN",), ("255.0",), ("abc",), (None,), ("1e3",), (".5",)]
    got = _one(spark, vals, "t string", safe_double("t"))
    assert got[0] == 29.8 and got[1] == -1.0 and math.isnan(got[2]) and got[3] == 255.0
    assert got[4] is None and got[5] is None and got[6] == 1000.0 and got[7] == 0.5


def test_parse_gps_time_whole_seconds_with_offset(spark):
    vals = [
        ("2026-05-04T08:21:53-03:00",),
        ("2026-05-04T08:21:53.250-03:00",),
        ("1969-12-31T21:00:00-03:00",),
        ("2026-05-04T08:21:53Z",),
        ("2026-02-30T08:21:53-03:00",),
        (None,),
    ]
    got = _one(spark, vals, "t string", parse_gps_time("t"))
    assert got[0] == dt.datetime(2026, 5, 4, 11, 21, 53)
    assert got[1] is None
    assert got[2] == dt.datetime(1970, 1, 1, 0, 0, 0)
    assert got[3:] == [None, None, None]
    frac = _one(spark, vals[1:2], "t string", parse_gps_time("t", allow_fraction=True))
    assert frac == [dt.datetime(2026, 5, 4, 11, 21, 53, 250000)]


def test_parse_capture_time_fraction_up_to_six_digits(spark):
    vals = [("2026-05-04T11:22:56.992756",), ("2026-05-04T11:22:56",), ("2026-05-04T11:22:56.9",),
            ("2026-05-04T11:22:56.1234567",), ("2026-05-04T11:22:56+00:00",)]
    got = _one(spark, vals, "t string", parse_capture_time("t"))
    assert got[:3] == [
        dt.datetime(2026, 5, 4, 11, 22, 56, 992756),
        dt.datetime(2026, 5, 4, 11, 22, 56),
        dt.datetime(2026, 5, 4, 11, 22, 56, 900000),
    ]
    assert got[3:] == [None, None]


def test_speed_band_edges_nan_and_negative(spark):
    vals = [(0.0,), (0.1,), (20.0,), (20.5,), (60.0,), (60.5,), (-1.0,), (None,), (float("nan"),)]
    got = _one(spark, vals, "v double", speed_band("v"))
    assert got == ["parado", "lento", "lento", "moderado", "moderado", "rapido", "desconhecido",
                   "desconhecido", "desconhecido"]


def test_flag_bbox_edges_inclusive_never_null(spark):
    vals = [(-23.1, -43.8), (-22.7, -43.1), (-22.9, -43.4), (0.0, 0.0), (None, -43.4), (float("nan"), -43.4),
            (-23.1000001, -43.4)]
    got = _one(spark, vals, "la double, lo double", flag_bbox("la", "lo"))
    assert got == [True, True, True, False, False, False, False]


def test_capture_delay_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 10, 9, 0, 1, 200000), dt.datetime(2025, 3, 10, 9, 0, 0)),
         (dt.datetime(2025, 3, 10, 9, 0, 0), dt.datetime(2025, 3, 10, 9, 1, 10, 900000)),
         (None, dt.datetime(2025, 3, 10, 9, 0, 0))],
        "g timestamp, c timestamp",
    )
    assert [r[0] for r in df.select(capture_delay("g", "c")).collect()] == [-1, 70, None]


def test_calendar_parts_and_periods_in_utc(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 9, 9, 59, 59),), (dt.datetime(2025, 3, 10, 10, 0, 0),),
         (dt.datetime(2025, 3, 10, 20, 59, 59),), (dt.datetime(2025, 3, 10, 5, 59, 59),)],
        "ts timestamp",
    )
    parts = calendar_parts("ts")
    rows = df.select(*[c.alias(n) for n, c in parts.items()], day_period("ts").alias("p")).collect()
    assert rows[0]["dia_semana"] == 1 and rows[0]["nome_dia_semana"] == "Sunday"
    assert rows[1]["dia_semana"] == 2 and rows[1]["nome_dia_semana"] == "Monday"
    assert [r["p"] for r in rows] == ["pico_manha", "fora_pico", "pico_tarde", "fora_pico"]
    assert rows[0]["hora_gps"] == 9 and rows[0]["data_gps"] == dt.date(2025, 3, 9)


def test_total_capacity_null_when_either_unknown(spark):
    got = _one(spark, [(100, 60), (None, 40), (80, None)], "a long, b long", total_capacity("a", "b"))
    assert got == [160, None, None]


def test_landing_time_texts(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 5, 4, 11, 21, 53),), (dt.datetime(2026, 5, 4, 2, 0, 0, 250000),)], "ts timestamp"
    )
    rows = df.select(
        iso_text_at_offset("ts").alias("a"), utc_iso_text("ts").alias("b"), iso_text_in_zone("ts").alias("c")
    ).collect()
    assert rows[0]["a"] == "2026-05-04T08:21:53-03:00" and rows[0]["b"] == "2026-05-04T11:21:53"
    assert rows[1]["a"] == "2026-05-03T23:00:00.250000-03:00" and rows[1]["b"] == "2026-05-04T02:00:00.250000"
    assert rows[0]["c"] == "2026-05-04T08:21:53-03:00"


def test_rounding_is_half_away_from_zero_on_exact_value(spark):
    from fleetpulse.functions import mean_rounded, share_percent

    df = spark.createDataFrame([(1, 26.66), (1, 26.67), (2, -1.005), (3, float("nan")), (3, 1.0)], "g int, v double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(mean_rounded("v").alias("m")).collect()}
    assert got[1] == 26.67 and got[2] == -1.01 and math.isnan(got[3])
    shares = spark.createDataFrame([(1, 3), (2, 3), (0, 0)], "p long, t long").select(share_percent("p", "t"))
    assert [r[0] for r in shares.collect()] == [33.33, 66.67, None]
