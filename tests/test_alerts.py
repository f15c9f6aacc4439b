"""Silence alerts while they last, and their correction by late fixes."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetpulse import preset
from fleetpulse.session import prepare
from fleetpulse.streaming.alerts import silences, watch_silences

START = dt.datetime(2026, 5, 4, 23, 30)


def _minutes(at):
    return None if at is None else round((at.replace(tzinfo=None) - START).total_seconds() / 60)


@pytest.fixture
def feed(spark, tmp_path):
    """Deliver made-up fixes ``(bus, minute, ignition)`` and run the stream up to them."""
    prepare(spark)
    kinds = {c: "double" for c in preset.DOUBLE_COLUMNS} | {c: "long" for c in preset.INTEGER_COLUMNS}
    kinds |= {"timestamp_gps": "timestamp", "etl_update_date": "timestamp"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in preset.STAGING_COLUMNS)
    source, root = f"{tmp_path}/in", f"{tmp_path}/out"

    def deliver(*fixes):
        rows = []
        for bus, minute, ignition in fixes:
            at = None if minute is None else START.replace(tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
            known = {"id_veiculo": bus, "timestamp_gps": at, "ignicao": ignition, "linha": 7, "latitude": -22.9, "longitude": -43.2}
            rows.append(tuple(known.get(c) for c in preset.STAGING_COLUMNS))
        table = spark.createDataFrame(rows, schema)
        table.coalesce(1).write.mode("append").parquet(source)
        watch_silences(spark, spark.readStream.schema(table.schema).parquet(source), root)
        alerts = spark.read.parquet(f"{root}/alerts") if (tmp_path / "out/alerts").exists() else table.limit(0)
        now = sorted((r.id_veiculo, _minutes(r.ultimo_sinal), _minutes(r.volta)) for r in silences(spark, root).collect())
        return now, alerts.count()

    return deliver


def test_alerts_are_raised_once_and_corrected(feed):
    # Bus a falls silent at minute 5; c has its ignition off and d does not tell.
    begin = [("a", 0, 1), ("a", 5, 1), ("b", 0, 1), ("b", 9, 1), ("b", 16, 1), ("c", 0, 0), ("d", 0, None), (None, 90, 1), ("a", None, 1)]
    assert feed(*begin) == ([("a", 5, None)], 1)
    # The same fixes again: nothing changes, and no second alert.
    assert feed(*begin) == ([("a", 5, None)], 1)
    # Past midnight a is back; b has been silent since minute 16.
    assert feed(("a", 45, 1)) == ([("a", 5, 45), ("b", 16, None)], 2)
    # Late fixes split the silence of a and cancel that of b.
    assert feed(("a", 20, 1), ("b", 26, 1), ("b", 36, 1)) == ([("a", 5, 20), ("a", 20, 45)], 2)


def test_nothing_usable_raises_nothing(feed):
    assert feed((None, 0, 1), ("a", None, 1)) == ([], 0)
