"""The timetable as driven, against a plain reading trip by trip."""

from __future__ import annotations

import datetime as dt
import math
import random

from fleetpulse.plans.punctuality import trip_stop_times
from fleetpulse.plans.routes import completed_trips, route_ends
from fleetpulse.session import prepare

START = dt.datetime(2026, 5, 4, 23, 0, tzinfo=dt.timezone.utc)
# A made-up line: two points share a position in the order, and two the same place.
POINTS = [
    (1, 7, "IDA", 1, -22.900, -43.2), (2, 7, "ida", 2, -22.895, -43.2), (3, 7, "ida", 3, -22.890, -43.2), (4, 7, "ida", 3, -22.890, -43.2),
    (5, 7, "ida", 4, -22.884, -43.2), (6, 7, "ida", 6, -22.880, -43.2), (9, 8, "volta", 1, -22.9, -43.2),
]


def _metres(a, b):
    return 6_371_000 * math.radians(abs(a - b))


def _plain(trip, passes):
    """``{point: (seconds, observed)}`` of one trip, point after point."""
    way = [p for p in POINTS if p[1] == 7]
    latest, times = trip[0], []
    for point, _, _, order, _, _ in way:
        found = [a for p, a, _ in passes if p == point and latest < a < trip[1]]
        at = trip[0] if order == 1 else trip[1] if order == 6 else min(found, default=None)
        latest = latest if at is None else at
        times.append(at)
    behind = [0.0]
    for a, b in zip(way, way[1:]):
        behind.append(behind[-1] + _metres(a[4], b[4]))
    out = {}
    for i, at in enumerate(times):
        seen = at is not None
        if not seen:
            a = max(k for k in range(i) if times[k] is not None)
            b = min(k for k in range(i, len(way)) if times[k] is not None)
            apart = behind[b] - behind[a]
            at = times[a] + ((times[b] - times[a]) * (behind[i] - behind[a]) / apart if apart else 0)
        out[way[i][0]] = (round(at - trip[0], 3), seen)
    return out


def test_stop_times_match_a_plain_reading(spark):
    prepare(spark)
    rng, passes = random.Random(4), {}
    for bus in ("a", "b"):
        t, own = 0, []
        for _ in range(12):
            for point in POINTS[:6]:
                t += rng.randrange(60, 400)
                if rng.random() < 0.65 or point[0] in (1, 6):
                    own.append((point[0], t, t + rng.choice([0, 30])))
                if rng.random() < 0.15:  # back at an earlier point
                    own.append((rng.randrange(2, 6), t + 40, t + 50))
            t += 900
        passes[bus] = own
    where = {p[0]: p for p in POINTS}
    base = int(START.timestamp())
    rows = [
        (bus, p, 7, "ida", *where[p][3:], (base + a) * 1_000_000, (base + b) * 1_000_000) for bus, own in passes.items() for p, a, b in own
    ]
    columns = "point_id long, linha long, sentido string, ordem long, latitude double, longitude double"
    table = spark.createDataFrame(rows, f"id_veiculo string, {columns}, arrives long, leaves long")
    points = spark.createDataFrame(POINTS, columns)
    expected = {}
    for trip in completed_trips(table, route_ends(points)).collect():
        ends = (int(trip.partida.timestamp()) - base, int(trip.chegada.timestamp()) - base)
        expected |= {(trip.id_veiculo, trip.partida, p): v for p, v in _plain(ends, passes[trip.id_veiculo]).items()}
    got = {(r.id_veiculo, r.partida, r.point_id): (round(r.segundos, 3), r.observado) for r in trip_stop_times(table, points).collect()}
    assert len(expected) > 100 and not all(seen for _, seen in expected.values())
    assert got == expected
    assert trip_stop_times(table.limit(0), points).count() == 0
