"""Route passes and what follows from them, against a plain reading fix by fix."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

from fleetpulse import preset
from fleetpulse.plans import reports, routes
from fleetpulse.session import prepare

START = dt.datetime(2026, 5, 4, 8, 0, tzinfo=dt.timezone.utc)
# A made-up line of four points, about 550 m apart.
POINTS = [(100 + i, 7, "ida", i, -22.9 + 0.005 * i, -43.2) for i in range(1, 5)]
POINT_COLUMNS = "point_id long, linha long, sentido string, ordem long, latitude double, longitude double"


def _metres(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    return 6_371_000 * math.acos(min(1, math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(d - b)))


def _fixes():
    """Made-up buses that drive the line several times, with waits, silences and odd rows."""
    rng, rows = random.Random(3), []
    for bus in ("a", "b", "c"):
        t = rng.randrange(600)
        for _ in range(5):
            lat = -22.896
            while lat < -22.878:
                rows.append((bus, 7, rng.choice(["ida", "IDA"]), lat, -43.2, t))
                t += rng.choice([20, 30, 40, 40, 700 if rng.random() < 0.1 else 30])
                lat += rng.choice([0, 0.0004, 0.0009])
            t += 900
    return rows


def _passes(rows):
    seen = defaultdict(list)
    for bus, linha, way, lat, lon, t in rows:
        for p in POINTS:
            if linha == p[1] and way.lower() == p[2] and _metres(lat, lon, p[4], p[5]) <= 200:
                seen[bus, p[0]].append(t)
    out = []
    for (bus, point), times in seen.items():
        times.sort()
        first = last = times[0]
        for t in times[1:]:
            if t - last > 600:
                out.append((bus, point, first, last))
                first = t
            last = t
        out.append((bus, point, first, last))
    return out


def test_passes_trips_rides_and_headways(spark):
    prepare(spark)
    rows = _fixes()
    odd = [(None, 7, "ida", -22.895, -43.2, 5), ("z", 7, None, -22.895, -43.2, 5), ("z", None, "ida", float("nan"), -43.2, 5)]
    columns = {c: "string" for c in preset.STAGING_COLUMNS}
    columns |= {c: "double" for c in preset.DOUBLE_COLUMNS} | {c: "long" for c in preset.INTEGER_COLUMNS}
    columns |= {"timestamp_gps": "timestamp", "etl_update_date": "timestamp"}
    data = []
    for bus, linha, way, lat, lon, t in rows + odd + rows[:3]:
        known = {"id_veiculo": bus, "linha": linha, "sentido": way, "latitude": lat, "longitude": lon, "timestamp_gps": START + dt.timedelta(seconds=t)}
        data.append(tuple(known.get(c) for c in columns))
    pings = spark.createDataFrame(data, ", ".join(f"{c} {k}" for c, k in columns.items()))
    points = spark.createDataFrame(POINTS, POINT_COLUMNS)
    passes = routes.point_passes(pings, points).cache()
    base = int(START.timestamp())
    got = {(r.id_veiculo, r.point_id, r.arrives // 10**6 - base, r.leaves // 10**6 - base) for r in passes.collect()}
    plain = _passes(rows)
    assert got == set(plain)

    trips, rides = {}, defaultdict(list)
    for bus, point, arrives, _ in sorted(plain, key=lambda p: p[2]):
        before = [x[3] for x in plain if x[0] == bus and x[1] == 101 and arrives - 7200 <= x[3] < arrives]
        if point == 104 and before:
            trips.setdefault((bus, max(before)), arrives)
        before = [x[3] for x in plain if x[0] == bus and x[1] == point - 1 and arrives - 1800 <= x[3] < arrives]
        if before:
            hour = (8 + max(before) // 3600) % 24
            rides[point - 1, point, preset.PERIOD_MORNING if 6 <= hour <= 9 else preset.PERIOD_OFF_PEAK].append(arrives - max(before))
    want = set()
    for (bus, start), stop in trips.items():
        on_way = {x[1] for x in plain if x[0] == bus and x[3] >= start and x[2] <= stop}
        want.add((bus, stop - start, len(on_way)))
    found = routes.completed_trips(passes, routes.route_ends(points)).collect()
    assert trips and len(found) == len(trips)
    assert {(r.id_veiculo, r.duracao_segundos, r.pontos) for r in found} == want
    found = routes.segment_travel_times(passes).collect()
    assert {(r.point_id, r.next_point_id, r.periodo_dia): (r.viagens, r.mediana_segundos) for r in found} == {
        k: (len(v), statistics.median(v)) for k, v in rides.items()
    }
    waits = defaultdict(list)
    for point in range(101, 105):
        left = sorted(x[3] for x in plain if x[1] == point)
        for a, b in zip(left, left[1:]):
            waits[preset.PERIOD_MORNING if 6 <= (8 + b // 3600) % 24 <= 9 else preset.PERIOD_OFF_PEAK].append(b - a)
    found = routes.line_headway(passes).collect()
    assert {r.periodo_dia: (r.headways, r.headway_mediano_segundos) for r in found} == {k: (len(v), statistics.median(v)) for k, v in waits.items()}


def test_audit_names_each_kind_of_row(spark, sf_small):
    from fleetpulse.plans import jobs

    fresh = jobs.service_metrics_job(spark, sf_small)
    schema = fresh.schema
    rows = [tuple(r) for r in fresh.orderBy(*preset.GOLD_KEY).limit(6).collect()]
    at = preset.GOLD_COLUMNS.index("total_registros")
    changed = rows[1][:at] + (rows[1][at] + 1,) + rows[1][at + 1 :]
    lost = (dt.date(1999, 1, 1), None) + rows[5][2:]
    stored = spark.createDataFrame([rows[0], changed, rows[2], rows[2], lost], schema)
    out = reports.metrics_audit(stored, spark.createDataFrame(rows[:4], schema)).collect()
    assert sorted(r.status for r in out) == ["different", "equal", "missing", "orphan", "repeated"]
