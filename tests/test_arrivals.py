"""The arrival forecast beats the mean of each point and uses nothing from after the departure."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import mean

from pyspark.sql import functions as F

from fleetpulse.plans import arrivals, routes
from fleetpulse.session import prepare
from fleetpulse.sources.tables import read_table


def test_forecast_beats_the_mean_of_each_point(spark, sf_mid):
    prepare(spark)
    passes, points = routes.stored_passes(spark, sf_mid), read_table(spark, sf_mid, "route_points")
    since = F.lit(arrivals.FORECAST_FROM)
    rows = arrivals.arrival_forecast(passes, points, since).collect()
    trips = routes.completed_trips(passes, routes.route_ends(points)).cache()
    learned = defaultdict(list)
    for r in arrivals.departures(passes, trips.where(F.col("chegada") < since)).collect():
        learned[r.point_id].append(r.actual_seconds)
    assert len(rows) == arrivals.departures(passes, trips.where(F.col("partida") >= since)).count() > 0
    assert all(r.predicted_seconds >= 0 for r in rows)
    known = [r for r in rows if r.point_id in learned]
    error = mean(abs(r.predicted_seconds - r.actual_seconds) for r in known)
    assert error < 0.8 * mean(abs(mean(learned[r.point_id]) - r.actual_seconds) for r in known)

    # What other buses do after a departure does not change its forecast.
    bus, cut = rows[0].id_veiculo, arrivals.FORECAST_FROM + dt.timedelta(hours=12)
    cut_us = int(cut.timestamp()) * 10**6
    cut_off = passes.where((F.col("id_veiculo") == bus) | (F.col("leaves") <= cut_us))
    again = arrivals.arrival_forecast(cut_off, points, since)
    forecast = lambda found: {(r.point_id, r.leaves_at): round(r.predicted_seconds, 6) for r in found if r.id_veiculo == bus and r.leaves_at.timestamp() <= cut.timestamp()}
    assert forecast(again.collect()) == forecast(rows)


def test_without_finished_trips_the_way_ahead_tells(spark):
    # A made-up line of three points, driven once.
    points = spark.createDataFrame(
        [(i, 7, "ida", i, -22.9 + 0.01 * i, -43.2) for i in (1, 2, 3)],
        "point_id long, linha long, sentido string, ordem long, latitude double, longitude double",
    )
    at = int(arrivals.FORECAST_FROM.timestamp()) * 10**6
    passes = points.selectExpr("'a' AS id_veiculo", "*", f"{at} + ordem * 200000000 AS arrives", f"{at} + ordem * 200000000 + 20000000 AS leaves")
    rows = arrivals.arrival_forecast(passes, points, F.lit(arrivals.FORECAST_FROM)).collect()
    assert {(r.point_id, r.actual_seconds) for r in rows} == {(1, 380.0), (2, 180.0)}
    assert {r.point_id: round(r.predicted_seconds) for r in rows} == {1: 445, 2: 222}
