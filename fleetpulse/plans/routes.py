"""Service along the route points of each line: waiting times, finished trips, running times.

A vehicle *passes* a point while its fixes lie near it; a pass arrives at its first fix
and leaves at its last. Everything here is derived from passes, of which there are far
fewer than fixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import day_period
from ..functions.geo import EARTH_RADIUS_M, distance_m
from ..operators.dedup import dedup_latest
from ..operators.filters import require_not_null
from ..session import prepare, scratch_path
from ..sources.tables import read_table

NEAR_M = 200
#: A longer silence at a point begins another pass.
PASS_GAP_SECONDS = 600
TRIP_SECONDS = 2 * 3600
RIDE_SECONDS = 30 * 60

_SECOND = 1_000_000
_ROUTE = ["id_veiculo", "linha", "sentido"]
#: Degrees of latitude that a point reaches, a little more than ``NEAR_M``.
_REACH = 1.001 * 57.29577951308232 * NEAR_M / EARTH_RADIUS_M


def point_passes(pings: DataFrame, points: DataFrame) -> DataFrame:
    """Passes of vehicles at the points of their line and direction.

    ``pings`` are typed staging rows, ``points`` have ``point_id, linha, sentido, ordem,
    latitude, longitude``. Returns those columns with ``id_veiculo`` and the microseconds
    ``arrives`` and ``leaves``; ``sentido`` is in lower case. Fixes are matched within
    bands of latitude, so a fix meets only the points near its own.
    """
    fixes = dedup_latest(require_not_null(pings)).select(
        "id_veiculo", "linha", F.lower("sentido").alias("sentido"), F.unix_micros("timestamp_gps").alias("t"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.floor(F.col("latitude") / _REACH).alias("band"),
    )
    places = points.select("point_id", "linha", F.lower("sentido").alias("sentido"), "ordem", "latitude", "longitude")
    home = F.floor(F.col("latitude") / _REACH)
    places = places.withColumn("band", F.explode(F.sequence(home - 1, home + 1)))
    near = fixes.join(places, ["linha", "sentido", "band"]).where(distance_m("lat", "lon", "latitude", "longitude") <= NEAR_M)
    visit = Window.partitionBy("point_id", "id_veiculo").orderBy("t")
    fresh = F.coalesce(F.col("t") - F.lag("t").over(visit) > PASS_GAP_SECONDS * _SECOND, F.lit(True))
    numbered = near.withColumn("fresh", fresh.cast("int")).withColumn("visit", F.sum("fresh").over(visit))
    place = ["point_id", "linha", "sentido", "ordem", "latitude", "longitude"]
    return numbered.groupBy("id_veiculo", *place, "visit").agg(F.min("t").alias("arrives"), F.max("t").alias("leaves")).drop("visit")


def line_headway(passes: DataFrame) -> DataFrame:
    """Median seconds between vehicles leaving the same point, per day, line and period of the later one."""
    left = passes.withColumn("at", F.timestamp_micros("leaves")).withColumn("data", F.to_date("at"))
    before = F.lag("leaves").over(Window.partitionBy("point_id", "data").orderBy("leaves"))
    waits = left.select("data", "linha", day_period("at").alias("periodo_dia"), ((F.col("leaves") - before) / _SECOND).alias("wait"))
    return waits.where(F.col("wait").isNotNull()).groupBy("data", "linha", "periodo_dia").agg(
        F.count("*").alias("headways"), F.median("wait").alias("headway_mediano_segundos")
    )


def _latest_before(events: DataFrame, keys: list[str], value: Column, seconds: int) -> DataFrame:
    """For each arrival, ``found``: the greatest ``value`` of leavings earlier by up to ``seconds``."""
    recent = Window.partitionBy(*keys).orderBy("t").rangeBetween(-seconds * _SECOND, -1)
    return events.withColumn("found", F.max(F.when(F.col("left"), value)).over(recent)).where("NOT left AND found IS NOT NULL")


def completed_trips(passes: DataFrame, ends: DataFrame) -> DataFrame:
    """Trips from the first to the last point of a line and direction, with the points passed on the way.

    ``ends`` comes from :func:`route_ends`. A trip starts at the latest leaving of the first
    point, and only its earliest arrival counts.
    """
    at_ends = passes.join(ends.where("first < last"), ["linha", "sentido"])
    leaving = at_ends.where("ordem = first").select(*_ROUTE, F.col("leaves").alias("t"), F.lit(True).alias("left"))
    arriving = at_ends.where("ordem = last").select(*_ROUTE, F.col("arrives").alias("t"), F.lit(False).alias("left"))
    found = _latest_before(leaving.unionByName(arriving), _ROUTE, F.col("t"), TRIP_SECONDS)
    trips = found.groupBy(*_ROUTE, F.col("found").alias("start")).agg(F.min("t").alias("stop"))
    # Trips and passes meet in slices of time as long as the longest trip.
    slices = [F.floor(F.col(c) / (TRIP_SECONDS * _SECOND)) for c in ("start", "stop", "arrives", "leaves")]
    there = trips.withColumn("slice", F.explode(F.sequence(slices[0], slices[1])))
    here = passes.select(*_ROUTE, "ordem", "arrives", "leaves", F.explode(F.sequence(slices[2], slices[3])).alias("slice"))
    during = there.join(here, [*_ROUTE, "slice"]).where("leaves >= start AND arrives <= stop")
    start, stop = F.timestamp_micros("start"), F.timestamp_micros("stop")
    return during.groupBy(*_ROUTE, "start", "stop").agg(F.count_distinct("ordem").alias("pontos")).select(
        *_ROUTE, start.alias("partida"), stop.alias("chegada"), F.timestamp_diff("SECOND", start, stop).alias("duracao_segundos"), "pontos"
    )


def route_ends(points: DataFrame) -> DataFrame:
    """Lowest and highest position of each line and direction."""
    return points.groupBy("linha", F.lower("sentido").alias("sentido")).agg(F.min("ordem").alias("first"), F.max("ordem").alias("last"))


def rides_between_points(passes: DataFrame) -> DataFrame:
    """Every ride from a point to the next one: the points, microseconds ``left`` and ``arrived``, ``seconds`` and ``metres``."""
    place = F.struct(F.col("t").alias("t"), "point_id", "latitude", "longitude")
    columns = [*_ROUTE, "point_id", "latitude", "longitude"]
    leaving = passes.select(*columns, (F.col("ordem") + 1).alias("ordem"), F.col("leaves").alias("t"), F.lit(True).alias("left"))
    arriving = passes.select(*columns, "ordem", F.col("arrives").alias("t"), F.lit(False).alias("left"))
    rides = _latest_before(leaving.unionByName(arriving), [*_ROUTE, "ordem"], place, RIDE_SECONDS)
    return rides.select(
        *_ROUTE, F.col("found.point_id").alias("point_id"), F.col("point_id").alias("next_point_id"),
        F.col("found.t").alias("left"), F.col("t").alias("arrived"), ((F.col("t") - F.col("found.t")) / _SECOND).alias("seconds"),
        distance_m("found.latitude", "found.longitude", "latitude", "longitude").alias("metres"),
    )


def segment_travel_times(passes: DataFrame) -> DataFrame:
    """Median running time and speed between neighbouring points, per period of the departure."""
    rides = rides_between_points(passes).withColumn("periodo_dia", day_period(F.timestamp_micros("left")))
    stretch = rides.groupBy("point_id", "next_point_id", "periodo_dia").agg(
        F.first("linha").alias("linha"), F.count("*").alias("viagens"), F.median("seconds").alias("mediana_segundos"), F.first("metres").alias("metres")
    )
    return stretch.withColumn("velocidade_kmh", F.col("metres") / F.col("mediana_segundos") * 3.6).drop("metres")


# ---------------------------------------------------------------- jobs


def stored_passes(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(prepare(spark), "passes")
    point_passes(read_table(spark, folder, "route_pings"), read_table(spark, folder, "route_points")).write.parquet(path)
    return spark.read.parquet(path)


def line_headway_job(spark: SparkSession, folder: str) -> DataFrame:
    """How long riders wait: median time between vehicles, per line, period and day."""
    prepare(spark)
    return line_headway(point_passes(read_table(spark, folder, "route_pings"), read_table(spark, folder, "route_points")))


def completed_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip from the first to the last point of a line."""
    return completed_trips(stored_passes(spark, folder), route_ends(read_table(spark, folder, "route_points")))


def segment_travel_times_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where buses lose time: running times between neighbouring route points."""
    return segment_travel_times(stored_passes(spark, folder))
