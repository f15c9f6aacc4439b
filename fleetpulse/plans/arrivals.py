"""Forecast of how long a bus needs from a route point to the end of its line.

Learned from finished trips: what the rest of the way usually takes from each point, and
how much longer or shorter it takes given what is known as the bus leaves: its own pace so
far, how the buses ahead of it get on, the hour and the weekday.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import distance_m
from ..session import prepare, scratch_path
from ..sources.tables import read_table
from .routes import TRIP_SECONDS, completed_trips, rides_between_points, route_ends, stored_passes

#: Trips from here on are forecast; those finished before are learned from.
FORECAST_FROM = datetime(2026, 5, 14, tzinfo=timezone.utc)
#: Rides of other buses that tell the traffic at hand arrived within so many seconds.
RECENT_SECONDS = 45 * 60
#: Below so many passes to learn from, the usual time is the forecast.
LEAST_PASSES = 1000
#: Metres a second where no finished trip tells the pace.
DEFAULT_PACE = 5.0

_SECOND = 1_000_000
_ROUTE = ["id_veiculo", "linha", "sentido"]
_FEATURES = ["own_pace", "traffic", "share_ahead", "hour_sin", "hour_cos", "weekend"]


def metres_ahead(points: DataFrame) -> DataFrame:
    """Way along the points from each one to the end of its line, and from the start."""
    route = Window.partitionBy("linha", "way").orderBy("ordem", "point_id")
    points = points.withColumn("way", F.lower("sentido"))
    step = distance_m(F.lag("latitude").over(route), F.lag("longitude").over(route), "latitude", "longitude")
    behind = F.sum("step").over(route)
    total = F.sum("step").over(Window.partitionBy("linha", "way"))
    steps = points.withColumn("step", F.coalesce(step, F.lit(0.0)))
    return steps.select("point_id", behind.alias("metres_behind"), (total - behind).alias("metres_ahead"))


def departures(passes: DataFrame, trips: DataFrame) -> DataFrame:
    """Passes of a trip's vehicle that leave a point on the way, with ``so_far`` and ``actual_seconds`` to the end."""
    slices = [F.floor(F.col(c) / (TRIP_SECONDS * _SECOND)) for c in ("start", "stop", "leaves")]
    there = trips.select(*_ROUTE, F.unix_micros("partida").alias("start"), F.unix_micros("chegada").alias("stop"))
    there = there.withColumn("slice", F.explode(F.sequence(slices[0], slices[1])))
    here = passes.select(*_ROUTE, "point_id", "leaves", slices[2].alias("slice"))
    on_way = there.join(here, [*_ROUTE, "slice"]).where("leaves >= start AND leaves < stop").drop("slice")
    return on_way.withColumn("so_far", (F.col("leaves") - F.col("start")) / _SECOND).withColumn(
        "actual_seconds", (F.col("stop") - F.col("leaves")) / _SECOND
    )


def with_traffic(leaving: DataFrame, rides: DataFrame, usual: DataFrame) -> DataFrame:
    """Add ``traffic``: recent ride times on the same line and direction, as a multiple of the usual ones.

    Only rides that had arrived when the bus left count. Lines are taken day by day, which
    bounds what one task sorts.
    """
    day = F.floor(F.col("t") / (86_400 * _SECOND))
    told = rides.join(usual, ["point_id", "next_point_id"]).select(
        "linha", "sentido", F.col("arrived").alias("t"), F.least(F.col("seconds") / F.col("usual"), F.lit(5.0)).alias("slowness"), F.lit(None).alias("row")
    )
    asked = leaving.select("linha", "sentido", F.col("leaves").alias("t"), F.lit(None).cast("double").alias("slowness"), F.struct(*leaving.columns).alias("row"))
    recent = Window.partitionBy("linha", "sentido", "day").orderBy("t").rangeBetween(-RECENT_SECONDS * _SECOND, 0)
    both = told.withColumn("row", F.lit(None).cast(asked.schema["row"].dataType)).unionByName(asked).withColumn("day", day)
    return both.withColumn("traffic", F.avg("slowness").over(recent)).where("row IS NOT NULL").select("row.*", F.coalesce("traffic", F.lit(1.0)).alias("traffic"))


def _features(leaving: DataFrame, usual: DataFrame, points: DataFrame, pace: float) -> DataFrame:
    """Add the usual time to the end and what is known at the departure."""
    local = F.timestamp_micros(F.col("leaves") - 3 * 3600 * _SECOND)
    angle = (F.hour(local) + F.minute(local) / 60) * 0.2617993877991494
    known = leaving.join(metres_ahead(points), "point_id").join(usual, "point_id", "left")
    known = known.withColumn("typical", F.greatest(F.coalesce("typical", F.col("metres_ahead") / pace), F.lit(1.0)))
    expected = F.greatest(F.coalesce("typical_so_far", F.col("metres_behind") / pace), F.lit(60.0))
    return known.select(
        *leaving.columns, "typical",
        F.least(F.greatest(F.col("so_far"), F.lit(30.0)) / expected, F.lit(5.0)).alias("own_pace"),
        F.coalesce(F.try_divide("metres_ahead", F.col("metres_ahead") + F.col("metres_behind")), F.lit(0.0)).alias("share_ahead"),
        F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"), (F.weekday(local) >= 5).cast("double").alias("weekend"),
    )


def _model(training: DataFrame) -> PipelineModel:
    # The share of the usual time is learned, by least absolute error in seconds.
    trees = GBTRegressor(labelCol="share", featuresCol="features", lossType="absolute", weightCol="typical", maxIter=30, maxDepth=4, stepSize=0.2, seed=3)
    return Pipeline(stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"), trees]).fit(training)


def arrival_forecast(passes: DataFrame, points: DataFrame, since: Column) -> DataFrame:
    """Forecast for every departure on trips that begin at ``since`` or later.

    ``(id_veiculo, point_id, leaves_at, actual_seconds, predicted_seconds)``. Only trips
    finished before ``since`` and fixes up to the departure are used. At points that no
    such trip passed, the way ahead and the usual pace stand for the usual time.
    """
    spark, path = passes.sparkSession, scratch_path(passes.sparkSession, "departures")
    trips = completed_trips(passes, route_ends(points))
    later = F.col("partida") >= since
    rides = rides_between_points(passes)
    before = F.timestamp_micros("arrived") < since
    usual_rides = rides.where(before).groupBy("point_id", "next_point_id").agg(F.median("seconds").alias("usual")).where("usual > 0")
    known = [departures(passes, trips.where(which)).withColumn("test", F.lit(test)) for which, test in ((later, True), (F.col("chegada") < since, False))]
    with_traffic(known[0].unionAll(known[1]), rides, usual_rides).write.parquet(path)
    leaving = spark.read.parquet(path)

    training = leaving.where("NOT test")
    usual = training.groupBy("point_id").agg(F.avg("actual_seconds").alias("typical"), F.avg("so_far").alias("typical_so_far"))
    total = training.join(metres_ahead(points), "point_id").agg(F.count("*").alias("n"), (F.sum("metres_ahead") / F.sum("actual_seconds")).alias("pace")).first()
    rows = _features(leaving, usual, points, total.pace or DEFAULT_PACE).withColumn("share", F.col("actual_seconds") / F.col("typical"))
    test = rows.where("test")
    share = F.lit(1.0)
    if total.n >= LEAST_PASSES:
        test = _model(rows.where("NOT test")).transform(test)
        share = F.greatest(F.col("prediction"), F.lit(0.0))
    return test.select("id_veiculo", "point_id", F.timestamp_micros("leaves").alias("leaves_at"), "actual_seconds", (F.col("typical") * share).alias("predicted_seconds"))


def arrival_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Time to the end of the line for every departure of the last days, learned from the days before."""
    prepare(spark)
    return arrival_forecast(stored_passes(spark, folder), read_table(spark, folder, "route_points"), F.lit(FORECAST_FROM))
