"""How regularly buses run: the timetable as driven, and buses that run right behind another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import prepare
from ..sources.tables import read_table
from .arrivals import metres_ahead
from .routes import NEAR_M, PASS_GAP_SECONDS, TRIP_SECONDS, completed_trips, point_passes, route_ends, stored_passes
from .vehicles import ROUTE_SILVER_SQL

#: A bus is bunched if it leaves a point at most so long after another.
BUNCHED_SECONDS = 120
#: Points in a row at which a bus must be bunched, and the longest time from one to the next.
BUNCHED_POINTS, RUN_GAP_SECONDS = 3, 1800

_SECOND = 1_000_000
_DAY = 86_400 * _SECOND


def bunched_buses(passes: DataFrame) -> DataFrame:
    """Runs of neighbouring points at which one vehicle leaves right behind the same other one.

    The passes at a point are ordered day by day, which bounds what one task sorts; those
    shortly before midnight also count among the next day's.
    """
    day, after = F.floor(F.col("leaves") / _DAY), F.floor((F.col("leaves") + BUNCHED_SECONDS * _SECOND) / _DAY)
    left = passes.select("point_id", "linha", "sentido", "ordem", "id_veiculo", "leaves", day.alias("own"), F.explode(F.sequence(day, after)).alias("day"))
    before = Window.partitionBy("point_id", "day").orderBy("leaves", "id_veiculo")
    behind = left.withColumn("lider", F.lag("id_veiculo").over(before)).withColumn("wait", F.col("leaves") - F.lag("leaves").over(before))
    behind = behind.where(f"own = day AND lider != id_veiculo AND wait <= {BUNCHED_SECONDS * _SECOND}")
    pair = ["id_veiculo", "lider", "linha", "sentido"]
    along = Window.partitionBy(*pair).orderBy("leaves", "ordem", "point_id")
    goes_on = (F.col("ordem") == F.lag("ordem").over(along) + 1) & (F.col("leaves") - F.lag("leaves").over(along) <= RUN_GAP_SECONDS * _SECOND)
    runs = behind.withColumn("fresh", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("run", F.sum("fresh").over(along))
    found = runs.groupBy(*pair, "run").agg(
        F.min("leaves").alias("first"), F.min("ordem").alias("ordem_inicial"), F.max("leaves").alias("last"),
        F.count("*").alias("pontos"), (F.avg("wait") / _SECOND).alias("intervalo_medio"),
    )
    return found.where(f"pontos >= {BUNCHED_POINTS}").select(
        F.col("id_veiculo").alias("seguidor"), "lider", "linha", "sentido", F.timestamp_micros("first").alias("inicio"),
        "ordem_inicial", F.timestamp_micros("last").alias("fim"), "pontos", "intervalo_medio",
    )


def trip_stop_times(passes: DataFrame, points: DataFrame) -> DataFrame:
    """When each finished trip reached every point of its route, in ``segundos`` from its start.

    A point takes the earliest arrival after that of the points before it. Where there is
    none, ``observado`` is false and the time follows from the distance between the
    neighbouring points that have one.
    """
    trip = ["id_veiculo", "linha", "sentido", "start", "stop"]
    trips = completed_trips(passes, route_ends(points)).select(
        *trip[:3], F.unix_micros("partida").alias("start"), F.unix_micros("chegada").alias("stop")
    )
    # Trips and arrivals meet in slices of time as long as the longest trip.
    slices = [F.floor(F.col(c) / (TRIP_SECONDS * _SECOND)) for c in ("start", "stop", "arrives")]
    there = trips.withColumn("slice", F.explode(F.sequence(slices[0], slices[1])))
    here = passes.select(*trip[:3], "point_id", "arrives", slices[2].alias("slice"))
    seen = there.join(here, [*trip[:3], "slice"]).where("arrives > start AND arrives < stop")
    seen = seen.groupBy(*trip, "point_id").agg(F.collect_list("arrives").alias("arrivals"))

    way = points.select("point_id", "linha", F.lower("sentido").alias("sentido"), "ordem").join(metres_ahead(points), "point_id")
    way = way.join(route_ends(points), ["linha", "sentido"]).drop("metres_ahead")
    stops = trips.join(way, ["linha", "sentido"]).join(seen, [*trip, "point_id"], "left")
    stop = F.struct("ordem", "point_id", F.col("metres_behind").alias("metres"), "first", "last", "arrivals")
    routes = stops.groupBy(*trip).agg(F.array_sort(F.collect_list(stop)).alias("stops"))

    def take(so_far, at):
        # The two ends are known; a point between them takes its first arrival after the latest one taken.
        latest = F.element_at(F.filter(so_far, lambda t: t.isNotNull()), -1)
        found = F.array_min(F.filter(at["arrivals"], lambda t: t > latest))
        ends = F.when(at["ordem"] == at["first"], F.col("start")).when(at["ordem"] == at["last"], F.col("stop"))
        return F.concat(so_far, F.array(F.when(at["ordem"].isin(at["first"], at["last"]), ends).otherwise(found)))

    # The list of times begins with the trip's start, which stands for no point.
    taken = F.slice(F.aggregate("stops", F.array("start"), take), 2, F.size("stops"))
    rows = routes.select(*trip, F.inline(F.arrays_zip("stops", taken.alias("t")))).select(*trip, "stops.*", "t")
    along = Window.partitionBy(*trip).orderBy("ordem", "point_id")
    known = F.when(F.col("t").isNotNull(), F.struct("t", "metres"))
    rows = rows.withColumn("a", F.last(known, ignorenulls=True).over(along)).withColumn(
        "b", F.first(known, ignorenulls=True).over(along.rowsBetween(0, Window.unboundedFollowing))
    )
    share = F.coalesce(F.try_divide(F.col("metres") - F.col("a.metres"), F.col("b.metres") - F.col("a.metres")), F.lit(0.0))
    at = F.coalesce(F.col("t"), F.col("a.t") + (F.col("b.t") - F.col("a.t")) * share)
    return rows.select(
        *trip[:3], F.timestamp_micros("start").alias("partida"), "point_id", "ordem",
        ((at - F.col("start")) / _SECOND).alias("segundos"), F.col("t").isNotNull().alias("observado"),
    )


# ---------------------------------------------------------------- jobs


def bunched_buses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Buses that run right behind another one, leaving riders a long gap afterwards."""
    prepare(spark)
    return bunched_buses(point_passes(read_table(spark, folder, "route_pings"), read_table(spark, folder, "route_points")))


def trip_stop_times_job(spark: SparkSession, folder: str) -> DataFrame:
    """The timetable as driven: every finished trip at every point of its route."""
    return trip_stop_times(stored_passes(spark, folder), read_table(spark, folder, "route_points"))


# ---------------------------------------------------------------- reference SQL


BUNCHED_BUSES_SQL = f"""{ROUTE_SILVER_SQL},
near AS (
  SELECT s.id_veiculo, p.point_id, p.linha, lower(p.sentido) AS sentido, p.ordem, epoch_us(s.timestamp_gps) AS t
  FROM silver s JOIN route_points p ON s.linha = p.linha AND lower(s.sentido) = lower(p.sentido)
  WHERE NOT isnan(s.latitude) AND NOT isnan(s.longitude) AND 12742000 * asin(sqrt(
    pow(sin(radians(p.latitude - s.latitude) / 2), 2)
    + cos(radians(s.latitude)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - s.longitude) / 2), 2))) <= {NEAR_M}
),
left_at AS (
  SELECT *, t AS leaves FROM near
  QUALIFY coalesce(lead(t) OVER (PARTITION BY point_id, id_veiculo ORDER BY t) - t > {PASS_GAP_SECONDS * _SECOND}, true)
),
behind AS (
  SELECT *, lag(id_veiculo) OVER w AS lider, leaves - lag(leaves) OVER w AS wait FROM left_at
  WINDOW w AS (PARTITION BY point_id ORDER BY leaves, id_veiculo)
),
steps AS (
  SELECT *, coalesce(ordem = lag(ordem) OVER w + 1 AND leaves - lag(leaves) OVER w <= {RUN_GAP_SECONDS * _SECOND}, false) AS goes_on
  FROM behind WHERE lider != id_veiculo AND wait <= {BUNCHED_SECONDS * _SECOND}
  WINDOW w AS (PARTITION BY id_veiculo, lider, linha, sentido ORDER BY leaves, ordem, point_id)
),
runs AS (
  SELECT *, count_if(NOT goes_on) OVER (PARTITION BY id_veiculo, lider, linha, sentido ORDER BY leaves, ordem, point_id) AS run FROM steps
)
SELECT id_veiculo AS seguidor, lider, linha, sentido, make_timestamptz(min(leaves)) AS inicio, min(ordem) AS ordem_inicial,
  make_timestamptz(max(leaves)) AS fim, count(*) AS pontos, avg(wait) / {_SECOND} AS intervalo_medio
FROM runs GROUP BY id_veiculo, lider, linha, sentido, run HAVING count(*) >= {BUNCHED_POINTS}
"""
