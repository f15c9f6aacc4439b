"""Live alerts for buses that stop reporting while in service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dedup import dedup_latest
from ..operators.filters import require_not_null
from ..plans.vehicles import ROUTE_SILVER_SQL
from ..session import prepare, scratch_path
from ..sources.files import exists
from .jobs import table_stream
from .pipelines import run_stream
from .state import Steps, append_new, day_number, days_since, distinct_days, read_days, write_days

#: A bus is silent once so long has passed since its last fix.
SILENT_SECONDS = 600

_SIGNAL = "id_veiculo string, ultimo_sinal timestamp, linha bigint, latitude double, longitude double"


def _silent(since: str, until: Column) -> Column:
    return F.unix_micros(until) - F.unix_micros(since) > SILENT_SECONDS * 1_000_000


def vehicle_days(fixes: DataFrame) -> DataFrame:
    """One row per vehicle and ``day``: its ``first`` fix time, its ``last`` signal and the ``silences`` between."""
    signal = F.struct(F.col("timestamp_gps").alias("ultimo_sinal"), "linha", "latitude", "longitude", "ignicao")
    back = F.lead("timestamp_gps").over(Window.partitionBy("day", "id_veiculo").orderBy("timestamp_gps"))
    rows = fixes.withColumn("signal", signal).withColumn("volta", back)
    silence = F.when((F.col("ignicao") == 1) & _silent("timestamp_gps", F.col("volta")), F.struct("signal", "volta"))
    return rows.groupBy("day", "id_veiculo").agg(
        F.min("timestamp_gps").alias("first"), F.max_by("signal", "timestamp_gps").alias("last"), F.collect_list(silence).alias("silences")
    )


def silences(spark: SparkSession, root: str, first_day: int | None = None) -> DataFrame:
    """Every silence as known now, with ``volta``, the time of the next fix, or NULL while it lasts.

    Only one small row per vehicle and day is read; ``first_day`` leaves out earlier ones.
    """
    path = f"{root}/vehicle_days"
    if not exists(spark, path):
        return spark.createDataFrame([], f"{_SIGNAL}, volta timestamp")
    days = spark.read.parquet(path) if first_day is None else read_days(spark, path, days_since(spark, path, first_day))
    latest = F.lit(days.agg(F.max("last.ultimo_sinal")).first()[0])
    back = F.lead("first").over(Window.partitionBy("id_veiculo").orderBy("day"))
    overnight = days.select("id_veiculo", F.col("last").alias("signal"), back.alias("volta"))
    overnight = overnight.where((F.col("signal.ignicao") == 1) & _silent("signal.ultimo_sinal", F.coalesce("volta", latest)))
    return days.select("id_veiculo", F.inline("silences")).unionByName(overnight).select(
        "id_veiculo", "signal.ultimo_sinal", "signal.linha", "signal.latitude", "signal.longitude", "volta"
    )


def watch_silences(spark: SparkSession, pings: DataFrame, root: str, trigger: dict | None = None) -> str:
    """Follow a stream of typed staging rows and raise an alert for each bus that falls silent in service.

    Under ``root``, ``alerts`` gets a row once for each silence that still lasts when a
    micro-batch ends. :func:`silences` tells all silences; fixes count by GPS time however
    late they arrive, so a late one shortens, splits or cancels a silence there. A
    micro-batch reads and rewrites only the GPS days that it brings fixes for.
    """
    steps = Steps(spark, root)
    fixes_path = f"{root}/fixes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = require_not_null(batch).withColumn("day", day_number("timestamp_gps"))
        days = distinct_days(new, F.col("day"))
        if not days:
            return

        def merged() -> DataFrame:
            stored = read_days(spark, fixes_path, days)
            return dedup_latest(new if stored is None else stored.select(*new.columns).unionByName(new))

        fixes = steps.once("fixes", merged)
        write_days(fixes, fixes_path)
        write_days(vehicle_days(fixes), f"{root}/vehicle_days")
        # A silence is noticed while its day, or the next one, is the latest.
        last_day = days_since(spark, f"{root}/vehicle_days", days[0])[-1]
        lasting = silences(spark, root, last_day - 1).where("volta IS NULL").drop("volta")
        day = day_number("ultimo_sinal")
        append_new(spark, lasting, f"{root}/alerts", ["id_veiculo", "ultimo_sinal"], batch_id, distinct_days(lasting, day), day)

    run_stream(pings, handle, f"{root}/_checkpoint", trigger, steps)
    return root


def silent_tracker_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the fixes to the end and return every silence of a bus in service."""
    prepare(spark)
    return silences(spark, watch_silences(spark, table_stream(spark, folder, "route_pings"), scratch_path(spark, "silences")))


# ---------------------------------------------------------------- reference SQL


SILENT_TRACKER_ALERTS_SQL = f"""{ROUTE_SILVER_SQL},
ahead AS (
  SELECT *, lead(timestamp_gps) OVER (PARTITION BY id_veiculo ORDER BY timestamp_gps) AS volta, max(timestamp_gps) OVER () AS latest
  FROM silver
)
SELECT id_veiculo, timestamp_gps AS ultimo_sinal, linha, latitude, longitude, volta FROM ahead
WHERE ignicao = 1 AND epoch_us(coalesce(volta, latest)) - epoch_us(timestamp_gps) > {SILENT_SECONDS * 1_000_000}
"""
