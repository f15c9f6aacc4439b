"""What each vehicle was, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dedup import dedup_latest
from ..operators.filters import require_not_null
from ..session import prepare
from ..sources.tables import read_table
from .layers import SILVER_SQL

STATE = ("placa", "linha", "capacidade_pe", "capacidade_sentado")


def vehicle_history(pings: DataFrame, state: tuple[str, ...] = STATE) -> DataFrame:
    """Stretches of fixes through which a vehicle's ``state`` columns stay the same.

    ``pings`` are typed staging rows; copies of a fix count once, by GPS time. An unknown
    value repeats the last known one. Each stretch is valid from ``valido_de`` up to, but
    not including, ``valido_ate``, which is NULL for the current one; ``fixes`` is their
    number. Only one vehicle's fixes are ordered at a time.
    """
    by_time = Window.partitionBy("id_veiculo").orderBy("timestamp_gps")
    fixes = dedup_latest(require_not_null(pings)).select("id_veiculo", "timestamp_gps", *state)
    known = fixes.select("id_veiculo", "timestamp_gps", *[F.last(c, ignorenulls=True).over(by_time).alias(c) for c in state])
    now = F.struct(*state)
    # The first fix has none before it, and NULL differs from every struct.
    changed = known.withColumn("changed", (~now.eqNullSafe(F.lag(now).over(by_time))).cast("int"))
    stretches = changed.withColumn("stretch", F.sum("changed").over(by_time)).groupBy("id_veiculo", "stretch").agg(
        F.min("timestamp_gps").alias("valido_de"), *[F.first(c).alias(c) for c in state], F.count("*").alias("fixes")
    )
    until = F.lead("valido_de").over(Window.partitionBy("id_veiculo").orderBy("valido_de"))
    return stretches.select("id_veiculo", "valido_de", until.alias("valido_ate"), *state, "fixes")


def vehicle_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Plate, line and capacities of every vehicle with the time they held."""
    prepare(spark)
    return vehicle_history(read_table(spark, folder, "route_pings"))


# ---------------------------------------------------------------- reference SQL


#: Start of a DuckDB statement on the cleaned fixes of ``route_pings``, as ``silver``.
ROUTE_SILVER_SQL = f"WITH staging AS (SELECT * FROM route_pings),\nsilver AS ({SILVER_SQL})"

VEHICLE_HISTORY_SQL = f"""{ROUTE_SILVER_SQL},
known AS (
  SELECT id_veiculo, timestamp_gps AS t,
    {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in STATE)}
  FROM silver WINDOW w AS (PARTITION BY id_veiculo ORDER BY timestamp_gps ROWS UNBOUNDED PRECEDING)
),
starts AS (
  SELECT *, row_number() OVER w AS n FROM known
  WINDOW w AS (PARTITION BY id_veiculo ORDER BY t)
  QUALIFY n = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in STATE)}
),
ends AS (SELECT *, lead(t) OVER (PARTITION BY id_veiculo ORDER BY t) AS until FROM starts)
SELECT id_veiculo, t AS valido_de, until AS valido_ate, {", ".join(STATE)},
  (SELECT count(*) FROM known k WHERE k.id_veiculo = ends.id_veiculo AND k.t >= ends.t AND (ends.until IS NULL OR k.t < ends.until)) AS fixes
FROM ends
"""
