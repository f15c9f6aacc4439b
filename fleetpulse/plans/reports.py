"""Analytic queries over the staging and silver layers.

All are single aggregations or a top-1-per-key window over the layer, so each
costs one shuffle on its grouping keys with map-side partial aggregation.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import preset
from ..functions import mean_rounded
from ..functions.geo import distance_m
from ..functions.rounding import share_percent
from ..operators.aggregates import gold_groups
from ..operators.dedup import latest_per_group
from ..operators.filters import filter_valid_positions

# HyperLogLog register bits for approximate distinct counts: 2^14 registers give
# about 0.8% standard error, while small sets stay exact in the sketch's list mode.
HLL_LG_K = 14


def approx_distinct(col: str) -> F.Column:
    """Aggregate: approximate distinct count of ``col`` from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))


def approx_fleet_counts(silver: DataFrame) -> DataFrame:
    """Approximate distinct vehicles and exact pings per day, line and period."""
    valid = filter_valid_positions(silver)
    return valid.groupBy(*gold_groups(valid)).agg(
        approx_distinct("id_veiculo").alias("approx_vehicles"),
        F.count(F.lit(1)).alias("total_registros"),
    )


def approx_delay_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of reporting delay per day and line.

    ``percentile_approx`` keeps a bounded quantile summary per group, so a large
    group never needs all of its values in memory; rank error is at most
    ``n / accuracy``.
    """
    valid = filter_valid_positions(silver).filter(F.col("delay_segundos").isNotNull())
    q = F.percentile_approx(F.col("delay_segundos"), F.array(F.lit(0.5), F.lit(0.95)), accuracy)
    return (
        valid.groupBy("data_gps", "linha")
        .agg(F.count(F.lit(1)).alias("pings"), q.alias("q"))
        .select(
            "data_gps",
            "linha",
            "pings",
            F.col("q")[0].cast("bigint").alias("delay_p50"),
            F.col("q")[1].cast("bigint").alias("delay_p95"),
        )
    )


def vehicle_last_position(silver: DataFrame) -> DataFrame:
    """Latest fix of every vehicle, inside the service area or not."""
    last = latest_per_group(silver, ["id_veiculo"], "timestamp_gps")
    return last.select(
        "id_veiculo", "timestamp_gps", "linha", "latitude", "longitude", "velocidade", "coordenadas_validas"
    )


def late_fix_counts(silver: DataFrame) -> DataFrame:
    """Per GPS day: pings, pings captured on a later UTC day, and the largest delay."""
    late = F.to_date(F.col("etl_update_date")) > F.col("data_gps")
    return silver.groupBy("data_gps").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_if(late).alias("late_pings"),
        F.max("delay_segundos").alias("max_delay"),
    )


def duplicate_fix_profile(required: DataFrame) -> DataFrame:
    """Per vehicle: landed rows, distinct fixes and the extra copies beyond one per fix."""
    prof = required.groupBy("id_veiculo").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("timestamp_gps").alias("fixes")
    )
    return prof.withColumn("extra_copies", F.col("rows") - F.col("fixes"))


def hourly_line_activity(silver: DataFrame) -> DataFrame:
    """Active vehicles and pings per day, UTC hour and line (valid positions only)."""
    valid = filter_valid_positions(silver)
    return valid.groupBy("data_gps", "hora_gps", "linha").agg(
        F.count_distinct("id_veiculo").alias("vehicles"), F.count(F.lit(1)).alias("pings")
    )


def daily_line_summary(silver: DataFrame) -> DataFrame:
    """Vehicles, pings and mean speed per day and line, from silver rather than period rows."""
    valid = filter_valid_positions(silver)
    return valid.groupBy("data_gps", "linha").agg(
        F.count_distinct("id_veiculo").alias("qtd_veiculos"),
        F.count(F.lit(1)).alias("total_registros"),
        mean_rounded("velocidade").alias("velocidade_media"),
    )


def metric_subset(gold: DataFrame, columns) -> DataFrame:
    """Key columns of the metrics plus the named metric columns."""
    return gold.select(*preset.GOLD_KEY, *columns)


GAP_SECONDS = 300


def reporting_gaps(silver: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per vehicle and GPS day: fixes, the longest gap between consecutive fixes, and gaps over ``gap_seconds``.

    Trackers that drop out mid-service show long or many gaps. The window is
    partitioned by (vehicle, day), so a group never exceeds one vehicle's fixes of
    one day, however much a single tracker reports overall.
    """
    w = Window.partitionBy("id_veiculo", "data_gps").orderBy("timestamp_gps")
    gap = F.timestamp_diff("SECOND", F.lag("timestamp_gps").over(w), F.col("timestamp_gps"))
    gaps = silver.select("id_veiculo", "data_gps", gap.alias("gap"))
    return gaps.groupBy("id_veiculo", "data_gps").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.max("gap").alias("longest_gap_seconds"),
        F.count_if(F.col("gap") > F.lit(gap_seconds)).alias("gaps_over_limit"),
    )


def service_coverage(silver: DataFrame) -> DataFrame:
    """Distance covered and share of vehicles with the ignition on, per day, line and period.

    A leg between two fixes of a vehicle on one day counts for the group of the later fix.
    """
    valid = filter_valid_positions(silver)
    w = Window.partitionBy("id_veiculo", "data_gps").orderBy("timestamp_gps")
    leg = distance_m(F.lag("latitude").over(w), F.lag("longitude").over(w), "latitude", "longitude")
    keys = [F.col("data_gps").alias("data"), "linha", "periodo_dia"]
    on = F.coalesce(F.col("ignicao") == 1, F.lit(False))
    legs = valid.select(*keys, "id_veiculo", on.alias("on"), leg.alias("leg"))
    # One row for each vehicle of a group first, which also makes the counts exact.
    vehicles = legs.groupBy(*preset.GOLD_KEY, "id_veiculo").agg(F.max("on").alias("on"), F.sum("leg").alias("m"))
    totals = vehicles.groupBy(*preset.GOLD_KEY).agg(
        F.count("*").alias("qtd_veiculos"), F.coalesce(F.sum("m") / 1000, F.lit(0.0)).alias("distancia_km"), F.count_if("on").alias("on")
    )
    return totals.withColumn("pct_ignicao_ligada", share_percent("on", "qtd_veiculos")).drop("on")


def metrics_audit(stored: DataFrame, fresh: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Compare a stored metrics table with recomputed metrics, key by key.

    ``status`` is ``missing``, ``orphan``, ``repeated``, ``different`` or ``equal``, the first
    that applies. Doubles may differ by ``tolerance``.
    """
    keys, values = preset.GOLD_KEY, [c for c in preset.GOLD_COLUMNS if c not in preset.GOLD_KEY]
    s = stored.groupBy(*keys).agg(F.count("*").alias("n"), F.first(F.struct(*values)).alias("row")).alias("s")
    f = fresh.select(*keys, F.struct(*values).alias("row")).alias("f")
    both = s.join(f, reduce(and_, [F.col(f"s.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]), "full")

    def same(c: str) -> Column:
        a, b = F.col(f"s.row.{c}"), F.col(f"f.row.{c}")
        if dict(fresh.dtypes)[c] != "double":
            return a.eqNullSafe(b)
        return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= tolerance, F.lit(False))

    status = (
        F.when(F.col("n").isNull(), "missing").when(F.col("f.row").isNull(), "orphan").when(F.col("n") > 1, "repeated")
        .when(reduce(and_, map(same, values)), "equal").otherwise("different")
    )
    return both.select(
        *[F.coalesce(f"s.{k}", f"f.{k}").alias(k) for k in keys], status.alias("status"),
        F.coalesce("n", F.lit(0)).alias("stored_rows"), F.col("f.row.total_registros").alias("recomputed_records"),
    )
