"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fleetpulse.operators.filters import filter_valid_positions
from fleetpulse.plans import layers, reports


def _silver(spark, folder):
    return layers.silver_from_landed(spark.read.parquet(f"{folder}/landed_pings.parquet"))


def test_approx_fleet_counts_within_five_percent_and_exact_when_small(spark, sf_mid):
    silver = _silver(spark, sf_mid)
    approx = reports.approx_fleet_counts(silver)
    exact = layers.service_metrics(silver).select("data", "linha", "periodo_dia", "qtd_veiculos", "total_registros")
    a, e = approx.alias("a"), exact.alias("e")
    cond = (F.col("a.data") == F.col("e.data")) & F.col("a.linha").eqNullSafe(F.col("e.linha")) & (
        F.col("a.periodo_dia") == F.col("e.periodo_dia"))
    joined = a.join(e, cond, "full_outer").select("a.approx_vehicles", "a.total_registros", "e.qtd_veiculos").collect()
    assert joined
    for r in joined:
        assert r.total_registros is not None and r.approx_vehicles is not None
        if r.qtd_veiculos <= 100:
            assert r.approx_vehicles == r.qtd_veiculos
        else:
            assert abs(r.approx_vehicles - r.qtd_veiculos) <= 0.05 * r.qtd_veiculos


def test_approx_delay_quantiles_rank_within_tolerance(spark, sf_mid):
    silver = _silver(spark, sf_mid)
    approx = {(r.data_gps, r.linha): r for r in reports.approx_delay_quantiles(silver).collect()}
    valid = filter_valid_positions(silver).filter(F.col("delay_segundos").isNotNull())
    groups = valid.groupBy("data_gps", "linha").agg(F.sort_array(F.collect_list("delay_segundos")).alias("d"))
    for g in groups.collect():
        r = approx[(g.data_gps, g.linha)]
        n = len(g.d)
        assert r.pings == n
        tol = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, r.delay_p50), (0.95, r.delay_p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(g.d) if v == value]
            assert any(abs(rank - target) <= tol for rank in ranks), (g.data_gps, g.linha, q)
