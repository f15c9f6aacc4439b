"""The silver and gold layers on a hand-worked set of staging rows."""

from __future__ import annotations

import datetime as dt

from fleetpulse import preset
from fleetpulse.plans import layers

STAGING_SCHEMA = (
    "id_veiculo string, linha bigint, latitude double, longitude double, timestamp_gps timestamp, "
    "velocidade double, sentido string, vista string, placa string, direcao double, ignicao bigint, "
    "hodometro double, capacidade_pe bigint, capacidade_sentado bigint, id_migracao_trajeto bigint, "
    "etl_update_date timestamp"
)


def _t(h, m, s, us=0):
    return dt.datetime(2025, 3, 10, h, m, s, us)


def _row(vid, line, lat, lon, gps, cap, speed, pe, seated, odo):
    return (vid, line, lat, lon, gps, speed, "ida", "Route", "P1", 90.0, 1, odo, pe, seated, 1, cap)


# Made-up staging rows for the test (a hand-worked example with known results).
ROWS = [
    _row("A", 10, -22.9, -43.4, _t(9, 0, 0), _t(9, 0, 10), 5.0, 100, 60, 1000.0),
    _row("A", 10, -22.9, -43.4, _t(9, 0, 0), _t(9, 1, 10), 0.0, 100, 60, 1000.0),
    _row("A", 10, -23.1, -43.8, _t(9, 59, 59), _t(10, 0, 9, 900000), 20.0, 100, 60, 1010.0),
    _row("B", 10, -22.7, -43.1, _t(6, 0, 0), _t(6, 0, 5), 60.0, None, 40, 2001.0),
    _row("B", 10, -22.9, -43.4, _t(6, 1, 0), _t(6, 1, 2), None, None, 40, None),
    _row("C", 10, 0.0, 0.0, _t(7, 0, 0), _t(7, 0, 1), 30.0, 80, 40, 500.0),
    _row("D", None, -22.9, -43.4, _t(20, 59, 59), _t(21, 0, 0), 60.5, 80, 40, 300.0),
    _row(None, 10, -22.9, -43.4, _t(8, 0, 0), _t(8, 0, 1), 10.0, 80, 40, 100.0),
]


def test_silver_keeps_latest_copy_and_enriches(spark):
    staging = spark.createDataFrame(ROWS, STAGING_SCHEMA)
    silver = layers.trusted_pings(staging)
    assert silver.columns == list(preset.SILVER_COLUMNS)
    rows = {(r.id_veiculo, r.timestamp_gps): r for r in silver.collect()}
    assert len(rows) == 6
    a = rows[("A", _t(9, 0, 0))]
    assert a.velocidade == 0.0 and a.categoria_velocidade == "parado" and a.delay_segundos == 70
    a2 = rows[("A", _t(9, 59, 59))]
    assert a2.categoria_velocidade == "lento" and a2.delay_segundos == 10 and a2.coordenadas_validas
    b = rows[("B", _t(6, 0, 0))]
    assert b.categoria_velocidade == "moderado" and b.capacidade_total is None and b.delay_segundos == 5
    assert rows[("B", _t(6, 1, 0))].categoria_velocidade == "desconhecido"
    assert rows[("C", _t(7, 0, 0))].coordenadas_validas is False
    d = rows[("D", _t(20, 59, 59))]
    assert d.categoria_velocidade == "rapido" and d.periodo_dia == "pico_tarde" and d.dia_semana == 2


def test_gold_matches_hand_worked_values(spark):
    staging = spark.createDataFrame(ROWS, STAGING_SCHEMA)
    gold = layers.service_metrics(layers.trusted_pings(staging))
    assert gold.columns == list(preset.GOLD_COLUMNS)
    rows = {(r.linha, r.periodo_dia): r for r in gold.collect()}
    assert set(rows) == {(10, "pico_manha"), (None, "pico_tarde")}
    m = rows[(10, "pico_manha")]
    assert (m.qtd_veiculos, m.total_registros) == (2, 4)
    assert (m.velocidade_media, m.velocidade_minima, m.velocidade_maxima) == (26.67, 0.0, 60.0)
    assert (m.veiculos_parados, m.veiculos_lentos, m.veiculos_moderados, m.veiculos_rapidos) == (1, 1, 1, 0)
    assert (m.pct_parados, m.pct_lentos, m.pct_moderados, m.pct_rapidos) == (25.0, 25.0, 25.0, 0.0)
    assert (m.delay_medio_segundos, m.delay_maximo_segundos) == (21.75, 70)
    assert (m.capacidade_media_frota, m.capacidade_total_frota) == (160.0, 320)
    assert m.hodometro_medio == 1337.0 and m.etl_update_date == _t(10, 0, 9, 900000)
    e = rows[(None, "pico_tarde")]
    assert (e.qtd_veiculos, e.total_registros, e.velocidade_media, e.veiculos_rapidos, e.pct_rapidos) == (
        1, 1, 60.5, 1, 100.0)
    assert (e.delay_medio_segundos, e.capacidade_media_frota, e.hodometro_medio) == (1.0, 120.0, 300.0)


def test_nan_speed_makes_speed_stats_nan(spark):
    import math

    rows = [_row("A", 10, -22.9, -43.4, _t(9, 0, s), _t(9, 1, 0), v, 1, 1, 1.0) for s, v in
            [(0, 10.0), (1, float("nan")), (2, 30.0)]]
    gold = layers.service_metrics(layers.trusted_pings(spark.createDataFrame(rows, STAGING_SCHEMA))).first()
    assert math.isnan(gold.velocidade_media) and math.isnan(gold.velocidade_minima)
    assert math.isnan(gold.velocidade_maxima) and gold.total_registros == 3


def test_dedup_is_deterministic_on_tied_capture_times(spark):
    rows = [_row("A", 10, -22.9, -43.4, _t(9, 0, 0), _t(9, 1, 0), v, 1, 1, 1.0) for v in (5.0, 7.0, 9.0)]
    results = set()
    for parts in (1, 3):
        df = spark.createDataFrame(rows, STAGING_SCHEMA).repartition(parts)
        results.add(layers.trusted_pings(df).first().velocidade)
    assert len(results) == 1


def test_layers_match_reference_sql(spark, sf_small):
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE VIEW landed_pings AS SELECT * FROM '{sf_small}/landed_pings.parquet'")
    landed = spark.read.parquet(f"{sf_small}/landed_pings.parquet")
    gold = layers.service_metrics(layers.silver_from_landed(landed))

    def norm(rows):
        out = []
        for r in rows:
            vals = []
            for v in r:
                if isinstance(v, dt.datetime) and v.tzinfo is not None:
                    v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
                if isinstance(v, float):
                    v = "nan" if v != v else round(v, 9)
                vals.append(v)
            out.append(tuple(vals))
        return sorted(out, key=repr)

    assert norm(gold.collect()) == norm(con.sql(layers.SERVICE_METRICS_SQL).fetchall())
