"""Incremental metric maintenance on partitioned Parquet."""

from __future__ import annotations

import datetime as dt

from fleetpulse import preset
from fleetpulse.plans.refresh import newer_than_target, replace_touched_dates, upsert_by_key

GOLD_SCHEMA = (
    "data date, linha bigint, periodo_dia string, qtd_veiculos bigint, total_registros bigint, "
    "velocidade_media double, velocidade_minima double, velocidade_maxima double, veiculos_parados bigint, "
    "veiculos_lentos bigint, veiculos_moderados bigint, veiculos_rapidos bigint, delay_medio_segundos double, "
    "delay_maximo_segundos bigint, capacidade_media_frota double, capacidade_total_frota bigint, "
    "hodometro_medio double, pct_parados double, pct_lentos double, pct_moderados double, pct_rapidos double, "
    "etl_update_date timestamp"
)
D1, D2 = dt.date(2026, 5, 4), dt.date(2026, 5, 5)


def _g(day, line, period, n, ts):
    return (day, line, period, n, n, 1.0, 0.0, 2.0, 0, 0, 0, 0, 1.0, 1, 1.0, 1, 1.0, 0.0, 0.0, 0.0, 0.0, ts)


def _ts(h):
    return dt.datetime(2026, 5, 6, h, 0, 0)


def test_upsert_creates_then_merges_null_safely_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "gold")
    target = spark.createDataFrame(
        [_g(D1, None, "fora_pico", 1, _ts(1)), _g(D1, None, "fora_pico", 2, _ts(2)),
         _g(D1, 10, "fora_pico", 3, _ts(1)), _g(D2, 10, "fora_pico", 4, _ts(1))], GOLD_SCHEMA)
    first = upsert_by_key(spark, path, target)
    assert first.count() == 4
    updates = spark.createDataFrame([_g(D1, None, "fora_pico", 9, _ts(3)), _g(D1, 20, "pico_manha", 5, _ts(3))],
                                    GOLD_SCHEMA)
    merged = sorted(((r.data, r.linha, r.qtd_veiculos) for r in upsert_by_key(spark, path, updates).collect()), key=repr)
    assert merged == sorted([(D1, None, 9), (D1, 10, 3), (D1, 20, 5), (D2, 10, 4)], key=repr)
    again = sorted(((r.data, r.linha, r.qtd_veiculos) for r in upsert_by_key(spark, path, updates).collect()), key=repr)
    assert again == merged


def test_newer_than_target_strict_and_empty_target(spark):
    target = spark.createDataFrame([_g(D1, 10, "fora_pico", 1, _ts(2))], GOLD_SCHEMA)
    fresh = spark.createDataFrame(
        [_g(D1, 10, "fora_pico", 1, _ts(2)), _g(D1, 11, "fora_pico", 1, _ts(3)), _g(D1, 12, "fora_pico", 1, None)],
        GOLD_SCHEMA)
    assert [r.linha for r in newer_than_target(fresh, target).collect()] == [11]
    empty = target.limit(0)
    assert newer_than_target(fresh, empty).count() == 3


def test_replace_touched_dates_keeps_other_days(spark, tmp_path):
    path = str(tmp_path / "gold")
    target = spark.createDataFrame(
        [_g(D1, 10, "fora_pico", 1, _ts(1)), _g(D1, None, "fora_pico", 2, _ts(1)), _g(D2, 10, "fora_pico", 3, _ts(1)),
         _g(D2, 10, "fora_pico", 3, _ts(1))], GOLD_SCHEMA)
    upsert_by_key(spark, path, target.limit(0).unionByName(target.filter("data = DATE'2026-05-05'")))
    upsert_by_key(spark, path, target.filter("data = DATE'2026-05-04'"))
    fresh = spark.createDataFrame([_g(D1, 30, "pico_tarde", 7, _ts(5))], GOLD_SCHEMA)
    touched = spark.createDataFrame([(D1,)], "data date")
    table = replace_touched_dates(spark, path, fresh, touched)
    got = sorted((r.data, r.linha, r.qtd_veiculos) for r in table.collect())
    assert got == [(D1, 30, 7), (D2, 10, 3), (D2, 10, 3)]
    assert table.columns == list(preset.GOLD_COLUMNS)


def test_touched_day_without_fresh_rows_ends_empty(spark, tmp_path):
    path = str(tmp_path / "gold")
    d3 = dt.date(2026, 5, 6)
    target = spark.createDataFrame([_g(D1, 10, "fora_pico", 1, _ts(1)), _g(D2, 10, "fora_pico", 3, _ts(1)),
                                    _g(d3, 12, "fora_pico", 2, _ts(1))], GOLD_SCHEMA)
    upsert_by_key(spark, path, target)
    fresh = spark.createDataFrame([_g(D2, 11, "pico_tarde", 7, _ts(5))], GOLD_SCHEMA)
    touched = spark.createDataFrame([(D1,), (D2,)], "data date")
    table = replace_touched_dates(spark, path, fresh, touched)
    assert sorted((r.data, r.linha) for r in table.collect()) == [(D2, 11), (d3, 12)]
    # The written table agrees: the emptied day holds no rows.
    assert spark.read.parquet(path).filter(f"data = DATE'{D1}'").count() == 0
