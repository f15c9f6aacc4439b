"""The preview shows real silver rows without sorting out all keys first. All rows are made up."""

from __future__ import annotations

import datetime as dt
from contextlib import redirect_stdout
from io import StringIO

from fleetpulse import preset
from fleetpulse.plans import jobs, layers, table_jobs


def _landed(fixes: int, copies: int) -> list[tuple]:
    """Fixes of one vehicle, the first of them landed very often."""
    row = lambda i, captured: dict(
        arquivo="staging/2026/05/04/a.csv", id_veiculo=f"B{i}", latitude="-22.9", longitude="-43.3",
        timestamp_gps="2026-05-04T08:00:00-03:00", velocidade=str(captured), timestamp_captura=f"2026-05-04T11:00:{captured:02d}",
    )
    rows = [row(0, c % 60) for c in range(copies)] + [row(i, 1) for i in range(1, fixes)]
    names = [f.split(" ")[0] for f in preset.LANDED_SCHEMA.split(", ")] if isinstance(preset.LANDED_SCHEMA, str) else preset.LANDED_SCHEMA.names
    return [tuple(r.get(n) for n in names) for r in rows]


def test_preview_shows_silver_rows(spark, tmp_path):
    for fixes, copies in ((30, 500), (4, 250), (0, 0)):
        folder = str(tmp_path / f"{fixes}")
        spark.createDataFrame(_landed(fixes, copies), preset.LANDED_SCHEMA).coalesce(1).write.parquet(f"{folder}/landed_pings.parquet")
        shown = [tuple(r) for r in jobs.preview_layer_job(spark, folder).collect()]
        silver = layers.silver_from_landed(spark.read.parquet(f"{folder}/landed_pings.parquet"))
        real = {tuple(r) for r in silver.select("id_veiculo", "timestamp_gps", "categoria_velocidade").collect()}
        assert len(shown) == len(set(shown)) == min(10, fixes) and set(shown) <= real


def test_preview_lets_the_scan_filter_by_vehicle(spark, sf_small):
    text = StringIO()
    with redirect_stdout(text):
        jobs.preview_layer_job(spark, sf_small).explain("formatted")
    assert "In(id_veiculo" in text.getvalue() or "EqualTo(id_veiculo" in text.getvalue()


def test_only_the_named_day_folders_are_read(spark):
    paths = [f"staging/2026/05/{day:02d}/f.csv" for day in range(1, 10)]
    df = spark.createDataFrame([(p,) for p in paths], "arquivo string")
    days = [dt.date(2026, 5, d) for d in (7, 2, 3)]
    assert [r.arquivo[16:18] for r in table_jobs.in_folders(df, days).orderBy("arquivo").collect()] == ["02", "03", "07"]
    assert table_jobs.in_folders(df, []).count() == 0
