"""Scheduled refreshes of day folders, and steps repeated after a failure."""

from __future__ import annotations

import pytest

from fleetpulse import preset
from fleetpulse.plans import refresh, table_jobs
from fleetpulse.session import prepare
from fleetpulse.sources import tables


def test_runs_read_their_own_folder_until_it_has_too_many_bad_records(spark):
    prepare(spark)
    runs = spark.sql(
        """SELECT * FROM VALUES (1, TIMESTAMP'2026-05-04 12:00:00'), (2, TIMESTAMP'2026-05-04 13:00:00'),
        (3, TIMESTAMP'2026-05-05 02:00:00'), (4, TIMESTAMP'2026-05-06 12:00:00') AS t(run_id, run_started_at)"""
    )
    files = spark.sql(
        """SELECT * FROM VALUES ('staging/2026/05/04/a', TIMESTAMP'2026-05-04 12:00:00'), ('staging/2026/05/04/b', TIMESTAMP'2026-05-04 12:30:00'),
        ('staging/2026/05/04/c', TIMESTAMP'2026-05-05 01:00:00'), ('staging/2026/05/05/d', TIMESTAMP'2026-05-05 12:00:00'),
        ('staging/2026/05/06/e', TIMESTAMP'2026-05-06 13:00:00') AS t(arquivo, landed_at)"""
    )
    bad = spark.createDataFrame([("staging/2026/05/04/a", 2), ("staging/2026/05/04/c", 9)], "arquivo string, bad long")

    def read(limit):
        return sorted(r.arquivo[-1] for r in table_jobs.files_for_runs(runs, files, bad, limit).collect())

    assert [read(n) for n in (1, 2, 11)] == [[], ["a", "b"], ["a", "b", "c"]]


def test_interrupted_merge_publishes_what_it_had_merged(spark, sf_small, tmp_path, monkeypatch):
    prepare(spark)
    landed, path = tables.landed_pings(spark, sf_small), str(tmp_path / "silver")
    refresh.merge_into_silver(spark, landed, path, str(tmp_path / "first"))
    before = spark.read.parquet(path).count()

    def broken(*args, **kwargs):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(refresh, "write_partitioned", broken)
        with pytest.raises(OSError):
            refresh.merge_into_silver(spark, landed.limit(50), path, str(tmp_path / "second"))
    # The swap had emptied the table's days when it stopped.
    damaged = spark.read.parquet(path).select(*preset.SILVER_COLUMNS).dropDuplicates(["data_gps"])
    spark.createDataFrame(damaged.collect(), damaged.schema).write.mode("overwrite").partitionBy("data_gps").parquet(path)
    refresh.merge_into_silver(spark, landed.limit(50), path, str(tmp_path / "second"))
    days = refresh.merge_into_silver(spark, landed.limit(50), path, str(tmp_path / "second"))
    refresh.merge_into_silver(spark, landed, path, str(tmp_path / "third"))
    assert days and spark.read.parquet(path).count() == before
