"""The delay model learns tracker behaviour and beats a constant predictor on held-out rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from fleetpulse.plans import delay_model
from fleetpulse.plans.delay_model import fit_and_flag


def test_held_out_accuracy_on_rows_with_a_late_tracker(spark):
    # Made-up rows: tracker T9 reports about an hour late, the others within a minute.
    rows = []
    for i in range(3000):
        vid = f"T{i % 10}"
        delay = 3600 + (i * 37) % 600 if vid == "T9" else 10 + (i * 13) % 50
        ts = dt.datetime(2026, 5, 4) + dt.timedelta(seconds=61 * i)
        rows.append((vid, ts, str(10 + i % 3), f"c00{i % 2}", float(ts.hour), float(ts.isoweekday() % 7 + 1), 1.0,
                     "lento", math.log1p(delay), (i // 10) % 5 == 0))
    schema = ("id_veiculo string, timestamp_gps timestamp, line string, collector string, hour double, "
              "weekday double, ignition double, band string, label double, held_out boolean")
    flagged, scores = fit_and_flag(spark.createDataFrame(rows, schema))
    assert scores["rmse"] < 0.75 * scores["baseline_rmse"]
    late = {r.id_veiculo for r in flagged.filter("reports_late").collect()}
    assert late == {"T9"}


def test_training_rows_are_dealt_by_the_size_that_trees_give_them(spark, monkeypatch):
    # Made-up fixes of one tracker, and a model that only tells how many rows a task gets.
    class Dealt(Exception):
        pass

    class Pipeline:
        def fit(self, train):
            raise Dealt(max(r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect()))

    monkeypatch.setattr(delay_model, "delay_pipeline", Pipeline)
    monkeypatch.setattr(delay_model, "TASK_BYTES", 50_000, raising=False)
    rows = spark.range(4000).select(
        F.lit("T1").alias("id_veiculo"), F.timestamp_seconds("id").alias("timestamp_gps"), F.lit("10").alias("line"),
        F.lit("c1").alias("collector"), F.lit("lento").alias("band"), F.lit(1.0).alias("label"), F.lit(False).alias("held_out"),
    )
    try:
        fit_and_flag(rows)
        raise AssertionError("nothing was trained")
    except Dealt as dealt:
        assert dealt.args[0] <= 250
