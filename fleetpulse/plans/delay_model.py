"""Reporting-delay model: learn the expected delay of a ping, flag trackers that report late.

Features are the service line, UTC hour, weekday, the collector that landed the
ping (from the landed file name), ignition and speed band. The target is
``log1p`` of the non-negative delay, because delays range from seconds to days.
Pings are split deterministically by a hash of the fix key into training and
held-out sets, so the evaluation is reproducible and independent of partitioning.
A gradient-boosted tree ensemble is trained with Spark ML (distributed over the
training rows); the result lists, per vehicle, the held-out pings, the observed
and expected mean log delay and whether the vehicle reports markedly later than
its pings' features predict.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import dedup_latest
from ..operators.filters import require_not_null
from . import layers

HOLDOUT_BUCKETS = 5  # one bucket in five is held out
TASK_BYTES = 128 << 20  # training data that one task holds at most, about
LATE_MARGIN = 1.0  # flag a tracker whose learned log delay exceeds the fleet's by more than this (about e-fold)
PRIOR_PINGS = 20  # smoothing weight of the fleet mean in the per-tracker and per-collector encodings


def delay_features(landed: DataFrame) -> DataFrame:
    """Silver pings with the collector id and the model's label and feature columns."""
    typed = landed.select("arquivo", *[e.alias(c) for c, e in layers.staging_columns().items()])
    silver = layers.enrich(dedup_latest(require_not_null(typed)), keep=("arquivo",))
    return silver.filter(F.col("delay_segundos").isNotNull()).select(
        "id_veiculo",
        "timestamp_gps",
        F.coalesce(F.col("linha").cast("string"), F.lit("none")).alias("line"),
        F.regexp_extract("arquivo", r"_([A-Za-z0-9]+)\.csv$", 1).alias("collector"),
        F.col("hora_gps").cast("double").alias("hour"),
        F.col("dia_semana").cast("double").alias("weekday"),
        F.coalesce(F.col("ignicao"), F.lit(-1)).cast("double").alias("ignition"),
        F.col("categoria_velocidade").alias("band"),
        F.log1p(F.greatest(F.col("delay_segundos"), F.lit(0)).cast("double")).alias("label"),
        (F.pmod(F.xxhash64("id_veiculo", "timestamp_gps"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"),
    )


def delay_pipeline() -> Pipeline:
    cats = ["line", "collector", "band"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    onehot = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_vec" for c in cats],
                           handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in cats] + ["hour", "weekday", "ignition", "tracker_effect", "collector_effect"],
        outputCol="features",
    )
    gbt = GBTRegressor(
        labelCol="label", featuresCol="features", maxIter=20, maxDepth=3, stepSize=0.1, minInstancesPerNode=20, seed=7
    )
    return Pipeline(stages=[*indexers, onehot, assembler, gbt])


def spread_training(train: DataFrame, rows: int, values: int) -> DataFrame:
    """Deal training rows to as many tasks as their size asks for when trees are grown.

    Each tree level reads every row in the form that the trees keep: a number for each feature,
    so also for each of the ``values`` of the one-hot columns, in up to three cached
    copies. That is many times what the rows take in a file or shuffle, by which Spark
    would cut them.
    """
    tasks = math.ceil(rows * (12 * values + 500) / TASK_BYTES)
    tasks = max(tasks, train.sparkSession.sparkContext.defaultParallelism)
    return train.repartition(tasks, "id_veiculo", "timestamp_gps")


def _encode(train: DataFrame, key: str, name: str, mean: float) -> DataFrame:
    """Smoothed mean label per ``key`` on the training rows, as an offset from the fleet mean."""
    return train.groupBy(key).agg(
        ((F.sum("label") + F.lit(PRIOR_PINGS * mean)) / (F.count(F.lit(1)) + F.lit(PRIOR_PINGS)) - F.lit(mean)).alias(
            name
        )
    )


def fit_and_flag(features: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Train on the training split; return per-vehicle held-out results and held-out RMSE figures.

    Tracker and collector behaviour enter as smoothed mean delays learned from the
    training rows only, so no held-out label leaks into the features.
    """
    train0 = features.filter(~F.col("held_out"))
    values = [F.approx_count_distinct(c) for c in ("line", "collector", "band")]
    mean_label, rows, *values = train0.agg(F.avg("label"), F.count(F.lit(1)), *values).first()
    trackers = _encode(train0, "id_veiculo", "tracker_effect", mean_label)
    collectors = _encode(train0, "collector", "collector_effect", mean_label)

    def with_effects(df: DataFrame) -> DataFrame:
        out = df.join(trackers, "id_veiculo", "left").join(collectors, "collector", "left")
        return out.fillna(0.0, subset=["tracker_effect", "collector_effect"])

    train = spread_training(with_effects(train0), rows, sum(values))
    test = with_effects(features.filter(F.col("held_out")))
    model = delay_pipeline().fit(train)
    scored = model.transform(test)
    rmse = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse").evaluate(scored)
    base = RegressionEvaluator(labelCol="label", predictionCol="baseline", metricName="rmse").evaluate(
        test.withColumn("baseline", F.lit(mean_label))
    )
    per_vehicle = scored.groupBy("id_veiculo").agg(
        F.count(F.lit(1)).alias("held_out_pings"),
        F.avg("label").alias("observed_log_delay"),
        F.avg("prediction").alias("expected_log_delay"),
        F.first("tracker_effect").alias("tracker_effect"),
    )
    flagged = per_vehicle.withColumn("reports_late", F.col("tracker_effect") > F.lit(LATE_MARGIN))
    return flagged, {"rmse": rmse, "baseline_rmse": base}
