"""Labelled training rows: which documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

#: One document in so many is held out, by the checksum of its id.
FOLDS = 5


def held_out(id_col: str) -> Column:
    """Whether a document is kept for evaluation and never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int, id_col: str, text_col: str) -> DataFrame:
    """``(text, label)`` of at most ``limit`` labelled documents, in an order that depends on ids alone.

    Documents without a label, and those held out, never appear. An id labelled twice
    takes its larger label. The rows are stored once under the shared checkpoint
    folder, since training reads them several times.
    """
    spark = docs.sparkSession
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~held_out("id"))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(limit)
    )
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    path = scratch_path(spark, "training")
    # The chosen rows are a pair of numbers each and at most ``limit`` of them.
    rows.join(F.broadcast(chosen), "id").select("id", "text", "label").write.parquet(path)
    return spark.read.parquet(path)
