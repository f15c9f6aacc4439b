"""Connected components of a large graph, and comparison of large groups by blocks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each job as it ends.

    For work in many steps that stores each step's result on shared storage: nothing
    reads the files again, and they would fill the executors' disks until the end.
    """
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true", "false"):
        yield


@contextmanager
def setting(spark: SparkSession, name: str, value: str, default: str) -> Iterator[None]:
    """Give a session setting another value for the jobs that run inside."""
    before = spark.conf.get(name, default)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _all_under_roots(edges: DataFrame) -> bool:
    """Whether every ``a`` of the distinct edges has one ``b``, which is no ``a`` itself."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("up")), F.struct(F.col("b").alias("id"), F.lit(0).alias("up")))))
    return ends.groupBy("col.id").agg(F.sum("col.up").alias("ups"), F.count("*").alias("n")).where("ups > 0 and n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of an edge ``(a, b)``; the component is its smallest id.

    Each round hangs all neighbours of a vertex under the smallest of them, first those
    above it, then those below, until all hang under a root: a few rounds even for long chains.
    Minima are taken by partial aggregation, so a vertex with many edges is no hot spot.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    while not _all_under_roots(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        below = edges.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
        edges = below.select("col.*").where("a > b").distinct().checkpoint()
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(roots)


def block_pairs(rows: DataFrame, key: list[str], id_col: str, size: int) -> DataFrame:
    """Deal the members of each group to blocks and copy them to each pair of blocks, as ``i <= j``.

    Adds ``i``, ``j`` and ``own``, the member's block. Every two members meet in exactly one pair
    of blocks (those of one block where ``i = j``), and no pair holds more than about
    twice ``size`` rows however large its group is.
    """
    counts = rows.groupBy(*key).agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(id_col), F.col("blocks")).cast("int")
    rows = rows.join(counts, key).withColumn("own", own)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("blocks", "other")
