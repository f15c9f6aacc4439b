"""Mixing of sources to target weights by systematic sampling.

Each source has a target in words. Its documents lie on a line, each as long as its
expected number of copies; one random offset is added and a document is emitted once for
each whole number that its stretch crosses. Documents of like size lie next to each
other, so the words taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the corpus, and the most copies of a document.
BUDGET, MOST = 1.5, 2
#: Parts that documents of like size are dealt to, so that no source fills one task.
PARTS = 16

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_name(source: Column) -> Column:
    """A source's name, never null; sorts by name, with the missing one last."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("~"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target of each source from ``(source, source_size)``: its share of the budget by weight.

    No target exceeds ``MOST`` times its source; what is over goes to the others by weight.
    Sources that reach their limit first are those with the fewest words for their weight,
    so in that order running sums give the level at which the others share.
    """
    place = F.row_number().over(Window.orderBy("source")) - 1
    everything = Window.partitionBy()
    earlier = Window.orderBy("need", "source").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    used = F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * BUDGET - filled) / (F.sum("weight").over(everything) - used)
    return (
        sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in WEIGHTS]), place % len(WEIGHTS)))
        .withColumn("limit", (F.col("source_size") * MOST).cast("double"))
        .withColumn("need", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        # The first source that its level does not fill sets it for all; later ones are lower.
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("need"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def plan_mix(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int = 0) -> DataFrame:
    """``(id, body, source, size, source_size, target, copies)`` for every row; ``body`` is a hash of the text.

    Words are counted once: the sizes are stored under the shared checkpoint folder.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "sizes")
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("body"),
        source_name(F.col(source_col)).alias("source"),
        word_count(F.col(text_col)).alias("size"),
    )
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    # Documents of like size share the number's bit length and the four bits after the first.
    bits = F.length(F.bin("size"))
    rows = rows.withColumn("like", (bits * 16 + F.floor(F.col("size") * 16 / F.pow(F.lit(2.0), bits - 1))).cast("int"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", "body"), F.lit(PARTS)))
    group = ["source", "like", "part"]
    earlier = Window.partitionBy("source").orderBy("like", "part").rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy(*group).agg(F.count("*").alias("n"))
    groups = groups.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(targets, "source")
    inside = Window.partitionBy(*group).orderBy("size", F.xxhash64("id", "body", F.lit(seed)), "id", "body")
    end = F.col("before") + F.col("rank")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(9973)) + 0.5) / 9973
    copies = F.floor(end * rate + offset) - F.floor((end - 1) * rate + offset)
    return (
        rows.withColumn("rank", F.row_number().over(inside))
        .join(groups, group)
        .select("id", "body", "source", "size", "source_size", "target", F.least(copies, F.lit(MOST)).cast("int").alias("copies"))
    )


def mix_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes.

    Null texts have no words; documents without a source form a source of their own,
    last in order. Repeated rows are dealt with each, and reruns agree.
    """
    return plan_mix(docs, id_col, text_col, source_col).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: rows of ``docs`` in their own columns, each as often as it is taken.

    Rows that repeat id, text and source share the copies of all of them evenly.
    """
    plan = plan_mix(docs, id_col, text_col, source_col).groupBy(F.struct("id", "body", "source").alias("key"))
    plan = plan.agg(F.count("*").alias("n"), F.sum("copies").alias("copies")).where("copies > 0")
    body = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    key = F.struct(F.col(id_col).alias("id"), body.alias("body"), source_name(F.col(source_col)).alias("source"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    taken = rows.join(plan, rows.key.eqNullSafe(plan.key)).select("row", rows.key, "n", "copies")
    # Only repeated rows need a rank.
    rank = F.row_number().over(Window.partitionBy("key").orderBy("n"))
    share = F.floor(F.col("copies") / F.col("n")) + (rank <= F.col("copies") % F.col("n")).cast("int")
    shared = taken.where("n > 1").select("row", share.alias("copies"))
    taken = taken.where("n = 1").select("row", "copies").unionAll(shared)
    taken = taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
    return taken.select(*[F.col("row")[c].alias(c) for c in docs.columns])
