"""How quality filters act on each other: what each removes, in every order that they could run in.

Five filters judge whole texts: too few words (A), too many repeated words (B), too many
capitals (C), markup signs (D), and exact copies of an earlier document (E). Copies are
found in compressed tries over ranges of texts; every other filter looks at one text only.
What is left of a document is then the set of filters that it fails, and all orders are
worked out on the counts of such sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ids import id_or_last
from .text_tries import Node, Ranges

FILTERS = "ABCDE"
#: Words that a text must have, distinct ones among a hundred, and capitals allowed among a hundred characters.
FEWEST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 100, 80, 10
CAPITALS, SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
#: Ranges of texts for each shuffle partition, sampled texts for each range, and characters seen of those.
RANGES, SAMPLES, SEEN = 4, 5, 256


def failed_alone(text: str) -> str:
    """Which of the filters A to D a text fails, as their letters."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return (
        "A" * (len(words) < FEWEST_WORDS)
        + "B" * (100 * len(set(words)) < LEAST_DISTINCT * len(words))
        + "C" * (100 * capitals > MOST_CAPITALS * len(text))
        + "D" * (len(data.translate(None, SIGNS)) < len(data))
    )


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """``(id, part, failed, n)``: the letters of the filters that documents fail, and for how many equal rows that holds.

    A text is a copy if an equal one has a smaller id, so rows that share an id and a text
    are not copies of each other; rows without an id come after all others. Null texts are
    empty ones. Of the copies that a task reads together only the first has to be compared
    with the rest of the corpus, so a text that makes up much of it is moved few times.
    """
    spark = docs.sparkSession
    rows = docs.select(
        id_or_last(id_col).alias("id"), F.coalesce(F.col(group_col), F.lit("")).alias("part"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, tasks * RANGES * SAMPLES / max(rows.count(), 1))
    sample = rows.select(F.left("text", F.lit(SEEN)).alias("text")).sample(share, seed=1)
    ranges = Ranges([r.text for r in sample.collect()], tasks * RANGES)

    def judge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part["failed"] = [failed_alone(text) for text in part.text]
            copy = part.id > part.groupby("text").id.transform("min")
            part.loc[copy, "failed"] += "E"
            part["bucket"] = [i % ranges.buckets if c else ranges.bucket(t) for i, c, t in zip(part.id, copy, part.text, strict=True)]
            part["text"] = part.text.mask(copy, None)
            yield part.groupby(["id", "part", "failed", "bucket", "text"], dropna=False, as_index=False).size()

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, bucket, trie = [], None, Node()
        for part in parts:
            for row in part.itertuples(index=False):
                if row.bucket != bucket:
                    yield _with_copies(waiting)
                    waiting, bucket, trie = [], row.bucket, Node()
                end = None if row.text is None else trie.insert(row.text, row.id)
                waiting.append((row.id, row.part, row.failed, row.size, end))
        yield _with_copies(waiting)

    judged = rows.mapInPandas(judge, "id long, part string, failed string, bucket int, text string, size long")
    dealt = judged.repartitionById(tasks, F.col("bucket") % tasks).sortWithinPartitions("bucket")
    return dealt.mapInPandas(compare, "id long, part string, failed string, n long")


def _with_copies(waiting: list[tuple]) -> pd.DataFrame:
    """Rows of one bucket, once its trie is complete."""
    rows = [(i, part, failed + "E" * (end is not None and i > end.low), n) for i, part, failed, n, end in waiting]
    return pd.DataFrame(rows, columns=["id", "part", "failed", "n"])


def every_order(failed: DataFrame) -> DataFrame:
    """Counts for each step of each order of the filters, from ``(part, failed, good, toxic, n)``."""
    orders = F.lit(["".join(order) for order in permutations(FILTERS)])
    steps = failed.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    own, before = F.substr("filter_order", F.col("step"), F.lit(1)), F.expr("translate(failed, left(filter_order, step - 1), '')")
    fails, still_there = F.contains("failed", own), before == F.col("failed")
    removed = fails & still_there

    def documents(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0))

    # A document that fails k filters is removed by each of them in every k-th order.
    share = F.col("n") * F.lit(factorial(len(FILTERS))) / F.length("failed")
    return steps.groupBy("part", "filter_order", "step").agg(
        documents(still_there & ~fails).alias("kept"),
        documents(removed).alias("removed"),
        documents(fails & ~still_there).alias("redundant"),
        documents(F.col("failed") == own).alias("unique_fails"),
        documents(removed & (F.col("good") == 1)).alias("good_lost"),
        documents(removed & (F.col("toxic") == 1)).alias("toxic_lost"),
        F.sum(F.when(fails, share).otherwise(0)).cast("long").alias("shapley"),
    )


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_col: str = "lang"
) -> DataFrame:
    """For each group of documents, each order of the filters and each step, what the step's filter does.

    ``kept`` documents remain after the step and ``removed`` ones go in it; ``redundant``
    ones fail its filter but went before, and ``unique_fails`` fail no other. ``good_lost``
    and ``toxic_lost`` count removed documents by their labels (the larger one of an id
    labelled twice). ``shapley`` sums what the filter removes over all orders. Documents
    without a group form the group of the empty name; each of repeated rows counts.
    """
    known = labels.select(F.col(id_col).cast("long").alias("id"), "quality", "toxic").where("id is not null")
    known = known.groupBy("id").agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    failed = failed_filters(docs, id_col, text_col, group_col).join(known, "id", "left")
    return every_order(failed.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n")))
