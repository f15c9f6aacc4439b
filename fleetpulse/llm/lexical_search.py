"""The best texts of a corpus for each of a set of queries, by weighted words, exactly.

A text's impacts, what each of its words would add to a score, are folded into a short
vector of maxima by the hash of the word. Looking up a query's words there bounds the
text's score from above, for all queries of a batch at once. Only texts whose bound still
reaches the scores found so far are scored exactly, those with the highest bounds first.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .ids import LAST, id_or_last, id_or_null

TOP = 20
#: Maxima kept of each text, and texts whose maxima are in memory at once.
WIDTH, TEXTS = 1024, 2000
#: Queries searched in one pass over the corpus; this bounds what each task gets to know of them.
QUERIES = 1000
#: Parts that a query's candidates are first ranked in, so that many tasks share them.
PARTS = 64

#: Bytes of words: ASCII letters, lower-cased, digits, and all of other characters. The rest separates.
_WORD_BYTES = bytes(i + 32 if 65 <= i <= 90 else i if i >= 128 or chr(i).isalnum() else 32 for i in range(256))


def words(text: str) -> list[bytes]:
    """Words of a text: longest runs of ASCII letters and digits and of all characters beyond ASCII."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def count_words(rows: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(id, n, word, times)``: words in each text, and which of the vocabulary it holds how often."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for text in part.text:
                found = words(text)
                held = Counter(map(vocabulary.get, found))
                held.pop(None, None)
                out.append((len(found), np.fromiter(held, np.int32, len(held)), np.fromiter(held.values(), np.int64, len(held))))
            yield pd.concat([part[["id"]], pd.DataFrame(out, columns=["n", "word", "times"], index=part.index)], axis=1)

    return rows.mapInPandas(count, "id long, n long, word array<int>, times array<long>")


class Ranking:
    """The best texts so far for each query of a batch."""

    def __init__(self, queries: list[Counter], weights: np.ndarray, buckets: np.ndarray):
        """``queries`` count the numbers of their words, which ``weights`` and ``buckets`` are indexed by."""
        self.words = [(np.fromiter(q, np.int64, len(q)), np.fromiter(q.values(), np.int64, len(q))) for q in queries]
        self.weights, self.buckets = weights, buckets
        self.lookups = np.zeros((len(queries), WIDTH))
        for row, (word, times) in zip(self.lookups, self.words, strict=True):
            np.add.at(row, buckets[word], times)
        self.scores = np.zeros((len(queries), TOP), np.int64)
        self.ids = np.full((len(queries), TOP), LAST)

    def add(self, ids: np.ndarray, length: np.ndarray, held: np.ndarray, word: np.ndarray, times: np.ndarray) -> None:
        """Rank texts that hold so many distinct words each, listed end to end; ``length`` is their length norm."""
        text = np.repeat(np.arange(len(ids)), held)
        impact = self.weights[word] * (10**9 * times // (1000 * times + 12 * length[text]))
        sketch = np.zeros((len(ids), WIDTH))
        np.maximum.at(sketch, (text, self.buckets[word]), impact)
        bounds = self.lookups @ sketch.T
        ends = np.cumsum(held)
        for i in np.flatnonzero(bounds.max(axis=1) >= np.maximum(self.scores[:, -1], 1)):
            wanted = np.zeros(len(self.weights), np.int64)
            wanted[self.words[i][0]] = self.words[i][1]
            near = np.flatnonzero(bounds[i] >= max(self.scores[i, -1], 1))
            near = near[np.argsort(-bounds[i, near], kind="stable")]
            for start in range(0, len(near), TOP):
                some = near[start : start + TOP]
                if bounds[i, some[0]] < self.scores[i, -1]:
                    break
                exact = [(impact[e - h : e] * wanted[word[e - h : e]]).sum() for e, h in zip(ends[some], held[some], strict=True)]
                scores, named = np.append(self.scores[i], exact), np.append(self.ids[i], ids[some])
                best = np.lexsort((named, -scores))[:TOP]
                self.scores[i], self.ids[i] = scores[best], named[best]


def _search(rows: DataFrame, queries: list[Row]) -> DataFrame:
    """Best texts of one batch of queries: ``(query, id, score)`` with the number of the query in the batch."""
    spark = rows.sparkSession
    vocabulary: dict[bytes, int] = {}
    asked = [Counter(vocabulary.setdefault(w, len(vocabulary)) for w in words(q.text)) for q in queries]
    path = scratch_path(spark, "words")
    count_words(rows, vocabulary).write.parquet(path)
    counted = spark.read.parquet(path)

    texts, total = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = np.zeros(len(vocabulary), np.int64)
    for word, n in counted.select(F.explode("word").alias("word")).groupBy("word").count().collect():
        held_by[word] = n
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)
    buckets = np.array([zlib.crc32(w) % WIDTH for w in vocabulary], np.int64)

    def best(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranking = Ranking(asked, weights, buckets)
        for part in parts:
            for start in range(0, len(part), TEXTS):
                some = part.iloc[start : start + TEXTS]
                held = some.word.str.len().to_numpy(np.int64)
                length = 75 + 25 * some.n.to_numpy() * texts // total
                ranking.add(some.id.to_numpy(), length, held, np.concatenate(some.word.tolist()), np.concatenate(some.times.tolist()))
        query, place = np.nonzero(ranking.scores)
        yield pd.DataFrame({"query": query, "id": ranking.ids[query, place], "score": ranking.scores[query, place]})

    return counted.where("size(word) > 0").mapInPandas(best, "query int, id long, score long")


def _highest(found: DataFrame, keys: list[str]) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)


def search(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The 20 texts of ``docs`` with the highest scores above 0 for each query: ``(query, rank, id, score)``.

    A rare word counts more than a common one, its repeats add less and less, and long
    texts count less. Texts of equal score come by ascending id; ids are whole numbers,
    and texts without one come last. Null texts have no words. Repeated rows are ranked
    each. Repeated queries count once; different texts under one query id are ranked each.
    Queries are read in batches, each of which passes over the corpus once.
    """
    spark = docs.sparkSession
    rows = docs.select(id_or_last(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    asked = queries.select(F.col(query_col).alias("query"), F.col(query_text).alias("text")).where("text is not null").distinct()
    kind, results, batch = asked.schema["query"].dataType.simpleString(), [], []

    def finish() -> None:
        names = spark.createDataFrame([(i, q.query) for i, q in enumerate(batch)], f"query int, name {kind}")
        found = _search(rows, batch).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
        found = _highest(_highest(found, ["query", "part"]), ["query"])
        results.append(found.join(F.broadcast(names), "query").select(F.col("name").alias(query_col), "rank", id_or_null("id").alias(id_col), "score"))
        batch.clear()

    for query in asked.toLocalIterator():
        batch.append(query)
        if len(batch) == QUERIES:
            finish()
    if batch or not results:
        finish()
    return reduce(DataFrame.unionAll, results)
