"""Document classifier on learned subword embeddings.

A document is the average of the vectors of its words and of the character n-grams in
them, each found by hash, and a softmax layer turns that average into class
probabilities. Both are learned together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import arrays
from .labelled import held_out, training_rows

#: Labelled documents to learn from at most; more make no measurable difference.
MAX_TRAINING_ROWS = 4000
BUCKET_BITS = 16
GRAM_LENGTHS = (3, 4)
#: The bucket of a word that repeats the one before it, whichever word it is.
REPEAT_BUCKET = 0
DIMENSIONS = 8
EPOCHS = 8
LEARNING_RATE = 2.0
#: A score from here up predicts label 1.
THRESHOLD = 0.3


def features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words, repeats of the word before, then each n-gram length: their texts and buckets."""
    x = arrays.Texts(texts)
    shift = np.uint64(64 - BUCKET_BITS)
    words = x.words()
    yield x.doc, (words >> shift).astype(np.int64)
    again = x.doc[1:][(words[1:] == words[:-1]) & (x.doc[1:] == x.doc[:-1])]
    yield again, np.full(len(again), REPEAT_BUCKET)
    for n in GRAM_LENGTHS:
        at, keys = arrays.grams(x, n)
        yield x.owner(at), (keys >> shift).astype(np.int64)


@dataclass
class Model:
    """Trained classifier: what each bucket adds to the log-odds of label 1, and the intercept."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text; a text without words gets the intercept's."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for doc, bucket in features(texts):
            total += np.bincount(doc, weights=self.weights[bucket], minlength=len(texts))
            count += np.bincount(doc, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(count, 1), -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> Model:
    """Learn from ``(buckets, shares, label)`` of each document; without rows every score is 0.5."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    steps, done = max(1, EPOCHS * len(rows)), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            buckets, shares, label = rows[i]
            rate = LEARNING_RATE * (1 - done / steps)
            mean = shares @ vectors[buckets]
            logits = mean @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            vectors[buckets] -= rate * shares[:, None] * (layer @ error)
            layer -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            done += 1
    return Model(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fit the classifier on a bounded sample of labelled documents that are not held out."""

    def bags(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part.text.tolist()
            for piece in arrays.chunks(texts):
                docs_, buckets = map(np.concatenate, zip(*features(texts[piece]), strict=True))
                keys, counts = np.unique((docs_ << BUCKET_BITS) | buckets, return_counts=True)
                ends = np.searchsorted(keys >> BUCKET_BITS, np.arange(piece.stop - piece.start + 1))
                keys = (keys & ((1 << BUCKET_BITS) - 1)).astype(np.uint16)
                spans = list(zip(ends[:-1], ends[1:], strict=True))
                yield part.iloc[piece][["id", "label"]].assign(
                    buckets=[keys[a:b].tobytes() for a, b in spans],
                    counts=[counts[a:b].astype(np.float32).tobytes() for a, b in spans],
                )

    sample = training_rows(docs, labels, label, MAX_TRAINING_ROWS, id_col, text_col)
    id_type = sample.schema["id"].dataType.simpleString()
    rows = []
    for row in sample.mapInPandas(bags, f"id {id_type}, label int, buckets binary, counts binary").toPandas().sort_values("id").itertuples():
        counts = np.frombuffer(row.counts, np.float32)
        if len(counts):
            rows.append((np.frombuffer(row.buckets, np.uint16), counts / counts.sum(), int(row.label > 0)))
    return fit(rows)


def scorer(docs: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str) -> Column:
    """Train on the labelled documents and return the score of ``text_col`` as a column."""
    model = train(docs, labels, label, id_col, text_col)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            texts = part.tolist()
            yield pd.Series(np.concatenate([np.zeros(0), *[model.score(texts[piece]) for piece in arrays.chunks(texts)]]))

    return score(F.coalesce(F.col(text_col), F.lit("")))


def classify(
    docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every whole text: ``(id, held_out, score, predicted)``.

    Only the text decides a score. Null and empty texts score as the intercept alone;
    without usable labels every score is 0.5; repeated rows are scored each.
    """
    scored = docs.select(id_col, scorer(docs, labels, label, id_col, text_col).alias("score"))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(id_col, held_out(id_col).alias("held_out"), "score", predicted)


def keep_good(
    docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, in their own columns, that :func:`classify` predicts to be of label 1."""
    return docs.where(scorer(docs, labels, label, id_col, text_col) >= THRESHOLD)
