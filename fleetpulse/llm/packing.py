"""Packing of documents into training sequences as a cutting-stock problem.

Documents are cut into full sequences and one rest each. The rests, counted by length,
are the demand of a linear program whose columns are patterns of lengths that fill a
sequence; a knapsack finds the column that would improve it most, until none does. The
rounded patterns then tell every rest, by its rank among those of its length, where it goes.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path

LENGTH = 1024
#: Rests are counted by their length in steps of so many tokens.
STEP = 16
#: Parts that pieces of one length are dealt to when they are ranked.
PARTS = 256
#: Token that ends each document.
END = 0

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: Runs of blanks, as the pattern knows them, that may exceed what its search can step back over.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=1)
def tokenizer(path: str):
    """Byte-level BPE from a file of ranks, loaded once in each process."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def encode(bpe, text: str) -> list[int]:
    """Token ids of a whole text, however long its runs of blanks are."""
    try:
        return bpe.encode(text, allowed_special="all")
    except ValueError:
        if not LONG_BLANKS.search(text):
            raise
    ids, at = [], 0
    for run in LONG_BLANKS.finditer(text):
        # The last blank belongs to what follows, unless the text or a special token ends there.
        end = run.end() - (run.end() < len(text) and not text.startswith(SPECIAL, run.end()))
        ids += bpe.encode(text[at : run.start()], allowed_special="all")
        ids += bpe._encode_single_piece(text[run.start() : end])
        at = end
    return ids + bpe.encode(text[at:], allowed_special="all")


def best_patterns(demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows: pieces of size 1, 2, ...) and how often to use each, to place all pieces.

    ``demand[i]`` pieces have size ``i + 1``. The linear program is solved by column
    generation; its solution is rounded down and what is left is placed first-fit.
    """
    sizes = np.flatnonzero(demand) + 1
    need = demand[sizes - 1].astype(float)
    basis = np.diag((capacity // sizes).astype(float))
    amount = np.zeros(0)
    while len(sizes):
        inverse = np.linalg.inv(basis)
        amount, price = inverse @ need, inverse.sum(axis=0)
        value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(1, capacity + 1):
            fits = np.flatnonzero(sizes <= room)
            options = value[room - sizes[fits]] + price[fits]
            if len(fits) and options.max() > value[room - 1] + 1e-12:
                last[room], value[room] = fits[options.argmax()], options.max()
            else:
                value[room] = value[room - 1]
        if value[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(len(sizes)), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= sizes[last[room]]
        change = inverse @ column
        ratio = np.where(change > 1e-9, amount / np.maximum(change, 1e-9), np.inf)
        basis[:, ratio.argmin()] = column
    times = np.floor(np.maximum(amount, 0) + 1e-6).astype(np.int64)
    patterns = [c.astype(np.int64) for c in basis.T]
    left = need.astype(np.int64) - sum((p * t for p, t in zip(patterns, times, strict=True)), np.zeros(len(sizes), np.int64))
    for i in np.flatnonzero(left < 0):  # a solution may place more pieces than there are
        for k in np.flatnonzero([p[i] > 0 for p in patterns]):
            while left[i] < 0 and times[k]:
                times[k] -= 1
                left += patterns[k]
    rest: list[tuple[int, np.ndarray]] = []
    for i in reversed(range(len(sizes))):
        for _ in range(left[i]):
            k = next((k for k, (room, _) in enumerate(rest) if room >= sizes[i]), None)
            if k is None:
                k = len(rest)
                rest.append((capacity, np.zeros(len(sizes), np.int64)))
            rest[k][1][i] += 1
            rest[k] = (rest[k][0] - sizes[i], rest[k][1])
    rows = [(p, t) for p, t in zip(patterns, times, strict=True) if t] + [(p, 1) for _, p in rest]
    out = np.zeros((len(rows), len(demand)), np.int64)
    for row, (pattern, _) in enumerate(rows):
        out[row, sizes - 1] = pattern
    return out, np.array([t for _, t in rows], np.int64)


def cut_documents(docs: DataFrame, id_col: str, text_col: str, ranks: str, keep_ids: bool) -> DataFrame:
    """Tokenise whole texts and cut them into pieces of at most one sequence."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = tokenizer(ranks)
        for part in parts:
            rows = []
            for key, text in zip(part.id, part.text, strict=True):
                ids = np.append(np.asarray(encode(bpe, text), np.uint32), np.uint32(END)).astype("<u4")
                for start in range(0, len(ids), LENGTH):
                    piece = ids[start : start + LENGTH]
                    data = piece.tobytes()
                    rows.append((key, start, len(piece), zlib.crc32(data), len(ids), data if keep_ids else None))
            yield pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    return rows.mapInPandas(run, schema)


def pack(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None, keep_ids: bool = True
) -> DataFrame:
    """Place every token of every document in a sequence: one row for each piece.

    ``(id, start, length, ids_crc32, doc_tokens, ids, sequence_id, offset)``; ``ids`` holds
    little-endian 32-bit token ids, or null unless ``keep_ids``. ``ranks`` is the BPE
    rank file, by default the one in ``TOKENIZER_DIR``. Null and empty texts give one
    end token; repeated rows are packed each.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    cut_documents(docs, id_col, text_col, ranks, keep_ids).write.parquet(path)
    part = F.pmod(F.xxhash64("id", "start"), F.lit(PARTS))
    pieces = spark.read.parquet(path).withColumn("size", F.ceil(F.col("length") / STEP).cast("int")).withColumn("part", part)

    # One row for each length step and part: at most LENGTH / STEP * PARTS.
    groups = pieces.groupBy("size", "part").agg(F.count("*").alias("n")).toPandas().sort_values(["size", "part"])
    demand = np.bincount(groups["size"] - 1, weights=groups.n, minlength=LENGTH // STEP).astype(np.int64)
    before = {(s, p): int(n) for s, p, n in zip(groups["size"], groups.part, groups.groupby("size").n.cumsum() - groups.n, strict=True)}
    patterns, times = best_patterns(demand, LENGTH // STEP)
    first = np.concatenate(([0], np.cumsum(times)))[:-1]
    used = patterns * times[:, None]
    limits = np.cumsum(used, axis=0)

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rank = part["rank"].to_numpy() - 1 + np.array([before[k] for k in zip(part["size"], part.part, strict=True)], np.int64)
            sequence = np.zeros(len(part), np.int64)
            for size in part["size"].unique():
                own = (part["size"] == size).to_numpy()
                row = np.searchsorted(limits[:, size - 1], rank[own], side="right")
                inside = rank[own] - (limits[row, size - 1] - used[row, size - 1])
                sequence[own] = first[row] + inside // patterns[row, size - 1]
            yield part.drop(columns=["rank", "part"]).assign(sequence_id=sequence)

    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("size", "part").orderBy("id", "start", "ids_crc32")))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.drop("rank", "part").schema)
    placed = ranked.mapInPandas(place, f"{schema}, sequence_id long")
    order = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0))).select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "ids", "sequence_id", "offset"
    )
