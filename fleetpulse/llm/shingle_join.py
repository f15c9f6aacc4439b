"""Groups of near-duplicate texts: an exact Jaccard join on five-word shingles.

Shingles are hashed into groups, and a text becomes the vector of its counts in them. Two
texts share at most the sum of their smaller counts, so most pairs are dismissed without
looking at a shingle. Boxes around all texts of a corpus would overlap everywhere, so one
tree of boxes is built for each shingle that could betray a pair: texts that are similar
enough must share one of their rarest quarter. Pairs that survive are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from . import arrays
from .graph import block_pairs, brief_shuffles, connected_components, setting

WORDS = 5
#: Groups that shingles are counted in over the whole corpus, to tell the rare ones, and in each text.
LOAD_BITS, COUNT_BITS = 20, 8
#: Texts in a leaf of a tree, and in a block of a shingle that very many texts share.
LEAF, BLOCK = 16, 2000
#: Shingles that each text carries to tell pairs that another tree reports.
MARKS = 8
_SLICES = 64


def linked(shared, a, b):
    """Whether texts of ``a`` and ``b`` shingles that share so many have a Jaccard similarity of 3/4."""
    return 7 * shared >= 3 * (a + b)


def shingles(texts: list[str]) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text; a text of fewer words is one shingle."""
    for piece in arrays.chunks(texts):
        x = arrays.Texts(texts[piece], fold=True)
        words = x.words()
        at, keys = arrays.windows(words, x.doc, WORDS)
        ends = np.searchsorted(x.doc[at], np.arange(x.n + 1))
        limits = np.searchsorted(x.doc, np.arange(x.n + 1))
        for i in range(x.n):
            if ends[i] < ends[i + 1]:
                yield np.unique(keys[ends[i] : ends[i + 1]])
            else:
                few = words[limits[i] : limits[i + 1]]
                yield arrays.scramble((few * arrays.powers(len(few) + 1)[1:]).sum(keepdims=True)) if len(few) else few


def _batches(parts: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    for part in parts:
        texts = part.text.tolist()
        for piece in arrays.chunks(texts):
            yield part.iloc[piece], list(shingles(texts[piece]))


def corpus_loads(rows: DataFrame) -> np.ndarray:
    """Shingles of the whole corpus in each of ``2 ** LOAD_BITS`` groups; 8 MB however large it is."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << LOAD_BITS, np.int64)
        for _, sets in _batches(parts):
            if sets:
                total += np.bincount((np.concatenate(sets) >> np.uint64(64 - LOAD_BITS)).astype(np.int64), minlength=len(total))
        yield pd.DataFrame({"slice": range(_SLICES), "loads": [x.tobytes() for x in np.split(total, _SLICES)]})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in part.loads)
        return pd.DataFrame({"slice": part.slice[:1], "loads": [total.tobytes()]})

    sums = rows.mapInPandas(count, "slice int, loads binary").groupBy("slice").applyInPandas(add, "slice int, loads binary")
    parts = sums.toPandas().sort_values("slice").loads
    return np.frombuffer(b"".join(parts), np.int64) if len(parts) else np.zeros(1 << LOAD_BITS, np.int64)


def signatures(rows: DataFrame, loads: np.ndarray) -> DataFrame:
    """``(id, n, key, counts, rare)``: set size, hash of the set, group counts, and its rarest shingles.

    One more than a quarter of a set is enough: without those, too few are left to share.
    """

    def sign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, sets in _batches(parts):
            out = []
            for keys in sets:
                n = len(keys)
                order = np.lexsort((keys, loads[(keys >> np.uint64(64 - LOAD_BITS)).astype(np.int64)]))
                rare = keys[order[: n - -(-3 * n // 4) + 1]] if n else keys
                counts = np.bincount((keys & np.uint64((1 << COUNT_BITS) - 1)).astype(np.int64), minlength=1 << COUNT_BITS)
                total = int(arrays.scramble(keys).sum(dtype=np.uint64).astype(np.int64)) if n else 0
                out.append((n, total, counts.astype("<u2" if n < 1 << 16 else "<u4").tobytes(), rare.view(np.int64)))
            yield pd.concat([part[["id"]], pd.DataFrame(out, columns=["n", "key", "counts", "rare"], index=part.index)], axis=1)

    return rows.mapInPandas(sign, f"id {_type(rows)}, n int, key long, counts binary, rare array<long>")


def _type(rows: DataFrame) -> str:
    return rows.schema["id"].dataType.simpleString()


def _points(counts: pd.Series) -> np.ndarray:
    """Count vectors as a matrix; those of very long texts are stored in wider numbers."""
    narrow = 2 << COUNT_BITS
    return np.stack([np.frombuffer(c, "<u2" if len(c) == narrow else "<u4").astype(np.int32) for c in counts])


def _packed(keys: np.ndarray) -> bytes:
    """The upper 48 bits of each hash, enough to compare two texts."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8")[:, 0]


def verify(pairs: DataFrame, signed: DataFrame, rows: DataFrame) -> DataFrame:
    """The distinct pairs ``(a, b)`` that are similar: by the bound on counts, then by their shingles."""
    spark = rows.sparkSession
    kind = _type(rows)

    def bounded(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                x, y = _points(part.x), _points(part.y)
                good = linked(np.minimum(x, y).sum(axis=1), x.sum(axis=1), y.sum(axis=1))
                yield part.loc[good, ["a", "b"]]

    path = scratch_path(spark, "pairs")
    x, y = (signed.select(F.col("id").alias(a), F.col("counts").alias(c)) for a, c in (("a", "x"), ("b", "y")))
    pairs = pairs.distinct().join(x, "a").join(y, "b")
    pairs.mapInPandas(bounded, f"a {kind}, b {kind}").write.parquet(path)
    pairs = spark.read.parquet(path)
    if pairs.isEmpty():
        return pairs

    # One bit for each text that is needed: at most a megabyte, and a superset if the corpus is huge.
    # The bitmap functions number bits from 1.
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).select((F.pmod(F.xxhash64("id"), F.lit(1 << 23)) + 1).alias("bit"))
    bits = ids.groupBy(F.bitmap_bucket_number("bit").alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    needed = np.zeros(1 << 23, bool)
    for k, part in bits.collect():
        part = np.unpackbits(np.frombuffer(part, np.uint8), bitorder="little")
        at = (k - 1) * len(part)
        needed[at : at + len(part)] |= part.astype(bool)
    needed = np.packbits(needed)

    @F.pandas_udf("boolean")
    def is_needed(bit: pd.Series) -> pd.Series:
        bit = bit.to_numpy()
        return pd.Series((needed[bit >> 3] >> (7 - (bit & 7)) & 1).astype(bool))

    def sets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part[["id"]].assign(keys=[_packed(k) for k in shingles(part.text.tolist())])

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            good = []
            for x, y in zip(part.x, part.y, strict=True):
                x, y = _unpacked(x), _unpacked(y)
                both = np.sort(np.concatenate((x, y)))
                good.append(linked(int((both[1:] == both[:-1]).sum()), len(x), len(y)))
            yield part.loc[np.array(good, bool), ["a", "b"]]

    bit = F.coalesce(F.pmod(F.xxhash64("id"), F.lit(1 << 23)), F.lit(0))
    found = rows.where("id is not null").where(is_needed(bit)).mapInPandas(sets, f"id {kind}, keys binary")
    found.write.parquet(f"{path}-sets")
    found = spark.read.parquet(f"{path}-sets")
    x, y = (found.select(F.col("id").alias(a), F.col("keys").alias(c)) for a, c in (("a", "x"), ("b", "y")))
    return pairs.join(x, "a").join(y, "b").mapInPandas(compare, f"a {kind}, b {kind}").checkpoint()


def tree_pairs(
    ids: np.ndarray, group: np.ndarray, points: np.ndarray, cross: np.ndarray | None, marks: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points in different groups whose counts allow a link, through a tree of boxes.

    Texts are packed into leaves by size. A box bounds its texts' counts from above and their
    sizes from below, which bounds what two leaves may share. ``cross`` tells two sides
    of which only mixed pairs count. Pairs with a common mark below ``limit`` are left out,
    as the tree of that shingle reports them.
    """
    order = np.argsort(points.sum(axis=1), kind="stable")
    ids, group, points, marks = ids[order], group[order], points[order], marks[order]
    cross = None if cross is None else cross[order]
    size = points.sum(axis=1)
    starts = np.arange(0, len(ids), LEAF)
    top, low = np.maximum.reduceat(points, starts), np.minimum.reduceat(size, starts)
    out_a, out_b = [], []
    for i, start in enumerate(starts):
        shared = np.minimum(top[i], top[i:]).sum(axis=1)
        own = slice(start, start + LEAF)
        for j in i + np.flatnonzero(linked(shared, low[i], low[i:])):
            other = slice(starts[j], starts[j] + LEAF)
            both = np.minimum(points[own][:, None], points[other][None]).sum(axis=2)
            good = linked(both, size[own][:, None], size[other]) & (group[own][:, None] != group[other])
            if cross is not None:
                good &= cross[own][:, None] != cross[other]
            a, b = np.nonzero(np.triu(good) if i == j else good)
            told = (marks[own][a][:, :, None] == marks[other][b][:, None]) & (marks[own][a] < limit)[:, :, None]
            a, b = (x[~told.any(axis=(1, 2))] for x in (a, b))
            out_a.append(ids[own][a])
            out_b.append(ids[other][b])
    return np.concatenate(out_a or [ids[:0]]), np.concatenate(out_b or [ids[:0]])


def _missing_pairs(shared: DataFrame, found: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs that share a rare shingle but are not yet in one component, as far as their counts allow."""
    kind = _type(signed)
    open_ = shared.select("shingle", "id").join(found, "id", "left")
    open_ = open_.select("shingle", "id", F.coalesce("component", "id").alias("component"))
    # Two texts alone were compared before. The shingles of one passage are mostly held by the
    # same texts; one of them is enough to find all their pairs.
    span = [F.count("*").alias("texts"), F.min("component").alias("x"), F.max("component").alias("y")]
    held_by = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"held{i}") for i in (1, 2)]
    split = open_.groupBy("shingle").agg(*span, *held_by).where("texts > 2 and x < y")
    split = split.groupBy("texts", "held1", "held2").agg(F.min("shingle").alias("shingle")).select("shingle")
    # Read several times below. Stored, it also keeps the plan small, which the driver would hold in full.
    path = scratch_path(signed.sparkSession, "open")
    open_.join(split, "shingle").write.parquet(path)
    open_ = signed.sparkSession.read.parquet(path)
    # The smallest of a text's shingles tell, where they agree, that a pair is reported already.
    marks = F.concat(F.sort_array(F.collect_set("shingle")), F.array_repeat(F.lit(2**63 - 1), MARKS))
    marks = open_.groupBy("id").agg(F.slice(marks, 1, MARKS).alias("marks"))
    blocks = block_pairs(open_, ["shingle"], "id", BLOCK).join(signed.select("id", "counts").join(marks, "id"), "id")
    keys = ["shingle", "i", "j"]
    blocks = blocks.repartition(*keys).sortWithinPartitions(*keys)

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for part in _with_end(parts):
            last = part is None
            part = rest if last else part if rest is None else pd.concat([rest, part], ignore_index=True)
            if part is None or not len(part):
                continue
            key = part[keys].to_numpy()
            edges = np.concatenate(([0], np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1, [len(part)]))
            # The last group may go on in the next batch.
            done = edges if last else edges[:-1]
            rest = None if last else part.iloc[edges[-2] :]
            ids, group = part.id.to_numpy(), part.component.to_numpy()
            side = (part.own == part.i).to_numpy()
            points, marks = _points(part.counts), np.stack(part.marks.tolist())
            a, b = [ids[:0]], [ids[:0]]
            for s, e in zip(done[:-1], done[1:], strict=True):
                mixed = None if key[s][1] == key[s][2] else side[s:e]
                x, y = tree_pairs(ids[s:e], group[s:e], points[s:e], mixed, marks[s:e], key[s][0])
                a.append(x)
                b.append(y)
            a, b = np.concatenate(a), np.concatenate(b)
            yield pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)}).drop_duplicates()

    return blocks.mapInPandas(search, f"a {kind}, b {kind}")


def _with_end(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from parts
    yield None


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of texts linked by a Jaccard similarity of 3/4 or more: ``(id, n_shingles, component_id)``.

    Every row is returned, with the smallest id that its text reaches by links. Texts
    without words link with nothing, texts of fewer than five words only with equal
    ones. Ids must be numbers; rows without one stand alone, and rows that share one
    count as one text.
    """
    # Rows hold whole texts or their shingles, so tasks take few of them at once.
    with brief_shuffles(docs.sparkSession), setting(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", "1000", "10000"):
        return _similar_texts(docs, id_col, text_col)


def _similar_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    path = scratch_path(spark, "shingles")
    signatures(rows, corpus_loads(rows)).write.parquet(f"{path}/signed")
    signed = spark.read.parquet(f"{path}/signed")

    # Of equal sets one text stands for all: the smallest id.
    filled = signed.where("n > 0 and id is not null")
    first = filled.groupBy("key", "n").agg(F.min("id").alias("id"))
    single = filled.select("id", "key", "n", "counts").join(first, ["key", "n", "id"], "left_semi").dropDuplicates(["id", "key"])

    # The only shuffle of all rare shingles; most belong to one text and end here.
    same = Window.partitionBy("shingle")
    postings = filled.select("key", F.explode("rare").alias("shingle"))
    postings = postings.withColumn("low", F.min("key").over(same)).withColumn("high", F.max("key").over(same))
    postings = postings.where("low < high").select("shingle", "key").distinct()
    postings.join(first, "key").select("shingle", "id", "n").write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")

    # The texts of a shingle are first compared with the one that shares most of its own
    # rare shingles, likely the original of its copies; the others only where links are missing.
    central = shared.groupBy("id").agg((F.count("*") / F.first("n")).alias("central"))
    hub = F.max(F.struct("central", F.xxhash64("id"), "id", "n")).alias("hub")
    leads = shared.join(central, "id").groupBy("shingle").agg(hub)
    close = 4 * F.least("n", "hub.n") >= 3 * F.greatest("n", "hub.n")
    pairs = shared.join(leads, "shingle").where(close & (F.col("id") != F.col("hub.id")))
    pairs = pairs.select(F.greatest("hub.id", "id").alias("a"), F.least("hub.id", "id").alias("b"))
    links = verify(pairs, single, rows)
    found = connected_components(links)
    missing = verify(_missing_pairs(shared, found, single), single, rows)
    if not missing.isEmpty():
        # A text's link to its component stands for all its links so far.
        found = connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionAll(missing))

    groups = first.join(found, "id", "left").select("key", "n", F.coalesce("component", "id").alias("component"))
    return signed.select("id", "n", "key").join(groups, ["key", "n"], "left").select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), _component().alias("component_id")
    )


def _component() -> Column:
    return F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs``, in its own columns, for each group: one that carries its smallest id.

    Rows without an id take part and come last in their group. Texts without words link
    with nothing; they stay, once for each id, and all of them without one.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "repeated")
    row_key = "_row_key"
    while row_key in docs.columns:
        row_key = f"_{row_key}"
    # Rows of equal id and text share a key, and any of them may stand for all.
    rows = docs.withColumn(row_key, F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))))
    same = rows.where(F.col(id_col).isNotNull() | F.col(text_col).rlike(r"[^\x20\x09-\x0D]")).groupBy(row_key)
    same.agg(F.count("*").alias("n")).where("n > 1").select(row_key).write.parquet(path)
    repeated = spark.read.parquet(path)
    if not repeated.isEmpty():
        # Only texts of repeated rows are moved.
        single = rows.join(repeated, row_key, "left_semi").dropDuplicates([row_key]).select(*rows.columns)
        rows = rows.join(repeated, row_key, "left_anti").select(*rows.columns).unionAll(single)

    groups = similar_texts(rows, row_key, text_col).where("n_shingles > 0").select(row_key, "component_id")
    path = scratch_path(spark, "members")
    groups.join(rows.select(row_key, F.col(id_col).alias("id")), row_key).write.parquet(path)
    members = spark.read.parquet(path)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", row_key)).alias("first"))
    gone = members.select(row_key).join(first.select(f"first.{row_key}"), row_key, "left_anti")
    return rows.join(gone, row_key, "left_anti").select(*docs.columns)
