"""Near-duplicate embeddings, compared within the cells of a spherical k-means clustering.

Every vector belongs to the cell of its nearest centre and also visits each later cell
that a vector within the threshold of it could belong to, so no pair is missed at a
border. Cells are compared in blocks by matrix products; a block reports counts and a
spanning tree of its links, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import block_pairs, connected_components

THRESHOLD = 0.98
#: Vectors for each cell, cells at most, and vectors that the centres are learned from at most.
CELL, MAX_CELLS, SAMPLE = 10_000, 4096, 20_000
BLOCK = 1000


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors in double precision at length 1."""
    vectors = vectors.astype(np.float64)
    scale = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / scale
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def centres(sample: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means: unit centres that maximise the cosine to their vectors."""
    rng = np.random.default_rng(0)
    chosen = sample[rng.choice(len(sample), min(k, len(sample)), replace=False)]
    for _ in range(rounds):
        near = (sample @ chosen.T).argmax(axis=1)
        sums = np.zeros_like(chosen)
        np.add.at(sums, near, sample)
        length = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        chosen = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), chosen)
    return chosen


def visits(vectors: np.ndarray, cells: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(vector, cell, home)``: each vector's own cell, and the later ones that it must visit.

    If a close vector lies in another cell, the plane between the two centres passes
    between the vectors, so this one is no further from the plane than from that vector.
    """
    near = vectors @ cells.T
    home = near.argmax(axis=1)
    reach = np.sqrt(2 - 2 * threshold) + 1e-9
    apart = np.sqrt(np.maximum(2 - 2 * cells @ cells.T, 0))
    gap = near[np.arange(len(vectors)), home][:, None] - near
    go = (gap <= reach * apart[home] + 1e-12) & (np.arange(len(cells)) > home[:, None])
    vector, cell = np.nonzero(go)
    own = np.arange(len(vectors))
    return np.concatenate((own, vector)), np.concatenate((home, cell)), np.repeat([True, False], (len(own), len(vector)))


def spanning(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of a link matrix, the smallest id that each can reach."""
    top = np.iinfo(np.int64).max
    a, b = left.copy(), right.copy()
    while True:
        c = np.minimum(b, np.where(links, a[:, None], top).min(axis=0, initial=top))
        d = np.minimum(a, np.where(links, c[None, :], top).min(axis=1, initial=top))
        if (c == b).all() and (d == a).all():
            return a, b
        a, b = d, c


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label", threshold: float = THRESHOLD
) -> DataFrame:
    """Links between vectors of one group at a cosine of ``threshold`` or more.

    ``(id, n_links, component_id, kept)`` for every row: rows of other ids linked directly, the
    smallest id reachable by links, and whether it is the vector's own. Null and zero
    vectors, those with null or non-finite parts, and rows without a group or id link with
    nothing. Vectors of different length never link, nor do rows that share an id.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.withColumn("mark", F.xxhash64("label", "v"))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    good = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull()).where(fine).withColumn("width", F.size("v"))
    counts = {w: n for w, n in good.groupBy("width").agg(F.count("*")).orderBy(F.desc("count(1)")).limit(64).collect()}
    sample = good.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("width", "v").toPandas()
    cells = {}
    for width, part in sample.groupby("width"):
        k = min(MAX_CELLS, -(-counts.get(width, 1) // CELL))
        cells[width] = centres(unit(np.stack(part.v.to_list())), k)

    def assign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for width, own in part.groupby("width"):
                data = np.stack(own.v.to_list()).astype(np.float64)
                row, cell, home = visits(unit(data), cells.get(width, np.eye(1, width)), threshold)
                out = own[["id", "label", "width", "mark"]].iloc[row]
                yield out.assign(cell=cell, home=home, v=[data[i].tobytes() for i in row])

    label = good.schema["label"].dataType.simpleString()
    placed = good.mapInPandas(assign, f"id long, label {label}, width int, mark long, cell int, home boolean, v binary")
    key = ["label", "width", "cell"]
    blocks = block_pairs(placed, key, "id", BLOCK)

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        data = unit(np.frombuffer(b"".join(part.v), np.float64).reshape(len(part), -1))
        ids, home, mark = part.id.to_numpy(), part.home.to_numpy(), part.mark.to_numpy()
        same = part.i.iloc[0] == part.j.iloc[0]
        left = np.ones(len(part), bool) if same else (part.own == part.i).to_numpy()
        right = left if same else ~left
        links = data[left] @ data[right].T >= threshold
        links &= (home[left][:, None] | home[right]) & (ids[left][:, None] != ids[right])
        a, b = spanning(links, ids[left], ids[right])
        out = pd.DataFrame({"id": ids[left], "mark": mark[left], "n": links.sum(axis=1), "root": a})
        if not same:
            out = pd.concat([out, pd.DataFrame({"id": ids[right], "mark": mark[right], "n": links.sum(axis=0), "root": b})])
        return out[out.n > 0]

    found = blocks.groupBy(*key, "i", "j").applyInPandas(compare, "id long, mark long, n long, root long").checkpoint()
    # Equal rows each report the same links, so their sum counts every link once for each of them.
    row = ["id", "mark"]
    copies = good.groupBy(*row).agg(F.count("*").alias("copies")).where("copies > 1")
    links = found.groupBy(*row).agg(F.sum("n").alias("n_links")).join(copies, row, "left")
    links = links.select(*row, F.expr("n_links div coalesce(copies, 1)").alias("n_links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    component = F.coalesce("component", "id")
    return rows.select(*row).join(links, row, "left").join(groups, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
