"""Token ids of whole texts by byte-level BPE, and the bytes that ids stand for.

The tokenizer comes from a file of ranks. Texts too long for one call are cut where no
match of the split pattern can reach across, so their ids are those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .packing import SPLIT

#: Characters given to the tokenizer at once, unless a single match is longer.
PIECE = 50_000
#: Rows handed on together, so that a task holds the ids of few texts at once.
ROWS = 200

_BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No match goes on from another character into a blank.
_EDGE = re.compile(f"(?<=[^{_BLANK}])[{_BLANK}]")
# A run of blanks is one match, less its last blank if a word follows. The tokenizer's own
# search steps back through such a run and gives up on very long ones.
_LONG_RUN = re.compile(f"[{_BLANK}]{{10000,}}(?![^{_BLANK}])")


class ByteBpe:
    """Encoder and decoder for one file of ranks."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; names of special tokens are ordinary text."""
        if len(text) <= PIECE:
            return np.array(self.words.encode_ordinary(text), "<u4")
        ids, at = [], 0
        for run in _LONG_RUN.finditer(text):
            ids += self._pieces(text, at, run.start())
            ids.append(np.array(self.blanks.encode_ordinary(run[0]), "<u4"))
            at = run.end()
        return np.concatenate([*ids, *self._pieces(text, at, len(text))])

    def _pieces(self, text: str, at: int, end: int) -> list[np.ndarray]:
        ids = []
        while at < end:
            edge = _EDGE.search(text, at + PIECE, end)
            stop = edge.start() if edge else end
            ids.append(np.array(self.words.encode_ordinary(text[at:stop]), "<u4"))
            at = stop
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of any ids, also where they begin or end inside a character."""
        return self.words.decode_bytes(ids.tolist())


@lru_cache(maxsize=2)
def _loaded(path: str) -> ByteBpe:
    return ByteBpe(path)


def _ranks(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None, decoded: bool = False
) -> DataFrame:
    """``(id, n_tokens, ids)`` for each row, ``ids`` as little-endian unsigned 32-bit numbers.

    Null and empty texts have no ids; repeated rows are encoded each. ``ranks`` is the file
    of ranks on every machine, by default the one in ``TOKENIZER_DIR``. With ``decoded``
    the bytes that the ids stand for are added, to prove that nothing was lost.
    """
    path = _ranks(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(path)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                some = batch.slice(start, ROWS)
                coded = [bpe.encode(text.as_py()) for text in some["text"]]
                out = {id_col: some[id_col], "n_tokens": pa.array(map(len, coded), pa.int64()), "ids": pa.array((c.tobytes() for c in coded), pa.binary())}
                if decoded:
                    out["decoded"] = pa.array(map(bpe.decode, coded), pa.binary())
                yield pa.RecordBatch.from_pydict(out)

    rows = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, n_tokens long, ids binary" + ", decoded binary" * decoded)


def decode_texts(coded: DataFrame, ids_col: str = "ids", ranks: str | None = None) -> DataFrame:
    """``coded`` with a column ``decoded``: the bytes that the ids stand for; none for null."""
    path = _ranks(ranks)

    def run(coded: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _loaded(path)
        for part in coded:
            yield pd.Series([bpe.decode(np.frombuffer(ids or b"", "<u4")) for ids in part], dtype=object)

    return coded.withColumn("decoded", F.pandas_udf(run, "binary")(F.col(ids_col)))
