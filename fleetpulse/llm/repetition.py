"""Quality rules on repetition: how much of a text lies in n-grams and lines that it repeats."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import arrays

#: Largest share of a text's word characters in later copies of an n-gram, by n in words.
REPEATED_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's word characters in lines that equal an earlier line.
LINE_SHARE = 0.20
#: Markup symbols, and the most of them for each word.
SYMBOLS = "#*$%&|<>"
SYMBOLS_PER_WORD = 0.1
MIN_WORDS = 10
#: Largest percentage of words in five-word windows that a text holds twice or more.
REPEATED_WORDS_PERCENT = 20

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "line_share double, ngram_share double, base_failed boolean, kept boolean"
)


def measure(texts: list[str], shares: Mapping[int, float] = REPEATED_SHARE) -> pd.DataFrame:
    """Repetition measures and verdict of each text.

    ``ngram_share`` is the largest ratio, over the n-gram lengths, of repeated share to
    its limit; above 1 the text is rejected. Longer n-grams can repeat only where a
    shorter one does, so only those places are hashed again.
    """
    x = arrays.Texts(texts)
    per = x.per_text
    size, words = x.end - x.start, x.words()
    n_words, chars = per(x.doc), per(x.doc, size)
    symbol = np.isin(x.codes, np.frombuffer(SYMBOLS.encode("utf-32-le"), np.uint32))

    breaks = np.flatnonzero(x.codes == 10)
    lines = np.concatenate(([0], breaks[:-1] + 1))
    filled = np.add.reduceat(~x.space, lines, dtype=np.int64) if len(x.codes) else np.zeros(0, np.int64)
    hashes = x.hashes(lines, x.codes != 10)[filled > 0]
    lines, filled = x.owner(lines[filled > 0]), filled[filled > 0]
    _, copied = arrays.repeats(hashes, lines)
    floor = np.maximum(chars, 1)
    line_share = per(lines, filled * copied) / floor

    at, worst, repeated = None, np.zeros(x.n), np.zeros(x.n, np.int64)
    for n, limit in sorted(shares.items()):
        at, keys = arrays.windows(words, x.doc, n, at)
        twice, later = arrays.repeats(keys, x.doc[at])
        if n == min(shares):
            repeated = per(x.doc, arrays.covered(at[twice], n, len(words)))
        share = per(x.doc, size * arrays.covered(at[later], n, len(words))) / floor
        worst, at = np.maximum(worst, share / limit), at[twice]

    failed = (n_words < MIN_WORDS) | (100 * repeated > REPEATED_WORDS_PERCENT * n_words)
    n_symbols = per(x.owner(np.flatnonzero(symbol)))
    good = (worst <= 1) & (line_share <= LINE_SHARE) & (n_symbols <= SYMBOLS_PER_WORD * n_words)
    return pd.DataFrame(
        {
            "n_words": n_words,
            "word_chars": chars.astype(np.int64),
            "n_symbols": n_symbols,
            "n_dup_lines": per(lines, copied).astype(np.int64),
            "n_repeat_words": repeated.astype(np.int64),
            "line_share": line_share,
            "ngram_share": worst,
            "base_failed": failed,
            "kept": ~failed & good,
        }
    )


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its repetition measures and whether it is kept.

    Whole texts are read. A null or empty text has no words and is not kept; repeated
    rows are measured each; other columns of ``docs`` are ignored.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part.iloc[:, 1].tolist()
            for piece in arrays.chunks(texts):
                out = measure(texts[piece])
                out.insert(0, "id", part.iloc[piece, 0].to_numpy())
                yield out

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(run, f"id {kind}, {SCHEMA}").withColumnRenamed("id", id_col)
