"""Toxicity scores that see through disguised spelling.

Words written with look-alike characters, spaced out or stretched are decoded as a
noisy channel: each character stands for the letters that it may replace, and the
likeliest reading under a character model of the corpus is taken. Word fragments that
mark toxic documents, learned from labelled ones, then decide the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import arrays
from .labelled import held_out, training_rows

#: Letters that a look-alike character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
#: Characters put between letters to break a word up.
SEPARATORS = ".-_*~"
#: Log-probability of writing a look-alike for a letter, and of stretching one.
SWAP, STRETCH = -1.0, -0.5

#: Symbols of the character model: a word's edge, a-z, and U+00DF to U+00FF.
SYMBOLS = 60
MAX_TRAINING_ROWS = 20_000
GRAM_LENGTHS = (4, 5, 6)
#: Toxic documents for each clean one behind a fragment that is kept beside better ones.
SURE = 50
#: Pairs of numbers in a sketch; texts that share a pair count as copies.
BANDS = 12
#: Tell the hash of "occurs once" from those of "occurs twice" and "three times".
TIMES = (np.uint64(0), np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F))
THRESHOLD = 0.5


def _symbol_table() -> np.ndarray:
    table = np.zeros(257, np.int64)
    table[97:123] = np.arange(1, 27)
    table[0xDF:0x100] = np.arange(27, 60)
    return table


_TABLE = _symbol_table()


def character_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each three symbols follow each other, over all whole texts.

    Each task sums its own texts first; at most 60**3 sums reach the driver.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for part in parts:
            texts = part.text.tolist()
            for piece in arrays.chunks(texts):
                s = _TABLE[np.minimum(arrays.Texts(texts[piece], fold=True).codes, 256)]
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"gram": at, "n": total[at]})

    sums = docs.select(F.col(text_col).alias("text")).where("text is not null").mapInPandas(run, "gram long, n long")
    counts = np.zeros(SYMBOLS**3)
    for gram, n in sums.groupBy("gram").agg(F.sum("n")).toPandas().itertuples(index=False):
        counts[gram] = n
    return counts


@dataclass
class Decoder:
    """Reads disguised words under a character model."""

    counts: np.ndarray
    known: dict[str, tuple[str, float]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        table = self.counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS) + 0.01
        self.model = np.log(table / table.sum(axis=2, keepdims=True)).astype(np.float32)

    def __getstate__(self) -> dict:
        return {"counts": self.counts, "known": {}, "model": self.model}

    def decode(self, word: str) -> tuple[str, float]:
        """The likeliest letters behind a word and their log-probability, found by Viterbi search over pairs of last letters."""
        steps, i = [], 0
        while i < len(word):
            j = i
            while j < len(word) and word[j] == word[i]:
                j += 1
            letters = word[i] if word[i].isalpha() else LOOKALIKES.get(word[i], "")
            cost = 0.0 if word[i].isalpha() else SWAP
            if j - i >= 3:
                steps.append([(c * k, cost + STRETCH) for c in letters for k in (1, 2)])
            else:
                steps += [[(c, cost) for c in letters]] * (j - i)
            i = j
        best = {(0, 0): (0.0, None)}
        for options in filter(None, [*steps, [("", 0.0)]]):
            after: dict = {}
            for (a, b), (score, path) in best.items():
                for letters, cost in options:
                    x, y, total = a, b, score + cost
                    for s in [_TABLE[min(ord(c), 256)] for c in letters] or [0]:
                        total += self.model[x, y, s]
                        x, y = y, s
                    if (x, y) not in after or total > after[x, y][0]:
                        after[x, y] = (total, (path, letters))
            best = after
        out, (score, path) = [], max(best.values(), key=lambda x: x[0])
        while path:
            path, letters = path
            out.append(letters)
        return "".join(reversed(out)), float(score)

    def restore(self, texts: list[str]) -> list[str]:
        """The disguised words of each text as plain words; most texts have none."""
        x = arrays.Texts(texts, fold=True)
        codes, size = x.codes, x.end - x.start
        letter = (codes >= 97) & (codes <= 122) | (codes >= 0xDF)
        odd = ~letter & ~x.space
        # A letter run of three, or another character between or before letters.
        flag = np.zeros(len(codes), bool)
        flag[2:] |= letter[2:] & (codes[2:] == codes[1:-1]) & (codes[2:] == codes[:-2])
        flag[:-1] |= odd[:-1] & letter[1:]
        digit = np.isin(codes, np.frombuffer("".join(LOOKALIKES).encode("utf-32-le"), np.uint32))
        flag[1:-1] |= digit[1:-1] & letter[:-2] & digit[2:]
        flag[1:] |= digit[1:] & letter[:-1] & ~np.isin(codes[1:], [33, 36, 42, 124])
        total = np.concatenate(([0], np.cumsum(flag)))
        mixed = np.flatnonzero((total[x.end] > total[x.start]) & (size > 2))
        lone = (size == 1) & (letter | digit)[x.start]
        out: list[list[str]] = [[] for _ in texts]
        text = "\n".join(texts).lower() if len("\n".join(texts).lower()) + 1 == len(codes) else "\n".join(texts)
        for i in mixed.tolist():
            out[x.doc[i]] += self.read(text[x.start[i] : x.end[i]])
        edges = np.flatnonzero(np.diff(np.concatenate(([False], lone, [False])).astype(np.int8)))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if b - a >= 4:
                for doc in np.unique(x.doc[a:b]).tolist():
                    own = np.arange(a, b)[x.doc[a:b] == doc]
                    out[doc].append(self.read_one("".join(text[k] for k in x.start[own].tolist())))
        return [" ".join(words) for words in out]

    def read(self, word: str) -> list[str]:
        """Readings of one written word, which may be broken up by separators."""
        word = word.strip("#%&,;:?\"'()[]{}<>").rstrip("!$*|.")
        if "@" in word and "." in word.partition("@")[2] or "//" in word:
            return []  # an address, not a word
        parts = [p for p in "".join(" " if c in SEPARATORS else c for c in word).split() if p]
        whole = "".join(parts)
        if len(parts) >= 3 and max(map(len, parts)) == 1:
            parts = [whole]
        else:
            # One broken word or several whole ones, whichever is likelier.
            if len(parts) > 1 and any(c.isalpha() for c in whole) and self.likeliest(whole)[1] > sum(self.likeliest(p)[1] for p in parts):
                parts = [whole]
            if "*" in word:
                parts = [word, *parts]
        return [self.read_one(p) for p in parts if len(p) > 2 and any(c.isalpha() for c in p)]

    def read_one(self, word: str) -> str:
        """The likeliest letters behind a word."""
        return self.likeliest(word)[0]

    def likeliest(self, word: str) -> tuple[str, float]:
        """Decode once; the same disguise is met again and again."""
        if word not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[word] = self.decode(word)
        return self.known[word]


class Wanted:
    """A set of marks (sorted hashes) to look for, with a cheap first test."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.fragments = np.unique(np.concatenate([keys ^ k for k in TIMES]))
        self.screen = np.zeros(1 << 20, bool)
        self.screen[(self.fragments >> np.uint64(44)).astype(np.int64)] = True

    @staticmethod
    def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Which keys are among the known ones."""
        if not len(known):
            return np.zeros(len(keys), bool)
        return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _fragments(texts: list[str], wanted: Wanted | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each word and word fragment, all of them or the wanted ones."""
    x = arrays.Texts(texts, fold=True)
    docs, keys = [], []
    for n in (0, *GRAM_LENGTHS):
        at, key = arrays.grams(x, n) if n else (x.start, x.words())
        if wanted is not None:
            hit = np.flatnonzero(wanted.screen[(key >> np.uint64(44)).astype(np.int64)])
            hit = hit[wanted.among(key[hit], wanted.fragments)]
            at, key = at[hit], key[hit]
        docs.append(x.owner(at))
        keys.append(key)
    return np.concatenate(docs), np.concatenate(keys)


def _marks(decoder: Decoder, texts: list[str], wanted: Wanted | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct marks of each text, as text and hash, from its own and its restored words.

    A mark says that a fragment occurs at least once, twice or three times: a harmless
    word may begin like a toxic one by chance, but several in one text rarely do.
    """
    restored = decoder.restore(texts)
    own = [i for i, t in enumerate(restored) if t]
    doc, key = _fragments(texts, wanted)
    if own:
        more, keys = _fragments([restored[i] for i in own], wanted)
        doc, key = np.concatenate((doc, np.array(own)[more])), np.concatenate((key, keys))
    order = np.lexsort((key, doc))
    doc, key = doc[order], key[order]
    same = np.concatenate(([False], (doc[1:] == doc[:-1]) & (key[1:] == key[:-1])))[: len(doc)]
    first = np.flatnonzero(~same)
    count = np.diff(np.append(first, len(doc)))
    doc = np.concatenate([doc[first[count > k]] for k in range(len(TIMES))])
    key = np.concatenate([key[first[count > k]] ^ times for k, times in enumerate(TIMES)])
    if wanted is not None:
        hit = wanted.among(key, wanted.keys)
        doc, key = doc[hit], key[hit]
    return doc, key


@dataclass
class Lexicon:
    """Fragments that mark toxic documents (hashes, sorted), their precision, and the rate without any."""

    keys: np.ndarray
    precision: np.ndarray
    rest: float


def _cover(doc: np.ndarray, at: np.ndarray, clean: np.ndarray, least: int) -> np.ndarray:
    """Few fragments that together mark the documents: each time the one that adds most.

    Copies of a document share all their fragments, so counts alone would make chance
    fragments of a copied toxic text look like marks of toxicity.
    """
    chosen = []
    while len(doc):
        added = np.bincount(at, minlength=len(clean))
        best = int(np.argmax(added - 5 * clean))
        if added[best] < least or added[best] <= 5 * clean[best]:
            break
        chosen.append(best)
        left = ~np.isin(doc, doc[at == best])
        doc, at = doc[left], at[left]
    return np.array(sorted(chosen), np.int64)


def _sketches(texts: list[str]) -> np.ndarray:
    """For each text, the smallest hashes of its five-word windows, or of its words if it has fewer.

    Two texts agree in each number with the probability of their similarity.
    """
    x = arrays.Texts(texts, fold=True)
    words = x.words()
    out = np.full((len(texts), BANDS * 2), np.iinfo(np.uint64).max)
    at, key = arrays.windows(words, x.doc, 5)
    short = np.flatnonzero(x.per_text(x.doc)[x.doc] < 5)
    at, key = np.concatenate((at, short)), np.concatenate((key, words[short]))
    order = np.argsort(x.doc[at], kind="stable")
    doc, key = x.doc[at][order], key[order]
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    for k in range(BANDS * 2 if len(doc) else 0):
        out[doc[first], k] = np.minimum.reduceat(arrays.scramble(key + np.uint64(k) * TIMES[1]), first)
    return out


def _copies(sketches: np.ndarray) -> np.ndarray:
    """Number of the group of near-copies that each sketched text belongs to."""
    group = np.arange(len(sketches))
    bands = [np.unique(sketches[:, k : k + 2], axis=0, return_inverse=True)[1].ravel() for k in range(0, sketches.shape[1], 2)]
    while True:
        before = group
        for band in bands:
            least = np.full(len(group), len(group))
            np.minimum.at(least, band, group)
            group = np.minimum(group, least[band])
        if (group == before).all():
            return group


def _surprising(marked: np.ndarray, clean: np.ndarray, base: float, candidates: int) -> np.ndarray:
    """Fragments so one-sided that chance would hardly (1 in 20) make one such among all candidates.

    Bounds the binomial tail by the relative entropy between a fragment's toxic share and the base rate.
    """
    total = marked + clean
    share = marked / total
    entropy = share * np.log(share / base) + (1 - share) * np.log(np.maximum(1 - share, 1e-12) / (1 - base))
    return total * entropy > np.log(20 * max(candidates, 1))


def learn(sample: DataFrame, decoder: Decoder) -> Lexicon:
    """Find the word fragments that mark toxic training documents.

    Fragments of too few toxic documents are dropped before the others are counted in
    the clean ones. What reaches the driver is bounded by the size of the sample.
    """

    def fragments(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part.text.tolist()
            for piece in arrays.chunks(texts):
                yield pd.DataFrame({"key": _marks(decoder, texts[piece])[1].view(np.int64)})

    n, toxic = sample.agg(F.count("*"), F.sum((F.col("label") > 0).cast("long"))).first()
    if not toxic or toxic == n:
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0), 0.5 if not n else toxic / n)
    base = toxic / n
    least = max(4, toxic // 500)
    found = sample.where("label > 0").mapInPandas(fragments, "key long").groupBy("key").agg(F.count("*").alias("n"))
    found = found.where(F.col("n") >= least).toPandas().astype("int64")
    order = np.argsort(found.key.to_numpy().view(np.uint64))
    keys, marked = found.key.to_numpy().view(np.uint64)[order], found.n.to_numpy()[order]

    def clean_counts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, wanted = np.zeros(len(keys), np.int64), Wanted(keys)
        for part in parts:
            texts = part.text.tolist()
            for piece in arrays.chunks(texts):
                total += np.bincount(np.searchsorted(keys, _marks(decoder, texts[piece], wanted)[1]), minlength=len(keys))
        yield pd.DataFrame({"at": np.flatnonzero(total), "n": total[total > 0]})

    clean = np.zeros(len(keys))
    sums = sample.where("label <= 0").mapInPandas(clean_counts, "at long, n long").groupBy("at").agg(F.sum("n"))
    for at, count in sums.toPandas().itertuples(index=False):
        clean[at] = count
    good = marked > 5 * clean
    keys, clean = keys[good], clean[good]

    def members(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = Wanted(keys)
        for part in parts:
            texts = part.text.tolist()
            for piece in arrays.chunks(texts):
                doc, key = _marks(decoder, texts[piece], wanted)
                at = np.searchsorted(keys, key).astype(np.int32)
                own = [at[doc == i].tolist() for i in range(piece.stop - piece.start)]
                yield pd.DataFrame({"at": own, "sketch": _sketches(texts[piece]).view(np.int64).tolist()})

    found = sample.where("label > 0").mapInPandas(members, "at array<int>, sketch array<long>").toPandas()
    group = _copies(np.stack(found.sketch.to_list()).astype(np.int64))
    doc = np.repeat(group, found["at"].map(len))
    doc, at = np.unique(np.stack((doc, np.concatenate(found["at"].to_list()).astype(np.int64))), axis=1)
    marked = np.bincount(at, minlength=len(keys))
    sure = (marked >= least) & (marked > SURE * clean)
    sure[sure] = _surprising(marked[sure], clean[sure], base, len(order))
    best = np.union1d(_cover(doc, at, clean, least), np.flatnonzero(sure))
    return Lexicon(keys[best], ((marked + 0.5) / (marked + clean + 1))[best], 0.5 * base)


def toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every whole text: ``(id, held_out, score, predicted)``.

    The score is the precision of the surest toxic fragment in the text or in its
    decoded words, or a low base rate without any, as for null and empty texts.
    Without usable labels every score is the same. Repeated rows are scored each.
    """
    decoder = Decoder(character_counts(docs, text_col))
    lexicon = learn(training_rows(docs, labels, label, MAX_TRAINING_ROWS, id_col, text_col), decoder)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = Wanted(lexicon.keys)
        for part in parts:
            texts = part.text.tolist()
            for piece in arrays.chunks(texts):
                score = np.full(piece.stop - piece.start, lexicon.rest)
                if len(lexicon.keys):
                    doc, key = _marks(decoder, texts[piece], wanted)
                    np.maximum.at(score, doc, lexicon.precision[np.searchsorted(lexicon.keys, key)])
                yield part.iloc[piece][["id"]].assign(score=score)

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(run, f"id {id_type}, score double").select(
        F.col("id").alias(id_col),
        held_out("id").alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
