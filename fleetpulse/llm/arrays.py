"""Words, lines and hashes of many texts at once, as numpy arrays.

Texts are laid out end to end as code points with a newline after each, so that one
vectorised pass covers a whole chunk of documents and no word or line spans two.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_POSITION = np.uint64(0xD6E8FEB86659FD93)
_FOLD = np.uint64(32)


def chunks(texts: Sequence[str], limit: int = 300_000) -> Iterator[slice]:
    """Slices of consecutive texts of about ``limit`` characters; a longer text stands alone, whole."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield slice(start, len(texts))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * _SPREAD
    x ^= x >> np.uint64(29)
    x *= _POSITION
    return x ^ (x >> np.uint64(32))


def powers(n: int, base: np.uint64 = _POSITION) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Texts:
    """A chunk of texts as code points, with its words located.

    ``start``/``end`` bound each word, ``doc`` is the index of its text; a word is a
    run of characters other than space and U+0009 to U+000D.
    """

    def __init__(self, texts: Sequence[str], fold: bool = False):
        """``fold`` lower-cases A-Z."""
        self.n = len(texts)
        sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, self.n)
        self.limits = np.concatenate(([0], np.cumsum(sizes)))
        codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        if fold:
            codes = codes + np.uint32(32) * ((codes >= 65) & (codes <= 90))
        self.codes = codes
        self.space = (codes == 32) | ((codes >= 9) & (codes <= 13))
        inside = np.concatenate(([False], ~self.space, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        self.doc = self.owner(self.start)

    def owner(self, at: np.ndarray) -> np.ndarray:
        """Index of the text that holds each position."""
        return np.searchsorted(self.limits, at, side="right") - 1

    def per_text(self, doc: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Count, or sum of weights, for each text."""
        return np.bincount(doc, weights=weights, minlength=self.n)

    def hashes(self, start: np.ndarray, keep: np.ndarray) -> np.ndarray:
        """64-bit hash of each segment from one ``start`` to the next, of its kept characters."""
        if not len(start):
            return np.zeros(0, np.uint64)
        values = (self.codes.astype(np.uint64) + np.uint64(1)) * _SPREAD
        values ^= values >> _FOLD
        values[~keep] = 0
        sizes = np.diff(np.append(start, len(self.codes)))
        values = values[start[0] :]
        values *= powers(int(sizes.max()))[np.arange(len(values)) - np.repeat(start - start[0], sizes)]
        return scramble(np.add.reduceat(values, start - start[0]))

    def words(self) -> np.ndarray:
        """64-bit hash of each word."""
        return self.hashes(self.start, ~self.space)


def windows(words: np.ndarray, doc: np.ndarray, n: int, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start index and 64-bit hash of each ``n``-word window inside one text, at the given starts or all."""
    at = np.arange(len(words)) if at is None else at
    at = at[at + n <= len(words)]
    at = at[doc[at] == doc[at + n - 1]]
    total = np.zeros(len(at), np.uint64)
    for k, power in enumerate(powers(n, _SPREAD)):
        total += words[at + k] * power
    return at, scramble(total)


def repeats(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its text holds it twice or more, and whether an earlier one equals it."""
    keys = scramble(keys + doc.astype(np.uint64) * _SPREAD)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return twice, later


def covered(at: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of ``total`` items lie in a run of ``n`` that begins at one of ``at``."""
    edges = np.bincount(at, minlength=total + n).astype(np.int64)
    edges[n:] -= edges[:-n].copy()
    return np.cumsum(edges[:total]) > 0


def grams(x: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start position and 64-bit hash of each run of ``n`` characters within a word and its two edges.

    A space stands for a word's edge, so ``" ab"`` differs from ``"ab"`` inside a longer word.
    """
    values = (np.where(x.space, np.uint32(32), x.codes).astype(np.uint64) + np.uint64(1)) * _SPREAD
    values ^= values >> _FOLD
    size = max(len(values) - n + 1, 0)
    total, valid = np.zeros(size, np.uint64), np.ones(size, bool)
    for k, power in enumerate(powers(n)):
        total += values[k : k + size] * power
        if 0 < k < n - 1:
            valid &= ~x.space[k : k + size]
    valid &= ~(x.space[:size] & x.space[n - 1 :][:size])
    at = np.flatnonzero(valid)
    return at, scramble(total[at])
