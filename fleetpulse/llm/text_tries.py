"""Compressed tries of whole texts, and ranges of texts small enough for one trie each."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import Counter


class Node:
    """A node of a trie: the characters that lead to it, and the smallest id of a text that ends in it."""

    __slots__ = ("label", "next", "low")

    def __init__(self, label: str = ""):
        self.label, self.next, self.low = label, {}, None

    def insert(self, text: str, number: int) -> Node:
        """Add a text below this node; returns the node that it ends in."""
        node, at = self, 0
        while at < len(text):
            child = node.next.get(text[at])
            if child is None:
                child = node.next[text[at]] = Node(text[at:])
            elif not text.startswith(child.label, at):
                child = node.next[text[at]] = child.split(_common(child.label, text, at))
            node, at = child, at + len(child.label)
        node.low = number if node.low is None else min(node.low, number)
        return node

    def split(self, size: int) -> Node:
        """A new node for the first characters of the label; this one keeps the rest, below it."""
        above = Node(self.label[:size])
        self.label = self.label[size:]
        above.next[self.label[0]] = self
        return above


def _common(label: str, text: str, at: int) -> int:
    """How many characters of ``label`` the text holds from ``at`` on."""
    low, high = 0, len(label)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class Ranges:
    """Ranges of texts in alphabetical order, of about equal weight.

    Each range begins at a prefix just long enough to tell it from the texts before. Texts
    that agree in more characters than the sample shows are dealt to several buckets by
    checksum. Equal texts always meet in one bucket.
    """

    def __init__(self, sample: list[str], ranges: int):
        """``sample`` holds beginnings of texts, each as often as drawn."""
        sample = sorted(sample)
        step = max(1, len(sample) // max(ranges, 1))
        values = sorted(set(sample))
        before = dict(zip(values[1:], values, strict=False))
        chosen = [s for s in sorted({sample[i] for i in range(step, len(sample), step)}) if s in before]
        self.starts = [s[: len(os.path.commonprefix([s, before[s]])) + 1] for s in chosen]
        weight = Counter(bisect_right(self.starts, s) for s in sample)
        self.first, self.parts = [], []
        self.buckets = 0
        for i in range(len(self.starts) + 1):
            self.first.append(self.buckets)
            self.parts.append(max(1, round(weight[i] / step)))
            self.buckets += self.parts[-1]

    def bucket(self, text: str) -> int:
        """Number of the bucket that a text belongs to."""
        i = bisect_right(self.starts, text)
        return self.first[i] + (zlib.crc32(text.encode("utf-8", "surrogatepass")) % self.parts[i] if self.parts[i] > 1 else 0)
