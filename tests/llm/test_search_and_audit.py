"""Lexical search, token round trips and the filter audit against plain versions. All texts are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations
from math import floor, log

import numpy as np
import pytest

from fleetpulse.llm import byte_bpe, filter_audit, lexical_search
from fleetpulse.llm.text_tries import Node, Ranges

SCHEMA = "doc_id long, text string, lang string, word string, n int, id int, part string, score int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _rows() -> list[tuple]:
    """Prose with copies, near copies, repeated rows, odd texts and a missing id."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeghiklmnoprstuéñ", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [prose(rng.choice([40, 120, 300])) for _ in range(60)]
    texts += [texts[i] for i in (1, 1, 1, 2, 3)] + [texts[4] + " more", texts[5].upper(), prose(20_000)]
    texts += [None, "", " \n\t ", "one", "É-one_two ONE", "price: 5 $ & more " * 30, "\x1c\x85word word", "x" * 50_000]
    rows = [(3 * i, t, [None, "en", "", "es"][i % 4]) for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], rows[61], (None, texts[1], "en"), (None, "no id here", "en")]
    return [(*r, "w", 1, 2, "p", 3) for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(4).cache()


def _best(rows, query):
    terms = [TERM.findall((r[1] or "").translate(LOWER)) for r in rows]
    held = Counter(t for found in terms for t in set(found))
    texts, total = sum(map(bool, terms)), sum(map(len, terms))
    scores = []
    for (doc_id, *_), found in zip(rows, terms, strict=True):
        times, score = Counter(found), 0
        for t in TERM.findall(query.translate(LOWER)):
            weight = floor(1000 * log((2 * texts + 2) / (2 * held[t] + 1)))
            score += weight * (10**9 * times[t] // (1000 * times[t] + 12 * (75 + 25 * len(found) * texts // total)))
        if score > 0:
            scores.append((-score, doc_id is None, doc_id))
    return [(i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:20])]


@pytest.mark.parametrize(("width", "texts", "queries", "top"), [(1024, 2000, 1000, 20), (7, 3, 2, 20)])
def test_search_finds_the_best_texts(spark, docs, monkeypatch, width, texts, queries, top):
    monkeypatch.setattr(lexical_search, "WIDTH", width)
    monkeypatch.setattr(lexical_search, "TEXTS", texts)
    monkeypatch.setattr(lexical_search, "QUERIES", queries)
    rows = _rows()
    asked = {1: rows[0][1], 2: rows[1][1], 3: " ".join(rows[i][1].split()[0] for i in range(40)), 4: "one ONE two É", 5: "nowhere_ 7", None: "word"}
    table = spark.createDataFrame([*asked.items(), (2, rows[1][1]), (6, None), (7, "")], "item_id int, text string")
    found = defaultdict(list)
    for r in lexical_search.search(docs, table).collect():
        found[r.item_id].append((r.rank, r.doc_id, r.score))
    assert {i: sorted(r) for i, r in found.items()} == {i: b for i, text in asked.items() if (b := _best(rows, text))}


def test_search_without_rows(spark, docs):
    items = spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def test_ids_are_those_of_whole_texts_and_decode_to_them(docs):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    exact.encode_special_tokens = True
    rows = byte_bpe.decode_texts(byte_bpe.encode_texts(docs, decoded=True).withColumnRenamed("decoded", "kept")).collect()
    texts = defaultdict(list)
    for doc_id, text, *_ in _rows():
        texts[doc_id].append(text or "")
    assert len(rows) == sum(map(len, texts.values()))
    for r in rows:
        assert r.decoded.decode() in texts[r.doc_id] and r.kept == r.decoded
        assert np.frombuffer(r.ids, "<u4").tolist() == exact.encode(r.decoded.decode(), add_special_tokens=False).ids
        assert r.n_tokens == len(r.ids) // 4


def test_long_texts_are_cut_between_matches(monkeypatch):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    exact.encode_special_tokens = True
    bpe = byte_bpe.ByteBpe(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    run = " " * 1_100_000
    rng = random.Random(2)
    mixed = ["".join(rng.choices(["a", "'s", " ", "\n", " ", "　", "\x1c", "7", "é", "...", "  ", "<|endoftext|>"], k=300)) for _ in range(40)]
    for size in (50_000, 5):
        monkeypatch.setattr(byte_bpe, "PIECE", size)
        for text in [f"a{run}b", f"one{run}\nb", f"{run}", f"x\n{run}", "word " * 30_000, *mixed]:
            ids = bpe.encode(text)
            assert ids.tolist() == exact.encode(text, add_special_tokens=False).ids
            assert bpe.decode(ids) == text.encode()


def test_tries_hold_the_smallest_id_of_each_text():
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab", k=rng.randrange(9))) for _ in range(500)]
    trie = Node()
    ends = [trie.insert(text, -i) for i, text in enumerate(texts)]
    for text, end in zip(texts, ends, strict=True):
        assert end.low == min(-i for i, other in enumerate(texts) if other == text)


def test_ranges_split_texts_that_begin_alike():
    rng = random.Random(5)
    texts = ["same beginning " * 20 + str(rng.random()) for _ in range(3000)] + [str(rng.random()) for _ in range(3000)]
    ranges = Ranges([t[:100] for t in rng.sample(texts, 600)], 30)
    sizes = Counter(map(ranges.bucket, texts))
    assert len(sizes) >= 25 and max(sizes.values()) < 600
    assert max(map(len, ranges.starts)) < 12
    assert Ranges([], 8).bucket("any") == 0


@pytest.mark.parametrize("seen", [256, 2])
def test_filter_audit_equals_plain_counts(spark, docs, monkeypatch, seen):
    monkeypatch.setattr(filter_audit, "SEEN", seen)
    rows = _rows()
    labels = [(3 * i, i % 3 % 2, i % 5 // 4) for i in range(0, 90, 2)] + [(0, 1, 1), (None, 1, 1)]
    known = {}
    for doc_id, quality, toxic in labels:
        if doc_id is not None:
            known[doc_id] = tuple(map(max, known.get(doc_id, (0, 0)), (quality, toxic)))
    first = {}
    for doc_id, text, *_ in rows:
        doc_id = float("inf") if doc_id is None else doc_id
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    expected = defaultdict(lambda: [0] * 7)
    for doc_id, text, part, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": (float("inf") if doc_id is None else doc_id) > first[text],
        }
        good, toxic = known.get(doc_id, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            gone = next((i for i, f in enumerate(order) if fails[f]), 5)
            for step, f in enumerate(order):
                removed = gone == step
                counts = expected[part or "", order, step + 1]
                values = (gone > step, removed, fails[f] and gone < step, fails[f] and sum(fails.values()) == 1, removed and good, removed and toxic)
                for k, value in enumerate(values):
                    counts[k] += int(value)
                counts[6] += 120 // sum(fails.values()) if fails[f] else 0
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): list(r[3:]) for r in filter_audit.audit_filters(docs, table).collect()}
    assert got == dict(expected)
    assert filter_audit.audit_filters(docs.limit(0), table).count() == 0
