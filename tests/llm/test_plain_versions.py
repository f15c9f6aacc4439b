"""Corpus operators against plain versions, on rows that each test makes up."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

import corpus_pipeline
from fleetpulse.llm import mixing, repetition, secrets

# Made-up credentials and things that only look like them.
BITS = [
    "password=hunter22", 'api_key: "abc/def+123="', "token = x", "SECRET:abcdef", "passwd=abcde", "AKIA" + "Q7" * 9, "AKIA" + "Z" * 5, "0123456789abcdef" * 2,
    "deadbeef", "plain words", "número", "\n", "😀", "eyJabcdefgh.ijklmnopqrst.uvwxyz012345", "https://user:pass@host/x", "token=AKIA" + "B" * 16,
]


def _plain_spans(text, rules):
    out = []
    for i, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text, re.ASCII):
            if len(m[rule.group]) >= rule.least:
                out.append((m.start(), i, m.end()))
    return sorted(out)


def _found(rows):
    return {r.doc_id: [tuple(s) for s in r.spans] for r in rows}


def test_secrets_match_a_plain_search(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(BITS) + rng.choice(["", " ", "; "]) for _ in range(rng.randrange(9))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert _found(secrets.find_secrets(docs).collect()) == {i: _plain_spans(t, secrets.RULES) for i, t in enumerate(texts)}


def test_ledger_scans_each_text_once_for_each_set_of_rules(spark, tmp_path):
    ledger, base = str(tmp_path / "ledger"), secrets.BASE_RULES

    def run(texts, rules):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return _found(secrets.find_secrets(docs, ledger=ledger, rules=rules).collect())

    def scanned(rules):
        return spark.read.parquet(f"{ledger}/rules={secrets.rules_version(rules)}").count()

    texts = ["token=abcdef", "none", "none", None]
    assert run(texts, base) == {0: [(0, 0, 12)], 1: [], 2: [], 3: []}
    assert scanned(base) == 3
    assert run([*texts, "my token=abcdef"], base)[4] == [(3, 0, 15)]
    assert scanned(base) == 4
    stricter = [secrets.Rule("assign", base[0].pattern, group=2, least=7)]
    assert run(texts, stricter)[0] == []


def test_mix_follows_weights_order_and_limits(spark):
    rng = random.Random(2)
    # Sources in order of their names, the missing one last: one is small, so it reaches its limit.
    amount = {"B": 900, "a": 900, "b": 60, None: 900}
    rows = [(s, " ".join(["w"] * rng.randrange(1, 40))) for s, n in amount.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string")
    words = defaultdict(int)
    for source, text in rows:
        words[source] += len(text.split())
    weight = dict(zip(amount, (3, 1, 2, 3)))
    target, open_ = {}, set(amount)
    while True:
        level = (1.5 * sum(words.values()) - sum(target.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * words[s]}
        if not full:
            break
        target |= {s: 2 * words[s] for s in full}
        open_ -= full
    target |= {s: level * weight[s] for s in open_}
    taken = defaultdict(int)
    for r in mixing.mix_report(docs).collect():
        source = rows[r.doc_id][0]
        assert r.target == pytest.approx(target[source]) and r.source_size == words[source] and r.taken <= 2 * r["size"]
        taken[source] += r.taken
    assert len(target) == 4 and "b" not in open_
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)


def test_repetition_verdicts():
    prose = " ".join(f"word{i}" for i in range(60))
    copied = "\n".join([prose] + [" ".join(f"other{i}" for i in range(9))] * 12)
    marks = " ".join("#*$%&|<>" for _ in range(20)) + " " + prose
    out = repetition.measure([prose, copied, marks, "too few words", ""])
    assert out.n_symbols.tolist() == [0, 0, 160, 0, 0]
    assert out.n_dup_lines.tolist() == [0, 11, 0, 0, 0]
    assert out.kept.tolist() == [True, False, False, False, False]
    # Repeated lines too short for five-word windows are told by their share alone.
    lines = repetition.measure(["\n".join(f"{a} line{i // 2}" for i in range(60) for a in ["x" * 30])])
    assert lines.line_share[0] > 0.4 and not lines.kept[0]


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(400)]
    good = [" ".join(rng.choice(vocabulary) for _ in range(60)) for _ in range(60)]
    bad = [" ".join("".join(rng.choice("#$%&0123456789") for _ in range(5)) for _ in range(40)) for _ in range(60)]
    texts = [*good, *bad, good[0] + " again", good[1] + "\n" + good[2], None, ""]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage{i}"))
        before, docs = docs, spark.read.parquet(str(tmp_path / f"stage{i}"))
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.columns == before.columns
        if i == 0:
            assert set(range(60)) <= kept and not kept & set(range(60, 120))
        if name == "near-duplicate documents":
            assert set(range(60)) <= kept and 120 not in kept
    words = docs.groupBy("sequence_id").sum("length").collect()
    assert words and all(r[1] <= 1024 for r in words)
