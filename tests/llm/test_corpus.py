"""Corpus operators against plain Python versions, on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetpulse.llm import line_dedup, mixing, packing, pseudonyms, repetition, secrets, shingle_join
from fleetpulse.llm import subword_classifier, toxicity, vector_dedup

SCHEMA = "doc_id long, text string, source string, id int, row string, key string, n int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeghiklmnoprstu", k=rng.randint(2, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base = [prose(120) for _ in range(12)]
    shared = "This line is shared by many texts."
    near = []
    for text in base:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "CHANGED"
        near.append(" ".join(words).upper() if rng.random() < 0.3 else " ".join(words))
    lines = [f"{prose(8)}\n  {shared.upper()}\t\n{prose(5)}\n{shared}\n\nshort" for _ in range(10)]
    odd = [None, "", " \n\t ", "one", "one two three", "one two three", "ÀÉ são 🚌 " * 30, f"{shared}\n" * 200, prose(9000), "x" * 5000]
    return base + near + base[:3] + lines + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "b", "a", "Z"][i % 4], 1, "r", None, 2) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_repetition_measures(docs, texts):
    got = {r.doc_id: r for r in repetition.repetition_rules(docs).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        count = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == expected
        assert got[i].base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert not (got[i].base_failed and got[i].kept)


def test_lines_stay_in_the_first_document_only(docs, texts):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\v\f\r").translate(fold)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    got = {r.doc_id: r for r in line_dedup.line_report(docs).collect()}
    for i, text in texts.items():
        kept = [x for x in text.split("\n") if len(key(x)) < 10 or min(holders[key(x)]) == i]
        assert (got[i].text, got[i].n_lines) == ("\n".join(kept), text.count("\n") + 1)
        assert got[i].n_dropped == got[i].n_lines - len(kept)
    assert line_dedup.dedup_lines(docs).columns == docs.columns


def test_similar_texts_form_groups(docs, texts):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(text.translate(fold))
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_texts(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert sorted(r.doc_id for r in shingle_join.keep_first(docs).collect()) == sorted(set(group.values()))


def test_ids_of_any_hash_are_compared(spark):
    # The hash of the first id is a multiple of 2 ** 23.
    words = [f"w{i}" for i in range(100)]
    rows = [(25317696, " ".join(words)), (25317697, " ".join([*words, "more"])), (3, "something else")]
    got = shingle_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {25317696: 25317696, 25317697: 25317696, 3: 3}


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(7, text)] * 5 + [(9, f"{text} more"), (None, text), (None, text), (None, "alone here"), (None, "alone here"), (4, ""), (4, ""), (None, None), (None, "")]
    got = shingle_join.keep_first(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter((r.doc_id, r.text or "") for r in got) == {(7, text): 1, (None, "alone here"): 1, (4, ""): 1, (None, ""): 2}


def test_equal_rows_share_their_copies(spark):
    rows = [(1, "one two three", "a")] * 1000 + [(2, "one two three", "b")] * 200 + [(1, "one two three", "c")] * 1000
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = {r.source_size: r.target for r in mixing.mix_report(docs).collect()}
    got = Counter(r.source for r in mixing.mix_sources(docs).collect())
    assert sum(got.values()) * 3 == sum(r.taken for r in mixing.mix_report(docs).collect())
    assert got["b"] * 3 == pytest.approx(planned[600], abs=6)


def test_mix_comes_near_its_targets(docs, texts):
    rows = mixing.mix_report(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(WORD.findall(t)) for i, t in texts.items()}
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    targets = {(r.source_size, r.target) for r in rows}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * sum(s for s, _ in targets))
    assert all(t <= 2 * s + 1e-6 for s, t in targets)
    assert sorted(rows) == sorted(mixing.mix_report(docs.repartition(5)).collect())
    copies = Counter(r.doc_id for r in mixing.mix_sources(docs).collect())
    assert all(copies[r.doc_id] * r.size == r.taken for r in rows)


def test_packing_places_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    bpe = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in packing.pack(docs).collect():
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = [x for _, piece in sorted(pieces[i].items()) for x in piece]
        assert ids == [*bpe.encode(text, add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024


def test_very_long_runs_of_blanks_are_encoded():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe = packing.tokenizer(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    blanks = " " * 1_100_000
    for text in (f"a{blanks}b", f"one{blanks}\nb \u3000 c", f"a{blanks}", f"a{blanks}<|endoftext|>b"):
        assert packing.encode(bpe, text) == exact.encode(text, add_special_tokens=False).ids


def test_cutting_stock_meets_demand():
    rng = np.random.default_rng(1)
    for demand in (rng.integers(0, 500, 64), np.zeros(64, int), np.eye(1, 64, 40, dtype=int)[0]):
        patterns, times = packing.best_patterns(demand, 64)
        assert (times @ patterns == demand).all() if len(times) else not demand.any()
        assert (patterns @ np.arange(1, 65) <= 64).all()
        assert times.sum() <= -(-(demand @ np.arange(1, 65)) // 64) * 1.1 + 64


def test_secrets_are_found_where_they_are(spark):
    # Invented credentials.
    texts = ['é API-key token: "abc123456" x', "PASSWORD=short", "AKIA" + "Z" * 16 + " " + "0f" * 13, None, "", "token: token: abcdefgh"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[0]])], "doc_id int, text string")
    got = {r.doc_id: r for r in secrets.secret_report(df).collect()}
    assert got[0].spans == "assign:10:27" == got[6].spans
    assert got[2].spans == "access:0:20,hex:21:47" and (got[2].n_access, got[2].n_hex) == (1, 1)
    assert [got[i].spans for i in (1, 3, 4, 5)] == [""] * 4
    assert got[3].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_pseudonyms_keep_formats_and_links(spark):
    # Invented personal data; the last number has a wrong check digit.
    text = "Call +1 (017) 555-7713 or jo@mail.example.com, 4539578763621486, born 1984-02-29, 10.0.0.1; 4539578763621487"
    df = spark.createDataFrame([(1, text), (2, "x " + text), (3, None)], "doc_id int, text string")
    a, b, c = (r.text for r in pseudonyms.pseudonymise(df, "key").orderBy("doc_id").collect())
    assert b == "x " + a and c == ""
    pattern = r"Call \+1 \(\d{3}\) \d{3}-\d{4} or user\.\w+@example\.com, (\d{16}), born (\d{4}-\d\d-\d\d), [\d.]+; 4539578763621487"
    card, _ = re.fullmatch(pattern, a).groups()
    digits = [int(x) for x in reversed(card)]
    assert sum(digits[::2]) % 10 == -sum(sum(divmod(2 * x, 10)) for x in digits[1::2]) % 10
    assert not any(x in a for x in ("555-7713", "jo@", "4539578763621486", "1984-02-29", "10.0.0.1"))
    numbers = spark.range(1000).selectExpr("lpad(string(id), 3, '0') as x")
    assert numbers.select(pseudonyms.permute_digits(numbers.x, "key")).distinct().count() == 1000


def test_cards_are_found_beside_other_numbers(spark):
    # Invented card numbers and neighbours.
    card, grouped = "4539578763621486", "4539 5787 6362 1486"
    texts = [f"{card} 97.51.17.173", f"{card} 12/27", f"no 7 {card}", f"{grouped} 123", f"2024 {grouped}", f"{card} {card}", "45395787-63621486"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [(r.text, r.n_found) for r in pseudonyms.pseudonymise(df, "key").orderBy("doc_id").collect()]
    new = got[1][0][:16]
    spaced = " ".join(new[i : i + 4] for i in range(0, 16, 4))
    assert new != card and "97.51.17.173" not in got[0][0] and got[0][0].startswith(f"{new} ")
    assert [t for t, _ in got[1:]] == [f"{new} 12/27", f"no 7 {new}", f"{spaced} 123", f"2024 {spaced}", f"{new} {new}", f"{new[:8]}-{new[8:]}"]
    assert [n for _, n in got] == [2, 1, 1, 1, 1, 2, 1]


def test_phone_numbers_with_blanks_are_found(spark):
    # Invented phone numbers and neighbours.
    texts = ["+1 555 123 4567 12 people", "+44 20 7946 0958, +44.20.7946.0958", "+45 12 34 56 78 2024-01-02", "+55 11 91234-5678 90", "+1 50 000"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [(r.text, r.n_found) for r in pseudonyms.pseudonymise(df, "key").orderBy("doc_id").collect()]
    patterns = [r"\+1 \d{3} \d{3} \d{4} 12 people", r"\+44 (\d\d \d{4} \d{4}), \+44\.(\d\d\.\d{4}\.\d{4})", r"\+\d\d( \d\d){4} \d{4}-\d\d-\d\d", r"\+55\d? ?[\d -]+ 90", r"\+1 50 000"]
    assert all(re.fullmatch(p, t) for p, (t, _) in zip(patterns, got, strict=True))
    assert [n for _, n in got] == [1, 2, 2, 1, 0] and not any(x in got[i][0] for i, x in enumerate(["555 123", "7946", "34 56", "91234"]))
    first, second = re.fullmatch(patterns[1], got[1][0]).groups()
    assert first.replace(" ", ".") == second


def test_vectors_link_within_their_label(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, base + rng.normal(scale=0.12, size=base.shape), base[:5] * 3])
    rows = [(i, v.tolist(), i % 2 if i < 80 else 0) for i, v in enumerate(vectors)]
    rows += [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, vectors[0].tolist(), None), (104, [None] * 16, 1)]
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:85]])
    links = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(85, dtype=bool)
    assert [got[i].n_links for i in range(85)] == links.sum(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(100, 105))
    assert all(got[i].component_id == got[j].component_id for i, j in zip(*np.nonzero(links)))


def test_links_across_many_cells_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL", 20)
    monkeypatch.setattr(vector_dedup, "BLOCK", 7)
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(60, 8)), 4, axis=0) + 0.05 * rng.normal(size=(240, 8))
    # Some rows share an id, with equal and with different vectors.
    ids = list(range(240)) + [3, 3, 4]
    vectors = np.concatenate((vectors, vectors[[3, 3, 200]]))
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & (np.array(ids)[:, None] != np.array(ids))
    got = vector_dedup.near_duplicates(table).collect()
    assert links.any()
    assert sorted((r.vec_id, r.n_links) for r in got) == sorted(zip(ids, links.sum(axis=1).tolist()))


def test_toxic_documents_are_found(spark, sf_mid):
    # One in eight documents is toxic, so scores that never say so would pass on accuracy alone.
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    rows = toxicity.toxicity(spark.read.parquet(f"{sf_mid}/documents.parquet"), labels).join(labels, "doc_id").where("toxic = 1").collect()
    assert np.mean([r.predicted for r in rows]) >= 0.7
    assert np.mean([r.predicted for r in rows if r.held_out]) >= 0.5


@pytest.mark.parametrize(("score", "label"), [(subword_classifier.classify, "quality"), (toxicity.toxicity, "toxic")])
def test_held_out_accuracy(spark, sf_mid, score, label):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    rows = score(spark.read.parquet(f"{sf_mid}/documents.parquet"), labels, label).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r[label] for r in rows]) >= 0.9


def test_disguised_words_are_read(spark):
    words = ["idiot", "loser", "moron", "window", "garden"]
    corpus = spark.createDataFrame([(" ".join(words * 20),)], "text string")
    read = toxicity.Decoder(toxicity.character_counts(corpus)).restore(["an 1d10t", "l o s e r now", "m.o.r.o.n", "gaaaarden", "a plain window", ""])
    assert read == ["idiot", "loser", "moron", "garden", "", ""]
    decoder = toxicity.Decoder(toxicity.character_counts(corpus))
    assert decoder.restore(["m.o.r.on", "mo.ron", "id-iot", "window-garden"]) == ["moron", "moron", "idiot", "window garden"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        repetition.repetition_rules(docs), line_dedup.line_report(docs), shingle_join.similar_texts(docs), mixing.mix_report(docs),
        packing.pack(docs), secrets.secret_report(docs), pseudonyms.pseudonymise(docs, "k"),
        subword_classifier.classify(docs, labels), toxicity.toxicity(docs, labels),
        vector_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
    ]
    assert [df.count() for df in results] == [0] * len(results)
