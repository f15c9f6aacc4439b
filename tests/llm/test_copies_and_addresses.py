"""Near-duplicate groups under small blocks, one row per group, and very long addresses. All texts are made up."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from fleetpulse.llm import jobs, pseudonyms, shingle_join
from fleetpulse.llm.graph import connected_components


def _copies(groups: int, size: int) -> list[str]:
    """Groups of texts that share a passage; some of each are near copies of each other."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghiklmnoprst", k=5)) for _ in range(3000)]
    texts = []
    for _ in range(groups):
        passage, base = rng.choices(words, k=82), rng.choices(words, k=18)
        for i in range(size):
            own = list(base) if i % 3 else rng.choices(words, k=18)
            own[rng.randrange(18)] = f"edit{len(texts)}"
            texts.append(" ".join(passage + own))
    return texts


def _sets(texts: list[str]) -> list[set]:
    words = [t.split() for t in texts]
    return [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in words]


@pytest.mark.parametrize("block", [2000, 4])
def test_each_pair_is_searched_about_once(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    seen, search = [], shingle_join._missing_pairs

    def counted(*args):
        found = search(*args).cache()
        seen.append((found.count(), found.distinct().count()))
        return found

    monkeypatch.setattr(shingle_join, "_missing_pairs", counted)
    texts = _copies(6, 24)
    got = {r.doc_id: r.component_id for r in shingle_join.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    root, sets = list(range(len(texts))), _sets(texts)
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert got == dict(enumerate(root)) and len(set(root)) < len(texts)
    rows, pairs = seen[0]
    assert pairs and rows <= 2 * pairs


def test_search_for_missing_pairs_has_a_small_plan(spark, monkeypatch):
    shuffles, search = [], shingle_join._missing_pairs

    def explained(*args):
        found = search(*args)
        shuffles.append(found._jdf.queryExecution().executedPlan().toString().count("Exchange"))
        return found

    monkeypatch.setattr(shingle_join, "_missing_pairs", explained)
    texts = spark.createDataFrame(list(enumerate(_copies(2, 6))), "doc_id long, text string")
    assert shingle_join.similar_texts(texts).count() == 12
    assert 0 < shuffles[0] <= 12


@pytest.mark.parametrize("edges", [[(1, 2), (2, 3), (3, 4), (4, 5), (9, 8)], [(5, 1), (5, 2), (7, 2), (7, 6)], [(3, 1), (2, 1)], []])
def test_components_of_chains_and_stars(spark, edges):
    root = {v: v for e in edges for v in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted(root.items())


def test_one_row_of_each_group_stays_with_its_own_columns(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(5, text, 1), (3, text, 2), (3, text, 2), (None, text + " more", 3), (7, "quite another text with some words", 4), (8, None, 5)]
    kept = shingle_join.keep_first(spark.createDataFrame(rows, "doc_id long, text string, _row_key int"))
    assert sorted(tuple(r)[2] for r in kept.collect()) == [2, 4, 5]


def test_very_long_addresses_are_replaced(spark):
    text = "write to a@b" + ".b" * 200_000 + " now"
    found = pseudonyms.pseudonymise(spark.createDataFrame([(1, text)], "doc_id int, text string"), "key").first()
    assert found.text.startswith("write to user.") and found.text.endswith(" now") and len(found.text) < 100


def test_without_a_key_each_run_draws_one(spark, tmp_path):
    spark.createDataFrame([(1, "jo@mail.example.com")], "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, second = (jobs.pseudonym_job(spark, str(tmp_path)).first().text for _ in range(2))
    assert first != second
