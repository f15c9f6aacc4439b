"""The ten-poll batch rule with its ten-minute age limit."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetpulse.operators.batching import assign_batches, run_buffer

T0 = dt.datetime(2026, 5, 4, 12, 0, 0)


def _statuses(spark, seconds, feed="f"):
    rows = [(feed, i, T0 + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    df = spark.createDataFrame(rows, "feed_id string, poll_id bigint, captured_at timestamp")
    return {r.poll_id: (r.status, r.batch_start, r.evicted_at) for r in assign_batches(df).collect()}


def test_nine_polls_make_no_batch(spark):
    got = _statuses(spark, [i * 60 for i in range(9)])
    assert {s for s, _, _ in got.values()} == {"pending"}


def test_exactly_600_seconds_old_is_kept(spark):
    got = _statuses(spark, [i * 60 for i in range(9)] + [600])
    assert {s for s, _, _ in got.values()} == {"batched"}
    assert {b for _, b, _ in got.values()} == {T0}


def test_601_seconds_evicts_the_first(spark):
    got = _statuses(spark, [i * 60 for i in range(9)] + [601])
    assert got[0] == ("evicted", None, T0 + dt.timedelta(seconds=601))
    assert all(got[i][0] == "pending" for i in range(1, 10))


def test_every_67_seconds_never_flushes(spark):
    got = _statuses(spark, [i * 67 for i in range(40)])
    assert all(s in ("evicted", "pending") for s, _, _ in got.values())


def test_gap_resets_and_evicts_at_next_session(spark):
    seconds = [0, 60, 120] + [2000 + i * 30 for i in range(10)]
    got = _statuses(spark, seconds)
    assert [got[i][0] for i in range(3)] == ["evicted"] * 3
    assert got[0][2] == T0 + dt.timedelta(seconds=2000)
    assert all(got[i][0] == "batched" for i in range(3, 13))


def _brute_force(polls):
    """Plain sequential rule over each feed's polls, no sessions."""
    out = {}
    for feed in sorted({p[0] for p in polls}):
        mine = sorted([p for p in polls if p[0] == feed], key=lambda p: (p[2], p[1]))
        decided, left = run_buffer([p[1] for p in mine], [p[2] for p in mine])
        for pid, status, start, evicted in decided:
            out[pid] = (status, start, evicted)
        for pid, _ in left:
            out[pid] = ("pending", None, None)
    return out


@pytest.mark.parametrize("size", [1, 3])
def test_small_batch_sizes(spark, size):
    rows = [("f", i, T0 + dt.timedelta(seconds=10 * i)) for i in range(7)]
    df = spark.createDataFrame(rows, "feed_id string, poll_id bigint, captured_at timestamp")
    got = [r.status for r in assign_batches(df, size=size).orderBy("poll_id").collect()]
    assert got.count("batched") == (7 // size) * size


def test_chunked_scan_matches_sequential_rule_on_random_timelines(spark):
    import random

    from pyspark.sql import functions as F

    rng = random.Random(11)
    rows = []
    pid = 0
    for feed in ("a", "b", "c"):
        t = 0.0
        for _ in range(600):
            t += rng.choice([20, 45, 55, 60, 61, 64, 67, 70, 90, 300, 599, 600, 601, 1800])
            rows.append((feed, pid, T0 + dt.timedelta(seconds=t)))
            pid += 1
    df = spark.createDataFrame(rows, "feed_id string, poll_id bigint, captured_at timestamp")
    meta = [(f, p, int((c - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)) for f, p, c in rows]
    expected = _brute_force(meta)
    for chunk in (600, 3600):
        got = {r.poll_id: (r.status, r.bs, r.ev) for r in assign_batches(df, chunk_seconds=chunk)
               .withColumn("bs", F.unix_micros("batch_start")).withColumn("ev", F.unix_micros("evicted_at")).collect()}
        assert got == expected
