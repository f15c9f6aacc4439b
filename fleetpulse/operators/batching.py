"""Ten-poll batches with a ten-minute age limit (a count window with eviction).

Per feed, good polls are taken in capture order. Each arriving poll is appended
to a buffer; buffered polls captured more than ``max_age`` before it are evicted
(exactly ``max_age`` old stays); when the buffer holds ``size`` polls they form a
batch stamped with the earliest capture time and the buffer empties. Polls left
at the end are pending.

The rule is sequential, but its state is tiny: the buffer is always the last
``k < size`` polls seen. So a feed's timeline is cut into fixed chunks (at least
``max_age`` long) and scanned in parallel, like a parallel prefix over a small
automaton:

1. every chunk is simulated once per possible entry state ``k`` (the last ``k``
   polls before the chunk, which can only be polls of the previous ``max_age``
   seconds: older ones are evicted by the chunk's first poll), giving a
   transition table of ``size`` rows per chunk;
2. per feed, the transition tables are composed in chunk order (one small row per
   chunk and state), which fixes each chunk's true entry state;
3. every chunk is simulated again from its true entry state to emit decisions.

Every group is bounded by the chunk length, never by the size of a feed, so one
feed holding a large share of all polls is still spread over many tasks. Python
only sees one small metadata row per poll, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import preset

BATCHED = "batched"
EVICTED = "evicted"
PENDING = "pending"

CHUNK_SECONDS = 6 * 3600
TRANSITION_SCHEMA = "feed_id string, chunk bigint, state bigint, exit_state bigint, first_t_us bigint"
ENTRY_SCHEMA = "feed_id string, chunk bigint, entry_state bigint, exit_state bigint, first_t_us bigint, next_first_t_us bigint"
DECISION_SCHEMA = (
    "feed_id string, poll_id bigint, t_us bigint, status string, batch_start_us bigint, evicted_at_us bigint, "
    "priority int, chunk bigint"
)


def run_buffer(
    poll_ids: Iterable[int],
    times_us: Iterable[int],
    size: int = preset.BATCH_SIZE,
    max_age_us: int | None = preset.BATCH_MAX_AGE_SECONDS * 1_000_000,
    buffer: list[tuple[int, int]] | None = None,
) -> tuple[list[tuple[int, str, int | None, int | None]], list[tuple[int, int]]]:
    """Apply the buffer rule to polls in capture order.

    ``buffer`` holds ``(poll_id, t_us)`` of polls still buffered from earlier input.
    Returns the decided polls as ``(poll_id, status, batch_start_us, evicted_at_us)``
    and the polls still buffered afterwards.
    """
    buf: list[tuple[int, int]] = list(buffer or [])
    decided: list[tuple[int, str, int | None, int | None]] = []
    for pid, t in zip(poll_ids, times_us):
        buf.append((int(pid), int(t)))
        if max_age_us is not None:
            limit = int(t) - max_age_us
            k = 0
            while k < len(buf) and buf[k][1] < limit:
                k += 1
            for old_pid, _ in buf[:k]:
                decided.append((old_pid, EVICTED, None, int(t)))
            del buf[:k]
        if len(buf) == size:
            start = buf[0][1]
            for b_pid, _ in buf:
                decided.append((b_pid, BATCHED, start, None))
            buf = []
    return decided, buf


def _simulate(ctx: pd.DataFrame, own: pd.DataFrame, state: int, size: int, max_age_us: int):
    k = min(state, len(ctx))
    buffer = list(zip(ctx["poll_id"].tolist()[len(ctx) - k:], ctx["t_us"].tolist()[len(ctx) - k:])) if k else []
    return run_buffer(own["poll_id"].to_numpy(), own["t_us"].to_numpy(), size, max_age_us, buffer=buffer)


def _split(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = pdf.sort_values(["t_us", "poll_id"], kind="mergesort")
    return pdf[pdf["is_context"]], pdf[~pdf["is_context"]]


def _transitions(pdf: pd.DataFrame, size: int, max_age_us: int) -> pd.DataFrame:
    ctx, own = _split(pdf)
    if own.empty:
        return pd.DataFrame(columns=["feed_id", "chunk", "state", "exit_state", "first_t_us"])
    rows, seen = [], {}
    for state in range(size):
        k = min(state, len(ctx))
        if k not in seen:
            seen[k] = len(_simulate(ctx, own, k, size, max_age_us)[1])
        rows.append((state, seen[k]))
    out = pd.DataFrame(rows, columns=["state", "exit_state"])
    out["feed_id"] = pdf["feed_id"].iloc[0]
    out["chunk"] = int(pdf["chunk"].iloc[0])
    out["first_t_us"] = int(own["t_us"].iloc[0])
    return out[["feed_id", "chunk", "state", "exit_state", "first_t_us"]]


def _compose(pdf: pd.DataFrame) -> pd.DataFrame:
    table = {(int(c), int(s)): int(e) for c, s, e in zip(pdf["chunk"], pdf["state"], pdf["exit_state"])}
    firsts = pdf.drop_duplicates("chunk").sort_values("chunk")
    chunks = firsts["chunk"].astype("int64").tolist()
    first_t = firsts["first_t_us"].astype("int64").tolist()
    start = pdf["start_state"].dropna()
    rows, state = [], int(start.iloc[0]) if len(start) else 0
    for i, c in enumerate(chunks):
        nxt = first_t[i + 1] if i + 1 < len(chunks) else None
        rows.append((pdf["feed_id"].iloc[0], c, state, table[(c, state)], first_t[i], nxt))
        state = table[(c, state)]
    out = pd.DataFrame(rows, columns=["feed_id", "chunk", "entry_state", "exit_state", "first_t_us", "next_first_t_us"])
    return out.astype({"next_first_t_us": "Int64"})


def _decide(pdf: pd.DataFrame, size: int, max_age_us: int) -> pd.DataFrame:
    ctx, own = _split(pdf)
    cols = ["feed_id", "poll_id", "t_us", "status", "batch_start_us", "evicted_at_us", "priority", "chunk"]
    if own.empty:
        return pd.DataFrame(columns=cols)
    state = int(pdf["entry_state"].iloc[0])
    nxt = pdf["next_first_t_us"].iloc[0]
    decided, left = _simulate(ctx, own, state, size, max_age_us)
    context_ids = set(ctx["poll_id"].tolist())
    rows = []
    for pid, status, start, evicted in decided:
        rows.append((pid, status, start, evicted, 2 if pid in context_ids else 3))
    for pid, _ in left:
        # Still buffered at the chunk end: the next poll comes after this chunk and is
        # more than max_age later, so it evicts the poll; with no next poll it is pending.
        fallback = (PENDING, None, None) if pd.isna(nxt) else (EVICTED, None, int(nxt))
        rows.append((pid, *fallback, 1 if pid in context_ids else 0))
    out = pd.DataFrame(rows, columns=["poll_id", "status", "batch_start_us", "evicted_at_us", "priority"])
    times = pdf.drop_duplicates("poll_id").set_index("poll_id")["t_us"]
    out["t_us"] = times.loc[out["poll_id"]].to_numpy()
    out["feed_id"] = pdf["feed_id"].iloc[0]
    out["chunk"] = int(pdf["chunk"].iloc[0])
    out["batch_start_us"] = out["batch_start_us"].astype("Int64")
    out["evicted_at_us"] = out["evicted_at_us"].astype("Int64")
    return out[cols]


def chunk_of(t_us, chunk_seconds: int = CHUNK_SECONDS):
    """Chunk number of a microsecond timestamp column."""
    return F.floor(t_us / F.lit(int(chunk_seconds) * 1_000_000)).cast("bigint")


def chunk_scan(
    meta: DataFrame,
    size: int = preset.BATCH_SIZE,
    max_age_seconds: int = preset.BATCH_MAX_AGE_SECONDS,
    chunk_seconds: int = CHUNK_SECONDS,
    starts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The chunked scan over ``meta`` (``feed_id, poll_id, t_us``): decision rows and chunk entry states.

    Decision rows carry a ``priority`` (a decision in the poll's own chunk beats one
    in the next chunk, and a made decision beats a fallback) and their source
    ``chunk``. ``starts`` (``feed_id, start_chunk, start_state``) resumes a feed at
    ``start_chunk`` with a known buffer size: earlier polls then serve only as that
    chunk's context. Polls left in a buffer are then all pending, since polls of chunks
    yet to come may evict them; :func:`settle` tells which.
    """
    max_age_us = int(max_age_seconds) * 1_000_000
    chunk_us = max(int(chunk_seconds), int(max_age_seconds)) * 1_000_000
    own_chunk = F.floor(F.col("t_us") / F.lit(chunk_us)).cast("bigint")
    # A poll within max_age of the next chunk's start is also context of that chunk.
    in_next = (own_chunk + 1) * F.lit(chunk_us) - F.col("t_us") <= F.lit(max_age_us)
    roles = F.array(
        F.struct(own_chunk.alias("chunk"), F.lit(False).alias("is_context")),
        F.when(in_next, F.struct((own_chunk + 1).alias("chunk"), F.lit(True).alias("is_context"))),
    )
    exploded = (
        meta.select("feed_id", "poll_id", "t_us", F.explode(roles).alias("role"))
        .filter(F.col("role").isNotNull())
        .select("feed_id", "poll_id", "t_us", "role.chunk", "role.is_context")
    )
    if starts is not None:
        exploded = exploded.join(starts.select("feed_id", "start_chunk"), "feed_id").filter(
            F.col("chunk") >= F.col("start_chunk")
        ).drop("start_chunk")

    def transitions(pdf: pd.DataFrame) -> pd.DataFrame:
        return _transitions(pdf, size, max_age_us)

    def decide(pdf: pd.DataFrame) -> pd.DataFrame:
        return _decide(pdf, size, max_age_us)

    table = exploded.groupBy("feed_id", "chunk").applyInPandas(transitions, TRANSITION_SCHEMA)
    if starts is not None:
        first = starts.select("feed_id", F.col("start_chunk").alias("chunk"), F.col("start_state").cast("bigint"))
        table = table.join(first, ["feed_id", "chunk"], "left")
    else:
        table = table.withColumn("start_state", F.lit(None).cast("bigint"))
    entries = table.groupBy("feed_id").applyInPandas(_compose, ENTRY_SCHEMA)
    known = entries if starts is None else entries.withColumn("next_first_t_us", F.lit(None).cast("bigint"))
    located = exploded.join(known, ["feed_id", "chunk"])
    decisions = located.groupBy("feed_id", "chunk").applyInPandas(decide, DECISION_SCHEMA)
    return decisions, entries


_DECIDED = ["t_us", "status", "batch_start_us", "evicted_at_us"]


def _best(decisions: DataFrame) -> DataFrame:
    best = decisions.groupBy("feed_id", "poll_id").agg(F.max_by(F.struct(*_DECIDED, "chunk"), F.col("priority")).alias("d"))
    return best.select("feed_id", "poll_id", "d.*")


def _statuses(best: DataFrame) -> DataFrame:
    times = {"captured_at": "t_us", "batch_start": "batch_start_us", "evicted_at": "evicted_at_us"}
    at = {name: F.timestamp_micros(us).alias(name) for name, us in times.items()}
    return best.select("feed_id", "poll_id", at["captured_at"], "status", at["batch_start"], at["evicted_at"])


def best_decisions(decisions: DataFrame) -> DataFrame:
    """One status per poll from its decision rows (highest priority wins)."""
    return _statuses(_best(decisions))


def settle(decisions: DataFrame, entries: DataFrame) -> DataFrame:
    """One status per poll from the rows of resumed scans, as :func:`best_decisions`.

    A poll left in the buffer at the end of a chunk is evicted by the first poll of the
    feed's next chunk, if there is one by now.
    """
    later = F.lead("first_t_us").over(Window.partitionBy("feed_id").orderBy("chunk"))
    best = _best(decisions).join(entries.select("feed_id", "chunk", later.alias("later")), ["feed_id", "chunk"])
    gone = (F.col("status") == PENDING) & F.col("later").isNotNull()
    status = F.when(gone, F.lit(EVICTED)).otherwise(F.col("status"))
    evicted = F.when(gone, F.col("later")).otherwise(F.col("evicted_at_us"))
    return _statuses(best.withColumn("evicted_at_us", evicted).withColumn("status", status))


def number_batches(meta: DataFrame, size: int, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Batches of ``size`` consecutive polls of a feed, without an age limit.

    A poll's place in its feed is the number of polls in earlier chunks, from one small
    row for each chunk, plus its place in its own chunk.
    """
    rows = meta.withColumn("chunk", chunk_of(F.col("t_us"), chunk_seconds))
    earlier = Window.partitionBy("feed_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("feed_id", "chunk").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    inside = Window.partitionBy("feed_id", "chunk").orderBy("t_us", "poll_id")
    rows = rows.withColumn("place", F.row_number().over(inside) - 1).join(counts, ["feed_id", "chunk"])
    rows = rows.withColumn("batch", F.floor((F.col("before") + F.col("place")) / size))
    batch = Window.partitionBy("feed_id", "batch")
    full = F.count(F.lit(1)).over(batch) == size
    rows = rows.withColumn("full", full).withColumn("first_us", F.min("t_us").over(batch))
    return rows.select(
        "feed_id",
        "poll_id",
        F.timestamp_micros("t_us").alias("captured_at"),
        F.when(F.col("full"), F.lit(BATCHED)).otherwise(F.lit(PENDING)).alias("status"),
        F.when(F.col("full"), F.timestamp_micros("first_us")).alias("batch_start"),
        F.lit(None).cast("timestamp").alias("evicted_at"),
    )


def assign_batches(
    polls: DataFrame,
    size: int = preset.BATCH_SIZE,
    max_age_seconds: int | None = preset.BATCH_MAX_AGE_SECONDS,
    feed: str = "feed_id",
    poll: str = "poll_id",
    captured: str = "captured_at",
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Status of every good poll: batched (with ``batch_start``), evicted (with ``evicted_at``) or pending.

    ``polls`` must hold one row per good poll. Output columns: ``feed_id, poll_id,
    captured_at, status, batch_start, evicted_at``.
    """
    meta = polls.select(
        F.col(feed).alias("feed_id"), F.col(poll).alias("poll_id"), F.unix_micros(F.col(captured)).alias("t_us")
    )
    if max_age_seconds is None:
        return number_batches(meta, size, chunk_seconds)
    decisions, _ = chunk_scan(meta, size, max_age_seconds, chunk_seconds)
    return best_decisions(decisions)
