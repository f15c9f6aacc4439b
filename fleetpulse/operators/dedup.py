"""Keep one row per key, choosing the survivor by an ordering.

All three deduplications of the pipeline are the same operator with a different
scope and order: first copy within a poll, last poll within a batch, latest
capture across batches. ``dropDuplicates`` cannot replace them because it does
not choose the survivor. A window partitioned by the key with ``row_number() == 1``
lets Spark insert a partial ``WindowGroupLimit`` before the shuffle, so a key
repeated many times (a replaying tracker) is cut down on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import preset

_RANK = "__keep_rank"


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Rows ranked first within each key by ``order_by``; NULL keys group together."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def dedup_first_in_snapshot(
    df: DataFrame, keys: Sequence[str] = preset.PING_KEY, poll: str = "poll_id", pos: str = "pos"
) -> DataFrame:
    """Within each poll keep the copy of a key with the smallest feed position.

    A poll delivered twice has identical rows, so its copies tie on position and
    one of them survives: this also removes repeated deliveries.
    """
    return keep_first(df, [poll, *keys], [F.col(pos).asc()])


def dedup_last_in_batch(
    df: DataFrame,
    keys: Sequence[str] = preset.PING_KEY,
    batch: Sequence[str] = ("feed_id", "batch_start"),
    captured: str = "captured_at",
    poll: str = "poll_id",
    pos: str = "pos",
) -> DataFrame:
    """Within each batch keep the copy of a key from the latest poll."""
    return keep_first(df, [*batch, *keys], [F.col(captured).desc(), F.col(poll).desc(), F.col(pos).asc()])


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str] = preset.PING_KEY,
    order_by: str = "etl_update_date",
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, for each key, the copy with the greatest ``order_by``; NULL ranks last.

    Copies tied on ``order_by`` are resolved by ``tie_break`` columns in ascending
    order (NULL last). The default is the staging tie-break columns present in
    ``df``: every other silver column is derived from them, so staging rows and
    silver rows resolve ties the same way, and the result never depends on
    partitioning. The metric inputs come first, so a projection that keeps only
    them picks a copy with the same metric values. The extra sort keys are only
    compared between tied copies.
    """
    if tie_break is None:
        tie_break = [c for c in preset.TIE_BREAK_COLUMNS if c in df.columns and c not in keys and c != order_by]
    tie = [F.col(c).asc_nulls_last() for c in tie_break]
    return keep_first(df, list(keys), [F.col(order_by).desc_nulls_last(), *tie])


def latest_per_group(df: DataFrame, group: Sequence[str], order_by: str) -> DataFrame:
    """The row with the greatest ``order_by`` in each group; ties by the staging columns, ascending."""
    tie = [F.col(c).asc_nulls_last() for c in preset.TIE_BREAK_COLUMNS if c in df.columns and c not in group
           and c != order_by]
    return keep_first(df, list(group), [F.col(order_by).desc_nulls_last(), *tie])
