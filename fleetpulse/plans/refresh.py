"""Incremental maintenance of the metrics table on plain partitioned Parquet.

Two modes:

* **Keyed merge** (classic incremental model): freshly computed metric groups whose
  latest capture is newer than anything in the table replace rows with the same
  (day, line, period) key; NULL lines match null-safely.
* **Touched dates** (safe): every GPS day that received pings is recomputed whole
  from all of silver and replaces that day in the table. Distinct counts and
  rounded means cannot be added across runs, so this is the mode that stays equal
  to a full rebuild when late fixes arrive for finished days.

Both read only the partitions they touch (the touched dates are a short list of
calendar days, so they are collected to build a literal partition filter) and
rewrite only those partitions with dynamic partition overwrite. The merged
partitions are first written to a staging folder because the table being
replaced is also being read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..session import scratch_path
from ..sources.files import remove_folder
from ..sources.storage import stored_once, table_exists, write_partitioned
from . import layers


def newer_than_target(fresh: DataFrame, target: DataFrame, col: str = "etl_update_date") -> DataFrame:
    """Rows of ``fresh`` whose ``col`` is strictly greater than the greatest ``col`` in ``target``.

    An empty target selects every row. The maximum is an uncorrelated scalar
    subquery, evaluated once.
    """
    top = target.agg(F.max(col)).scalar()
    return fresh.filter((F.col(col) > top) | top.isNull())


def _key_match(keys: Sequence[str], left: str, right: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def merge_by_key(target: DataFrame, updates: DataFrame, keys: Sequence[str] = preset.GOLD_KEY) -> DataFrame:
    """Target rows whose key is not in ``updates`` (null-safe), plus all ``updates`` rows."""
    kept = target.alias("t").join(
        updates.select(*keys).distinct().alias("u"), _key_match(keys, "t", "u"), "left_anti"
    )
    return kept.select(*target.columns).unionByName(updates.select(*target.columns))


def replace_dates(target: DataFrame, fresh: DataFrame, dates: DataFrame, day: str = "data") -> DataFrame:
    """Target rows of dates not in ``dates`` plus ``fresh`` rows of dates in ``dates``."""
    d = dates.select(F.col(day)).distinct()
    kept = target.join(d, day, "left_anti")
    new = fresh.join(d, day, "left_semi")
    return kept.unionByName(new.select(*target.columns))


def _distinct_days(df: DataFrame, day: str) -> list:
    # One row per calendar day touched by this run: bounded by the calendar, not the data.
    return [r[0] for r in df.select(day).distinct().collect()]


def rewrite_partitions(
    spark: SparkSession,
    path: str,
    build,
    touched_days: list,
    day: str = "data",
    like: DataFrame | None = None,
) -> None:
    """Rewrite the ``touched_days`` partitions of the table at ``path`` with ``build(current)``.

    ``current`` is the table restricted to the touched partitions (a literal
    partition filter, so other partitions are not read). The result is staged
    first, then written with dynamic partition overwrite.
    """
    current = spark.read.schema(like.schema).parquet(path) if like is not None else spark.read.parquet(path)
    current = current.filter(F.col(day).isin(touched_days)) if touched_days else current.limit(0)
    staged = scratch_path(spark, "merge-stage")
    build(current).write.mode("overwrite").parquet(staged)
    merged = spark.read.parquet(staged)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_partitioned(merged, path, [day])
    remove_folder(spark, staged)


def clear_partitions(spark: SparkSession, path: str, days: list, day: str = "data") -> None:
    """Empty the given day partitions of the table at ``path`` with a static-partition overwrite.

    Dynamic overwrite only replaces partitions that receive rows, so a day that must
    end with no rows is overwritten explicitly with nothing, through a temporary
    external table over the same folder (dropping it leaves the data in place).
    """
    if not days:
        return
    name = f"fleetpulse_clear_{uuid.uuid4().hex[:12]}"
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    try:
        fields = [f for f in spark.table(name).schema.fields if f.name != day]
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
        for d in days:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{day}` = DATE'{d}') SELECT {nothing} FROM range(0)")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def upsert_by_key(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str] = preset.GOLD_KEY,
    day: str = "data",
) -> DataFrame:
    """Merge ``updates`` into the table at ``path`` by key and return the whole table.

    The first run creates the table. Later runs replace rows whose key matches an
    update, insert new keys and delete nothing; only partitions that updates touch
    are rewritten, so replaying the same updates leaves the table unchanged.
    """
    if not table_exists(spark, path):
        write_partitioned(updates, path, [day])
    else:
        staged_path = scratch_path(spark, "updates")
        updates.write.mode("overwrite").parquet(staged_path)
        staged = spark.read.schema(updates.schema).parquet(staged_path).select(*updates.columns)
        touched = _distinct_days(staged, day)
        rewrite_partitions(spark, path, lambda cur: merge_by_key(cur, staged, keys), touched, day, like=staged)
        remove_folder(spark, staged_path)
    return spark.read.schema(updates.schema).parquet(path).select(*updates.columns)


def replace_touched_dates(
    spark: SparkSession, path: str, fresh: DataFrame, touched: DataFrame, day: str = "data"
) -> DataFrame:
    """Replace whole dates of the table at ``path``: rows of touched dates become ``fresh`` rows.

    A touched date for which ``fresh`` has no rows ends empty. Returns the whole table.
    """
    staged_path = scratch_path(spark, "fresh")
    fresh.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.schema(fresh.schema).parquet(staged_path).select(*fresh.columns)
    touched_days = _distinct_days(touched, day)
    if not table_exists(spark, path):
        write_partitioned(staged, path, [day])
        remove_folder(spark, staged_path)
        return spark.read.schema(fresh.schema).parquet(path).select(*fresh.columns)
    fresh_days = set(_distinct_days(staged, day))
    rewrite_partitions(
        spark,
        path,
        lambda cur: replace_dates(cur, staged, touched.select(day)),
        [d for d in touched_days if d in fresh_days],
        day,
        like=staged,
    )
    clear_partitions(spark, path, [d for d in touched_days if d not in fresh_days], day)
    remove_folder(spark, staged_path)
    return spark.read.schema(fresh.schema).parquet(path).select(*fresh.columns)


def upsert_gold(spark: SparkSession, gold: DataFrame, path: str) -> DataFrame:
    """Create the metrics table on the first run, else merge by (day, line, period)."""
    return upsert_by_key(spark, path, gold)


def seed_table(spark: SparkSession, source: DataFrame, path: str, day: str = "data") -> str:
    """Copy an existing table into a partitioned working table at ``path``."""
    write_partitioned(source, path, [day])
    return path


def merge_into_silver(spark: SparkSession, landed: DataFrame, silver_path: str, stage: str | None = None) -> list:
    """Merge landed text rows into the silver table by GPS day; return the touched days.

    Only the touched day partitions are read and rewritten; within them the latest
    capture of each fix wins, so a late but older copy never replaces a newer one.
    ``stage`` is a folder for this piece of work: repeated with the same one after a failure,
    it publishes the days merged before the failure, even if silver lost some of them.
    """
    stage = stage or scratch_path(spark, "silver-merge")
    new = stored_once(spark, f"{stage}/new", lambda: layers.silver_from_landed(landed)).select(*preset.SILVER_COLUMNS)
    days = _distinct_days(new, "data_gps")
    if not days:
        return days

    def merged() -> DataFrame:
        if not table_exists(spark, silver_path):
            return new
        current = spark.read.parquet(silver_path).filter(F.col("data_gps").isin(days))
        return layers.dedup_latest(current.select(*preset.SILVER_COLUMNS).unionByName(new))

    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_partitioned(stored_once(spark, f"{stage}/merged", merged), silver_path, ["data_gps"], ["linha", "id_veiculo"])
    return days


def refresh_from_landed(
    spark: SparkSession, landed: DataFrame, silver_path: str, gold_path: str, stage: str | None = None
) -> None:
    """Merge landed rows into silver, then recompute and replace the metrics of the touched days."""
    days = merge_into_silver(spark, landed, silver_path, stage)
    if not days:
        return
    silver = spark.read.parquet(silver_path).filter(F.col("data_gps").isin(days)).select(*preset.SILVER_COLUMNS)
    touched = spark.createDataFrame([(d,) for d in days], "data date")
    replace_touched_dates(spark, gold_path, layers.service_metrics(silver), touched)


def rebuild_days(spark: SparkSession, landed: DataFrame, days: list, silver_path: str, gold_path: str) -> None:
    """Build silver and the metrics of some GPS days anew from all their landed rows.

    For days where landed rows were withdrawn, which a merge would keep. ``landed`` may
    hold rows of other days too; they are left out.
    """
    stage = scratch_path(spark, "rebuilt")
    layers.silver_from_landed(landed).where(F.col("data_gps").isin(days)).write.parquet(stage)
    silver = spark.read.parquet(stage).select(*preset.SILVER_COLUMNS)
    filled = set(_distinct_days(silver, "data_gps"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_partitioned(silver, silver_path, ["data_gps"], ["linha", "id_veiculo"])
    clear_partitions(spark, silver_path, [day for day in days if day not in filled], "data_gps")
    replace_touched_dates(spark, gold_path, layers.service_metrics(silver), spark.createDataFrame([(d,) for d in days], "data date"))
    remove_folder(spark, stage)
