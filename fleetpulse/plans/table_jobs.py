"""Runnable jobs for landing files, table sinks and incremental metric refreshes."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import preset
from ..functions import local_date
from ..operators.dedup import dedup_latest
from ..operators.filters import require_not_null
from ..session import prepare, scratch_path
from ..sources import tables
from ..sources.landing import (
    enforce_budget,
    bind_columns,
    folder_date,
    folder_budget,
    parse_csv_text,
    read_text_files,
    write_csv_files,
)
from ..sources.storage import layer_docs, materialize_table, write_partitioned
from . import layers
from .refresh import newer_than_target, refresh_from_landed, replace_touched_dates, seed_table, upsert_by_key


def _gold_over_landed(spark: SparkSession, folder: str) -> DataFrame:
    return layers.metrics_from_staging(layers.staging_pings(tables.landed_pings(spark, folder)))


# ---------------------------------------------------------------- landed files


def read_landed_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV file texts read by position into the 16 raw text columns."""
    prepare(spark)
    parsed = parse_csv_text(tables.landed_files(spark, folder))
    staged = scratch_path(spark, "parsed-csv")
    parsed.write.mode("overwrite").parquet(staged)
    parsed = spark.read.parquet(staged)
    enforce_budget(parsed)
    return bind_columns(parsed)


def csv_error_budget_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing folder: files, records, bad records and whether the budget holds."""
    prepare(spark)
    return folder_budget(tables.landed_files(spark, folder))


def write_landing_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write landed rows as one CSV per batch path and read the files back."""
    prepare(spark)
    root = scratch_path(spark, "landing")
    landed = tables.landed_pings(spark, folder)
    write_csv_files(landed, root)
    parsed = parse_csv_text(read_text_files(spark, root))
    return bind_columns(parsed)


def materialize_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the silver table in its namespace, with descriptions, and read it back."""
    prepare(spark)
    silver = layers.silver_from_landed(tables.landed_pings(spark, folder))
    doc, cols = layer_docs("silver", silver.columns)
    name = materialize_table(
        silver, "gps_pings_table", layer=" silver ", location=scratch_path(spark, "silver-table"),
        table_doc=doc, column_docs=cols,
    )
    return spark.table(name).select(*preset.SILVER_COLUMNS)


def write_partitioned_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store silver partitioned by GPS day, sorted by line and vehicle; report pings per partition."""
    prepare(spark)
    path = scratch_path(spark, "silver-partitioned")
    silver = layers.silver_from_landed(tables.landed_pings(spark, folder))
    write_partitioned(silver, path, ["data_gps"], ["linha", "id_veiculo"])
    back = spark.read.parquet(path)
    return back.groupBy("data_gps").agg(F.count(F.lit(1)).alias("pings"))


# ---------------------------------------------------------------- refresh runs


def scan_folder(run_at: str = "run_started_at") -> F.Column:
    """``staging/YYYY/MM/DD/`` for the run's start date at UTC-3."""
    d = local_date(F.col(run_at))
    return F.concat(F.lit(preset.LANDING_ROOT + "/"), F.date_format(d, "yyyy/MM/dd"), F.lit("/"))


def scan_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder each refresh run reads."""
    prepare(spark)
    runs = tables.refresh_runs(spark, folder)
    return runs.select("run_id", scan_folder().alias("folder"))


def in_folders(landed: DataFrame, days: Iterable[date]) -> DataFrame:
    """Rows of the given day folders, by ranges of paths that the file scan can skip by."""
    spans: list[list[date]] = []
    for day in sorted(days):
        if spans and day - spans[-1][1] == timedelta(1):
            spans[-1][1] = day
        else:
            spans.append([day, day])
    ranges = [[f"{preset.LANDING_ROOT}/{day:%Y/%m/%d}/" for day in span] for span in spans]
    inside = [(F.col("arquivo") >= low) & (F.col("arquivo") < high[:-1] + "0") for low, high in ranges]
    return landed.filter(reduce(or_, inside, F.lit(False)))


def day_scan_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per refresh run: the folder date it reads, and the files and pings landed in it."""
    prepare(spark)
    runs = tables.refresh_runs(spark, folder).select("run_id", local_date(F.col("run_started_at")).alias("scan_date"))
    # As many days as the runs have, which is bounded by the calendar.
    days = [r.scan_date for r in runs.where("scan_date IS NOT NULL").select("scan_date").distinct().collect()]
    landed = in_folders(tables.landed_pings(spark, folder), days).select(folder_date().alias("scan_date"), "arquivo")
    # One row per folder day: the join below matches each run with one small row.
    per_day = landed.groupBy("scan_date").agg(
        F.count_distinct("arquivo").alias("files"), F.count(F.lit(1)).alias("pings")
    )
    joined = runs.join(per_day, "scan_date", "left")
    return joined.select(
        "run_id",
        "scan_date",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("pings", F.lit(0)).cast("bigint").alias("pings"),
    )


# ---------------------------------------------------------------- incremental metrics


def _seeded_target(spark: SparkSession, folder: str) -> str:
    path = scratch_path(spark, "metrics")
    return seed_table(spark, tables.metrics_target(spark, folder).select(*preset.GOLD_COLUMNS), path)


def newer_than_target_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh metric groups strictly newer than the target's latest capture."""
    prepare(spark)
    fresh = _gold_over_landed(spark, folder)
    sel = newer_than_target(fresh, tables.metrics_target(spark, folder))
    return sel.select("data", "linha", "periodo_dia", "total_registros", "etl_update_date")


def upsert_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all fresh metric rows into the metrics table by key; return the table."""
    prepare(spark)
    path = _seeded_target(spark, folder)
    return upsert_by_key(spark, path, _gold_over_landed(spark, folder))


def incremental_metrics_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed incremental refresh: merge only groups newer than the table; return the table."""
    prepare(spark)
    target = tables.metrics_target(spark, folder)
    path = _seeded_target(spark, folder)
    fresh = newer_than_target(_gold_over_landed(spark, folder), target)
    return upsert_by_key(spark, path, fresh)


def refresh_touched_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Safe refresh: merge the landed pings into silver by day and replace the metrics of those days."""
    prepare(spark)
    path = _seeded_target(spark, folder)
    refresh_from_landed(spark, tables.landed_pings(spark, folder), scratch_path(spark, "silver"), path)
    return _stored_metrics(spark, folder, path)


def _stored_metrics(spark: SparkSession, folder: str, path: str) -> DataFrame:
    like = tables.metrics_target(spark, folder).select(*preset.GOLD_COLUMNS)
    return spark.read.schema(like.schema).parquet(path).select(*preset.GOLD_COLUMNS)


def files_for_runs(runs: DataFrame, files: DataFrame, bad: DataFrame, max_bad: int = preset.MAX_BAD_RECORDS) -> DataFrame:
    """The landed files that the refresh ``runs`` read.

    A run reads its own day folder as landed by its start, and fails if that holds more
    than ``max_bad`` bad records. Files only add up, so the last run of a folder that
    does not fail reads all that the runs before it read. ``bad`` has ``arquivo, bad``.
    """
    day = F.regexp_extract("arquivo", r"^[^/]*/\d{4}/\d\d/\d\d/", 0).alias("day")
    landed = files.select("arquivo", day, F.col("landed_at").alias("at")).join(bad, "arquivo", "left")
    starts = runs.select(scan_folder().alias("day"), F.col("run_started_at").alias("at"), F.lit(None).cast("long").alias("bad"), F.lit(True).alias("run"))
    # Files landed at the very start of a run belong to it: a window by range takes equal times in.
    so_far = Window.partitionBy("day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    events = landed.select("day", "at", "bad", F.lit(False).alias("run")).unionByName(starts)
    events = events.withColumn("total", F.coalesce(F.sum("bad").over(so_far), F.lit(0)))
    last = events.where(F.col("run") & (F.col("total") <= max_bad)).groupBy("day").agg(F.max("at").alias("until"))
    return landed.join(last, "day").where("at <= until").select("arquivo")


def refresh_folders(spark: SparkSession, runs: DataFrame, files: DataFrame, silver_path: str, gold_path: str) -> None:
    """Do the given refresh runs: one as scheduled, or many that were missed.

    Only the runs' own day folders are read; a folder over its allowance of bad records
    changes nothing. New pings join silver by day, and the metrics of those days are replaced.
    """
    day = F.regexp_extract("arquivo", r"^[^/]*/\d{4}/\d\d/\d\d/", 0)
    files = files.join(runs.select(scan_folder().alias("day")).distinct(), day == F.col("day"), "left_semi")
    path = scratch_path(spark, "folder-files")
    parse_csv_text(files).write.parquet(path)
    parsed = spark.read.parquet(path)
    bad = parsed.groupBy("arquivo").agg(F.count_if("bad").alias("bad"))
    good = parsed.join(files_for_runs(runs, files.drop("content"), bad), "arquivo", "left_semi")
    refresh_from_landed(spark, bind_columns(good), silver_path, gold_path)


def run_folder_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every scheduled refresh, from an empty silver table and the stored metrics."""
    prepare(spark)
    path = _seeded_target(spark, folder)
    refresh_folders(spark, tables.refresh_runs(spark, folder), tables.landed_files(spark, folder), scratch_path(spark, "silver"), path)
    return _stored_metrics(spark, folder, path)


BACKFILL_FOLDER = "2026-05-08"


def backfill(spark: SparkSession, landed: DataFrame, target_path: str, folder_day: str) -> DataFrame:
    """Re-run one landing folder: recompute, from all silver, every metrics date its kept pings touch.

    Silver keeps the source file of each kept copy, so the touched dates are the
    GPS days of silver rows whose surviving copy came from the folder.
    """
    day = date.fromisoformat(folder_day)
    columns = ["arquivo", *[e.alias(c) for c, e in layers.staging_columns().items()]]
    # Only the GPS days that the folder holds can change: one value for each calendar day.
    gps_day = F.to_date("timestamp_gps").alias("day")
    days = [r[0] for r in require_not_null(in_folders(landed, [day]).select(*columns)).select(gps_day).distinct().collect()]
    typed = require_not_null(landed.select(*columns)).filter(F.to_date("timestamp_gps").isin(days) if days else F.lit(False))
    silver = layers.enrich(dedup_latest(typed), keep=("arquivo",))
    touched = silver.filter(folder_date() == F.lit(day)).select(F.col("data_gps").alias("data")).distinct()
    return replace_touched_dates(spark, target_path, layers.service_metrics(silver.drop("arquivo")), touched)


def backfill_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the 2026-05-08 landing folder against the existing metrics table."""
    prepare(spark)
    path = _seeded_target(spark, folder)
    table = backfill(spark, tables.landed_pings(spark, folder), path, BACKFILL_FOLDER)
    return table.select(
        "data", "linha", "periodo_dia", "qtd_veiculos", "total_registros", "velocidade_media", "etl_update_date"
    )


# ---------------------------------------------------------------- reference SQL

_L = layers.with_layers_sql

SCAN_DAY_SQL = (
    "SELECT run_id, 'staging/' || strftime(CAST(timezone('UTC', run_started_at) - INTERVAL 3 HOUR AS DATE), "
    "'%Y/%m/%d') || '/' AS folder FROM refresh_runs"
)
DAY_SCAN_REFRESH_SQL = (
    "WITH runs AS (SELECT run_id, CAST(timezone('UTC', run_started_at) - INTERVAL 3 HOUR AS DATE) AS scan_date "
    "FROM refresh_runs), landed AS (SELECT TRY_CAST(strptime(regexp_extract(arquivo, "
    "'^[^/]*/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS scan_date, arquivo FROM landed_pings), "
    "per_day AS (SELECT scan_date, count(DISTINCT arquivo) AS files, count(*) AS pings FROM landed "
    "GROUP BY scan_date) SELECT run_id, runs.scan_date, CAST(coalesce(files, 0) AS BIGINT) AS files, "
    "CAST(coalesce(pings, 0) AS BIGINT) AS pings FROM runs LEFT JOIN per_day USING (scan_date)"
)
NEWER_THAN_TARGET_SQL = _L(
    "SELECT data, linha, periodo_dia, total_registros, etl_update_date FROM gold "
    "WHERE etl_update_date > (SELECT max(etl_update_date) FROM metrics_target) "
    "OR (SELECT max(etl_update_date) FROM metrics_target) IS NULL"
)
UPSERT_BY_KEY_SQL = _L(
    "SELECT * FROM metrics_target t WHERE NOT EXISTS (SELECT 1 FROM gold u WHERE u.data = t.data "
    "AND u.linha IS NOT DISTINCT FROM t.linha AND u.periodo_dia = t.periodo_dia) UNION ALL SELECT * FROM gold"
)
INCREMENTAL_METRICS_MERGE_SQL = _L(
    "SELECT * FROM metrics_target t WHERE NOT EXISTS (SELECT 1 FROM gold u WHERE u.data = t.data "
    "AND u.linha IS NOT DISTINCT FROM t.linha AND u.periodo_dia = t.periodo_dia "
    "AND u.etl_update_date > (SELECT max(etl_update_date) FROM metrics_target)) "
    "UNION ALL SELECT * FROM gold WHERE etl_update_date > (SELECT max(etl_update_date) FROM metrics_target)"
)
REFRESH_TOUCHED_DATES_SQL = _L(
    "SELECT * FROM metrics_target WHERE data NOT IN (SELECT DISTINCT data_gps FROM silver) "
    "UNION ALL SELECT * FROM gold"
)
WRITE_PARTITIONED_SQL = _L("SELECT data_gps, count(*) AS pings FROM silver GROUP BY data_gps")
MATERIALIZE_TABLE_SQL = _L("SELECT * FROM silver")
WRITE_LANDING_CSV_SQL = "SELECT * FROM landed_pings"


def capture_delay_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train the reporting-delay model and list, per vehicle, held-out observed vs expected delay."""
    from .delay_model import delay_features, fit_and_flag

    prepare(spark)
    features = delay_features(tables.landed_pings(spark, folder))
    staged = scratch_path(spark, "delay-features")
    features.write.mode("overwrite").parquet(staged)
    flagged, scores = fit_and_flag(spark.read.parquet(staged))
    return flagged.withColumn("model_rmse", F.lit(scores["rmse"])).withColumn(
        "baseline_rmse", F.lit(scores["baseline_rmse"])
    )

BACKFILL_DAY_SQL = layers.with_layers_sql(
    "SELECT data, linha, periodo_dia, qtd_veiculos, total_registros, velocidade_media, etl_update_date "
    "FROM metrics_target WHERE data NOT IN (SELECT data_gps FROM touched) UNION ALL "
    "SELECT data, linha, periodo_dia, qtd_veiculos, total_registros, velocidade_media, etl_update_date "
    "FROM gold WHERE data IN (SELECT data_gps FROM touched)"
).replace(
    "\ngold AS (",
    "\ntouched AS (SELECT DISTINCT CAST(timezone('UTC', timestamp_gps) AS DATE) AS data_gps FROM ("
    + layers.STAGING_SQL.replace("SELECT ", "SELECT arquivo, ", 1)
    + ") s WHERE id_veiculo IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL "
    "AND timestamp_gps IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id_veiculo, timestamp_gps "
    "ORDER BY etl_update_date DESC NULLS LAST, " + layers._TIE_BREAK_SQL + ") = 1 "
    "AND arquivo LIKE 'staging/2026/05/08/%'),\ngold AS (",
    1,
)
