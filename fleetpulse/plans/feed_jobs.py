"""Runnable jobs over the raw feed polls (``feed_polls`` in the data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..functions import epoch_ms_to_instant, iso_text_in_zone
from ..operators.batching import BATCHED, EVICTED, PENDING, assign_batches
from ..session import prepare, scratch_path
from ..sources import tables
from ..sources.landing import bind_columns, check_budget, landing_text, parse_csv_text, read_text_files, write_csv_files
from ..sources.snapshots import (
    classify_polls,
    decode_polls,
    explode_snapshot,
    good_records_from_decoded,
    good_poll_records,
    map_fields,
    polls_from_decoded,
    read_snapshots,
    record_keys,
)
from ..sources.storage import read_partitioned, write_partitioned
from . import collector, layers
from .refresh import upsert_gold


def _records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of parseable polls, one row per (poll, position)."""
    return explode_snapshot(tables.feed_polls(spark, folder)).dropDuplicates(["poll_id", "pos"])


def read_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per poll with its parse status."""
    prepare(spark)
    return read_snapshots(tables.feed_polls(spark, folder))


def explode_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every parseable poll with its id text and epoch fix time."""
    prepare(spark)
    return record_keys(_records(spark, folder)).select("poll_id", "pos", "codigo", "data_hora")


def map_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 known feed keys of every record under their table names and types."""
    prepare(spark)
    mapped = map_fields(_records(spark, folder))
    return mapped.select("poll_id", "pos", *[name for _, name in preset.FEED_FIELD_MAP])


def stamp_capture_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every record stamped with its poll's capture time."""
    prepare(spark)
    return _records(spark, folder).select("poll_id", "pos", F.col("captured_at").alias("timestamp_captura"))


def drop_failed_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """Good and rejected polls with the first rejection reason."""
    prepare(spark)
    return classify_polls(tables.feed_polls(spark, folder))


def union_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all good polls, duplicates across and within polls kept."""
    prepare(spark)
    recs = good_poll_records(tables.feed_polls(spark, folder)).dropDuplicates(["poll_id", "pos"])
    return recs.select("feed_id", "poll_id", "pos", "id_veiculo", "timestamp_gps", "velocidade")


def epoch_ms_to_local_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fix instants from epoch milliseconds and their local wall-clock text."""
    prepare(spark)
    keys = record_keys(_records(spark, folder)).filter(F.col("data_hora").isNotNull())
    ts = epoch_ms_to_instant(F.col("data_hora"))
    return keys.select("poll_id", "pos", ts.alias("timestamp_gps"), iso_text_in_zone(ts).alias("local_text"))


def dedup_first_in_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """First copy of each vehicle fix within each good poll."""
    prepare(spark)
    kept = collector.first_copies(tables.feed_polls(spark, folder))
    return kept.select("poll_id", "pos", "id_veiculo", "timestamp_gps", "velocidade")


def batch_polls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch status and start of every good poll."""
    prepare(spark)
    return collector.poll_batches(tables.feed_polls(spark, folder)).select(
        "feed_id", "poll_id", "status", "batch_start"
    )


def evict_stale_polls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Good polls evicted from the buffer for age, with the time of eviction."""
    prepare(spark)
    st = collector.poll_batches(tables.feed_polls(spark, folder))
    return st.filter(F.col("status") == EVICTED).select("feed_id", "poll_id", "evicted_at")


def dedup_last_in_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Copy of each vehicle fix from the latest poll of its batch."""
    prepare(spark)
    kept = collector.landed_records(tables.feed_polls(spark, folder))
    return kept.select("feed_id", "batch_start", "poll_id", "pos", "id_veiculo", "timestamp_gps", "velocidade")


def to_landing_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records of good polls rendered as landing text."""
    prepare(spark)
    recs = good_poll_records(tables.feed_polls(spark, folder)).dropDuplicates(["poll_id", "pos"])
    text = landing_text(recs)
    return text.select("poll_id", "pos", "timestamp_gps", "timestamp_captura", "ignicao", "capacidade_pe")


def feed_health(polls: DataFrame) -> DataFrame:
    """Per feed and UTC day: polls, rejected, batched, evicted, pending and batches."""
    classified = classify_polls(polls)
    statuses = collector.poll_batches(polls).select("poll_id", "status", "batch_start")
    joined = classified.join(statuses, "poll_id", "left")
    return joined.groupBy("feed_id", F.to_date("captured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(~F.col("good")).alias("rejected"),
        F.count_if(F.col("status") == BATCHED).alias("batched"),
        F.count_if(F.col("status") == EVICTED).alias("evicted"),
        F.count_if(F.col("status") == PENDING).alias("pending"),
        F.count_distinct(F.when(F.col("status") == BATCHED, F.col("batch_start"))).alias("batches"),
    )


def feed_health_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return feed_health(tables.feed_polls(spark, folder))


# ---------------------------------------------------------------- whole collector and system


def land_feed(spark: SparkSession, polls: DataFrame, out_root: str) -> dict[str, str]:
    """Run the collector: quarantine rejected polls, report poll statuses, land CSV batches.

    Bodies are parsed once into ``decoded`` (records with their poll's rejection
    reason); everything else reads that. Writes under ``out_root``: ``quarantine``
    (rejected polls with reason), ``poll_status`` (batched, evicted and pending
    polls), ``landed_rows`` (the landed rows with their poll columns, as Parquet) and
    ``landing`` (one CSV per batch in date folders). Every write replaces its
    target, so a rerun after a failure neither loses nor duplicates rows. Returns
    the paths.
    """
    paths = {k: f"{out_root}/{k}" for k in ("decoded", "quarantine", "poll_status", "landed_rows", "landing")}
    decode_polls(polls).write.mode("overwrite").parquet(paths["decoded"])
    decoded = spark.read.parquet(paths["decoded"])
    classes = polls_from_decoded(decoded)
    classes.filter(~F.col("good")).write.mode("overwrite").parquet(paths["quarantine"])
    good = classes.filter(F.col("good")).select("feed_id", "poll_id", "captured_at")
    assign_batches(good).write.mode("overwrite").parquet(paths["poll_status"])
    statuses = spark.read.parquet(paths["poll_status"])
    records = good_records_from_decoded(decoded)
    collector.landed_records(polls, statuses, records).write.mode("overwrite").parquet(paths["landed_rows"])
    landed = spark.read.parquet(paths["landed_rows"])
    write_csv_files(landing_text(landed), paths["landing"])
    return paths


def feed_to_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the feed as CSV batches and return one row per landed record."""
    prepare(spark)
    paths = land_feed(spark, tables.feed_polls(spark, folder), scratch_path(spark, "collector"))
    landed = spark.read.parquet(paths["landed_rows"])
    return landed.select(
        "feed_id",
        "arquivo",
        "poll_id",
        "captured_at",
        "id_veiculo",
        "linha",
        "timestamp_gps",
        "velocidade",
        "latitude",
        "longitude",
    )


def feed_to_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole system: feed polls to landed CSV, staging, silver and the metrics table."""
    prepare(spark)
    root = scratch_path(spark, "system")
    paths = land_feed(spark, tables.feed_polls(spark, folder), root)
    # Bad records are counted while staging is written, so that each file is parsed once.
    bad = Observation("bad records")
    parsed = parse_csv_text(read_text_files(spark, paths["landing"])).observe(bad, F.count_if("bad").alias("n"))
    staging = layers.staging_pings(bind_columns(parsed))
    staging.write.mode("overwrite").parquet(f"{root}/staging")
    check_budget(bad.get["n"])
    silver = layers.trusted_pings(spark.read.parquet(f"{root}/staging"))
    write_partitioned(silver, f"{root}/silver", ["data_gps"], ["linha", "id_veiculo"])
    gold = layers.service_metrics(read_partitioned(spark, f"{root}/silver", like=silver))
    return upsert_gold(spark, gold, f"{root}/gold")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables, used by the test-suite as independent
# statements of what each job returns.

_POLLS_SQL = """
WITH polls AS (SELECT * FROM feed_polls QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY poll_id) = 1),
parsed AS (
  SELECT feed_id, poll_id, captured_at, error,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM polls),
arrays AS (
  SELECT *, CASE WHEN json_type(j) = 'ARRAY' THEN j
                 WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.veiculos') = 'ARRAY' THEN json_extract(j, '$.veiculos')
            END AS a
  FROM parsed),
classified AS (
  SELECT feed_id, poll_id, captured_at, error, a,
    CASE WHEN error IS NOT NULL THEN 'fetch_error'
         WHEN j IS NULL THEN 'bad_json'
         WHEN a IS NULL OR json_array_length(a) = 0 THEN 'no_records'
         WHEN NOT list_bool_or(list_transform(CAST(a AS JSON[]), lambda r: coalesce(json_exists(r, '$.codigo'), false)))
           THEN 'no_id'
         WHEN NOT list_bool_or(list_transform(CAST(a AS JSON[]), lambda r: coalesce(json_exists(r, '$.dataHora'), false)))
           THEN 'no_time'
    END AS reason
  FROM arrays),
records AS (
  SELECT feed_id, poll_id, captured_at, reason,
         unnest(CAST(a AS JSON[])) AS rec, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos
  FROM classified WHERE error IS NULL AND a IS NOT NULL)
"""


def _num_sql(key: str, type_name: str) -> str:
    return (
        f"CASE WHEN json_type(rec, '$.{key}') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'VARCHAR') "
        f"THEN TRY_CAST(rec ->> '{key}' AS {type_name}) END"
    )


_MAPPED_SQL = (
    "mapped AS (SELECT feed_id, poll_id, captured_at, reason, CAST(pos AS BIGINT) AS pos, "
    "rec ->> 'codigo' AS id_veiculo, rec ->> 'linha' AS linha, "
    + f"{_num_sql('latitude', 'DOUBLE')} AS latitude, {_num_sql('longitude', 'DOUBLE')} AS longitude, "
    + f"timezone('UTC', epoch_ms({_num_sql('dataHora', 'BIGINT')})) AS timestamp_gps, "
    + f"{_num_sql('velocidade', 'DOUBLE')} AS velocidade, rec ->> 'sentido' AS sentido, "
    + "rec ->> 'trajeto' AS vista, rec ->> 'placa' AS placa, "
    + f"{_num_sql('direcao', 'DOUBLE')} AS direcao, {_num_sql('ignicao', 'BIGINT')} AS ignicao, "
    + f"{_num_sql('hodometro', 'DOUBLE')} AS hodometro, "
    + f"{_num_sql('capacidadePeVeiculo', 'BIGINT')} AS capacidade_pe, "
    + f"{_num_sql('capacidadeSentadoVeiculo', 'BIGINT')} AS capacidade_sentado, "
    + f"{_num_sql('id_migracao_trajeto', 'BIGINT')} AS id_migracao_trajeto "
    + "FROM records)"
)


def _feed_sql(select: str) -> str:
    return f"{_POLLS_SQL}, {_MAPPED_SQL}\n{select}"


READ_SNAPSHOTS_SQL = _feed_sql(
    "SELECT feed_id, poll_id, captured_at, CASE WHEN error IS NOT NULL THEN 'fetch_error' "
    "WHEN reason = 'bad_json' THEN 'bad_json' ELSE 'ok' END AS status, error FROM classified"
)
DROP_FAILED_SNAPSHOTS_SQL = _feed_sql(
    "SELECT feed_id, poll_id, captured_at, reason IS NULL AS good, reason FROM classified"
)
EXPLODE_SNAPSHOT_SQL = _feed_sql(
    "SELECT poll_id, CAST(pos AS BIGINT) AS pos, rec ->> 'codigo' AS codigo, "
    "TRY_CAST(rec ->> 'dataHora' AS BIGINT) AS data_hora FROM records"
)
MAP_FIELDS_SQL = _feed_sql(
    "SELECT poll_id, pos, id_veiculo, linha, latitude, longitude, timestamp_gps, velocidade, sentido, vista, "
    "placa, direcao, ignicao, hodometro, capacidade_pe, capacidade_sentado, id_migracao_trajeto FROM mapped"
)
STAMP_CAPTURE_SQL = _feed_sql("SELECT poll_id, CAST(pos AS BIGINT) AS pos, captured_at AS timestamp_captura FROM records")
UNION_SNAPSHOTS_SQL = _feed_sql(
    "SELECT feed_id, poll_id, pos, id_veiculo, timestamp_gps, velocidade FROM mapped WHERE reason IS NULL"
)
DEDUP_FIRST_IN_SNAPSHOT_SQL = _feed_sql(
    "SELECT poll_id, pos, id_veiculo, timestamp_gps, velocidade FROM mapped WHERE reason IS NULL "
    "QUALIFY row_number() OVER (PARTITION BY poll_id, id_veiculo, timestamp_gps ORDER BY pos) = 1"
)


def _fraction_sql(ts: str) -> str:
    micros = f"((epoch_us({ts}) % 1000000) + 1000000) % 1000000"
    return f"CASE WHEN {micros} <> 0 THEN '.' || lpad(CAST({micros} AS VARCHAR), 6, '0') ELSE '' END"


_LOCAL_TS = "timezone('America/Sao_Paulo', ts)"
_OFFSET_MIN = f"CAST((epoch_us({_LOCAL_TS}) - epoch_us(ts)) // 60000000 AS BIGINT)"

EPOCH_MS_TO_LOCAL_SQL = _feed_sql(
    "SELECT poll_id, pos, ts AS timestamp_gps, strftime(" + _LOCAL_TS + ", '%Y-%m-%dT%H:%M:%S') || "
    + _fraction_sql("ts")
    + f" || CASE WHEN {_OFFSET_MIN} < 0 THEN '-' ELSE '+' END || lpad(CAST(abs({_OFFSET_MIN}) // 60 AS VARCHAR), 2, '0')"
    " || ':' || lpad(CAST(abs(" + _OFFSET_MIN + ") % 60 AS VARCHAR), 2, '0') AS local_text "
    "FROM (SELECT poll_id, CAST(pos AS BIGINT) AS pos, timezone('UTC', epoch_ms(TRY_CAST(rec ->> 'dataHora' AS BIGINT))) "
    "AS ts FROM records) r WHERE ts IS NOT NULL"
)
TO_LANDING_TEXT_SQL = _feed_sql(
    "SELECT poll_id, pos, strftime(timezone('UTC', timestamp_gps) - INTERVAL 3 HOUR, '%Y-%m-%dT%H:%M:%S') || "
    + _fraction_sql("timestamp_gps")
    + " || '-03:00' AS timestamp_gps, strftime(timezone('UTC', captured_at), '%Y-%m-%dT%H:%M:%S') || "
    + _fraction_sql("captured_at")
    + " AS timestamp_captura, CAST(ignicao AS VARCHAR) AS ignicao, CAST(capacidade_pe AS VARCHAR) AS capacidade_pe "
    "FROM mapped WHERE reason IS NULL"
)

# The buffer rule as a recursion over each feed's good polls in capture order: poll
# i closes a batch when at least ten polls arrived since the last close and the
# poll nine places back is at most 600 s older; the batch is those ten polls.
_BATCH_SQL = """,
ordered AS (
  SELECT feed_id, poll_id, captured_at, epoch_us(captured_at) AS t,
         row_number() OVER (PARTITION BY feed_id ORDER BY captured_at, poll_id) AS i,
         lag(epoch_us(captured_at), 9) OVER (PARTITION BY feed_id ORDER BY captured_at, poll_id) AS t9
  FROM classified WHERE reason IS NULL),
walk AS (
  SELECT feed_id, CAST(0 AS BIGINT) AS i, CAST(0 AS BIGINT) AS last_close FROM (SELECT DISTINCT feed_id FROM ordered)
  UNION ALL
  SELECT w.feed_id, o.i,
         CASE WHEN o.i - w.last_close >= 10 AND o.t9 >= o.t - 600000000 THEN o.i ELSE w.last_close END
  FROM walk w JOIN ordered o ON o.feed_id = w.feed_id AND o.i = w.i + 1),
closes AS (SELECT feed_id, i AS close_i FROM walk WHERE i > 0 AND last_close = i),
members AS (
  SELECT o.feed_id, o.poll_id, s.captured_at AS batch_start
  FROM closes c JOIN ordered o ON o.feed_id = c.feed_id AND o.i BETWEEN c.close_i - 9 AND c.close_i
  JOIN ordered s ON s.feed_id = c.feed_id AND s.i = c.close_i - 9),
statuses AS (
  SELECT o.feed_id, o.poll_id, o.captured_at,
         CASE WHEN m.poll_id IS NOT NULL THEN 'batched'
              WHEN (SELECT min(o2.t) FROM ordered o2 WHERE o2.feed_id = o.feed_id AND o2.t > o.t + 600000000)
                   IS NOT NULL THEN 'evicted'
              ELSE 'pending' END AS status,
         m.batch_start,
         CASE WHEN m.poll_id IS NULL THEN to_timestamp((SELECT min(o2.t) FROM ordered o2
              WHERE o2.feed_id = o.feed_id AND o2.t > o.t + 600000000) / 1000000.0) END AS evicted_at
  FROM ordered o LEFT JOIN members m USING (feed_id, poll_id))
"""


def _batch_sql(select: str) -> str:
    return "WITH RECURSIVE" + _POLLS_SQL.strip()[len("WITH"):] + ", " + _MAPPED_SQL + _BATCH_SQL + select


BATCH_POLLS_SQL = _batch_sql("SELECT feed_id, poll_id, status, batch_start FROM statuses")
EVICT_STALE_POLLS_SQL = _batch_sql("SELECT feed_id, poll_id, evicted_at FROM statuses WHERE status = 'evicted'")
_KEPT_SQL = (
    "SELECT k.* FROM (SELECT m.*, b.batch_start FROM (SELECT * FROM mapped WHERE reason IS NULL "
    "QUALIFY row_number() OVER (PARTITION BY poll_id, id_veiculo, timestamp_gps ORDER BY pos) = 1) m "
    "JOIN members b USING (poll_id) QUALIFY row_number() OVER (PARTITION BY m.feed_id, b.batch_start, "
    "id_veiculo, timestamp_gps ORDER BY captured_at DESC, poll_id DESC, pos) = 1) k"
)
DEDUP_LAST_IN_BATCH_SQL = _batch_sql(
    "SELECT feed_id, batch_start, poll_id, pos, id_veiculo, timestamp_gps, velocidade FROM (" + _KEPT_SQL + ") x"
)
FEED_TO_LANDING_SQL = _batch_sql(
    "SELECT feed_id, 'staging/' || strftime(timezone('UTC', batch_start) - INTERVAL 3 HOUR, '%Y/%m/%d') "
    "|| '/gps_10min_' || feed_id || '_' || strftime(timezone('UTC', batch_start) - INTERVAL 3 HOUR, "
    "'%Y%m%d_%H%M%S') || '.csv' AS arquivo, poll_id, captured_at, id_veiculo, linha, timestamp_gps, "
    "velocidade, latitude, longitude FROM (" + _KEPT_SQL + ") x"
)
FEED_HEALTH_DAILY_SQL = _batch_sql(
    "SELECT c.feed_id, CAST(timezone('UTC', c.captured_at) AS DATE) AS day, count(*) AS polls, "
    "CAST(count_if(c.reason IS NOT NULL) AS BIGINT) AS rejected, "
    "CAST(count_if(coalesce(s.status = 'batched', false)) AS BIGINT) AS batched, "
    "CAST(count_if(coalesce(s.status = 'evicted', false)) AS BIGINT) AS evicted, "
    "CAST(count_if(coalesce(s.status = 'pending', false)) AS BIGINT) AS pending, "
    "count(DISTINCT s.batch_start) AS batches "
    "FROM classified c LEFT JOIN statuses s USING (poll_id) GROUP BY 1, 2"
)


def _landing_text_sql() -> str:
    cols = []
    for c in preset.LANDED_COLUMNS:
        if c == "timestamp_gps":
            cols.append(
                "strftime(timezone('UTC', timestamp_gps) - INTERVAL 3 HOUR, '%Y-%m-%dT%H:%M:%S') || "
                + _fraction_sql("timestamp_gps") + " || '-03:00' AS timestamp_gps"
            )
        elif c == "timestamp_captura":
            cols.append(
                "strftime(timezone('UTC', captured_at), '%Y-%m-%dT%H:%M:%S') || "
                + _fraction_sql("captured_at") + " AS timestamp_captura"
            )
        elif c in preset.DOUBLE_COLUMNS:
            cols.append(f"CASE WHEN isnan({c}) THEN NULL ELSE CAST({c} AS VARCHAR) END AS {c}")
        else:
            cols.append(f"CAST({c} AS VARCHAR) AS {c}")
    return "SELECT " + ", ".join(cols) + " FROM (" + _KEPT_SQL + ") x"


FEED_TO_METRICS_SQL = _batch_sql(
    ", landed_text AS (" + _landing_text_sql() + "),\n"
    + layers.SERVICE_METRICS_SQL.strip()[len("WITH"):].replace("FROM landed_pings", "FROM landed_text")
).replace(_BATCH_SQL + ", landed_text", _BATCH_SQL.rstrip() + ", landed_text", 1)
