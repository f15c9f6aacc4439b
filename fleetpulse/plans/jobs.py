"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads the tables it needs from ``folder`` (``<folder>/<table>.parquet``),
runs the pipeline step it is named for and returns the result as a DataFrame.
Jobs that persist a layer write it under the session's shared checkpoint folder
and return the table read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..functions import (
    calendar_parts,
    capture_delay,
    day_period,
    flag_bbox,
    parse_capture_time,
    parse_gps_time,
    safe_double,
    safe_integer,
    speed_band,
    total_capacity,
)
from ..operators import quality
from ..operators.dedup import dedup_latest
from ..operators.filters import filter_valid_positions, rejected_by_not_null, require_not_null
from ..operators.ranking import preview_keys, top_services
from ..session import prepare, scratch_path
from ..sources import tables
from ..sources.storage import layer_docs, materialize_table, read_partitioned, write_partitioned
from . import layers, reports


def _staging(spark: SparkSession, folder: str) -> DataFrame:
    return layers.staging_pings(tables.landed_pings(spark, folder))


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return layers.trusted_pings(_staging(spark, folder))


def _gold(spark: SparkSession, folder: str) -> DataFrame:
    return layers.metrics_from_staging(_staging(spark, folder))


# ---------------------------------------------------------------- scalar steps


def safe_cast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed text cast to the integer and double staging types, every row kept."""
    prepare(spark)
    landed = tables.landed_pings(spark, folder)
    return landed.select(
        "arquivo",
        *[safe_integer(c).alias(c) for c in preset.INTEGER_COLUMNS],
        *[safe_double(c).alias(c) for c in preset.DOUBLE_COLUMNS],
    )


def parse_gps_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed GPS fix text and its parsed instant."""
    prepare(spark)
    landed = tables.landed_pings(spark, folder)
    return landed.select(F.col("timestamp_gps").alias("text"), parse_gps_time("timestamp_gps").alias("timestamp_gps"))


def parse_capture_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed capture-time text and its parsed UTC instant."""
    prepare(spark)
    landed = tables.landed_pings(spark, folder)
    return landed.select(
        F.col("timestamp_captura").alias("text"), parse_capture_time("timestamp_captura").alias("etl_update_date")
    )


def flag_bbox_job(spark: SparkSession, folder: str) -> DataFrame:
    """Service-area flag of every staging ping."""
    prepare(spark)
    s = _staging(spark, folder)
    return s.select("latitude", "longitude", flag_bbox("latitude", "longitude").alias("coordenadas_validas"))


def speed_band_job(spark: SparkSession, folder: str) -> DataFrame:
    """Speed band of every staging ping."""
    prepare(spark)
    s = _staging(spark, folder)
    return s.select("velocidade", speed_band("velocidade").alias("categoria_velocidade"))


def day_period_job(spark: SparkSession, folder: str) -> DataFrame:
    """Time-of-day period of every staging ping with a fix time."""
    prepare(spark)
    s = _staging(spark, folder).filter(F.col("timestamp_gps").isNotNull())
    return s.select("timestamp_gps", day_period("timestamp_gps").alias("periodo_dia"))


def capture_delay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting delay of every staging ping."""
    prepare(spark)
    s = _staging(spark, folder)
    return s.select(
        "timestamp_gps", "etl_update_date", capture_delay("timestamp_gps", "etl_update_date").alias("delay_segundos")
    )


def calendar_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    """UTC calendar fields of every staging ping with a fix time."""
    prepare(spark)
    s = _staging(spark, folder).filter(F.col("timestamp_gps").isNotNull())
    return s.select("timestamp_gps", *[c.alias(n) for n, c in calendar_parts("timestamp_gps").items()])


def total_capacity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total capacity of every staging ping."""
    prepare(spark)
    s = _staging(spark, folder)
    return s.select(
        "capacidade_pe",
        "capacidade_sentado",
        total_capacity("capacidade_pe", "capacidade_sentado").alias("capacidade_total"),
    )


# ---------------------------------------------------------------- layers


def staging_pings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Type landed rows into staging, replace the staging table and read it back."""
    prepare(spark)
    staging = _staging(spark, folder)
    doc, cols = layer_docs("staging", staging.columns)
    name = materialize_table(
        staging, "gps_pings", layer="staging", location=scratch_path(spark, "staging"), table_doc=doc, column_docs=cols
    )
    return spark.table(name)


def trusted_pings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver, replace the silver table (partitioned by GPS day, clustered) and read it back."""
    prepare(spark)
    silver = _silver(spark, folder)
    doc, cols = layer_docs("silver", silver.columns)
    name = materialize_table(
        silver,
        "gps_pings",
        layer="silver",
        location=scratch_path(spark, "silver"),
        table_doc=doc,
        column_docs=cols,
        partition_by=("data_gps",),
        cluster_by=("linha", "id_veiculo"),
    )
    return spark.table(name).select(*preset.SILVER_COLUMNS)


def service_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship: build gold from the landed pings, write it partitioned by day, read it back."""
    prepare(spark)
    gold = _gold(spark, folder)
    path = scratch_path(spark, "gold")
    write_partitioned(gold, path, ["data"])
    return read_partitioned(spark, path, like=gold)


def require_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows that carry id, position and fix time (key columns and capture time shown).

    The dropped rows, with the first missing column, are written as a report.
    """
    prepare(spark)
    staging = _staging(spark, folder)
    rejected_by_not_null(staging).write.mode("overwrite").parquet(scratch_path(spark, "not-null-dropped"))
    kept = require_not_null(staging)
    return kept.select(*preset.REQUIRED_COLUMNS, "etl_update_date")


def quarantine_invalid_pings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows that cannot enter silver, with the first missing field as reason."""
    prepare(spark)
    landed = tables.landed_pings(spark, folder)
    typed = landed.select(
        "arquivo",
        F.col("id_veiculo").alias("id_text"),
        F.col("timestamp_gps").alias("gps_text"),
        *[e.alias(c) for c, e in layers.staging_columns().items() if c in preset.REQUIRED_COLUMNS],
    )
    bad = rejected_by_not_null(typed).select(
        "arquivo", F.col("id_text").alias("id_veiculo"), F.col("gps_text").alias("timestamp_gps"), "reason"
    )
    path = scratch_path(spark, "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dedup_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-captured copy of each vehicle fix across all landed batches."""
    prepare(spark)
    kept = dedup_latest(require_not_null(_staging(spark, folder)))
    return kept.select("id_veiculo", "timestamp_gps", "etl_update_date", "velocidade", "linha")


def filter_valid_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver pings whose kept copy lies inside the service area."""
    prepare(spark)
    return filter_valid_positions(_silver(spark, folder)).select("id_veiculo", "timestamp_gps", "latitude", "longitude")


# ---------------------------------------------------------------- metric slices


def _gold_slice(spark: SparkSession, folder: str, columns) -> DataFrame:
    prepare(spark)
    return reports.metric_subset(_gold(spark, folder), columns)


def fleet_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vehicles and pings per day, line and period."""
    return _gold_slice(spark, folder, ["qtd_veiculos", "total_registros"])


def speed_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, minimum and maximum speed per day, line and period."""
    return _gold_slice(spark, folder, ["velocidade_media", "velocidade_minima", "velocidade_maxima"])


def band_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pings per speed band per day, line and period."""
    return _gold_slice(spark, folder, [n for _, n, _ in preset.BAND_COUNT_COLUMNS])


def delay_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and maximum reporting delay per day, line and period."""
    return _gold_slice(spark, folder, ["delay_medio_segundos", "delay_maximo_segundos"])


def capacity_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sum of total capacity per day, line and period."""
    return _gold_slice(spark, folder, ["capacidade_media_frota", "capacidade_total_frota"])


def odometer_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean odometer reading per day, line and period."""
    return _gold_slice(spark, folder, ["hodometro_medio"])


def group_freshness_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest capture per day, line and period."""
    return _gold_slice(spark, folder, ["etl_update_date"])


def band_shares_job(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of pings per speed band per day, line and period."""
    return _gold_slice(spark, folder, [p for _, _, p in preset.BAND_COUNT_COLUMNS])


def top_services_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten metric rows of the newest days with the most vehicles."""
    prepare(spark)
    return top_services(_gold(spark, folder))


def preview_layer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten silver rows for a quick look: ten keys from the first files, then only their copies are cleaned."""
    prepare(spark)
    staging = _staging(spark, folder).withColumn("fix_us", F.unix_micros("timestamp_gps"))
    keys = preview_keys(require_not_null(staging), ["id_veiculo", "fix_us"])
    wanted = [(F.col("id_veiculo") == key.id_veiculo) & (F.col("fix_us") == key.fix_us) for key in keys]
    # The ids alone can be checked by the file scan.
    copies = staging.where(F.col("id_veiculo").isin([key.id_veiculo for key in keys])).where(reduce(or_, wanted, F.lit(False)))
    return layers.trusted_pings(copies).select("id_veiculo", "timestamp_gps", "categoria_velocidade")


# ---------------------------------------------------------------- reports


def approx_fleet_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return reports.approx_fleet_counts(_silver(spark, folder))


def approx_delay_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return reports.approx_delay_quantiles(_silver(spark, folder))


def vehicle_last_position_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return reports.vehicle_last_position(_silver(spark, folder))


def late_fix_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return reports.late_fix_counts(_silver(spark, folder))


def duplicate_fix_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return reports.duplicate_fix_profile(require_not_null(_staging(spark, folder)))


def hourly_line_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return reports.hourly_line_activity(_silver(spark, folder))


def daily_line_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return reports.daily_line_summary(_silver(spark, folder))


def reporting_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle and day: fixes, longest gap between fixes and gaps over five minutes."""
    prepare(spark)
    return reports.reporting_gaps(_silver(spark, folder))


def service_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distance covered and vehicles with the ignition on, per day, line and period."""
    prepare(spark)
    return reports.service_coverage(_silver(spark, folder))


def metrics_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored metrics compared with metrics recomputed from the landed pings."""
    prepare(spark)
    return reports.metrics_audit(tables.metrics_target(spark, folder), layers.service_metrics(_silver(spark, folder)))


# ---------------------------------------------------------------- data quality

ALL_RULES = ("not_null", "accepted_values", "unique_combination")


def _layers(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Staging, silver and gold, each written once and read back, so many checks reuse them."""
    root = scratch_path(spark, "layers")
    staging = _staging(spark, folder)
    staging.write.mode("overwrite").parquet(f"{root}/staging")
    staging = spark.read.parquet(f"{root}/staging")
    silver = layers.trusted_pings(staging)
    silver.write.mode("overwrite").parquet(f"{root}/silver")
    silver = spark.read.parquet(f"{root}/silver")
    layers.service_metrics(silver).write.mode("overwrite").parquet(f"{root}/gold")
    return {"staging": staging, "silver": silver, "gold": spark.read.parquet(f"{root}/gold")}


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve declared not-null checks over staging, silver and gold; violating rows are written."""
    prepare(spark)
    frames = _layers(spark, folder)
    write_violations(frames, scratch_path(spark, "not-null-violations"), ["not_null"])
    parts = [
        quality.not_null_failures(frames[layer], cols).select(
            F.lit(layer).alias("table_name"), "column_name", F.col("failures").cast("bigint")
        )
        for layer, cols in preset.NOT_NULL_RULES
    ]
    return quality.union_all(parts)


def check_accepted_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver values outside the accepted lists of flag, speed band and period; violating rows are written."""
    prepare(spark)
    path = scratch_path(spark, "silver")
    _silver(spark, folder).write.parquet(path)
    silver = spark.read.parquet(path)
    write_violations({"silver": silver}, scratch_path(spark, "accepted-values-violations"), ["accepted_values"])
    return quality.accepted_values_failures(silver, preset.ACCEPTED_VALUES_RULES)


def check_unique_combination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staging key combinations held by more than one row."""
    prepare(spark)
    return quality.repeated_combinations(_staging(spark, folder), list(preset.PING_KEY))


def write_violations(frames: dict[str, DataFrame], root: str, rules: Sequence[str] = ALL_RULES) -> None:
    """Write the rows of the given layers that violate declared checks, partitioned by check.

    Each layer is read once: every row is tagged with the checks that it fails
    (``check_layer``, ``check_rule``, ``check_column``) and appears once for each. Rows of
    different layers are aligned by column name (absent columns NULL).
    """
    failing: dict[str, list[Column]] = {layer: [] for layer in frames}

    def fails(layer: str, rule: str, column: str, condition: Column) -> None:
        if layer in frames and rule in rules:
            check = F.struct(F.lit(layer).alias("layer"), F.lit(rule).alias("rule"), F.lit(column).alias("column"))
            failing[layer].append(F.when(condition, check))

    for layer, columns in preset.NOT_NULL_RULES:
        for c in columns:
            fails(layer, "not_null", c, F.col(c).isNull())
    for c, values in preset.ACCEPTED_VALUES_RULES:
        fails("silver", "accepted_values", c, ~F.col(c).isin(*values))

    def tagged(df: DataFrame, check: Column) -> DataFrame:
        rows = df.select(check.alias("check"), *df.columns)
        tags = [F.col(f"check.{x}").alias(f"check_{x}") for x in ("layer", "rule", "column")]
        return rows.select(*tags, *df.columns)

    parts = [tagged(frames[k], F.explode(F.array_compact(F.array(*v)))) for k, v in failing.items() if v]
    if "unique_combination" in rules:
        values = {"layer": "silver", "rule": "unique_combination", "column": ",".join(preset.PING_KEY)}
        key = F.struct(*[F.lit(v).alias(k) for k, v in values.items()])
        parts.append(tagged(quality.repeated_combinations(frames["silver"], list(preset.PING_KEY)), key))
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    union.write.mode("overwrite").partitionBy("check_layer", "check_rule", "check_column").parquet(root)


def quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """All sixteen declared checks with their failure counts; violating rows are written per check."""
    prepare(spark)
    frames = _layers(spark, folder)
    write_violations(frames, scratch_path(spark, "violations"))
    parts = [
        quality.with_rule(quality.not_null_failures(frames[layer], cols), layer, "not_null")
        for layer, cols in preset.NOT_NULL_RULES
    ]
    parts.append(
        quality.with_rule(
            quality.accepted_values_failures(frames["silver"], preset.ACCEPTED_VALUES_RULES), "silver", "accepted_values"
        )
    )
    parts.append(
        quality.with_rule(
            quality.unique_combination_failures(frames["silver"], list(preset.PING_KEY)), "silver", "unique_combination"
        )
    )
    return quality.union_all(parts)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables, used by the test-suite as independent
# statements of what each job returns.

_S = layers.with_layers_sql
_INT_COLS = ", ".join(preset.INTEGER_COLUMNS)
_DBL_COLS = ", ".join(preset.DOUBLE_COLUMNS)

SAFE_CAST_SQL = (
    "WITH typed AS (SELECT arquivo, "
    + ", ".join(layers._INT_SQL.format(c=c) for c in preset.INTEGER_COLUMNS)
    + ", "
    + ", ".join(layers._DOUBLE_SQL.format(c=c) for c in preset.DOUBLE_COLUMNS)
    + f" FROM landed_pings) SELECT arquivo, {_INT_COLS}, {_DBL_COLS} FROM typed"
)
PARSE_GPS_TIME_SQL = (
    "SELECT timestamp_gps AS text, " + layers._GPS_SQL.format() + " FROM landed_pings"
)
PARSE_CAPTURE_TIME_SQL = "SELECT timestamp_captura AS text, " + layers._CAPTURE_SQL.format() + " FROM landed_pings"
FLAG_BBOX_SQL = _S(
    "SELECT latitude, longitude, coalesce(latitude BETWEEN -23.1 AND -22.7 AND longitude BETWEEN -43.8 AND -43.1 "
    "AND NOT isnan(latitude) AND NOT isnan(longitude), false) AS coordenadas_validas FROM staging"
)
SPEED_BAND_SQL = _S(
    "SELECT velocidade, CASE WHEN velocidade IS NULL OR isnan(velocidade) THEN 'desconhecido' "
    "WHEN velocidade = 0 THEN 'parado' WHEN velocidade > 0 AND velocidade <= 20 THEN 'lento' "
    "WHEN velocidade > 20 AND velocidade <= 60 THEN 'moderado' WHEN velocidade > 60 THEN 'rapido' "
    "ELSE 'desconhecido' END AS categoria_velocidade FROM staging"
)
DAY_PERIOD_SQL = _S(
    "SELECT timestamp_gps, CASE WHEN hour(timezone('UTC', timestamp_gps)) BETWEEN 6 AND 9 THEN 'pico_manha' "
    "WHEN hour(timezone('UTC', timestamp_gps)) BETWEEN 17 AND 20 THEN 'pico_tarde' ELSE 'fora_pico' END "
    "AS periodo_dia FROM staging WHERE timestamp_gps IS NOT NULL"
)
CAPTURE_DELAY_SQL = _S(
    "SELECT timestamp_gps, etl_update_date, "
    "CAST((epoch_us(etl_update_date) - epoch_us(timestamp_gps)) // 1000000 AS BIGINT) AS delay_segundos "
    "FROM staging"
)
CALENDAR_PARTS_SQL = _S(
    "SELECT timestamp_gps, CAST(timezone('UTC', timestamp_gps) AS DATE) AS data_gps, "
    "CAST(hour(timezone('UTC', timestamp_gps)) AS BIGINT) AS hora_gps, "
    "CAST(dayofweek(timezone('UTC', timestamp_gps)) + 1 AS BIGINT) AS dia_semana, "
    "dayname(timezone('UTC', timestamp_gps)) AS nome_dia_semana FROM staging WHERE timestamp_gps IS NOT NULL"
)
TOTAL_CAPACITY_SQL = _S(
    "SELECT capacidade_pe, capacidade_sentado, capacidade_pe + capacidade_sentado AS capacidade_total FROM staging"
)
REQUIRE_NOT_NULL_SQL = _S(
    "SELECT id_veiculo, latitude, longitude, timestamp_gps, etl_update_date FROM staging "
    "WHERE id_veiculo IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND timestamp_gps IS NOT NULL"
)
QUARANTINE_INVALID_PINGS_SQL = (
    "WITH typed AS (SELECT arquivo, id_veiculo AS id_text, timestamp_gps AS gps_text, id_veiculo, "
    + layers._DOUBLE_SQL.format(c="latitude")
    + ", "
    + layers._DOUBLE_SQL.format(c="longitude")
    + ", "
    + layers._GPS_SQL.format()
    + " FROM landed_pings) SELECT arquivo, id_text AS id_veiculo, gps_text AS timestamp_gps, "
    "CASE WHEN id_veiculo IS NULL THEN 'id_veiculo' WHEN latitude IS NULL THEN 'latitude' "
    "WHEN longitude IS NULL THEN 'longitude' ELSE 'timestamp_gps' END AS reason FROM typed "
    "WHERE id_veiculo IS NULL OR latitude IS NULL OR longitude IS NULL OR timestamp_gps IS NULL"
)
DEDUP_LATEST_SQL = _S("SELECT id_veiculo, timestamp_gps, etl_update_date, velocidade, linha FROM silver")
FILTER_VALID_POSITIONS_SQL = _S(
    "SELECT id_veiculo, timestamp_gps, latitude, longitude FROM silver WHERE coordenadas_validas"
)
FLEET_COUNTS_SQL = _S("SELECT data, linha, periodo_dia, qtd_veiculos, total_registros FROM gold")
SPEED_STATS_SQL = _S(
    "SELECT data, linha, periodo_dia, velocidade_media, velocidade_minima, velocidade_maxima FROM gold"
)
BAND_COUNTS_SQL = _S(
    "SELECT data, linha, periodo_dia, veiculos_parados, veiculos_lentos, veiculos_moderados, veiculos_rapidos "
    "FROM gold"
)
DELAY_STATS_SQL = _S("SELECT data, linha, periodo_dia, delay_medio_segundos, delay_maximo_segundos FROM gold")
CAPACITY_STATS_SQL = _S(
    "SELECT data, linha, periodo_dia, capacidade_media_frota, capacidade_total_frota FROM gold"
)
ODOMETER_MEAN_SQL = _S("SELECT data, linha, periodo_dia, hodometro_medio FROM gold")
GROUP_FRESHNESS_SQL = _S("SELECT data, linha, periodo_dia, etl_update_date FROM gold")
BAND_SHARES_SQL = _S(
    "SELECT data, linha, periodo_dia, pct_parados, pct_lentos, pct_moderados, pct_rapidos FROM gold"
)
TOP_SERVICES_SQL = _S(
    "SELECT CAST(row_number() OVER (ORDER BY data DESC, qtd_veiculos DESC, linha ASC NULLS LAST, "
    "periodo_dia ASC) AS INTEGER) AS rank, data, linha, periodo_dia, qtd_veiculos FROM gold "
    "ORDER BY rank LIMIT 10"
)
VEHICLE_LAST_POSITION_SQL = _S(
    "SELECT id_veiculo, timestamp_gps, linha, latitude, longitude, velocidade, coordenadas_validas FROM silver "
    "QUALIFY row_number() OVER (PARTITION BY id_veiculo ORDER BY timestamp_gps DESC) = 1"
)
LATE_FIX_COUNTS_SQL = _S(
    "SELECT data_gps, count(*) AS pings, "
    "CAST(count_if(coalesce(CAST(timezone('UTC', etl_update_date) AS DATE) > data_gps, false)) AS BIGINT) AS late_pings, "
    "max(delay_segundos) AS max_delay FROM silver GROUP BY data_gps"
)
DUPLICATE_FIX_PROFILE_SQL = _S(
    "SELECT id_veiculo, count(*) AS rows, count(DISTINCT timestamp_gps) AS fixes, "
    "count(*) - count(DISTINCT timestamp_gps) AS extra_copies FROM staging "
    "WHERE id_veiculo IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND timestamp_gps IS NOT NULL "
    "GROUP BY id_veiculo"
)
HOURLY_LINE_ACTIVITY_SQL = _S(
    "SELECT data_gps, hora_gps, linha, count(DISTINCT id_veiculo) AS vehicles, count(*) AS pings "
    "FROM silver WHERE coordenadas_validas GROUP BY data_gps, hora_gps, linha"
)
DAILY_LINE_SUMMARY_SQL = _S(
    "SELECT data_gps, linha, count(DISTINCT id_veiculo) AS qtd_veiculos, count(*) AS total_registros, "
    "CASE WHEN coalesce(bool_or(isnan(velocidade)), false) THEN CAST('NaN' AS DOUBLE) ELSE "
    + layers.exact_mean_sql("velocidade")
    + " END AS velocidade_media FROM silver WHERE coordenadas_validas GROUP BY data_gps, linha"
)


def _not_null_sql(layer: str, cols) -> str:
    return " UNION ALL ".join(
        f"SELECT '{layer}' AS table_name, '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS failures "
        f"FROM {layer}"
        for c in cols
    )


CHECK_NOT_NULL_SQL = _S(" UNION ALL ".join(_not_null_sql(layer, cols) for layer, cols in preset.NOT_NULL_RULES))

_ACCEPTED_SQL = {
    "coordenadas_validas": "coordenadas_validas NOT IN (true, false)",
    "categoria_velocidade": "categoria_velocidade NOT IN ('parado', 'lento', 'moderado', 'rapido', 'desconhecido')",
    "periodo_dia": "periodo_dia NOT IN ('pico_manha', 'pico_tarde', 'fora_pico')",
}
CHECK_ACCEPTED_VALUES_SQL = _S(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count_if({cond}) AS BIGINT) AS failures FROM silver"
        for c, cond in _ACCEPTED_SQL.items()
    )
)
CHECK_UNIQUE_COMBINATION_SQL = _S(
    "SELECT id_veiculo, timestamp_gps, count(*) AS copies FROM staging GROUP BY id_veiculo, timestamp_gps "
    "HAVING count(*) > 1"
)
QUALITY_REPORT_SQL = _S(
    "SELECT table_name AS layer, 'not_null' AS rule, column_name, failures FROM ("
    + " UNION ALL ".join(_not_null_sql(layer, cols) for layer, cols in preset.NOT_NULL_RULES)
    + ") nn UNION ALL "
    + " UNION ALL ".join(
        f"SELECT 'silver', 'accepted_values', '{c}', CAST(count_if({cond}) AS BIGINT) FROM silver"
        for c, cond in _ACCEPTED_SQL.items()
    )
    + " UNION ALL SELECT 'silver', 'unique_combination', 'id_veiculo,timestamp_gps', count(*) FROM "
    "(SELECT 1 FROM silver GROUP BY id_veiculo, timestamp_gps HAVING count(*) > 1) u"
)

REPORTING_GAPS_SQL = _S(
    "SELECT id_veiculo, data_gps, count(*) AS fixes, max(gap) AS longest_gap_seconds, "
    "CAST(count_if(coalesce(gap > 300, false)) AS BIGINT) AS gaps_over_limit FROM (SELECT id_veiculo, data_gps, "
    "CAST((epoch_us(timestamp_gps) - epoch_us(lag(timestamp_gps) OVER (PARTITION BY id_veiculo, data_gps "
    "ORDER BY timestamp_gps))) // 1000000 AS BIGINT) AS gap FROM silver) g GROUP BY id_veiculo, data_gps"
)
