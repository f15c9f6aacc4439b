"""The three warehouse layers: typed staging, deduplicated silver, service metrics.

Each is a pure DataFrame transformation; composing them gives one lazy plan that
Catalyst optimizes as a whole (column pruning reaches the Parquet scan, the
NULL-key filter runs before the deduplication shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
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
from ..operators.aggregates import band_shares, gold_groups, service_aggregates
from ..operators.dedup import dedup_latest
from ..operators.filters import filter_valid_positions, require_not_null


def staging_columns(allow_fraction: bool = False) -> dict[str, object]:
    """Typed staging expressions over the landed text columns, in staging order."""
    exprs = {}
    for c in preset.STAGING_COLUMNS:
        if c in preset.INTEGER_COLUMNS:
            exprs[c] = safe_integer(c)
        elif c in preset.DOUBLE_COLUMNS:
            exprs[c] = safe_double(c)
        elif c == "timestamp_gps":
            exprs[c] = parse_gps_time(c, allow_fraction=allow_fraction)
        elif c == "etl_update_date":
            exprs[c] = parse_capture_time("timestamp_captura")
        else:
            exprs[c] = F.col(c)
    return exprs


def staging_pings(raw: DataFrame, allow_fraction: bool = False) -> DataFrame:
    """Landed text rows to the 16 typed staging columns; drops no row.

    Unparseable values become NULL. Text columns pass unchanged (no trimming or
    case change). ``allow_fraction`` accepts GPS times with fractional seconds.
    """
    return raw.select(*[e.alias(c) for c, e in staging_columns(allow_fraction).items()])


def enrich(df: DataFrame, tz: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """Add validity flag, delay, total capacity, speed band, calendar fields and period.

    Returns the silver columns in order, plus any ``keep`` columns.
    """
    cal = calendar_parts("timestamp_gps", tz=tz)
    derived = {
        "coordenadas_validas": (flag_bbox("latitude", "longitude"), ("latitude", "longitude")),
        "delay_segundos": (capture_delay("timestamp_gps", "etl_update_date"), ("timestamp_gps", "etl_update_date")),
        "capacidade_total": (
            total_capacity("capacidade_pe", "capacidade_sentado"), ("capacidade_pe", "capacidade_sentado")
        ),
        "categoria_velocidade": (speed_band("velocidade"), ("velocidade",)),
        **{name: (expr, ("timestamp_gps",)) for name, expr in cal.items()},
        "periodo_dia": (day_period("timestamp_gps", tz=tz), ("timestamp_gps",)),
    }
    # A projection of staging gets the silver columns its inputs allow.
    silver = []
    for c in preset.SILVER_COLUMNS:
        if c in derived:
            expr, inputs = derived[c]
            if all(i in df.columns for i in inputs):
                silver.append(expr.alias(c))
        elif c in df.columns:
            silver.append(F.col(c))
    return df.select(*silver, *keep)


def trusted_pings(staging: DataFrame, tz: str = "UTC") -> DataFrame:
    """Silver: pings with id, position and fix time, one per (vehicle, fix), latest capture wins."""
    return enrich(dedup_latest(require_not_null(staging)), tz=tz)


def aggregate_metrics(silver: DataFrame) -> DataFrame:
    """Service metrics over whatever silver rows are given (no position filter)."""
    grouped = silver.groupBy(*gold_groups(silver)).agg(*service_aggregates())
    return grouped.select(
        *[c for c in preset.GOLD_COLUMNS if c not in {p for _, _, p in preset.BAND_COUNT_COLUMNS}],
        *band_shares(),
    ).select(*preset.GOLD_COLUMNS)


def service_metrics(silver: DataFrame) -> DataFrame:
    """Gold: metrics per day, line and period from valid-position silver pings."""
    return aggregate_metrics(filter_valid_positions(silver))


def metrics_from_staging(staging: DataFrame, tz: str = "UTC") -> DataFrame:
    """Service metrics that read only the staging columns they need.

    Text columns such as the route name never reach the deduplication shuffle; the
    tie-break puts the metric inputs first, so the metrics equal those computed
    from the full silver table.
    """
    return service_metrics(trusted_pings(staging.select(*preset.METRIC_INPUT_COLUMNS), tz=tz))


def silver_from_landed(landed: DataFrame, tz: str = "UTC") -> DataFrame:
    """Landed text rows straight to silver."""
    return trusted_pings(staging_pings(landed), tz=tz)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements that state the same layers independently of the Spark plan;
# the test-suite runs them over the same Parquet tables (registered as views) and
# compares results. Means are rounded half away from zero on exact decimals.


def exact_mean_sql(x: str) -> str:
    """DuckDB: mean of ``x`` rounded half away from zero to 2 places, exactly."""
    scaled = f"sum(CAST(TRY_CAST({x} AS DECIMAL(38,10)) * 10000000000 AS HUGEINT))"
    n = f"count(TRY_CAST({x} AS DECIMAL(38,10)))"
    return (
        f"CASE WHEN {n} > 0 THEN sign({scaled}) * "
        f"((200 * abs({scaled}) + {n} * 10000000000) // (2 * {n} * 10000000000)) / 100.0 END"
    )


def exact_share_sql(part: str, total: str) -> str:
    """DuckDB: ``part * 100 / total`` rounded half away from zero to 2 places; NULL when total is 0."""
    return f"CASE WHEN {total} > 0 THEN ((20000 * {part} + {total}) // (2 * {total})) / 100.0 END"


_INT_SQL = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END AS {c}"
_DOUBLE_SQL = (
    "CASE WHEN {c} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
    "WHEN regexp_full_match({c}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST({c} AS DOUBLE) END AS {c}"
)
_GPS_SQL = (
    "CASE WHEN regexp_full_match(timestamp_gps, "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:[0-9]{{2}}') "
    "THEN TRY_CAST(timestamp_gps AS TIMESTAMPTZ) END AS timestamp_gps"
)
_CAPTURE_SQL = (
    "CASE WHEN regexp_full_match(timestamp_captura, "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?') "
    "THEN TRY_CAST(timestamp_captura || '+00:00' AS TIMESTAMPTZ) END AS etl_update_date"
)


def _staging_select_sql() -> str:
    parts = []
    for c in preset.STAGING_COLUMNS:
        if c in preset.INTEGER_COLUMNS:
            parts.append(_INT_SQL.format(c=c))
        elif c in preset.DOUBLE_COLUMNS:
            parts.append(_DOUBLE_SQL.format(c=c))
        elif c == "timestamp_gps":
            parts.append(_GPS_SQL.format())
        elif c == "etl_update_date":
            parts.append(_CAPTURE_SQL.format())
        else:
            parts.append(c)
    return "SELECT " + ",\n  ".join(parts) + "\nFROM landed_pings"


STAGING_SQL = _staging_select_sql()

_UTC = "timezone('UTC', timestamp_gps)"
# Copies tied on capture time: ascending staging columns, NULL last.
_TIE_BREAK_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in preset.TIE_BREAK_COLUMNS)

SILVER_SQL = f"""
SELECT id_veiculo, linha, placa, latitude, longitude, velocidade, direcao, sentido, vista,
  coalesce(latitude BETWEEN -23.1 AND -22.7 AND longitude BETWEEN -43.8 AND -43.1
           AND NOT isnan(latitude) AND NOT isnan(longitude), false) AS coordenadas_validas,
  timestamp_gps,
  CAST((epoch_us(etl_update_date) - epoch_us(timestamp_gps)) // 1000000 AS BIGINT) AS delay_segundos,
  ignicao, hodometro, capacidade_pe, capacidade_sentado,
  capacidade_pe + capacidade_sentado AS capacidade_total,
  id_migracao_trajeto,
  CASE WHEN velocidade IS NULL OR isnan(velocidade) THEN 'desconhecido'
       WHEN velocidade = 0 THEN 'parado'
       WHEN velocidade > 0 AND velocidade <= 20 THEN 'lento'
       WHEN velocidade > 20 AND velocidade <= 60 THEN 'moderado'
       WHEN velocidade > 60 THEN 'rapido'
       ELSE 'desconhecido' END AS categoria_velocidade,
  CAST({_UTC} AS DATE) AS data_gps,
  CAST(hour({_UTC}) AS BIGINT) AS hora_gps,
  CAST(dayofweek({_UTC}) + 1 AS BIGINT) AS dia_semana,
  dayname({_UTC}) AS nome_dia_semana,
  CASE WHEN hour({_UTC}) BETWEEN 6 AND 9 THEN 'pico_manha'
       WHEN hour({_UTC}) BETWEEN 17 AND 20 THEN 'pico_tarde'
       ELSE 'fora_pico' END AS periodo_dia,
  etl_update_date
FROM staging
WHERE id_veiculo IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND timestamp_gps IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_veiculo, timestamp_gps ORDER BY etl_update_date DESC NULLS LAST,
  {_TIE_BREAK_SQL}) = 1
"""


def _nan_guard(x: str, expr: str) -> str:
    return f"CASE WHEN coalesce(bool_or(isnan({x})), false) THEN CAST('NaN' AS DOUBLE) ELSE {expr} END"


_AGG_SQL = f"""
SELECT data_gps AS data, linha, periodo_dia,
  count(DISTINCT id_veiculo) AS qtd_veiculos,
  count(*) AS total_registros,
  {_nan_guard('velocidade', exact_mean_sql('velocidade'))} AS velocidade_media,
  {_nan_guard('velocidade', 'min(velocidade)')} AS velocidade_minima,
  {_nan_guard('velocidade', 'max(velocidade)')} AS velocidade_maxima,
  CAST(count_if(categoria_velocidade = 'parado') AS BIGINT) AS veiculos_parados,
  CAST(count_if(categoria_velocidade = 'lento') AS BIGINT) AS veiculos_lentos,
  CAST(count_if(categoria_velocidade = 'moderado') AS BIGINT) AS veiculos_moderados,
  CAST(count_if(categoria_velocidade = 'rapido') AS BIGINT) AS veiculos_rapidos,
  {exact_mean_sql('delay_segundos')} AS delay_medio_segundos,
  max(delay_segundos) AS delay_maximo_segundos,
  avg(capacidade_total) AS capacidade_media_frota,
  CAST(sum(capacidade_total) AS BIGINT) AS capacidade_total_frota,
  {_nan_guard('hodometro', exact_mean_sql('hodometro'))} AS hodometro_medio,
  max(etl_update_date) AS etl_update_date
FROM silver
WHERE coordenadas_validas
GROUP BY data_gps, linha, periodo_dia
"""

GOLD_SQL = f"""
SELECT data, linha, periodo_dia, qtd_veiculos, total_registros, velocidade_media, velocidade_minima,
  velocidade_maxima, veiculos_parados, veiculos_lentos, veiculos_moderados, veiculos_rapidos,
  delay_medio_segundos, delay_maximo_segundos, capacidade_media_frota, capacidade_total_frota,
  hodometro_medio,
  {exact_share_sql('veiculos_parados', 'total_registros')} AS pct_parados,
  {exact_share_sql('veiculos_lentos', 'total_registros')} AS pct_lentos,
  {exact_share_sql('veiculos_moderados', 'total_registros')} AS pct_moderados,
  {exact_share_sql('veiculos_rapidos', 'total_registros')} AS pct_rapidos,
  etl_update_date
FROM ({_AGG_SQL}) agg
"""


def with_layers_sql(select: str) -> str:
    """Prefix a DuckDB statement with the staging, silver and gold layers as CTEs."""
    return f"WITH staging AS ({STAGING_SQL}),\nsilver AS ({SILVER_SQL}),\ngold AS ({GOLD_SQL})\n{select}"


SERVICE_METRICS_SQL = with_layers_sql("SELECT * FROM gold")
TRUSTED_PINGS_SQL = with_layers_sql("SELECT * FROM silver")
STAGING_PINGS_SQL = with_layers_sql("SELECT * FROM staging")
