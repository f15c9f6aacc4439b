"""Fleet-telemetry preset: schemas, field maps, thresholds and labels.

Operators elsewhere take column names and thresholds as parameters; this module
holds the defaults that make them produce the staging, silver and gold layers of
the bus GPS pipeline. Column names and labels are kept in Portuguese so that the
tables stay comparable with the feed and its consumers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed CSV columns, in file order (the raw text layout of one ping).
LANDED_COLUMNS = (
    "id_veiculo",
    "linha",
    "latitude",
    "longitude",
    "timestamp_gps",
    "velocidade",
    "sentido",
    "vista",
    "placa",
    "direcao",
    "ignicao",
    "hodometro",
    "capacidade_pe",
    "capacidade_sentado",
    "id_migracao_trajeto",
    "timestamp_captura",
)

# Feed record keys and the landed column each one becomes, in landed order.
# Five keys are renamed; unknown keys are ignored.
FEED_FIELD_MAP = (
    ("codigo", "id_veiculo"),
    ("linha", "linha"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
    ("dataHora", "timestamp_gps"),
    ("velocidade", "velocidade"),
    ("sentido", "sentido"),
    ("trajeto", "vista"),
    ("placa", "placa"),
    ("direcao", "direcao"),
    ("ignicao", "ignicao"),
    ("hodometro", "hodometro"),
    ("capacidadePeVeiculo", "capacidade_pe"),
    ("capacidadeSentadoVeiculo", "capacidade_sentado"),
    ("id_migracao_trajeto", "id_migracao_trajeto"),
)

# Key of the record array when a poll body is an object.
FEED_ARRAY_KEY = "veiculos"
FEED_ID_KEY = "codigo"
FEED_TIME_KEY = "dataHora"

# Staging types of the typed columns; every other landed column stays text.
INTEGER_COLUMNS = ("linha", "ignicao", "capacidade_pe", "capacidade_sentado", "id_migracao_trajeto")
DOUBLE_COLUMNS = ("latitude", "longitude", "velocidade", "direcao", "hodometro")
TEXT_COLUMNS = ("id_veiculo", "sentido", "vista", "placa")

# Column order of the staging table.
STAGING_COLUMNS = (
    "id_veiculo",
    "linha",
    "latitude",
    "longitude",
    "timestamp_gps",
    "velocidade",
    "sentido",
    "vista",
    "placa",
    "direcao",
    "ignicao",
    "hodometro",
    "capacidade_pe",
    "capacidade_sentado",
    "id_migracao_trajeto",
    "etl_update_date",
)

# Column order of the silver table.
SILVER_COLUMNS = (
    "id_veiculo",
    "linha",
    "placa",
    "latitude",
    "longitude",
    "velocidade",
    "direcao",
    "sentido",
    "vista",
    "coordenadas_validas",
    "timestamp_gps",
    "delay_segundos",
    "ignicao",
    "hodometro",
    "capacidade_pe",
    "capacidade_sentado",
    "capacidade_total",
    "id_migracao_trajeto",
    "categoria_velocidade",
    "data_gps",
    "hora_gps",
    "dia_semana",
    "nome_dia_semana",
    "periodo_dia",
    "etl_update_date",
)

# Column order of the gold (service metrics) table.
GOLD_COLUMNS = (
    "data",
    "linha",
    "periodo_dia",
    "qtd_veiculos",
    "total_registros",
    "velocidade_media",
    "velocidade_minima",
    "velocidade_maxima",
    "veiculos_parados",
    "veiculos_lentos",
    "veiculos_moderados",
    "veiculos_rapidos",
    "delay_medio_segundos",
    "delay_maximo_segundos",
    "capacidade_media_frota",
    "capacidade_total_frota",
    "hodometro_medio",
    "pct_parados",
    "pct_lentos",
    "pct_moderados",
    "pct_rapidos",
    "etl_update_date",
)

# Copies of a fix captured at the same time are ranked by these columns, ascending:
# the metric inputs first, so a job that reads only them keeps the same metric values.
TIE_BREAK_COLUMNS = (
    "linha",
    "latitude",
    "longitude",
    "velocidade",
    "hodometro",
    "capacidade_pe",
    "capacidade_sentado",
    "sentido",
    "vista",
    "placa",
    "direcao",
    "ignicao",
    "id_migracao_trajeto",
)
# Staging columns the service metrics need.
METRIC_INPUT_COLUMNS = (
    "id_veiculo",
    "timestamp_gps",
    "etl_update_date",
    "linha",
    "latitude",
    "longitude",
    "velocidade",
    "hodometro",
    "capacidade_pe",
    "capacidade_sentado",
)

# A ping is identified by its vehicle and GPS fix time.
PING_KEY = ("id_veiculo", "timestamp_gps")
# Gold is keyed by day, line and time-of-day period.
GOLD_KEY = ("data", "linha", "periodo_dia")
# Columns a ping needs to enter silver.
REQUIRED_COLUMNS = ("id_veiculo", "latitude", "longitude", "timestamp_gps")

# Service-area bounding box (degrees), all edges inclusive.
LAT_RANGE = (-23.1, -22.7)
LON_RANGE = (-43.8, -43.1)

# Speed band labels and upper edges (km/h): exactly 0, (0, 20], (20, 60], above 60.
SPEED_EDGES = (0.0, 20.0, 60.0)
BAND_STOPPED = "parado"
BAND_SLOW = "lento"
BAND_MODERATE = "moderado"
BAND_FAST = "rapido"
BAND_UNKNOWN = "desconhecido"
SPEED_BANDS = (BAND_STOPPED, BAND_SLOW, BAND_MODERATE, BAND_FAST)
SPEED_LABELS = SPEED_BANDS + (BAND_UNKNOWN,)

# Time-of-day periods: inclusive hour ranges of the two peaks, UTC by default.
MORNING_PEAK = (6, 9)
EVENING_PEAK = (17, 20)
PERIOD_MORNING = "pico_manha"
PERIOD_EVENING = "pico_tarde"
PERIOD_OFF_PEAK = "fora_pico"
PERIOD_LABELS = (PERIOD_MORNING, PERIOD_EVENING, PERIOD_OFF_PEAK)

# Gold count and share columns, by speed band.
BAND_COUNT_COLUMNS = (
    (BAND_STOPPED, "veiculos_parados", "pct_parados"),
    (BAND_SLOW, "veiculos_lentos", "pct_lentos"),
    (BAND_MODERATE, "veiculos_moderados", "pct_moderados"),
    (BAND_FAST, "veiculos_rapidos", "pct_rapidos"),
)

# Landing layout: the collector files batches under the local date of the batch
# start, at a fixed offset from UTC (the fleet's city keeps no daylight saving).
LOCAL_OFFSET_HOURS = -3
LOCAL_ZONE = "America/Sao_Paulo"
LANDING_ROOT = "staging"

# Poll batching: ten polls per landed file, none older than ten minutes.
BATCH_SIZE = 10
BATCH_MAX_AGE_SECONDS = 600

# Landed files may hold this many bad records before the refresh stops.
MAX_BAD_RECORDS = 10_000

# Feed poll table layout.
POLL_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.StringType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

LANDED_SCHEMA = T.StructType(
    [T.StructField("arquivo", T.StringType())] + [T.StructField(c, T.StringType()) for c in LANDED_COLUMNS]
)

# Data quality rules declared on the layers: (layer, rule, columns or values).
NOT_NULL_RULES = (
    ("staging", ("id_veiculo", "latitude", "longitude", "timestamp_gps", "etl_update_date")),
    ("silver", ("id_veiculo", "latitude", "longitude", "timestamp_gps", "etl_update_date")),
    ("gold", ("data", "etl_update_date")),
)
ACCEPTED_VALUES_RULES = (
    ("coordenadas_validas", (True, False)),
    ("categoria_velocidade", SPEED_LABELS),
    ("periodo_dia", PERIOD_LABELS),
)

# Table and column descriptions stored with the layers.
TABLE_DOCS = {
    "staging": "Typed GPS pings exactly as landed: one row per landed row, unparseable values NULL.",
    "silver": "Cleaned GPS pings: one row per vehicle and fix, latest capture wins, enriched.",
    "gold": "Service metrics per day, line and time-of-day period from valid-position pings.",
}
COLUMN_DOCS = {
    "id_veiculo": "Vehicle code",
    "linha": "Service line",
    "placa": "Plate",
    "latitude": "Latitude, degrees",
    "longitude": "Longitude, degrees",
    "velocidade": "Speed, km/h",
    "direcao": "Heading, degrees",
    "sentido": "Trip direction",
    "vista": "Route name",
    "coordenadas_validas": "Position inside the service-area box",
    "timestamp_gps": "GPS fix time",
    "delay_segundos": "Whole seconds from fix to capture",
    "ignicao": "Ignition",
    "hodometro": "Odometer, km",
    "capacidade_pe": "Standing capacity",
    "capacidade_sentado": "Seated capacity",
    "capacidade_total": "Standing plus seated capacity",
    "id_migracao_trajeto": "Route id",
    "categoria_velocidade": "Speed band",
    "data_gps": "UTC date of the fix",
    "hora_gps": "UTC hour of the fix",
    "dia_semana": "Weekday, Sunday = 1",
    "nome_dia_semana": "Weekday name",
    "periodo_dia": "Time-of-day period",
    "etl_update_date": "Capture time",
    "data": "Service day",
    "qtd_veiculos": "Distinct vehicles",
    "total_registros": "Pings",
}
