"""Service aggregates as lists of Column expressions.

Each function returns named aggregate expressions over one group of silver
pings, so the full metric set runs as a single ``groupBy(...).agg(...)``: one
shuffle for the group keys (plus the one Spark adds for the exact distinct count),
with partial aggregation on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import preset
from ..functions import mean_rounded, nan_max, nan_min, share_percent


def gold_groups(df: DataFrame, day: str = "data_gps") -> list[Column]:
    """Grouping columns of the metrics: day (as ``data``), line and period."""
    return [F.col(day).alias("data"), F.col("linha"), F.col("periodo_dia")]


def fleet_counts(vehicle: str = "id_veiculo") -> list[Column]:
    """Exact distinct vehicles and ping count."""
    return [
        F.count_distinct(F.col(vehicle)).alias("qtd_veiculos"),
        F.count(F.lit(1)).alias("total_registros"),
    ]


def speed_stats(speed: str = "velocidade") -> list[Column]:
    """Mean speed to two places and unrounded minimum and maximum; NaN if any speed is NaN."""
    return [
        mean_rounded(speed).alias("velocidade_media"),
        nan_min(speed).alias("velocidade_minima"),
        nan_max(speed).alias("velocidade_maxima"),
    ]


def band_counts(band: str = "categoria_velocidade") -> list[Column]:
    """Pings in each of the four known speed bands (pings, not vehicles)."""
    return [F.count_if(F.col(band) == F.lit(label)).alias(name) for label, name, _ in preset.BAND_COUNT_COLUMNS]


def delay_stats(delay: str = "delay_segundos") -> list[Column]:
    """Mean reporting delay to two places and maximum delay."""
    return [
        mean_rounded(delay, nan_aware=False).alias("delay_medio_segundos"),
        F.max(F.col(delay)).alias("delay_maximo_segundos"),
    ]


def capacity_stats(capacity: str = "capacidade_total") -> list[Column]:
    """Unrounded mean and sum of total capacity, per ping; a sum too large is NULL."""
    return [
        F.avg(F.col(capacity)).alias("capacidade_media_frota"),
        F.try_sum(F.col(capacity)).alias("capacidade_total_frota"),
    ]


def odometer_mean(odometer: str = "hodometro") -> list[Column]:
    """Mean odometer reading to two places (not distance travelled)."""
    return [mean_rounded(odometer).alias("hodometro_medio")]


def group_freshness(captured: str = "etl_update_date") -> list[Column]:
    """Latest capture time in the group."""
    return [F.max(F.col(captured)).alias("etl_update_date")]


def band_shares(total: str = "total_registros") -> list[Column]:
    """Share of pings per band in percent, to two places; applied after aggregation."""
    return [share_percent(F.col(name), F.col(total)).alias(pct) for _, name, pct in preset.BAND_COUNT_COLUMNS]


def service_aggregates() -> list[Column]:
    """All aggregate expressions of the service metrics, in gold column order."""
    return [
        *fleet_counts(),
        *speed_stats(),
        *band_counts(),
        *delay_stats(),
        *capacity_stats(),
        *odometer_mean(),
        *group_freshness(),
    ]
