"""Row filters and the quarantine of rows they reject."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import preset


def all_present(cols: Sequence[str]) -> Column:
    """True when every column is non-NULL (NaN counts as present)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def require_not_null(df: DataFrame, cols: Sequence[str] = preset.REQUIRED_COLUMNS) -> DataFrame:
    """Rows whose listed columns are all non-NULL. Unlike ``dropna`` this keeps NaN."""
    return df.filter(all_present(cols))


def missing_reason(cols: Sequence[str] = preset.REQUIRED_COLUMNS) -> Column:
    """Name of the first listed column that is NULL, else NULL."""
    expr = None
    for c in cols:
        expr = F.when(F.col(c).isNull(), F.lit(c)) if expr is None else expr.when(F.col(c).isNull(), F.lit(c))
    return expr


def rejected_by_not_null(df: DataFrame, cols: Sequence[str] = preset.REQUIRED_COLUMNS) -> DataFrame:
    """The rows ``require_not_null`` drops, with the first missing column as ``reason``."""
    return df.withColumn("reason", missing_reason(cols)).filter(F.col("reason").isNotNull())


def filter_valid_positions(df: DataFrame, flag: str = "coordenadas_validas") -> DataFrame:
    """Only pings flagged inside the service area; apply after deduplication."""
    return df.filter(F.col(flag))
