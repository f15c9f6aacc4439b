"""Declarative data checks: not-null, accepted values and unique key combinations.

Every check has two faces: a one-pass count that feeds a report with one row per
check, and the violating rows for inspection. Counts for all columns of a table
are computed in a single aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stack(pairs: Sequence[tuple[str, Column]]) -> Column:
    """An array of (column_name, failures) structs, exploded into one row per check."""
    return F.explode(
        F.array(*[F.struct(F.lit(name).alias("column_name"), value.alias("failures")) for name, value in pairs])
    )


def not_null_failures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name`` and the number of NULL rows (NaN is not NULL)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.select(_stack([(c, F.col(c)) for c in cols]).alias("r")).select("r.*")


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def _outside(col: str, values: Sequence) -> Column:
    c = F.col(col)
    return c.isNotNull() & ~c.isin(*values)


def accepted_values_failures(df: DataFrame, rules: Sequence[tuple[str, Sequence]]) -> DataFrame:
    """One row per rule: non-NULL values outside the accepted list (NULL passes)."""
    counts = df.agg(*[F.count_if(_outside(c, values)).alias(c) for c, values in rules])
    return counts.select(_stack([(c, F.col(c)) for c, _ in rules]).alias("r")).select("r.*")


def accepted_values_violations(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose ``col`` is non-NULL and outside ``values``."""
    return df.filter(_outside(col, values))


def repeated_combinations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key combinations held by more than one row, with ``copies``; NULL is a value like any other."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def unique_combination_failures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the number of key combinations held by more than one row."""
    return repeated_combinations(df, cols).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(",".join(cols)).alias("column_name"), "failures"
    )


def with_rule(df: DataFrame, layer: str, rule: str) -> DataFrame:
    """Tag a per-column failure table with its layer and rule, in report layout."""
    return df.select(
        F.lit(layer).alias("layer"), F.lit(rule).alias("rule"), "column_name", F.col("failures").cast("bigint")
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
