"""Readers for the pipeline's Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def landed_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Landed ping rows: ``arquivo`` plus the 16 text columns."""
    return read_table(spark, folder, "landed_pings")


def feed_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed polls: one row per delivered poll response."""
    return read_table(spark, folder, "feed_polls")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Whole landed CSV files: path, landing time and text."""
    return read_table(spark, folder, "landed_files")


def metrics_target(spark: SparkSession, folder: str) -> DataFrame:
    """An existing service metrics table."""
    return read_table(spark, folder, "metrics_target")


def refresh_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Start times of refresh runs."""
    return read_table(spark, folder, "refresh_runs")
