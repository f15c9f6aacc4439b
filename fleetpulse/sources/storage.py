"""Sinks: partitioned Parquet tables, catalog tables with descriptions, keyed upserts.

Plain Parquet has no MERGE, so keyed upserts read only the date partitions they
touch, anti-join them against the updates and write them back with dynamic
partition overwrite; other partitions are never rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from .. import preset
from .files import exists


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    cluster_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by`` with rows sorted by ``cluster_by``.

    With cluster columns, range partitioning on (partition, cluster) columns gives
    each task a contiguous slice, so a large day is split across several files
    instead of landing in one task, and every file is sorted (Parquet min/max
    statistics then prune on the cluster columns). Without them, rows are hashed by
    the partition columns, one file per partition value. With ``mode='overwrite'``
    and dynamic partition overwrite, only partitions present in ``df`` are replaced.
    """
    if cluster_by:
        keys = [F.col(k).asc_nulls_last() for k in [*partition_by, *cluster_by]]
        out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    elif partition_by:
        # Small tables keyed by their partition column (such as the daily metrics):
        # one task, and so one file, per partition value.
        out = df.repartition(*partition_by)
    else:
        out = df
    out.write.mode(mode).partitionBy(*partition_by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, like: DataFrame | None = None, columns=None) -> DataFrame:
    """Read a partitioned table back, with the schema and column order of ``like`` when given."""
    if like is not None:
        df = spark.read.schema(like.schema).parquet(path)
        return df.select(*like.columns)
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def stored_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Rows stored at ``path``; ``build()`` makes them unless an earlier attempt stored them whole.

    A step that replaces what it reads can so be repeated after a failure: the result is
    taken from before the replacement began.
    """
    if not exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def namespace_for(layer: str | None, default: str = "default") -> str:
    """A layer's namespace: its name with surrounding spaces removed, else the default."""
    if layer is None or not layer.strip():
        return default
    return layer.strip()


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def materialize_table(
    df: DataFrame,
    name: str,
    layer: str | None = None,
    location: str | None = None,
    table_doc: str | None = None,
    column_docs: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> str:
    """Replace table ``name`` in the layer's namespace and store its descriptions.

    Returns the qualified table name. ``location`` makes the table external at
    that path (a shared folder on a cluster); otherwise it is managed. Rows can be
    partitioned and, within each partition, sorted by ``cluster_by``.
    """
    spark = df.sparkSession
    ns = namespace_for(layer)
    if location is not None:
        # Keep the namespace folder beside the table, on the same shared storage.
        parent = location.rstrip("/").rsplit("/", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}` LOCATION {_quote(parent + '/' + ns + '.db')}")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}`")
    qualified = f"`{ns}`.`{name}`"
    # Column descriptions travel as schema metadata, which also covers partition columns.
    docs = column_docs or {}
    df = df.select(*[F.col(c).alias(c, metadata={"comment": docs[c]}) if c in docs else F.col(c) for c in df.columns])
    keys = [*partition_by, *cluster_by]
    if keys:
        order = [F.col(k).asc_nulls_last() for k in keys]
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Replacing a table also removes partitions that the new rows lack.
    writer = df.write.mode("overwrite").format("parquet").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location is not None:
        writer = writer.option("path", location)
    writer.saveAsTable(f"{ns}.{name}")
    if table_doc:
        spark.sql(f"COMMENT ON TABLE {qualified} IS {_quote(table_doc)}")
    return f"{ns}.{name}"


def layer_docs(layer: str, columns: Sequence[str]) -> tuple[str, dict[str, str]]:
    """Default table and column descriptions of a layer."""
    return preset.TABLE_DOCS.get(layer, ""), {c: preset.COLUMN_DOCS[c] for c in columns if c in preset.COLUMN_DOCS}
