"""Physical plans: no Python in the warehouse layers, pushed filters, partition pruning."""

from __future__ import annotations

from fleetpulse.plans import layers
from fleetpulse.sources.storage import write_partitioned


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_layers_run_without_python(spark, sf_small):
    landed = spark.read.parquet(f"{sf_small}/landed_pings.parquet")
    gold = layers.service_metrics(layers.silver_from_landed(landed))
    plan = _plan(gold)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "WindowGroupLimit" in plan  # partial top-1 before the dedup shuffle
    assert "isnotnull(id_veiculo" in plan.lower() or "IsNotNull(id_veiculo)" in plan


def test_day_filter_prunes_silver_partitions(spark, sf_small, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    landed = spark.read.parquet(f"{sf_small}/landed_pings.parquet")
    path = str(tmp_path / "silver")
    write_partitioned(layers.silver_from_landed(landed), path, ["data_gps"], ["linha", "id_veiculo"])
    day = spark.read.parquet(path).filter(F.col("data_gps") == F.lit(dt.date(2026, 5, 8)))
    plan = _plan(day)
    import re

    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert "data_gps" in filters and "2026-05-08" in filters
    assert day.count() == spark.read.parquet(f"{path}/data_gps=2026-05-08").count()


def test_metrics_scan_reads_only_metric_inputs(spark, sf_small):
    import re

    from fleetpulse.plans import jobs

    plan = _plan(jobs._gold(spark, sf_small))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*)", plan)
    assert schemas and all("vista" not in s and "placa" not in s for s in schemas)
