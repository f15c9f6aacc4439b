"""Properties: deduplication is idempotent and partition-independent; incremental equals rebuild."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetpulse import preset
from fleetpulse.operators.dedup import dedup_latest
from fleetpulse.plans import layers
from fleetpulse.plans.refresh import replace_touched_dates, seed_table
from fleetpulse.sources.storage import layer_docs, materialize_table

SCHEMA = "id_veiculo string, timestamp_gps timestamp, etl_update_date timestamp, velocidade double, linha bigint"
T0 = dt.datetime(2026, 5, 4, 12, 0, 0)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", " A", None]),
        st.integers(0, 3),
        st.one_of(st.none(), st.integers(0, 3)),
        st.one_of(st.none(), st.sampled_from([0.0, 5.5, 61.0, float("nan")])),
        st.one_of(st.none(), st.integers(10, 12)),
    ),
    min_size=1,
    max_size=25,
)


def _frame(spark, rows):
    data = [
        (v, T0 + dt.timedelta(seconds=g), None if c is None else T0 + dt.timedelta(seconds=60 + c), s, li)
        for v, g, c, s, li in rows
    ]
    return spark.createDataFrame(data, SCHEMA)


def _key(rows):
    return sorted((tuple("nan" if isinstance(x, float) and x != x else x for x in r) for r in rows), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 4))
def test_dedup_latest_is_idempotent_and_ignores_partitioning(spark, rows, parts):
    df = _frame(spark, rows)
    once = _key(dedup_latest(df).collect())
    assert once == _key(dedup_latest(df.repartition(parts)).collect())
    assert once == _key(dedup_latest(dedup_latest(df)).collect())
    keys = [(r[0], r[1]) for r in once]
    assert len(keys) == len(set(keys))


def test_incremental_refresh_in_two_steps_equals_one(spark, sf_small, tmp_path):
    landed = spark.read.parquet(f"{sf_small}/landed_pings.parquet")
    target = spark.read.parquet(f"{sf_small}/metrics_target.parquet").select(*preset.GOLD_COLUMNS)
    first, second = landed.randomSplit([0.5, 0.5], seed=3)

    def refresh(path, silver):
        touched = silver.selectExpr("data_gps AS data").distinct()
        return replace_touched_dates(spark, path, layers.service_metrics(silver), touched)

    one = seed_table(spark, target, str(tmp_path / "one"))
    full = refresh(one, layers.silver_from_landed(landed))
    two = seed_table(spark, target, str(tmp_path / "two"))
    refresh(two, layers.silver_from_landed(first))
    # The second step recomputes its touched days from all silver so far.
    stepwise = refresh(two, layers.silver_from_landed(first.unionByName(second)).join(
        layers.silver_from_landed(second).select("data_gps").distinct(), "data_gps", "left_semi"))
    assert _key(stepwise.collect()) == _key(full.collect())


def test_materialized_table_keeps_descriptions(spark, sf_small, tmp_path):
    silver = layers.silver_from_landed(spark.read.parquet(f"{sf_small}/landed_pings.parquet"))
    doc, cols = layer_docs("silver", silver.columns)
    name = materialize_table(silver, "described", layer="  silver_test ", location=str(tmp_path / "t"),
                             table_doc=doc, column_docs=cols, partition_by=("data_gps",))
    assert name == "silver_test.described"
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert info.get("Comment") == doc
    comments = {r.col_name: r.comment for r in spark.sql(f"DESCRIBE TABLE {name}").collect()}
    assert comments["id_veiculo"] == preset.COLUMN_DOCS["id_veiculo"]
    assert comments["data_gps"] == preset.COLUMN_DOCS["data_gps"]
    assert spark.table(name).count() == silver.count()
