"""Bad bodies, values and folders change nothing but themselves."""

from __future__ import annotations

import math
from datetime import date, datetime

from fleetpulse.functions import mean_rounded
from fleetpulse.functions.classify import total_capacity
from fleetpulse.operators.batching import assign_batches
from fleetpulse.plans import jobs
from fleetpulse.sources.snapshots import explode_snapshot, map_fields, read_snapshots
from fleetpulse.sources.storage import materialize_table

POLLS = "feed_id string, poll_id long, captured_at timestamp, body string, error string"


def test_bodies_must_be_one_whole_document(spark):
    # Made-up poll bodies.
    good = ['[{"codigo":"B1"}]\n', '{"veiculos":[]}\t\r\n', " [1] ", "3", '"x"']
    bad = ['[1] x ]', "[1][2]", "[1],2", '[1],"end of body"', '{"a":1', "", "<html>", "[1]]", '{"a":1}}']
    rows = [("f", i, datetime(2026, 5, 4), body, None) for i, body in enumerate(good + bad)]
    status = {r.poll_id: r.status for r in read_snapshots(spark.createDataFrame(rows, POLLS)).collect()}
    assert [status[i] for i in range(len(rows))] == ["ok"] * len(good) + ["bad_json"] * len(bad)


def test_one_garbage_record_leaves_the_others(spark):
    # Made-up records: an impossible time, and values of the wrong kind in text fields.
    body = '[{"codigo":"B1","dataHora":99999999999999999,"linha":33},{"codigo":true,"linha":{"a":1},"dataHora":1777900000000}]'
    polls = spark.createDataFrame([("f", 1, datetime(2026, 5, 4), body, None)], POLLS)
    first, second = map_fields(explode_snapshot(polls)).orderBy("pos").collect()
    assert (first.id_veiculo, first.linha, first.timestamp_gps) == ("B1", "33", None)
    assert (second.id_veiculo, second.linha) == (None, None) and second.timestamp_gps is not None


def test_large_values_stay_in_means_and_sums(spark):
    df = spark.createDataFrame([(1e19,), (1.0,), (None,)], "x double")
    assert math.isclose(df.agg(mean_rounded("x")).first()[0], 5e18)
    df = spark.createDataFrame([(9223372036854775807, 1), (2, 3)], "a long, b long")
    assert [r[0] for r in df.select(total_capacity("a", "b")).collect()] == [None, 5]


def test_replacing_a_table_removes_old_days(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    days = spark.createDataFrame([(1, date(2026, 5, 4)), (2, date(2026, 5, 5))], "x int, day date")
    for rows, expected in ((days, [1, 2]), (days.where("x = 2"), [2])):
        name = materialize_table(rows, "replaced", "layer_x", str(tmp_path / "replaced"), partition_by=["day"])
        assert sorted(r.x for r in spark.table(name).collect()) == expected


def test_batches_without_an_age_limit(spark):
    rows = [("f", i, datetime(2026, 5, 4 + i // 6, i % 24)) for i in range(25)]
    out = assign_batches(spark.createDataFrame(rows, "feed_id string, poll_id long, captured_at timestamp"), max_age_seconds=None)
    got = {r.poll_id: (r.status, r.batch_start) for r in out.collect()}
    for i, row in enumerate(rows):
        assert got[i] == (("batched", rows[i // 10 * 10][2]) if i < 20 else ("pending", None)), row


def test_violating_rows_are_written_under_their_check(spark, tmp_path):
    silver = spark.createDataFrame(
        [("a", "2026-05-04 00:00:00", True, "lento", "noite"), ("b", None, True, "rapidissimo", "fora_pico")],
        "id_veiculo string, timestamp_gps string, coordenadas_validas boolean, categoria_velocidade string, periodo_dia string",
    )
    jobs.write_violations({"silver": silver}, str(tmp_path / "v"), ["accepted_values"])
    rows = spark.read.parquet(str(tmp_path / "v")).select("check_column", "id_veiculo").collect()
    assert sorted(map(tuple, rows)) == [("categoria_velocidade", "b"), ("periodo_dia", "a")]
