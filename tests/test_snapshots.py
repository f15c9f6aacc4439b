"""Feed snapshot decoding: payload shapes, rejection reasons and field mapping."""

from __future__ import annotations

import datetime as dt

from fleetpulse.sources import snapshots

SCHEMA = "feed_id string, poll_id bigint, captured_at timestamp, body string, error string"
T0 = dt.datetime(2026, 5, 4, 12, 0, 0)

# Made-up poll bodies for the test: good shapes, broken shapes and odd values.
REC = '{"codigo": "A1", "linha": 21, "dataHora": 1778087461250, "velocidade": "29.8", "ignicao": true, "x": 1}'
POLLS = [
    ("f", 1, T0, "[" + REC + ', {"codigo": "A2", "dataHora": null}]', None),
    ("f", 2, T0, '{"veiculos": [' + REC + "]}", None),
    ("f", 3, T0, "<html><body>502</body></html>", None),
    ("f", 4, T0, "[]", None),
    ("f", 5, T0, '{"message": "down"}', None),
    ("f", 6, T0, '[{"codigo": "A1"}]', None),
    ("f", 7, T0, '[{"dataHora": 1}]', None),
    ("f", 8, T0, None, "timeout"),
    ("f", 9, T0, '[{"codigo": "A1", "dataHora": 1}] x', None),
    ("f", 10, T0, '{"veiculos": [{"codigo": "A1", "lin', None),
    ("f", 1, T0, "[" + REC + ', {"codigo": "A2", "dataHora": null}]', None),
]


def test_rejection_reasons(spark):
    df = spark.createDataFrame(POLLS, SCHEMA)
    got = {r.poll_id: (r.good, r.reason) for r in snapshots.classify_polls(df).collect()}
    assert got == {
        1: (True, None),
        2: (True, None),
        3: (False, "bad_json"),
        4: (False, "no_records"),
        5: (False, "no_records"),
        6: (False, "no_time"),
        7: (False, "no_id"),
        8: (False, "fetch_error"),
        9: (False, "bad_json"),
        10: (False, "bad_json"),
    }


def test_read_snapshots_one_row_per_poll(spark):
    df = spark.createDataFrame(POLLS, SCHEMA)
    rows = {r.poll_id: r.status for r in snapshots.read_snapshots(df).collect()}
    assert len(rows) == 10 and rows[1] == "ok" and rows[3] == "bad_json" and rows[8] == "fetch_error"
    assert rows[5] == "ok"


def test_both_shapes_explode_in_order_and_map(spark):
    df = spark.createDataFrame(POLLS, SCHEMA)
    recs = snapshots.good_poll_records(df).dropDuplicates(["poll_id", "pos"]).orderBy("poll_id", "pos").collect()
    assert [(r.poll_id, r.pos) for r in recs] == [(1, 0), (1, 1), (2, 0)]
    first = recs[0]
    assert first.id_veiculo == "A1" and first.linha == "21" and first.velocidade == 29.8
    assert first.ignicao is None  # a JSON boolean is not a number
    assert first.timestamp_gps == dt.datetime(2026, 5, 6, 17, 11, 1, 250000)
    assert recs[1].id_veiculo == "A2" and recs[1].timestamp_gps is None and recs[1].latitude is None


def test_map_fields_tells_other_json_kinds_from_texts_and_numbers(spark):
    # Made-up records: booleans, objects and lists where a text or number belongs, and texts that look like them.
    odd = ["true", "false", '{"a": 1}', "[1]", '"true"', '"[1]"', '"two"', "null", "1", "0", '"1"', "2.5"]
    body = "[" + ",".join(f'{{"codigo": {x}, "velocidade": {x}, "ignicao": {x}}}' for x in odd) + "]"
    polls = spark.createDataFrame([("f", 1, None, None, body)], "feed_id string, poll_id long, captured_at timestamp, error string, body string")
    mapped = snapshots.map_fields(snapshots.explode_snapshot(polls))
    rows = mapped.orderBy("pos").collect()
    assert [r.id_veiculo for r in rows] == [None] * 4 + ["true", "[1]", "two", None, "1", "0", "1", "2.5"]
    assert [r.velocidade for r in rows] == [None] * 8 + [1.0, 0.0, 1.0, 2.5]
    assert [r.ignicao for r in rows] == [None] * 8 + [1, 0, 1, 2]
    # Finding out a value's kind is slow: only the five texts may need it.
    assert mapped._jdf.queryExecution().analyzed().toString().count("schema_of_variant") <= 5
