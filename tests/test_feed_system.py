"""The whole feed system against an independent formulation.

Batch statuses come from the plain sequential buffer rule in Python; everything
else (decoding, first copy per poll, last copy per batch, landing text, staging,
silver and the metrics) is stated in DuckDB SQL over the same feed table.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from fleetpulse import preset
from fleetpulse.operators.batching import run_buffer
from fleetpulse.plans import feed_jobs, layers


def _statuses(con) -> pd.DataFrame:
    good = con.sql(
        feed_jobs._feed_sql("SELECT feed_id, poll_id, epoch_us(captured_at) AS t FROM classified WHERE reason IS NULL")
    ).fetchall()
    rows = []
    for feed in sorted({g[0] for g in good}):
        mine = sorted([g for g in good if g[0] == feed], key=lambda g: (g[2], g[1]))
        decided, _ = run_buffer([g[1] for g in mine], [g[2] for g in mine])
        rows += [(pid, start) for pid, status, start, _ in decided if status == "batched"]
    return pd.DataFrame(rows, columns=["poll_id", "batch_start_us"])


def _landed_sql() -> str:
    text = []
    for c in preset.LANDED_COLUMNS:
        if c == "timestamp_gps":
            text.append(
                "strftime(timezone('UTC', timestamp_gps) - INTERVAL 3 HOUR, '%Y-%m-%dT%H:%M:%S') || "
                + feed_jobs._fraction_sql("timestamp_gps") + " || '-03:00' AS timestamp_gps"
            )
        elif c == "timestamp_captura":
            text.append(
                "strftime(timezone('UTC', captured_at), '%Y-%m-%dT%H:%M:%S') || "
                + feed_jobs._fraction_sql("captured_at") + " AS timestamp_captura"
            )
        elif c in preset.DOUBLE_COLUMNS:
            text.append(f"CASE WHEN isnan({c}) THEN NULL ELSE CAST({c} AS VARCHAR) END AS {c}")
        else:
            text.append(f"CAST({c} AS VARCHAR) AS {c}")
    return feed_jobs._feed_sql(
        "SELECT 'x' AS arquivo, " + ", ".join(text) + " FROM ("
        "SELECT m.*, b.batch_start_us FROM (SELECT * FROM mapped WHERE reason IS NULL "
        "QUALIFY row_number() OVER (PARTITION BY poll_id, id_veiculo, timestamp_gps ORDER BY pos) = 1) m "
        "JOIN batches b USING (poll_id) "
        "QUALIFY row_number() OVER (PARTITION BY feed_id, batch_start_us, id_veiculo, timestamp_gps "
        "ORDER BY captured_at DESC, poll_id DESC, pos) = 1) kept"
    )


def _norm(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            if isinstance(v, float):
                v = "nan" if math.isnan(v) else round(v, 9)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def test_feed_to_metrics_matches_independent_formulation(spark, sf_mid):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE VIEW feed_polls AS SELECT * FROM '{sf_mid}/feed_polls.parquet'")
    batches = _statuses(con)
    con.register("batches", batches)
    landed = con.sql(_landed_sql()).df()
    second = duckdb.connect()
    second.sql("SET TimeZone='UTC'")
    second.register("landed_pings", landed)
    expected = second.sql(layers.SERVICE_METRICS_SQL).fetchall()
    got = feed_jobs.feed_to_metrics_job(spark, sf_mid).collect()
    assert len(got) > 0
    assert _norm(got) == _norm(expected)
