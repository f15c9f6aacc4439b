"""Feed snapshots: raw poll responses decoded into one row per vehicle record.

A poll body is either an object holding the record array under ``veiculos`` or a
bare array. Bodies are parsed once into Spark's VARIANT type; records are read
with typed, failure-tolerant path lookups, so a malformed poll becomes a status
value instead of a failed job. All of it is native expressions: JSON never goes
through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import preset
from ..functions import epoch_ms_to_instant

STATUS_OK = "ok"
STATUS_FETCH_ERROR = "fetch_error"
STATUS_BAD_JSON = "bad_json"
REASON_NO_RECORDS = "no_records"
REASON_NO_ID = "no_id"
REASON_NO_TIME = "no_time"

_END = "end of body"

_TEXT_FIELDS = {"id_veiculo", "linha", "sentido", "vista", "placa"}
_LONG_FIELDS = {"ignicao", "capacidade_pe", "capacidade_sentado", "id_migracao_trajeto"}
_DOUBLE_FIELDS = {"latitude", "longitude", "velocidade", "direcao", "hodometro"}


def parsed_body(body: str = "body") -> Column:
    """The body as VARIANT, or NULL when it is not one complete JSON document.

    The JSON reader stops after the first value. The body is therefore parsed as the
    first of two array elements: only if nothing else follows it is the second one the
    known end mark, and the last.
    """
    both = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(f',"{_END}"]')))
    whole = (F.try_variant_get(both, "$[1]", "string") == _END) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def poll_status(body: str = "body", error: str = "error") -> Column:
    """``fetch_error`` when the fetch failed, ``bad_json`` when the body does not parse, else ``ok``."""
    return (
        F.when(F.col(error).isNotNull(), F.lit(STATUS_FETCH_ERROR))
        .when(parsed_body(body).isNull(), F.lit(STATUS_BAD_JSON))
        .otherwise(F.lit(STATUS_OK))
    )


def record_array(parsed: Column, array_key: str = preset.FEED_ARRAY_KEY) -> Column:
    """The record array: the body itself when it is an array, else its ``array_key`` array."""
    return F.coalesce(
        F.try_variant_get(parsed, "$", "array<variant>"),
        F.try_variant_get(parsed, f"$.{array_key}", "array<variant>"),
    )


def has_key(record: Column, key: str) -> Column:
    """True when the record object has ``key`` (a JSON null value counts as present)."""
    return F.try_variant_get(record, f"$.{key}", "variant").isNotNull()


def read_snapshots(polls: DataFrame) -> DataFrame:
    """One row per distinct poll with its parse status; nothing is dropped.

    Repeated deliveries of a poll are identical rows, so a poll-id deduplication
    on the metadata alone (the body is not shuffled) keeps one of them.
    """
    meta = polls.select("feed_id", "poll_id", "captured_at", poll_status().alias("status"), "error")
    return meta.dropDuplicates(["poll_id"])


def with_parsed(polls: DataFrame) -> DataFrame:
    """Poll metadata with the body parsed once into VARIANT (``parsed``) and its ``records`` array."""
    return polls.select(
        "feed_id", "poll_id", "captured_at", "error", parsed_body().alias("parsed")
    ).withColumn("records", record_array(F.col("parsed")))


def rejection_reason(error: str = "error", parsed: str = "parsed", records: str = "records") -> Column:
    """First reason a poll is rejected, or NULL for a good poll.

    Reasons, in order: fetch error, unparseable body, no (or an empty) record
    array, no record carrying the id key, no record carrying the time key.
    """
    recs = F.col(records)
    return (
        F.when(F.col(error).isNotNull(), F.lit(STATUS_FETCH_ERROR))
        .when(F.col(parsed).isNull(), F.lit(STATUS_BAD_JSON))
        .when(F.coalesce(F.size(recs), F.lit(0)) <= 0, F.lit(REASON_NO_RECORDS))
        .when(~F.exists(recs, lambda r: has_key(r, preset.FEED_ID_KEY)), F.lit(REASON_NO_ID))
        .when(~F.exists(recs, lambda r: has_key(r, preset.FEED_TIME_KEY)), F.lit(REASON_NO_TIME))
    )


def classify_polls(polls: DataFrame) -> DataFrame:
    """One row per distinct poll: ``good`` and the first rejection ``reason``."""
    meta = with_parsed(polls).select("feed_id", "poll_id", "captured_at", rejection_reason().alias("reason"))
    return meta.dropDuplicates(["poll_id"]).select(
        "feed_id", "poll_id", "captured_at", F.col("reason").isNull().alias("good"), "reason"
    )


def explode_snapshot(polls: DataFrame) -> DataFrame:
    """One row per record of every parseable poll, in feed order (``pos`` from 0).

    Carries the poll's feed, id and capture time and the record as VARIANT
    (``record``). Repeated deliveries are not removed here.
    """
    parsed = with_parsed(polls).filter(F.col("error").isNull())
    exploded = parsed.select("feed_id", "poll_id", "captured_at", F.posexplode("records").alias("pos", "record"))
    return exploded.withColumn("pos", F.col("pos").cast("bigint"))


def _text(record: Column, key: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(record, f"$.{key}", "variant"))
    # Objects, arrays and booleans would otherwise turn into their JSON text.
    return F.when(~kind.rlike("^(BOOLEAN|OBJECT|ARRAY)"), F.try_variant_get(record, f"$.{key}", "string"))


def _number(record: Column, key: str, type_name: str) -> Column:
    value = F.try_variant_get(record, f"$.{key}", "variant")
    # Variant casts turn booleans into numbers; only JSON numbers and numeric strings count.
    return F.when(F.schema_of_variant(value) != F.lit("BOOLEAN"), F.try_variant_get(record, f"$.{key}", type_name))


def _plain_text(text: Column, record: Column, key: str) -> Column:
    """A value's text as :func:`_text` gives it; only texts that begin like other JSON values need their kind."""
    kind = F.schema_of_variant(F.try_variant_get(record, f"$.{key}", "variant"))
    other = F.substring(text, 1, 1).isin("{", "[", "t", "f") & kind.rlike("^(BOOLEAN|OBJECT|ARRAY)")
    return F.when(other, F.lit(None)).otherwise(text)


def _plain_number(number: Column, record: Column, key: str) -> Column:
    """A value's number as :func:`_number` gives it; only 0 and 1 may have been a boolean."""
    boolean = number.isin(0, 1) & F.try_variant_get(record, f"$.{key}", "string").isin("true", "false")
    return F.when(boolean, F.lit(None)).otherwise(number)


def map_fields(records: DataFrame, record: str = "record", mapping=preset.FEED_FIELD_MAP) -> DataFrame:
    """Replace the VARIANT record by the 15 known keys under their table names and types.

    Text fields take a JSON string as is or a number as its decimal text; numeric
    fields take a JSON number or a numeric string; the fix time becomes an instant
    from epoch milliseconds. Absent keys and other values give NULL.
    """
    types = {name: "string" for _, name in mapping} | dict.fromkeys(_LONG_FIELDS | {"timestamp_gps"}, "bigint")
    types |= dict.fromkeys(_DOUBLE_FIELDS, "double")
    r = F.col(record)
    others = [c for c in records.columns if c != record]
    # A step of its own, so that each value is looked up once and then tested.
    values = [F.try_variant_get(r, f"$.{key}", types[name]).alias(f"_value_{name}") for key, name in mapping]
    cols = []
    for key, name in mapping:
        value = F.col(f"_value_{name}")
        value = _plain_text(value, r, key) if types[name] == "string" else _plain_number(value, r, key)
        cols.append((epoch_ms_to_instant(value) if name == "timestamp_gps" else value).alias(name))
    return records.select(*others, record, *values).select(*others, *cols)


def record_keys(records: DataFrame, record: str = "record") -> DataFrame:
    """The id text and epoch-millisecond fix time of each record, keeping other columns."""
    r = F.col(record)
    others = [c for c in records.columns if c != record]
    return records.select(
        *others,
        _text(r, preset.FEED_ID_KEY).alias("codigo"),
        _number(r, preset.FEED_TIME_KEY, "bigint").alias("data_hora"),
    )


def good_poll_records(polls: DataFrame) -> DataFrame:
    """Mapped records of good polls only, one row per delivered record (repeats not removed).

    The good/bad decision is made per delivered row with the same rules as
    :func:`classify_polls`, so no join back to the poll classification is needed.
    """
    parsed = with_parsed(polls)
    good = parsed.filter(rejection_reason().isNull())
    exploded = good.select("feed_id", "poll_id", "captured_at", F.posexplode("records").alias("pos", "record"))
    return map_fields(exploded.withColumn("pos", F.col("pos").cast("bigint")))


def decode_polls(polls: DataFrame) -> DataFrame:
    """Parse every delivered poll once: one row per record, with the poll's rejection reason.

    Polls without records keep one row with NULL ``pos``, so the same output gives
    the poll classification (:func:`polls_from_decoded`) and the good records
    (:func:`good_records_from_decoded`) without parsing the bodies again.
    """
    parsed = with_parsed(polls).withColumn("reason", rejection_reason())
    exploded = parsed.select(
        "feed_id", "poll_id", "captured_at", "reason", F.posexplode_outer("records").alias("pos", "record")
    )
    return map_fields(exploded.withColumn("pos", F.col("pos").cast("bigint")))


def polls_from_decoded(decoded: DataFrame) -> DataFrame:
    """One row per distinct poll: ``good`` and ``reason`` (as :func:`classify_polls`)."""
    meta = decoded.select("feed_id", "poll_id", "captured_at", "reason").dropDuplicates(["poll_id"])
    return meta.select("feed_id", "poll_id", "captured_at", F.col("reason").isNull().alias("good"), "reason")


def good_records_from_decoded(decoded: DataFrame) -> DataFrame:
    """Mapped records of good polls (as :func:`good_poll_records`)."""
    return decoded.filter(F.col("reason").isNull() & F.col("pos").isNotNull()).drop("reason")


def union_snapshots(frames) -> DataFrame:
    """Concatenate record frames, keeping duplicates, aligning columns by name (missing ones NULL)."""
    frames = list(frames)
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
