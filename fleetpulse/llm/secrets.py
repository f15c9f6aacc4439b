"""Secret scanning over a history of texts, with a ledger of what was scanned.

Every text is addressed by its SHA-256. The ledger holds the findings of each text under
each version of the rules, so only pairs that it lacks are scanned, however many paths or
copies share the text; findings then reach all of them through the address.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, the group that must reach ``least`` characters, and a literal it needs."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    literal: str = ""


BASE_RULES = [
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20, literal="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
]
#: Further credentials that have a shape of their own.
MORE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", literal="PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=30, literal="eyJ"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", least=15, literal="xox"),
    Rule("code_token", r"gh[oprsu]_[A-Za-z0-9]+", least=40, literal="gh"),
    Rule("url_login", r"://[^\x00-\x20/:@]+:[^\x00-\x20/:@]+@", literal="://"),
]
RULES = BASE_RULES + MORE_RULES


def rules_version(rules: list[Rule]) -> str:
    """Name of a set of rules that changes with any of them."""
    return sha256(repr(rules).encode()).hexdigest()[:16]


_SPANS = "array<struct<start:long,rank:int,stop:long>>"


def find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Leftmost, non-overlapping matches of a rule as ``(start, rank, stop)`` in characters."""
    found = F.zip_with(
        F.split(text, rule.pattern, -1),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
        lambda before, match: F.struct(F.length(before).alias("gap"), match.alias("match")),
    )
    nothing = F.array().cast(_SPANS)

    def step(done: Column, x: Column) -> Column:
        start = done.at + x.gap
        stop = start + F.coalesce(F.length(x.match), F.lit(0))
        part = F.regexp_extract(x.match, rule.pattern, rule.group)
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop")))
        good = F.length(part) >= rule.least
        return F.struct(stop.alias("at"), F.when(good, F.concat(done.spans, span)).otherwise(done.spans).alias("spans"))

    spans = F.aggregate(found, F.struct(F.lit(0).cast("long").alias("at"), nothing.alias("spans")), step, lambda x: x.spans)
    needed = text.contains(rule.literal) & text.rlike(rule.pattern) if rule.literal else text.rlike(rule.pattern)
    return F.when(needed, spans).otherwise(nothing)


def scan_new(blobs: DataFrame, ledger: str, rules: list[Rule], version: str) -> DataFrame:
    """Scan the ``(blob, text)`` rows that the ledger lacks under this version, and add them to it.

    Returns the ledger's findings for the version: ``(blob, spans)``.
    """
    spark = blobs.sparkSession
    path = f"{ledger}/rules={version}"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop):
        blobs = blobs.join(spark.read.parquet(path).select("blob"), "blob", "left_anti")
    # One row for each text, however many copies; copies meet before the shuffle where they can.
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    spans = F.sort_array(F.concat(*[find_spans(F.col("text"), rule, i) for i, rule in enumerate(rules)]))
    blobs.select("blob", spans.alias("spans")).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ledger: str | None = None,
    rules: list[Rule] = RULES,
) -> DataFrame:
    """``(id, spans)`` for every row: ``(start, rank, stop)`` by start, ``rank`` being the rule's place.

    ``ledger`` is a folder kept between runs, by default a new one; texts that it holds under
    the same rules are not scanned again. Null texts count as
    empty; repeated rows each get their findings; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("blob", F.unhex(F.sha2("text", 256)))
    found = scan_new(rows.select("blob", "text"), ledger or scratch_path(docs.sparkSession, "secrets"), rules, rules_version(rules))
    found = found.where(F.size("spans") > 0)
    return rows.select("id", "blob").join(found, "blob", "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", F.array().cast(_SPANS)).alias("spans")
    )


def span_text(spans: Column, rules: list[Rule] = RULES) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.rank), s.start, s.stop)), ",")


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ledger: str | None = None) -> DataFrame:
    """Findings of each document: counts of the base kinds, a digest of their places, and all spans."""
    base = F.filter("spans", lambda s: s.rank < len(BASE_RULES))

    def count(rank: int) -> Column:
        return F.size(F.filter("spans", lambda s: s.rank == rank)).cast("long").alias(f"n_{BASE_RULES[rank].kind}")

    return find_secrets(docs, id_col, text_col, ledger).select(
        id_col, *map(count, range(len(BASE_RULES))), F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans")
    )
