"""Corpus-wide removal of repeated lines, by sorted runs of line hashes.

Every delivery of documents is compared with the lines seen before: their 128-bit hashes
lie in sorted runs, which a merge join reads in order. The delivery's own new lines
become another run, and runs of equal level are merged into one of the next level, so
their number stays logarithmic in the number of deliveries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path

#: Characters stripped from both ends of a line before comparison.
BLANKS = " \t\n\v\f\r"
#: Shorter lines (in characters, stripped) are never removed.
MIN_LINE = 10
#: Deliveries that a whole corpus is split into, by ascending document id.
DELIVERIES = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line as compared: without blanks at its ends, A-Z in lower case."""
    line = F.trim(line, F.lit(BLANKS))
    # lower() also folds other alphabets, so it only serves lines of single-byte characters.
    return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))


@dataclass
class LineRuns:
    """Hashes of all lines seen so far: sorted runs on shared storage, each with a level."""

    spark: SparkSession
    path: str
    runs: list[tuple[int, str]] = field(default_factory=list)
    made: int = 0

    def _next(self, name: str) -> str:
        self.made += 1
        return f"{self.path}/{name}-{self.made}"

    def _read(self, paths: list[str]) -> DataFrame:
        return reduce(DataFrame.unionAll, [self.spark.read.parquet(p).select("h1", "h2") for p in paths])

    def compact(self) -> None:
        """Merge the newest runs while two have the same level."""
        while len(self.runs) > 1 and self.runs[-1][0] == self.runs[-2][0]:
            (level, a), (_, b) = self.runs.pop(), self.runs.pop()
            merged = self._next("run")
            self._read([a, b]).repartition("h1", "h2").sortWithinPartitions("h1", "h2").write.parquet(merged)
            self.runs.append((level + 1, merged))

    def add(self, lines: DataFrame) -> DataFrame:
        """Take a delivery of ``(id, h1, h2, ...)`` rows and return those to remove.

        A line goes if a run holds it, or if a smaller id in the delivery does.
        """
        self.compact()
        firsts = lines.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        if self.runs:
            seen = self._read([p for _, p in self.runs]).withColumn("seen", F.lit(True))
            firsts = firsts.join(seen, ["h1", "h2"], "left").withColumn("seen", F.coalesce("seen", F.lit(False)))
        else:
            firsts = firsts.withColumn("seen", F.lit(False))
        decided = self._next("delivery")
        firsts.sortWithinPartitions("seen", "h1", "h2").write.partitionBy("seen").parquet(decided)
        schema = "h1 long, h2 long, first {0}, last {0}, seen boolean".format(lines.schema["id"].dataType.simpleString())
        firsts = self.spark.read.schema(schema).parquet(decided)
        if firsts.where("not seen").limit(1).count():
            self.runs.append((0, f"{decided}/seen=false"))
        shared = firsts.where("seen or first < last").select("h1", "h2", "first", "seen")
        return lines.join(shared, ["h1", "h2"]).where("seen or id > first")


def mark_repeated_lines(docs: DataFrame, id_col: str, text_col: str, deliveries: int = DELIVERIES) -> DataFrame:
    """``(row, lines, gone)``: each whole row of ``docs``, its lines, and a flag for each line to remove."""
    spark = docs.sparkSession
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("body", F.xxhash64("text"))
    path = scratch_path(spark, "lines")
    cuts = rows.agg(F.percentile_approx("id", [i / deliveries for i in range(1, deliveries)])).first()[0] or []
    lines = (
        rows.where("id is not null")
        .select("id", "body", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .select("id", "body", "pos", line_key(F.col("line")).alias("line"))
        .where(F.length("line") >= MIN_LINE)
        .select(
            "id", "body", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"),
            reduce(lambda a, b: a + b, [(F.col("id") > c).cast("int") for c in sorted(set(cuts))], F.lit(0)).alias("delivery"),
        )
    )
    lines.write.partitionBy("delivery").parquet(f"{path}/hashes")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, body long, pos int, h1 long, h2 long, delivery int"
    lines = spark.read.schema(schema).parquet(f"{path}/hashes")
    store = LineRuns(spark, path)
    parts = [store.add(lines.where(F.col("delivery") == i)) for i in range(len(set(cuts)) + 1)]
    gone = reduce(DataFrame.unionAll, [p.select("id", "body", "pos") for p in parts])
    gone = gone.groupBy("id", "body").agg(F.array_sort(F.collect_set("pos")).alias("at"))
    # Flags up to the last removed line: false for each line since the one removed before, then true.
    flags = F.flatten(
        F.zip_with(
            "at",
            F.concat(F.array(F.lit(-1)), F.slice("at", 1, F.size("at") - 1)),
            lambda a, b: F.concat(F.array_repeat(F.lit(False), a - b - 1), F.array(F.lit(True))),
        )
    )
    gone = gone.select("id", "body", flags.alias("gone"))
    return rows.join(gone, ["id", "body"], "left").select("id", "row", F.split("text", "\n").alias("lines"), "gone")


def _kept() -> Column:
    pairs = F.zip_with("lines", F.coalesce("gone", F.array().cast("array<boolean>")), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    return F.array_join(F.transform(F.filter(pairs, lambda p: ~F.coalesce(p.y, F.lit(False))), lambda p: p.x), "\n")


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, in their own columns, without lines that a document with a smaller id holds.

    Lines are compared by :func:`line_key`; those under ten characters stay. Ids must be
    numbers. Null texts become empty, documents without an id keep all their lines, and
    rows that share an id count as one document.
    """
    out = mark_repeated_lines(docs, id_col, text_col).withColumn("kept", _kept())
    return out.select(*[F.col("kept").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def line_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: lines, lines removed, and the text that stays, as in :func:`dedup_lines`."""
    removed = F.size(F.filter(F.coalesce("gone", F.array().cast("array<boolean>")), lambda x: x))
    return mark_repeated_lines(docs, id_col, text_col).select(
        F.col("id").alias(id_col), F.size("lines").cast("long").alias("n_lines"), removed.cast("long").alias("n_dropped"),
        _kept().alias(text_col),
    )
