"""Jobs that prepare the corpus tables of a folder; each takes ``(spark, folder)`` and returns a table."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare
from ..sources.tables import read_table
from .byte_bpe import encode_texts
from .filter_audit import audit_filters
from .lexical_search import search
from .line_dedup import line_report
from .mixing import mix_report
from .packing import pack
from .pseudonyms import pseudonymise
from .repetition import repetition_rules
from .secrets import secret_report
from .shingle_join import similar_texts
from .subword_classifier import classify
from .toxicity import toxicity
from .vector_dedup import near_duplicates

#: Session setting that holds the secret key of pseudonyms. Without it a key is drawn for one run,
#: so that nobody can recompute them, but no other run agrees with them either.
PSEUDONYM_KEY = "spark.fleetpulse.pseudonymKey"
#: Session setting that names a shared folder for what secret scans have found, so that the next
#: run scans only new texts. Without it every run scans all.
SECRET_LEDGER = "spark.fleetpulse.secretLedger"


def vector_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings of one label, with the vector of each to keep."""
    return near_duplicates(read_table(prepare(spark), folder, "embeddings"))


def repetition_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the rules."""
    return repetition_rules(read_table(prepare(spark), folder, "documents"))


def pseudonym_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by keyed pseudonyms."""
    return pseudonymise(read_table(prepare(spark), folder, "documents"), spark.conf.get(PSEUDONYM_KEY, None) or token_hex(32))


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and places."""
    return secret_report(read_table(prepare(spark), folder, "documents"), ledger=spark.conf.get(SECRET_LEDGER, None))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return classify(read_table(prepare(spark), folder, "documents"), read_table(spark, folder, "labels"), "quality")


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and repeated lines of every document, with a digest of the text that stays."""
    kept = line_report(read_table(prepare(spark), folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def similar_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates that every document belongs to."""
    return similar_texts(read_table(prepare(spark), folder, "documents"))


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with set source weights takes of every document."""
    return mix_report(read_table(prepare(spark), folder, "documents"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences, with a checksum of its tokens."""
    return pack(read_table(prepare(spark), folder, "documents"), keep_ids=False).drop("ids")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, disguised spelling included."""
    return toxicity(read_table(prepare(spark), folder, "documents"), read_table(spark, folder, "labels"))


def search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Best documents for every benchmark item, to find where its text may have leaked from."""
    return search(read_table(prepare(spark), folder, "documents"), read_table(spark, folder, "benchmark"))


def token_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    coded = encode_texts(read_table(prepare(spark), folder, "documents"), decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes in every order, for each language."""
    return audit_filters(read_table(prepare(spark), folder, "documents"), read_table(spark, folder, "labels"))
