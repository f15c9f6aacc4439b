"""Keyed pseudonyms for personal data that keep each value's format.

Numbers and dates that pass their checks are permuted within their own format by a
Feistel network: a valid card number becomes another valid card number, a date another
date. The permutation depends only on the key, so equal values stay equal in all
documents, and different ones stay different.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 4
#: Days from 1900-01-01 to 2099-12-31 as a product of two numbers, the halves of a date's network.
DAY_HALVES = (17, 4297)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Ways to write a card number: in one run, or in its usual groups.
CARD_FORMS = (r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}")
#: Digits in any groups that may be a card number as a whole.
DIGIT_RUN = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
#: Kinds of personal data and their patterns, in order of preference; card numbers are found by ``cards``.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)++",
    "date": r"(?<!\d)(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?!\d)",
    "address": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[.-])\d{3,4}[ .-]\d{4}(?!\d)|(?<![\w+])\+\d{8,15}(?!\d)",
    "identity": r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)",
}
#: What may follow a phone number after one blank and is no part of it.
_NEXT = "|".join([PATTERNS["date"], PATTERNS["address"], PATTERNS["identity"], *(rf"{form}(?!\d)" for form in CARD_FORMS)])
#: Phone numbers with a country code, in any groups. Codes 1 and 7 have ten digits after them; elsewhere
#: no group begins after the eleventh digit, so that most numbers behind a phone number stay apart.
PATTERNS["international"] = rf"(?<![\w+])\+(?:[17](?:[ .-]?\d){{10}}|[2-689](?:\d|[ .-](?!{_NEXT})\d){{7,10}}\d{{0,4}})(?!\d)"
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def permute(left: Column, right: Column, halves: tuple[Column, Column], key: str) -> Column:
    """``(left, right)`` permuted over all pairs below ``halves``: a Feistel network with sums."""
    a, b = halves

    def mix(i: Column, side: str, x: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), i, F.lit(side), a, b, x), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(s: Column, i: Column) -> Column:
        # Each half is shifted by a keyed hash of the other one, which can be undone in reverse.
        return F.struct(s.right.alias("left"), s.b.alias("a"), s.a.alias("b"), F.pmod(s.left + mix(i, "half", s.right), s.a).alias("right"))

    start = F.struct(left.cast("long").alias("left"), a.cast("long").alias("a"), b.cast("long").alias("b"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(2 * ROUNDS)), start, turn)


def permute_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits (up to 36)."""

    def run(digits: Column) -> Column:
        size = F.length(digits)
        half = F.floor(size / 2).cast("int")
        limits = [F.rpad(F.lit("1"), n + 1, "0").cast("long") for n in (half, size - half)]
        out = permute(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size), (limits[0], limits[1]), key)
        return let(out, lambda x: F.concat(F.lpad(x.left.cast("string"), half, "0"), F.lpad(x.right.cast("string"), size - half, "0")))

    return let(digits, run)


def check_digit(payload: Column) -> Column:
    """The last digit that makes a card number valid."""
    place = F.sequence(F.lit(1), F.length(payload))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(payload, F.length(payload) - i + 1, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(i % 2 == 0, digit).otherwise(doubled - F.when(doubled > 9, 9).otherwise(0))

    return F.pmod(-F.aggregate(place, F.lit(0), add), F.lit(10)).cast("string")


def cards(text: Column) -> Column:
    """The valid card numbers in a text as they are written, whatever numbers stand beside them.

    Every number that could begin a card is tried in each form. Digits in other groups
    count if they are valid as a whole and hold no card already found.
    """

    def valid(found: Column) -> Column:
        return F.filter(found, lambda x: F.call_function("luhn_check", F.regexp_replace(x, r"\D", "")))

    forms = [F.regexp_extract_all(text, F.lit(rf"(?<!\d)(?=({form})(?!\d))\d"), F.lit(1)) for form in CARD_FORMS]
    runs = valid(F.regexp_extract_all(text, F.lit(DIGIT_RUN), F.lit(0)))
    alone = lambda known: F.filter(runs, lambda x: ~F.exists(known, lambda card: x.contains(card)))
    found = let(valid(F.concat(*forms)), lambda known: F.array_distinct(F.concat(known, alone(known))))
    return F.when(text.rlike(DIGIT_RUN) | text.rlike(r"\d{13}"), found)


def in_format(value: Column, digits: Column) -> Column:
    """The value with its digits replaced in order, and everything else in place."""
    start = F.struct(F.lit(0).alias("used"), F.lit("").alias("text"))

    def fill(digits: Column) -> Column:
        def put(done: Column, char: Column) -> Column:
            is_digit = char.between("0", "9")
            return F.struct(
                (done.used + is_digit.cast("int")).alias("used"),
                F.concat(done.text, F.when(is_digit, F.substring(digits, done.used + 1, F.lit(1))).otherwise(char)).alias("text"),
            )

        return F.aggregate(F.split(value, ""), start, put, lambda x: x.text)

    return let(digits, fill)


def pseudonym(value: Column, key: str) -> Column:
    """Replacement of one matched value; a value that fails its check comes back unchanged."""
    digits = F.regexp_replace(value, r"\D", "")
    size = F.length(digits)

    name = F.substring(F.sha2(F.concat_ws(":", F.lit(key), F.lower(value)), 256), 1, 16)
    email = F.concat(F.lit("user."), name, F.lit("@example.com"))

    day = F.datediff(value.try_cast("date"), F.lit("1900-01-01").cast("date"))
    a, b = DAY_HALVES
    moved = permute(F.floor(day / b), day % b, (F.lit(a), F.lit(b)), key)
    date = let(moved, lambda x: F.date_add(F.lit("1900-01-01").cast("date"), (x.left * b + x.right).cast("int")).cast("string"))

    octet = [F.get(F.split(value, "[.]"), F.lit(i)).cast("long") for i in range(4)]
    pair = permute(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], (F.lit(65536), F.lit(65536)), key)
    address = let(pair, lambda p: F.concat_ws(".", *[F.floor(x / 256) if high else x % 256 for x in (p.left, p.right) for high in (1, 0)]))

    # A country code stays; the ten digits after it change.
    code = F.greatest(size - 10, F.lit(0))
    phone = F.concat(F.substring(digits, F.lit(1), code), permute_digits(F.substring(digits, code + 1, size), key))
    payload = permute_digits(F.substring(digits, F.lit(1), size - 1), key)
    card = let(payload, lambda x: F.concat(x, check_digit(x)))

    return F.coalesce(
        F.when(value.contains("@"), email)
        .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), date)
        .when(value.rlike(r"^\d+[.]\d+[.]\d+[.]\d+$"), address)
        .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), in_format(value, permute_digits(digits, key)))
        .when(value.rlike(r"^\d[\d -]+$") & (size > 12), F.when(F.call_function("luhn_check", digits), in_format(value, card)))
        .otherwise(in_format(value, phone)),
        value,
    )


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, n_found)``: every whole text with its personal data replaced.

    Null texts become empty. Values that only look like data, such as card numbers with
    a wrong check digit, stay and are not counted. Each row stands alone, so repeated
    rows and rows without an id are treated alike.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    pieces = F.zip_with(
        F.split("text", F.col("any"), -1),
        F.transform(F.regexp_extract_all("text", F.col("any"), F.lit(0)), lambda m: F.struct(m.alias("old"), pseudonym(m, key).alias("new"))),
        lambda before, m: F.struct(before.alias("before"), m.old.alias("old"), m.new.alias("new")),
    )
    joined = F.array_join(F.transform("pieces", lambda p: F.concat(p.before, F.coalesce(p.new, F.lit("")))), "")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    # The card numbers of a text are looked for as they are.
    own = let(cards(F.col("text")), lambda x: F.when(F.size(x) > 0, F.concat(F.lit(r"|(?<!\d)(?:"), F.array_join(x, "|"), F.lit(r")(?!\d)"))))
    rows = rows.withColumn("any", F.concat(F.lit(ANY), F.coalesce(own, F.lit(""))))
    found = rows.withColumn("pieces", F.when(F.col("text").rlike("[0-9@]"), pieces))
    return found.select(
        F.col("id").alias(id_col),
        F.when(F.size("pieces") > 1, joined).otherwise(F.col("text")).alias(text_col),
        F.coalesce(F.size(F.filter("pieces", lambda p: p.new != p.old)), F.lit(0)).cast("long").alias("n_found"),
    )
