"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value is replaced by another of the same format through a keyed Feistel
permutation: the same value gets the same pseudonym in every document, and
different values get different ones.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import read_documents

KEY_SETTING = "spark.ledgerlens.pseudonym.key"

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
MONTH, DAY = r"(?:0[1-9]|1[0-2])", r"(?:0[1-9]|[12]\d|3[01])"
# What is looked for, the first that fits at a place.
PATTERNS = {
    # A domain has 127 parts of 63 characters at most; without a bound, longer ones would exhaust the matcher's stack.
    "email": r"[A-Za-z0-9](?:[A-Za-z0-9._%+-]{0,62}[A-Za-z0-9])?@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,125}\.[A-Za-z]{2,63}",
    "date": rf"\d{{4}}-{MONTH}-{DAY}|{DAY}\.{MONTH}\.\d{{4}}|{MONTH}/{DAY}/\d{{4}}",
    "address": rf"{OCTET}(?:\.{OCTET}){{3}}",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3}[ .-]?\d{4}|(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}",
    "social": r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}",
    "card": r"[2-6](?:[ -]?\d){12,18}",
}
# A value must not be part of a longer number, word or version.
ANY = r"(?<![\p{L}\p{N}@+])(?<!\d[.-])(?:" + "|".join(PATTERNS.values()) + r")(?![\p{L}\p{N}@]|[.-]\d)"


def _round_value(key: Column, label: str, number: Column, turn: Column) -> Column:
    """A keyed pseudo-random bigint of a Feistel half and the round."""
    digest = F.sha2(F.concat_ws("|", key, F.lit(label), turn.cast("string"), number.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def permute(left: Column, right: Column, left_size: Column, right_size: Column, key: Column, label: str, rounds: int = 10) -> Column:
    """A keyed permutation of the pairs with ``left`` below ``left_size`` and ``right`` below ``right_size``.

    Rounds alternate between the halves, each shifted by a keyed function of
    the other, so that every pair has exactly one image.
    """
    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))

    def turn(pair: Column, i: Column) -> Column:
        even = i % 2 == 0
        new_left = F.when(even, (pair["l"] + _round_value(key, label, pair["r"], i) % left_size) % left_size).otherwise(pair["l"])
        new_right = F.when(even, pair["r"]).otherwise(
            (pair["r"] + _round_value(key, label, pair["l"], i) % right_size) % right_size)
        return F.struct(new_left.cast("bigint").alias("l"), new_right.cast("bigint").alias("r"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, turn)


def _big(value: int) -> Column:
    return F.lit(value).cast("bigint")


def permute_digits(digits: Column, key: Column, label: str) -> Column:
    """A string of up to 36 digits, permuted among the strings of its length."""
    n = F.char_length(digits)
    head = F.floor(n / 2).cast("int")
    power = lambda size: F.rpad(F.lit("1"), size + 1, "0").cast("bigint")
    pair = permute(F.coalesce(F.substring(digits, F.lit(1), head).try_cast("bigint"), _big(0)),
                   F.substring(digits, head + 1, n - head).cast("bigint"), power(head), power(n - head), key, label)
    padded = lambda value, size: F.lpad(value.cast("string"), size, "0")
    return F.transform(F.array(pair), lambda p: F.concat(padded(p["l"], head), padded(p["r"], n - head)))[0]


def _luhn_sum(digits: Column) -> Column:
    """The Luhn sum of digits whose last one is not doubled."""
    n = F.char_length(digits)
    each = F.transform(F.split(digits, ""), lambda d, i: F.when((n - i) % 2 == 1, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d)


def _refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""
    place = lambda i: F.char_length(F.regexp_replace(F.substring(form, F.lit(1), i + 1), r"\D", ""))
    return F.array_join(F.transform(F.split(form, ""), lambda c, i: F.when(
        c.rlike(r"\d"), F.substring(digits, place(i), F.lit(1))).otherwise(c)), "")


def _card(value: Column, key: Column) -> Column:
    """A payment card's number, another with a valid Luhn check digit; without such a digit it is no card's and stays."""
    digits = F.regexp_replace(value, r"\D", "")
    body = F.substring(digits, F.lit(1), F.char_length(digits) - 1)
    changed = F.transform(F.array(permute_digits(body, key, "card")), lambda b: F.concat(
        b, ((10 - _luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))[0]
    return F.when(_luhn_sum(digits) % 10 == 0, _refill(value, changed)).otherwise(value)


def _phone(value: Column, key: Column) -> Column:
    """A telephone number with its last seven digits permuted; the country and area stay."""
    digits = F.regexp_replace(value, r"\D", "")
    return _refill(value, F.concat(F.substring(digits, F.lit(1), F.char_length(digits) - 7),
                                   permute_digits(F.substring(digits, -7, 7), key, "phone")))


def _social(value: Column, key: Column) -> Column:
    """A social security number among the valid ones: areas 001-899 but 666, groups and serials above zero."""
    area = F.substring(value, 1, 3).cast("int")
    rest = (F.substring(value, 5, 2).cast("int") - 1) * 9999 + F.substring(value, 8, 4).cast("int") - 1
    pair = permute(area - F.when(area > 666, 2).otherwise(1), rest, _big(898), _big(99 * 9999), key, "social")
    return F.transform(F.array(pair), lambda p: F.concat_ws(
        "-", F.lpad((p["l"] + F.when(p["l"] >= 665, 2).otherwise(1)).cast("string"), 3, "0"),
        F.lpad((F.floor(p["r"] / 9999) + 1).cast("string"), 2, "0"), F.lpad((p["r"] % 9999 + 1).cast("string"), 4, "0")))[0]


def _date(value: Column, key: Column) -> Column:
    """A date among those of its 400-year cycle, which has 189 x 773 days, written in the same way; no date, no change."""
    written = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}
    in_form = lambda convert: F.coalesce(*[F.when(value.contains(mark), convert(form)) for mark, form in written.items()])
    day = in_form(lambda form: F.try_to_date(value, form))
    cycle = F.floor((F.year(day) - 1) / 400).cast("int")
    first = F.make_date(cycle * 400 + 1, F.lit(1), F.lit(1))
    at = F.datediff(day, first)
    pair = permute(F.floor(at / 773), at % 773, _big(189), _big(773), key, "date")
    return F.coalesce(F.transform(F.array(pair), lambda p: in_form(lambda form: F.date_format(
        F.date_add(first, (p["l"] * 773 + p["r"]).cast("int")), form)))[0], value)


def _address(value: Column, key: Column) -> Column:
    """An IPv4 address among all of them."""
    part = lambda i: F.split(value, r"\.")[i].cast("int")
    pair = permute(part(0) * 256 + part(1), part(2) * 256 + part(3), _big(65536), _big(65536), key, "address")
    return F.transform(F.array(pair), lambda p: F.concat_ws(".", *[
        x.cast("string") for half in (p["l"], p["r"]) for x in (F.floor(half / 256), half % 256)]))[0]


def _email(value: Column, key: Column) -> Column:
    """An e-mail address with a keyed name in place of the local part; the domain stays."""
    name = F.substring(F.sha2(F.concat_ws("|", key, F.lit("email"), F.lower(value)), 256), 1, 20)
    return F.concat(F.lit("user-"), name, F.lit("@"), F.substring_index(value, "@", -1))


REPLACEMENTS = {"email": _email, "date": _date, "address": _address, "phone": _phone, "social": _social, "card": _card}


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value, by the first pattern it fits."""
    fits = {kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items()}
    kinds = list(PATTERNS)
    first = F.when(fits[kinds[0]], REPLACEMENTS[kinds[0]](value, key))
    return reduce(lambda found, kind: found.when(fits[kind], REPLACEMENTS[kind](value, key)), kinds[1:], first).otherwise(value)


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with the personal values in a text replaced by pseudonyms under ``key``.

    Everything between the values stays as it is.  Null and empty texts stay
    too.  ``count_col`` adds how many values were found.  The key is read from
    a table of one row, so that no query plan or event log shows it.
    """
    secret = docs.sparkSession.createDataFrame([(key,)], "key string").scalar()
    text = F.col(text_col)
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.when(text.rlike(r"\d|@"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).alias("values"), secret.alias("key"))
    between, some = F.split(F.col(f"row.`{text_col}`"), ANY), F.size("values") > 0
    replaced = F.array_join(F.zip_with(
        between, F.transform("values", lambda v: pseudonym(v, F.col("key"))), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    columns = [F.when(some, replaced).otherwise(F.col(f"row.`{c}`")).alias(c) if c == text_col else F.col(f"row.`{c}`")
               for c in docs.columns if c != count_col]
    if count_col:
        columns.append(F.when(some, F.size("values")).otherwise(0).cast("bigint").alias(count_col))
    return found.select(*columns)


def pseudonymized_documents(spark: SparkSession, tables: str, key: str | None = None) -> DataFrame:
    """Every document's text with pseudonyms for personal values, and how many it had.

    The secret key comes from the setting ``spark.ledgerlens.pseudonym.key``
    unless given.  Without either a fresh one is drawn: values are then linked
    within this result, but not with another run's.
    """
    key = key or spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymize(read_documents(spark, tables).select("doc_id", "text"), key, count_col="n_values")
