"""Keyed pseudonyms that keep the format of personal data.

Card numbers, phone numbers, social security numbers, IPv4 addresses and
calendar dates are validated (check digits, ranges, real days) and then moved
to another valid value of the same format by a keyed Feistel permutation.  A
permutation is one-to-one, so equal values stay equal across documents, and
different values stay different.  Numbers that fail validation are left
alone.  E-mail addresses, which have no fixed format to permute in, get a
keyed digest as their local part and a neutral domain.

Everything is DataFrame expressions; only texts with a match pay for more than
one search.  The key is part of the query plan: keep plans and event logs as
safe as the key (``spark.sql.redaction.string.regex`` can hide it).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import let

ROUNDS = 8
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_START, _END = r"(?<![0-9A-Za-z])", r"(?![0-9A-Za-z])"
FORMS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": rf"(?<![0-9A-Za-z]|[0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9A-Za-z]|\.[0-9])",
    "card": rf"{_START}(?:\d{{13,19}}|\d{{4}}([ -])\d{{4}}\1\d{{4}}\1\d{{4}}){_END}",
    "ssn": rf"{_START}(?!000|666|9)\d{{3}}-(?!00)\d\d-(?!0000)\d{{4}}{_END}",
    "date": rf"{_START}(?:(?:19|20)\d\d-\d\d-\d\d|\d\d([./])\d\d\2(?:19|20)\d\d){_END}",
    # After +1 any ten digits; after + any number of 7 to 15 digits, up to a date; else a valid American number.
    "phone": r"(?<![0-9A-Za-z+])(?:"
    r"\+1[ .-]?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}"
    rf"{_END}|"
    r"\+[1-9](?:(?! (?:19|20)\d\d-\d\d-\d\d)(?:[ ./-]|[ ]?[()][ ]?)?\d){6,14}"
    rf"{_END}|"
    r"(?:1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]?\d{4}"
    rf"{_END})",
}
# Country codes of one and two digits; all others have three.
COUNTRY_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
PERSONAL = "|".join(FORMS.values())
# Dates from 1900-01-01 to 2099-12-31: 73,049 days, which is 17 times 4,297.
FIRST_DAY, DAY_SIDES = "1900-01-01", (17, 4297)


def permute(left: Column, right: Column, sides: tuple, key: str, form: str) -> Column:
    """Keyed one-to-one move of (left, right) within ``sides`` = (a, b).

    ``left`` is in 0..a-1 and ``right`` in 0..b-1.  Rounds add a keyed digest of
    one half to the other, modulo that half's size, which can be undone step by
    step for any a and b.  ``a`` and ``b`` are ints or columns.
    """
    a, b = (side if isinstance(side, Column) else F.lit(side).cast("bigint") for side in sides)

    def digest(i: Column, half: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), F.lit(form), i.cast("string"), half.cast("string"))
        return F.conv(F.left(F.sha2(text.cast("binary"), 256), F.lit(15)), 16, 10).cast("bigint")

    def step(acc: Column, i: Column) -> Column:
        even = i % 2 == 0
        moved_left = F.when(even, (acc["l"] + digest(i, acc["r"]) % a) % a).otherwise(acc["l"])
        moved_right = F.when(even, acc["r"]).otherwise((acc["r"] + digest(i, acc["l"]) % b) % b)
        return F.struct(moved_left.alias("l"), moved_right.alias("r"))

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _number(text: Column, start: int, length: int | None = None) -> Column:
    part = F.substring(text, start, length) if length else F.substr(text, F.lit(start))
    return part.cast("bigint")


def _padded(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _check_digit(body: Column) -> Column:
    """The Luhn digit that makes ``body`` followed by it valid."""
    digits = F.reverse(F.split(body, ""))
    doubled = F.transform(
        digits,
        lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
        ),
    )
    total = F.aggregate(doubled, F.lit(0), lambda acc, d: acc + d)
    return ((10 - total % 10) % 10).cast("string")


def _card(match: Column, key: str) -> Column:
    """Keeps the first digit, the length, the grouping and a valid check digit."""

    def moved(digits: Column) -> Column:
        size = F.char_length(digits)
        body = F.left(digits, size - 1)
        high = F.substring(digits, 2, 6)
        low = F.substr(digits, F.lit(8), size - 8)
        low_side = F.pow(F.lit(10.0), size - 8).cast("bigint")
        halves = permute(high.cast("bigint"), low.cast("bigint"), (10**6, low_side), key, "card")
        new_body = let(
            halves,
            lambda h: F.concat(
                F.left(digits, F.lit(1)),
                _padded(h["l"], 6),
                F.lpad(h["r"].cast("string"), size - 8, F.lit("0")),
            ),
        )
        return F.when(
            _check_digit(body) == F.right(digits, F.lit(1)),
            let(new_body, lambda b: F.concat(b, _check_digit(b))),
        )

    gap = F.regexp_extract(match, "[ -]", 0)
    plain = let(F.regexp_replace(match, "[ -]", ""), moved)
    grouped = let(plain, lambda p: F.concat_ws("", *_groups(p, gap)))
    return F.when(gap == "", plain).otherwise(F.when(plain.isNotNull(), grouped))


def _groups(digits: Column, gap: Column) -> list[Column]:
    parts = [F.substring(digits, 1, 4)]
    for start in (5, 9, 13):
        parts += [gap, F.substring(digits, start, 4)]
    return parts


def _ip(match: Column, key: str) -> Column:
    octets = F.transform(F.split(match, r"\."), lambda o: o.cast("bigint"))
    halves = let(
        octets,
        lambda o: permute(o[0] * 256 + o[1], o[2] * 256 + o[3], (65536, 65536), key, "ip"),
    )
    return let(
        halves,
        lambda h: F.concat_ws(
            ".", *(part.cast("bigint") for part in (F.floor(h["l"] / 256), h["l"] % 256, F.floor(h["r"] / 256), h["r"] % 256))
        ),
    )


def _ssn(match: Column, key: str) -> Column:
    area = _number(match, 1, 3)
    place = area - F.when(area > 666, 2).otherwise(1)  # areas 1 to 899 without 666
    halves = permute(
        place * 99 + _number(match, 5, 2) - 1, _number(match, 8, 4) - 1, (898 * 99, 9999), key, "ssn"
    )

    def written(h: Column) -> Column:
        place = F.floor(h["l"] / 99)
        new_area = place + F.when(place >= 665, 2).otherwise(1)
        return F.concat_ws("-", _padded(new_area, 3), _padded(h["l"] % 99 + 1, 2), _padded(h["r"] + 1, 4))

    return let(halves, written)


def _american(number: Column, key: str) -> Column:
    """Moves ten digits; valid area codes and exchanges (from 200) stay valid, others stay invalid."""
    area, rest = _number(number, 1, 3), _number(number, 4)
    low_area, low_exchange = area < 200, rest < 2_000_000
    first_area = F.when(low_area, 0).otherwise(200)
    first_rest = F.when(low_area | low_exchange, 0).otherwise(2_000_000)
    sides = (
        F.when(low_area, 200).otherwise(800).cast("bigint"),
        F.when(low_area, 10_000_000).when(low_exchange, 2_000_000).otherwise(8_000_000).cast("bigint"),
    )
    halves = permute(area - first_area, rest - first_rest, sides, key, "phone")
    return let(halves, lambda h: F.concat(_padded(h["l"] + first_area, 3), _padded(h["r"] + first_rest, 7)))


def _any_number(number: Column, key: str) -> Column:
    """Moves 4 to 14 digits to as many others."""
    size = F.char_length(number)
    left = F.floor(size / 2).cast("int")
    sides = tuple(F.pow(F.lit(10.0), n).cast("bigint") for n in (left, size - left))
    halves = permute(
        F.left(number, left).cast("bigint"), F.right(number, size - left).cast("bigint"), sides, key, "phone"
    )
    return let(
        halves,
        lambda h: F.concat(
            F.lpad(h["l"].cast("string"), left, F.lit("0")), F.lpad(h["r"].cast("string"), size - left, F.lit("0"))
        ),
    )


def _phone(match: Column, key: str) -> Column:
    """Moves the national digits; country code, length and punctuation stay."""

    def moved(digits: Column) -> Column:
        code = F.when(match.startswith("+"), F.regexp_extract(digits, COUNTRY_CODE, 0)).otherwise(
            F.when(F.char_length(digits) == 11, "1").otherwise("")
        )
        number = F.substr(digits, F.char_length(code) + 1)
        american = code.isin("", "1") & (F.char_length(number) == 10)
        return F.concat(code, F.when(american, _american(number, key)).otherwise(_any_number(number, key)))

    new = let(F.regexp_replace(match, r"\D", ""), moved)
    gaps = F.split(match, r"\d", -1)
    return F.array_join(
        F.zip_with(gaps, F.split(new, ""), lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), ""
    )


def _date(match: Column, key: str) -> Column:
    """Real days move to real days of 1900 to 2099, written in the same style."""
    a, b = DAY_SIDES
    mark = F.regexp_extract(match, "[./-]", 0)
    iso = mark == "-"

    def parsed(form: str) -> Column:
        return F.try_to_timestamp(match, F.lit(form)).cast("date")

    first = F.lit(FIRST_DAY).cast("date")
    # 31/12/1999 is day first; 12/31/1999 is only valid month first.
    readings = F.array(
        F.when(iso, F.struct(parsed("yyyy-MM-dd").alias("day"), F.lit("yyyy-MM-dd").alias("form"))),
        F.when(mark == ".", F.struct(parsed("dd.MM.yyyy").alias("day"), F.lit("dd.MM.yyyy").alias("form"))),
        F.when(mark == "/", F.struct(parsed("dd/MM/yyyy").alias("day"), F.lit("dd/MM/yyyy").alias("form"))),
        F.when(mark == "/", F.struct(parsed("MM/dd/yyyy").alias("day"), F.lit("MM/dd/yyyy").alias("form"))),
    )
    valid = F.get(F.filter(readings, lambda r: r["day"].isNotNull()), F.lit(0))

    def moved(reading: Column) -> Column:
        day = F.date_diff(reading["day"], first)
        halves = permute(F.floor(day / b), day % b, (a, b), key, "date")
        new_day = let(halves, lambda h: F.date_add(first, (h["l"] * b + h["r"]).cast("int")))
        return let(
            new_day,
            lambda d: F.when(reading["form"] == "yyyy-MM-dd", F.date_format(d, "yyyy-MM-dd"))
            .when(reading["form"] == "dd.MM.yyyy", F.date_format(d, "dd.MM.yyyy"))
            .when(reading["form"] == "dd/MM/yyyy", F.date_format(d, "dd/MM/yyyy"))
            .otherwise(F.date_format(d, "MM/dd/yyyy")),
        )

    return let(valid, lambda r: F.when(r.isNotNull(), moved(r)))


def _email(match: Column, key: str) -> Column:
    text = F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(match))
    return F.concat(F.lit("u"), F.left(F.sha2(text.cast("binary"), 256), F.lit(16)), F.lit("@mail.example"))


REPLACE = {"email": _email, "ip": _ip, "card": _card, "ssn": _ssn, "date": _date, "phone": _phone}


def _pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``; an invalid value stays as it is."""
    choice = reduce(
        lambda found, form: found.when(match.rlike(rf"^(?:{_alone(form)})$"), REPLACE[form](match, key)),
        list(FORMS)[1:],
        F.when(match.contains("@"), _email(match, key)),
    )
    return F.coalesce(choice, match)


def _alone(form: str) -> str:
    return FORMS[form].replace(r"\2", r"\1")


def pseudonymize(text: Column, key: str) -> Column:
    """``text`` with personal data replaced; null stays null, other text untouched."""

    def replaced(found: Column) -> Column:
        gaps = F.split(text, PERSONAL, -1)
        # The last gap has no match behind it; a missing match counts as empty text.
        return F.array_join(
            F.zip_with(
                gaps, found, lambda gap, m: F.concat(gap, F.coalesce(_pseudonym(m, key), F.lit("")))
            ),
            "",
        )

    return F.when(
        text.rlike(PERSONAL), let(F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)), replaced)
    ).otherwise(text)


def pseudonymize_documents(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``column``; all other columns and rows stay.

    ``n_chars``, where present, follows the new text of changed rows.  Repeated
    rows, null and empty texts and extra columns pass through.
    """
    changed = docs.withColumn(column, pseudonymize(F.col(column), key))
    if "n_chars" not in docs.columns:
        return changed
    return changed.withColumn("n_chars", F.char_length(column).cast(docs.schema["n_chars"].dataType))
