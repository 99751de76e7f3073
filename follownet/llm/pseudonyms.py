"""Pseudonyms for personal data that keep its format.

Card numbers, social security numbers, phone numbers, IPv4 addresses and dates
are found by pattern and validated; each valid one is read as a number within
its own format and moved to another by a keyed Feistel permutation. So equal
values get equal pseudonyms in all documents, different ones never meet, and a
pseudonym is valid wherever the original was. An e-mail address is not a
number; it gets a name made from a keyed hash, which links it in the same way.

Dates are found as ``2024-02-29`` and with the day first, as ``29.02.2024``,
``29/2/2024`` or ``29-02-2024``; phone numbers in groups of 3-3-4 digits, and in
any groups after ``+`` and a country code. Dates with the month first or as a
word, and other phone numbers without a country code, are not told from text.

Numbers often stand side by side, like a card and its expiry date. Whether some
of their digits are a card is only known from the checksum, so a text's valid
cards are looked up first, from every place where one can begin, and only these
are then matched.

Everything is Spark expressions: the matches are cut out of a text, replaced
one by one, and put back between the pieces that stood around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.sources.staging import table

#: Key of the report at the end, which anyone can read here. Pseudonyms that must stay secret need another.
REPORT_KEY = "pseudonyms"

#: Rounds of the permutation, an even number.
ROUNDS = 10

#: What is looked for, in the order in which it is tried.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9_%+-]++(?:\.[A-Za-z0-9_%+-]++)*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ipv4": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?<!\d)\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?!\d)",
    "day_first": r"(?<!\d)(?:0?[1-9]|[12]\d|3[01])(?:\.(?:0?[1-9]|1[0-2])\.|/(?:0?[1-9]|1[0-2])/|-(?:0?[1-9]|1[0-2])-)\d{4}(?!\d)",
    "ssn": r"(?<!\d)(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?!\d)",
    "phone": r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
}

#: Up to 15 digits after a plus sign, but none of another value that follows.
_NEXT_VALUE = "|".join([*(PATTERNS[kind] for kind in ("date", "day_first", "ssn", "phone")), r"(?<!\d)(?:\d{4}[ -]?){3}\d{4}"])
PATTERNS["international"] = rf"(?<![\w+])\+(?=[1-9])(?:[ ()./-]{{0,2}}(?!{_NEXT_VALUE})\d){{8,15}}(?!\d)"

#: Country codes, of which none begins another.
_COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: Digits that may be a card, in any groups.
CARD = r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])"

#: Cards as they are printed: in one piece, or from an issuer's first digits on in groups of four or
#: of 4-6-5, 4-6-4, 4-5-6, 4-3-3-3 or 6-13 digits. A lookahead, as one may begin within another.
_PRINTED_CARD = (
    r"(?<!\d)(?=(\d{13,19}(?!\d)|(?=[3-6]|2[2-7])(?:\d{4}(?:[ -]\d{4}){2}[ -](?:\d{4}[ -]\d{1,3}(?!\d)|\d{1,4}(?!\d))"
    r"|\d{4}[ -](?:\d{6}[ -]\d{4,5}|\d{5}[ -]\d{6}|\d{3}[ -]\d{3}[ -]\d{3})(?!\d)|\d{6}[ -]\d{13}(?!\d))))"
)

#: Periods in which dates are moved: from which year on, and two factors of their number of days. In between,
#: one lasts 400 years, after which the calendar repeats. The first and last are shorter, so years keep four digits.
_FIRST, _MIDDLE, _LAST = (1, 13, 5591), (200, 189, 773), (9800, 184, 397)

_TENS = [10**i for i in range(19)]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, r"[^0-9]", "")


def _permuted(number: Column, low: Column | int, high: Column | int, key: str, kind: str) -> Column:
    """``number`` below ``low * high`` moved within that range.

    Its two places in the mixed base take turns: a keyed hash of one is added
    to the other, which can be undone, so no two numbers ever meet.
    """
    low, high = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (low, high))

    def hashed(value: Column, step: Column) -> Column:
        text = F.concat_ws(":", F.lit(key), F.lit(kind), low.cast("string"), step.cast("string"), value.cast("string"))
        return F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 15), 16, 10).cast("long")

    def turn(halves: Column, step: Column) -> Column:
        a, b = halves["a"], halves["b"]
        even = step % 2 == 0
        moved_a = F.when(even, (a + hashed(b, step) % low) % low).otherwise(a)
        moved_b = F.when(even, b).otherwise((b + hashed(a, step) % high) % high)
        return F.struct(moved_a.alias("a"), moved_b.alias("b"))

    start = F.struct((number % low).alias("a"), ((number - number % low) / low).cast("long").alias("b"))
    steps = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(steps, start, turn, lambda halves: halves["b"] * low + halves["a"])


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A string of up to 18 digits moved among those of its length."""
    length = F.length(digits)
    tens = F.array(*map(F.lit, _TENS))
    low, high = F.get(tens, F.floor(length / 2).cast("int")), F.get(tens, F.ceil(length / 2).cast("int"))
    return F.lpad(_permuted(digits.cast("long"), low, high, key, kind).cast("string"), length, "0")


def _checksum(digits: Column) -> Column:
    """Sum of the digits of a card number, every second one from the right doubled and its digits added."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.when(F.length(digits) > 0, F.aggregate(places, F.lit(0), add)).otherwise(0)


def _refilled(match: Column, digits: Column) -> Column:
    """``match`` with its digits replaced in turn by ``digits``."""

    def step(state: Column, char: Column) -> Column:
        is_digit = char.rlike("[0-9]")
        return F.struct(
            F.concat(state["text"], F.when(is_digit, F.substr(digits, state["next"], F.lit(1))).otherwise(char)).alias("text"),
            (state["next"] + is_digit.cast("int")).alias("next"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.split(match, ""), start, step, lambda state: state["text"])


def _email(match: Column, key: str) -> Column:
    named = F.sha2(F.concat_ws(":", F.lit(key), F.lit("email"), F.lower(match)).cast("binary"), 256)
    return F.concat(F.lit("u"), F.substring(named, 1, 16), F.lit("@example.com"))


def _ipv4(match: Column, key: str) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part)
    moved = F.transform(
        F.array(_permuted(number, 1 << 16, 1 << 16, key, "ipv4")),
        lambda n: F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]),
    )
    return F.when(F.forall(parts, lambda p: p < 256), F.get(moved, 0))


def _moved_day(day: Column, key: str) -> Column:
    """Moves a date of the years 1 to 9999 within its period; others give null."""

    def begin(year: int) -> Column:
        return F.make_date(F.lit(year), F.lit(1), F.lit(1))

    def of_period(first, middle, last) -> Column:
        return F.when(day < begin(_MIDDLE[0]), first).when(day < begin(_LAST[0]), middle).otherwise(last)

    since = F.datediff(day, begin(_MIDDLE[0]))
    repeated = F.date_add(begin(_MIDDLE[0]), since - since % (_MIDDLE[1] * _MIDDLE[2]))
    start = of_period(begin(_FIRST[0]), repeated, begin(_LAST[0]))
    low, high = (of_period(*map(F.lit, factors)).cast("long") for factors in list(zip(_FIRST, _MIDDLE, _LAST))[1:])
    moved = _permuted(F.datediff(day, start).cast("long"), low, high, key, "date")
    return F.when(day >= begin(_FIRST[0]), F.date_add(start, moved.cast("int")))


def _date(match: Column, key: str) -> Column:
    return F.date_format(_moved_day(F.try_to_date(match, "yyyy-MM-dd"), key), "yyyy-MM-dd")


def _day_first(match: Column, key: str) -> Column:
    """Keeps the separator, and leading zeros where the date is written in full."""
    day = F.try_to_date(F.translate(match, "/-", ".."), "d.M.yyyy")
    moved = F.transform(
        F.array(_moved_day(day, key)),
        lambda d: F.when(F.length(match) == 10, F.date_format(d, "dd.MM.yyyy")).otherwise(F.date_format(d, "d.M.yyyy")),
    )
    return F.replace(F.get(moved, 0), F.lit("."), F.regexp_extract(match, "[./-]", 0))


def _ssn(match: Column, key: str) -> Column:
    """Areas run from 001 to 899 without 666, groups from 01 and serials from 0001."""
    area, group, serial = (F.split_part(match, F.lit("-"), F.lit(i)).cast("long") for i in (1, 2, 3))
    place = (area - 1 - (area > 666).cast("long")) * 99 + group - 1
    valid = (area > 0) & (area < 900) & (area != 666) & (group > 0) & (serial > 0)
    number = place * 9999 + serial - 1
    moved = F.array(_permuted(number, 9999, 898 * 99, key, "ssn"))

    def spelled(n: Column) -> Column:
        place = F.floor(n / 9999)
        area = F.floor(place / 99) + 1
        area = area + (area > 665).cast("long")
        return F.format_string("%03d-%02d-%04d", area, place % 99 + 1, n % 9999 + 1)

    return F.when(valid, F.get(F.transform(moved, spelled), 0))


def _card(match: Column, key: str) -> Column:
    """Moves all digits but the last, which then makes the checksum valid."""
    digits = _digits(match)
    body = _permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    checked = F.transform(
        F.array(body), lambda b: F.concat(b, F.pmod(-_checksum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string"))
    )
    moved = F.transform(checked, lambda d: _refilled(match, d))
    return F.when(_checksum(digits) % 10 == 0, F.get(moved, 0))


def _phone(match: Column, key: str) -> Column:
    """Moves the last ten digits and keeps the country."""
    digits = _digits(match)
    country = F.length(digits) - 10
    moved = F.concat(F.substr(digits, F.lit(1), country), _permuted_digits(F.right(digits, F.lit(10)), key, "phone"))
    return F.get(F.transform(F.array(moved), lambda d: _refilled(match, d)), 0)


def _international(match: Column, key: str) -> Column:
    """Moves all digits after the country code."""
    digits = _digits(match)
    country = F.regexp_extract(digits, _COUNTRY, 0)
    own = F.substr(digits, F.length(country) + 1, F.length(digits))
    moved = F.concat(country, _permuted_digits(own, key, "phone"))
    return F.get(F.transform(F.array(moved), lambda d: _refilled(match, d)), 0)


_PSEUDONYMS = {
    "email": _email,
    "ipv4": _ipv4,
    "date": _date,
    "day_first": _day_first,
    "ssn": _ssn,
    "card": _card,
    "phone": _phone,
    "international": _international,
}


def _with_cards(pattern: Column, cards: Column) -> Column:
    """``pattern`` or any of ``cards``, the first ones first."""
    either = F.concat(F.lit(r"|(?<!\d)(?:"), F.array_join(cards, "|"), F.lit(r")(?!\d)"))
    return F.when(F.size(cards) > 0, F.concat(pattern, either)).otherwise(pattern)


def _text_pattern(text: Column) -> Column:
    """What to look for in ``text``: all patterns, and the valid cards that it holds.

    Four groups of four digits are a card even if a fifth group, such as a
    security code, would make a longer one. Digits in unusual groups are a card
    if all that stand together are one, apart from values found otherwise.
    """

    def valid(cards: Column) -> Column:
        return F.array_distinct(F.filter(cards, lambda c: _checksum(_digits(c)) % 10 == 0))

    others = F.lit("|".join(PATTERNS.values()))
    printed = F.regexp_extract_all(text, F.lit(_PRINTED_CARD), F.lit(1))
    sixteen = F.filter(F.transform(printed, lambda c: F.regexp_extract(c, r"^\d{4}(?:[ -]\d{4}){3}", 0)), lambda c: c != "")
    known = F.transform(F.array(valid(F.concat(sixteen, printed))), lambda cards: _with_cards(others, cards))

    def with_unusual(pattern: Column) -> Column:
        rest = F.regexp_replace(text, pattern, F.lit("x"))
        return _with_cards(pattern, valid(F.regexp_extract_all(rest, F.lit(CARD), F.lit(0))))

    whole = F.get(F.transform(known, with_unusual), 0)
    return F.when(text.rlike(r"\d(?:[ -]?\d){12}"), whole).otherwise(others)


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with the personal data in ``text`` replaced; adds ``n_replaced``.

    Whoever has the ``key`` can undo the pseudonyms. It is part of the query
    plan, so it may appear in the session's event logs and web page, which must
    then be kept as secret as the texts.

    What has the pattern of a number or a date, but isn't a valid one, stays as
    it is. A null text stays null and has nothing replaced.
    """
    patterns = PATTERNS | {"card": CARD}

    def pseudonym(match: Column) -> Column:
        found = [F.when(match.rlike(f"^(?:{patterns[kind]})$"), f(match, key)) for kind, f in _PSEUDONYMS.items()]
        return F.coalesce(*found, match)

    columns = [c for c in documents.columns if c != "n_replaced"]
    cut = (
        documents.select(*columns, _text_pattern(F.col("text")).alias("_pattern"))
        .select("*", F.regexp_extract_all("text", F.col("_pattern"), F.lit(0)).alias("_found"))
        .select("*", F.transform("_found", pseudonym).alias("_put"))
    )
    pieces = F.split("text", F.col("_pattern"), -1)
    whole = F.array_join(
        F.flatten(F.zip_with(pieces, "_put", lambda piece, put: F.array(piece, F.coalesce(put, F.lit(""))))), ""
    )
    text = F.when(F.size("_put") > 0, whole).otherwise(F.col("text"))
    changed = F.size(F.filter(F.zip_with("_found", "_put", lambda a, b: a != b), lambda x: x))
    n_replaced = F.when(F.col("text").isNull(), 0).otherwise(changed)
    return cut.select(*[text.alias(c) if c == "text" else c for c in columns], n_replaced.alias("n_replaced"))


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text of ``documents`` with pseudonyms, and how many it holds."""
    return pseudonymize(table(spark, tables_dir, "documents").select("doc_id", "text"), REPORT_KEY)
