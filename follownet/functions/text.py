"""Column expressions for raw text lines: tokens, integer ids and decimal fields.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage codegen on the executors and never in a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as a Java regex class: space, tab, LF, VT, FF, CR.
# U+00A0 and other Unicode spaces are not separators; they belong to tokens.
ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"

# An integer id: optional sign, then ASCII digits only (leading zeros allowed).
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"

# A decimal literal: ASCII digits, '.' as decimal mark, optional exponent.
DECIMAL_PATTERN = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"


def leading_tokens(line: Column) -> Column:
    """The first two whitespace-separated tokens of a line and whether a third exists.

    Returns ``struct(first string, second string, has_more boolean)``; a missing
    token is null. Only the prefix that holds the first three tokens is split,
    so a line with a long junk tail costs no more than a short one.
    """
    body = F.regexp_replace(line, f"^{ASCII_SPACE}+", "")
    parts = F.split(body, f"{ASCII_SPACE}+", 3)
    first = F.nullif(F.get(parts, 0), F.lit(""))
    second = F.nullif(F.get(parts, 1), F.lit(""))
    has_more = F.coalesce(F.get(parts, 2) != F.lit(""), F.lit(False))
    return F.struct(
        first.alias("first"),
        second.alias("second"),
        (second.isNotNull() & has_more).alias("has_more"),
    )


def token_count(first: Column, second: Column, has_more: Column) -> Column:
    """Number of tokens, capped at 3, from the fields of :func:`leading_tokens`."""
    return (
        F.when(first.isNull(), F.lit(0))
        .when(second.isNull(), F.lit(1))
        .when(has_more, F.lit(3))
        .otherwise(F.lit(2))
    )


def evaluated_once(row: Column) -> Column:
    """A generator yielding the fields of ``row`` as columns, computed once per input row.

    Filters on derived columns are normally pushed below the projection that
    derives them, which repeats expensive expressions (regex splits) once per
    reference. Filters on a generator's output cannot be pushed below it, so
    wrapping the derived struct in a one-element ``inline`` keeps it to one
    evaluation.
    """
    return F.inline(F.array(row))


def integer_id(token: Column) -> Column:
    """The signed 64-bit value of an integer token, or null.

    A token qualifies when it is an optional sign followed by ASCII digits and
    its value fits in a long; ``007`` and ``+7`` both give 7.
    """
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("bigint"))


def decimal_value(field: Column) -> Column:
    """A decimal field as a double after trimming spaces, or null.

    ``NaN`` reads as NaN. Decimal commas, ``n/a``, fullwidth digits and empty
    fields are null.
    """
    text = F.trim(field)
    return F.when(text == F.lit("NaN"), F.lit(float("nan"))).when(
        text.rlike(DECIMAL_PATTERN), text.try_cast("double")
    )


def strip_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\\r\\z", "")


def is_blank(line: Column) -> Column:
    """True for an empty line or one made only of ASCII whitespace."""
    return line.rlike(f"^{ASCII_SPACE}*\\z")
