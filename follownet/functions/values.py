"""Column expressions for numbers, dates and text output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def zero_if_missing(value: Column) -> Column:
    """Null and NaN become 0.0; every other value, negatives included, is kept."""
    return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))


def double_text(value: Column) -> Column:
    """A double as the shortest decimal that reads back as the same value.

    Plain form for 0.001 <= |x| < 10^7 (``5.6``, ``10.0``), mantissa and
    exponent otherwise (``7.1E-4``). Never rounded.
    """
    return value.cast("string")


def tsv_line(*columns: Column) -> Column:
    """Fields joined by tabs, with no quoting."""
    return F.concat_ws("\t", *[c.cast("string") for c in columns])


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    day_number = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day_number)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, rounded down; null if either is null."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    floored = micros - F.pmod(micros, F.lit(MICROS_PER_SECOND))
    return (floored / F.lit(MICROS_PER_SECOND)).cast("bigint")
