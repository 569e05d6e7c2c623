"""Strict, never-failing parsers for text columns.

Spark 4 runs with ANSI mode on, where a plain ``cast`` raises on bad input.
These helpers validate the text first and use ``try_*`` conversions, so a bad
value becomes NULL and the job carries on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only (\A and \z anchor the whole
# text; Java's ^ and $ would also accept a trailing line terminator).
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# A plain decimal number with a dot: digits, optionally a fraction.
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The same with an optional exponent.
NUMBER_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Date layouts accepted for trade dates: ISO and US month/day/year.
ISO_DATE = "yyyy-MM-dd"
US_DATE = "M/d/yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: str | Column, trim: bool = True, type_name: str = "int") -> Column:
    """Integer written as an optional sign and ASCII digits; NULL otherwise.

    Values outside the target type's range are NULL as well.
    """
    t = F.trim(_col(text)) if trim else _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(type_name))


def strict_long(text: str | Column, trim: bool = True) -> Column:
    return strict_int(text, trim, "bigint")


def plain_decimal(text: str | Column) -> Column:
    """A decimal number with a dot as separator, as double; NULL otherwise."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def flexible_date(text: str | Column, formats: tuple[str, ...] = (ISO_DATE, US_DATE)) -> Column:
    """Parse a date written in any of ``formats``; NULL when none fits."""
    t = _col(text)
    return F.coalesce(*[F.to_date(F.try_to_timestamp(t, F.lit(f))) for f in formats])


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def utc_instant(text: str) -> Column:
    """A literal instant written as ``yyyy-MM-dd HH:mm:ss`` in UTC.

    The zone is part of the literal, so the session time zone does not matter.
    """
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")


def zulu_instant(text: str | Column) -> Column:
    """An instant written as ``yyyy-MM-ddTHH:mm:ssZ``; NULL for any other text or an impossible time."""
    t = _col(text)
    return F.when(t.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"), t.try_cast("timestamp"))


def is_missing(text: str | Column, sentinels: tuple[str, ...] = ("", "?")) -> Column:
    """True when a value is NULL or, trimmed of spaces, one of ``sentinels``."""
    c = _col(text)
    return c.isNull() | F.trim(c).isin(*sentinels)


def date_parts(date: str | Column) -> list[Column]:
    """Year, ``yyyy-MM`` and month of a date column."""
    d = _col(date)
    return [F.year(d).alias("year"), F.date_format(d, "yyyy-MM").alias("month"), F.month(d).alias("month_of_year")]
