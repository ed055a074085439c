"""Parsing of the text fields that landed records carry.

Landed values are text: numbers with thousands commas, suppression markers
such as ``(D)``, years written as ``1995.0``, week labels like ``WEEK #27``.
Each helper maps bad input to NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# Whitespace characters: space, tab, newline, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing whitespace of any kind, tabs included."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def decimal_or_null(c: str | Column) -> Column:
    """Parse a landed number: strip, drop thousands commas, accept a plain
    decimal only; ``(D)``, ``(NA)``, empty and anything else give NULL."""
    s = F.replace(strip_whitespace(_col(c)), F.lit(","), F.lit(""))
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def integral_or_null(c: str | Column) -> Column:
    """An integer from numeric text whose value is integral (``1995`` or
    ``1995.0``); anything else is NULL."""
    s = strip_whitespace(_col(c))
    d = F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))
    return F.when(d == F.floor(d), d.try_cast("int"))


def normalize_entity(c: str | Column) -> Column:
    """Entity code with all whitespace removed, upper-cased."""
    return F.upper(F.translate(_col(c), WHITESPACE, ""))


def week_number(c: str | Column) -> Column:
    """The first run of digits in a period label (``WEEK #27`` -> 27), else NULL."""
    digits = F.regexp_extract(_col(c), r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def condition_label(c: str | Column) -> Column:
    """A rating unit such as ``PCT GOOD`` without every ``PCT `` token, stripped."""
    return strip_whitespace(F.replace(_col(c), F.lit("PCT "), F.lit("")))
