"""Locale-aware number parsing. The mode is always declared: ``1,234`` is 1234 or 1.234 by mode.

A value that does not parse becomes NULL; NaN and infinity are never accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadrante.functions.text import col_, strip

# Ordinary float syntax: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def plain(c: str | Column) -> Column:
    """Ordinary float syntax only."""
    x = strip(col_(c).cast("string"))
    return F.when(x.rlike(PLAIN_NUMBER), x.try_cast("double"))


def comma_thousands(c: str | Column) -> Column:
    """Commas are thousands separators: ``1,234.5`` is 1234.5."""
    return plain(F.regexp_replace(strip(col_(c)), ",", ""))


def european_text(c: str | Column) -> Column:
    """The text in ordinary float syntax that ``european`` reads."""
    x = col_(c)
    both = x.contains(".") & x.contains(",")
    return F.translate(F.when(both, F.translate(x, ".", "")).otherwise(x), ",", ".")


def european(c: str | Column) -> Column:
    """With both marks, dots are thousands and the comma is decimal; else a comma is decimal.

    ``75.616,61`` is 75616.61, ``,0000`` is 0 and ``1.234`` is 1.234.
    """
    return plain(european_text(c))


def comma_decimal_text(c: str | Column, strip_percent: bool = True) -> Column:
    """The text ``comma_decimal`` reads: trimmed, percent signs optionally removed, comma made a point."""
    x = strip(col_(c))
    if strip_percent:
        x = strip(F.regexp_replace(x, "%", ""))
    return F.regexp_replace(x, ",", ".")


def comma_decimal(c: str | Column, strip_percent: bool = True) -> Column:
    """Comma as decimal mark; ``-`` is NULL; ``59,2%`` is 59.2 when percent signs are stripped."""
    return plain(comma_decimal_text(c, strip_percent))


def truncate_int(value: Column) -> Column:
    """A double truncated toward zero into an int, NULL when out of range."""
    return value.try_cast("long").try_cast("int")


def integer_truncate(c: str | Column) -> Column:
    """A number truncated toward zero: ``12.7`` is 12, ``3.0`` is 3."""
    return truncate_int(plain(c))


def year(c: str | Column, low: int = 1900, high: int = 2100) -> Column:
    """A whole number from ``low`` to ``high``, given as a number or as text."""
    v = plain(c)
    return F.when((v == F.floor(v)) & v.between(low, high), v.cast("int"))
