"""Date parsing for the encodings the publications mix: ISO prefixes, ``d/m/yyyy`` and day serials."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadrante.functions.text import col_, strip

# Spreadsheet day serials count from this date.
SERIAL_EPOCH = "1899-12-30"


def iso_prefix(c: str | Column) -> Column:
    """A date from text starting ``YYYY-MM-DD`` (a time may follow); invalid dates are NULL."""
    head = F.regexp_extract(strip(col_(c)), r"^(\d{4}-\d{2}-\d{2})", 1)
    return F.when(head != "", F.try_to_date(head, "yyyy-MM-dd"))


def day_month_year(c: str | Column) -> Column:
    """``d/m/yyyy`` with one- or two-digit day and month; invalid dates are NULL."""
    x = strip(col_(c))
    return F.when(x.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(x, "d/M/yyyy"))


def month_day_year(c: str | Column) -> Column:
    """``m/d/yyyy``; invalid dates are NULL."""
    x = strip(col_(c))
    return F.when(x.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(x, "M/d/yyyy"))


def day_first_unless_impossible(c: str | Column) -> Column:
    """``a/b/yyyy`` read day first, unless only ``b`` exceeds 12, then month first."""
    x = strip(col_(c))
    a = F.regexp_extract(x, r"^(\d{1,2})/", 1).try_cast("int")
    b = F.regexp_extract(x, r"^\d{1,2}/(\d{1,2})/", 1).try_cast("int")
    month_first = (b > 12) & (a <= 12)
    return F.when(month_first, month_day_year(x)).otherwise(day_month_year(x))


def from_serial(n: Column) -> Column:
    """A spreadsheet day serial as a date, for every day up to the year 9999."""
    return F.when(
        (n >= 1) & (n < 2_958_466), F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(n).cast("int"))
    )


def mixed(c: str | Column) -> Column:
    """ISO prefix or ``d/m/yyyy`` text."""
    return F.coalesce(iso_prefix(c), day_month_year(c))


def cell_date(kind: Column, text: Column, text_parser=None) -> Column:
    """A workbook cell as a date: date cells are ISO; text cells go through ``text_parser``."""
    parser = text_parser or mixed
    return F.when(kind == "date", iso_prefix(text)).when(kind == "text", parser(text))
