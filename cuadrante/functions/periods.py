"""Spanish period labels: month names and abbreviations, Roman quarters, ``mmm-yy`` and friends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadrante.functions.text import col_, fold_accents, strip

# Spanish month names, January to December, as the publications capitalise them.
MONTH_NAMES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]
# Three-letter abbreviations, January to December.
MONTH_ABBREVIATIONS = ["ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "sep", "oct", "nov", "dic"]
# Roman quarter numerals.
ROMAN_QUARTERS = {"I": 1, "II": 2, "III": 3, "IV": 4}


def _map(pairs: dict) -> Column:
    items = []
    for k, v in pairs.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def _name_to_num() -> Column:
    return _map({n.lower(): i + 1 for i, n in enumerate(MONTH_NAMES)})


def _abbr_to_num() -> Column:
    return _map({a: i + 1 for i, a in enumerate(MONTH_ABBREVIATIONS)})


def _num_to_name() -> Column:
    return _map({i + 1: n for i, n in enumerate(MONTH_NAMES)})


def _roman() -> Column:
    return _map(ROMAN_QUARTERS)


def month_name(num: Column) -> Column:
    """The full Spanish name of month ``num``."""
    return F.try_element_at(_num_to_name(), num)


def month_from_name(c: str | Column, case_sensitive: bool = False) -> Column:
    """Month number of a full Spanish name (``setiembre`` and accents tolerated when insensitive)."""
    x = strip(col_(c))
    if case_sensitive:
        return F.try_element_at(_map({n: i + 1 for i, n in enumerate(MONTH_NAMES)}), x)
    key = F.lower(fold_accents(x))
    key = F.when(key == "setiembre", F.lit("septiembre")).otherwise(key)
    return F.try_element_at(_name_to_num(), key)


def month_from_abbreviation(c: str | Column, allow_sept: bool = True) -> Column:
    """Month number of a three-letter abbreviation, any case; ``sept`` optionally allowed."""
    key = F.lower(strip(col_(c)))
    if allow_sept:
        key = F.when(key == "sept", F.lit("sep")).otherwise(key)
    return F.try_element_at(_abbr_to_num(), key)


def quarter_from_roman(c: str | Column) -> Column:
    """1 to 4 from ``I`` to ``IV``, any case; anything else is NULL."""
    return F.try_element_at(_roman(), F.upper(strip(col_(c))))


def roman_dash_year(c: str | Column) -> tuple[Column, Column]:
    """(year, quarter) from ``IV - 2020`` with a hyphen or an en dash."""
    x = strip(col_(c))
    pattern = r"^([IVXivx]+)\s*[-–]\s*(\d{4})$"
    quarter = quarter_from_roman(F.regexp_extract(x, pattern, 1))
    yr = F.when(x.rlike(pattern), F.regexp_extract(x, pattern, 2).cast("int"))
    return F.when(quarter.isNotNull(), yr), F.when(yr.isNotNull(), quarter)


def year_dot_roman(c: str | Column) -> tuple[Column, Column]:
    """(year, quarter numeral upper-cased) from ``2020.iv``; invalid numerals give NULLs."""
    x = strip(col_(c))
    pattern = r"^(\d{4})\.([A-Za-z]+)$"
    numeral = F.upper(F.regexp_extract(x, pattern, 2))
    ok = x.rlike(pattern) & numeral.isin(list(ROMAN_QUARTERS))
    return F.when(ok, F.regexp_extract(x, pattern, 1).cast("int")), F.when(ok, numeral)


def year_dot_month(c: str | Column) -> tuple[Column, Column]:
    """(year, lower-case abbreviation) from ``2026.Mar``; unknown abbreviations give NULLs."""
    x = strip(col_(c))
    pattern = r"^(\d{4})\.([A-Za-z]{3})$"
    abbr = F.lower(F.regexp_extract(x, pattern, 2))
    ok = x.rlike(pattern) & abbr.isin(MONTH_ABBREVIATIONS)
    return F.when(ok, F.regexp_extract(x, pattern, 1).cast("int")), F.when(ok, abbr)


def month_dash_yy(c: str | Column, pivot: int = 30, longer_names: bool = False) -> tuple[Column, Column]:
    """(year, month) from ``dic-99`` or ``sept-15``: ``yy`` up to ``pivot`` is 20yy, else 19yy.

    With ``longer_names`` a month's full name counts as well, as in ``diciembre-99``.
    """
    x = strip(col_(c))
    pattern = r"^([A-Za-z]+)\.?-(\d{2})$"
    words = {"sept": 9} | {short: i for i, short in enumerate(MONTH_ABBREVIATIONS, 1)}
    if longer_names:
        words |= {name.lower(): i for i, name in enumerate(MONTH_NAMES, 1)}
    month = F.try_element_at(_map(words), F.lower(F.regexp_extract(x, pattern, 1)))
    yy = F.regexp_extract(x, pattern, 2).try_cast("int")
    yr = F.when(yy <= pivot, yy + 2000).otherwise(yy + 1900)
    return F.when(month.isNotNull(), yr), month


def first_day(year_col: Column, month_col: Column) -> Column:
    """The first day of the month, NULL when either part is missing or invalid."""
    return F.when(
        year_col.isNotNull() & month_col.isNotNull(),
        F.try_to_date(F.format_string("%04d-%02d-01", year_col, month_col), "yyyy-MM-dd"),
    )
