"""Text cleaning: trimming, null tokens, accent folding, slugs and title case."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode white space, tab and no-break space included.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.trim(col_(c), F.lit(WHITE_SPACE))


def collapse_spaces(c: str | Column) -> Column:
    """Runs of white space become one space, and the edges are trimmed."""
    return strip(F.regexp_replace(col_(c), r"(?U)\s+", " "))


def is_blank(c: str | Column) -> Column:
    """NULL, empty or white space only."""
    x = col_(c)
    return x.isNull() | x.rlike(r"(?U)^\s*$")


def clean_text(
    c: str | Column,
    null_tokens: Iterable[str] = ("", "nan", "none"),
    exact_null_tokens: Iterable[str] = ("NA",),
    strip_quotes: bool = False,
    upper: bool = False,
) -> Column:
    """Trim, optionally strip surrounding quotes and upper-case; null tokens become NULL.

    ``null_tokens`` compare case-insensitively, ``exact_null_tokens`` exactly.
    """
    x = strip(c)
    if strip_quotes:
        x = strip(F.trim(x, F.lit('"')))
    out = without_tokens(x, null_tokens, exact_null_tokens)
    return F.upper(out) if upper else out


def without_tokens(x: Column, null_tokens: Iterable[str], exact_null_tokens: Iterable[str] = ()) -> Column:
    """Trimmed text with null tokens made NULL, compared as ``clean_text`` does."""
    lowered = [t.lower() for t in null_tokens]
    cond = F.lower(x).isin(lowered) if lowered else F.lit(False)
    exact = list(exact_null_tokens)
    if exact:
        cond = cond | x.isin(exact)
    return F.when(x.isNull() | cond, F.lit(None).cast("string")).otherwise(x)


def empty_to_null(c: str | Column) -> Column:
    """Trimmed text, NULL when nothing is left."""
    x = strip(c)
    return F.when(x == "", F.lit(None).cast("string")).otherwise(x)


def _accent_table() -> tuple[str, str]:
    """Pairs (accented letter, ASCII letter) generated from Unicode decomposition.

    Covers Latin-1 Supplement and Latin Extended-A; letters without an ASCII base stay.
    """
    src, dst = [], []
    for code in range(0xC0, 0x180):
        ch = chr(code)
        base = "".join(b for b in unicodedata.normalize("NFKD", ch) if ord(b) < 128)
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTS_FROM, _ACCENTS_TO = _accent_table()


def fold_accents(c: str | Column) -> Column:
    """Remove diacritics: Ñ becomes N, é becomes e."""
    return F.translate(col_(c), _ACCENTS_FROM, _ACCENTS_TO)


def compact_key(c: str | Column) -> Column:
    """Accent-folded, upper-case, keeping only A-Z and 0-9."""
    return F.regexp_replace(F.upper(fold_accents(c)), r"[^A-Z0-9]", "")


def slug(c: str | Column) -> Column:
    """Lower-case, runs of non-alphanumerics to ``_``, trimmed of ``_``: ``IMS2 (2)`` is ``ims2_2``."""
    x = F.regexp_replace(F.lower(fold_accents(c)), r"[^a-z0-9]+", "_")
    return F.regexp_replace(x, r"^_+|_+$", "")


def title_words(c: str | Column) -> Column:
    """Title case that restarts after every non-letter, like Python's ``str.title``."""
    parts = F.regexp_extract_all(F.lower(col_(c)), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(F.transform(parts, lambda p: F.initcap(p)), "")


def title_if_upper(c: str | Column) -> Column:
    """Title-case text written all in capitals; leave mixed case as it is."""
    x = col_(c)
    return F.when((x == F.upper(x)) & (x != F.lower(x)), title_words(x)).otherwise(x)


def file_name(path: str | Column) -> Column:
    """The last segment of a slash-separated path."""
    return F.regexp_extract(col_(path), r"([^/]*)$", 1)


def without_outline(c: Column) -> Column:
    """A label without the outline mark before it, as in ``1.2 Total`` or ``B.1.a. Total``.

    A first word with a dot is such a mark, unless two letters stand side by side in it.
    """
    marked = c.rlike(r"^[A-Za-z0-9]+\.[A-Za-z0-9.]*\s") & ~c.rlike(r"^\S*[A-Za-z]{2}")
    return F.when(marked, strip(F.regexp_replace(c, r"^\S+\s", ""))).otherwise(c)


def without_outline_sql(text: str) -> str:
    """DuckDB SQL for what ``without_outline`` gives for the SQL expression ``text``."""
    marked = f"regexp_matches({text}, '^[A-Za-z0-9]+\\.[A-Za-z0-9.]*\\s') and not regexp_matches({text}, '^\\S*[A-Za-z]{{2}}')"
    return f"case when {marked} then trim(regexp_replace({text}, '^\\S+\\s', '')) else {text} end"
