"""Delimited text files stored as one row per line of raw bytes.

Sniffing reads only the head of each file: the first line for the byte-order mark and delimiter, and
the first 4,096 bytes for the encoding. Every line takes one byte at least, its line feed, so those
bytes lie in the first 4,096 lines. The scan keeps only these, by line number, before anything is
shuffled or sorted. Where line numbers have gaps, later lines are looked at too.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadrante.session import materialize

HEAD_BYTES = 4096
DELIMITERS = ("\t", "|", ";")
UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"


def _valid_utf8(b: Column) -> Column:
    return F.is_valid_utf8(b.cast("string"))


def _byte_hex(b: Column, pos: int) -> Column:
    return F.hex(F.substring(b, pos, 1))


def _valid_utf8_allowing_cut(b: Column) -> Column:
    """Valid UTF-8, where an incomplete character at the very end is allowed."""
    n = F.length(b)

    def head(k: int) -> Column:
        return _valid_utf8(F.substring(b, F.lit(1), n - F.lit(k)))

    def cont(pos: int) -> Column:
        h = _byte_hex(b, pos)
        return (h >= "80") & (h <= "BF")

    cut1 = (n >= 1) & head(1) & _byte_hex(b, -1).between("C2", "F4")
    cut2 = (n >= 2) & head(2) & _byte_hex(b, -2).between("E0", "F4") & cont(-1)
    cut3 = (n >= 3) & head(3) & _byte_hex(b, -3).between("F0", "F4") & cont(-2) & cont(-1)
    return _valid_utf8(b) | cut1 | cut2 | cut3


def _starting_within(lines: DataFrame, head_bytes: int, *group: str) -> DataFrame:
    """The lines with ``start``, the bytes before them in their group, where that is under ``head_bytes``."""
    preceding = Window.partitionBy(*group).orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("raw") + 1).over(preceding), F.lit(0))
    return lines.withColumn("start", start).filter(F.col("start") < head_bytes)


def _numbered_beyond(lines: DataFrame, head_bytes: int) -> DataFrame | None:
    """Later lines that may lie in the head of a file whose line numbers have gaps; None without such files.

    Each part of the scan gives the head of its own lines, so no task sorts a whole file.
    """
    early = F.col("line_no") <= head_bytes
    held = lines.groupBy("file_id").agg(
        F.count_distinct(F.when(early, F.col("line_no"))).alias("early"), F.max("line_no").alias("last")
    )
    gaps = materialize(held.filter((F.col("early") < head_bytes) & (F.col("last") > head_bytes)).select("file_id"), "gaps")
    if gaps.isEmpty():
        return None
    later = lines.filter(~early).select("file_id", "line_no", "raw", F.spark_partition_id().alias("part"))
    return _starting_within(later.join(gaps, "file_id"), head_bytes, "file_id", "part").drop("part", "start")


def file_heads(lines: DataFrame, head_bytes: int = HEAD_BYTES) -> DataFrame:
    """``file_id, first_line, head, encoding``: the first line of each file, and UTF-8 or Latin-1.

    A file is UTF-8 when its first ``head_bytes`` bytes decode. Its bytes are its lines in ``line_no``
    order, each followed by a line feed.
    """
    head = lines.filter(F.col("line_no") <= head_bytes).select("file_id", "line_no", "raw")
    beyond = _numbered_beyond(lines, head_bytes)
    if beyond is not None:
        head = head.unionByName(beyond)
    head = _starting_within(head, head_bytes, "file_id")
    room = F.lit(head_bytes) - F.col("start")
    valid = F.when(room > F.length("raw"), _valid_utf8(F.col("raw"))).otherwise(
        _valid_utf8_allowing_cut(F.substring(F.col("raw"), F.lit(1), room.cast("int")))
    )
    return head.groupBy("file_id").agg(
        F.min("line_no").alias("first_line"),
        F.min_by("raw", "line_no").alias("head"),
        F.when(F.bool_and(valid), F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding"),
    )


def decode_with(raw: Column, encoding: Column) -> Column:
    """Text of raw bytes in the named encoding; invalid UTF-8 sequences become U+FFFD."""
    return F.when(encoding == UTF8, F.make_valid_utf8(raw.cast("string"))).otherwise(
        F.decode(raw, LATIN1)
    )


def _count(text: Column, token: str | Column) -> Column:
    tok = F.lit(token) if isinstance(token, str) else token
    return F.length(text) - F.length(F.replace(text, tok, F.lit("")))


def sniff_dialects(lines: DataFrame, delimiters: Sequence[str] = DELIMITERS) -> DataFrame:
    """One row per file with lines: ``file_id, encoding, has_bom, delimiter, header_fields``.

    Also ``first_line`` (its line number) and ``head_text`` (the decoded first line, without the mark).

    The delimiter is the candidate occurring most often in the first line (without the mark); ties,
    including none found, go to the earlier candidate.
    """
    d = file_heads(lines)
    has_bom = F.hex(F.substring(F.col("head"), 1, 3)) == "EFBBBF"
    body = F.when(has_bom, F.expr("substring(head, 4)")).otherwise(F.col("head"))
    text = decode_with(body, F.col("encoding"))
    d = d.select("file_id", "first_line", "encoding", has_bom.alias("has_bom"), text.alias("head_text"))
    counts = [_count(F.col("head_text"), c) for c in delimiters]
    best = F.greatest(*counts) if len(counts) > 1 else counts[0]
    choice = F.lit(delimiters[-1])
    for cand, cnt in reversed(list(zip(delimiters, counts))):
        choice = F.when(cnt == best, F.lit(cand)).otherwise(choice)
    d = d.withColumn("delimiter", choice)
    return d.select(
        "file_id", "encoding", "has_bom", "delimiter",
        (_count(F.col("head_text"), F.col("delimiter")) + 1).cast("int").alias("header_fields"),
        "first_line", "head_text",
    )


def decode_lines(lines: DataFrame, dialects: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Lines as text in their file's encoding, the byte-order mark dropped from the first line.

    Adds ``text``, ``is_header``, the dialect columns and the per-file columns named in ``keep``;
    ``raw`` is dropped.
    """
    j = lines.join(dialects, "file_id")
    is_first = F.col("line_no") == F.col("first_line")
    body = F.when(is_first & F.col("has_bom"), F.expr("substring(raw, 4)")).otherwise(F.col("raw"))
    return j.select(
        "file_id", "line_no",
        decode_with(body, F.col("encoding")).alias("text"),
        is_first.alias("is_header"),
        "encoding", "has_bom", "delimiter", "header_fields", *keep,
    )


def _field_pattern(sep: str) -> str:
    # Applied to the line with one delimiter in front, so every match starts with a delimiter and
    # none is empty (an empty match would make the matcher step over the next delimiter).
    d = re.escape(sep)
    quoted = '"(?:[^"]++|"")*+"(?=' + d + '|$)'
    return d + "(" + quoted + "|[^" + d + "]*)"


def split_fields(text: Column, delimiter: Column, delimiters: Sequence[str] = DELIMITERS) -> Column:
    """All fields of a line as ``array<string>``; double-quoted fields may hold the delimiter.

    Surrounding quotes are removed and doubled quotes inside them undone; empty fields are ``''``.
    """
    def unquote(x: Column) -> Column:
        inner = F.replace(F.substring(x, F.lit(2), F.length(x) - F.lit(2)), F.lit('""'), F.lit('"'))
        return F.when(x.startswith('"') & x.endswith('"') & (F.length(x) >= 2), inner).otherwise(x)

    def extract(sep: str) -> Column:
        quoted = F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(_field_pattern(sep)), 1)
        # Most lines have no quotes, and cutting these at the delimiter is far cheaper.
        return F.when(text.contains('"'), F.transform(quoted, unquote)).otherwise(F.split(text, re.escape(sep), -1))

    out = extract(delimiters[-1])
    for sep in reversed(delimiters[:-1]):
        out = F.when(delimiter == sep, extract(sep)).otherwise(out)
    return out


def header_positions(header: Column, names: dict[str, str | Sequence[str]], normalise) -> Column:
    """A struct of 0-based positions (-1 when absent) of target names in a header array.

    ``names`` maps output field to the normalised header label it binds, or to several spellings
    tried in order (the first present wins); among equal labels the rightmost column wins.
    """
    norm = F.transform(header, lambda h: normalise(h))
    rev = F.reverse(norm)
    size = F.size(norm)
    fields = []
    for field, labels in names.items():
        spellings = [labels] if isinstance(labels, str) else list(labels)
        found = [F.array_position(rev, F.lit(label)) for label in spellings]
        p = F.coalesce(*[F.when(x > 0, x) for x in found]) if len(found) > 1 else F.when(found[0] > 0, found[0])
        fields.append(F.when(p.isNotNull(), size - p).otherwise(F.lit(-1)).cast("int").alias(field))
    return F.struct(*fields)
