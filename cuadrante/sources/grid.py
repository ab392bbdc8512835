"""Workbook grids: one row per non-empty sheet row, cells as ``array<struct<kind, text>>``.

Every order-sensitive step works on the grid ordinal ``(file_id, sheet_idx, row_idx)`` and on the
file's load order (edition date, then file id), never on the order rows happen to arrive in. A
sheet is bounded in size, so per-sheet steps may group by sheet; no step groups by anything wider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadrante.functions.numbers import plain
from cuadrante.functions.text import strip
from cuadrante.session import materialize
from cuadrante.sources import landed

SHEET = ["file_id", "sheet_idx"]


def sheets(
    spark: SparkSession,
    root: str,
    files_condition: Column,
    sheet_condition: Column | None = None,
    source: landed.Collection = landed.PUBLICATIONS,
) -> DataFrame:
    """Grid rows of the selected files and sheets, with ``path, name, edition, load_order``.

    A feed reads its grid several times (layout discovery, header binding, body), so the selected
    rows are written once to the shared folder and every later step reads that slice, not the whole
    grid table again. Conditions on ``sheet`` reach the scan as pushed filters.
    """
    files = landed.select_files(landed.files(spark, root, source), files_condition)
    grid = landed.read_table(spark, root, source.rows)
    if sheet_condition is not None:
        grid = grid.filter(sheet_condition)
    selected = grid.join(files.select("file_id", "path", "name", "edition", "load_order"), "file_id")
    return materialize(selected, "grid")


def cell(i: int | Column, cells: str = "cells") -> Column:
    """The cell struct at 0-based position ``i`` (NULL when absent or empty)."""
    return F.get(F.col(cells), i if isinstance(i, Column) else F.lit(i))


def text(i: int | Column, cells: str = "cells") -> Column:
    return cell(i, cells)["text"]


def kind(i: int | Column, cells: str = "cells") -> Column:
    return cell(i, cells)["kind"]


def label(i: int | Column, cells: str = "cells") -> Column:
    """Trimmed text of a cell, NULL when empty."""
    t = strip(text(i, cells))
    return F.when(t != "", t)


def has_text(cells: str = "cells") -> Column:
    """Whether any cell of a row holds more than blanks."""
    return F.exists(F.col(cells), lambda c: c.isNotNull() & (strip(c["text"]) != ""))


def numeric_value(c: Column) -> Column:
    """A cell's value when it is a number cell or text holding a plain number, else NULL."""
    return plain(c["text"])


def row_cells(df: DataFrame, keep: list[str], start_col: int = 0) -> DataFrame:
    """One row per non-empty cell at or right of ``start_col``: ``keep`` columns plus ``pos, kind, text``."""
    exploded = df.select(*keep, F.posexplode("cells").alias("pos", "c"))
    return exploded.filter((F.col("pos") >= start_col) & F.col("c").isNotNull()).select(
        *keep, "pos", F.col("c.kind").alias("kind"), F.col("c.text").alias("text")
    )


def header_labels(df: DataFrame, header_row: int, start_col: int = 0) -> DataFrame:
    """``file_id, sheet_idx, pos, header``: the trimmed, non-blank header cells of each sheet."""
    rows = df.filter(F.col("row_idx") == header_row)
    cells = row_cells(rows, SHEET, start_col)
    h = strip(F.col("text"))
    return cells.select(*SHEET, "pos", h.alias("header")).filter(F.col("header") != "")
