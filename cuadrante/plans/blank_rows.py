"""Sheet rows that carry content, so header and body discovery see only real rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadrante.sources import landed


def content_rows(grid: DataFrame) -> DataFrame:
    """``file_id, sheet_idx, row_idx, n_cells``: rows with at least one cell holding non-blank text."""
    filled = F.filter(F.col("cells"), lambda c: c.isNotNull() & c["text"].rlike(r"(?U)\S"))
    return grid.select("file_id", "sheet_idx", "row_idx", F.size(filled).alias("n_cells")).filter(
        F.col("n_cells") > 0
    )


def drop_blank_rows(spark: SparkSession, root: str) -> DataFrame:
    return content_rows(landed.read_table(spark, root, "sheet_rows"))


# Unicode white space, as the Spark job counts it.
_WS = r"\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
DROP_BLANK_ROWS_SQL = f"""
select * from (
  select file_id, sheet_idx, row_idx,
         cast(len(list_filter(cells, lambda c: c is not null and regexp_matches(c.text, '[^{_WS}]'))) as int) as n_cells
  from sheet_rows
) where n_cells > 0
"""
