"""Small landed tables built by a test: workbook files and their sheet rows, written as Parquet."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cuadrante.sources import landed

FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("path", StringType()),
        StructField("member", StringType()),
        StructField("url", StringType()),
        StructField("edition", DateType()),
        StructField("byte_len", LongType()),
        StructField("modified", TimestampType()),
        StructField("etag", StringType()),
    ]
)
CELL = StructType([StructField("kind", StringType()), StructField("text", StringType())])
SHEET_ROWS_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("sheet", StringType()),
        StructField("sheet_idx", IntegerType()),
        StructField("row_idx", IntegerType()),
        StructField("cells", ArrayType(CELL)),
    ]
)


def cell(value):
    """A grid cell from a Python value: None is an empty cell, ``d:`` text a date cell."""
    if value is None:
        return None
    if isinstance(value, (int, float)):
        return ("number", repr(float(value)) if isinstance(value, float) else str(value))
    if isinstance(value, str) and value.startswith("d:"):
        return ("date", value[2:])
    return ("text", value)


class Landing:
    """Collects workbooks (file, sheets of rows) and writes the tables of a collection."""

    def __init__(self):
        self.files = []
        self.rows = []

    def workbook(self, file_id: int, path: str, edition: str, sheets: dict[str, dict[int, list]]):
        self.files.append(
            (file_id, path, None, f"https://example.invalid/{path}", datetime.date.fromisoformat(edition),
             1000, datetime.datetime(2024, 1, 1), None)
        )
        for sheet_idx, (sheet, rows) in enumerate(sheets.items()):
            for row_idx, values in rows.items():
                self.rows.append((file_id, sheet, sheet_idx, row_idx, [cell(v) for v in values]))
        return self

    def write(self, spark, source: landed.Collection = landed.PUBLICATIONS) -> str:
        root = tempfile.mkdtemp(prefix="landing-")
        spark.createDataFrame(self.files, FILES_SCHEMA).write.parquet(f"{root}/{source.files}.parquet")
        spark.createDataFrame(self.rows, SHEET_ROWS_SCHEMA).write.parquet(f"{root}/{source.rows}.parquet")
        return root
