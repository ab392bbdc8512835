"""Workbook scanning: XLSX bytes into the grid of typed cells, every sheet, bad files reported.

Input is a DataFrame of ``path, content`` (what ``spark.read.format("binaryFile")`` yields). Each file
is opened on an executor with the standard library (``zipfile`` and an incremental XML parser), so
the work spreads over files and no workbook passes through the driver. Rows stream out in bounded
Arrow batches, so a large sheet never sits in memory whole.

A row is as wide as its last cell element, so empty cells a sheet stores are kept as NULLs.
Cells keep the grid conventions: ``kind`` is ``text``, ``number`` or ``date``; a number keeps its
stored decimal text; a date (a number under a date style, or an ISO date cell) becomes
``YYYY-MM-DD``. Formulas are not evaluated: the cached value is read. A file that is not a readable
workbook gives one row with ``error`` set and no cells.
"""

from __future__ import annotations

import datetime
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from cuadrante.session import ship_with_tasks

CELL = StructType([StructField("kind", StringType()), StructField("text", StringType())])
SCAN_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("sheet", StringType()),
        StructField("sheet_idx", IntegerType()),
        StructField("row_idx", IntegerType()),
        StructField("cells", ArrayType(CELL)),
        StructField("error", StringType()),
    ]
)
BATCH_ROWS = 8192
SERIAL_EPOCH = datetime.date(1899, 12, 30)
# Built-in number formats that display dates.
DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _is_date_code(code: str) -> bool:
    bare = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[dy]", bare)) or bool(re.search(r"m", bare) and not re.search(r"[hs]", bare))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {
        int(f.get("numFmtId")): f.get("formatCode", "")
        for f in root.iter(f"{MAIN}numFmt")
    }
    xfs = root.find(f"{MAIN}cellXfs")
    out = set()
    for i, xf in enumerate(xfs if xfs is not None else []):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in DATE_FORMAT_IDS or (fmt in custom and _is_date_code(custom[fmt])):
            out.add(i)
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    for _, el in ET.iterparse(io.BytesIO(z.read("xl/sharedStrings.xml"))):
        if el.tag == f"{MAIN}si":
            out.append("".join(t.text or "" for t in el.iter(f"{MAIN}t")))
            el.clear()
    return out


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship")}
    book = ET.fromstring(z.read("xl/workbook.xml"))
    out = []
    for s in book.iter(f"{MAIN}sheet"):
        target = targets[s.get(f"{REL}id")].lstrip("/")
        out.append((s.get("name"), target if target.startswith("xl/") else f"xl/{target}"))
    return out


def _serial_date(value: str) -> str | None:
    try:
        return (SERIAL_EPOCH + datetime.timedelta(days=int(float(value)))).isoformat()
    except (ValueError, OverflowError):
        return None


def _cell(el, strings: list[str], date_styles: set[int]) -> tuple[str, str] | None:
    kind = el.get("t", "n")
    v = el.find(f"{MAIN}v")
    value = v.text if v is not None else None
    if kind == "s":
        return ("text", strings[int(value)]) if value is not None else None
    if kind == "inlineStr":
        return ("text", "".join(t.text or "" for t in el.iter(f"{MAIN}t")))
    if value is None:
        return None
    if kind in ("str", "e"):
        return ("text", value)
    if kind == "b":
        return ("text", "TRUE" if value == "1" else "FALSE")
    if kind == "d":
        return ("date", value[:10])
    if int(el.get("s", "0")) in date_styles:
        text = _serial_date(value)
        return ("date", text) if text else ("number", value)
    return ("number", value)


def _rows_of(path: str, content: bytes) -> Iterator[tuple]:
    """Rows holding at least one value, each as wide as its last cell element (empty cells included)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings, date_styles = _shared_strings(z), _date_styles(z)
        for sheet_idx, (name, part) in enumerate(_sheets(z)):
            for _, el in ET.iterparse(z.open(part)):
                if el.tag != f"{MAIN}row":
                    continue
                cells, width = {}, 0
                for pos, c in enumerate(el.iter(f"{MAIN}c")):
                    ref = c.get("r")
                    at = _column_index(ref) if ref else pos
                    width = max(width, at + 1)
                    parsed = _cell(c, strings, date_styles)
                    if parsed is not None:
                        cells[at] = parsed
                row_idx = int(el.get("r")) - 1
                el.clear()
                if cells:
                    yield (path, name, sheet_idx, row_idx,
                           [dict(zip(("kind", "text"), cells[i])) if i in cells else None for i in range(width)],
                           None)


ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("sheet", pa.string()),
        ("sheet_idx", pa.int32()),
        ("row_idx", pa.int32()),
        ("cells", pa.list_(pa.struct([("kind", pa.string()), ("text", pa.string())]))),
        ("error", pa.string()),
    ]
)


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[tuple] = []

    def flush():
        columns = [pa.array(list(c), type=f.type) for c, f in zip(zip(*buffer), ARROW_SCHEMA)]
        buffer.clear()
        return pa.RecordBatch.from_arrays(columns, schema=ARROW_SCHEMA)

    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            try:
                for _ in _rows_of(path, content):  # read to the end first: a broken workbook gives no rows
                    pass
                for row in _rows_of(path, content):
                    buffer.append(row)
                    if len(buffer) >= BATCH_ROWS:
                        yield flush()
            except Exception as exc:  # a bad file is reported and skipped
                buffer.append((path, None, None, None, None, f"{type(exc).__name__}: {exc}"))
    if buffer:
        yield flush()


def scan_workbooks(files: DataFrame) -> DataFrame:
    """Grid rows of every sheet of every workbook in ``files`` (``path, content``), plus error rows."""
    return files.select("path", "content").mapInArrow(_scan_batches, SCAN_SCHEMA)


def grid_rows(scanned: DataFrame) -> DataFrame:
    """The cells of the readable workbooks."""
    return scanned.filter(F.col("error").isNull()).drop("error")


def scan_problems(scanned: DataFrame) -> DataFrame:
    """``path, error`` for each file that could not be read."""
    return scanned.filter(F.col("error").isNotNull()).select("path", "error")


def read_workbooks(spark: SparkSession, location: str, pattern: str = "*.xls[xm]") -> DataFrame:
    """Scan the workbooks under ``location`` (recursively), named by ``pattern``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(location)
    )
    return scan_workbooks(files)


ship_with_tasks(__name__)
