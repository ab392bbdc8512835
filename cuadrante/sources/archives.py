"""ZIP archives into member tables: a listing of members and the lines of each member.

Input is a DataFrame of ``path, content`` (what ``spark.read.format("binaryFile")`` yields). Each
archive is opened on an executor; an inner yearly archive (``2019.zip`` inside the outer one) is
expanded one level, its members named ``<year>/<name>``. A member filter (a regular expression on
the flattened member name) and a minimum year for inner archives choose what is read.

Member lines stream out of the archive in bounded Arrow batches, so a large member is never held in
memory whole; the line table has the ``file_lines`` layout and feeds the delimited-text readers.
A file that is not a readable archive gives one row with ``error`` set, and so does a damaged member;
the other members are read all the same.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from cuadrante.session import ship_with_tasks

BATCH_ROWS = 8192
INNER_YEAR = re.compile(r"(?:^|/)(\d{4})\.zip$", re.IGNORECASE)

MEMBERS_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("member", StringType()),
        StructField("inner_archive", StringType()),
        StructField("byte_len", LongType()),
        StructField("error", StringType()),
    ]
)
LINES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("member", StringType()),
        StructField("line_no", LongType()),
        StructField("raw", BinaryType()),
        StructField("error", StringType()),
    ]
)


def _arrow(schema: StructType) -> pa.Schema:
    types = {"StringType()": pa.string(), "LongType()": pa.int64(), "BinaryType()": pa.binary()}
    return pa.schema([(f.name, types[str(f.dataType)]) for f in schema.fields])


def _said(problem: Exception) -> str:
    return f"{type(problem).__name__}: {problem}"


def _damage(opener) -> str | None:
    """Why a member cannot be read to its end; None if it can. Checked first, so no half member gets through."""
    try:
        with opener() as stream:
            while stream.read(1 << 20):
                pass
    except Exception as exc:
        return _said(exc)
    return None


def _members(z: zipfile.ZipFile, pattern, min_year):
    """``(flattened name, inner archive name or None, opener, size, error)`` for each chosen member.

    An inner archive that cannot be opened is one member with ``error`` set.
    """
    for info in z.infolist():
        if info.is_dir():
            continue
        inner = INNER_YEAR.search(info.filename)
        if inner:
            if min_year is not None and int(inner.group(1)) < min_year:
                continue
            try:
                nested = zipfile.ZipFile(z.open(info))
            except Exception as exc:
                yield info.filename, None, None, info.file_size, _said(exc)
                continue
            for sub in nested.infolist():
                name = f"{inner.group(1)}/{sub.filename.rsplit('/', 1)[-1]}"
                if sub.is_dir() or (pattern and not pattern.search(name)):
                    continue
                yield name, info.filename, (lambda n=nested, s=sub: n.open(s)), sub.file_size, None
            continue
        if pattern and not pattern.search(info.filename):
            continue
        yield info.filename, None, (lambda i=info: z.open(i)), info.file_size, None


def _batches(batches, schema: StructType, rows_of) -> Iterator[pa.RecordBatch]:
    arrow = _arrow(schema)
    buffer: list[tuple] = []

    def flush():
        cols = [pa.array(list(c), type=f.type) for c, f in zip(zip(*buffer), arrow)]
        buffer.clear()
        return pa.RecordBatch.from_arrays(cols, schema=arrow)

    width = len(schema.fields)
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    for row in rows_of(path, z):
                        buffer.append(row)
                        if len(buffer) >= BATCH_ROWS:
                            yield flush()
            except Exception as exc:  # a bad archive is reported and skipped
                buffer.append((path, *([None] * (width - 2)), _said(exc)))
    if buffer:
        yield flush()


def list_members(files: DataFrame, member_pattern: str | None = None, min_year: int | None = None) -> DataFrame:
    """One row per chosen member of each archive: ``path, member, inner_archive, byte_len, error``."""
    pattern = re.compile(member_pattern) if member_pattern else None

    def rows_of(path, z):
        for name, inner, _, size, problem in _members(z, pattern, min_year):
            yield (path, name, inner, size, problem)

    return files.select("path", "content").mapInArrow(
        lambda it: _batches(it, MEMBERS_SCHEMA, rows_of), MEMBERS_SCHEMA
    )


def member_lines(files: DataFrame, member_pattern: str | None = None, min_year: int | None = None) -> DataFrame:
    """Lines of each chosen member: ``path, member, line_no, raw, error``; ``raw`` has no line break."""
    pattern = re.compile(member_pattern) if member_pattern else None

    def rows_of(path, z):
        for name, _, opener, _, problem in _members(z, pattern, min_year):
            problem = problem or _damage(opener)
            if problem:
                yield (path, name, None, None, problem)
                continue
            with opener() as stream:
                for n, line in enumerate(stream):
                    yield (path, name, n, line[:-2] if line.endswith(b"\r\n") else line.rstrip(b"\n"), None)

    return files.select("path", "content").mapInArrow(
        lambda it: _batches(it, LINES_SCHEMA, rows_of), LINES_SCHEMA
    )


def archive_problems(scanned: DataFrame) -> DataFrame:
    """``path, error`` for each archive or member that could not be read."""
    return scanned.filter(F.col("error").isNotNull()).select("path", "error")


ship_with_tasks(__name__)
