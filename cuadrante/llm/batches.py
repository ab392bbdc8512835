"""Running a function over whole texts in Arrow batches of bounded size.

Every operator that works on text in Python goes through ``with_struct``. The function sees a slice
of the text column and returns one struct per row; all other columns pass through untouched. Slices
hold a few megabytes, so memory in a worker follows the longest single text, not the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cuadrante.session import ship_with_tasks

ship_with_tasks(__name__)

SLICE_BYTES = 4 << 20


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, length) runs of rows that hold about ``limit`` bytes or list items, one row at least.

    Of a struct, its field named text counts.
    """
    text = column.field("text") if pa.types.is_struct(column.type) else column
    size = pc.list_value_length(text) if pa.types.is_list(text.type) else pc.binary_length(text)
    sizes = pc.fill_null(size, 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and held + size > limit:
            yield start, i - start
            start, held = i, 0
        held += size
    if len(sizes) > start:
        yield start, len(sizes) - start


def with_struct(
    df: DataFrame,
    text: str,
    into: str,
    fields: str,
    prepare: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """``df`` with a struct column ``into`` computed from column ``text``.

    ``prepare`` runs once per task and returns the function applied to each slice; it returns one
    array per field of ``fields`` (a DDL string). An existing column named ``into`` is replaced.
    ``limit`` is the size of a slice in bytes or list items, for functions that need far more memory
    than their slice.
    """
    df = df.drop(into)
    struct = T.StructType.fromDDL(fields)
    schema = T.StructType([*df.schema.fields, T.StructField(into, struct, True)])
    names = [f.name for f in struct.fields]
    at = [c.lower() for c in df.columns].index(text.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            for start, length in slices(batch.column(at), limit):
                part = batch.slice(start, length)
                made = pa.StructArray.from_arrays(work(part.column(at)), names=names)
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*part.schema.names, into])

    return df.mapInArrow(run, schema)
