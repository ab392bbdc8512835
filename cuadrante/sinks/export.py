"""Export loaded tables to delimited folders, chosen by name or by name prefix.

Each table is written by the executors as a folder of CSV part files with a header line; nothing
passes through the driver but the list of names and one count per table. A table that cannot be
produced or written is reported as ``failed``, its reason goes to the log, and the export goes on with the next one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cuadrante.operators.lowest import lowest_rows

log = logging.getLogger(__name__)

EXPORT_SCHEMA = StructType(
    [
        StructField("tabla", StringType()),
        StructField("rows_written", LongType()),
        StructField("status", StringType()),
    ]
)


def choose_tables(available: Iterable[str], names: Iterable[str] = (), prefixes: Iterable[str] = ()) -> list[str]:
    """Requested names in order (unknown ones too, so they can be reported), then prefix matches."""
    chosen = list(dict.fromkeys(names))
    for prefix in prefixes:
        chosen += [t for t in sorted(available) if t.startswith(prefix) and t not in chosen]
    return chosen


def export_tables(
    spark: SparkSession,
    tables: Mapping[str, Callable[[], DataFrame]],
    names: Iterable[str],
    out_root: str,
    cap: int | None = 0,
    prefixes: Iterable[str] = (),
    delimiter: str = ",",
) -> DataFrame:
    """Write each chosen table to ``out_root/<name>``; one row per table with its row count and status.

    ``cap`` of 0 or None exports every row; otherwise at most ``cap`` rows, the same ones each time. The count is taken from the written folder, so it is what a reader will find.
    """
    results = []
    for name in choose_tables(tables, names, prefixes):
        job = tables.get(name)
        if job is None:
            results.append((name, None, "failed"))
            continue
        folder = f"{out_root.rstrip('/')}/{name}"
        try:
            df = job()
            if cap:
                df = lowest_rows(df, cap)
            # A quote inside a text is doubled, as spreadsheets and other readers expect.
            form = {"header": True, "sep": delimiter, "quote": '"', "escape": '"'}
            writer = df.write.mode("errorifexists").options(**form)
            writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder)
            # A text may hold line breaks, so rows are counted as a reader of quoted fields finds them.
            reader = spark.read.schema(df.schema).options(**form)
            results.append((name, reader.option("multiLine", True).csv(folder).count(), "ok"))
        except Exception:  # one failing table does not stop the rest
            log.exception("table %s was not exported", name)
            results.append((name, None, "failed"))
    return spark.createDataFrame(results, EXPORT_SCHEMA)
