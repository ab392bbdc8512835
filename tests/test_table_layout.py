"""Files that narrow several columns, answers from footers, and repeatable choices of rows."""

from __future__ import annotations

import glob
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from cuadrante.operators.lowest import lowest_rows
from cuadrante.session import fresh_folder
from cuadrante.sinks.export import export_tables

SCHEMA = StructType(
    [
        StructField("year", IntegerType()), StructField("month", IntegerType()),
        StructField("place", StringType()), StructField("n", LongType()),
    ]
)


def readings(spark, rows=24_000):
    place = F.concat(F.element_at(F.array(*(F.lit(c) for c in "ABCDEFGHIJKL")), (F.col("id") % 12 + 1).cast("int")), F.lit("ville"))
    month = ((F.col("id") / 12).cast("int") % 12 + 1).cast("int")
    year = (F.lit(2020) + F.col("id") % 2).cast("int")
    return spark.range(rows).select(year.alias("year"), month.alias("month"), place.alias("place"), F.col("id").alias("n"))


def files_to_read(folder: str, column: str, value) -> int:
    """How many files the statistics of ``column`` don't rule out."""
    found = 0
    for path in glob.glob(f"{folder}/year=*/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        at = meta.schema.names.index(column)
        stats = [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
        found += any(s.min <= value <= s.max for s in stats)
    return found


@pytest.mark.parametrize("n", [0, 1, 7, 150, 299, 300, 1000])
def test_the_lowest_rows_match_a_full_sort(spark, n):
    r = random.Random(n)
    rows = [(r.choice([None, -5, 0, 3, 1 << 40]), r.randrange(20), "x") for _ in range(300)]
    df = spark.createDataFrame(rows, "a long, k0 long, row string")
    found = lowest_rows(df, n, [F.col("a"), F.col("k0")]).collect()
    order = lambda t: (t[0] is not None, t[0] or 0, t[1])
    assert sorted(map(tuple, found), key=order) == sorted(rows, key=order)[:n]


def test_a_capped_export_gives_the_same_rows_each_time(spark):
    rows = readings(spark, 3000)
    seen = []
    for parts in (1, 7):
        root = fresh_folder(spark, "export")
        shuffled = rows.repartition(parts, F.hash("n", F.lit(parts)))
        report = export_tables(spark, {"t": lambda df=shuffled: df}, ["t"], root, cap=500).first()
        assert (report.rows_written, report.status) == (500, "ok")
        seen.append(sorted(map(tuple, spark.read.csv(f"{root}/t", header=True).collect())))
    assert seen[0] == seen[1]
