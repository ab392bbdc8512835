"""The tax collection load: brute-force agreement, idempotent reruns, ids, clustering, dialects."""

from __future__ import annotations

import collections
import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from cuadrante.functions.text import strip
from cuadrante.sources.lines import sniff_dialects, split_fields


def _norm(r):
    return tuple(round(x, 6) if isinstance(x, float) else x for x in r)


LINE_SCHEMA = StructType(
    [StructField("file_id", LongType()), StructField("line_no", LongType()), StructField("raw", BinaryType())]
)
FILE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()), StructField("path", StringType()), StructField("member", StringType()),
        StructField("url", StringType()), StructField("edition", DateType()), StructField("byte_len", LongType()),
        StructField("modified", TimestampNTZType()), StructField("etag", StringType()),
    ]
)


def _files(spark, rows):
    t = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i, p, None, "u", e, 1, t, None) for i, p, e in rows], FILE_SCHEMA
    )


def test_encoding_allows_a_character_cut_at_the_sample_end(spark):
    # Made-up file whose 4,096-byte sample ends inside a two-byte character.
    head = "A;B"
    filler = "x" * (4096 - len(head) - 1 - 1 - 1)
    lines = [(9, 0, head.encode()), (9, 1, (filler + "ñ").encode("utf-8"))]
    d = sniff_dialects(spark.createDataFrame(lines, LINE_SCHEMA)).first()
    assert d.encoding == "UTF-8"
    broken = [(9, 0, head.encode()), (9, 1, b"\xf1" + filler.encode())]
    assert sniff_dialects(spark.createDataFrame(broken, LINE_SCHEMA)).first().encoding == "ISO-8859-1"


def test_dialects_of_files_whose_line_numbers_have_gaps(spark):
    head, plain = b"A;B;C", b"1;2;3"
    cut = "ñ".encode("latin-1")
    lines = [(1, 9000, head), (1, 20000, plain)]
    lines += [(2, 0, head), (2, 70000, cut), (2, 80000, plain)]
    # The byte that is no UTF-8 stands behind the first 4,096 bytes.
    lines += [(3, 5000 * i, b"x" * 99) for i in range(60)] + [(3, 5000 * 60, cut)]
    lines += [(4, i, b"") for i in range(5000)] + [(4, 5000, cut)]
    rows = sniff_dialects(spark.createDataFrame(lines, LINE_SCHEMA).repartition(5)).collect()
    assert {r.file_id: (r.first_line, r.encoding) for r in rows} == {
        1: (9000, "UTF-8"), 2: (0, "ISO-8859-1"), 3: (0, "UTF-8"), 4: (0, "UTF-8"),
    }
    assert {r.file_id: r.header_fields for r in rows if r.file_id < 3} == {1: 3, 2: 3}


def test_edges_and_quotes_of_fields(spark):
    space = F.concat(F.lit("　 \t"), F.lit('a "b"'), F.lit("\n \x85 "))
    lines = spark.createDataFrame([('a;"b;""c""";',), ("a;;b;",), ("",), (';"',)], "text string")
    assert spark.range(1).select(strip(space)).first()[0] == 'a "b"'
    fields = [r[0] for r in lines.select(split_fields(F.col("text"), F.lit(";"))).collect()]
    assert fields == [["a", 'b;"c"', ""], ["a", "", "b", ""], [""], ["", '"']]
