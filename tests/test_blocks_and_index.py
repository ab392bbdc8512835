"""Numbering and filling down in blocks, and loads that read only the files their keys may lie in."""

from __future__ import annotations

import csv
import glob
import random

from pyspark.sql import functions as F
from cuadrante.session import fresh_folder
from cuadrante.sinks import keyindex
from cuadrante.sinks.append import append_new_keys, append_new_rows, bring_up_to_date, read_target
from cuadrante.sinks.export import export_tables


def test_a_load_reads_only_files_that_may_hold_its_keys(spark):
    target = fresh_folder(spark, "indexed")
    kind = "anio int, k string, v double"
    old = [(y, f"k{i}" if i % 9 else None, float(i)) for y in range(2000, 2010) for i in range(50)]
    table = spark.createDataFrame(old, kind)
    append_new_keys(spark, table, target, ["anio", "k"], table.schema, ["anio"])
    later = [(2003, "k1", 9.0), (2003, "new", 1.0), (2003, "new", 2.0), (2004, None, 1.0), (2005, "other", 1.0), (2020, "k1", 1.0)]
    load = spark.createDataFrame(later, kind)
    held = read_target(spark, target, table.schema)
    part = keyindex.may_hold(spark, held, target, load, ["anio", "k"], ["anio"])
    assert {r["anio"] for r in part.select("anio").distinct().collect()} == {2003, 2004}
    assert len({r[0] for r in part.select(F.input_file_name()).distinct().collect()}) < len(held.inputFiles()) / 2
    for _ in range(2):  # a second load of the same rows adds nothing
        out = append_new_keys(spark, load, target, ["anio", "k"], table.schema, ["anio"])
        new = sorted(set(map(tuple, out.collect())) - set(old))
        assert new == [(2003, "new", 1.0), (2003, "new", 2.0), (2005, "other", 1.0), (2020, "k1", 1.0)]
        assert out.count() == len(old) + 4


def test_rows_written_past_the_index_are_seen_by_the_next_load(spark):
    target = fresh_folder(spark, "indexed")
    make = lambda *values: spark.createDataFrame([(v,) for v in values], "v string")
    append_new_rows(spark, make("a"), target, make("a").schema)
    append_new_rows(spark, make("b"), target, make("a").schema)
    make("c").write.mode("append").parquet(target)
    assert sorted(r[0] for r in append_new_rows(spark, make("a", "b", "c", "d"), target, make("a").schema).collect()) == list("abcd")


def test_promotion_keeps_repeated_rows(spark):
    target = fresh_folder(spark, "final")
    make = lambda *values: spark.createDataFrame([("s", v) for v in values], "sistema string, v int")
    for rows in ((1, 1, 2), (1, 1, 2), (1, 1, 1, 2, 3), (1, 3, 3)):
        out = bring_up_to_date(spark, make(*rows), target, ["sistema"], make(1).schema)
        assert sorted(r["v"] for r in out.collect()) == list(rows)


def test_exported_quotes_come_back_from_a_standard_reader(spark):
    texts = ['say "hi"', '"', "a\\", 'x,"y"\nz', "", "plain"]
    folder = fresh_folder(spark, "out")
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string").coalesce(1)
    assert [tuple(r) for r in export_tables(spark, {"t": lambda: table}, ["t"], folder).collect()] == [("t", len(texts), "ok")]
    with open(glob.glob(f"{folder}/t/*.csv".removeprefix("file:"))[0], newline="", encoding="utf-8") as file:
        assert [r["x"] for r in csv.DictReader(file)] == texts
