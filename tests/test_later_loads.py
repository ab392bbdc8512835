"""What later loads, odd values and edge spaces must leave right; all rows are made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from cuadrante.functions.dates import from_serial
from cuadrante.functions.periods import month_dash_yy
from cuadrante.functions.text import without_outline
from cuadrante.plans import coop_reports
from cuadrante.session import fresh_folder
from cuadrante.sinks.append import append_new_periods
from cuadrante.sinks.evolve import evolve_schema
from cuadrante.sinks.export import export_tables
from pyspark.sql.types import StructType


def one(spark, value, expression, kind="string"):
    return spark.createDataFrame([(value,)], f"x {kind}").select(expression(F.col("x"))).first()[0]


def test_month_loaded_after_a_schema_change_keeps_earlier_months(spark):
    target = fresh_folder(spark, "evolving")
    older = spark.createDataFrame([(2020, 1, 5)], "anio int, mes_num int, v int")
    older.write.partitionBy("anio", "mes_num").parquet(target)
    wanted = StructType.fromDDL("anio int, mes_num int, v long, extra string")
    evolve_schema(spark, target, wanted, {"extra": "-"}, partition_by=["anio", "mes_num"])
    later = spark.createDataFrame([(2020, 2, 7, "b")], wanted)
    rows = append_new_periods(spark, later, target, ["anio", "mes_num"], wanted).orderBy("mes_num").collect()
    assert [tuple(r) for r in rows] == [(2020, 1, 5, "-"), (2020, 2, 7, "b")]


def test_exported_text_keeps_spaces_and_line_breaks(spark):
    table = spark.createDataFrame([(" a ",), ("b\nc",), ("d",)], "x string")
    folder = fresh_folder(spark, "out")
    assert [tuple(r) for r in export_tables(spark, {"t": lambda: table}, ["t"], folder).collect()] == [("t", 3, "ok")]
    assert " a " in "".join(r[0] + "|" for r in spark.read.text(f"{folder}/t").collect())


def test_day_numbers_before_2009_are_dates(spark):
    assert one(spark, 38353.0, from_serial, "double") == datetime.date(2005, 1, 1)


@pytest.mark.parametrize(
    ("text", "want"), [("mayor-05", None), ("mayo-05", 5), ("sept-15", 9), ("diciembre-99", 12), ("dic-99", 12)]
)
def test_only_month_names_make_a_period(spark, text, want):
    assert one(spark, text, lambda c: month_dash_yy(c, longer_names=True)[1]) == want


@pytest.mark.parametrize(
    ("text", "want"), [("1.2 Total", "Total"), ("A. Caja", "Caja"), ("1.a.3  Oro", "Oro"), ("Sr. Uno", "Sr. Uno"), ("12 meses", "12 meses"), ("Total", "Total")]
)
def test_outline_marks_are_dropped(spark, text, want):
    assert one(spark, text, without_outline) == want


@pytest.mark.parametrize(("text", "want"), [("Datos_S2_2020.xlsx", 2), ("Datos-s1.xlsx", 1), ("BaseS3.xlsx", 3), ("Mut.xlsx", None)])
def test_segment_of_a_report_file(spark, text, want):
    assert one(spark, text, coop_reports.segment) == want
