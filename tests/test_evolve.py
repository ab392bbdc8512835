"""Schema evolution on small tables built here: add, widen, keep extra columns, refuse narrowing."""

from __future__ import annotations

import pytest
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, ShortType, StringType, StructField, StructType

from cuadrante.sinks.evolve import SchemaChangeError, evolve_schema

OLD = StructType(
    [
        StructField("anio", ShortType(), False),
        StructField("valor", FloatType()),
        StructField("nota", StringType()),
    ]
)
NEW = StructType(
    [
        StructField("anio", IntegerType()),
        StructField("mes", StringType()),
        StructField("valor", DoubleType()),
    ]
)


def _old_table(spark, tmp_path):
    target = str(tmp_path / "tabla")
    rows = [(2020, 1.5, "a"), (2021, None, None), (2021, 2.25, "b")]
    spark.createDataFrame(rows, OLD).write.parquet(target)
    return target


def test_adds_widens_and_keeps(spark, tmp_path):
    target = _old_table(spark, tmp_path)
    out = evolve_schema(spark, target, NEW, {"mes": "Enero"})
    assert [(f.name, f.dataType) for f in out.schema.fields] == [
        ("anio", IntegerType()), ("mes", StringType()), ("valor", DoubleType()), ("nota", StringType())
    ]
    assert sorted((tuple(r) for r in out.collect()), key=repr) == sorted(
        [(2020, "Enero", 1.5, "a"), (2021, "Enero", None, None), (2021, "Enero", 2.25, "b")], key=repr
    )
    assert evolve_schema(spark, target, NEW, {"mes": "Enero"}).count() == 3


def test_refuses_narrowing_and_leaves_table(spark, tmp_path):
    target = _old_table(spark, tmp_path)
    narrow = StructType([StructField("anio", ShortType()), StructField("valor", IntegerType())])
    with pytest.raises(SchemaChangeError, match="valor"):
        evolve_schema(spark, target, narrow)
    assert [(f.name, f.dataType) for f in spark.read.parquet(target).schema.fields] == [
        (f.name, f.dataType) for f in OLD.fields
    ]
    assert spark.read.parquet(target).count() == 3


def test_long_to_int_is_refused(spark, tmp_path):
    target = str(tmp_path / "ids")
    spark.createDataFrame([(2**40,)], StructType([StructField("id", LongType())])).write.parquet(target)
    with pytest.raises(SchemaChangeError):
        evolve_schema(spark, target, StructType([StructField("id", IntegerType())]))
    assert spark.read.parquet(target).first()["id"] == 2**40
