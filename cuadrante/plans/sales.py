"""Sales by economic activity from stored OLAP cell sets, described from the industry-code sheet.

The fact rows are joined to the code dimension by code; Spark broadcasts it where its size allows. Cell sets are parsed with ``from_json`` and flattened with ``posexplode``; the year
a row inherits from the row above is carried down within its own response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from cuadrante.functions.numbers import comma_thousands
from cuadrante.functions.text import empty_to_null
from cuadrante.operators.precedence import keep_first_source, last_row_per_key
from cuadrante.session import fresh_folder
from cuadrante.sinks.append import append_new_keys
from cuadrante.sources import landed

CODE_SHEET_FIRST_ROW = 3
CELLSET_SCHEMA = "struct<cellset: array<array<struct<type: string, value: string>>>>"

SALES_SCHEMA = StructType(
    [
        StructField("tabla", StringType()),
        StructField("codigo_ciiu", StringType()),
        StructField("descripcion", StringType()),
        StructField("nivel_ciiu", StringType()),
        StructField("anio", IntegerType()),
        StructField("valor", DoubleType()),
    ]
)


def code_dimension(codes: DataFrame, first_row: int = CODE_SHEET_FIRST_ROW) -> DataFrame:
    """``code, description, level``: one row per trimmed code, the lowest sheet row losing to the highest."""
    rows = codes.filter(F.col("row_idx") >= first_row).select(
        "row_idx",
        empty_to_null(F.col("code")).alias("code"),
        empty_to_null(F.col("description")).alias("description"),
        empty_to_null(F.col("level")).alias("level"),
    ).filter(F.col("code").isNotNull())
    return last_row_per_key(rows, ["code"], "row_idx").select("code", "description", "level")


def load_code_dimension(spark: SparkSession, root: str) -> DataFrame:
    return code_dimension(landed.read_table(spark, root, "activity_codes"))


LOAD_CODE_DIMENSION_SQL = """
with r as (
  select row_idx, nullif(trim(code), '') as code, nullif(trim(description), '') as description,
         nullif(trim(level), '') as level
  from activity_codes where row_idx >= 3
)
select code, arg_max_null(description, row_idx) as description, arg_max_null(level, row_idx) as level
from r where code is not null group by code
"""


def flatten_cellsets(responses: DataFrame) -> DataFrame:
    """``response_id, tabla, start_year, pos, anio, codigo_ciiu, valor`` from each stored cell set.

    Row 0 and rows with fewer than two row headers or no data cell are skipped; a NULL or ``null``
    year takes the year of the previous kept row of the same response.
    """
    parsed = responses.select(
        "response_id", F.col("measure").alias("tabla"), "start_year",
        F.from_json("body", CELLSET_SCHEMA).alias("j"),
    )
    rows = parsed.select("response_id", "tabla", "start_year", F.posexplode("j.cellset").alias("pos", "cells"))
    headers = F.filter(F.col("cells"), lambda c: c["type"] == "ROW_HEADER")
    data = F.filter(F.col("cells"), lambda c: c["type"] == "DATA_CELL")
    kept = rows.filter((F.col("pos") > 0) & (F.size(headers) >= 2) & (F.size(data) >= 1)).select(
        "response_id", "tabla", "start_year", "pos",
        F.get(headers, 0)["value"].alias("year_text"),
        F.element_at(headers, -1)["value"].alias("codigo_ciiu"),
        F.get(data, 0)["value"].alias("data_text"),
    )
    year_own = F.when(
        F.col("year_text").isNotNull() & (F.lower(F.trim(F.col("year_text"))) != "null"),
        F.trim(F.col("year_text")).try_cast("int"),
    )
    carried = Window.partitionBy("response_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return kept.withColumn("year_own", year_own).select(
        "response_id", "tabla", "start_year", "pos",
        F.last("year_own", ignorenulls=True).over(carried).alias("anio"),
        "codigo_ciiu",
        comma_thousands(F.col("data_text")).alias("valor"),
    )


def sales_rows(responses: DataFrame, codes: DataFrame) -> DataFrame:
    """Yearly values per activity code and measure, described from the code dimension."""
    flat = flatten_cellsets(responses).filter(F.col("anio") >= F.col("start_year"))
    first = keep_first_source(flat, ["tabla", "codigo_ciiu", "anio"], order="response_id")
    dim = code_dimension(codes).select(
        F.col("code").alias("codigo_ciiu"), F.col("description").alias("descripcion"),
        F.col("level").alias("nivel_ciiu"),
    )
    return first.join(dim, "codigo_ciiu", "left").select(*SALES_SCHEMA.fieldNames())


def load_sales_by_activity(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Append unseen (measure, code, year) rows; one table folder per measure under ``target``."""
    rows = sales_rows(
        landed.read_table(spark, root, "cube_responses"), landed.read_table(spark, root, "activity_codes")
    )
    return append_new_keys(
        spark, rows, target, ["tabla", "codigo_ciiu", "anio"], SALES_SCHEMA, partition_by=["tabla"]
    )


def sales_by_activity(spark: SparkSession, root: str) -> DataFrame:
    return load_sales_by_activity(spark, root, fresh_folder(spark, "ventas"))


# The six sales measures, one column each.
MEASURES = ["ingresos_101", "vnl12_101", "vnl0_101", "exportaciones_104", "dependencia_103", "honorarios_103"]


def measures_by_year_activity(rows: DataFrame) -> DataFrame:
    """One row per year and activity code with the total of every measure, where any has a value."""
    totals = [F.sum(F.when(F.col("tabla") == m, F.col("valor"))).alias(m) for m in MEASURES]
    wide = rows.groupBy("anio", "codigo_ciiu").agg(F.max("descripcion").alias("descripcion"), *totals)
    return wide.filter(F.coalesce(*MEASURES).isNotNull())


def sales_by_year_activity(spark: SparkSession, root: str) -> DataFrame:
    """The six sales measures side by side, per year and activity code."""
    return measures_by_year_activity(
        sales_rows(landed.read_table(spark, root, "cube_responses"), landed.read_table(spark, root, "activity_codes"))
    )
