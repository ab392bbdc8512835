"""Yearly company ranking workbooks: 22 positional columns keyed by file year and company number.

The first row of a (file year, company number), in file then row order, wins for ever: later rows
and later files never replace it. A sheet narrower than 22 columns yields nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from cuadrante.functions import numbers
from cuadrante.functions.fingerprint import pipe_sha256
from cuadrante.functions.text import empty_to_null, file_name, strip
from cuadrante.operators.precedence import first_row_per_key
from cuadrante.session import fresh_folder
from cuadrante.sinks.append import append_new_keys
from cuadrante.sources import grid

FIRST_DATA_ROW = 2

# The 22 positional columns of a ranking sheet, in order, with their types.
RANKING_COLUMNS = [
    ("posicion", "int"), ("anio_ranking", "int"), ("posicion_ant", "int"), ("anio_ranking_ant", "int"),
    ("expediente", "int"), ("nombre", "string"), ("tipo_compania", "string"), ("actividad_eco", "string"),
    ("region", "string"), ("provincia", "string"), ("ciudad", "string"), ("tamano", "string"),
    ("sector", "string"), ("cant_empleados", "int"), ("activo", "double"), ("patrimonio", "double"),
    ("ingreso_ventas", "double"), ("utilidad_ai", "double"), ("utilidad_ej", "double"),
    ("utilidad_neta", "double"), ("ir_causado", "double"), ("ingreso_total", "double"),
]
_TYPES = {"int": IntegerType(), "double": DoubleType(), "string": StringType()}
RANKING_SCHEMA = StructType(
    [StructField("anio_archivo", IntegerType())] + [StructField(n, _TYPES[t]) for n, t in RANKING_COLUMNS]
)
KEY = ["anio_archivo", "expediente"]


def ranking_grid(spark: SparkSession, root: str) -> DataFrame:
    name_ok = file_name(F.col("path")).rlike(r"^ranking_\d{4}")
    return grid.sheets(spark, root, F.col("path").contains("/companias/") & name_ok, F.col("sheet_idx") == 0)


def ranking_rows(g: DataFrame) -> DataFrame:
    """Typed ranking rows, first occurrence of each key kept, in file then row order."""
    rows = g.filter((F.col("row_idx") >= FIRST_DATA_ROW) & (F.size("cells") >= len(RANKING_COLUMNS)))
    year = F.regexp_extract(F.col("name"), r"^ranking_(\d{4})", 1).cast("int")
    cols = []
    for i, (n, t) in enumerate(RANKING_COLUMNS):
        txt = grid.text(i)
        if t == "string":
            v = empty_to_null(txt)
        elif t == "int":
            v = numbers.integer_truncate(txt)
            if n == "cant_empleados":
                v = F.when(strip(txt) == "0.0", F.lit(None).cast("int")).otherwise(v)
        else:
            v = numbers.plain(txt)
        cols.append(v.alias(n))
    typed = rows.select("load_order", "row_idx", year.alias("anio_archivo"), *cols).filter(
        F.col("expediente").isNotNull()
    )
    first = first_row_per_key(typed, KEY, F.struct("load_order", "row_idx"))
    return first.select(*RANKING_SCHEMA.fieldNames())


def load_company_ranking(spark: SparkSession, root: str, target: str) -> DataFrame:
    return append_new_keys(spark, ranking_rows(ranking_grid(spark, root)), target, KEY, RANKING_SCHEMA)


def company_ranking(spark: SparkSession, root: str) -> DataFrame:
    return load_company_ranking(spark, root, fresh_folder(spark, "supercias_utilidad"))


def top_profit(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most profitable companies per province and file year (ties by company number)."""
    w = Window.partitionBy("provincia", "anio_archivo").orderBy(F.col("utilidad_neta").desc(), F.col("expediente"))
    ranked = rows.filter(F.col("utilidad_neta").isNotNull() & F.col("provincia").isNotNull()).withColumn(
        "rank", F.row_number().over(w)
    )
    return ranked.filter(F.col("rank") <= k).select(
        "provincia", "anio_archivo", F.col("rank").cast("int").alias("rank"), "expediente", "nombre", "utilidad_neta"
    )


def company_top_profit(spark: SparkSession, root: str) -> DataFrame:
    return top_profit(ranking_rows(ranking_grid(spark, root)))


def fingerprint_rows(spark: SparkSession, root: str) -> DataFrame:
    """Company rows with the SHA-256 fingerprint of (file year, company number)."""
    rows = ranking_rows(ranking_grid(spark, root))
    return rows.select(*KEY, pipe_sha256(KEY).alias("hash_registro"))


def _ranking_sql() -> str:
    num = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    cols = []
    for i, (n, t) in enumerate(RANKING_COLUMNS):
        x = f"trim(cells[{i + 1}].text)"
        if t == "string":
            cols.append(f"nullif({x}, '') as {n}")
        elif t == "int":
            v = f"case when regexp_full_match({x}, '{num}') then try_cast(trunc(cast({x} as double)) as int) end"
            if n == "cant_empleados":
                v = f"case when {x} = '0.0' then null else {v} end"
            cols.append(f"{v} as {n}")
        else:
            cols.append(f"case when regexp_full_match({x}, '{num}') then cast({x} as double) end as {n}")
    return f"""
with f as (
  select file_id, edition, regexp_extract(path, '([^/]*)$', 1) as name from landed_files
  where contains(path, '/companias/') and regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^ranking_\\d{{4}}')
), typed as (
  select f.edition, s.file_id, s.row_idx,
         cast(regexp_extract(f.name, '^ranking_(\\d{{4}})', 1) as int) as anio_archivo,
         {', '.join(cols)}
  from sheet_rows s join f using (file_id)
  where s.sheet_idx = 0 and s.row_idx >= 2 and len(s.cells) >= 22
)
select * exclude (edition, file_id, row_idx) from typed where expediente is not null
qualify row_number() over (partition by anio_archivo, expediente order by edition, file_id, row_idx) = 1
"""


COMPANY_RANKING_SQL = _ranking_sql()
COMPANY_TOP_PROFIT_SQL = f"""
select provincia, anio_archivo, cast(rank as int) as rank, expediente, nombre, utilidad_neta from (
  select *, row_number() over (partition by provincia, anio_archivo order by utilidad_neta desc, expediente) as rank
  from ({COMPANY_RANKING_SQL}) where utilidad_neta is not null and provincia is not null
) where rank <= 10
"""
FINGERPRINT_ROWS_SQL = f"""
select anio_archivo, expediente,
       sha256(coalesce(cast(anio_archivo as varchar), '') || '|' || coalesce(cast(expediente as varchar), '')) as hash_registro
from ({COMPANY_RANKING_SQL})
"""
