"""National accounts and the monthly activity index: periods down, series across, into long tables.

Sheet row 8 names the series from column 1; data rows carry a period label in column 0. Every number
cell under a named column becomes one row; text cells such as ``n.d.`` and columns with a blank
header are skipped. Editions load in edition date, then file id order, and a key already given by
an earlier file is ignored, so revisions never replace values.

The reshape is a ``posexplode`` of the body rows joined to the (small, per-sheet) header cells on
sheet and column position, so a thousand sheets of different widths make one plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from cuadrante.functions.numbers import plain
from cuadrante.functions.periods import year_dot_month, year_dot_roman
from cuadrante.functions.text import strip
from cuadrante.operators.precedence import keep_first_source
from cuadrante.session import fresh_folder
from cuadrante.sinks.append import append_new_keys
from cuadrante.sources import grid

HEADER_ROW = 8

# Words of a sheet name and what they say about its index; the index type joins the ones present.
INDEX_WORDS = [
    ("Corr", "precios corrientes"),
    ("Cad", "volumen encadenado"),
    ("Ivol", "índice de volumen"),
    ("Prec", "índice de precios"),
    ("contr", "contribución"),
    ("cont", "contribución"),
    ("acum", "acumulado"),
    ("vY", "variación anual"),
    ("vQ", "variación trimestral"),
    ("pet", "petrolero"),
]


@dataclass(frozen=True)
class SeriesLayout:
    """Where a family's sheets live and how their periods and series are named."""

    path_part: str
    sheets: Sequence[str]
    first_data_row: int
    period_parser: Callable[[Column], tuple[Column, Column]]
    period_col: str
    series_col: str
    schema: StructType


def _schema(period_col: str, period_type, series_col: str) -> StructType:
    return StructType(
        [
            StructField("tabla", StringType()),
            StructField("anio", IntegerType()),
            StructField(period_col, period_type),
            StructField(series_col, StringType()),
            StructField("valor", DoubleType()),
            StructField("tipo_indice", StringType()),
            StructField("nombre_hoja", StringType()),
        ]
    )


INDUSTRY = SeriesLayout(
    "VAB_industrias",
    ["Of_Corr_brut_agr", "Of_Cad_brut_agr", "Of_Ivol_brut_agr", "Of_Corr_ajus_agr", "Of_Cad_ajus_agr",
     "Of_Ivol_ajus_agr", "Of_Ivol_ajus_agr_vY", "Of_Ivol_ajus_agr_vQ", "Of_Prec_ajus_agr",
     "Of_Prec_ajus_agr_vY", "Of_contr_ajus_agr_vY", "Of_contr_ajus_agr_vQ"],
    11, year_dot_roman, "trimestre", "industria", _schema("trimestre", StringType(), "industria"),
)
SUPPLY_USE = SeriesLayout(
    "Oferta_utilizacion",
    ["Dem_Corr_bru", "Dem_Cad_bru", "Dem_Ivol_bru", "Dem_Corr_ajus", "Dem_Cad_ajus", "Dem_Ivol_ajus",
     "Dem_Ivol_ajus_vY", "Dem_Ivol_ajus_vQ", "Dem_Prec_ajus", "Dem_Prec_ajus_vY", "Dem_contr_ajus_vY",
     "Dem_contr_ajus_vQ"],
    11, year_dot_roman, "trimestre", "variable", _schema("trimestre", StringType(), "variable"),
)
ACTIVITY = SeriesLayout(
    "/imaec/",
    ["Of_Ivol_brut_clas", "Of_Ivol_brut_clas_pet", "Of_Ivol_ajus_clas", "Of_Ivol_ajus_clas_vY",
     "Of_Ivol_ajus_cont_vY", "Of_Ivol_ajus_acum_vY", "Of_Ivol_ajus_clas_pet", "Of_Ivol_ajus_clas_vY_pet",
     "Of_Ivol_ajus_cont_vY_pet", "Of_Ivol_ajus_acum_vY_pet"],
    9, year_dot_month, "mes", "actividad", _schema("mes", StringType(), "actividad"),
)


def index_type(sheet: Column) -> Column:
    """A readable index type from the words of the sheet name, adjustment first."""
    tokens = F.split(sheet, "_")
    parts = [F.when(F.exists(tokens, lambda t: t.startswith("bru")), F.lit("bruto")).otherwise(F.lit("ajustado"))]
    seen = []
    for word, meaning in INDEX_WORDS:
        if meaning in seen:
            parts.append(F.when(F.array_contains(tokens, word) & ~F.array_contains(tokens, "contr"), F.lit(meaning)))
            continue
        seen.append(meaning)
        parts.append(F.when(F.array_contains(tokens, word), F.lit(meaning)))
    return F.concat_ws(", ", *parts)


def series_grid(spark: SparkSession, root: str, layout: SeriesLayout) -> DataFrame:
    return grid.sheets(spark, root, F.col("path").contains(layout.path_part), F.col("sheet").isin(list(layout.sheets)))


def long_series(g: DataFrame, layout: SeriesLayout) -> DataFrame:
    """One row per number cell under a named series column, in rows whose period parses."""
    headers = grid.header_labels(g, HEADER_ROW, start_col=1)
    year, period = layout.period_parser(grid.text(0))
    body = g.filter(F.col("row_idx") >= layout.first_data_row).select(
        "file_id", "sheet_idx", "sheet", "row_idx", "load_order", year.alias("anio"), period.alias("period"), "cells"
    ).filter(F.col("anio").isNotNull())
    cells = grid.row_cells(body, ["file_id", "sheet_idx", "sheet", "load_order", "anio", "period"], start_col=1)
    values = cells.filter(F.col("kind") == "number").withColumn("valor", plain(F.col("text"))).filter(
        F.col("valor").isNotNull()
    )
    joined = values.join(headers, ["file_id", "sheet_idx", "pos"])
    sheet = strip(F.col("sheet"))
    return joined.select(
        "load_order",
        F.when(sheet.contains("_bru"), F.lit("bruto")).otherwise(F.lit("ajustado")).alias("tabla"),
        F.col("anio").cast("int").alias("anio"),
        F.col("period").alias(layout.period_col),
        F.col("header").alias(layout.series_col),
        "valor",
        index_type(sheet).alias("tipo_indice"),
        sheet.alias("nombre_hoja"),
    )


def series_rows(g: DataFrame, layout: SeriesLayout) -> DataFrame:
    """The rows a load of all editions yields: every row of the first file holding each key."""
    keys = ["tabla", "anio", layout.period_col, layout.series_col, "nombre_hoja"]
    first = keep_first_source(long_series(g, layout), keys)
    return first.select(*layout.schema.fieldNames())


def load_series(spark: SparkSession, rows: DataFrame, layout: SeriesLayout, target: str) -> DataFrame:
    """Append unseen keys; ``tabla`` routes rows to the raw and adjusted tables under ``target``."""
    keys = ["tabla", "anio", layout.period_col, layout.series_col, "nombre_hoja"]
    return append_new_keys(spark, rows, target, keys, layout.schema, partition_by=["tabla"])


def _job(layout: SeriesLayout, name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        rows = series_rows(series_grid(spark, root, layout), layout)
        return load_series(spark, rows, layout, fresh_folder(spark, name))

    return job


gdp_by_industry = _job(INDUSTRY, "pib_nominal_industria")
gdp_supply_use = _job(SUPPLY_USE, "pib_nominal_oferta")
activity_index = _job(ACTIVITY, "imaec")
gdp_by_industry.__doc__ = "Value added by industry, quarter and index type, raw and adjusted tables."
gdp_supply_use.__doc__ = "Supply and use aggregates by variable, quarter and index type, raw and adjusted tables."
activity_index.__doc__ = "Monthly economic-activity index by activity and index type, raw and adjusted tables."


def _series_sql(layout: SeriesLayout, period_sql: str, period_ok: str) -> str:
    sheets = ", ".join(f"'{s}'" for s in layout.sheets)
    return f"""
with f as (
  select file_id, edition from landed_files where contains(path, '{layout.path_part}')
), g as (
  select s.*, f.edition from sheet_rows s join f using (file_id) where s.sheet in ({sheets})
), h as (
  select file_id, sheet_idx, u.pos, trim(u.c.text) as header
  from (select file_id, sheet_idx, unnest(cells) as c, generate_subscripts(cells, 1) - 1 as pos from g where row_idx = 8) u
  where u.pos >= 1 and u.c is not null and trim(u.c.text) <> ''
), b as (
  select file_id, sheet_idx, sheet, edition, trim(cells[1].text) as p, unnest(cells) as c,
         generate_subscripts(cells, 1) - 1 as pos
  from g where row_idx >= {layout.first_data_row}
), v as (
  select b.*, h.header from b join h using (file_id, sheet_idx, pos)
  where b.pos >= 1 and b.c.kind = 'number' and {period_ok}
), keyed as (
  select case when contains(trim(sheet), '_bru') then 'bruto' else 'ajustado' end as tabla,
         cast(substr(p, 1, 4) as int) as anio, {period_sql} as {layout.period_col}, header as {layout.series_col},
         cast(c.text as double) as valor, trim(sheet) as nombre_hoja, edition, file_id
  from v
)
select tabla, anio, {layout.period_col}, {layout.series_col}, valor, nombre_hoja from keyed
qualify (edition, file_id) = min((edition, file_id)) over (partition by tabla, anio, {layout.period_col}, {layout.series_col}, nombre_hoja)
"""


_QUARTER_OK = "regexp_full_match(p, '\\d{4}\\.(?i:i|ii|iii|iv)')"
_MONTH_OK = "regexp_full_match(p, '\\d{4}\\.(?i:ene|feb|mar|abr|may|jun|jul|ago|sep|oct|nov|dic)')"
GDP_BY_INDUSTRY_SQL = _series_sql(INDUSTRY, "upper(substr(p, 6))", _QUARTER_OK)
GDP_SUPPLY_USE_SQL = _series_sql(SUPPLY_USE, "upper(substr(p, 6))", _QUARTER_OK)
ACTIVITY_INDEX_SQL = _series_sql(ACTIVITY, "lower(substr(p, 6))", _MONTH_OK)
