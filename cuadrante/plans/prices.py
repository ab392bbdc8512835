"""Consumer-price publications: change history, regional series, headline indicators and contributions.

Both feeds load every edition in edition date, then file id order. A row equal (NULL-safe) in its
identifying fields to a row an earlier file already gave is not added, while repeats inside one
file stay, so the result is every row of the first file holding each identity.

Headers are per sheet and small; they are joined back to the body rows on (file, sheet) and the
body is unpivoted with native array functions, so no sheet is ever collected to one place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from cuadrante.functions import numbers
from cuadrante.functions.numbers import plain
from cuadrante.functions.periods import first_day, month_dash_yy
from cuadrante.functions.text import file_name, strip, title_if_upper
from cuadrante.operators.precedence import keep_first_source
from cuadrante.session import fresh_folder
from cuadrante.sinks.append import append_counted, append_new_rows
from cuadrante.sources import grid, landed

PRICES_PATH = "/inflacion/"
HISTORY_SHEET = "VARIACION MENSUAL"
ANNUAL_HISTORY_FILE, ANNUAL_SHEET = "SERIE HISTORICA IPC", "VARIACIÓN ANUAL"
HEADER_ROW = 4
HISTORY_FIRST_ROW = 6
# Regional sheets that are not regions: the contents sheet and three city series.
SKIPPED_SHEET_WORDS = ["contenido", "esmeraldas", "machala", "sto. domingo", "sto domingo"]

HISTORY_SCHEMA = StructType(
    [
        StructField("fecha", DateType()),
        StructField("anio", IntegerType()),
        StructField("mes", IntegerType()),
        StructField("nombre_mes", StringType()),
        StructField("variacion", DoubleType()),
        StructField("promedio_anual", DoubleType()),
    ]
)
REGIONAL_SCHEMA = StructType(
    [
        StructField("fecha", DateType()),
        StructField("anio", IntegerType()),
        StructField("mes", IntegerType()),
        StructField("periodo", StringType()),
        StructField("region", StringType()),
        StructField("nivel", StringType()),
        StructField("cod_ccif", StringType()),
        StructField("descripcion", StringType()),
        StructField("variacion", DoubleType()),
        StructField("es_empalmada", StringType()),
    ]
)


def whole_number(c: Column) -> Column:
    """The integer a cell's text spells as a whole number (``1990`` or ``1990.0``), else NULL."""
    t = strip(c)
    return F.when(t.rlike(r"^\d+(\.0+)?$"), t.try_cast("double").cast("int"))


def _header_cells(g: DataFrame) -> DataFrame:
    return g.filter(F.col("row_idx") == HEADER_ROW).select(
        *grid.SHEET, F.col("cells").alias("header")
    )


def history_rows(g: DataFrame, year: Callable = whole_number, name: Callable = strip) -> DataFrame:
    """Twelve rows per row of each history sheet, month by position, NULL changes kept.

    Rows that start with no year, such as notes, have a NULL ``anio``, and a load rejects them.

    ``year`` reads the year cell's text and ``name`` a month's header text.
    """
    body = g.filter(F.col("row_idx") >= HISTORY_FIRST_ROW).select(
        *grid.SHEET, "load_order", year(grid.text(0)).alias("anio"), "cells"
    )
    joined = body.join(_header_cells(g), grid.SHEET, "left")
    months = joined.select(
        "load_order", "anio",
        grid.numeric_value(grid.cell(13)).alias("promedio_anual"),
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.lit(12)),
                lambda m: F.struct(
                    m.alias("mes"),
                    name(F.get(F.col("header"), m)["text"]).alias("label"),
                    grid.numeric_value(F.get(F.col("cells"), m)).alias("variacion"),
                ),
            )
        ).alias("m"),
    )
    label = F.col("m.label")
    out = months.select(
        "load_order",
        first_day(F.col("anio"), F.col("m.mes")).alias("fecha"),
        "anio",
        F.col("m.mes").alias("mes"),
        F.when(label.isNotNull() & (label != ""), label)
        .otherwise(F.concat(F.lit("Mes"), F.col("m.mes").cast("string")))
        .alias("nombre_mes"),
        F.col("m.variacion").alias("variacion"),
        "promedio_anual",
    )
    first = keep_first_source(out, ["anio", "mes", "variacion", "promedio_anual"])
    return first.select(*HISTORY_SCHEMA.fieldNames())


def cpi_history(spark: SparkSession, root: str) -> DataFrame:
    """Monthly consumer-price change with the annual average, loaded into a fresh table."""
    g = grid.sheets(spark, root, F.col("path").contains(PRICES_PATH), F.col("sheet") == HISTORY_SHEET)
    target = fresh_folder(spark, "inflacion_ecuador_variacion")
    return append_counted(spark, history_rows(g), F.col("anio").isNotNull(), target, HISTORY_SCHEMA)


def first_capital(c: Column) -> Column:
    """Trimmed text with its first letter in upper case and the rest in lower case."""
    t = strip(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, F.lit(2), F.length(t))))


def load_annual_history(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Append the annual changes of each history workbook's first annual sheet to ``target``."""
    name = file_name(F.coalesce(F.col("member"), F.col("path")))
    files = F.col("path").contains(PRICES_PATH) & name.startswith(ANNUAL_HISTORY_FILE)
    g = grid.sheets(spark, root, files, F.col("sheet").contains(ANNUAL_SHEET), landed.REPORTS)
    first = g.groupBy("file_id").agg(F.min("sheet_idx").alias("sheet_idx"))
    rows = history_rows(g.join(first, grid.SHEET, "left_semi"), numbers.year, first_capital)
    return append_counted(spark, rows, F.col("anio").isNotNull(), target, HISTORY_SCHEMA)


def cpi_annual_history(spark: SparkSession, root: str) -> DataFrame:
    """Annual consumer-price change per month with the yearly average, loaded into a fresh table."""
    return load_annual_history(spark, root, fresh_folder(spark, "inflacion_ecuador_variacion_anual"))


def regional_sheet(sheet: Column) -> Column:
    """Sheets named ``N. …`` that are a region, not the contents or a skipped city."""
    low = F.lower(sheet)
    skipped = None
    for word in SKIPPED_SHEET_WORDS:
        c = low.contains(word)
        skipped = c if skipped is None else skipped | c
    return sheet.rlike(r"^\d+\. ") & ~skipped


def region_name(sheet: Column) -> Column:
    """The sheet name without its ``N. `` prefix, title-cased when written all in capitals."""
    return title_if_upper(strip(F.regexp_replace(sheet, r"^\d+\.\s*", "")))


def regional_rows(g: DataFrame) -> DataFrame:
    """One row per body row and period column of each regional sheet, NULL values kept."""
    header = grid.header_labels(g, HEADER_ROW, start_col=3)
    year, month = month_dash_yy(F.col("header"), longer_names=True)
    periods = header.select(
        *grid.SHEET, "pos", F.col("header").alias("periodo"), year.alias("anio"), month.alias("mes")
    ).filter(F.col("anio").isNotNull())
    nivel, code = grid.label(0), grid.label(1)
    body = g.filter(F.col("row_idx") > HEADER_ROW).select(
        *grid.SHEET, "sheet", "name", "load_order",
        nivel.alias("nivel"), code.alias("cod_ccif"), grid.label(2).alias("descripcion"), "cells",
    ).filter(F.col("nivel").isNotNull() & F.col("cod_ccif").isNotNull())
    joined = body.join(periods, grid.SHEET)
    out = joined.select(
        "load_order",
        first_day(F.col("anio"), F.col("mes")).alias("fecha"),
        "anio", "mes", "periodo",
        region_name(F.col("sheet")).alias("region"),
        "nivel", "cod_ccif", "descripcion",
        grid.numeric_value(F.get(F.col("cells"), F.col("pos"))).alias("variacion"),
        F.when(F.col("name").contains("emp"), F.lit("Si")).otherwise(F.lit("No")).alias("es_empalmada"),
    )
    first = keep_first_source(out, ["fecha", "region", "cod_ccif", "es_empalmada", "variacion"])
    return first.select(*REGIONAL_SCHEMA.fieldNames())


def cpi_regional(spark: SparkSession, root: str) -> DataFrame:
    """Regional consumer-price change by product code and month, loaded into a fresh table."""
    files = F.col("path").contains(PRICES_PATH) & F.coalesce(F.col("member"), F.col("path")).rlike(
        r"SERIES_IPC[^/]*$"
    )
    g = grid.sheets(spark, root, files, regional_sheet(F.col("sheet")))
    target = fresh_folder(spark, "inflacion_ecuador_series_ipc")
    return append_new_rows(spark, regional_rows(g), target, REGIONAL_SCHEMA)


CPI_HISTORY_SQL = r"""
with g as (
  select s.*, f.edition from sheet_rows s join landed_files f using (file_id)
  where contains(f.path, '/inflacion/') and s.sheet = 'VARIACION MENSUAL'
), h as (select file_id, sheet_idx, cells as header from g where row_idx = 4),
b as (
  select g.file_id, g.edition, cast(cast(trim(cells[1].text) as double) as int) as anio, cells, h.header
  from g left join h using (file_id, sheet_idx)
  where row_idx >= 6 and regexp_full_match(trim(cells[1].text), '\d+(\.0+)?')
), m as (
  select b.*, unnest(range(1, 13)) as mes from b
), r as (
  select make_date(anio, mes, 1) as fecha, anio, mes,
         coalesce(nullif(trim(header[mes + 1].text), ''), 'Mes' || mes) as nombre_mes,
         case when regexp_full_match(trim(cells[mes + 1].text), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              then cast(trim(cells[mes + 1].text) as double) end as variacion,
         case when regexp_full_match(trim(cells[14].text), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              then cast(trim(cells[14].text) as double) end as promedio_anual,
         edition, file_id
  from m
)
select fecha, anio, mes, nombre_mes, variacion, promedio_anual from r
qualify (edition, file_id) = min((edition, file_id)) over (partition by anio, mes, variacion, promedio_anual)
"""

CPI_REGIONAL_SQL = r"""
with f as (
  select file_id, edition, regexp_extract(coalesce(member, path), '([^/]*)$', 1) as name from landed_files
  where contains(path, '/inflacion/') and regexp_matches(coalesce(member, path), 'SERIES_IPC[^/]*$')
), g as (
  select s.*, f.edition, f.name from sheet_rows s join f using (file_id)
  where regexp_matches(s.sheet, '^\d+\. ')
    and not (contains(lower(s.sheet), 'contenido') or contains(lower(s.sheet), 'esmeraldas')
             or contains(lower(s.sheet), 'machala') or contains(lower(s.sheet), 'sto. domingo')
             or contains(lower(s.sheet), 'sto domingo'))
), hc as (
  select file_id, sheet_idx, unnest(cells) as c, generate_subscripts(cells, 1) - 1 as pos from g where row_idx = 4
), h as (
  select file_id, sheet_idx, pos, trim(c.text) as periodo,
         lower(regexp_extract(trim(c.text), '^([A-Za-z]+)\.?-(\d{2})$', 1)) as w,
         cast(regexp_extract(trim(c.text), '^([A-Za-z]+)\.?-(\d{2})$', 2) as int) as yy
  from hc where pos >= 3 and c is not null and trim(c.text) <> ''
    and regexp_full_match(trim(c.text), '[A-Za-z]+\.?-\d{2}')
), p as (
  select file_id, sheet_idx, pos, periodo,
         case when yy <= 30 then 2000 + yy else 1900 + yy end as anio,
         case when w = 'sept' then 9 else
           list_position(['ene','feb','mar','abr','may','jun','jul','ago','sep','oct','nov','dic'], substr(w, 1, 3)) end as mes
  from h
), b as (
  select g.*, nullif(trim(cells[1].text), '') as nivel, nullif(trim(cells[2].text), '') as cod_ccif,
         nullif(trim(cells[3].text), '') as descripcion
  from g where row_idx > 4
), r as (
  select make_date(p.anio, p.mes, 1) as fecha, p.anio, p.mes, p.periodo,
         trim(regexp_replace(b.sheet, '^\d+\.\s*', '')) as rg, b.nivel, b.cod_ccif, b.descripcion,
         case when regexp_full_match(trim(b.cells[p.pos + 1].text), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              then cast(trim(b.cells[p.pos + 1].text) as double) end as variacion,
         case when contains(b.name, 'emp') then 'Si' else 'No' end as es_empalmada, b.edition, b.file_id
  from b join p using (file_id, sheet_idx)
  where b.nivel is not null and b.cod_ccif is not null and p.mes is not null and p.mes > 0
), t as (
  select r.*, case when rg = upper(rg) and rg <> lower(rg)
    then array_to_string(list_transform(regexp_extract_all(lower(rg), '(\p{L}+|\P{L}+)'),
         lambda x: upper(substr(x, 1, 1)) || substr(x, 2)), '') else rg end as region
  from r
)
select fecha, anio, mes, periodo, region, nivel, cod_ccif, descripcion, variacion, es_empalmada from t
qualify (edition, file_id) = min((edition, file_id))
  over (partition by fecha, region, cod_ccif, es_empalmada, variacion)
"""


# Headline indicator columns: header text (``*`` marks removed, lower case) and the field it fills.
INDICATOR_COLUMNS = [
    ("general", "general"),
    ("alimentos", "alimentos"),
    ("no alimentos", "no_alimentos"),
    ("productos transables", "prod_transables"),
    ("productos no transables", "prod_no_transables"),
    ("productos con iva", "prod_con_iva"),
    ("productos sin iva", "prod_sin_iva"),
    ("bienes", "bienes"),
    ("servicios", "servicios"),
]
INDICATOR_FIELDS = [f for _, f in INDICATOR_COLUMNS]
INDICATORS_SCHEMA = StructType(
    [
        StructField("tabla", StringType()),
        StructField("fecha", DateType()),
        StructField("anio", IntegerType()),
        StructField("mes", IntegerType()),
        *[StructField(f, DoubleType()) for f in INDICATOR_FIELDS],
    ]
)
CONTRIBUTIONS_SCHEMA = StructType(
    [
        StructField("tabla", StringType()),
        StructField("fecha", DateType()),
        StructField("anio", IntegerType()),
        StructField("mes", IntegerType()),
        StructField("periodo", StringType()),
        StructField("nivel", StringType()),
        StructField("cod_ccif", StringType()),
        StructField("descripcion", StringType()),
        StructField("ponderacion", DoubleType()),
        StructField("incidencia", DoubleType()),
    ]
)


def _monthly_or_annual(sheet: Column, monthly_mark: str, annual_mark: str) -> Column:
    s = F.upper(sheet)
    return F.when(s.contains(monthly_mark), F.lit("mensual")).when(s.contains(annual_mark), F.lit("anual"))


def indicator_rows(g: DataFrame) -> DataFrame:
    """Dated rows under the ``Mes`` header, read until the first empty row; one row per month."""
    g = g.withColumn("tabla", _monthly_or_annual(F.col("sheet"), "VARIA.MENSUAL", "VARIA.ANUAL")).filter(
        F.col("tabla").isNotNull()
    )
    header = g.filter(F.lower(strip(grid.text(0))) == "mes").groupBy(*grid.SHEET).agg(
        F.min_by("cells", "row_idx").alias("header"), F.min("row_idx").alias("header_row")
    )
    keys = F.transform(F.col("header"), lambda c: strip(F.regexp_replace(F.lower(c["text"]), r"\*+", "")))
    bound = header.select(
        *grid.SHEET, "header_row",
        *[F.array_max(F.transform(keys, _at_label(label))).alias(f"__{f}") for label, f in INDICATOR_COLUMNS],
    )
    body = g.join(bound, grid.SHEET).filter(F.col("row_idx") > F.col("header_row"))
    # The body ends at the first empty row: a row missing from the grid or with an empty first cell.
    order = Window.partitionBy(*grid.SHEET).orderBy("row_idx")
    previous = F.coalesce(F.lag("row_idx").over(order), F.col("header_row"))
    marked = body.withColumn(
        "__end", F.when(grid.label(0).isNull(), F.col("row_idx")).when(
            F.col("row_idx") > previous + 1, previous + 1
        )
    )
    end = marked.groupBy(*grid.SHEET).agg(F.min("__end").alias("end_row"))
    kept = marked.join(end, grid.SHEET).filter(
        (F.col("end_row").isNull() | (F.col("row_idx") < F.col("end_row"))) & (grid.kind(0) == "date")
    )
    day = F.to_date(F.substring(grid.text(0), 1, 10))
    rows = kept.select(
        "load_order", "tabla",
        F.trunc(day, "month").alias("fecha"),
        F.year(day).alias("anio"),
        F.month(day).alias("mes"),
        *[
            F.when(F.col(f"__{f}").isNotNull(), grid.numeric_value(F.get(F.col("cells"), F.col(f"__{f}")))).alias(f)
            for f in INDICATOR_FIELDS
        ],
    )
    first = keep_first_source(rows, ["tabla", "anio", "mes", *INDICATOR_FIELDS])
    return first.select(*INDICATORS_SCHEMA.fieldNames())


def _at_label(label: str):
    return lambda k, i: F.when((i > 0) & (k == label), i)


def cpi_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The nine headline price-change indicators, monthly and annual tables, loaded into a fresh table."""
    files = F.col("path").contains(PRICES_PATH) & F.lower(F.coalesce(F.col("member"), F.col("path"))).rlike(
        r"ipc_indicadores_descriptivos[^/]*$"
    )
    g = grid.sheets(spark, root, files, source=landed.REPORTS)
    target = fresh_folder(spark, "inflacion_ecuador_indicadores_variacion")
    return append_new_rows(spark, indicator_rows(g), target, INDICATORS_SCHEMA, partition_by=["tabla"])


def contribution_rows(g: DataFrame) -> DataFrame:
    """One row per division row and period column (from column 4), NULL contributions kept."""
    g = g.withColumn("tabla", _monthly_or_annual(F.col("sheet"), "INCID. MENSUAL", "INCID. ANUAL")).filter(
        F.col("tabla").isNotNull()
    )
    header = grid.header_labels(g, HEADER_ROW, start_col=4)
    year, month = month_dash_yy(F.col("header"), longer_names=True)
    periods = header.select(
        *grid.SHEET, "pos", F.col("header").alias("periodo"), year.alias("anio"), month.alias("mes")
    ).filter(F.col("anio").isNotNull())
    body = g.filter(F.col("row_idx") > HEADER_ROW).select(
        *grid.SHEET, "load_order", "tabla", "cells",
        grid.label(0).alias("nivel"), grid.numeric_value(grid.cell(1)).alias("ponderacion"),
        grid.label(2).alias("cod_ccif"), grid.label(3).alias("descripcion"),
    ).filter(F.col("nivel").isNotNull() & F.col("cod_ccif").isNotNull() & F.col("descripcion").isNotNull())
    rows = body.join(periods, grid.SHEET).select(
        "load_order", "tabla",
        first_day(F.col("anio"), F.col("mes")).alias("fecha"),
        "anio", "mes", "periodo", "nivel", "cod_ccif", "descripcion", "ponderacion",
        grid.numeric_value(F.get(F.col("cells"), F.col("pos"))).alias("incidencia"),
    )
    first = keep_first_source(rows, ["tabla", "anio", "mes", "cod_ccif", "incidencia"])
    return first.select(*CONTRIBUTIONS_SCHEMA.fieldNames())


def cpi_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Price-change contributions by division code and month, monthly and annual, into a fresh table."""
    files = F.col("path").contains(PRICES_PATH) & F.lower(F.coalesce(F.col("member"), F.col("path"))).rlike(
        r"ipc_incid_nac_div[^/]*$"
    )
    g = grid.sheets(spark, root, files, source=landed.REPORTS)
    target = fresh_folder(spark, "inflacion_ecuador_series_incidencias")
    return append_new_rows(spark, contribution_rows(g), target, CONTRIBUTIONS_SCHEMA, partition_by=["tabla"])
