"""Cooperative report workbooks: loan-portfolio, credit-volume and deposit bases, and credit cards.

Each workbook of a cooperative report archive holds a base sheet with one header row and one row per
record. The job picks the sheet by name (``Base_colocaciones``, ``Base_vcredito`` or ``Base_captaciones``, else a sheet
named like it or like a base, else the first), binds header labels in either spelling generation (compared as upper-case
letters and digits only), and routes by file name: ``Mut`` workbooks go to the whole-system table,
``S1``..``S3`` workbooks to the per-segment table with their segment. Card workbooks are read
sheet by sheet, each sheet routed to the table with or without payment method by its name. Rows equal in every field
collapse to one, which an aggregate with a map-side combine does without a window over rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from cuadrante.functions import dates, numbers
from cuadrante.functions.text import compact_key, empty_to_null
from cuadrante.session import fresh_folder
from cuadrante.sinks.append import append_new_rows
from cuadrante.sources import grid, landed

MUT_TABLE = "mutualistas_colocaciones"
SEGMENT_TABLE = "mutualistas_colocaciones_sectores"
BASE_SHEET = "base_colocaciones"

# Fields of the loan-portfolio base and their header spellings (letters and digits only), tried in order.
LOAN_LABELS = {
    "fecha_corte": ["FECHADECORTE", "FECHACORTE"],
    "cartera_por_vencer": ["CARTERAPORVENCER"],
    "cartera_no_devenga": ["CARTERAQUENODEVENGAINTERESES", "CARTERAQUENODEVENGANINTERESES"],
    "cartera_vencida": ["CARTERAVENCIDA"],
    "cartera_total": ["CARTERATOTAL"],
    "num_operaciones": ["NUMEROOPERACIONES"],
    "num_sujetos_credito": ["NUMEROSUJETOSCREDITO"],
    "region": ["REGION"],
    "provincia": ["PROVINCIA"],
    "canton": ["CANTON"],
    "subtipo_credito": ["SUBTIPODECREDITO"],
    "origen_operacion": ["ORIGENOPERACION"],
    "linea_credito": ["LINEACREDITO"],
    "estado_operacion": ["ESTADOOPERACION"],
    "clase_credito": ["CLASEDECREDITO"],
    "actividad_economica": ["ACTIVIDADECONOMICA"],
    "ruc": ["RUC"],
    "razon_social": ["RAZONSOCIAL", "RAZONSOCIAL2"],
}
AMOUNTS = ["cartera_por_vencer", "cartera_no_devenga", "cartera_vencida", "cartera_total"]
COUNTS = ["num_operaciones", "num_sujetos_credito"]
TEXTS = ["region", "provincia", "canton", "subtipo_credito", "origen_operacion", "linea_credito",
         "estado_operacion", "clase_credito", "actividad_economica", "ruc", "razon_social"]
LOANS_SCHEMA = StructType(
    [StructField("tabla", StringType()), StructField("anio", IntegerType()), StructField("sector", IntegerType())]
    + [StructField(c, DoubleType()) for c in AMOUNTS]
    + [StructField(c, IntegerType()) for c in COUNTS]
    + [StructField("fecha_corte", DateType())]
    + [StructField(c, StringType()) for c in TEXTS]
)


# Fields of the credit-volume base and their header spellings, tried in order.
VOLUME_LABELS = {
    "fecha_corte": ["FECHACORTE"],
    "num_ruc": ["NUMRUC"],
    "razon_social": ["RAZONSOCIAL"],
    "segmento": ["SEGMENTO"],
    "region": ["REGION"],
    "provincia": ["PROVINCIA"],
    "canton": ["CANTON"],
    "tipo_credito_gral": ["TIPODECREDITOGENERAL", "TIPODECRDITOGENERAL"],
    "estado_operacion": ["ESTADOOPERACION"],
    "actividad_economica": ["ACTIVIDADECONOMICA"],
    "destino_financiero": ["DESTINOFINANCIERO"],
    "tipo_operacion": ["TIPOOPERACION", "TIPOOPERACIN"],
    "val_operacion": ["VALOPERACION"],
    "sujetos_credito": ["SUJETOSDECREDITO"],
    "operaciones": ["OPERACIONES"],
}
VOLUME_TEXTS = ["num_ruc", "razon_social", "segmento", "region", "provincia", "canton", "tipo_credito_gral",
                "estado_operacion", "actividad_economica", "destino_financiero", "tipo_operacion"]
VOLUME_SCHEMA = StructType(
    [StructField("tabla", StringType()), StructField("anio", IntegerType()), StructField("sector", IntegerType()),
     StructField("fecha_corte", DateType())]
    + [StructField(c, StringType()) for c in VOLUME_TEXTS]
    + [StructField("val_operacion", DoubleType()), StructField("sujetos_credito", IntegerType()),
       StructField("operaciones", IntegerType())]
)


@dataclass(frozen=True)
class ReportLayout:
    """One cooperative report feed: its archives, base sheet, tables, header spellings and field types."""

    path_part: str
    excluded: tuple
    base_sheet: str
    tables: tuple
    labels: dict
    amounts: list
    counts: list
    texts: list
    schema: StructType
    iso_dates_only: bool = False
    min_year: int | None = None


LOANS_LAYOUT = ReportLayout(
    "colocaciones", ("bruto", "volumen"), BASE_SHEET, (MUT_TABLE, SEGMENT_TABLE), LOAN_LABELS, AMOUNTS, COUNTS,
    TEXTS, LOANS_SCHEMA,
)
VOLUME_LAYOUT = ReportLayout(
    "volumen", ("bruto",), "base_vcredito",
    ("mutualistas_colocaciones_volumen_credito", "mutualistas_colocaciones_volumen_credito_sectores"),
    VOLUME_LABELS, ["val_operacion"], ["sujetos_credito", "operaciones"], VOLUME_TEXTS, VOLUME_SCHEMA,
)


# Fields of the deposit base and their header spellings, tried in order.
DEPOSIT_LABELS = {
    "fecha_corte": ["FECHADECORTE"],
    "saldo": ["SALDO"],
    "num_clientes": ["NUMERODECLIENTES"],
    "num_cuentas": ["NUMERODECUENTAS"],
    "region": ["REGION"],
    "provincia": ["PROVINCIA"],
    "canton": ["CANTON"],
    "tipo_deposito": ["TIPODEDEPOSITO"],
    "estado_operacion": ["ESTADOOPERACION"],
    "ruc": ["RUC"],
    "razon_social": ["RAZONSOCIAL"],
}
DEPOSIT_TEXTS = ["region", "provincia", "canton", "tipo_deposito", "estado_operacion", "ruc", "razon_social"]
DEPOSITS_SCHEMA = StructType(
    [StructField("tabla", StringType()), StructField("anio", IntegerType()), StructField("sector", IntegerType()),
     StructField("saldo", DoubleType()), StructField("num_clientes", IntegerType()),
     StructField("num_cuentas", IntegerType()), StructField("fecha_corte", DateType())]
    + [StructField(c, StringType()) for c in DEPOSIT_TEXTS]
)
DEPOSITS_LAYOUT = ReportLayout(
    "captaciones", ("bruto",), "base_captaciones", ("mutualistas_captaciones", "mutualistas_captaciones_sectores"),
    DEPOSIT_LABELS, ["saldo"], ["num_clientes", "num_cuentas"], DEPOSIT_TEXTS, DEPOSITS_SCHEMA,
    iso_dates_only=True, min_year=2017,
)


def segment(name: Column) -> Column:
    """The segment 1..3 a file name carries: a part ``S1``..``S3``, or those letters at its end."""
    marks = {f"S{n}": n for n in (1, 2, 3)}
    parts = F.split(F.upper(name), r"[^A-Z0-9]+")
    stem = F.element_at(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(1))), -1)
    own = F.get(F.filter(parts, lambda part: part.isin(*marks)), 0)
    mark = F.coalesce(own, F.right(stem, F.lit(2)))
    return F.coalesce(*(F.when(mark == text, n) for text, n in marks.items()))


def report_workbooks(spark: SparkSession, root: str, layout: ReportLayout) -> DataFrame:
    """Grid rows of the layout's report workbooks, routed by file name to its two tables."""
    name = F.coalesce(F.col("member"), F.col("path"))
    files = F.col("path").contains("/mutualistas/") & F.col("path").contains(layout.path_part) & F.lower(name).rlike(
        r"\.xls[xm]$"
    )
    for word in layout.excluded:
        files = files & ~F.col("path").contains(word)
    if layout.min_year is not None:
        folder_year = F.regexp_extract(name, r"(?:^|/)(\d{4})/[^/]*$", 1)
        files = files & ((folder_year == "") | (folder_year.cast("int") >= layout.min_year))
    g = grid.sheets(spark, root, files, source=landed.REPORTS)
    mut = F.col("name").rlike("(?i)mut")
    whole, per_segment = layout.tables
    return g.withColumn(
        "tabla", F.when(mut, F.lit(whole)).when(segment(F.col("name")).isNotNull(), F.lit(per_segment))
    ).withColumn("sector", F.when(~mut, segment(F.col("name")))).filter(F.col("tabla").isNotNull())


def chosen_sheet(g: DataFrame, base: str) -> DataFrame:
    """Per workbook: the sheet named ``base``, else one whose name holds its last word or ``base``, else the first."""
    low = F.lower(F.col("sheet"))
    word = base.split("_")[-1]
    rank = F.when(low == base, 0).when(low.contains(word) | low.contains("base"), 1).otherwise(2)
    sheets = g.select("file_id", "sheet_idx", rank.alias("rank")).distinct()
    return sheets.groupBy("file_id").agg(F.min_by("sheet_idx", F.struct("rank", "sheet_idx")).alias("sheet_idx"))


def _cell_number(c: Column) -> Column:
    return F.when(c["kind"] == "number", numbers.plain(c["text"])).otherwise(numbers.comma_thousands(c["text"]))


def _cell_date(c: Column, iso_only: bool = False) -> Column:
    if iso_only:
        return F.when(c["kind"].isin("date", "text"), dates.iso_prefix(c["text"]))
    return F.coalesce(
        F.when(c["kind"] == "date", dates.iso_prefix(c["text"])),
        F.when(c["kind"] == "number", dates.from_serial(numbers.plain(c["text"]))),
        F.when(c["kind"] == "text", dates.mixed(c["text"])),
    )


def base_rows(g: DataFrame, labels: dict, base: str | None, keep: tuple = ("tabla", "sector")) -> DataFrame:
    """Rows of each workbook's base sheet (every sheet when ``base`` is None), bound by its first row's labels."""
    if base is not None:
        g = g.join(chosen_sheet(g, base), grid.SHEET, "left_semi")
    first = g.groupBy(*grid.SHEET).agg(F.min_by("cells", "row_idx").alias("header"), F.min("row_idx").alias("header_row"))
    keys = F.transform(F.col("header"), lambda c: compact_key(c["text"]))
    rev = F.reverse(keys)

    def position(spellings):
        found = [F.array_position(rev, F.lit(s)) for s in spellings]
        p = F.coalesce(*[F.when(x > 0, x) for x in found])
        return F.when(p.isNotNull(), F.size(keys) - p)

    bound = first.select(*grid.SHEET, "header_row", *[position(s).alias(f"__{f}") for f, s in labels.items()])
    body = g.join(bound, grid.SHEET).filter(F.col("row_idx") > F.col("header_row"))

    def at(f: str) -> Column:
        return F.when(F.col(f"__{f}").isNotNull(), F.get(F.col("cells"), F.col(f"__{f}")))

    return body.select(*keep, *[at(f).alias(f) for f in labels])


def report_rows(g: DataFrame, layout: ReportLayout) -> DataFrame:
    """Typed rows of every base sheet with a valid cut-off date, rows equal in every field collapsed."""
    rows = base_rows(g, layout.labels, layout.base_sheet)
    typed = rows.select(
        "tabla", "sector",
        *[_cell_number(F.col(c)).alias(c) for c in layout.amounts],
        *[numbers.truncate_int(_cell_number(F.col(c))).cast("int").alias(c) for c in layout.counts],
        _cell_date(F.col("fecha_corte"), layout.iso_dates_only).alias("fecha_corte"),
        *[empty_to_null(F.col(c)["text"]).alias(c) for c in layout.texts],
    ).filter(F.col("fecha_corte").isNotNull())
    out = typed.withColumn("anio", F.year("fecha_corte"))
    return out.select(*layout.schema.fieldNames()).dropDuplicates()


def _job(layout: ReportLayout, folder: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        g = report_workbooks(spark, root, layout)
        target = fresh_folder(spark, folder)
        return append_new_rows(spark, report_rows(g, layout), target, layout.schema, partition_by=["tabla"])

    return job


coop_loans = _job(LOANS_LAYOUT, "mutualistas_colocaciones")
coop_credit_volume = _job(VOLUME_LAYOUT, "mutualistas_colocaciones_volumen_credito")
coop_deposits = _job(DEPOSITS_LAYOUT, "mutualistas_captaciones")
coop_loans.__doc__ = "Cooperative loan portfolio from the report workbooks, whole-system and per-segment tables."
coop_credit_volume.__doc__ = "Cooperative credit volume from the report workbooks, whole-system and per-segment tables."
coop_deposits.__doc__ = "Cooperative deposits from the report workbooks, whole-system and per-segment tables."


CARDS_WITH_METHOD = "mutualistas_colocaciones_tarjetas_con_forma_pago"
CARDS_WITHOUT_METHOD = "mutualistas_colocaciones_tarjetas_sin_forma_pago"
# Card fields and their header spellings; each table reads the fields it has.
CARD_LABELS = {
    "fecha": ["FECHA"],
    "forma_pago": ["FORMAPAGO"],
    "sexo": ["SEXO"],
    "instruccion": ["INSTRUCCION"],
    "rango_edad": ["RANGOEDAD"],
    "num_tarjetahabientes": ["NUMEROTARJETAHABIENTES"],
    "num_tarjetas": ["NUMEROTARJETAS"],
    "capital_por_vencer": ["CAPITALPORVENCER"],
    "capital_vencido": ["CAPITALVENCIDO"],
    "capital_no_devenga": ["CAPITALNODEVENGAINTERESES"],
    "capital_consumo": ["CAPITALCONSUMO"],
}
CARD_AMOUNTS = ["capital_por_vencer", "capital_vencido", "capital_no_devenga", "capital_consumo"]
CARDS_SCHEMA = StructType(
    [StructField("tabla", StringType()), StructField("anio", IntegerType()), StructField("fecha", DateType()),
     StructField("forma_pago", StringType()), StructField("sexo", StringType()),
     StructField("instruccion", StringType()), StructField("rango_edad", StringType()),
     StructField("num_tarjetahabientes", IntegerType()), StructField("num_tarjetas", IntegerType())]
    + [StructField(c, DoubleType()) for c in CARD_AMOUNTS]
)


def card_table(sheet: Column, name: Column) -> Column:
    """``sin`` in the sheet name, else ``con`` there, else ``sin`` in the file name decides the table."""
    low, file_low = F.lower(sheet), F.lower(name)
    without = F.when(low.contains("sin"), True).when(low.contains("con"), False).otherwise(file_low.contains("sin"))
    return F.when(without, F.lit(CARDS_WITHOUT_METHOD)).otherwise(F.lit(CARDS_WITH_METHOD))


def _european(c: Column) -> Column:
    return F.when(c["kind"] == "number", numbers.plain(c["text"])).otherwise(numbers.european(c["text"]))


def card_rows(g: DataFrame) -> DataFrame:
    """Every sheet of the card workbooks, routed per sheet; rows equal in every field collapse."""
    g = g.withColumn("tabla", card_table(F.col("sheet"), F.col("name")))
    rows = base_rows(g, CARD_LABELS, None, keep=("tabla",))
    with_method = F.col("tabla") == CARDS_WITH_METHOD
    typed = rows.select(
        "tabla",
        _cell_date(F.col("fecha")).alias("fecha"),
        F.when(with_method, empty_to_null(F.col("forma_pago")["text"])).alias("forma_pago"),
        *[empty_to_null(F.col(c)["text"]).alias(c) for c in ["sexo", "instruccion", "rango_edad"]],
        *[F.when(~with_method, numbers.truncate_int(_cell_number(F.col(c))).cast("int")).alias(c)
          for c in ["num_tarjetahabientes", "num_tarjetas"]],
        *[_european(F.col(c)).alias(c) for c in CARD_AMOUNTS],
    ).filter(F.col("fecha").isNotNull())
    return typed.withColumn("anio", F.year("fecha")).select(*CARDS_SCHEMA.fieldNames()).dropDuplicates()


def coop_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cooperative credit cards, with and without payment method, routed by sheet or file name."""
    name = F.coalesce(F.col("member"), F.col("path"))
    files = F.col("path").contains("/mutualistas/") & F.lower(F.col("path")).contains("tarjeta") & F.lower(
        name
    ).rlike(r"\.xls[xm]$")
    g = grid.sheets(spark, root, files, source=landed.REPORTS)
    target = fresh_folder(spark, "mutualistas_colocaciones_tarjetas")
    return append_new_rows(spark, card_rows(g), target, CARDS_SCHEMA, partition_by=["tabla"])
