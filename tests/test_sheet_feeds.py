"""Workbook feeds on small sheets built here, including odd rows: titles, blanks, totals, footers."""

from __future__ import annotations

import datetime

from cuadrante.plans import  prices
from cuadrante.sources import landed

from .landing import Landing

D = datetime.date


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cpi_regional_periods_and_first_file(spark):
    sheet = {
        4: ["Nivel", "Cód. CCIF", "Descripción", "dic-99", "sept-15", "marzo-05", "n.d."],
        5: ["División", "01", "Alimentos", 0.4, None, 1.5, 9],
        6: ["Fuente"],
    }
    root = (
        Landing()
        .workbook(1, "landing/inflacion/SERIES_IPC_emp_2020.xlsx", "2020-01-01",
                  {"2. REGION SIERRA": sheet, "3. Machala": sheet})
        .workbook(2, "landing/inflacion/SERIES_IPC_emp_2021.xlsx", "2021-01-01", {"2. REGION SIERRA": sheet})
        .write(spark)
    )
    got = _rows(prices.cpi_regional(spark, root), "fecha", "region", "cod_ccif", "variacion", "es_empalmada")
    assert got == [
        (D(1999, 12, 1), "Region Sierra", "01", 0.4, "Si"),
        (D(2005, 3, 1), "Region Sierra", "01", 1.5, "Si"),
        (D(2015, 9, 1), "Region Sierra", "01", None, "Si"),
    ]


REPORT = {
    0: ["Title"],
    1: ["ENTIDAD", "REGION", "PROVINCIA", "CANTON", "TIPO DE DEPOSITO", "d:2020-01-31", "d:2020-02-29"],
    2: ["Banco A", "Sierra", "Azuay", "Cuenca", "Depositos de ahorro", 10, 11],
    3: [None, None, None, None, "Depositos a plazo", 5, None],
    4: [None, None, "Total Azuay", None, None, 15, 11],
}
TABULAR = {
    0: ["FECHA", "ENTIDAD", "REGION", "PROVINCIA", "CANTON", "CUENTA", "TIPO DE DEPOSITO",
        "NUMERO DE CUENTAS", "NUMERO DE CLIENTES", "SALDO"],
    1: ["1/31/2020", "Banco A", "Sierra", "Azuay", "Cuenca", "2101", "Depositos de ahorro", 1, 4, 100.5],
    2: ["d:2020-01-31", "Banco A", "Sierra", "Azuay", "Cuenca", "2102", "Depósitos de  ahorro", 2, 6, 200.0],
}


def test_cpi_indicators_read_dated_rows_until_the_first_empty_row(spark):
    monthly = {
        0: ["Indicadores descriptivos"],
        2: ["Mes", "General*", "Alimentos", "No alimentos", "Productos transables", "Productos no transables",
            "Productos con IVA", "Productos sin IVA", "Bienes", "Servicios**"],
        3: ["d:2024-01-31", 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9],
        4: ["Total", 9, 9, 9, 9, 9, 9, 9, 9, 9],
        5: ["d:2024-02-29", 1.1, None, "n.d.", 1.4, 1.5, 1.6, 1.7, 1.8, 1.9],
        7: ["d:2024-03-31", 2.1, 2.2, 2.3, 2.4, 2.5, 2.6, 2.7, 2.8, 2.9],
    }
    annual = {2: ["Mes", "General"], 3: ["d:2024-01-31", 3.5], 4: [None, 1.0], 5: ["d:2024-02-29", 3.6]}
    root = Landing().workbook(1, "landing/inflacion/ipc_indicadores_descriptivos_2024_03.xlsx", "2024-04-01",
                              {"VARIA.MENSUAL": monthly, "VARIA.ANUAL": annual}).write(spark, landed.REPORTS)
    got = _rows(prices.cpi_indicators(spark, root), "tabla", "fecha", "general", "no_alimentos", "servicios")
    assert got == [
        ("anual", D(2024, 1, 1), 3.5, None, None),
        ("mensual", D(2024, 1, 1), 0.1, 0.3, 0.9),
        ("mensual", D(2024, 2, 1), 1.1, None, 1.9),
    ]


def test_cpi_contributions_periods_across_and_first_file(spark):
    sheet = {
        4: ["Nivel", "Ponderación", "Cód. CCIF", "Descripción", "ene-24", "febrero-24", "total"],
        5: ["División", 0.22, "01", "Alimentos", 0.05, None, 7],
        6: ["División", 0.04, "02", None, 0.01, 0.02, 7],
        7: ["Fuente: índice de precios"],
    }
    root = (
        Landing()
        .workbook(1, "landing/inflacion/ipc_incid_nac_div_2024_02.xlsx", "2024-03-01", {"INCID. MENSUAL": sheet})
        .workbook(2, "landing/inflacion/ipc_incid_nac_div_2024_03.xlsx", "2024-04-01", {"INCID. MENSUAL": sheet})
        .write(spark, landed.REPORTS)
    )
    got = _rows(prices.cpi_contributions(spark, root), "tabla", "fecha", "periodo", "cod_ccif", "ponderacion",
                "incidencia")
    assert got == [
        ("mensual", D(2024, 1, 1), "ene-24", "01", 0.22, 0.05),
        ("mensual", D(2024, 2, 1), "febrero-24", "01", 0.22, None),
    ]
