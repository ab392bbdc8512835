"""Credit-volume detail on two members built here, one per header generation, with odd lines."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from cuadrante.sources import landed

LINES_SCHEMA = StructType(
    [StructField("file_id", LongType()), StructField("line_no", LongType()), StructField("raw", BinaryType())]
)
OLD_HEADER = ["FECHADECORTE", "TIPOOPERACION", "SEGMENTO", "PROVINCIA", "TIPODECREDITO",
              "NRO.SUJETOSCREDITO", "NROOPERACIONES", "MONTOCONCEDIDOUSD"]
NEW_HEADER = ["FECHA DE CORTE", "TIPO OPERACION", "SEGMENTO", "PROVINCIA", "TIPO DE CRÉDITO",
              "NRO SUJETOS CREDITO", "NRO OPERACIONES", "MONTO CONCEDIDO USD", "CODIGO DPA"]


def test_coop_loan_reports_route_by_file_name(spark):
    from cuadrante.plans import coop_reports

    from .landing import Landing

    mut = {
        "Resumen": {0: ["Resumen"], 1: ["Total", 1]},
        "Base_colocaciones": {
            0: ["FECHA DE CORTE", "CARTERA POR VENCER", "CARTERA TOTAL", "NUMERO OPERACIONES", "PROVINCIA",
                "RAZON SOCIAL"],
            1: ["d:2023-01-31", 100.5, 120, 3, "AZUAY", "MUTUALISTA A"],
            2: ["d:2023-01-31", 100.5, 120, 3, "AZUAY", "MUTUALISTA A"],
            3: ["31/2/2023", 1, 1, 1, "AZUAY", "MUTUALISTA A"],
        },
    }
    segment = {
        "Base Colocaciones": {
            0: ["FECHADECORTE", "CARTERAPORVENCER", "CARTERATOTAL", "NUMEROOPERACIONES", "PROVINCIA", "RAZONSOCIAL2"],
            1: [44957, "1,250.75", 1300, 2.0, "LOJA", "COOPERATIVA B"],
            2: ["28/2/2023", 10, 12, 1, "LOJA", "COOPERATIVA B"],
        },
    }
    root = (
        Landing()
        .workbook(1, "landing/mutualistas/colocaciones_2023/Colocaciones_Mut_2023.xlsx", "2023-03-01", mut)
        .workbook(2, "landing/mutualistas/colocaciones_2023/Colocaciones_S2_2023.xlsx", "2023-03-01", segment)
        .workbook(3, "landing/mutualistas/colocaciones_2023/Colocaciones_total.xlsx", "2023-03-01", segment)
        .write(spark, landed.REPORTS)
    )
    got = sorted(
        (r["tabla"], r["sector"], r["fecha_corte"], r["cartera_por_vencer"], r["cartera_total"], r["num_operaciones"],
         r["provincia"], r["razon_social"])
        for r in coop_reports.coop_loans(spark, root).collect()
    )
    assert got == [
        ("mutualistas_colocaciones", None, datetime.date(2023, 1, 31), 100.5, 120.0, 3, "AZUAY", "MUTUALISTA A"),
        ("mutualistas_colocaciones_sectores", 2, datetime.date(2023, 1, 31), 1250.75, 1300.0, 2, "LOJA",
         "COOPERATIVA B"),
        ("mutualistas_colocaciones_sectores", 2, datetime.date(2023, 2, 28), 10.0, 12.0, 1, "LOJA", "COOPERATIVA B"),
    ]


def test_coop_credit_volume_reports(spark):
    from cuadrante.plans import coop_reports

    from .landing import Landing

    base = {
        "Base_vcredito": {
            0: ["FECHA CORTE", "NUM RUC", "RAZON SOCIAL", "TIPO DE CRÉDITO GENERAL", "VAL OPERACION",
                "SUJETOS DE CREDITO", "OPERACIONES"],
            1: ["d:2024-03-31", "0190000001001", "MUTUALISTA A", "CONSUMO", 5000.5, 2, 3],
            2: ["fecha", None, None, None, None, None, None],
        }
    }
    root = (
        Landing()
        .workbook(1, "landing/mutualistas/volumen_2024/Volumen_Mut_2024.xlsm", "2024-04-10", base)
        .workbook(2, "landing/mutualistas/volumen_2024/Volumen S3.xlsm", "2024-04-10", base)
        .write(spark, landed.REPORTS)
    )
    got = sorted(
        (r["tabla"], r["sector"], r["fecha_corte"], r["num_ruc"], r["tipo_credito_gral"], r["val_operacion"],
         r["sujetos_credito"], r["operaciones"])
        for r in coop_reports.coop_credit_volume(spark, root).collect()
    )
    assert got == [
        ("mutualistas_colocaciones_volumen_credito", None, datetime.date(2024, 3, 31), "0190000001001", "CONSUMO",
         5000.5, 2, 3),
        ("mutualistas_colocaciones_volumen_credito_sectores", 3, datetime.date(2024, 3, 31), "0190000001001",
         "CONSUMO", 5000.5, 2, 3),
    ]


def test_coop_deposit_reports_iso_dates_and_start_year(spark):
    from cuadrante.plans import coop_reports

    from .landing import Landing

    base = {
        "Base_captaciones": {
            0: ["FECHA DE CORTE", "SALDO", "NUMERO DE CLIENTES", "NUMERO DE CUENTAS", "TIPO DE DEPOSITO",
                "ESTADO OPERACIÓN"],
            1: ["d:2019-06-30", 1500.25, 10, 12, "AHORRO", "ACTIVA"],
            2: ["2019-07-31 00:00:00", 10, 1, 1, "PLAZO", "ACTIVA"],
            3: ["31/8/2019", 10, 1, 1, "PLAZO", "ACTIVA"],
        }
    }
    root = (
        Landing()
        .workbook(1, "landing/mutualistas/captaciones_2019/2019/Captaciones_Mut.xlsx", "2019-09-01", base)
        .workbook(2, "landing/mutualistas/captaciones_2016/2016/Captaciones_Mut.xlsx", "2016-09-01", base)
        .write(spark, landed.REPORTS)
    )
    got = sorted(
        (r["tabla"], r["fecha_corte"], r["saldo"], r["num_clientes"], r["tipo_deposito"], r["estado_operacion"])
        for r in coop_reports.coop_deposits(spark, root).collect()
    )
    assert got == [
        ("mutualistas_captaciones", datetime.date(2019, 6, 30), 1500.25, 10, "AHORRO", "ACTIVA"),
        ("mutualistas_captaciones", datetime.date(2019, 7, 31), 10.0, 1, "PLAZO", "ACTIVA"),
    ]


def test_coop_cards_route_by_sheet_then_file_name(spark):
    from cuadrante.plans import coop_reports

    from .landing import Landing

    with_method = {0: ["FECHA", "FORMA PAGO", "SEXO", "CAPITAL POR VENCER"], 1: ["d:2024-01-31", "TOTAL", "F", "1.234,56"]}
    without = {0: ["FECHA", "SEXO", "NUMERO TARJETAS", "CAPITAL POR VENCER"], 1: ["d:2024-01-31", "M", 7, 10]}
    root = (
        Landing()
        .workbook(1, "landing/mutualistas/tarjetas_2024/Tarjetas_2024.xlsx", "2024-02-01",
                  {"Con forma de pago": with_method, "Sin forma de pago": without})
        .workbook(2, "landing/mutualistas/tarjetas_2024/Tarjetas_sin_2024.xlsx", "2024-02-01", {"Base": without})
        .write(spark, landed.REPORTS)
    )
    got = sorted(
        (r["tabla"], r["fecha"], r["forma_pago"], r["sexo"], r["num_tarjetas"], r["capital_por_vencer"])
        for r in coop_reports.coop_cards(spark, root).collect()
    )
    assert got == [
        ("mutualistas_colocaciones_tarjetas_con_forma_pago", datetime.date(2024, 1, 31), "TOTAL", "F", None, 1234.56),
        ("mutualistas_colocaciones_tarjetas_sin_forma_pago", datetime.date(2024, 1, 31), None, "M", 7, 10.0),
    ]
