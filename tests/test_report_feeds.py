"""Feeds over the report collection and the tables built from several feeds, on rows made up for the tests."""

from __future__ import annotations

import datetime
import glob

from cuadrante.plans import  links, prices, sales
from cuadrante.sources import landed

from .landing import Landing


def text_files(spark, files: dict[int, tuple[str, str | None, str, list[str]]]) -> str:
    """A folder with the report collection of ``files``: id -> (path, member, edition, lines)."""
    landing = Landing()
    landing.files = [
        (fid, path, member, "u", datetime.date.fromisoformat(edition), 10, datetime.datetime(2024, 1, 1), None)
        for fid, (path, member, edition, _) in files.items()
    ]
    root = landing.write(spark, landed.REPORTS)
    rows = [(fid, n, bytearray(x.encode("latin-1"))) for fid, f in files.items() for n, x in enumerate(f[3])]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, raw binary")
    lines.write.parquet(f"{root}/report_lines.parquet")
    return root


def test_annual_price_history_takes_the_first_annual_sheet(spark, tmp_path):
    months = [None, "ENERO", " febrero ", None]
    sheet = {4: months, 6: ["2001", 1.5, "n.d."] + [None] * 10 + [7.0], 7: ["1850", 1.0], 8: ["Fuente", 1.0]}
    root = (
        Landing()
        .workbook(1, "x/inflacion/2020/SERIE HISTORICA IPC_01_2020.xls", "2020-02-01",
                  {"VARIACION MENSUAL": sheet, "2. VARIACIÓN ANUAL": sheet, "VARIACIÓN ANUAL vieja": {6: ["1999", 1.0]}})
        .workbook(2, "x/inflacion/2020/SERIE HISTORICA IPC_02_2020.xls", "2020-03-01",
                  {"VARIACIÓN ANUAL": {4: months, 6: ["2001", 1.6, None] + [None] * 10 + [7.0]}})
        .write(spark, landed.REPORTS)
    )
    for _ in range(2):
        rows = prices.load_annual_history(spark, root, str(tmp_path / "history")).orderBy("mes", "variacion").collect()
        assert len(rows) == 13 and {r["promedio_anual"] for r in rows} == {7.0}
        assert [(r["mes"], r["nombre_mes"], r["variacion"]) for r in rows[:4]] == [
            (1, "Enero", 1.5), (1, "Enero", 1.6), (2, "Febrero", None), (3, "Mes3", None)
        ]


def test_newest_edition_of_each_publication(spark):
    names = ["IPC_2023_12.xlsx", "ipc_2024_q3.xlsx", "IPC-2024.xlsx", "ipc_2024_07.xlsx", "ipc_2024_7.xlsx", "otros.zip"]
    page = "".join(f'<a href="/d/{n}">x</a>' for n in names)
    found = links.newest_editions(links.download_links(spark.createDataFrame([("https://a.example/p", page)], "url string, html string")))
    assert list(map(tuple, found.collect())) == [("ipc", 2024, 7, "ipc_2024_07.xlsx", "https://a.example/d/ipc_2024_07.xlsx")]


def test_sales_measures_side_by_side(spark):
    rows = [("vnl0_101", "A", "Agro", 2020, 1.0), ("vnl0_101", "A", "Agro", 2020, 2.0), ("ingresos_101", "A", "Agro", 2020, None),
            ("honorarios_103", "B", None, 2020, None)]
    wide = sales.measures_by_year_activity(
        spark.createDataFrame(rows, "tabla string, codigo_ciiu string, descripcion string, anio int, valor double")
    )
    assert list(map(tuple, wide.collect())) == [(2020, "A", "Agro", None, None, 3.0, None, None, None)]
