"""Damaged archive members and workbooks, and a stream batch that stopped halfway."""

from __future__ import annotations

import io
import zipfile
from cuadrante.sources import archives, workbooks


def _zip(members: dict[str, bytes]) -> bytes:
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return held.getvalue()


def test_members_after_a_damaged_one_are_read(spark):
    # Deliberately corrupted for the test: the bytes of b.txt no longer match their checksum.
    content = _zip({"a.txt": b"one\ntwo\n", "b.txt": b"first\nBROKEN\n", "2019.zip": b"no archive", "c.txt": b"last\n"})
    files = spark.createDataFrame([("x.zip", content.replace(b"BROKEN", b"broken"))], "path string, content binary")
    got = archives.member_lines(files)
    lines = [(r["member"], r["line_no"], bytes(r["raw"])) for r in got.where("error IS NULL").collect()]
    assert sorted(lines) == [("a.txt", 0, b"one"), ("a.txt", 1, b"two"), ("c.txt", 0, b"last")]
    assert sorted(r["member"] for r in got.where("error IS NOT NULL").collect()) == ["2019.zip", "b.txt"]


def test_broken_workbook_gives_no_rows(spark):
    # Deliberately corrupted for the test: the second workbook's sheet ends inside a row.
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    book = f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>'
    links = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    )
    rows = "".join(f'<row r="{n}"><c r="A{n}"><v>{n}</v></c></row>' for n in (1, 2))
    sheet = f'<worksheet xmlns="{main}"><sheetData>{rows}</sheetData></worksheet>'
    made = lambda text: _zip(
        {"xl/workbook.xml": book.encode(), "xl/_rels/workbook.xml.rels": links.encode(), "xl/worksheets/sheet1.xml": text.encode()}
    )
    files = [("good.xlsx", made(sheet)), ("bad.xlsx", made(sheet[: sheet.rindex("<v>")]))]
    got = workbooks.scan_workbooks(spark.createDataFrame(files, "path string, content binary"))
    assert [r["path"] for r in workbooks.grid_rows(got).collect()] == ["good.xlsx"] * 2
    assert [r["path"] for r in workbooks.scan_problems(got).collect()] == ["bad.xlsx"]
