"""The workbook reader: first sheet, header binding, cell kinds and gaps."""

from __future__ import annotations

import io
import tracemalloc
import zipfile
from shrinkscope.sources.workbook import UNREADABLE, first_sheet_rows, parse_workbooks, workbook_lines

WORKBOOKS = "file_id long, file_name string, body binary"

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def tiny_workbook() -> bytes:
    # A made-up two-sheet workbook for the test: inline strings, a shared
    # string, numbers, a date-styled number, a boolean and a gap; the second
    # sheet must be ignored.
    sheet1 = (
        f'<worksheet xmlns="{MAIN}"><sheetData>'
        '<row r="1">' + "".join(
            f'<c r="{col}1" t="inlineStr"><is><t>{name}</t></is></c>'
            for col, name in zip("ABCDEFGHI", ["location", "sku", "product_name", "category",
                                              "expected_qty", "counted_qty", "unit_cost",
                                              "count_date", "Shelf"])
        ) + "</row>"
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="inlineStr"><is><t>S-1</t></is></c>'
        '<c r="C2" t="inlineStr"><is><t>Rump</t></is></c><c r="E2"><v>12</v></c>'
        '<c r="F2"><v>10.5</v></c><c r="G2"><v>9.75</v></c><c r="H2" s="1"><v>46023</v></c>'
        '<c r="I2" t="b"><v>1</v></c></row>'
        "</sheetData></worksheet>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   '<sheet name="Counts" sheetId="1" r:id="rId1"/><sheet name="Other" sheetId="2" r:id="rId2"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="x"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>Old Town</t></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs count="2">'
                   '<xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
    return buf.getvalue()


def test_first_sheet_cells():
    rows = list(first_sheet_rows(tiny_workbook()))
    assert rows[1] == ["Old Town", "S-1", "Rump", None, "12", "10.5", "9.75", "2026-01-01", "TRUE"]


def test_workbook_lines_bind_by_header(spark):
    files = spark.createDataFrame([(7, "count.XLSX", bytearray(tiny_workbook()))], WORKBOOKS)
    row = workbook_lines(files).collect()[0]
    assert (row.file_id, row.file_name, row.line_no, row.location, row.category, row.count_date, row.notes) == (
        7, "count.XLSX", 1, "Old Town", None, "2026-01-01", None)


def test_damaged_workbooks_are_reported_and_the_others_read(spark):
    whole = tiny_workbook()
    bodies = [whole, whole[: len(whole) // 2], b"no workbook", b"", None]
    files = spark.createDataFrame([(i, "a.xls", b and bytearray(b)) for i, b in enumerate(bodies)], WORKBOOKS)
    got = {r.file_id: r.missing for r in parse_workbooks(files).collect()}
    assert got == {0: None, **dict.fromkeys((1, 2, 3, 4), UNREADABLE)}


def test_iso_dates_dates_from_1904_and_formatted_runs():
    parts = {
        "xl/worksheets/sheet1.xml": lambda x: x.replace('<c r="E2"><v>12</v>', '<c r="E2" t="d"><v>2026-02-03T00:00:00</v>'),
        "xl/workbook.xml": lambda x: x.replace("<sheets>", '<workbookPr date1904="1"/><sheets>'),
        "xl/sharedStrings.xml": lambda x: x.replace("<t>Old Town</t>", "<r><t>Old </t></r><r><t>Town</t></r>"),
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(tiny_workbook())) as old, zipfile.ZipFile(buf, "w") as new:
        for name in old.namelist():
            new.writestr(name, parts.get(name, str)(old.read(name).decode()))
    row = list(first_sheet_rows(buf.getvalue()))[1]
    assert (row[0], row[4], row[7]) == ("Old Town", "2026-02-03", "2030-01-02")


def test_a_long_sheet_is_read_in_little_memory():
    """300,000 made-up rows take far less than their parsed tree would (about 500 MB)."""
    rows = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c><c r="B{i}" t="str"><v>x{i}</v></c></row>' for i in range(1, 300_001))
    with zipfile.ZipFile(io.BytesIO(tiny_workbook())) as z, zipfile.ZipFile(buf := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as long:
        for name in z.namelist():
            sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>'
            long.writestr(name, sheet if name.endswith("sheet1.xml") else z.read(name))
    tracemalloc.start()
    try:
        read = sum(row == [str(i), f"x{i}"] for i, row in enumerate(first_sheet_rows(buf.getvalue()), 1))
        assert read == 300_000 and tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()
