"""Workbooks as different programs write them; all files here are made up for the tests."""

import datetime as dt
import io
import zipfile

import pytest
from tillroll.sources import workbooks
from tillroll.sources.workbooks import HEADERS, read_workbooks, workbook_folder, workbook_lines

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINK = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows, shared="", properties=""):
    """A workbook whose first sheet lies in the second sheet file."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{LINK}">{properties}<sheets><sheet r:id="r2"/><sheet r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="r1" Target="worksheets/a.xml"/><Relationship Id="r2" Target="/xl/worksheets/b.xml"/></Relationships>',
        "xl/worksheets/a.xml": f'<worksheet xmlns="{MAIN}"><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>',
        "xl/worksheets/b.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>',
    }
    if shared:
        parts["xl/sharedStrings.xml"] = f'<sst xmlns="{MAIN}">{shared}</sst>'
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as book:
        for name, text in parts.items():
            book.writestr(name, text)
    return content.getvalue()


def text(value):
    return f'<c t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'


HEAD = f'<row>{"".join(map(text, HEADERS))}</row>'


def line(*cells):
    return f'<row>{"".join(cells)}</row>'


def test_positions_are_counted_where_they_are_left_out():
    rows = HEAD + "<row/>" + line(text("1"), text("A")) + '<row r="9"><c r="H9" t="inlineStr"><is><t>Spain</t></is></c></row>' + line(text("2"))
    assert list(workbook_lines(workbook(rows))) == [
        (3, "1", "A", *[None] * 6),
        (9, *[None] * 7, "Spain"),
        (10, "2", *[None] * 7),
    ]


def test_kinds_of_cells_and_columns_in_any_order():
    order = ["UnitPrice", "InvoiceDate", "CustomerID", "InvoiceNo", "Description", "StockCode", "Country", "Quantity"]
    shared = "<si><t>plain</t></si><si><r><t>two </t></r><r><t>pieces</t></r><rPh><t>aid</t></rPh></si>"
    cells = (
        "<c><v>2.5499999999999998</v></c><c><v>45293.39027777778</v></c><c><v>38280</v></c><c><v>536365</v></c>"
        '<c t="s"><v>1</v></c><c t="str"><f>T("B2")</f><v>B2</v></c><c t="e"><v>#N/A</v></c><c><f>1+1</f><v>2</v></c>'
    )
    small = '<c><v>1E-3</v></c><c t="inlineStr"><is><t>2024-01-05 10:00:00</t></is></c><c/><c t="b"><v>1</v></c><c t="s"><v>0</v></c>'
    rows = line(*map(text, order)) + line(cells) + line(small)
    assert list(workbook_lines(workbook(rows, shared))) == [
        (2, "536365", "B2", "two pieces", "2", "2024-01-02 09:22:00", "2.55", "38280", None),
        (3, "TRUE", None, "plain", None, "2024-01-05 10:00:00", "0.001", None, None),
    ]


@pytest.mark.parametrize("mark", ["1", "true"])
def test_days_counted_from_1904(mark):
    rows = HEAD + line(*[text("x")] * 4, "<c><v>43832.7125</v></c>")
    found = list(workbook_lines(workbook(rows, properties=f'<workbookPr date1904="{mark}"/>')))
    assert found[0][5] == "2024-01-03 17:06:00"


def test_empty_sheets():
    assert list(workbook_lines(workbook(""))) == list(workbook_lines(workbook(HEAD))) == []


def test_tables_and_folders_of_workbooks(spark, scratch, monkeypatch):
    monkeypatch.setattr(workbooks, "BATCH_ROWS", 2)
    contents = {f"{k}.xlsx": workbook(HEAD + "".join(line(text(f"{k}-{n}")) for n in range(3 * k))) for k in range(3)}
    for name, content in contents.items():
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(content)
    expected = sorted((f"{k}.xlsx", n + 2, f"{k}-{n}") for k in range(3) for n in range(3 * k))
    table = spark.createDataFrame(list(contents.items()), "source_file string, content binary")
    for files in (table, workbook_folder(spark, scratch)):
        found = read_workbooks(files).collect()
        assert sorted((r["source_file"].rpartition("/")[2], r["sheet_row"], r["InvoiceNo"]) for r in found) == expected
