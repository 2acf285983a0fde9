"""Workbook decoding on small workbooks built by the test, with the dirt exports carry."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from tillroll.sources import workbooks, xlsx
from tillroll.sources.workbook_format import ROW_SCHEMA

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _shared(ref, index):
    return f'<c r="{ref}" t="s"><v>{index}</v></c>'


def _num(ref, v, style=None):
    s = f' s="{style}"' if style is not None else ""
    return f'<c r="{ref}"{s}><v>{v}</v></c>'


def _sheet(rows):
    body = "".join(f'<row r="{i}">{"".join(cells)}</row>' for i, cells in rows)
    return f'<?xml version="1.0"?><worksheet {_NS}><sheetData>{body}</sheetData></worksheet>'


def make_workbook(first_rows, notes_rows=None, shared=()):
    """A made-up XLSX: the first listed sheet is stored as sheet2.xml, notes as sheet1.xml."""
    sheets = [("Lines", "rId1", "worksheets/sheet2.xml")]
    if notes_rows is not None:
        sheets.append(("Notes", "rId2", "worksheets/sheet1.xml"))
    wb = f'<?xml version="1.0"?><workbook {_NS} {_R}><sheets>' + "".join(
        f'<sheet name="{n}" sheetId="{i + 1}" r:id="{rid}"/>' for i, (n, rid, _) in enumerate(sheets)
    ) + "</sheets></workbook>"
    rels = (
        '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        + "".join(
            f'<Relationship Id="{rid}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="{t}"/>'
            for _, rid, t in sheets
        )
        + '<Relationship Id="rId9" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>'
        + '<Relationship Id="rId8" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" Target="sharedStrings.xml"/>'
        + "</Relationships>"
    )
    styles = (
        f'<?xml version="1.0"?><styleSheet {_NS}><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/></numFmts>'
        '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/></cellXfs></styleSheet>'
    )
    sst = f'<?xml version="1.0"?><sst {_NS}>' + "".join(
        f'<si><t xml:space="preserve">{s}</t></si>' if i % 2 == 0 else f"<si><r><t>{s[:2]}</t></r><r><t>{s[2:]}</t></r></si>"
        for i, s in enumerate(shared)
    ) + "</sst>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/worksheets/sheet2.xml", _sheet(first_rows))
        if notes_rows is not None:
            z.writestr("xl/worksheets/sheet1.xml", _sheet(notes_rows))
    return buf.getvalue()


SHARED = ("Netherlands", "  Country ", "France ")


@pytest.fixture(scope="module")
def files(spark):
    # Two made-up exports: padded and legacy headers, shuffled columns, shared and
    # inline strings, skipped cells, serial dates in two date styles, a total row.
    a = make_workbook(
        [
            (1, [_inline("A1", " Invoice"), _inline("B1", "StockCode\t"), _inline("C1", "Quantity"),
                 _inline("D1", "InvoiceDate"), _inline("E1", "UnitPrice"), _inline("F1", "CustomerID"),
                 _shared("G1", 1), _inline("H1", "Channel")]),
            (2, [_num("A2", "18000001"), _inline("B2", "85123a"), _num("C2", "6"), _num("D2", "45413.5", 1),
                 _num("E2", "2.55"), _inline("F2", "1057695.0"), _shared("G2", 0), _inline("H2", "web")]),
            (3, [_inline("A3", "C18000002"), _num("B3", "22423"), _num("C3", "-1"), _num("D3", "45413.25", 2),
                 _num("E3", "0.001"), _num("F3", "1057695"), _shared("G3", 2)]),
            (5, [_inline("A5", "Total"), _num("C5", "5")]),
        ],
        notes_rows=[(1, [_inline("A1", "Prices exclude tax")])],
        shared=SHARED,
    )
    b = make_workbook(
        [
            (1, [_inline("A1", "Country"), _inline("B1", "Invoice"), _inline("C1", "Price"),
                 _inline("D1", "Customer ID"), _inline("E1", "InvoiceDate"), _inline("F1", "Quantity")]),
            (2, [_inline("A2", "Belgium"), _inline("B2", "18000003"), _num("C2", "3"),
                 _num("D2", "1057695"), _inline("E2", "2024-05-02 10:00:00"), _num("F2", "2")]),
        ]
    )
    rows = [("file:/x/2024/05/a.xlsx", a), ("file:/x/2024/05/b.xlsx", b)]
    return spark.createDataFrame(rows, "path string, content binary")


def test_number_and_date_text():
    assert xlsx.number_to_text(2.0) == "2"
    assert xlsx.number_to_text(1057695.0) == "1057695"
    assert xlsx.number_to_text(0.001) == "0.001"
    assert xlsx.number_to_text(1.27) == "1.27"
    assert xlsx.serial_to_text(0) == "1899-12-30 00:00:00"
    assert xlsx.serial_to_text(45413.5) == "2024-05-01 12:00:00"
    assert xlsx.is_date_format("dd/mm/yyyy hh:mm") and not xlsx.is_date_format("0.00")
    assert xlsx.column_index("AA") == 27


def test_all_sheet_cells(spark, files):
    cells = workbooks.sheet_cells(workbooks.sheet_rows(files, all_sheets=True))
    got = {(r.path[-6:], r.sheet_name, r.sheet_position, r.row_number, r.column_number): r.value for r in cells.collect()}
    assert got[("a.xlsx", "Notes", 2, 1, 1)] == "Prices exclude tax"
    assert got[("a.xlsx", "Lines", 1, 1, 7)] == "  Country "
    assert got[("a.xlsx", "Lines", 1, 2, 4)] == "2024-05-01 12:00:00"
    assert got[("a.xlsx", "Lines", 1, 3, 4)] == "2024-05-01 06:00:00"
    assert got[("a.xlsx", "Lines", 1, 3, 7)] == "France "
    assert got[("a.xlsx", "Lines", 1, 2, 1)] == "18000001"
    assert ("a.xlsx", "Lines", 1, 5, 2) not in got
    assert len([k for k in got if k[0] == "a.xlsx"]) == 8 + 8 + 7 + 2 + 1


def test_first_sheet_only_by_default(spark, files):
    rows = workbooks.sheet_rows(files)
    assert {r.sheet_name for r in rows.collect()} == {"Lines"}


def test_headers(spark, files):
    h = workbooks.headers(workbooks.sheet_rows(files)).where("path like '%a.xlsx'").orderBy("column_number")
    got = [(r.raw_name, r.trimmed_name, r.bronze_name) for r in h.collect()]
    assert got[0] == (" Invoice", "Invoice", "invoice")
    assert got[1] == ("StockCode\t", "StockCode", "stock_code")
    assert got[4] == ("UnitPrice", "UnitPrice", "price")
    assert got[5] == ("CustomerID", "CustomerID", "customer_id")
    assert got[6] == ("  Country ", "Country", "country")
    assert got[7] == ("Channel", "Channel", None)


def test_bronze_lines(spark, files):
    bronze = workbooks.to_bronze(workbooks.sheet_rows(files)).collect()
    got = sorted((tuple(r) for r in bronze), key=str)
    assert ("18000001", "85123a", None, 6, "2024-05-01 12:00:00", 2.55, 1057695, "Netherlands") in got
    assert ("C18000002", "22423", None, -1, "2024-05-01 06:00:00", 0.001, 1057695, "France ") in got
    assert ("Total", None, None, 5, None, None, None, None) in got
    assert ("18000003", None, None, 2, "2024-05-02 10:00:00", 3.0, 1057695, "Belgium") in got
    assert len(got) == 4


def test_type_errors_and_failure(spark):
    # Made-up bad cells: a fractional quantity and a text price.
    bad = make_workbook(
        [
            (1, [_inline("A1", "Invoice"), _inline("B1", "Quantity"), _inline("C1", "Price")]),
            (2, [_inline("A2", "1"), _num("B2", "1.5"), _inline("C2", "abc")]),
            (3, [_inline("A3", "2"), _inline("B3", "12.0"), _num("C3", "2")]),
        ]
    )
    files = spark.createDataFrame([("file:/x/bad.xlsx", bad)], "path string, content binary")
    rows = workbooks.sheet_rows(files)
    errors = sorted((r.row_number, r.column_number, r.bronze_name, r.value) for r in workbooks.type_errors(rows).collect())
    assert errors == [(2, 2, "quantity", "1.5"), (2, 3, "price", "abc")]
    with pytest.raises(Exception, match="cannot be typed"):
        workbooks.to_bronze(rows).collect()


def test_type_errors_of_odd_sheets(spark):
    # Made-up bad cells: under two headers of one meaning, under no header, and in a sheet without a first row.
    header = [_inline("A1", " Price "), _inline("B1", "UnitPrice"), _inline("C1", "Remark")]
    bad = [_inline("A2", "abc"), _inline("B2", "1.5.2"), _inline("C2", "abc"), _inline("D2", "abc")]
    sheets = [("named", make_workbook([(1, header), (2, bad)])), ("headless", make_workbook([(2, bad)])), ("empty", make_workbook([]))]
    files = spark.createDataFrame(sheets, "path string, content binary")
    errors = {tuple(r) for r in workbooks.type_errors(workbooks.sheet_rows(files)).collect()}
    assert errors == {("named", 2, 1, "price", "abc"), ("named", 2, 2, "price", "1.5.2")}


def test_type_errors_match_names_per_row_not_per_cell(spark):
    rows = spark.createDataFrame([], ROW_SCHEMA)
    plan = workbooks.type_errors(rows)._jdf.queryExecution().optimizedPlan().toString()
    above_cells, below = plan.split("Generate explode")
    assert "regexp_replace" in below
    assert "regexp_replace" not in above_cells


@pytest.fixture(scope="module")
def totals(spark):
    # Made-up exports whose first column, where a total row has its label, is numeric.
    def book(first, line, total):
        header = [_inline("A1", first), _inline("B1", "Invoice"), _inline("C1", "InvoiceDate")]
        header += [_inline(f"{c}1", n) for c, n in zip("DEF", [n for n in ("Quantity", "Price", "Customer ID") if n != first])]
        return make_workbook([(1, header), (2, line), (3, total)])

    date = _inline("C2", "2024-05-03 10:00:00")
    rows = [
        ("customer", book("Customer ID", [_num("A2", "7"), _inline("B2", "1"), date, _num("D2", "2"), _num("E2", "3")],
                          [_inline("A3", "Total"), _num("D3", "2")])),
        ("price", book("Price", [_num("A2", "1.5"), _inline("B2", "2"), date, _num("D2", "4"), _num("E2", "7")],
                       [_inline("A3", "Total"), _num("D3", "4")])),
        ("quantity", book("Quantity", [_num("A2", "5"), _inline("B2", "3"), date, _num("D2", "1"), _num("E2", "8")],
                          [_inline("A3", "Total")])),
    ]
    return spark.createDataFrame(rows, "path string, content binary")


def test_label_of_a_total_row_is_no_number(spark, totals):
    rows = workbooks.sheet_rows(totals)
    got = [(r.invoice, r.quantity, r.price, r.customer_id) for r in workbooks.to_bronze(rows).collect()]
    assert sorted(got, key=str) == sorted(
        [("1", 2, 3.0, 7), ("2", 4, 1.5, 7), ("3", 5, 1.0, 8), (None, 2, None, None), (None, 4, None, None), (None, None, None, None)],
        key=str,
    )
    assert {(r.path, r.bronze_name, r.value) for r in workbooks.type_errors(rows).collect()} == {
        ("customer", "customer_id", "Total"), ("price", "price", "Total"), ("quantity", "quantity", "Total"),
    }


@pytest.mark.parametrize("cells", [
    [_inline("A2", "Total"), _inline("B2", "18000001"), _num("C2", "5")],
    [_inline("A2", "Total"), _inline("B2", "18000001")],
    [_inline("A2", "unknown"), _num("C2", "5")],
])
def test_text_for_a_number_in_other_rows_still_fails(spark, cells):
    # Made-up bad cells: a text as the customer of an invoice line, or one that is no total's label.
    bad = make_workbook([(1, [_inline("A1", "Customer ID"), _inline("B1", "Invoice"), _inline("C1", "Quantity")]), (2, cells)])
    files = spark.createDataFrame([("file:/x/bad.xlsx", bad)], "path string, content binary")
    with pytest.raises(Exception, match="cannot be typed"):
        workbooks.to_bronze(workbooks.sheet_rows(files)).collect()


def test_workbook_daily_sales(spark, files):
    from tillroll.operators import cleaning, metrics

    bronze = workbooks.to_bronze(workbooks.sheet_rows(files))
    gold = {r.invoice_date: tuple(r)[1:] for r in metrics.daily_sales(cleaning.clean(bronze)).collect()}
    # Line 1 of a.xlsx (6 x 2.55, customer as text) and b.xlsx (2 x 3, customer as a
    # number) fall on different days; the return and the total row never count.
    assert gold == {
        dt.date(2024, 5, 1): (15.3, 6, 2.55, 1),
        dt.date(2024, 5, 2): (6.0, 2, 3.0, 1),
    }
    pairs = cleaning.customer_countries(cleaning.clean(bronze)).collect()
    assert {r.customer_id for r in pairs} == {1057695}


def test_daily_sales_with_the_label_of_a_total_row_under_a_number(spark, totals, tmp_path):
    from tillroll.plans import workbook_jobs

    totals.write.parquet(f"{tmp_path}/workbook_files.parquet")
    gold = [tuple(r) for r in workbook_jobs.workbook_daily_sales(spark, str(tmp_path)).collect()]
    assert gold == [(dt.date(2024, 5, 3), 17.0, 11, round(5.5 / 3, 12), 2)]


def test_label_and_sum_of_a_total_row_in_one_column(spark, tmp_path):
    from tillroll.plans import workbook_jobs

    # A made-up export whose first column is the quantity, so that a total row has two cells there.
    book = make_workbook([
        (1, [_inline(f"{c}1", n) for c, n in zip("ABCD", ["Quantity", "InvoiceDate", "Price", "Customer ID"])]),
        (2, [_num("A2", "5"), _inline("B2", "2024-05-03 10:00:00"), _num("C2", "1.5"), _num("D2", "7")]),
        (3, [_inline("A3", "Total"), _num("A3", "5")]),
    ])
    spark.createDataFrame([("a", book)], "path string, content binary").write.parquet(f"{tmp_path}/workbook_files.parquet")
    lines = workbook_jobs.workbook_to_bronze(spark, str(tmp_path)).collect()
    assert sorted((r.quantity, str(r.price)) for r in lines) == [(5, "1.5"), (5, "None")]
    gold = [tuple(r) for r in workbook_jobs.workbook_daily_sales(spark, str(tmp_path)).collect()]
    assert gold == [(dt.date(2024, 5, 3), 7.5, 5, 1.5, 1)]


def _first_sheet_data_rows(content: bytes) -> int:
    # Independent count: rows after the header in the first listed sheet that hold a value.
    import re as _re

    z = zipfile.ZipFile(io.BytesIO(content))
    book = z.read("xl/workbook.xml").decode()
    rid = _re.search(r'<sheet [^>]*r:id="([^"]+)"', book).group(1)
    rels = z.read("xl/_rels/workbook.xml.rels").decode()
    target = _re.search(rf'Id="{rid}"[^>]*Target="([^"]+)"|Target="([^"]+)"[^>]*Id="{rid}"', rels)
    path = "xl/" + (target.group(1) or target.group(2)).lstrip("/").removeprefix("xl/")
    sheet = z.read(path).decode()
    rows = _re.findall(r'<row r="(\d+)"[^>]*>(.*?)</row>', sheet, _re.S)
    return sum(1 for r, body in rows if int(r) > 1 and ("<v>" in body or "<t" in body))


def test_landed_lines_match_the_files(spark, sf01):
    import os

    files = spark.read.parquet(os.path.join(sf01, "workbook_files.parquet"))
    expected = sum(_first_sheet_data_rows(r.content) for r in files.select("content").collect())
    assert workbooks.to_bronze(workbooks.sheet_rows(files)).count() == expected
