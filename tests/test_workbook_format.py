"""The workbook format of Spark's reader, on small workbooks that the test writes to a folder."""

from __future__ import annotations

import pytest

from tests.test_workbooks import _inline, _num, make_workbook
from tillroll.sources import workbook_format, workbooks


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up exports, one with two sheets and one in a subfolder, beside a lock file and a text file.
    root = tmp_path_factory.mktemp("exports")
    lines = [(1, [_inline("A1", "Invoice"), _inline("B1", "Quantity")]), (3, [_inline("A3", "18000001"), _num("B3", "6")])]
    (root / "a b.xlsx").write_bytes(make_workbook(lines, notes_rows=[(2, [_inline("C2", "Prices exclude tax")])]))
    (root / "2024").mkdir()
    (root / "2024" / "c.xlsx").write_bytes(make_workbook(lines))
    (root / "~$c.xlsx").write_bytes(b"locked")
    (root / "notes.txt").write_text("no workbook")
    workbook_format.register(spark)
    return root


def _rows(df):
    return sorted((r.path.removeprefix("file:").replace("%20", " "), r.sheet_name, r.sheet_position, r.row_number, r.cells, r.header) for r in df.collect())


@pytest.mark.parametrize("sheets", ["first", "all"])
def test_same_rows_as_decoding_whole_files(spark, folder, sheets):
    read = spark.read.format("workbook").option("sheets", sheets).load(str(folder))
    files = workbooks.read_workbook_files(spark, str(folder)).where("path not like '%~$%'")
    assert _rows(read) == _rows(workbooks.sheet_rows(files, all_sheets=sheets == "all"))


def test_each_sheet_is_its_own_task(spark, folder):
    assert spark.read.format("workbook").option("sheets", "all").load(str(folder)).rdd.getNumPartitions() == 3
    assert spark.read.format("workbook").load(str(folder / "a b.xlsx")).rdd.getNumPartitions() == 1


def test_sheets_become_typed_lines(spark, folder):
    bronze = workbooks.to_bronze(spark.read.format("workbook").load(f"file://{folder}"))
    assert sorted((r.invoice, r.quantity, r.price) for r in bronze.collect()) == [("18000001", 6, None)] * 2


def test_empty_folder_and_wrong_options(spark, folder, tmp_path):
    assert spark.read.format("workbook").load(str(tmp_path)).count() == 0
    with pytest.raises(Exception, match="sheets must be"):
        spark.read.format("workbook").option("sheets", "last").load(str(folder)).count()
    with pytest.raises(Exception, match="missing"):
        spark.read.format("workbook").load(str(tmp_path / "missing")).count()
