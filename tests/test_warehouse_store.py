"""Warehouse creation keeps rows; workbook folders are read with the binary file source."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixtures import bronze
from tests.test_workbooks import make_workbook, _inline, _num
from tillroll import schemas
from tillroll.operators import cleaning, metrics
from tillroll.sources import workbooks
from tillroll.sources.warehouse_store import LoadCheckError, create_warehouse


def test_create_keeps_rows_and_registers_tables(spark, tmp_path):
    location = str(tmp_path / "wh")
    store = create_warehouse(spark, location, database="retail_wh")
    spark.createDataFrame([("d1", dt.date(2020, 1, 1))], schemas.DIM_DATE).write.mode("append").parquet(store.path("dim_date"))
    create_warehouse(spark, location, database="retail_wh")
    assert store.counts() == {"dim_customer": 0, "dim_date": 1, "sales_fact": 0}
    assert spark.table("retail_wh.dim_date").count() == 1
    assert spark.table("retail_wh.sales_fact").schema == schemas.SALES_FACT


def test_ingest_workbooks_from_a_folder(spark, tmp_path):
    folder = tmp_path / "landing" / "2024" / "05"
    folder.mkdir(parents=True)
    # A made-up export with one line.
    (folder / "a.xlsx").write_bytes(
        make_workbook(
            [
                (1, [_inline("A1", "Invoice"), _inline("B1", "Quantity"), _inline("C1", "Price")]),
                (2, [_inline("A2", "18000001"), _num("B2", "3"), _num("C2", "1.5")]),
            ]
        )
    )
    (folder / "notes.txt").write_text("not a workbook")
    lines = workbooks.ingest_workbooks(spark, str(tmp_path / "landing")).collect()
    assert [tuple(r) for r in lines] == [("18000001", None, None, 3, None, 1.5, None, None)]
    cells = workbooks.ingest_workbooks(spark, str(tmp_path / "landing"), all_sheets=True)
    assert cells.count() == 6


def test_a_repeated_key_stops_the_next_load_though_the_row_count_is_unchanged(spark, tmp_path):
    store = create_warehouse(spark, str(tmp_path / "wh"))
    silver = cleaning.clean(bronze(spark))
    store.load(silver, metrics.daily_sales(silver), "b1")
    rows = store.tables()["dim_customer"].collect()
    spark.createDataFrame([rows[0], rows[0], *rows[2:]], schemas.DIM_CUSTOMER).write.mode("overwrite").parquet(store.path("dim_customer"))
    with pytest.raises(LoadCheckError, match="dim_customer.customer_id"):
        store.load(silver, metrics.daily_sales(silver), "b2")


def test_a_batch_run_again_with_one_more_customer_keeps_its_log(spark, tmp_path):
    store = create_warehouse(spark, str(tmp_path / "wh"))
    silver = cleaning.clean(bronze(spark))
    gold = metrics.daily_sales(silver)
    store.load(silver, gold, "b1")
    before = store.inserted_by("dim_customer").count()
    # A made-up line of a new customer.
    more = cleaning.clean(bronze(spark, [("9", "Z", None, 1, "2010-01-04 09:00:00", 1.0, 987654, "Ireland")]))
    store.load(silver.unionByName(more), gold, "b1")
    assert store.inserted_by("dim_customer").count() == before + 1


def test_text_that_only_looks_like_a_number_is_listed(spark):
    # Made-up cells: a fraction in a whole-number column, a Java suffix, an id beyond 64 bits.
    texts = ["1.0000001", "3D", "99999999999999999999999", "12.0", "1.5f"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    whole = [r[0] for r in rows.select(workbooks._whole(rows.t)).collect()]
    number = [r[0] for r in rows.select(workbooks._number(rows.t)).collect()]
    assert whole == [None, None, None, 12, None]
    assert number == [1.0000001, None, 1e23, 12.0, None]
