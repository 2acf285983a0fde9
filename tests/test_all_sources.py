"""Daily sales over bronze lines, the feed and the workbooks together, on a made-up folder."""

from __future__ import annotations

import datetime as dt

from tests.test_workbooks import _inline, _num, make_workbook
from tillroll import schemas
from tillroll.plans import workbook_jobs


def test_one_customer_counts_once_across_sources(spark, tmp_path):
    folder = str(tmp_path)
    # Made-up inputs: customer 7 buys on 2024-05-01 through every source.
    spark.createDataFrame(
        [("1", "A", None, 2, "2024-05-01 10:00:00", 1.5, 7, "Netherlands")], schemas.BRONZE
    ).write.parquet(f"{folder}/invoice_lines.parquet")
    feed_rows = [
        (1, "m1", dt.datetime(2024, 5, 1, 12), "2", "B", None, 1, "2024-05-01 11:00:00", 4.0, 7, "Netherlands"),
        (2, "m1", dt.datetime(2024, 5, 2, 12), "2", "B", None, 1, "2024-05-01 11:00:00", 4.0, 7, "Netherlands"),
        (3, "m2", dt.datetime(2024, 5, 2, 9), "3", "C", None, 3, "2024-05-02 08:00:00", 1.0, 8, "France"),
    ]
    spark.createDataFrame(feed_rows, schemas.FEED).write.parquet(f"{folder}/invoice_feed.parquet")
    book = make_workbook(
        [
            (1, [_inline("A1", "Invoice"), _inline("B1", "Quantity"), _inline("C1", "InvoiceDate"),
                 _inline("D1", "Price"), _inline("E1", "Customer ID")]),
            (2, [_inline("A2", "4"), _num("B2", "5"), _num("C2", "45413.75", 1), _num("D2", "2"), _inline("E2", "7.0")]),
        ]
    )
    # The label of this one's total row stands under the customers.
    totalled = make_workbook(
        [(1, [_inline("A1", "Customer ID"), _inline("B1", "Quantity")]), (2, [_inline("A2", "Total"), _num("B2", "5")])]
    )
    spark.createDataFrame(
        [(f"file:/x/2024/05/{k}.xlsx", dt.datetime(2024, 6, 3), len(b), b) for k, b in (("a", book), ("b", totalled))],
        "path string, modificationTime timestamp, length bigint, content binary",
    ).write.parquet(f"{folder}/workbook_files.parquet")

    got = {r.invoice_date: tuple(r)[1:] for r in workbook_jobs.all_sources_daily_sales(spark, folder).collect()}
    # 2024-05-01: 2 x 1.5 + 1 x 4.0 (the redelivery counts once) + 5 x 2 = 17.0.
    assert got == {
        dt.date(2024, 5, 1): (17.0, 8, (1.5 + 4.0 + 2.0) / 3, 1),
        dt.date(2024, 5, 2): (3.0, 3, 1.0, 1),
    }
