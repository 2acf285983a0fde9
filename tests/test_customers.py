"""Retention and matched returns on small made-up lines, worked out by hand."""

from __future__ import annotations

import datetime as dt

from tests.conftest import assert_same_rows, duck_rows, spark_rows
from tests.fixtures import bronze
from tillroll.operators import cleaning, customers
from tillroll.plans import reports

JAN, FEB, APR = (dt.date(2023, m, 1) for m in (1, 2, 4))


def line(invoice, code, quantity, when, price=1.0, customer=1):
    return (invoice, code, None, quantity, when, price, customer, "Ireland")


def test_cohorts(spark):
    lines = [
        line("1", "A", 1, "1900-01-01", customer=1),  # a placeholder date, not a first purchase
        line("2", "A", 2, "2023-01-31 10:00:00", customer=1),
        line("2", "A", 2, "2023-01-31 10:00:00", customer=1),
        line("3", "A", 1, "2023-01-02", customer=2),
        line("4", "A", 5, "2023-04-30", customer=2),
        line("5", "A", 7, "2023-02-01", customer=3),
        line("6", "A", 1, "2023-02-01", customer=None),
        line("7", "A", -1, "2023-03-01", customer=1),
    ]
    rows = spark_rows(customers.customer_cohorts(cleaning.clean(bronze(spark, lines))))
    assert_same_rows(rows, [(JAN, 0, 2, 2, 1.0, 5.0), (JAN, 3, 2, 1, 0.5, 5.0), (FEB, 0, 1, 1, 1.0, 7.0)])


def test_returns(spark):
    lines = [
        line("10", "a1", 3, "2023-01-01 09:00:00"),
        line("12", "A1", 3, "2023-01-05 09:00:00"),
        line("11", "A1", 1, "2023-01-05 09:00:00"),  # the same time: the smaller invoice
        line("13", "A1", 1, "2023-01-05 18:00:00"),  # after the return
        line("C1", "a1", -2, "2023-01-05 09:00:00", 2.5),
        line("C1", "a1", -2, "2023-01-05 09:00:00", 2.5),
        line("C2", "A1", -1, "2023-01-04 09:00:00"),  # from an earlier day
        line("C3", "A1", -1, "2022-12-31"),  # before any purchase
        line("C4", "A1", -1, "2023-02-01", customer=2),
        line("C5", "A1", -1, "2023-02-01", customer=None),
        line("C6", "A1", -1, "NaT"),
    ]
    found = customers.returned_purchases(bronze(spark, lines)).select("invoice", "returned_quantity", "returned_value", "purchase_invoice")
    expected = [("C1", 2, 5.0, "11")] * 2 + [("C2", 1, 1.0, "10"), ("C3", 1, 1.0, None), ("C4", 1, 1.0, None)]
    assert_same_rows(spark_rows(found), expected)


def test_both_equal_their_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(spark_rows(reports.customer_cohorts(spark, folder)), duck_rows(folder, customers.CUSTOMER_COHORTS_SQL))
        assert_same_rows(spark_rows(reports.returned_purchases(spark, folder)), duck_rows(folder, customers.RETURNED_PURCHASES_SQL))
