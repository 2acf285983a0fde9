"""Rankings, redeliveries and warehouse reports on made-up rows with ties, nulls and repeats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll import schemas
from tillroll.operators import cleaning, feed, metrics, warehouse

T = dt.datetime
PAIRS = [(1, "Spain"), (1, "France"), (2, "Italy"), (3, "Malta"), (3, "Cyprus"), (3, "Zambia")]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _pairs(spark):
    return spark.createDataFrame(PAIRS, "customer_id bigint, country string")


def _facts(spark):
    def fact(sale, day, sales):
        return sale, day, Decimal(sales), 1, Decimal("1.00"), 1

    may = dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)
    rows = [
        fact("e", None, "1.00"), fact("d", may[2], "4.00"), fact("c", may[0], "2.00"),
        fact("a", may[0], "2.00"), fact("b", may[1], "3.00"), fact("f", may[1], "3.50"), fact("g", None, "1.00"),
    ]
    return spark.createDataFrame(rows, schemas.SALES_FACT)


def test_new_customers_take_their_smallest_country(spark):
    known = spark.createDataFrame([(2, "Italy")], schemas.DIM_CUSTOMER)
    assert _rows(warehouse.new_dim_customers(_pairs(spark), known)) == [(1, "France"), (3, "Cyprus")]


def test_country_conflicts_and_drift(spark):
    known = spark.createDataFrame([(1, "Spain"), (2, "Greece"), (3, None), (4, "Chad")], schemas.DIM_CUSTOMER)
    assert _rows(warehouse.country_conflicts(_pairs(spark), known)) == [(1, 2, "France", "Spain"), (3, 3, "Cyprus", None)]
    drift = warehouse.customer_drift(_pairs(spark), known)
    assert _rows(drift.select("customer_id", "recorded_country", "current_countries", "smallest_current")) == [
        (2, "Greece", 1, "Italy"),
        (3, None, 3, "Cyprus"),
    ]


def test_fact_reports(spark):
    facts = _facts(spark)
    assert [r.sale_id for r in warehouse.preview_facts(facts, 6).collect()] == ["a", "c", "b", "f", "d", "e"]
    # Both ends count; facts without a date never do.
    between = warehouse.facts_between(facts, "2024-05-01", "2024-05-02")
    assert sorted(r.sale_id for r in between.collect()) == ["a", "b", "c", "f"]
    assert _rows(warehouse.reload_duplicates(facts)) == [(dt.date(2024, 5, 1), 2, 1), (dt.date(2024, 5, 2), 2, 2)]


def test_rankings_break_ties_by_key(spark):
    lines = [
        ("1", "B", None, 2, "2024-05-01", 5.0, 8, "France"),
        ("2", "A", None, 1, "2024-05-01", 10.0, 7, "France"),
        ("3", "C", None, 3, "2024-05-01", 10.0, None, "France"),
        ("4", "D", None, 1, "2024-05-01", 1.0, 9, "France"),
    ]
    silver = cleaning.clean(spark.createDataFrame(lines, schemas.BRONZE))
    assert [tuple(r) for r in metrics.top_products(silver, 3).collect()] == [(1, "C", 30.0), (2, "A", 10.0), (3, "B", 10.0)]
    assert [tuple(r) for r in metrics.top_customers(silver, 2).collect()] == [(1, 7, 10.0), (2, 8, 10.0)]


def test_redeliveries_and_first_deliveries(spark):
    def delivery(number, message, hour, quantity):
        return number, message, T(2024, 5, 1, hour), "1", "A", None, quantity, "2024-05-01", 2.0, 7, "France"

    # m1 arrives three times, twice in the same earliest hour; m2 once, with no quantity.
    rows = [delivery(5, "m1", 9, 1), delivery(3, "m1", 9, 1), delivery(1, "m1", 12, 1), delivery(2, "m2", 8, None)]
    df = spark.createDataFrame(rows, schemas.FEED)
    assert _rows(feed.redeliveries(df)) == [("m1", 3, T(2024, 5, 1, 9), T(2024, 5, 1, 12), 3)]
    assert _rows(feed.feed_silver(df).select("msg_id", "received_at", "line_total")) == [("m1", T(2024, 5, 1, 9), 2.0)]
