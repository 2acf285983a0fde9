"""Product names, products bought together and active customers on made-up lines, and their SQL."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from tests.conftest import assert_same_rows, duck_rows, spark_rows
from tests.fixtures import bronze
from tillroll.operators import cleaning, customers, products
from tillroll.plans import reports, warehouse_jobs


def test_names_are_composed_and_counted(spark):
    def named(code, *names):
        return [("1", code, name, -1, "NaT", None, None, None) for name in names]

    lines = [
        *named("12a", "Café  cup", " Café cup", "Café cup ", "Mug", "Mug", None, "nan", " nan", "  "),
        *named("12A", "Mug"),
        *named("7", "b", "a", "B", "B ", "a\t"),  # a tie: the smallest
        *named("8", None, "nan", ""),
        *named("9é", "x"),  # only a-z change case
    ]
    found = {tuple(r) for r in products.product_dimension(bronze(spark, lines)).collect()}
    assert found == {("12A", "Café cup", 2, 10), ("7", "B", 3, 5), ("8", None, 0, 3), ("9é", "x", 1, 1)}


def test_pairs_equal_brute_force(spark, monkeypatch):
    """200 baskets, so that two of them are exactly one percent; large ones are dealt into blocks."""
    monkeypatch.setattr(products, "BLOCK_CODES", 4)
    rng = random.Random(3)
    baskets = {str(i): {f"p{int(40 * rng.random() ** 2)}" for _ in range(rng.choice([1, 2, 3, 30]))} for i in range(200)}
    lines = [(i, code, None, 1, "NaT", 1.0, None, None) for i, codes in baskets.items() for code in codes for _ in range(rng.randint(1, 2))]
    lines.append(("0", "returned", None, -1, "NaT", 1.0, None, None))
    one = Counter(c for codes in baskets.values() for c in codes)
    two = Counter(p for codes in baskets.values() for p in combinations(sorted(codes), 2))
    want = [(a, b, n, n / 200, n / one[a], n / one[b], n / one[a] / (one[b] / 200)) for (a, b), n in two.items() if n >= 2]
    assert 1 in two.values() and 2 in two.values()
    assert_same_rows(spark_rows(products.bought_together(cleaning.clean(bronze(spark, lines)))), want)


def test_active_customers(spark):
    """Purchases 27, 28 and 29 days apart, on the window's edges."""
    day = dt.date(2023, 1, 1)
    bought = {1: [0, 27, 55, 84], 2: [0, 28], 3: [5, 5], None: [0, 90, 200]}
    lines = [("1", "A", None, 1, str(day + dt.timedelta(d)), 1.0, c, "Spain") for c, days in bought.items() for d in days]
    dates = sorted({d for days in bought.values() for d in days})
    want = [(day + dt.timedelta(d), sum(any(d - 27 <= b <= d for b in days) for c, days in bought.items() if c)) for d in dates]
    assert_same_rows(spark_rows(customers.rolling_unique_customers(cleaning.clean(bronze(spark, lines)))), want)


def test_given_tables_equal_their_sql(spark, sf001, odd):
    jobs = {
        products.PRODUCT_DIMENSION_SQL: warehouse_jobs.product_dimension,
        products.BOUGHT_TOGETHER_SQL: reports.products_bought_together,
        customers.ROLLING_CUSTOMERS_SQL: reports.rolling_unique_customers,
    }
    for folder in (sf001, odd):
        for sql, job in jobs.items():
            assert_same_rows(spark_rows(job(spark, folder)), duck_rows(folder, sql))


def test_no_lines(spark):
    nothing = bronze(spark, [])
    silver = cleaning.clean(nothing)
    for found in (products.product_dimension(nothing), products.bought_together(silver), customers.rolling_unique_customers(silver)):
        assert found.collect() == []
