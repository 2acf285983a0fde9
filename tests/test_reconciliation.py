"""Stored facts reconciled with gold: each status on made-up rows, and the given tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.conftest import assert_same_rows, duck_rows, spark_rows
from tillroll import schemas
from tillroll.operators import warehouse
from tillroll.plans import warehouse_jobs

D = dt.date

# Made-up gold: four days.
GOLD = [
    (D(2024, 3, 1), 100.0, 10, 5.0, 2),
    (D(2024, 3, 2), 50.25, 4, 6.0, 1),
    (D(2024, 3, 3), 70.0, 7, 5.0, 3),
    (D(2024, 3, 4), 20.0, 2, 10.0, 1),
]

# Made-up facts: 1 March once and equal (within half a cent); 2 March twice and equal;
# 3 March twice, one copy with other units; 4 March never loaded; 5 March not in gold;
# and one fact without a date.
FACTS = [
    ("s1", D(2024, 3, 1), Decimal("100.004"), 10, Decimal("5"), 2),
    ("s2", D(2024, 3, 2), Decimal("50.25"), 4, Decimal("6"), 1),
    ("s3", D(2024, 3, 2), Decimal("50.25"), 4, Decimal("6"), 1),
    ("s4", D(2024, 3, 3), Decimal("70"), 7, Decimal("5"), 3),
    ("s5", D(2024, 3, 3), Decimal("70"), 8, Decimal("5"), 3),
    ("s6", D(2024, 3, 5), Decimal("9"), 1, Decimal("9"), 1),
    ("s7", None, Decimal("1"), 1, Decimal("1"), 1),
]


def test_each_status(spark):
    gold = spark.createDataFrame(GOLD, schemas.GOLD)
    facts = spark.createDataFrame(FACTS, schemas.SALES_FACT)
    rows = {r.invoice_date: tuple(r)[1:] for r in warehouse.reconcile_facts(facts, gold).collect()}
    assert rows == {
        D(2024, 3, 1): (100.0, 10, 1, 1, "matches"),
        D(2024, 3, 2): (50.25, 4, 2, 2, "repeated"),
        D(2024, 3, 3): (70.0, 7, 2, 1, "differs"),
        D(2024, 3, 4): (20.0, 2, 0, 0, "not loaded"),
        D(2024, 3, 5): (None, None, 1, 0, "no gold"),
        None: (None, None, 1, 0, "no gold"),
    }


def test_null_revenue_copy_differs(spark):
    gold = spark.createDataFrame(GOLD[:1], schemas.GOLD)
    facts = spark.createDataFrame([("s1", D(2024, 3, 1), None, 10, None, 2)], schemas.SALES_FACT)
    (row,) = warehouse.reconcile_facts(facts, gold).collect()
    assert (row.facts, row.facts_matching, row.status) == (1, 0, "differs")


def test_given_tables_match_duckdb(spark, sf01):
    actual = spark_rows(warehouse_jobs.fact_gold_reconciliation(spark, sf01))
    assert_same_rows(actual, duck_rows(sf01, warehouse_jobs.FACT_GOLD_RECONCILIATION_SQL), rel=1e-9)
