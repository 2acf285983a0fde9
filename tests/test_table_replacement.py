"""Tables replaced as a whole: the fact repair, failures before the switch, and the customer history."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import assert_same_rows, duck_rows, spark_rows
from tests.fixtures import bronze
from tests.test_reconciliation import FACTS, GOLD
from tillroll import schemas
from tillroll.operators import cleaning, customers
from tillroll.plans import warehouse_jobs
from tillroll.sources.warehouse_store import LoadCheckError, WarehouseStore, create_warehouse

D = dt.date


@pytest.fixture
def store(spark, tmp_path) -> WarehouseStore:
    """A warehouse with repeated facts, of which one date has no gold, and one date in the dimension."""
    store = WarehouseStore(spark, str(tmp_path / "wh"))
    more = [
        ("s8", D(2024, 3, 5), Decimal("12"), 1, None, 1),  # as many units, more revenue
        ("s9", D(2024, 3, 5), Decimal("12"), 1, None, 2),  # the larger key
        ("s0", D(2024, 3, 5), None, None, Decimal("9"), 1),
    ]
    store.restore(
        {
            "dim_customer": spark.createDataFrame([(1, "Spain")], schemas.DIM_CUSTOMER),
            "dim_date": spark.createDataFrame([("d1", D(2024, 3, 1))], schemas.DIM_DATE),
            "sales_fact": spark.createDataFrame(FACTS + more, schemas.SALES_FACT),
        }
    )
    return store


def rows_of(df) -> list[tuple]:
    return sorted(spark_rows(df), key=str)


def test_repair_leaves_one_right_fact_per_date(spark, store):
    before = rows_of(store.read("sales_fact"))
    gold = spark.createDataFrame(GOLD, schemas.GOLD)
    report = store.repair_facts(gold)
    assert {tuple(r) for r in report.collect()} == {*((D(2024, 3, d), "gold", n) for d, n in ((1, 1), (2, 2), (3, 2), (4, 0))), (D(2024, 3, 5), "kept", 4)}
    after = {r.invoice_date: r for r in store.read("sales_fact").collect()}
    assert {d: (float(r.total_sales), r.total_quantity) for d, r in after.items()} == {**{g[0]: (g[1], g[2]) for g in GOLD}, D(2024, 3, 5): (12.0, 1)}
    assert after[D(2024, 3, 5)].sale_id == "s8"
    aside = rows_of(store.set_aside("sales_fact"))
    assert aside == [r for r in before if r[0] != "s8"]
    assert {r.invoice_date for r in store.read("dim_date").collect()} == set(after)

    # Again: the same facts, and nothing more is set aside.
    stored = rows_of(store.read("sales_fact"))
    store.repair_facts(gold)
    assert rows_of(store.read("sales_fact")) == stored and rows_of(store.set_aside("sales_fact")) == aside


def test_a_repair_that_fails_before_the_switch_leaves_the_facts(spark, store, monkeypatch):
    before = rows_of(store.read("sales_fact"))
    gold = spark.createDataFrame(GOLD, schemas.GOLD)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(WarehouseStore, "_switch", stop)
        with pytest.raises(OSError, match="stopped"):
            store.repair_facts(gold)
    assert rows_of(store.read("sales_fact")) == before and store.set_aside("sales_fact").isEmpty()
    broken = spark.createDataFrame([(D(2024, 3, 1), float("nan"), 1, 1.0, 1)], schemas.GOLD)
    with pytest.raises(Exception, match="total_sales"):
        store.repair_facts(broken)
    assert rows_of(store.read("sales_fact")) == before
    store.repair_facts(gold)
    assert store.read("sales_fact").count() == 5


def test_loads_and_registered_tables_follow_a_replacement(spark, tmp_path):
    store = create_warehouse(spark, str(tmp_path / "wh"), database="replaced_wh")
    silver = cleaning.clean(bronze(spark))
    gold = warehouse_jobs.metrics.daily_sales(silver)
    store.load(silver, gold, "b1")
    store.replace("sales_fact", store.read("sales_fact").where("invoice_date > '2010-01-04'"), database="replaced_wh")
    assert spark.table("replaced_wh.sales_fact").count() == 2
    store.load(silver, gold, "b2")
    assert store.read("sales_fact").count() == 5


def history(store) -> set[tuple]:
    return {tuple(r) for r in store.read("customer_history").collect()}


def test_history_places_late_lines_and_ignores_replays(spark, store):
    def lines(*rows):
        return cleaning.clean(bronze(spark, [("1", "A", None, 1, when, 1.0, customer, country) for customer, country, when in rows]))

    first = lines((1, "Spain", "2024-01-05 09:00:00"), (1, "Italy", "2024-03-01 09:00:00"), (2, "Peru", "2024-01-01"), (2, None, "2024-02-01"), (2, "Chile", "NaT"))
    store.load_customer_history(first)
    assert history(store) == {(1, "Spain", None, D(2024, 3, 1)), (1, "Italy", D(2024, 3, 1), None), (2, "Peru", D(2024, 1, 1), None)}

    # A customer whom a load added with a country of its own keeps the history of the lines.
    spark.createDataFrame([(2, "Aruba")], schemas.DIM_CUSTOMER).write.mode("append").parquet(store.path("dim_customer"))
    # Late lines: within Spain's time, and earlier on a day that is known already.
    late = lines((1, "France", "2024-02-01 10:00:00"), (1, "Cuba", "2024-03-01 08:00:00"))
    store.load_customer_history(late)
    expected = {(1, "Spain", None, D(2024, 2, 1)), (1, "France", D(2024, 2, 1), D(2024, 3, 1)), (1, "Italy", D(2024, 3, 1), None), (2, "Peru", D(2024, 1, 1), None)}
    assert history(store) == expected
    store.load_customer_history(first.unionByName(late))
    assert history(store) == expected
    with pytest.raises(Exception, match="customer_id"):
        store.load_customer_history(lines((2**40, "Spain", "2024-02-01")))
    assert history(store) == expected


def test_star_load_checks_before_it_writes(spark, store, sf001, odd):
    silver = cleaning.clean(bronze(spark))
    store.load_customer_sales(silver)
    found = {(r.invoice_date, r.customer_id): (float(r.total_sales), r.total_quantity, r.line_count) for r in store.read("customer_sales").collect()}
    assert found[D(2010, 1, 4), 1] == (20.0, 14, 3) and found[D(2010, 1, 4), None] == (4.0, 1, 1)
    people = {r.customer_id: r.country for r in store.read("dim_customer").collect()}
    assert people == {1: "Spain", 2: "Belgium", 4: "Germany", 5: None, 7: "Italy"}

    repeated = store.read("dim_date").limit(1)
    counts = store.counts()
    repeated.withColumn("date_id", warehouse_jobs.warehouse.F.lit("twice")).write.mode("append").parquet(store.path("dim_date"))
    more = cleaning.clean(bronze(spark, [("1", "A", None, 1, "2011-01-01", 1.0, 99, "Spain")]))
    with pytest.raises(LoadCheckError, match="dim_date.invoice_date"):
        store.load_customer_sales(more)
    assert store.counts() == counts | {"dim_date": counts["dim_date"] + 1} and store.read("customer_sales").count() == len(found)


def test_given_tables_equal_their_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        star = warehouse_jobs.star_schema_load(spark, folder).cache()
        known = [r[0] for r in spark.read.parquet(f"{folder}/wh_dim_date.parquet").select("date_id").collect()]
        rows = [(r.invoice_date, r.date_id if r.date_id in known else None, r.customer_id, r.country, r.total_sales, r.total_quantity, r.line_count) for r in star.collect()]
        assert_same_rows(rows, duck_rows(folder, warehouse_jobs.star.CUSTOMER_SALES_SQL))
        assert star.select("sale_id").distinct().count() == len(rows) and star.where("date_id is null").isEmpty()
        assert_same_rows(spark_rows(warehouse_jobs.sales_fact_repair(spark, folder)), duck_rows(folder, warehouse_jobs.SALES_FACT_REPAIR_SQL))
        assert_same_rows(spark_rows(warehouse_jobs.customer_country_history(spark, folder)), duck_rows(folder, customers.COUNTRY_HISTORY_SQL))
