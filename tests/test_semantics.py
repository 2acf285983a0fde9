"""Cleaning, gold, checks and loads on hand-written lines with hand-computed results."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, spark_rows
from tests.fixtures import GOLDEN_GOLD, GOLDEN_PAIRS, SILVER_COUNT, UNDATED, bronze
from tillroll import schemas
from tillroll.functions import columns as C
from tillroll.operators import cleaning, metrics, quality, warehouse
from tillroll.sources import layers
from tillroll.sources.warehouse_store import LoadCheckError, WarehouseStore


@pytest.fixture()
def silver(spark):
    return cleaning.clean(bronze(spark))


def test_silver_keeps_valid_lines_only(silver):
    rows = silver.collect()
    assert len(rows) == SILVER_COUNT
    assert {r.invoice for r in rows if r.invoice_ts is None} == UNDATED
    assert sum(1 for r in rows if r.invoice == "1001" and r.stock_code == "A1") == 2
    assert silver.schema == schemas.SILVER


def test_gold_golden(silver):
    assert_same_rows(spark_rows(metrics.daily_sales(silver)), GOLDEN_GOLD)


def test_rejected_and_silver_partition_bronze(spark, silver):
    rejected = cleaning.rejected_lines(bronze(spark))
    reasons = {r.invoice: r.reason for r in rejected.collect()}
    assert reasons == {
        "C1005": "quantity not positive",
        "1006": "quantity not positive",
        "1007": "quantity null",
        "1008": "price not positive",
        "1009": "quantity not positive",
        "1010": "price null",
        "1014": "price not finite",
        "1015": "price not finite",
    }
    assert rejected.count() + silver.count() == bronze(spark).count()


def test_customer_pairs(silver):
    assert {tuple(r) for r in cleaning.customer_countries(silver).collect()} == GOLDEN_PAIRS


def test_cleaning_is_idempotent_and_partition_independent(spark, silver):
    again = cleaning.clean(silver.select(*schemas.BRONZE_COLUMNS))
    assert_same_rows(spark_rows(again), spark_rows(silver))
    spread = metrics.daily_sales(cleaning.clean(bronze(spark).repartition(7)))
    assert sorted(spark_rows(spread)) == sorted(spark_rows(metrics.daily_sales(silver)))


def test_legacy_headers_give_the_same_silver(spark, silver):
    legacy = bronze(spark).toDF(
        "Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"
    )
    assert_same_rows(spark_rows(cleaning.clean(legacy)), spark_rows(silver))
    both = bronze(spark).withColumn("UnitPrice", F.col("price"))
    with pytest.raises(ValueError, match="both mean"):
        cleaning.standardize_names(both)


def test_trim_and_coerce(spark):
    # Made-up all-string values with padded headers, one extra column and one known
    # column missing.
    df = spark.createDataFrame(
        [(" 13085.0 ", "2.5", "x", "1")], ["  customer_id\t", " price", "Channel ", "quantity"]
    )
    out = cleaning.coerce_types(cleaning.trim_headers(df))
    assert out.columns == ["customer_id", "price", "Channel", "quantity"]
    assert out.collect()[0] == (13085, 2.5, "x", 1)
    for bad in ("1.5", "abc"):
        with pytest.raises(Exception, match="not a whole number"):
            cleaning.coerce_types(spark.createDataFrame([(bad,)], ["quantity"])).collect()


_PATTERN = re.compile(r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?")


def _parse(text):
    if text is None or not _PATTERN.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("T", " ") if len(text) > 10 else text + " 00:00:00")
    except ValueError:
        return None


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.sampled_from(["NaT", "2023-02-30 10:00:00", "2009", "05/01/2010 12:00", " 2023-05-09", "2023-05-09 10:00"]),
            st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
                lambda d: d.replace(microsecond=0).isoformat(sep=" ")
            ),
            st.dates(min_value=dt.date(1900, 1, 1)).map(lambda d: d.isoformat()),
            st.datetimes(min_value=dt.datetime(1900, 1, 1)).map(lambda d: d.replace(microsecond=0).isoformat()),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_invoice_timestamp_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.invoice_timestamp("t")).collect()]
    assert got == [_parse(t) for t in texts]


def _gold(spark, rows):
    return spark.createDataFrame(rows, schemas.GOLD)


def test_quality_gate_reports_every_rule(spark):
    damaged = _gold(
        spark,
        [
            (dt.date(1996, 1, 1), -5.0, 3, 1.0, 1),
            (dt.date(1996, 1, 2), 5.0, 0, 1.0, 1),
            (dt.date(1996, 1, 3), None, 2, 1.0, 1),
            (dt.date(1996, 1, 4), float("nan"), 2, 1.0, 1),
            (dt.date(1996, 1, 5), 4.0, 2, 1.0, 1),
        ],
    )
    with pytest.raises(quality.QualityError) as err:
        quality.quality_gate(damaged)
    assert err.value.failed == ["Non-positive total_sales present", "Non-positive total_quantity present"]
    assert str(err.value) == "Data quality failed: Non-positive total_sales present; Non-positive total_quantity present"
    report = [tuple(r) for r in quality.quality_gate(damaged, enforce=False).collect()]
    assert report == [("Non-positive total_sales present", 1, False), ("Non-positive total_quantity present", 1, False)]


def test_quality_report_scans_once(spark, tmp_path):
    path = str(tmp_path / "gold")
    layers.write_gold(_gold(spark, GOLDEN_GOLD), path)
    plan = quality.quality_report(layers.read_gold(spark, path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_key_and_reference_checks(spark):
    facts = spark.createDataFrame(
        [("a", dt.date(1996, 1, 1)), ("a", dt.date(1996, 1, 2)), (None, dt.date(1996, 2, 1)), ("b", None)],
        "sale_id string, invoice_date date",
    )
    dates = spark.createDataFrame([("d1", dt.date(1996, 1, 1)), ("d2", dt.date(1996, 1, 2)), ("d3", None), ("d4", None)],
                                  "date_id string, invoice_date date")
    keys = quality.check_keys(facts, ["sale_id"]).collect()[0]
    assert (keys.duplicates, keys.null_keys, keys.passed) == (1, 1, False)
    nullable = quality.check_keys(dates, ["invoice_date"], nullable=True).collect()[0]
    assert (nullable.duplicates, nullable.null_keys, nullable.passed) == (0, 2, True)
    refs = quality.check_references(facts, dates, ["invoice_date"]).collect()[0]
    assert (refs.facts_checked, refs.null_dates, refs.orphans, refs.passed) == (4, 1, 1, False)


def test_warehouse_types_fail_before_any_write(spark):
    over = _gold(spark, [(dt.date(1996, 1, 1), 5.0, 3_000_000_000, 1.0, 1)])
    with pytest.raises(Exception, match="total_quantity: out of INT range"):
        warehouse.to_warehouse_types(over).collect()
    missing = _gold(spark, [(dt.date(1996, 1, 1), 5.0, 3, None, 1)])
    with pytest.raises(Exception, match="avg_price: null measure"):
        warehouse.to_warehouse_types(missing).collect()
    inf = _gold(spark, [(dt.date(1996, 1, 1), float("inf"), 3, 1.0, 1)])
    with pytest.raises(Exception, match="total_sales: not a finite number"):
        warehouse.to_warehouse_types(inf).collect()


def _store(spark, tmp_path, customers=()):
    store = WarehouseStore(spark, str(tmp_path / "wh"))
    store.restore(
        {
            "dim_customer": spark.createDataFrame(list(customers), schemas.DIM_CUSTOMER),
            "dim_date": spark.createDataFrame([], schemas.DIM_DATE),
            "sales_fact": spark.createDataFrame([], schemas.SALES_FACT),
        }
    )
    return store


def test_load_replay_and_new_batch(spark, silver, tmp_path):
    store = _store(spark, tmp_path, [(2, "France")])
    gold = metrics.daily_sales(silver)
    first = {r.table_name: tuple(r)[1:] for r in store.load(silver, gold, "b1").collect()}
    assert first == {"dim_customer": (1, 3, 4), "dim_date": (0, 3, 3), "sales_fact": (0, 3, 3)}
    # Customer 2 keeps its recorded country although its lines now say Belgium first.
    assert {tuple(r) for r in store.read("dim_customer").collect()} == {
        (2, "France"),
        (1, "Ireland"),
        (4, "Germany"),
        (7, "Italy"),
    }
    replay = {r.table_name: r.rows_inserted for r in store.load(silver, gold, "b1").collect()}
    assert replay == {"dim_customer": 0, "dim_date": 0, "sales_fact": 0}
    again = {r.table_name: r.rows_after for r in store.load(silver, gold, "b2").collect()}
    assert again == {"dim_customer": 4, "dim_date": 3, "sales_fact": 6}


def test_interrupted_load_is_finished_by_a_rerun(spark, silver, tmp_path):
    store = _store(spark, tmp_path)
    gold = metrics.daily_sales(silver)
    store.load(silver, gold, "b1", publish=("dim_customer", "dim_date"))
    assert store.counts() == {"dim_customer": 4, "dim_date": 3, "sales_fact": 0}
    store.load(silver, gold, "b1")
    assert store.counts() == {"dim_customer": 4, "dim_date": 3, "sales_fact": 3}


def test_failed_check_writes_nothing(spark, silver, tmp_path):
    # A made-up dimension with a repeated customer key.
    store = _store(spark, tmp_path, [(9, "Spain"), (9, "Spain")])
    with pytest.raises(LoadCheckError, match="dim_customer.customer_id"):
        store.load(silver, metrics.daily_sales(silver), "b1")
    assert store.counts() == {"dim_customer": 2, "dim_date": 0, "sales_fact": 0}


def test_existing_orphan_does_not_block_a_load(spark, silver, tmp_path):
    store = _store(spark, tmp_path)
    # A made-up earlier fact whose date is missing from the date dimension.
    orphan = spark.createDataFrame([("x", dt.date(1990, 1, 1), None, 1, None, 1)], schemas.SALES_FACT)
    orphan.write.mode("append").parquet(store.path("sales_fact"))
    store.load(silver, metrics.daily_sales(silver), "b1")
    assert store.counts() == {"dim_customer": 4, "dim_date": 3, "sales_fact": 4}
    refs = quality.check_references(store.read("sales_fact"), store.read("dim_date"), ["invoice_date"]).first()
    assert (refs.orphans, refs.passed) == (1, False)


def test_gold_overwrite_pruning_and_empty(spark, tmp_path):
    path = str(tmp_path / "gold")
    layers.write_gold(_gold(spark, GOLDEN_GOLD), path)
    layers.write_gold(_gold(spark, GOLDEN_GOLD[:1]), path)
    assert [r.invoice_date for r in layers.read_gold(spark, path).collect()] == [dt.date(2010, 1, 4)]
    layers.write_gold(_gold(spark, GOLDEN_GOLD), path)
    ranged = layers.read_gold(spark, path, "2010-01-05", "2010-01-06")
    assert sorted(r.invoice_date.day for r in ranged.collect()) == [5, 6]
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(invoice_date" in plan
    layers.write_gold(_gold(spark, []), path)
    assert layers.read_gold(spark, path).count() == 0
    assert layers.read_gold(spark, str(tmp_path / "never-written")).count() == 0


def _files(folder):
    import os

    return {(f, os.path.getmtime(os.path.join(folder, f))) for f in os.listdir(folder)}


def test_merge_rewrites_only_touched_days(spark, tmp_path):
    path = str(tmp_path / "gold")
    layers.write_gold(_gold(spark, GOLDEN_GOLD), path)
    untouched = _files(f"{path}/invoice_date=2010-01-04")
    touched = _files(f"{path}/invoice_date=2010-01-05")
    changed = (dt.date(2010, 1, 5), 99.0, 9, 9.0, 9)
    layers.merge_gold_days(_gold(spark, [changed]), path)
    assert _files(f"{path}/invoice_date=2010-01-04") == untouched
    assert _files(f"{path}/invoice_date=2010-01-05") != touched
    got = {r.invoice_date: tuple(r) for r in layers.read_gold(spark, path).collect()}
    assert got[dt.date(2010, 1, 5)] == changed
    assert got[dt.date(2010, 1, 4)] == GOLDEN_GOLD[0]
    assert len(got) == 3


def test_money_has_no_upper_limit_and_no_lower_cut(spark):
    # Made-up prices far outside the usual range.
    lines = [("1", "A", None, 2, "2010-01-04 09:00:00", 1e13, 1, "Ireland"), ("2", "A", None, 1, "2010-01-05 09:00:00", 1e-7, 1, "Ireland")]
    got = {r.invoice_date.day: (r.total_sales, r.avg_price) for r in metrics.daily_sales(cleaning.clean(bronze(spark, lines))).collect()}
    assert got == {4: (2e13, 1e13), 5: (1e-7, 1e-7)}


def test_large_totals_keep_their_cents_in_any_order(spark):
    # Made-up totals: 20 lines of 12 digits, thousands of small ones and one beyond all doubles.
    amounts = [123_456_789_012.34] * 20 + [0.1, 0.29, 7.77] * 3_000
    exact = float(sum(round(a * 100) for a in amounts)) / 100
    for lines in (amounts, amounts[::-1], sorted(amounts)):
        df = spark.createDataFrame([(a,) for a in lines], "line_total double").repartition(7)
        assert df.agg(C.total_sales()).first()[0] == exact
    assert spark.createDataFrame([(1.5,), (float("inf"),)], "line_total double").agg(C.total_sales()).first()[0] == float("inf")
    assert spark.createDataFrame([(None,)], "line_total double").agg(C.total_sales()).first()[0] is None


def test_filters_reach_the_scan(spark, tmp_path):
    path = str(tmp_path / "bronze")
    layers.write_bronze(bronze(spark), path)
    plan = metrics.daily_sales(cleaning.clean(layers.read_bronze(spark, path)))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(quantity), IsNotNull(price), GreaterThan(quantity,0), GreaterThan(price,0.0)" in plan
    assert "ReadSchema: struct<quantity:bigint,invoice_date:string,price:double,customer_id:bigint>" in plan


def test_outside_append_forces_the_full_key_check(spark, silver, tmp_path):
    store = _store(spark, tmp_path)
    store.load(silver, metrics.daily_sales(silver), "b1")
    # A made-up row appended outside the store repeats an existing customer.
    spark.createDataFrame([(1, "Ireland")], schemas.DIM_CUSTOMER).write.mode("append").parquet(store.path("dim_customer"))
    with pytest.raises(LoadCheckError, match="dim_customer.customer_id"):
        store.load(silver, metrics.daily_sales(silver), "b2")
    assert store.counts() == {"dim_customer": 5, "dim_date": 3, "sales_fact": 3}


def test_a_month_of_silver_is_read_from_its_own_folder(spark, silver, tmp_path):
    path = str(tmp_path / "silver")
    layers.write_silver_by_month(silver, path)
    stored = layers.read_silver_by_month(spark, path)
    month = stored.where("month = '2010-01'")
    assert "PartitionFilters: [isnotnull(month" in month._jdf.queryExecution().toString().replace("#", "").replace("\n", " ")
    assert month.count() == SILVER_COUNT - len(UNDATED)
    assert {r["invoice"] for r in stored.where("month is null").collect()} == UNDATED
