"""Properties on generated lines, checked against plain-Python versions of the rules."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import assert_same_rows, spark_rows
from tillroll import schemas
from tillroll.operators import cleaning, metrics
from tillroll.plans import reports

# Made-up values covering the dirt the cleaning rules must handle.
QUANTITIES = st.one_of(st.none(), st.integers(-3, 3), st.just(20_000))
PRICES = st.one_of(
    st.none(),
    st.sampled_from([float("nan"), float("inf"), float("-inf"), 0.0, -1.5, 0.001, 2.5, 1e-7, 3.34]),
)
DATES = st.sampled_from(
    ["2023-11-05 10:00:00", "2023-11-05T23:59:59", "2023-11-06", "NaT", None, "05/11/2023 10:00", "1900-01-01 00:00:00"]
)
CUSTOMERS = st.one_of(st.none(), st.sampled_from([1, 2, 777001]))
LINES = st.lists(
    st.tuples(st.sampled_from(["1", "C2"]), st.just("A1"), st.none(), QUANTITIES, DATES, PRICES, CUSTOMERS,
              st.sampled_from(["Netherlands", "Netherlands ", None])),
    min_size=0,
    max_size=25,
)


def _valid(q, p):
    return q is not None and q > 0 and p is not None and math.isfinite(p) and p > 0


def _reason(q, p):
    if q is None:
        return "quantity null"
    if q <= 0:
        return "quantity not positive"
    if p is None:
        return "price null"
    if not math.isfinite(p):
        return "price not finite"
    if p <= 0:
        return "price not positive"
    return None


def _ts(text):
    if text is None or text in ("NaT", "05/11/2023 10:00"):
        return None
    return dt.datetime.fromisoformat(text if len(text) > 10 else text + " 00:00:00")


def _exact(x: float) -> Decimal:
    return Decimal(repr(x))


def _gold(rows):
    days = {}
    for inv, sc, desc, q, d, p, c, country in rows:
        ts = _ts(d)
        if not _valid(q, p) or ts is None:
            continue
        g = days.setdefault(ts.date(), {"sales": Decimal(0), "qty": 0, "price": Decimal(0), "n": 0, "cust": set()})
        g["sales"] += _exact(q * p)
        g["qty"] += q
        g["price"] += _exact(p)
        g["n"] += 1
        if c is not None:
            g["cust"].add(c)
    return [
        (day, float(g["sales"]), g["qty"], float(g["price"]) / g["n"], len(g["cust"])) for day, g in days.items()
    ]


@settings(max_examples=20, deadline=None)
@given(LINES)
def test_cleaning_and_daily_sales_match_brute_force(spark, rows):
    bronze = spark.createDataFrame(rows, schemas.BRONZE)
    silver = cleaning.clean(bronze)
    kept = [r for r in rows if _valid(r[3], r[5])]
    assert silver.count() == len(kept)
    reasons = sorted(((r.invoice, r.quantity, r.reason) for r in cleaning.rejected_lines(bronze).collect()), key=repr)
    expected = sorted(((r[0], r[3], _reason(r[3], r[5])) for r in rows if not _valid(r[3], r[5])), key=repr)
    assert reasons == expected
    assert_same_rows(spark_rows(metrics.daily_sales(silver)), _gold(rows), rel=1e-12)


def test_daily_units_add_up_to_dated_silver(spark, sf001):
    silver = reports.silver_lines(spark, sf001)
    dated = silver.where("invoice_ts IS NOT NULL").agg({"quantity": "sum"}).first()[0]
    daily = metrics.daily_sales(silver).agg({"total_quantity": "sum"}).first()[0]
    assert dated == daily


def test_report_plans_stay_in_the_jvm(spark, sf001):
    for job in (
        reports.daily_sales,
        reports.monthly_sales,
        reports.country_daily_sales,
        reports.product_sales,
        reports.customer_sales,
        reports.top_products,
        reports.customer_countries,
        reports.rejected_lines,
        reports.repeated_lines,
        reports.bronze_null_profile,
    ):
        df = job(spark, sf001)
        df.collect()
        # After execution the adaptive plan is final and shows its codegen stages.
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__
        assert "*(" in plan, job.__name__
