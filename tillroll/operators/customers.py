"""What customers do over time: retention, activity, countries, and returns matched to purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import columns as C
from tillroll.operators.cleaning import SILVER_SQL, derive_line_columns, keep_dated_lines, standardize_names
from tillroll.operators.warehouse import as_int

#: Earlier dates are placeholders such as 1900-01-01, not first purchases.
COHORT_START = dt.date(2022, 1, 1)
_SMALL, _CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def customer_cohorts(silver: DataFrame, start: dt.date = COHORT_START) -> DataFrame:
    """Per month of first purchase and month since: customers who bought again, and for how much.

    Lines are reduced to one row per customer and month before any window, so a customer
    with many lines weighs no more than one with a line a month.
    """
    lines = keep_dated_lines(silver).where(F.col("customer_id").isNotNull() & (C.invoice_day() >= F.lit(start)))
    months = lines.groupBy("customer_id", C.month_start().alias("month")).agg(F.sum("line_total").alias("sales"))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = months.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), C.total_sales("sales").alias("total_sales")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "total_sales",
    )


def returned_purchases(bronze: DataFrame) -> DataFrame:
    """Each return of a known customer with their latest earlier purchase of the same product.

    The search has two levels, so that a customer and product with very many lines is spread
    over its days: first the purchases of the return's own day, then the last purchase of
    the nearest earlier day with one. Ties in time go to the smallest invoice.
    """
    lines = derive_line_columns(standardize_names(bronze)).where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull())
    lines = lines.withColumns({"code": F.translate("stock_code", _SMALL, _CAPITAL), "day": C.invoice_day()})
    key = ["customer_id", "code", "day"]
    bought = lines.where(C.is_valid_line()).groupBy(*key, "invoice_ts").agg(F.min("invoice").alias("invoice"))
    bought = bought.withColumn("purchase", F.struct("invoice_ts", "invoice"))
    returned = lines.where((F.col("quantity") < 0) & (F.col("price") > 0) & C.finite("price"))

    # Within a day, purchases come before returns of the same time.
    in_time = Window.partitionBy(*key).orderBy("invoice_ts", F.col("purchase").isNull())
    both = returned.unionByName(bought.select(*key, "invoice_ts", "purchase"), allowMissingColumns=True)
    same_day = both.withColumn("same_day", F.last("purchase", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))

    days = both.groupBy(*key).agg(F.max("purchase").alias("purchase"))
    by_day = Window.partitionBy("customer_id", "code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*key, F.last("purchase", ignorenulls=True).over(by_day).alias("earlier"))

    found = F.coalesce("same_day", "earlier")
    return same_day.where(F.col("purchase").isNull()).join(days, key).select(
        "invoice",
        "stock_code",
        "customer_id",
        F.col("invoice_ts").alias("return_ts"),
        (-F.col("quantity")).cast("long").alias("returned_quantity"),
        (-F.col("line_total")).alias("returned_value"),
        found["invoice"].alias("purchase_invoice"),
        found["invoice_ts"].alias("purchase_ts"),
    )


#: Days over which a customer counts as active after buying, the day itself included.
ACTIVE_DAYS = 28


def rolling_unique_customers(silver: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """For each day with a sale, the exact number of known customers who bought in the ``days`` up to it.

    A customer is active from each purchase on. Purchases less than ``days`` apart make one
    stretch, so each stretch only adds one where it starts and takes one off where it ends, and
    the running sum of both is the number of active customers. No purchase is copied to the days
    that it counts for. The running sum goes over one row per date.
    """
    lines = keep_dated_lines(silver).select("customer_id", C.invoice_day().alias("day"))
    bought = lines.distinct()
    in_order = Window.partitionBy("customer_id").orderBy("day")
    known = bought.where("customer_id is not null").select(
        "day",
        F.coalesce(F.lag("day").over(in_order) < F.date_sub("day", days), F.lit(True)).alias("starts"),
        F.coalesce(F.lead("day").over(in_order) > F.date_add("day", days), F.lit(True)).alias("ends"),
    )
    changes = [(F.when(F.col("starts"), F.col("day")), 1), (F.when(F.col("ends"), F.date_add("day", days)), -1)]
    change = known.select(F.inline(F.array(*(F.struct(day.alias("day"), F.lit(n).alias("change")) for day, n in changes))))
    sales = bought.select("day", F.lit(0).alias("change"), F.lit(True).alias("sold"))
    by_day = change.where("day is not null").unionByName(sales, allowMissingColumns=True).groupBy("day").agg(F.sum("change").alias("change"), F.max("sold").alias("sold"))
    active = F.sum("change").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return by_day.withColumn("active", active).where("sold").select(F.col("day").alias("invoice_date"), F.col("active").alias("unique_customers_28d"))


def latest_country(days: DataFrame) -> DataFrame:
    """One row per customer and day: the country of the latest line, of equally late ones the smallest."""
    by_time = days.groupBy("customer_id", "day", "invoice_ts").agg(F.min("country").alias("country"))
    last = by_time.groupBy("customer_id", "day").agg(F.max(F.struct("invoice_ts", "country")).alias("last"))
    return last.select("customer_id", "day", "last.invoice_ts", "last.country")


def country_days(silver: DataFrame) -> DataFrame:
    """The country of each known customer on each day with a line that names one."""
    lines = keep_dated_lines(silver).where("customer_id is not null and country is not null")
    return latest_country(lines.select(as_int("customer_id").alias("customer_id"), C.invoice_day().alias("day"), "invoice_ts", "country"))


def recorded_countries(dim_customer: DataFrame) -> DataFrame:
    """The countries of a customer dimension, as what was known before the first day."""
    missing = [F.lit(None).cast(schemas.CUSTOMER_DAY[c].dataType).alias(c) for c in ("day", "invoice_ts")]
    return dim_customer.select("customer_id", *missing, "country")


def country_history(days: DataFrame) -> DataFrame:
    """The countries of each customer one after the other, from one row per customer and day.

    ``valid_from`` is null where a recorded country begins, and ``valid_to``, the first day that no
    longer belongs to the period, is null in a customer's last row.
    """
    in_order = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("day"))
    first = F.row_number().over(in_order) == 1
    begins = days.withColumn("begins", first | ~F.col("country").eqNullSafe(F.lag("country").over(in_order))).where("begins")
    return begins.select("customer_id", "country", F.col("day").alias("valid_from"), F.lead("day").over(in_order).alias("valid_to"))


# Active customers of the last 28 days, as DuckDB SQL.
ROLLING_CUSTOMERS_SQL = f"""
WITH bought AS (SELECT DISTINCT CAST(invoice_ts AS DATE) AS day, customer_id FROM ({SILVER_SQL}) WHERE invoice_ts IS NOT NULL)
SELECT d.day AS invoice_date, COUNT(DISTINCT b.customer_id) AS unique_customers_28d
FROM (SELECT DISTINCT day FROM bought) d JOIN bought b ON b.day BETWEEN d.day - 27 AND d.day GROUP BY 1
"""

# Countries of each customer over time, as DuckDB SQL.
COUNTRY_HISTORY_SQL = f"""
WITH lines AS (
  SELECT customer_id, CAST(invoice_ts AS DATE) AS day, country,
         ROW_NUMBER() OVER (PARTITION BY customer_id, CAST(invoice_ts AS DATE) ORDER BY invoice_ts DESC, country) AS nth
  FROM ({SILVER_SQL}) WHERE customer_id IS NOT NULL AND country IS NOT NULL AND invoice_ts IS NOT NULL),
known AS (
  SELECT customer_id, day, country FROM lines WHERE nth = 1
  UNION ALL SELECT customer_id, NULL, country FROM wh_dim_customer),
runs AS (
  SELECT *, ROW_NUMBER() OVER w = 1 OR country IS DISTINCT FROM LAG(country) OVER w AS begins FROM known
  WINDOW w AS (PARTITION BY customer_id ORDER BY day NULLS FIRST))
SELECT CAST(customer_id AS INTEGER) AS customer_id, country, day AS valid_from,
       LEAD(day) OVER (PARTITION BY customer_id ORDER BY day NULLS FIRST) AS valid_to
FROM runs WHERE begins
"""

# Retention per month of first purchase, as DuckDB SQL.
CUSTOMER_COHORTS_SQL = f"""
WITH lines AS (
  SELECT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month, line_total FROM ({SILVER_SQL})
  WHERE customer_id IS NOT NULL AND CAST(invoice_ts AS DATE) >= DATE '{COHORT_START}'),
first AS (SELECT customer_id, MIN(month) AS cohort_month FROM lines GROUP BY 1),
size AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM first GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       COUNT(DISTINCT customer_id) AS active_customers,
       COUNT(DISTINCT customer_id) / cohort_size AS retention, SUM(line_total) AS total_sales
FROM lines JOIN first USING (customer_id) JOIN size USING (cohort_month) GROUP BY 1, 2, 3
"""

# Returns with the purchase that each most likely undoes, as DuckDB SQL.
RETURNED_PURCHASES_SQL = f"""
WITH bought AS (
  SELECT customer_id, translate(stock_code, '{_SMALL}', '{_CAPITAL}') AS code, invoice_ts, MIN(invoice) AS invoice
  FROM ({SILVER_SQL}) WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY 1, 2, 3),
returned AS (
  SELECT *, -quantity AS units, translate(stock_code, '{_SMALL}', '{_CAPITAL}') AS code FROM (
    {SILVER_SQL.replace("quantity > 0", "quantity < 0")}) WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL)
SELECT r.invoice, r.stock_code, r.customer_id, r.invoice_ts AS return_ts, CAST(r.units AS BIGINT) AS returned_quantity,
       -r.line_total AS returned_value, b.invoice AS purchase_invoice, b.invoice_ts AS purchase_ts
FROM returned r ASOF LEFT JOIN bought b
  ON r.customer_id = b.customer_id AND r.code = b.code AND r.invoice_ts >= b.invoice_ts
"""
