"""Sales measures by day, month, country, product and customer.

All measures are defined on silver lines: revenue is the sum of line totals, units the
sum of quantities, the mean price is over lines (not weighted by quantity) and
customers are distinct known customer ids.  Every grouping is one ``agg`` so Spark
plans a partial (map-side) aggregate before the shuffle; the one exact distinct count
adds a (key, customer) pre-aggregation, so even a customer holding a large share of
all lines reaches the shuffle as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.operators.cleaning import SILVER_SQL, keep_dated_lines


def _measures():
    return [
        C.total_sales().alias("total_sales"),
        C.total_quantity().alias("total_quantity"),
        C.avg_price().alias("avg_price"),
        C.unique_customers().alias("unique_customers"),
    ]


def daily_sales(silver: DataFrame) -> DataFrame:
    """One gold row per invoice date with a dated line: revenue, units, mean price, customers."""
    return (
        keep_dated_lines(silver)
        .groupBy(C.invoice_day().alias("invoice_date"))
        .agg(*_measures())
    )


def monthly_sales(silver: DataFrame) -> DataFrame:
    """The daily measures per calendar month, computed from lines (not from daily rows)."""
    return keep_dated_lines(silver).groupBy(C.month_start().alias("month")).agg(*_measures())


def country_daily_sales(silver: DataFrame) -> DataFrame:
    """The daily measures per (invoice date, country); a null country is its own group."""
    return (
        keep_dated_lines(silver)
        .groupBy(C.invoice_day().alias("invoice_date"), "country")
        .agg(*_measures())
    )


def product_sales(silver: DataFrame) -> DataFrame:
    """Revenue, units, lines and mean price per stock code over all silver lines."""
    return silver.groupBy("stock_code").agg(
        C.total_sales().alias("total_sales"),
        C.total_quantity().alias("total_quantity"),
        F.count(F.lit(1)).alias("line_count"),
        C.avg_price().alias("avg_price"),
    )


def customer_sales(silver: DataFrame) -> DataFrame:
    """Revenue, units, invoices, lines and first/last invoice day per known customer."""
    return (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            C.total_sales().alias("total_sales"),
            C.total_quantity().alias("total_quantity"),
            F.count_distinct("invoice").alias("invoices"),
            F.count(F.lit(1)).alias("line_count"),
            F.min(C.invoice_day()).alias("first_day"),
            F.max(C.invoice_day()).alias("last_day"),
        )
    )


def top_by_revenue(totals: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the largest ``total_sales``; ties go to the smaller key.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a merge of at
    most ``n`` rows per partition, so no task ever holds more than that.
    """
    order = [F.col("total_sales").desc(), F.col(key).asc()]
    top = totals.select(key, "total_sales").orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, "total_sales"
    )


def top_products(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stock codes with the highest revenue."""
    return top_by_revenue(product_sales(silver), "stock_code", n)


def top_customers(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` known customers with the highest revenue."""
    return top_by_revenue(customer_sales(silver), "customer_id", n)


# The measures as DuckDB SQL, written out once so every grouping below states them the
# same way: exact decimal sums cast back to double, and the mean over lines.
_MEASURES_SQL = """
       SUM(line_total) AS total_sales,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       AVG(price) AS avg_price,
       COUNT(DISTINCT customer_id) AS unique_customers"""

# One row per invoice date: the daily aggregate as DuckDB SQL over ``invoice_lines``.
DAILY_SALES_SQL = f"""
SELECT CAST(invoice_ts AS DATE) AS invoice_date,{_MEASURES_SQL}
FROM ({SILVER_SQL}) WHERE invoice_ts IS NOT NULL
GROUP BY 1
"""

# One row per calendar month, as DuckDB SQL.
MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month,{_MEASURES_SQL}
FROM ({SILVER_SQL}) WHERE invoice_ts IS NOT NULL
GROUP BY 1
"""

# One row per (invoice date, country), as DuckDB SQL.
COUNTRY_DAILY_SALES_SQL = f"""
SELECT CAST(invoice_ts AS DATE) AS invoice_date, country,{_MEASURES_SQL}
FROM ({SILVER_SQL}) WHERE invoice_ts IS NOT NULL
GROUP BY 1, 2
"""

# Per stock code over all silver lines, as DuckDB SQL.
PRODUCT_SALES_SQL = f"""
SELECT stock_code,
       SUM(line_total) AS total_sales,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       COUNT(*) AS line_count,
       AVG(price) AS avg_price
FROM ({SILVER_SQL}) GROUP BY 1
"""

# Per known customer over all silver lines, as DuckDB SQL.
CUSTOMER_SALES_SQL = f"""
SELECT customer_id,
       SUM(line_total) AS total_sales,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       COUNT(DISTINCT invoice) AS invoices,
       COUNT(*) AS line_count,
       MIN(CAST(invoice_ts AS DATE)) AS first_day,
       MAX(CAST(invoice_ts AS DATE)) AS last_day
FROM ({SILVER_SQL}) WHERE customer_id IS NOT NULL GROUP BY 1
"""

# The ten stock codes with the highest revenue, as DuckDB SQL.
TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, stock_code) AS INTEGER) AS rank,
       stock_code, total_sales
FROM ({PRODUCT_SALES_SQL}) ORDER BY total_sales DESC, stock_code LIMIT 10
"""

# The ten known customers with the highest revenue, as DuckDB SQL.
TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_sales
FROM ({CUSTOMER_SALES_SQL}) ORDER BY total_sales DESC, customer_id LIMIT 10
"""
