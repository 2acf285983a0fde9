"""Read-only reports over bronze invoice lines.

None of these jobs writes files: each reads ``invoice_lines`` from the input folder,
cleans it in the same plan and aggregates, so Catalyst prunes the scan to the columns
the report needs and pushes the validity filter into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.operators import cleaning, customers, metrics, products, profiling
from tillroll.plans import pipeline
from tillroll.sources import layers
from tillroll.sources.layers import read_table


def bronze_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze invoice lines with their declared types."""
    return read_table(spark, folder, "invoice_lines").select(*schemas.BRONZE_COLUMNS)


def silver_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Silver lines cleaned from bronze in the same plan (nothing written)."""
    return cleaning.clean(bronze_lines(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units, mean unit price and distinct customers per invoice day."""
    return metrics.daily_sales(silver_lines(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The daily measures per calendar month, from lines rather than from daily gold."""
    return metrics.monthly_sales(silver_lines(spark, folder))


def country_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The daily measures split by invoice country."""
    return metrics.country_daily_sales(silver_lines(spark, folder))


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units, lines and mean unit price per stock code."""
    return metrics.product_sales(silver_lines(spark, folder))


def customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units, invoices, lines and first/last invoice day per known customer."""
    return metrics.customer_sales(silver_lines(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stock codes with the highest revenue."""
    return metrics.top_products(silver_lines(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten known customers with the highest revenue."""
    return metrics.top_customers(silver_lines(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer retention: who buys again in the months after their first purchase."""
    return customers.customer_cohorts(silver_lines(spark, folder))


def returned_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Returns matched to the purchases they undo, to correct revenue on the day of sale."""
    return customers.returned_purchases(bronze_lines(spark, folder))


def rolling_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers: for each day, those who bought in the 28 days up to it."""
    return customers.rolling_unique_customers(silver_lines(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products on at least one percent of all invoices, as a base for recommendations."""
    return products.bought_together(silver_lines(spark, folder))


def customer_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (customer, country) pairs among valid lines: the customer dimension's source."""
    return cleaning.customer_countries(silver_lines(spark, folder))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cleaning writes to quarantine beside silver, each with its first failing test."""
    root = layers.work_root(spark, "cleaning")
    pipeline.bronze_to_silver(spark, layers.table_path(folder, "invoice_lines"), f"{root}/silver", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def undated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines whose invoice time cannot be read."""
    return cleaning.undated_lines(silver_lines(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze lines identical in all eight columns, with their number of copies."""
    return profiling.repeated_lines(bronze_lines(spark, folder))


def bronze_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per bronze column: rows, nulls and distinct non-null values."""
    return profiling.null_profile(bronze_lines(spark, folder))
