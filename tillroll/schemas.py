"""Declared schemas of every layer and warehouse table.

Layers are read with these schemas rather than inferred, so an empty folder reads as an
empty table and a drifted file fails loudly instead of changing types downstream.
"""

from pyspark.sql import types as T

# The eight bronze columns, in landing order.
BRONZE_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)

BRONZE = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

SILVER = T.StructType(
    BRONZE.fields
    + [
        T.StructField("line_total", T.DoubleType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
    ]
)

GOLD = T.StructType(
    [
        T.StructField("invoice_date", T.DateType()),
        T.StructField("total_sales", T.DoubleType()),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("unique_customers", T.LongType()),
    ]
)

# Gold as stored: the date lives in the folder names, not in the files.
GOLD_FILE = T.StructType([f for f in GOLD.fields if f.name != "invoice_date"])

FEED = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("msg_id", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + BRONZE.fields
)

MONEY = T.DecimalType(38, 18)

DIM_DATE = T.StructType(
    [
        T.StructField("date_id", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
    ]
)

DIM_CUSTOMER = T.StructType(
    [
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
    ]
)

SALES_FACT = T.StructType(
    [
        T.StructField("sale_id", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("total_sales", MONEY),
        T.StructField("total_quantity", T.IntegerType()),
        T.StructField("avg_price", MONEY),
        T.StructField("unique_customers", T.IntegerType()),
    ]
)

# One row per day and customer; a day's anonymous lines share one row without a customer.
CUSTOMER_SALES = T.StructType(
    [
        T.StructField("sale_id", T.StringType()),
        T.StructField("date_id", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("total_sales", MONEY),
        T.StructField("total_quantity", T.IntegerType()),
        T.StructField("line_count", T.IntegerType()),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("names", T.LongType()),
        T.StructField("line_count", T.LongType()),
    ]
)

# The country of each customer's latest line of a day, which the history below is drawn from.
CUSTOMER_DAY = T.StructType(
    [
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("day", T.DateType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
    ]
)

CUSTOMER_HISTORY = T.StructType(
    [
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)

# Primary key of each warehouse table that loads append to.
WAREHOUSE_KEYS = {
    "dim_date": "date_id",
    "dim_customer": "customer_id",
    "sales_fact": "sale_id",
}

WAREHOUSE = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "sales_fact": SALES_FACT,
    "customer_sales": CUSTOMER_SALES,
    "dim_product": DIM_PRODUCT,
    "customer_day": CUSTOMER_DAY,
    "customer_history": CUSTOMER_HISTORY,
}

# A spreadsheet export as a binary file listing gives it.
WORKBOOK_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
