"""The web-shop feed: one row per delivery of a line message, with redeliveries.

A message (``msg_id``) may arrive several times with equal line columns and later
``received_at``.  Its first delivery is the one with the earliest ``received_at``, a
tie going to the smaller ``delivery_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import cleaning

# A message's first delivery: earliest arrival, then smallest delivery id.
FIRST_DELIVERY_ORDER = ("received_at", "delivery_id")


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per message: its first delivery, all columns unchanged.

    ``row_number() == 1`` over the message lets Spark insert a map-side group limit
    before the shuffle, so a message delivered many times reaches the shuffle once
    per map task; the final pick sorts only the surviving rows of each message.
    """
    w = Window.partitionBy("msg_id").orderBy(*FIRST_DELIVERY_ORDER)
    return feed.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def redeliveries(feed: DataFrame) -> DataFrame:
    """Messages delivered more than once: count, first/last arrival and first delivery id."""
    return (
        feed.groupBy("msg_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.min_by("delivery_id", F.struct("received_at", "delivery_id")).alias("first_delivery_id"),
        )
        .where(F.col("deliveries") > 1)
    )


def feed_bronze(feed: DataFrame) -> DataFrame:
    """First deliveries as landed bronze: message id, delivery, arrival and the eight columns."""
    return first_deliveries(feed).select(
        "msg_id", "delivery_id", "received_at", *schemas.BRONZE_COLUMNS
    )


def feed_silver(feed: DataFrame) -> DataFrame:
    """One silver line per message whose line passes cleaning, with its first arrival."""
    first = first_deliveries(feed)
    silver = cleaning.derive_line_columns(cleaning.keep_valid_lines(first))
    return silver.select("msg_id", "received_at", *schemas.SILVER.fieldNames())


# First deliveries as DuckDB SQL over ``invoice_feed``.
FIRST_DELIVERIES_SQL = """
SELECT * EXCLUDE (_n) FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at, delivery_id) AS _n
  FROM invoice_feed) WHERE _n = 1
"""

# Messages delivered more than once, as DuckDB SQL.
REDELIVERIES_SQL = """
SELECT msg_id, COUNT(*) AS deliveries, MIN(received_at) AS first_received_at,
       MAX(received_at) AS last_received_at,
       arg_min(delivery_id, (received_at, delivery_id)) AS first_delivery_id
FROM invoice_feed GROUP BY msg_id HAVING COUNT(*) > 1
"""

# One silver line per message, as DuckDB SQL.
FEED_SILVER_SQL = rf"""
SELECT msg_id, received_at, invoice, stock_code, description, quantity, invoice_date, price,
       customer_id, country, CAST(quantity AS DOUBLE) * price AS line_total,
       CASE WHEN regexp_full_match(invoice_date, '\d{{4}}-\d{{2}}-\d{{2}}([ T]\d{{2}}:\d{{2}}:\d{{2}})?')
            THEN TRY_CAST(invoice_date AS TIMESTAMP) END AS invoice_ts
FROM ({FIRST_DELIVERIES_SQL})
WHERE quantity > 0 AND price > 0 AND isfinite(price)
"""
