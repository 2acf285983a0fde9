"""Lake jobs over the input tables: silver and gold writes, rewrites, ranges and merges.

Each job writes under a fresh folder of the session's shared storage and returns what
it wrote, read back from the files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import columns as C
from tillroll.operators import cleaning, feed, metrics
from tillroll.plans import pipeline
from tillroll.sources import layers

NOVEMBER_2023 = (dt.date(2023, 11, 1), dt.date(2023, 11, 30))


def _paths(spark: SparkSession, folder: str) -> pipeline.Paths:
    return pipeline.Paths(layers.table_path(folder, "invoice_lines"), layers.work_root(spark, "lake"))


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bronze into a silver folder (and a quarantine beside it); silver read back."""
    p = _paths(spark, folder)
    pipeline.bronze_to_silver(spark, p.bronze, p.silver, p.quarantine)
    return layers.read_silver(spark, p.silver)


def _write_gold(spark: SparkSession, folder: str) -> pipeline.Paths:
    p = _paths(spark, folder)
    pipeline.bronze_to_silver(spark, p.bronze, p.silver)
    pipeline.silver_to_gold(spark, p.silver, p.gold)
    return p


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver, then gold one folder per date; gold read back from its folders."""
    return layers.read_gold(spark, _write_gold(spark, folder).gold)


def gold_quality_check(spark: SparkSession, folder: str) -> DataFrame:
    """Write gold, read it back and apply the two rules; raises naming every failed rule."""
    return pipeline.gold_quality_check(spark, _write_gold(spark, folder).gold)


def gold_between(spark: SparkSession, folder: str, start=NOVEMBER_2023[0], end=NOVEMBER_2023[1]) -> DataFrame:
    """Write gold, then read only the date folders of [start, end]."""
    return layers.read_gold(spark, _write_gold(spark, folder).gold, start, end)


def gold_month_rewrite(spark: SparkSession, folder: str, start=NOVEMBER_2023[0], end=NOVEMBER_2023[1]) -> DataFrame:
    """Write full gold, then overwrite it from one month's lines: other dates disappear."""
    p = _write_gold(spark, folder)
    silver = layers.read_silver(spark, p.silver)
    day = C.invoice_day()
    month = silver.where((day >= F.lit(start)) & (day <= F.lit(end)))
    layers.write_gold(metrics.daily_sales(month), p.gold)
    return layers.read_gold(spark, p.gold)


def gold_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write gold from bronze lines, then merge the feed's lines, rewriting only touched days.

    Touched days are the invoice dates of feed lines with a readable time.  Each is
    recomputed from the lines of both sources (the exact distinct-customer count cannot
    be merged from daily rows) and its folder replaced; other folders are not touched.
    Silver lies in one folder per month, and only the touched months are read again.
    """
    p = _paths(spark, folder)
    layers.write_silver_by_month(cleaning.clean(layers.read_bronze(spark, p.bronze)), p.silver)
    history = layers.read_silver_by_month(spark, p.silver)
    layers.write_gold(metrics.daily_sales(history), p.gold)
    feed_lines = feed.feed_silver(layers.read_table(spark, folder, "invoice_feed")).select(*schemas.SILVER.fieldNames())
    feed_path = f"{p.root}/feed_silver"
    feed_lines.write.mode("overwrite").parquet(feed_path)
    arrived = layers.read_silver(spark, feed_path)
    touched = arrived.where(F.col("invoice_ts").isNotNull()).select(C.invoice_day().alias("_day")).distinct()
    months = [r[0] for r in touched.select(F.date_format("_day", "yyyy-MM")).distinct().collect()]  # one value a month
    lines = history.where(F.col("month").isin(months)).drop("month").unionByName(arrived)
    affected = lines.join(touched, C.invoice_day() == F.col("_day"), "left_semi")
    layers.merge_gold_days(metrics.daily_sales(affected), p.gold)
    return layers.read_gold(spark, p.gold)


def feed_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Feed messages delivered more than once."""
    return feed.redeliveries(layers.read_table(spark, folder, "invoice_feed"))


def feed_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """One silver line per feed message that passes cleaning."""
    return feed.feed_silver(layers.read_table(spark, folder, "invoice_feed"))


def feed_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily measures over the feed, each message counted once however often it arrived."""
    return metrics.daily_sales(feed_to_silver(spark, folder))


# The same results as DuckDB SQL over the input tables, for the tests.
SILVER_SQL = cleaning.SILVER_SQL
GOLD_SQL = metrics.DAILY_SALES_SQL
GOLD_QUALITY_CHECK_SQL = f"""
SELECT 'Non-positive total_sales present' AS rule, COUNT(*) FILTER (WHERE total_sales <= 0) AS violations,
       COUNT(*) FILTER (WHERE total_sales <= 0) = 0 AS passed FROM ({GOLD_SQL})
UNION ALL
SELECT 'Non-positive total_quantity present', COUNT(*) FILTER (WHERE total_quantity <= 0),
       COUNT(*) FILTER (WHERE total_quantity <= 0) = 0 FROM ({GOLD_SQL})
"""
GOLD_NOVEMBER_2023_SQL = f"SELECT * FROM ({GOLD_SQL}) WHERE invoice_date BETWEEN DATE '2023-11-01' AND DATE '2023-11-30'"
GOLD_WITH_FEED_SQL = f"""
SELECT CAST(invoice_ts AS DATE) AS invoice_date,
       SUM(line_total) AS total_sales,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       AVG(price) AS avg_price,
       COUNT(DISTINCT customer_id) AS unique_customers
FROM (SELECT * FROM ({cleaning.SILVER_SQL})
      UNION ALL SELECT * EXCLUDE (msg_id, received_at) FROM ({feed.FEED_SILVER_SQL}))
WHERE invoice_ts IS NOT NULL GROUP BY 1
"""
FEED_DAILY_SALES_SQL = f"""
SELECT CAST(invoice_ts AS DATE) AS invoice_date,
       SUM(line_total) AS total_sales,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       AVG(price) AS avg_price,
       COUNT(DISTINCT customer_id) AS unique_customers
FROM ({feed.FEED_SILVER_SQL}) WHERE invoice_ts IS NOT NULL GROUP BY 1
"""
