"""Warehouse jobs over the input tables: loads, what they would insert, and checks.

The warehouse as it stands before a load is given as three tables (``wh_dim_customer``,
``wh_dim_date``, ``wh_sales_fact``).  Jobs that write start a fresh warehouse folder
from them under the session's shared storage and load into that, so the inputs are
never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.operators import cleaning, metrics, products, quality, star, warehouse
from tillroll.plans import pipeline
from tillroll.plans.reports import bronze_lines, silver_lines
from tillroll.sources import layers
from tillroll.sources.warehouse_store import TABLE_ORDER, WarehouseStore

BATCH_ID = "b1"
SOURCE_TABLES = {"dim_customer": "wh_dim_customer", "dim_date": "wh_dim_date", "sales_fact": "wh_sales_fact"}


def existing_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The warehouse before this load, in warehouse types."""
    out = {}
    for table, source in SOURCE_TABLES.items():
        df = layers.read_table(spark, folder, source)
        out[table] = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schemas.WAREHOUSE[table].fields])
    return out


def fresh_store(spark: SparkSession, folder: str, root: str | None = None) -> WarehouseStore:
    """A new warehouse folder started from the given warehouse tables."""
    store = WarehouseStore(spark, f"{root or layers.work_root(spark, 'warehouse')}/warehouse")
    store.restore(existing_tables(spark, folder))
    return store


def _gold(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.daily_sales(silver_lines(spark, folder))


def new_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers a load would insert: unseen ones, once each, with their smallest country."""
    pairs = cleaning.customer_countries(silver_lines(spark, folder))
    return warehouse.new_dim_customers(pairs, existing_tables(spark, folder)["dim_customer"])


def new_dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Gold dates a load would insert, with new surrogate keys."""
    return warehouse.new_dim_dates(_gold(spark, folder), existing_tables(spark, folder)["dim_date"])


def new_sales_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Facts a load of batch ``b1`` would append: one per gold day, in warehouse types."""
    return warehouse.new_sales_facts(_gold(spark, folder), existing_tables(spark, folder)["sales_fact"], BATCH_ID)


def warehouse_typed_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold in warehouse types; a null, non-finite or out-of-range measure fails the job."""
    return warehouse.to_warehouse_types(_gold(spark, folder))


def _load(spark: SparkSession, folder: str, store: WarehouseStore, batch_id: str = BATCH_ID, **kw) -> DataFrame:
    silver = silver_lines(spark, folder)
    return store.load(silver, metrics.daily_sales(silver), batch_id, **kw)


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load batch ``b1`` into a copy of the warehouse; rows before, inserted and after per table."""
    return _load(spark, folder, fresh_store(spark, folder))


def dim_customer_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension after a load: existing rows unchanged plus new customers."""
    store = fresh_store(spark, folder)
    _load(spark, folder, store)
    return store.read("dim_customer")


def dim_date_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension after a load, flagging the dates that were loaded before."""
    from pyspark.sql import functions as F

    store = fresh_store(spark, folder)
    earlier = layers.read_table(spark, folder, "wh_dim_date").select("date_id", F.lit(True).alias("loaded_before"))
    _load(spark, folder, store)
    after = store.read("dim_date")
    return after.join(earlier, "date_id", "left").select(
        "invoice_date", "date_id", F.coalesce("loaded_before", F.lit(False)).alias("loaded_before")
    )


def sales_fact_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per date after a load: earlier copies plus one per gold day."""
    store = fresh_store(spark, folder)
    _load(spark, folder, store)
    return warehouse.facts_per_date(store.read("sales_fact"))


def _with_new_rows(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    current = existing_tables(spark, folder)
    silver = silver_lines(spark, folder)
    # Gold feeds the new dates and the new facts: computed once.
    gold = layers.checkpointed(metrics.daily_sales(silver))
    new = {
        "dim_customer": warehouse.new_dim_customers(cleaning.customer_countries(silver), current["dim_customer"]),
        "dim_date": warehouse.new_dim_dates(gold, current["dim_date"]),
        "sales_fact": warehouse.new_sales_facts(gold, current["sales_fact"], BATCH_ID),
    }
    return {t: current[t].unionByName(new[t]) for t in TABLE_ORDER}


def warehouse_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Primary and unique keys over existing plus to-be-inserted rows, before any write."""
    return warehouse.key_report(_with_new_rows(spark, folder))


def fact_date_references(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan fact dates over existing plus to-be-inserted rows, before any write."""
    both = _with_new_rows(spark, folder)
    return quality.check_references(both["sales_fact"], both["dim_date"], ["invoice_date"])


def preview_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Ten fact rows, by date (nulls last) then sale id."""
    return warehouse.preview_facts(existing_tables(spark, folder)["sales_fact"])


def facts_between(
    spark: SparkSession, folder: str, start: dt.date = dt.date(2023, 11, 1), end: dt.date = dt.date(2023, 11, 30)
) -> DataFrame:
    """Facts of an inclusive date range (November 2023 unless given)."""
    return warehouse.facts_between(existing_tables(spark, folder)["sales_fact"], start, end)


def fact_reload_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates loaded more than once, with the number of distinct measure sets."""
    return warehouse.reload_duplicates(existing_tables(spark, folder)["sales_fact"])


def fact_gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per date, the stored facts against gold computed from the lines (see
    :func:`tillroll.operators.warehouse.reconcile_facts`): partial, doubled or drifted loads."""
    gold = metrics.daily_sales(silver_lines(spark, folder))
    return warehouse.reconcile_facts(existing_tables(spark, folder)["sales_fact"], gold)


def fact_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The project's two rules over the stored facts, as a report (does not raise)."""
    return quality.quality_report(existing_tables(spark, folder)["sales_fact"], warehouse.fact_rules())


def fact_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The rules over the stored facts; raises one error naming every failed rule."""
    return quality.quality_gate(existing_tables(spark, folder)["sales_fact"], warehouse.fact_rules())


def customer_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with several countries, the one a load would choose and the recorded one."""
    pairs = cleaning.customer_countries(silver_lines(spark, folder))
    return warehouse.country_conflicts(pairs, layers.read_table(spark, folder, "wh_dim_customer"))


def dim_customer_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension customers whose recorded country is on none of their current lines."""
    pairs = cleaning.customer_countries(silver_lines(spark, folder))
    return warehouse.customer_drift(pairs, layers.read_table(spark, folder, "wh_dim_customer"))


def warehouse_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create the three tables if absent (twice, to show it keeps rows) and describe them."""
    store = fresh_store(spark, folder)
    store.create()
    store.create()
    # Described from the files' own schemas, so the output shows the stored types.
    return warehouse.describe({t: spark.read.parquet(store.path(t)) for t in TABLE_ORDER})


def sales_fact_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table that reruns filled with repeated facts, repaired to one right fact per date."""
    store = fresh_store(spark, folder)
    report = store.repair_facts(_gold(spark, folder))
    facts = store.read("sales_fact").join(report, "invoice_date")
    return facts.select("invoice_date", "sale_id", "total_sales", "total_quantity", "avg_price", "unique_customers", "source", "facts_before")


def star_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load facts by day and customer that refer to both dimensions, and show them by country."""
    store = fresh_store(spark, folder)
    store.load_customer_sales(silver_lines(spark, folder))
    return star.by_customer_country(store.read("customer_sales"), store.read("dim_customer"))


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product dimension, with one clean name per product, from all lines."""
    store = fresh_store(spark, folder)
    store.replace("dim_product", products.product_dimension(bronze_lines(spark, folder)))
    return store.read("dim_product")


def customer_country_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write which country each customer had from when to when, so that old sales keep theirs."""
    store = fresh_store(spark, folder)
    store.load_customer_history(silver_lines(spark, folder))
    return store.read("customer_history")


def run_root(spark: SparkSession, name: str) -> str:
    return layers.work_root(spark, name)


def bronze_path(folder: str) -> str:
    return layers.table_path(folder, "invoice_lines")


def daily_etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain once with batch ``b1``: row counts of silver, gold and the warehouse."""
    root = run_root(spark, "etl")
    store = fresh_store(spark, folder, root)
    return pipeline.run_pipeline(spark, bronze_path(folder), root, BATCH_ID, warehouse=store.location)


def etl_replay_same_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the chain with ``b1``, again with ``b1`` (a retry) and then with ``b2``."""
    root = run_root(spark, "etl")
    store = fresh_store(spark, folder, root)
    runs = []
    for batch in ("b1", "b1", "b2"):
        counts = pipeline.run_pipeline(spark, bronze_path(folder), root, batch, warehouse=store.location).collect()
        runs.append({r["table_name"]: r["row_count"] for r in counts})
    rows = [(t, runs[0][t], runs[1][t], runs[2][t]) for t in TABLE_ORDER]
    return spark.createDataFrame(
        rows, "table_name string, after_first bigint, after_replay bigint, after_new_batch bigint"
    )


def load_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """A load stopped after the dimensions, then run again to completion; final row counts."""
    store = fresh_store(spark, folder)
    _load(spark, folder, store, publish=("dim_customer", "dim_date"))
    report = _load(spark, folder, store).collect()
    return spark.createDataFrame(
        [(r["table_name"], r["rows_after"]) for r in report], "table_name string, row_count bigint"
    )



# ---------------------------------------------------------------------------------
# The same results as DuckDB SQL over the input tables, as independent statements for
# the tests.  Keys follow ``surrogate_key``: md5 of 'table|parts' as 8-4-4-4-12 hex.
# ---------------------------------------------------------------------------------


def _uuid_sql(expr: str) -> str:
    h = f"md5({expr})"
    return (
        f"substr({h},1,8) || '-' || substr({h},9,4) || '-' || substr({h},13,4) || '-' || "
        f"substr({h},17,4) || '-' || substr({h},21,12)"
    )


# Rows a load of batch b1 would insert, one CTE per table.
_NEW_ROWS_SQL = f"""
WITH gold AS ({metrics.DAILY_SALES_SQL}),
pairs AS ({cleaning.CUSTOMER_COUNTRIES_SQL}),
new_customers AS (
  SELECT CAST(customer_id AS INTEGER) AS customer_id, MIN(country) AS country FROM pairs
  WHERE customer_id NOT IN (SELECT customer_id FROM wh_dim_customer)
  GROUP BY customer_id),
new_dates AS (
  SELECT {_uuid_sql("'dim_date|' || CAST(invoice_date AS VARCHAR)")} AS date_id, invoice_date FROM gold
  WHERE invoice_date NOT IN (SELECT invoice_date FROM wh_dim_date WHERE invoice_date IS NOT NULL)),
new_facts AS (
  SELECT * FROM (
    SELECT {_uuid_sql("'sales_fact|b1|' || CAST(invoice_date AS VARCHAR)")} AS sale_id, invoice_date,
           CAST(total_sales AS DECIMAL(38,18)) AS total_sales, CAST(total_quantity AS INTEGER) AS total_quantity,
           CAST(avg_price AS DECIMAL(38,18)) AS avg_price, CAST(unique_customers AS INTEGER) AS unique_customers
    FROM gold)
  WHERE sale_id NOT IN (SELECT sale_id FROM wh_sales_fact)),
all_customers AS (SELECT CAST(customer_id AS INTEGER) AS customer_id, country FROM wh_dim_customer
                  UNION ALL SELECT * FROM new_customers),
all_dates AS (SELECT date_id, invoice_date FROM wh_dim_date UNION ALL SELECT * FROM new_dates),
all_facts AS (SELECT * FROM wh_sales_fact UNION ALL SELECT * FROM new_facts)
"""

NEW_DIM_CUSTOMERS_SQL = _NEW_ROWS_SQL + "SELECT * FROM new_customers"
NEW_DIM_DATES_SQL = _NEW_ROWS_SQL + "SELECT * FROM new_dates"
NEW_SALES_FACTS_SQL = _NEW_ROWS_SQL + "SELECT * FROM new_facts"
DIM_CUSTOMER_AFTER_LOAD_SQL = _NEW_ROWS_SQL + "SELECT * FROM all_customers"
DIM_DATE_AFTER_LOAD_SQL = (
    _NEW_ROWS_SQL
    + "SELECT invoice_date, date_id, date_id IN (SELECT date_id FROM wh_dim_date) AS loaded_before FROM all_dates"
)
SALES_FACT_AFTER_LOAD_SQL = _NEW_ROWS_SQL + "SELECT invoice_date, COUNT(*) AS facts FROM all_facts GROUP BY 1"
WAREHOUSE_LOAD_SQL = (
    _NEW_ROWS_SQL
    + """
SELECT 'dim_customer' AS table_name, (SELECT COUNT(*) FROM wh_dim_customer) AS rows_before,
       (SELECT COUNT(*) FROM new_customers) AS rows_inserted, (SELECT COUNT(*) FROM all_customers) AS rows_after
UNION ALL SELECT 'dim_date', (SELECT COUNT(*) FROM wh_dim_date), (SELECT COUNT(*) FROM new_dates),
       (SELECT COUNT(*) FROM all_dates)
UNION ALL SELECT 'sales_fact', (SELECT COUNT(*) FROM wh_sales_fact), (SELECT COUNT(*) FROM new_facts),
       (SELECT COUNT(*) FROM all_facts)
"""
)
LOAD_RESUME_AFTER_STOP_SQL = f"SELECT table_name, rows_after AS row_count FROM ({WAREHOUSE_LOAD_SQL})"
DAILY_ETL_RUN_SQL = (
    _NEW_ROWS_SQL
    + f"""
SELECT 'silver' AS table_name, (SELECT COUNT(*) FROM ({cleaning.SILVER_SQL})) AS row_count
UNION ALL SELECT 'gold', (SELECT COUNT(*) FROM gold)
UNION ALL SELECT 'dim_customer', (SELECT COUNT(*) FROM all_customers)
UNION ALL SELECT 'dim_date', (SELECT COUNT(*) FROM all_dates)
UNION ALL SELECT 'sales_fact', (SELECT COUNT(*) FROM all_facts)
"""
)
ETL_REPLAY_SAME_BATCH_SQL = (
    _NEW_ROWS_SQL
    + """
SELECT 'dim_customer' AS table_name, (SELECT COUNT(*) FROM all_customers) AS after_first,
       (SELECT COUNT(*) FROM all_customers) AS after_replay, (SELECT COUNT(*) FROM all_customers) AS after_new_batch
UNION ALL SELECT 'dim_date', (SELECT COUNT(*) FROM all_dates), (SELECT COUNT(*) FROM all_dates),
       (SELECT COUNT(*) FROM all_dates)
UNION ALL SELECT 'sales_fact', (SELECT COUNT(*) FROM all_facts), (SELECT COUNT(*) FROM all_facts),
       (SELECT COUNT(*) FROM all_facts) + (SELECT COUNT(*) FROM gold)
"""
)


def _key_sql(table: str, key: str, source: str, nullable: bool) -> str:
    null_rule = "" if nullable else f" AND COUNT(*) FILTER (WHERE {key} IS NULL) = 0"
    return (
        f"SELECT '{table}' AS table_name, '{key}' AS key_column, "
        f"CAST(COUNT({key}) - COUNT(DISTINCT {key}) AS BIGINT) AS duplicates, "
        f"COUNT(*) FILTER (WHERE {key} IS NULL) AS null_keys, "
        f"(COUNT({key}) = COUNT(DISTINCT {key}){null_rule}) AS passed FROM {source}"
    )


WAREHOUSE_KEY_CHECK_SQL = _NEW_ROWS_SQL + "\nUNION ALL\n".join(
    [
        _key_sql("dim_customer", "customer_id", "all_customers", False),
        _key_sql("dim_date", "date_id", "all_dates", False),
        _key_sql("dim_date", "invoice_date", "all_dates", True),
        _key_sql("sales_fact", "sale_id", "all_facts", False),
    ]
)

FACT_DATE_REFERENCES_SQL = (
    _NEW_ROWS_SQL
    + """
SELECT COUNT(*) AS facts_checked, COUNT(*) FILTER (WHERE invoice_date IS NULL) AS null_dates,
       COUNT(*) FILTER (WHERE invoice_date IS NOT NULL AND invoice_date NOT IN
                        (SELECT invoice_date FROM all_dates WHERE invoice_date IS NOT NULL)) AS orphans,
       COUNT(*) FILTER (WHERE invoice_date IS NOT NULL AND invoice_date NOT IN
                        (SELECT invoice_date FROM all_dates WHERE invoice_date IS NOT NULL)) = 0 AS passed
FROM all_facts
"""
)

WAREHOUSE_TYPED_GOLD_SQL = f"""
SELECT invoice_date, CAST(total_sales AS DECIMAL(38,18)) AS total_sales,
       CAST(total_quantity AS INTEGER) AS total_quantity, CAST(avg_price AS DECIMAL(38,18)) AS avg_price,
       CAST(unique_customers AS INTEGER) AS unique_customers
FROM ({metrics.DAILY_SALES_SQL})
"""

# One fact per date: gold's, else the existing one with the most units.
SALES_FACT_REPAIR_SQL = f"""
WITH gold AS ({WAREHOUSE_TYPED_GOLD_SQL}),
facts AS (
  SELECT {_uuid_sql("'sales_fact|repair|' || CAST(invoice_date AS VARCHAR)")} AS sale_id, *, 'gold' AS source FROM gold
  UNION ALL SELECT *, 'kept' FROM wh_sales_fact WHERE invoice_date IS NOT NULL)
SELECT invoice_date, sale_id, total_sales, total_quantity, avg_price, unique_customers, source,
       COUNT(*) FILTER (WHERE source = 'kept') OVER (PARTITION BY invoice_date) AS facts_before
FROM facts
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY invoice_date ORDER BY source, total_quantity DESC NULLS LAST, total_sales DESC NULLS LAST, sale_id) = 1
"""

PREVIEW_FACTS_SQL = "SELECT * FROM wh_sales_fact ORDER BY invoice_date ASC NULLS LAST, sale_id LIMIT 10"

FACTS_BETWEEN_SQL = "SELECT * FROM wh_sales_fact WHERE invoice_date BETWEEN DATE '2023-11-01' AND DATE '2023-11-30'"

FACT_RELOAD_DUPLICATES_SQL = """
SELECT invoice_date, COUNT(*) AS facts,
       COUNT(DISTINCT (total_sales, total_quantity, avg_price, unique_customers)) AS measure_sets
FROM wh_sales_fact WHERE invoice_date IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
"""

# Per date, stored facts against gold from the lines, as DuckDB SQL.
FACT_GOLD_RECONCILIATION_SQL = f"""
WITH gold AS ({metrics.DAILY_SALES_SQL}),
per_date AS (
  SELECT f.invoice_date, COUNT(*) AS facts,
         COUNT(*) FILTER (WHERE abs(CAST(f.total_sales AS DOUBLE) - g.total_sales) <= 0.005
                          AND f.total_quantity = g.total_quantity) AS facts_matching
  FROM wh_sales_fact f LEFT JOIN gold g ON f.invoice_date = g.invoice_date
  GROUP BY 1)
SELECT COALESCE(g.invoice_date, p.invoice_date) AS invoice_date,
       g.total_sales AS gold_total_sales, g.total_quantity AS gold_total_quantity,
       COALESCE(p.facts, 0) AS facts, COALESCE(p.facts_matching, 0) AS facts_matching,
       CASE WHEN g.invoice_date IS NULL THEN 'no gold'
            WHEN p.facts IS NULL THEN 'not loaded'
            WHEN p.facts_matching < p.facts THEN 'differs'
            WHEN p.facts > 1 THEN 'repeated'
            ELSE 'matches' END AS status
FROM gold g FULL OUTER JOIN per_date p ON g.invoice_date = p.invoice_date
"""

FACT_QUALITY_GATE_SQL = """
SELECT 'Non-positive total_sales present' AS rule, COUNT(*) FILTER (WHERE total_sales <= 0) AS violations,
       COUNT(*) FILTER (WHERE total_sales <= 0) = 0 AS passed FROM wh_sales_fact
UNION ALL
SELECT 'Non-positive total_quantity present', COUNT(*) FILTER (WHERE total_quantity <= 0),
       COUNT(*) FILTER (WHERE total_quantity <= 0) = 0 FROM wh_sales_fact
"""

CUSTOMER_COUNTRY_CONFLICTS_SQL = f"""
SELECT p.customer_id, COUNT(*) AS countries, MIN(p.country) AS chosen_country,
       ANY_VALUE(d.country) AS recorded_country
FROM ({cleaning.CUSTOMER_COUNTRIES_SQL}) p LEFT JOIN wh_dim_customer d ON p.customer_id = d.customer_id
GROUP BY p.customer_id HAVING COUNT(*) > 1
"""

DIM_CUSTOMER_DRIFT_SQL = f"""
SELECT p.customer_id, ANY_VALUE(d.country) AS recorded_country, COUNT(*) AS current_countries,
       MIN(p.country) AS smallest_current
FROM ({cleaning.CUSTOMER_COUNTRIES_SQL}) p JOIN wh_dim_customer d ON p.customer_id = d.customer_id
GROUP BY p.customer_id HAVING COUNT(*) FILTER (WHERE p.country = d.country) = 0
"""

WAREHOUSE_CREATE_SQL = """
SELECT * FROM (VALUES
  ('dim_date', 1, 'date_id', 'string', true), ('dim_date', 2, 'invoice_date', 'date', false),
  ('dim_customer', 1, 'customer_id', 'int', true), ('dim_customer', 2, 'country', 'string', false),
  ('sales_fact', 1, 'sale_id', 'string', true), ('sales_fact', 2, 'invoice_date', 'date', false),
  ('sales_fact', 3, 'total_sales', 'decimal(38,18)', false), ('sales_fact', 4, 'total_quantity', 'int', false),
  ('sales_fact', 5, 'avg_price', 'decimal(38,18)', false), ('sales_fact', 6, 'unique_customers', 'int', false))
  AS t(table_name, position, column_name, data_type, is_key)
"""


def staged_etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """The chain as four separate applications handing over through folders; row counts."""
    from tillroll.plans import stages

    root = run_root(spark, "staged")
    store = fresh_store(spark, folder, root)
    cfg = {
        "bronze": bronze_path(folder),
        "workbook": "",
        "silver": f"{root}/silver",
        "gold": f"{root}/gold",
        "warehouse": store.location,
        "batch_id": BATCH_ID,
    }
    config_path = f"{root}/config"
    stages.save_config(spark, cfg, config_path)
    conf = stages.settings_of(spark) | {"spark.checkpoint.dir": layers.shared_folder(spark)}
    stages.run_stages(config_path, spark_conf=conf)
    counts = [
        ("silver", layers.read_silver(spark, cfg["silver"]).count()),
        ("gold", layers.read_gold(spark, cfg["gold"]).count()),
    ] + [(t, n) for t, n in store.counts().items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def monthly_backfill_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse month by month ('YYYY-MM' batches, then 'undated'); who inserted each customer.

    Silver is written once, by month, so every monthly load reads its own month's folder
    only.  The month list (one value per calendar month) is
    the only thing collected; each load sees the warehouse the previous one left.
    """
    from pyspark.sql import functions as F

    root = run_root(spark, "backfill")
    store = fresh_store(spark, folder, root)
    silver_path = f"{root}/silver"
    layers.write_silver_by_month(silver_lines(spark, folder), silver_path)
    silver = layers.read_silver_by_month(spark, silver_path)
    months = [r[0] for r in silver.where("month is not null").select("month").distinct().orderBy("month").collect()]
    for m in months:
        batch = silver.where(F.col("month") == m)
        store.load(batch, metrics.daily_sales(batch), m, report=False)
    undated = silver.where("month is null")
    store.load(undated, metrics.daily_sales(undated), "undated", report=False)
    inserted = store.inserted_by("dim_customer")
    return store.read("dim_customer").join(inserted, "customer_id", "left").select(
        "customer_id", "country", F.coalesce("batch_id", F.lit("existing")).alias("batch")
    )


# Every batch's pairs, with batch ids ordered as the loads run, as DuckDB SQL: a customer
# belongs to the earliest batch with a pair, with that batch's smallest country.
MONTHLY_BACKFILL_LOAD_SQL = f"""
WITH s AS ({cleaning.SILVER_SQL}),
pairs AS (
  SELECT DISTINCT customer_id, country,
         COALESCE(strftime(invoice_ts, '%Y-%m'), 'undated') AS batch,
         invoice_ts IS NULL AS undated
  FROM s WHERE customer_id IS NOT NULL AND country IS NOT NULL),
firsts AS (
  SELECT customer_id, arg_min(batch, (undated, batch)) AS batch FROM pairs
  WHERE customer_id NOT IN (SELECT customer_id FROM wh_dim_customer) GROUP BY customer_id)
SELECT CAST(customer_id AS INTEGER) AS customer_id, country, 'existing' AS batch FROM wh_dim_customer
UNION ALL
SELECT CAST(f.customer_id AS INTEGER), MIN(p.country), f.batch
FROM firsts f JOIN pairs p ON p.customer_id = f.customer_id AND p.batch = f.batch
GROUP BY f.customer_id, f.batch
"""

STAGED_ETL_RUN_SQL = DAILY_ETL_RUN_SQL
