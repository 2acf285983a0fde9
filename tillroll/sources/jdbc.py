"""Publish a warehouse load to a relational database in one transaction.

Spark's JDBC writer commits each partition on its own, so the new rows are first
written in parallel to staging tables of this run, made with the target tables' own
column types, then moved into the target tables
by ``INSERT ... SELECT ... WHERE NOT EXISTS`` statements that run in a single
transaction on one connection: either all three tables change, or none does.  The
``NOT EXISTS`` guard keeps the statements insert-only and makes a replay harmless.
Connection settings are always passed in.

The transaction is driven over the JVM's ``java.sql.DriverManager`` of the running
Spark driver, so the database's JDBC driver must be on the driver's classpath (and on
the executors' for the staging writes).
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas

TABLE_ORDER = ("dim_customer", "dim_date", "sales_fact")

# Column whose range splits the reading of each table.
SPLIT_COLUMNS = {"dim_customer": "customer_id", "dim_date": "invoice_date", "sales_fact": "invoice_date"}

# Key columns may have a database's own UUID type; this lets PostgreSQL's driver leave the
# conversion of strings to the server.  Other drivers ignore it.
STRING_PROPERTIES = {"stringtype": "unspecified"}


def create_staging_sql(table: str, staging: str, columns: list[str]) -> str:
    """An empty staging table with the target's own column types."""
    return f"CREATE TABLE {staging} AS SELECT {', '.join(columns)} FROM {table} WHERE 1 = 0"


def insert_new_sql(table: str, staging: str, columns: list[str], key: str) -> str:
    """Insert staged rows whose key is not yet in the target table."""
    cols = ", ".join(columns)
    return (
        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = s.{key})"
    )


def read_tables(spark: SparkSession, url: str, properties: Mapping[str, str]) -> dict[str, DataFrame]:
    """The database's warehouse tables as DataFrames, each read in parallel by ranges of a column."""
    tables, tasks = {}, spark.sparkContext.defaultParallelism
    for t in TABLE_ORDER:
        c = SPLIT_COLUMNS[t]
        bounds = f"(SELECT MIN({c}) AS lo, MAX({c}) AS hi FROM {t}) b"
        lo, hi = spark.read.jdbc(url, bounds, properties=dict(properties)).first()
        split = {} if lo is None else {"column": c, "lowerBound": str(lo), "upperBound": str(hi), "numPartitions": tasks}
        tables[t] = spark.read.jdbc(url, t, properties=dict(properties), **split)
    return tables


def publish(
    spark: SparkSession,
    new_rows: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    batch_size: int = 10_000,
) -> dict[str, int]:
    """Stage ``new_rows`` per table, then insert them all in one transaction.

    Returns the row count of each target table read back after the commit.  On any
    failure the transaction is rolled back, the staging tables are dropped and the
    error is raised: the three target tables keep their previous rows.
    """
    run = uuid.uuid4().hex[:12]
    props = STRING_PROPERTIES | dict(properties)
    staging = {t: f"stg_{t}_{run}" for t in TABLE_ORDER}
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        for t in TABLE_ORDER:
            fields = schemas.WAREHOUSE[t].fieldNames()
            stmt.executeUpdate(create_staging_sql(t, staging[t], fields))
            new_rows[t].select(*fields).write.option("batchsize", batch_size).jdbc(
                url, staging[t], mode="append", properties=props
            )
        conn.setAutoCommit(False)
        try:
            stmt = conn.createStatement()
            for t in TABLE_ORDER:
                key = schemas.WAREHOUSE_KEYS[t]
                stmt.executeUpdate(insert_new_sql(t, staging[t], schemas.WAREHOUSE[t].fieldNames(), key))
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.setAutoCommit(True)
    finally:
        try:
            stmt = conn.createStatement()
            for t in TABLE_ORDER:
                try:
                    stmt.executeUpdate(f"DROP TABLE {staging[t]}")
                except Exception:
                    pass
        finally:
            conn.close()
    return {
        t: spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {t}) c", properties=props).first()[0]
        for t in TABLE_ORDER
    }


def publish_load(
    spark: SparkSession,
    silver: DataFrame,
    gold: DataFrame,
    batch_id: str,
    url: str,
    properties: Mapping[str, str],
) -> DataFrame:
    """A warehouse load straight into the database: rows to insert, checks, one commit.

    Returns one row per table with its row count after the commit.
    """
    from tillroll.operators import cleaning, quality, warehouse

    current = read_tables(spark, url, properties)
    new = {
        "dim_customer": warehouse.new_dim_customers(cleaning.customer_countries(silver), current["dim_customer"]),
        "dim_date": warehouse.new_dim_dates(gold, current["dim_date"]),
        "sales_fact": warehouse.new_sales_facts(gold, current["sales_fact"], batch_id),
    }
    both = {t: current[t].unionByName(new[t]) for t in TABLE_ORDER}
    bad = [f"{r['table_name']}.{r['key_column']}" for r in warehouse.key_report(both).collect() if not r["passed"]]
    refs = quality.check_references(new["sales_fact"], both["dim_date"], ["invoice_date"]).first()
    if not refs["passed"]:
        bad.append("sales_fact.invoice_date")
    if bad:
        raise ValueError("warehouse checks failed: " + "; ".join(bad))
    counts = publish(spark, new, url, properties)
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")
