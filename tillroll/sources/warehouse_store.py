"""Warehouse tables stored as Parquet folders, and the staged insert-only load.

The three tables (``dim_customer``, ``dim_date``, ``sales_fact``) live under one
location.  A load

1. computes the rows to insert against the current tables,
2. writes them to a staging folder of this run (which evaluates every type check, so a
   bad value aborts here, before any table changes, and cuts the lineage so the
   counts below do not recompute the load),
3. checks keys over existing plus staged rows, and that every staged fact's date is
   among existing plus staged dates,
4. appends dimensions first and facts last.

Every step is idempotent for a batch id: a load stopped between two appends is
finished by running it again, and a replay of a finished batch inserts nothing.
Parquet has no multi-table transaction; :mod:`tillroll.sources.jdbc` publishes the same
staged rows atomically to a relational database.

A table whose rows must change as a whole (a repaired fact table, a rebuilt dimension) is
written beside the current one as a new version. An empty file named after the version then
makes it current: readers see the old rows until that file exists, and the new ones after.
One job at a time may write a warehouse.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import cleaning, customers, quality, star, warehouse
from tillroll.sources import layers

TABLE_ORDER = ("dim_customer", "dim_date", "sales_fact")


class LoadCheckError(Exception):
    """A key or reference check failed; nothing was written."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging, scratch)."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    fs, hpath = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


class WarehouseStore:
    """The warehouse's tables under ``location``, one Parquet folder each.

    Loads append to the three of :data:`TABLE_ORDER`; :meth:`replace` writes any table anew.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, table: str) -> str:
        """The folder with the table's current rows."""
        version = self.version(table)
        return f"{self.location}/_versions/{table}/{version}/rows" if version else f"{self.location}/{table}"

    def version(self, table: str) -> int:
        """How often the table was replaced as a whole."""
        return max(map(int, _names(self.spark, f"{self.location}/_versions/{table}/current")), default=0)

    def replace(self, table: str, rows: DataFrame, aside: DataFrame | None = None, database: str | None = None) -> None:
        """Put ``rows`` in the place of all rows of ``table``, which may be absent.

        ``rows`` may be computed from the table itself. Whatever fails before the switch leaves the
        table as it was. ``aside`` holds removed rows to keep, see :meth:`set_aside`. With
        ``database``, the table registered there follows.
        """
        folder = f"{self.location}/_versions/{table}"
        version = 1 + max((int(n) for n in _names(self.spark, folder) if n != "current"), default=0)
        columns = schemas.WAREHOUSE[table].fieldNames()
        try:
            rows.select(*columns).write.mode("errorifexists").parquet(f"{folder}/{version}/rows")
            if aside is not None:
                aside.select(*columns).write.mode("errorifexists").parquet(f"{folder}/{version}/aside")
        except BaseException:
            remove_own_folder(self.spark, f"{folder}/{version}")
            raise
        self._switch(table, version)
        if database:
            self.spark.sql(f"ALTER TABLE `{database}`.`{table}` SET LOCATION '{self.path(table)}'")

    def _switch(self, table: str, version: int) -> None:
        # The file's name says it all, so it can't be seen half-written.
        fs, hpath = _fs(self.spark, f"{self.location}/_versions/{table}/current/{version}")
        fs.create(hpath, False).close()

    def set_aside(self, table: str) -> DataFrame:
        """The rows that replacements took out of ``table`` and kept."""
        folder = f"{self.location}/_versions/{table}"
        paths = [f"{folder}/{v}/aside" for v in _names(self.spark, f"{folder}/current")]
        paths = [p for p in paths if layers.exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], schemas.WAREHOUSE[table])
        return self.spark.read.schema(schemas.WAREHOUSE[table]).parquet(*paths)

    def exists(self, table: str) -> bool:
        return layers.exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.WAREHOUSE[table]).parquet(self.path(table))

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in TABLE_ORDER}

    def create(self, database: str | None = None) -> None:
        """Create each absent table, empty, with its declared types; keep existing rows.

        With ``database``, each table is also registered in the session catalog as an
        external Parquet table over its folder (``CREATE TABLE IF NOT EXISTS``).
        """
        for table in TABLE_ORDER:
            if not self.exists(table):
                self.spark.createDataFrame([], schemas.WAREHOUSE[table]).write.mode("errorifexists").parquet(
                    self.path(table)
                )
        if database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
            for table in TABLE_ORDER:
                cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.WAREHOUSE[table].fields)
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({cols}) USING parquet "
                    f"LOCATION '{self.path(table)}'"
                )

    def restore(self, snapshot: Mapping[str, DataFrame]) -> None:
        """Start an absent warehouse from a snapshot of its three tables.

        Rows are cast to the warehouse types (an id outside 32 bits fails); tables that
        already exist are left alone.
        """
        for table in TABLE_ORDER:
            if self.exists(table):
                continue
            df = snapshot[table]
            typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.WAREHOUSE[table].fields])
            typed.write.mode("errorifexists").parquet(self.path(table))

    def counts(self) -> dict[str, int]:
        """Row count of each table (Parquet counts read only file footers and row groups)."""
        return {t: self.read(t).count() for t in TABLE_ORDER}

    def new_rows(self, silver: DataFrame, gold: DataFrame, batch_id: str) -> dict[str, DataFrame]:
        """The rows a load of this silver and gold would insert, as lazy DataFrames."""
        current = self.tables()
        pairs = cleaning.customer_countries(silver)
        return {
            "dim_customer": warehouse.new_dim_customers(pairs, current["dim_customer"]),
            "dim_date": warehouse.new_dim_dates(gold, current["dim_date"]),
            "sales_fact": warehouse.new_sales_facts(gold, current["sales_fact"], batch_id),
        }

    def load(
        self,
        silver: DataFrame,
        gold: DataFrame,
        batch_id: str,
        publish: Sequence[str] = TABLE_ORDER,
        report: bool = True,
    ) -> DataFrame | None:
        """Stage, check and append one batch; return rows before, inserted and after per table.

        ``publish`` limits which tables are appended (in table order); the others are
        staged and checked but left untouched, as after a stop between two writes.
        With ``report=False`` nothing is returned.
        """
        before = self.counts()
        staging = f"{self.location}/_staging/{batch_id}-{uuid.uuid4().hex[:12]}"
        try:
            # Gold feeds both the date dimension and the facts; staging it (one row per
            # day) evaluates its plan once instead of once per table.
            gold.select(*schemas.GOLD.fieldNames()).write.mode("errorifexists").parquet(f"{staging}/gold")
            gold = self.spark.read.schema(schemas.GOLD).parquet(f"{staging}/gold")
            staged = {}
            for table, rows in self.new_rows(silver, gold, batch_id).items():
                if table == "sales_fact":
                    # Date-sorted files let date-range reads skip row groups by min/max.
                    rows = rows.sortWithinPartitions("invoice_date")
                rows.write.mode("errorifexists").parquet(f"{staging}/{table}")
                staged[table] = self.spark.read.schema(schemas.WAREHOUSE[table]).parquet(f"{staging}/{table}")
            self.check(staged)
            inserted = {t: staged[t].count() if t in publish else 0 for t in TABLE_ORDER}
            for table in TABLE_ORDER:
                if inserted[table]:
                    self._append(table, staged[table], batch_id)
        finally:
            if layers.exists(self.spark, staging):
                remove_own_folder(self.spark, staging)
        if not report:
            return None
        rows = [(t, before[t], inserted[t], before[t] + inserted[t]) for t in TABLE_ORDER]
        return self.spark.createDataFrame(
            rows, "table_name string, rows_before bigint, rows_inserted bigint, rows_after bigint"
        )

    def _append(self, table: str, rows: DataFrame, batch_id: str) -> None:
        self._log_inserts(table, rows, batch_id)
        rows.write.mode("append").parquet(self.path(table))

    @contextmanager
    def _staging(self, job: str) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
        """A function that writes rows under a name and reads them back, until the job ends."""
        folder = f"{self.location}/_staging/{job}-{uuid.uuid4().hex[:12]}"

        def staged(name: str, rows: DataFrame) -> DataFrame:
            rows.write.mode("errorifexists").parquet(f"{folder}/{name}")
            return self.spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

        try:
            yield staged
        finally:
            if layers.exists(self.spark, folder):
                remove_own_folder(self.spark, folder)

    def repair_facts(self, gold: DataFrame) -> DataFrame:
        """Leave one right fact per date in ``sales_fact``; return ``invoice_date, source, facts_before``.

        Dates that the date dimension lacks are added first. Facts that go are kept, see
        :meth:`set_aside`. A repair that fails leaves the facts as they were, and one run again
        changes nothing. See :func:`tillroll.operators.warehouse.repaired_facts` for the choice.
        """
        with self._staging("repair") as staged:
            marked = staged("facts", warehouse.repaired_facts(self.read("sales_fact"), gold))
            facts = marked.where("stays")
            dates = staged("dates", warehouse.new_dim_dates(facts, self.read("dim_date")))
            if not quality.check_keys(facts, ["sale_id"]).first()["passed"]:
                raise LoadCheckError("sales_fact.sale_id: kept facts share a key")
            if not dates.isEmpty():
                self._append("dim_date", dates, "repair")
            self.replace("sales_fact", facts.sortWithinPartitions("invoice_date"), aside=marked.where("goes"))
            return layers.checkpointed(facts.select("invoice_date", "source", "facts_before"))

    def load_customer_sales(self, silver: DataFrame) -> None:
        """Write ``customer_sales``, the facts by day and customer, after completing both dimensions.

        Customers with a fact but without any country enter the dimension with a null one. Every
        value and reference is checked before the first write; existing dimension rows stay.
        """
        with self._staging("star") as staged:
            facts = staged("facts", star.customer_sales(silver))
            now = self.tables()
            named = warehouse.new_dim_customers(cleaning.customer_countries(silver), now["dim_customer"])
            people = staged("dim_customer", star.with_unnamed(named, facts, now["dim_customer"]))
            dates = staged("dim_date", warehouse.new_dim_dates(facts, now["dim_date"]))
            all_people, all_dates = now["dim_customer"].unionByName(people), now["dim_date"].unionByName(dates)
            self._check_star(facts, all_people, all_dates)
            rows = staged("customer_sales", star.with_date_ids(facts, all_dates))
            for table, new in (("dim_customer", people), ("dim_date", dates)):
                if not new.isEmpty():
                    self._append(table, new, "star")
            self.replace("customer_sales", rows)

    def _check_star(self, facts: DataFrame, people: DataFrame, dates: DataFrame) -> None:
        failed = [
            f"customer_sales.{column}: {found['orphans']} facts without a row in the dimension"
            for column, parent in (("customer_id", people), ("invoice_date", dates))
            if not (found := quality.check_references(facts, parent, [column]).first())["passed"]
        ]
        keys = (("dim_customer", people, "customer_id", False), ("dim_date", dates, "date_id", False), ("dim_date", dates, "invoice_date", True))
        failed += [f"{t}.{key}: repeated" for t, rows, key, nullable in keys if not quality.check_keys(rows, [key], nullable=nullable).first()["passed"]]
        if failed:
            raise LoadCheckError("warehouse checks failed: " + "; ".join(failed))

    def load_customer_history(self, silver: DataFrame) -> None:
        """Add lines to ``customer_history``, the country of each customer from when to when.

        The latest country of each customer and day is kept in ``customer_day``, so that late lines
        find their place between earlier ones. Lines that were loaded before change nothing.
        """
        # The dimension's countries count as known before the first load only: later ones come from lines.
        known = self.read("customer_day") if self.exists("customer_day") else customers.recorded_countries(self.read("dim_customer"))
        self.replace("customer_day", customers.latest_country(customers.country_days(silver).unionByName(known)))
        self.replace("customer_history", customers.country_history(self.read("customer_day")))

    def _log_inserts(self, table: str, rows: DataFrame, batch_id: str) -> None:
        # Which batch inserted which key. A batch run again adds the keys it finds new.
        key = schemas.WAREHOUSE_KEYS[table]
        (
            rows.select(key, F.lit(batch_id).alias("batch_id"))
            .write.mode("append")
            .partitionBy("batch_id")
            .parquet(f"{self.location}/_inserts/{table}")
        )

    def inserted_by(self, table: str) -> DataFrame:
        """The key of every row a load inserted into ``table``, with the load's batch id."""
        key = schemas.WAREHOUSE_KEYS[table]
        path = f"{self.location}/_inserts/{table}"
        field = schemas.WAREHOUSE[table][key]
        schema = f"`{key}` {field.dataType.simpleString()}, batch_id string"
        if not layers.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        # A load stopped between this log and its table logs the same keys again.
        return self.spark.read.schema(schema).parquet(path).distinct()

    def combined(self, staged: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Existing plus staged rows of each table."""
        current = self.tables()
        return {t: current[t].unionByName(staged[t]) for t in TABLE_ORDER}

    def check(self, staged: Mapping[str, DataFrame]) -> None:
        """Gate a load: keys over existing plus staged rows, and the dates of the staged facts.

        Every key must stay unique (and non-null, except the date dimension's date).  Every
        staged fact must find its date among existing plus staged dates; an orphan fact
        already in the warehouse (reported by ``check_fact_dates``) does not block a load
        that neither causes nor touches it.
        """
        both = self.combined(staged)
        keys = warehouse.key_report(both).collect()
        refs = check_fact_dates({"sales_fact": staged["sales_fact"], "dim_date": both["dim_date"]}).collect()[0]
        failed = [f"{r['table_name']}.{r['key_column']}" for r in keys if not r["passed"]]
        if not refs["passed"]:
            failed.append(f"sales_fact.invoice_date: {refs['orphans']} new facts without a date")
        if failed:
            raise LoadCheckError("warehouse checks failed: " + "; ".join(failed))


def create_warehouse(spark: SparkSession, location: str, database: str | None = None) -> WarehouseStore:
    """Create the three warehouse tables at ``location`` if absent, keeping existing rows."""
    store = WarehouseStore(spark, location)
    store.create(database)
    return store


def check_fact_dates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every non-null fact date must exist in the date dimension."""
    return quality.check_references(tables["sales_fact"], tables["dim_date"], ["invoice_date"])
