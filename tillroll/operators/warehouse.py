"""The star-schema warehouse: customer and date dimensions and the daily sales fact.

Loads are insert-only.  A customer is inserted once, with the smallest of its countries
(code-point order), and is never updated.  A gold date enters the date dimension once.
Every load appends one fact per gold day, even for dates loaded before, under a key
derived from the batch id and the date, so replaying a batch inserts nothing.

The functions here return the rows to insert; :mod:`tillroll.sources.warehouse_store`
stages, validates and publishes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import columns as C
from tillroll.operators import quality

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# decimal(38,18) holds magnitudes below 10^20.
MONEY_LIMIT = 1e20


def _fail(message: str) -> Column:
    return F.raise_error(F.lit(message))


def as_int(name: str) -> Column:
    """A whole measure as int; a null or a value outside 32 bits fails the job."""
    c = F.col(name)
    return (
        F.when(c.isNull(), _fail(f"{name}: null measure"))
        .when((c > INT_MAX) | (c < INT_MIN), F.raise_error(F.concat(F.lit(f"{name}: out of INT range: "), c.cast("string"))))
        .otherwise(c.cast("int"))
    )


def as_money(name: str) -> Column:
    """An amount as decimal(38,18); a null, a non-finite or a too large one fails the job."""
    c = F.col(name)
    return (
        F.when(c.isNull(), _fail(f"{name}: null measure"))
        .when(~C.finite(c), F.raise_error(F.concat(F.lit(f"{name}: not a finite number: "), c.cast("string"))))
        .when(F.abs(c) >= MONEY_LIMIT, F.raise_error(F.concat(F.lit(f"{name}: too large for decimal(38,18): "), c.cast("string"))))
        .otherwise(c.cast(schemas.MONEY))
    )


def to_warehouse_types(gold: DataFrame) -> DataFrame:
    """Gold in warehouse types: money as decimal(38,18), counts as int.

    A null measure, a NaN or infinite amount, or a count outside 32 bits fails the job
    with an error naming the column, so a bad day can never be half-loaded.
    """
    return gold.select(
        "invoice_date",
        as_money("total_sales").alias("total_sales"),
        as_int("total_quantity").alias("total_quantity"),
        as_money("avg_price").alias("avg_price"),
        as_int("unique_customers").alias("unique_customers"),
    )


def customer_choices(pairs: DataFrame) -> DataFrame:
    """Per customer: number of distinct countries and the smallest one (code-point order).

    ``pairs`` are distinct (customer_id, country) pairs.  The choice is a window over
    those pairs rather than ``min(country)`` in an aggregate: Spark has no hash-based
    ``min`` for strings, and since ``min`` ignores duplicates the optimizer would drop
    the pairs' hash-based ``distinct`` and sort every line instead.
    """
    by_customer = Window.partitionBy("customer_id")
    ranked = pairs.select(
        "customer_id",
        "country",
        F.count(F.lit(1)).over(by_customer).alias("countries"),
        F.row_number().over(by_customer.orderBy("country")).alias("_rank"),
    )
    return ranked.where(F.col("_rank") == 1).select(
        "customer_id", "countries", F.col("country").alias("chosen_country")
    )


def new_dim_customers(pairs: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customers not yet in the dimension, once each, with their smallest country.

    ``pairs`` are distinct (customer_id, country) pairs.  The id is narrowed to int and
    a value outside 32 bits fails the job.
    """
    chosen = customer_choices(pairs).select("customer_id", F.col("chosen_country").alias("country"))
    fresh = chosen.join(dim_customer.select("customer_id"), "customer_id", "left_anti")
    return fresh.select(as_int("customer_id").alias("customer_id"), "country")


def new_dim_dates(gold: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Gold dates not yet in the date dimension, each with a new surrogate key."""
    dates = gold.select("invoice_date").where(F.col("invoice_date").isNotNull()).distinct()
    fresh = dates.join(dim_date.select("invoice_date").where(F.col("invoice_date").isNotNull()), "invoice_date", "left_anti")
    return fresh.select(C.surrogate_key("dim_date", "invoice_date").alias("date_id"), "invoice_date")


def new_sales_facts(gold: DataFrame, sales_fact: DataFrame, batch_id: str) -> DataFrame:
    """One fact per gold day in warehouse types, keyed by batch and date.

    Facts of this batch already in the table are left out, so a replayed batch adds
    nothing while a new batch appends every day again.
    """
    typed = to_warehouse_types(gold)
    keyed = typed.select(
        C.surrogate_key("sales_fact", F.lit(batch_id), "invoice_date").alias("sale_id"), *typed.columns
    )
    return keyed.join(sales_fact.select("sale_id"), "sale_id", "left_anti").select(*schemas.SALES_FACT.fieldNames())


def country_conflicts(pairs: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customers with two or more countries, the country a load would choose and the recorded one."""
    many = customer_choices(pairs).where(F.col("countries") > 1)
    recorded = dim_customer.select(
        F.col("customer_id").cast("long").alias("customer_id"), F.col("country").alias("recorded_country")
    )
    return many.join(recorded, "customer_id", "left").select(
        "customer_id", F.col("countries").cast("long"), "chosen_country", "recorded_country"
    )


def customer_drift(pairs: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Dimension customers none of whose current lines carries the recorded country."""
    recorded = dim_customer.select(
        F.col("customer_id").cast("long").alias("customer_id"), F.col("country").alias("recorded_country")
    )
    joined = pairs.join(recorded, "customer_id", "inner")
    per_customer = joined.groupBy("customer_id", "recorded_country").agg(
        F.count(F.lit(1)).cast("long").alias("current_countries"),
        F.min("country").alias("smallest_current"),
        F.max(F.coalesce(F.col("country") == F.col("recorded_country"), F.lit(False))).alias("_match"),
    )
    return per_customer.where(~F.col("_match")).drop("_match")


def reload_duplicates(sales_fact: DataFrame) -> DataFrame:
    """Dates loaded more than once, with the number of distinct measure sets among the copies."""
    measures = ["total_sales", "total_quantity", "avg_price", "unique_customers"]
    dated = sales_fact.where(F.col("invoice_date").isNotNull())
    per_set = dated.groupBy("invoice_date", *measures).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_set.groupBy("invoice_date")
        .agg(F.sum("n").cast("long").alias("facts"), F.count(F.lit(1)).cast("long").alias("measure_sets"))
        .where(F.col("facts") > 1)
    )


# Revenue copies within half a cent of gold agree; units must be equal.
RECONCILE_TOLERANCE = 0.005


def reconcile_facts(sales_fact: DataFrame, gold: DataFrame, tolerance: float = RECONCILE_TOLERANCE) -> DataFrame:
    """Per date, the warehouse facts against the gold day they should hold.

    Columns: invoice_date, gold_total_sales, gold_total_quantity (null without a gold
    day), facts (copies in the fact table), facts_matching (copies whose revenue is
    within ``tolerance`` of gold's and whose units equal gold's) and status, the first
    that applies of: ``no gold`` (facts of a day gold does not have), ``not loaded`` (a
    gold day without a fact: a partial load), ``differs`` (some copy disagrees with
    gold), ``repeated`` (several copies, all agreeing: a doubled load) and ``matches``.
    Facts without a date form one ``no gold`` row.  Both sides hold a few rows per
    day whatever the line volume, so the joins stay small.
    """
    g = gold.select(
        "invoice_date",
        F.col("total_sales").alias("gold_total_sales"),
        F.col("total_quantity").alias("gold_total_quantity"),
        F.lit(True).alias("_gold"),
    )
    agree = (F.abs(F.col("total_sales") - F.col("gold_total_sales")) <= tolerance) & (
        F.col("total_quantity") == F.col("gold_total_quantity")
    )
    # One outer join pairs every fact with its gold day and keeps unmatched days on
    # both sides; gold has one row per date, so its values are the group's maximum.
    both = (
        sales_fact.select("invoice_date", "total_sales", "total_quantity", F.lit(1).alias("_fact"))
        .join(g, "invoice_date", "full_outer")
        .groupBy("invoice_date")
        .agg(
            F.max("gold_total_sales").alias("gold_total_sales"),
            F.max("gold_total_quantity").alias("gold_total_quantity"),
            F.max("_gold").alias("_gold"),
            F.count("_fact").alias("facts"),
            F.count(F.when(agree, 1)).alias("facts_matching"),
        )
    )
    facts = F.col("facts").cast("long")
    matching = F.col("facts_matching").cast("long")
    status = (
        F.when(F.col("_gold").isNull(), "no gold")
        .when(facts == 0, "not loaded")
        .when(matching < facts, "differs")
        .when(facts > 1, "repeated")
        .otherwise("matches")
    )
    return both.select(
        "invoice_date",
        "gold_total_sales",
        "gold_total_quantity",
        facts.alias("facts"),
        matching.alias("facts_matching"),
        status.alias("status"),
    )


def repaired_facts(sales_fact: DataFrame, gold: DataFrame) -> DataFrame:
    """Gold's facts and all existing ones, marked with which of them a repaired fact table holds.

    A date with a gold row gets that row, under a key of its date. Another date keeps the
    existing fact with the most units, as later runs counted more lines; ties go to the larger
    revenue, then to the smallest key. ``stays`` marks these rows and ``goes`` the facts that
    leave the table, among them all without a date. A fact that an earlier repair wrote and that
    is still right does neither: its new row is the same. Further columns: ``source`` (``gold``
    or ``kept``) and ``facts_before``, the date's number of existing facts.
    """
    right = to_warehouse_types(gold)
    right = right.select(C.surrogate_key("sales_fact", F.lit("repair"), "invoice_date").alias("sale_id"), *right.columns, F.lit("gold").alias("source"))
    both = right.unionByName(sales_fact.select(*schemas.SALES_FACT.fieldNames(), F.lit("kept").alias("source")))
    by_date = Window.partitionBy("invoice_date")
    best = by_date.orderBy("source", F.desc_nulls_last("total_quantity"), F.desc_nulls_last("total_sales"), "sale_id")
    row = F.struct(*schemas.SALES_FACT.fieldNames())
    marked = both.select(
        "*",
        F.count(F.when(F.col("source") == "kept", 1)).over(by_date).alias("facts_before"),
        ((F.row_number().over(best) == 1) & F.col("invoice_date").isNotNull()).alias("stays"),
        F.max(F.when(F.col("source") == "gold", row)).over(by_date).eqNullSafe(row).alias("_same"),
    )
    return marked.withColumn("goes", ~F.col("stays") & ~F.col("_same")).drop("_same")


def preview_facts(sales_fact: DataFrame, n: int = 10) -> DataFrame:
    """A repeatable preview: the first ``n`` facts by date (nulls last), then sale id."""
    return sales_fact.orderBy(F.col("invoice_date").asc_nulls_last(), F.col("sale_id").asc()).limit(n)


def facts_between(sales_fact: DataFrame, start, end) -> DataFrame:
    """Facts whose date lies in [start, end]; the range filter reaches the Parquet scan."""
    d = F.col("invoice_date")
    return sales_fact.where((d >= F.lit(start).cast("date")) & (d <= F.lit(end).cast("date")))


def fact_rules() -> list[quality.Rule]:
    """The project's two rules, applied to stored facts."""
    return quality.default_rules()


def facts_per_date(sales_fact: DataFrame) -> DataFrame:
    """Number of fact rows per date; a null date counts as one date."""
    return sales_fact.groupBy("invoice_date").agg(F.count(F.lit(1)).cast("long").alias("facts"))


def key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary and unique keys of the three tables: duplicates, null keys and ``passed``.

    ``dim_date.invoice_date`` is unique but may be null; the other keys may not.
    """
    checks = KEY_CHECKS
    parts = [
        quality.check_keys(tables[t], [k], nullable=nullable).select(
            F.lit(t).alias("table_name"), F.lit(k).alias("key_column"), "duplicates", "null_keys", "passed"
        )
        for t, k, nullable in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The keys a load must keep unique: (table, key column, may the key be null?).
KEY_CHECKS = (
    ("dim_customer", "customer_id", False),
    ("dim_date", "date_id", False),
    ("dim_date", "invoice_date", True),
    ("sales_fact", "sale_id", False),
)


def describe(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored column: table, position, name, Spark SQL type and key flag."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name in ("dim_date", "dim_customer", "sales_fact"):
        for pos, field in enumerate(tables[name].schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString(), field.name == schemas.WAREHOUSE_KEYS[name]))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, is_key boolean"
    )
