"""Data-quality rules, the gate that enforces them, and warehouse integrity checks.

A rule is a name and a boolean Column that marks violating rows.  All rules of a gate
are counted in a single aggregate, so the table is scanned once however many rules
there are; only the small report (one row per rule) ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named data-quality rule; ``violation`` is true on a violating row.

    A null ``violation`` (from a null or NaN measure) is not counted.
    """

    name: str
    violation: Column


class QualityError(Exception):
    """Raised by an enforcing gate; the message names every failed rule in order."""

    def __init__(self, failed: Sequence[str], report: list):
        super().__init__("Data quality failed: " + "; ".join(failed))
        self.failed = list(failed)
        self.report = report


def check_positive_sales(column: str = "total_sales") -> Rule:
    """Fails on any row with total sales <= 0."""
    return Rule(f"Non-positive {column} present", F.col(column) <= 0)


def check_positive_quantity(column: str = "total_quantity") -> Rule:
    """Fails on any row with total quantity <= 0."""
    return Rule(f"Non-positive {column} present", F.col(column) <= 0)


def default_rules() -> list[Rule]:
    """The project's two rules on daily measures, in reporting order."""
    return [check_positive_sales(), check_positive_quantity()]


def quality_report(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per rule: ``rule``, ``violations`` and ``passed``, from one scan.

    A NaN measure compares as larger than every number in Spark, so NaN never counts
    as a non-positive value; null comparisons are null and are not counted either.
    """
    rules = list(rules or default_rules())
    counts = df.agg(
        *[F.count_if(F.coalesce(r.violation, F.lit(False))).alias(f"r{i}") for i, r in enumerate(rules)]
    )
    entries = ", ".join(f"{i}, '{r.name.replace(chr(39), chr(39) * 2)}', r{i}" for i, r in enumerate(rules))
    return (
        counts.selectExpr(f"stack({len(rules)}, {entries}) AS (_order, rule, violations)")
        .select("rule", F.col("violations").cast("long").alias("violations"), (F.col("violations") == 0).alias("passed"), "_order")
        .orderBy("_order")
        .drop("_order")
    )


def quality_gate(df: DataFrame, rules: Sequence[Rule] | None = None, enforce: bool = True) -> DataFrame:
    """Evaluate every rule, then raise one :class:`QualityError` naming all failures.

    The report is computed once and returned as a small local DataFrame, so callers
    can show or store it without scanning ``df`` again.
    """
    report = quality_report(df, rules)
    rows = report.collect()
    failed = [r["rule"] for r in rows if not r["passed"]]
    if enforce and failed:
        raise QualityError(failed, rows)
    return df.sparkSession.createDataFrame(rows, report.schema)


def check_keys(df: DataFrame, columns: Sequence[str], nullable: bool = False) -> DataFrame:
    """Duplicate and null counts of a key: one row with ``duplicates``, ``null_keys``, ``passed``.

    ``duplicates`` sums (occurrences - 1) over non-null key values; ``null_keys`` counts
    rows with a null key part.  A nullable unique key may hold nulls and still pass.
    """
    cols = list(columns)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).withColumn("_null", any_null)
    out = per_key.agg(
        F.coalesce(F.sum(F.when(~F.col("_null"), F.col("n") - 1)), F.lit(0)).cast("long").alias("duplicates"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
    )
    passed = F.col("duplicates") == 0
    if not nullable:
        passed = passed & (F.col("null_keys") == 0)
    return out.withColumn("passed", passed)


def check_references(child: DataFrame, parent: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Orphan check of a foreign key: ``facts_checked``, ``null_dates``, ``orphans``, ``passed``.

    A child row with a null key part is not an orphan.  Child rows are left-joined to
    the parent's distinct keys and counted in one aggregate; the join strategy is left
    to Spark, which broadcasts the parent only when its measured size is small.
    """
    cols = list(columns)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    parent_keys = parent.select(*cols).na.drop(how="any").distinct().withColumn("_found", F.lit(True))
    joined = child.select(*cols).join(parent_keys, cols, "left")
    return joined.agg(
        F.count(F.lit(1)).cast("long").alias("facts_checked"),
        F.count_if(any_null).cast("long").alias("null_dates"),
        F.count_if(~any_null & F.col("_found").isNull()).cast("long").alias("orphans"),
    ).withColumn("passed", F.col("orphans") == 0)


def gold_month_coverage(gold: DataFrame) -> DataFrame:
    """Per calendar month with at least one gold day: days with sales and days missing.

    A day without a gold row had no counted line: a shop holiday, or lines lost to
    unreadable dates or a missed load.  Counting per month keeps a stray date (such as
    1900-01-01) to one row instead of a span of empty years.
    """
    month = F.trunc("invoice_date", "month")
    return (
        gold.where(F.col("invoice_date").isNotNull())
        .groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("days_with_sales"),
            F.min("invoice_date").alias("first_day"),
            F.max("invoice_date").alias("last_day"),
        )
        .withColumn("days_in_month", F.dayofmonth(F.last_day("month")).cast("long"))
        .withColumn("missing_days", F.col("days_in_month") - F.col("days_with_sales"))
    )
