"""Ingest profiling: exact repeats and per-column null and distinct counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas


#: Lines that one task groups, about, and tasks at most: to more than 200 (the default of
#: spark.shuffle.sort.bypassMergeThreshold) Spark sorts the lines it sends in memory.
TASK_LINES, MOST_TASKS = 250_000, 200


def repeated_lines(bronze: DataFrame, columns=schemas.BRONZE_COLUMNS) -> DataFrame:
    """Groups of lines equal in every column that occur more than once, with ``copies``.

    Grouping treats null as equal to null and NaN as equal to NaN; text is compared
    byte for byte.  Most lines occur once, so combining them before the shuffle would keep
    nearly all lines of a file in memory.  They are dealt out first instead, over more tasks
    for more lines.
    """
    tasks = max(bronze.sparkSession.sparkContext.defaultParallelism, min(MOST_TASKS, bronze.count() // TASK_LINES))
    # Spark groups numbers with a fraction by a cleaned copy, for which it would shuffle again.
    exact = [c for c in columns if bronze.schema[c].dataType.typeName() not in ("double", "float")]
    return (
        bronze.repartition(tasks, *exact)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def null_profile(df: DataFrame, columns=schemas.BRONZE_COLUMNS) -> DataFrame:
    """One row per column: position, rows, nulls and distinct non-null values.

    Each column is profiled by its own grouped count over a scan of that column only,
    and the results are unioned.  Columnar Parquet makes the per-column scans cost no
    more than one full scan, and unlike several distinct counts in one ``agg`` (which
    Spark expands into one copy of every row per distinct column) the shuffle carries
    only each column's distinct values.  NaN prices group as one value.
    """
    parts = []
    for position, name in enumerate(columns, start=1):
        per_value = df.groupBy(F.col(name).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_value.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
                F.count("v").cast("long").alias("distinct_values"),
            ).select(
                F.lit(position).cast("int").alias("position"),
                F.lit(name).alias("column_name"),
                "rows",
                "nulls",
                "distinct_values",
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Exact repeats, as DuckDB SQL over ``invoice_lines``.  GROUP BY treats nulls as equal.
REPEATED_LINES_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       COUNT(*) AS copies
FROM invoice_lines
GROUP BY ALL
HAVING COUNT(*) > 1
"""

# Per-column profile, as DuckDB SQL.
NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, COUNT(*) AS rows, "
    f"COUNT(*) - COUNT({c}) AS nulls, COUNT(DISTINCT {c}) AS distinct_values FROM invoice_lines"
    for i, c in enumerate(schemas.BRONZE_COLUMNS, start=1)
)
