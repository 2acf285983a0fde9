"""Reports over bronze lines, compared with independent DuckDB statements."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_rows, spark_rows
from tillroll.operators import cleaning, metrics, profiling
from tillroll.plans import reports


def test_silver_matches_sql(spark, odd):
    silver = reports.silver_lines(spark, odd)
    assert_same_rows(spark_rows(silver), duck_rows(odd, cleaning.SILVER_SQL))


def test_repeated_lines_are_dealt_out_before_they_are_grouped(spark, tmp_path):
    # Grouping in the scan's tasks would hold nearly every line of a file in memory.
    path = str(tmp_path / "lines")
    spark.range(10).selectExpr("cast(id as string) as invoice", "id % 2 * 1.5D as price").write.parquet(path)
    rows = profiling.repeated_lines(spark.read.parquet(path), ("invoice", "price"))
    plan = rows._jdf.queryExecution().sparkPlan().toString() + rows._jdf.queryExecution().executedPlan().toString()
    steps = [line.split("(")[0].strip(" :+-") for line in plan.splitlines()]
    assert sum(s.startswith("Exchange") for s in steps) == 2  # one in each of the two prints
    assert max(i for i, s in enumerate(steps) if s.startswith("HashAggregate")) < max(i for i, s in enumerate(steps) if s.startswith("Exchange"))
