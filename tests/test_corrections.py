"""Corrected deliveries on made-up lines, and customer sketches against exact counts."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from tests.conftest import assert_same_rows, spark_rows
from tests.fixtures import GOLDEN_LINES, bronze
from tillroll.operators import cleaning, metrics
from tillroll.plans.corrections import CorrectedGold
from tillroll.sources import layers


def files(folder) -> dict[str, int]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_correction_rewrites_only_the_days_that_differ(spark, tmp_path):
    """One repeated line withdrawn, a day that loses all its lines and one that is new."""
    gold = CorrectedGold(spark, str(tmp_path))
    gold.write(cleaning.clean(bronze(spark)))
    first = files(tmp_path / "gold")
    moved = [(*r[:4], "2010-02-01", *r[5:]) if r[0] == "1012" else r for r in GOLDEN_LINES if r is not GOLDEN_LINES[2]]
    corrected = cleaning.clean(bronze(spark, moved))
    for own in (True, False):
        changes = {str(r.invoice_date): r.change for r in gold.correct(corrected).collect()}
        assert changes == ({"2010-01-04": "changed", "2010-01-05": "same", "2010-02-01": "added"} if own else dict.fromkeys(changes, "same"))
        assert_same_rows(spark_rows(layers.read_gold(spark, gold.gold)), spark_rows(metrics.daily_sales(corrected)))
        now = files(tmp_path / "gold")
        assert {f: t for f, t in first.items() if "01-05" in f}.items() <= now.items() and not any("01-06" in f for f in now)
        if not own:
            assert now == before
        before = now
        gold = CorrectedGold(spark, str(tmp_path))

    # Gold of an earlier run keeps the folder of an emptied day, without rows.
    gold.correct(corrected.where("invoice_ts < '2010-02-01'"))
    assert {str(r.invoice_date) for r in layers.read_gold(spark, gold.gold).collect()} == {"2010-01-04", "2010-01-05"}


def test_lines_differ_by_where_their_nulls_are(spark, tmp_path):
    gold = CorrectedGold(spark, str(tmp_path))
    rows = [("1", "x", None, 1, "2010-01-04", 1.0, None, "y"), ("1", None, "x", 1, "2010-01-04", 1.0, None, "y")]
    gold.write(cleaning.clean(bronze(spark, rows[:1])))
    assert [r.change for r in gold.correct(cleaning.clean(bronze(spark, rows[1:]))).collect()] == ["changed"]
