"""Sanity flags for gold days, compared with the surrounding days.

A day's measure is compared with the same weekday in the ``weeks`` weeks before and
after it (weekdays differ a lot: Saturdays are rare and small).  Revenue and units are
compared on a log scale (log1p), because the season moves them multiplicatively; the mean
price on its own scale.  A value is flagged when it is null, not finite or not
positive, or when it lies more than ``threshold`` standard deviations from the
neighbours' mean (leave-one-out: the day itself is not among its neighbours).

Neighbours are found with a bucketed equi-join on (measure, weekday, week), each day
paired with at most ``2 * weeks`` others, so the work stays proportional to the
number of days and no window spans the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import columns as C

MEASURES = ("total_sales", "total_quantity", "avg_price", "unique_customers")
_LOG_SCALE = {"total_sales", "total_quantity", "unique_customers"}
# Smallest spread a day is compared against, relative (see gold_sanity_outliers).
SPREAD_FLOOR = 0.05
# A day of anonymous lines only has no known customer, so 0 customers is sane.
_MAY_BE_ZERO = {"unique_customers"}


def gold_sanity_outliers(gold: DataFrame, weeks: int = 8, threshold: float = 4.0, min_neighbours: int = 4) -> DataFrame:
    """One row per flagged (invoice_date, measure) with the value, neighbour statistics and reason."""
    entries = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in MEASURES)
    long = gold.where(F.col("invoice_date").isNotNull()).selectExpr(
        "invoice_date", f"stack({len(MEASURES)}, {entries}) AS (measure, value)"
    )
    eday = F.datediff("invoice_date", F.lit("1970-01-01").cast("date"))
    log_scale = F.col("measure").isin(*_LOG_SCALE)
    may_be_zero = F.col("measure").isin(*_MAY_BE_ZERO)
    positive = F.when(may_be_zero, F.col("value") >= 0).otherwise(F.col("value") > 0)
    usable = C.finite("value") & positive
    long = long.withColumns(
        {
            "weekday": F.pmod(eday, F.lit(7)),
            "week": F.floor(eday / 7),
            "x": F.when(usable, F.when(log_scale, F.log1p("value")).otherwise(F.col("value"))),
        }
    )
    offsets = F.explode(F.array(*[F.lit(k) for k in range(-weeks, weeks + 1) if k != 0]))
    probes = long.select("invoice_date", "measure", "weekday", "week", offsets.alias("_k")).select(
        "invoice_date", "measure", "weekday", (F.col("week") + F.col("_k")).alias("week")
    )
    neighbours = long.where(F.col("x").isNotNull()).select(
        "measure", "weekday", "week", F.col("x").alias("nx")
    )
    stats = (
        probes.join(neighbours, ["measure", "weekday", "week"])
        .groupBy("invoice_date", "measure")
        .agg(
            F.avg("nx").alias("neighbour_mean"),
            F.stddev_samp("nx").alias("neighbour_stddev"),
            F.count(F.lit(1)).alias("neighbours"),
        )
    )
    # The spread is floored at 5% (on the log scale, or of the mean price), so a day
    # is measured against a perfectly regular history too, and tiny wobbles in a very
    # regular one are not flagged.
    floor = F.when(log_scale, F.lit(SPREAD_FLOOR)).otherwise(F.abs(F.col("neighbour_mean")) * SPREAD_FLOOR)
    spread = F.greatest(F.coalesce(F.col("neighbour_stddev"), F.lit(0.0)), floor)
    scored = long.join(stats, ["invoice_date", "measure"], "left").withColumn(
        "z_score",
        F.when(
            (F.col("neighbours") >= min_neighbours) & (spread > 0),
            (F.col("x") - F.col("neighbour_mean")) / spread,
        ),
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(~C.finite("value"), F.lit("not finite"))
        .when(~positive, F.lit("not positive"))
        .when(F.abs(F.col("z_score")) > threshold, F.when(F.col("z_score") > 0, F.lit("high")).otherwise(F.lit("low")))
    )
    return (
        scored.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "invoice_date",
            "measure",
            "value",
            F.when(log_scale, F.expm1("neighbour_mean")).otherwise(F.col("neighbour_mean")).alias("typical_value"),
            "z_score",
            F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"),
            "reason",
        )
    )
