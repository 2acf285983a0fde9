"""Short-horizon forecast of daily revenue and units from the gold history.

The shop's sales follow a strong weekly pattern (few Saturdays) and a seasonal level
(a November-December peak).  The forecast for a future day is the mean of the same
weekday over the last ``weeks`` weeks of history (a day without a gold row is a day
without sales), times a seasonal factor: how the daily level moved one year earlier,
from those weeks to the forecast days.  Without history covering those year-ago weeks
the factor is 1.  The daily rows number one per calendar day whatever
the line volume; only the last date and three sums reach the driver as scalars.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCHEMA = (
    "forecast_date date, weekday int, total_sales_forecast double, "
    "total_quantity_forecast double, basis_days bigint, seasonal_factor double"
)


def _shift_year(d: dt.date, years: int) -> dt.date:
    try:
        return d.replace(year=d.year + years)
    except ValueError:  # 29 February
        return d.replace(year=d.year + years, day=28)


def daily_sales_forecast(gold: DataFrame, horizon: int = 14, weeks: int = 8) -> DataFrame:
    """Forecast ``horizon`` days after the last gold date.

    Columns: forecast_date, weekday (1 = Sunday, as ``dayofweek``),
    total_sales_forecast, total_quantity_forecast, basis_days (history days behind
    the weekday mean) and seasonal_factor.
    """
    spark = gold.sparkSession
    g = gold.where(F.col("invoice_date").isNotNull()).select("invoice_date", "total_sales", "total_quantity")
    last = g.agg(F.max("invoice_date")).first()[0]
    if last is None:
        return spark.createDataFrame([], _SCHEMA)
    span = 7 * weeks
    recent_start = last - dt.timedelta(days=span)
    ly_last = _shift_year(last, -1)
    ly_start = ly_last - dt.timedelta(days=span)
    d = F.col("invoice_date")
    recent, before = d > F.lit(recent_start), (d > F.lit(ly_start)) & (d <= F.lit(ly_last))
    ahead = (d > F.lit(ly_last)) & (d <= F.lit(ly_last + dt.timedelta(days=horizon)))
    # How far history reaches is read in and just before each window, so that a stray old
    # date, such as a placeholder, doesn't pass for history.
    level = g.agg(
        F.min(F.when(recent, d)).alias("first_recent"),
        F.count_if(d.between(F.lit(ly_start - dt.timedelta(days=6)), F.lit(ly_start + dt.timedelta(days=1)))).alias("week_before"),
        F.sum(F.when(before, F.col("total_sales"))).alias("before"),
        F.sum(F.when(ahead, F.col("total_sales"))).alias("ahead"),
    ).first()
    # Weeks of history behind the weekday means; a day without a gold row inside them
    # is a day without sales and counts as zero.
    covered_weeks = ((last - level["first_recent"]).days + 7) // 7
    factor = 1.0
    if level["week_before"] and level["before"] and level["ahead"] and level["before"] > 0:
        factor = (level["ahead"] / horizon) / (level["before"] / span)
    by_weekday = (
        g.where(d > F.lit(recent_start))
        .groupBy(F.dayofweek("invoice_date").alias("weekday"))
        .agg(
            (F.sum("total_sales") / covered_weeks).alias("sales_mean"),
            (F.sum("total_quantity") / covered_weeks).alias("quantity_mean"),
            F.count(F.lit(1)).alias("basis_days"),
        )
    )
    days = spark.range(1, horizon + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("forecast_date"))
    days = days.withColumn("weekday", F.dayofweek("forecast_date"))
    return days.join(by_weekday, "weekday", "left").select(
        "forecast_date",
        "weekday",
        (F.coalesce("sales_mean", F.lit(0.0)) * factor).alias("total_sales_forecast"),
        (F.coalesce("quantity_mean", F.lit(0.0)) * factor).alias("total_quantity_forecast"),
        F.coalesce("basis_days", F.lit(0)).cast("long").alias("basis_days"),
        F.lit(factor).alias("seasonal_factor"),
    )
