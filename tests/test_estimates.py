"""Estimates checked against exact results: sketches, quantiles, samples, forecasts, flags."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.fixtures import GOLDEN_GOLD, bronze
from tillroll import schemas
from tillroll.operators import forecast, metrics, outliers
from tillroll.plans import reports


@pytest.fixture(scope="module")
def silver01(spark, sf01):
    return reports.silver_lines(spark, sf01).cache()


def _gold(spark, rows):
    return spark.createDataFrame(rows, schemas.GOLD)


def _weekly_history(days=420):
    # A made-up history: revenue 100 on Mondays, 10 on Saturdays, 50 otherwise.
    start = dt.date(2022, 1, 3)
    out = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        sales = {0: 100.0, 5: 10.0}.get(d.weekday(), 50.0)
        out.append((d, sales, int(sales), 1.0, 3))
    return out


def test_forecast_repeats_a_stable_weekly_pattern(spark):
    history = _weekly_history()
    fc = forecast.daily_sales_forecast(_gold(spark, history), horizon=7).collect()
    assert len(fc) == 7
    assert fc[0].forecast_date == history[-1][0] + dt.timedelta(days=1)
    for r in fc:
        expected = {0: 100.0, 5: 10.0}.get(r.forecast_date.weekday(), 50.0)
        assert math.isclose(r.total_sales_forecast, expected, rel_tol=1e-9)
        assert math.isclose(r.seasonal_factor, 1.0, rel_tol=1e-9)
    assert forecast.daily_sales_forecast(_gold(spark, []), horizon=7).count() == 0


def test_forecast_beats_last_week_on_held_out_days(spark, data_root):
    """Held-out accuracy on the given lines: cut the history at twelve dates four weeks
    apart, forecast the next 14 days from what came before, and compare the absolute
    revenue error (summed over all cut-offs, relative to actual revenue) with the plain
    guess "the same weekday of the last week before the cut-off"."""
    gold = metrics.daily_sales(reports.silver_lines(spark, f"{data_root}/sf0.1")).select(
        "invoice_date", "total_sales", "total_quantity"
    ).cache()
    actual = {r.invoice_date: r.total_sales for r in gold.collect()}
    last = max(actual)
    forecast_error = naive_error = total = 0.0
    for k in range(1, 13):
        cut = last - dt.timedelta(days=28 * k)
        history = gold.where(gold.invoice_date <= cut)
        for r in forecast.daily_sales_forecast(history, horizon=14).collect():
            a = actual.get(r.forecast_date, 0.0)
            weeks_ahead = (r.forecast_date - cut).days // 7 + 1
            naive = actual.get(r.forecast_date - dt.timedelta(days=7 * weeks_ahead), 0.0)
            forecast_error += abs(r.total_sales_forecast - a)
            naive_error += abs(naive - a)
            total += a
    gold.unpersist()
    assert total > 0
    assert forecast_error / total < naive_error / total
    assert forecast_error / total < 0.5


def test_outliers_flag_spikes_and_bad_values_only(spark):
    # Made-up damage: a 40x revenue spike, a negative revenue and a day without known customers.
    history = _weekly_history(140)
    spike_day = history[70][0]
    history[70] = (spike_day, history[70][1] * 40, history[70][2], 1.0, 3)
    bad_day = history[90][0]
    history[90] = (bad_day, -5.0, history[90][2], 1.0, 3)
    anon_day = history[100][0]
    history[100] = (anon_day, history[100][1], history[100][2], 1.0, 0)
    flags = {(r.invoice_date, r.measure): r.reason for r in outliers.gold_sanity_outliers(_gold(spark, history)).collect()}
    assert flags[(spike_day, "total_sales")] == "high"
    assert flags[(bad_day, "total_sales")] == "not positive"
    assert (anon_day, "unique_customers") not in flags or flags[(anon_day, "unique_customers")] == "low"
    assert all(day in (spike_day, bad_day, anon_day) for day, _ in flags)


def test_golden_gold_has_no_outliers_to_report(spark):
    assert outliers.gold_sanity_outliers(_gold(spark, GOLDEN_GOLD)).count() == 0


def test_month_coverage(spark):
    from tillroll.operators import quality

    rows = [tuple(r) for r in quality.gold_month_coverage(_gold(spark, GOLDEN_GOLD)).collect()]
    assert rows == [(dt.date(2010, 1, 1), 3, dt.date(2010, 1, 4), dt.date(2010, 1, 6), 31, 28)]


def test_forecast_ignores_a_stray_old_date(spark):
    days = [(dt.date(2023, 5, 1) + dt.timedelta(days=k), 100.0, 10, 1.0, 1) for k in range(14)]
    gold = spark.createDataFrame([(dt.date(1900, 1, 1), 5.0, 1, 1.0, 1), *days], schemas.GOLD)
    assert {r["total_sales_forecast"] for r in forecast.daily_sales_forecast(gold).collect()} == {100.0}
