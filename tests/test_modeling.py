"""Customer segments and sales forecasts, checked against brute-force numpy versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from boxoffice.plans import forecast
from boxoffice.plans.analytics import city_weekly_moving_average
from boxoffice.warehouse import Warehouse


def _once(spark, source):
    wh = Warehouse.open(spark, source)
    return wh.with_tables(fact_ticket_sales=wh.fact.drop("received_at").distinct())


def _weekly(spark, source):
    """Sales of each city in each week that has ended; a week without sales after the first one has zero."""
    wh = _once(spark, source)
    newest = wh.sales().selectExpr("max(sale_date)").first()[0]
    sold = {(r.cinema_city, r.week_start): float(r.week_sales or 0) for r in city_weekly_moving_average(spark, wh).collect()}
    series = []
    for city in {c for c, _ in sold}:
        week = min(w for c, w in sold if c == city)
        while week + dt.timedelta(days=6) <= newest:
            series.append((city, week, sold.get((city, week), 0.0)))
            week += dt.timedelta(days=7)
    return series


def _brute_force(weekly, horizon, level_weeks=26, trend_weeks=156):
    newest = max(w for _, w, _ in weekly)
    out = {}
    for city in {c for c, _, _ in weekly}:
        y = np.array([s for c, _, s in sorted(weekly, key=lambda t: t[1]) if c == city])
        trend, level = y[-trend_weeks:], y[-level_weeks:]
        slope = np.polyfit(np.arange(len(trend)), trend, 1)[0] if len(trend) > 1 else 0.0
        for step in range(1, horizon + 1):
            ahead = step + (len(level) - 1) / 2
            out[(city, newest + dt.timedelta(days=7 * step))] = max(0.0, level.mean() + slope * ahead)
    return out


def test_forecast_leaves_out_the_running_week(spark):
    """Made-up sales: 10, none, 40 and, on the Monday the data ends, 1; one line was sent twice."""
    sales = [(1, 20180101, 10), (2, 20180115, 40), (2, 20180115, 40), (3, 20180122, 1)]
    fact = spark.createDataFrame([(i, d, 7, Decimal(p)) for i, d, p in sales], "ticket_id long, date_key int, showing_key long, ticket_price decimal(8,2)")
    showings = spark.createDataFrame([(7, "Town")], "showing_key long, cinema_city string")
    rows = forecast.weekly_sales_forecast(spark, {"fact_ticket_sales": fact, "dim_showing": showings}, horizon=1).collect()
    # Mean 50 / 3, slope 15 a week, two weeks after the middle one.
    assert [(r.cinema_city, r.week_start, round(r.forecast_sales, 3), r.fitted_weeks) for r in rows] == [("Town", dt.date(2018, 1, 22), 46.667, 3)]


def test_forecast_matches_brute_force(spark, sf001):
    got = {(r.cinema_city, r.week_start): r.forecast_sales
           for r in forecast.weekly_sales_forecast(spark, sf001, horizon=4).collect()}
    want = _brute_force(_weekly(spark, sf001), 4)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-4 * max(1.0, abs(v)), (k, got[k], v)


def test_forecast_beats_naive_on_held_out_weeks(spark, sf001):
    """Fit on history before each cut-off; compare the next four weeks with what was sold."""
    wh = Warehouse.open(spark, sf001)
    series = {(c, w): s for c, w, s in _weekly(spark, wh)}
    ours, naive = [], []
    for year in (2017, 2019, 2021, 2023):
        held = wh.with_tables(fact_ticket_sales=wh.fact.where(f"date_key < {year}0101"))
        history = _weekly(spark, held)
        newest = max(w for _, w, _ in history)
        last = {}
        for c, w, s in sorted(history, key=lambda t: t[1]):
            last[c] = s
        for r in forecast.weekly_sales_forecast(spark, held).collect():
            actual = series.get((r.cinema_city, r.week_start))
            if actual:
                ours.append(abs(r.forecast_sales - actual) / actual)
                naive.append(abs(last[r.cinema_city] - actual) / actual)
        assert newest < dt.date(year, 1, 1)
    assert ours and float(np.median(ours)) < float(np.median(naive))
