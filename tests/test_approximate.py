"""Sketch-based estimates against exact DuckDB answers, within the stated error bounds."""

from __future__ import annotations

import math

import pytest

from boxoffice.plans import approximate as AP
from tests.oracle import duck

EXACT_ONLINE_TRANSACTIONS = """
FROM fact_ticket_sales JOIN dim_showing USING (showing_key) JOIN dim_channel USING (channel_key)
SELECT cinema_city, browser_name, count(DISTINCT transaction_id) FILTER (channel_type = 'ONLINE') AS n
GROUP BY ALL HAVING n > 0
"""


def _by_key(rows, width):
    return {tuple(r[:width]): r[width:] for r in rows}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_buyers_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = _by_key([tuple(r) for r in AP.approx_buyers_by_year(spark, path).collect()], 1)
    want = _by_key(duck(path).execute(AP.EXACT_BUYERS_BY_YEAR_SQL).fetchall(), 1)
    assert got.keys() == want.keys()
    for k, (exact,) in want.items():
        assert abs(got[k][0] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_city_browser_transactions_within_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = _by_key([tuple(r) for r in AP.approx_city_browser_transactions(spark, path).collect()], 2)
    want = _by_key(duck(path).execute(EXACT_ONLINE_TRANSACTIONS).fetchall(), 2)
    assert got.keys() == want.keys()
    for k, (exact,) in want.items():
        bound = 0.05 * exact if exact >= 100 else 5
        assert abs(got[k][0] - exact) <= bound, (k, got[k], exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_price_quantiles_within_rank_and_value_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    got = _by_key([tuple(r) for r in AP.approx_price_quantiles_by_city(spark, path).collect()], 1)
    want = _by_key(con.execute(AP.EXACT_PRICE_QUANTILES_BY_CITY_SQL).fetchall(), 1)
    assert got.keys() == want.keys()
    prices = {}
    for city, price in con.execute(
        "SELECT s.cinema_city, CAST(f.ticket_price AS DOUBLE) FROM fact_ticket_sales f "
        "JOIN dim_showing s ON s.showing_key = f.showing_key WHERE f.ticket_price IS NOT NULL"
    ).fetchall():
        prices.setdefault((city,), []).append(price)
    for k, exact in want.items():
        values = sorted(prices[k])
        n = len(values)
        for q, estimate, true in zip((0.5, 0.9), got[k], exact):
            target = math.ceil(q * n)
            lo = sum(1 for v in values if v < estimate) + 1
            hi = sum(1 for v in values if v <= estimate)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1 or abs(estimate - true) <= 0.02 * abs(true)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_movies_threshold(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {r.movie_title: r.tickets_estimate for r in AP.approx_top_movies(spark, path).collect()}
    want = dict(duck(path).execute(AP.EXACT_TOP_MOVIES_SQL).fetchall())
    assert got == want


def test_estimates_hold_when_showings_are_too_many_to_broadcast(spark, sf001):
    from boxoffice.warehouse import Warehouse

    wh = Warehouse.open(spark, sf001, broadcast_max_bytes=0)
    got = _by_key([tuple(r) for r in AP.approx_city_browser_transactions(spark, wh).collect()], 2)
    want = _by_key(duck(sf001).execute(EXACT_ONLINE_TRANSACTIONS).fetchall(), 2)
    assert got.keys() == want.keys()
    assert all(abs(got[k][0] - v) <= (0.05 * v if v >= 100 else 5) for k, (v,) in want.items())
    quantiles = _by_key([tuple(r) for r in AP.approx_price_quantiles_by_city(spark, wh).collect()], 1)
    exact = _by_key(duck(sf001).execute(AP.EXACT_PRICE_QUANTILES_BY_CITY_SQL).fetchall(), 1)
    assert quantiles.keys() == exact.keys()
    assert all(abs(a - b) <= 0.02 * abs(b) for k in exact for a, b in zip(quantiles[k], exact[k]))
