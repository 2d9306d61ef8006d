"""Summary jobs against their DuckDB statements, and the age and week edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.plans import analytics as A
from boxoffice.warehouse import Warehouse
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = {
    "promotion_sales_summary": (A.promotion_sales_summary, A.PROMOTION_SALES_SUMMARY_SQL),
    "featured_star_sales": (A.featured_star_sales, A.FEATURED_STAR_SALES_SQL),
    "age_band_sales": (A.age_band_sales, A.AGE_BAND_SALES_SQL),
    "ticket_buyer_age": (A.ticket_buyer_age, A.TICKET_BUYER_AGE_SQL),
    "gender_genre_tickets": (A.gender_genre_tickets, A.GENDER_GENRE_TICKETS_SQL),
    "hall_category_sales": (A.hall_category_sales, A.HALL_CATEGORY_SALES_SQL),
    "city_yearly_sales_rank": (A.city_yearly_sales_rank, A.CITY_YEARLY_SALES_RANK_SQL),
    "director_yearly_top_movies": (A.director_yearly_top_movies, A.DIRECTOR_YEARLY_TOP_MOVIES_SQL),
    "monthly_genre_sales": (A.monthly_genre_sales, A.MONTHLY_GENRE_SALES_SQL),
    "time_slot_weekend_sales": (A.time_slot_weekend_sales, A.TIME_SLOT_WEEKEND_SALES_SQL),
    "showing_occupancy": (A.showing_occupancy, A.SHOWING_OCCUPANCY_SQL),
    "weekly_rollup": (A.weekly_rollup, A.WEEKLY_ROLLUP_SQL),
    "sales_star_view": (A.sales_star_view, A.SALES_STAR_VIEW_SQL),
    "transaction_summary": (A.transaction_summary, A.TRANSACTION_SUMMARY_SQL),
    "customer_sales_summary": (A.customer_sales_summary, A.CUSTOMER_SALES_SUMMARY_SQL),
    "yearly_channel_mix": (A.yearly_channel_mix, A.YEARLY_CHANNEL_MIX_SQL),
    "arrival_delay_summary": (A.arrival_delay_summary, A.ARRIVAL_DELAY_SUMMARY_SQL),
    "promotion_uplift": (A.promotion_uplift, A.PROMOTION_UPLIFT_SQL),
    "showing_sell_through": (A.showing_sell_through, A.SHOWING_SELL_THROUGH_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_summary_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, path)), rows_of_sql(duck(path), sql))


@pytest.mark.parametrize("name", list(CASES))
def test_summary_matches_sql_when_dimensions_are_too_large_to_broadcast(spark, sf001, name):
    job, sql = CASES[name]
    wh = Warehouse.open(spark, sf001, broadcast_max_bytes=0)
    assert_same_rows(rows_of_spark(job(spark, wh)), rows_of_sql(duck(sf001), sql))


def _tiny_warehouse(spark, facts, customers=None, showings=None):
    """A warehouse over rows built by the test."""
    fact = spark.createDataFrame(facts, S.FACT_RECEIVED)
    tables = {"fact_ticket_sales": fact}
    if customers is not None:
        tables["dim_customer"] = spark.createDataFrame(customers, S.DIM_CUSTOMER)
    if showings is not None:
        tables["dim_showing"] = spark.createDataFrame(showings, S.DIM_SHOWING)
    return Warehouse(spark, tables)


def _fact(ticket, date_key, customer=1, showing=1, price="10.00", tx=None):
    received = dt.datetime(2020, 1, 1)
    return (ticket, tx or ticket, date_key, 100, customer, 1, 6, showing,
            None if price is None else Decimal(price), 1, received)


def test_age_edges(spark):
    customers = [
        (1, 1, "born mid june", dt.date(1978, 6, 15), "M", None),
        (2, 2, "born on leap day", dt.date(1976, 2, 29), "F", None),
        (3, 3, "born after the sale", dt.date(2016, 5, 10), "F", None),
        (4, 4, "no birth date", None, "Other", None),
    ]
    facts = [
        _fact(1, 20180614, 1), _fact(2, 20180615, 1),
        _fact(3, 20170228, 2), _fact(4, 20170301, 2),
        _fact(5, 20150509, 3), _fact(6, 20180615, 4),
        _fact(7, 20180229, 1),  # no such day: dropped
    ]
    wh = _tiny_warehouse(spark, facts, customers)
    ages = {r.ticket_id: r.age for r in A.ticket_buyer_age(spark, wh).collect()}
    assert ages == {1: 39, 2: 40, 3: 40, 4: 41, 5: -1}
    bands = {(r.year_num, r.age_band): r.tickets for r in A.age_band_sales(spark, wh).collect()}
    assert bands == {(2018, 30): 1, (2018, 40): 1, (2017, 40): 2, (2015, -10): 1}


def test_weekly_rollup_labels_first_week_and_skips_gaps(spark):
    facts = [_fact(1, 20140101, price="5.00"), _fact(2, 20140102, price=None), _fact(3, 20140115, price="7.50"),
             _fact(4, 20270101), _fact(5, 0)]
    wh = _tiny_warehouse(spark, facts)
    rows = sorted((r.week_start, r.week_sales, r.tickets) for r in A.weekly_rollup(spark, wh).collect())
    assert rows == [(dt.date(2013, 12, 30), Decimal("5.00"), 2), (dt.date(2014, 1, 13), Decimal("7.50"), 1)]


def test_featured_star_is_case_sensitive(spark):
    base = [None] * len(S.DIM_SHOWING.fields)
    idx = S.DIM_SHOWING.fieldNames()

    def showing(key, cast):
        row = list(base)
        row[idx.index("showing_key")] = key
        row[idx.index("cast_list")] = cast
        return tuple(row)

    showings = [showing(1, "Selim Avaranth, A B"), showing(2, "selim avaranth"), showing(3, "Selim Avaranthson"),
                showing(4, None)]
    facts = [_fact(i, 20180101, showing=i) for i in range(1, 5)]
    wh = _tiny_warehouse(spark, facts, showings=showings)
    got = {r.has_star: r.tickets for r in A.featured_star_sales(spark, wh).collect()}
    assert got == {True: 2, False: 2}


def test_occupancy_handles_missing_and_zero_sizes(spark):
    idx = S.DIM_SHOWING.fieldNames()

    def showing(key, size):
        row = [None] * len(idx)
        row[idx.index("showing_key")] = key
        row[idx.index("hall_size")] = size
        return tuple(row)

    facts = [_fact(1, 20180101, showing=1), _fact(2, 20180101, showing=1), _fact(3, 20180101, showing=2),
             _fact(4, 20180101, showing=3), _fact(5, 20180101, showing=9)]
    wh = _tiny_warehouse(spark, facts, showings=[showing(1, 1), showing(2, 0), showing(3, None)])
    got = {r.showing_key: (r.tickets, r.occupancy) for r in A.showing_occupancy(spark, wh).collect()}
    assert got == {1: (2, 2.0), 2: (1, None), 3: (1, None)}


def test_no_python_in_plans(spark, sf0001):
    for job, _ in CASES.values():
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_share_sums_to_one(spark, sf001):
    df = A.yearly_channel_mix(spark, sf001).groupBy("year_num").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in df.collect())
