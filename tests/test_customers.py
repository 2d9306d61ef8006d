"""Audiences, cohorts, return scores and the weekly chart, against SQL and on small made-up sales."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxoffice.plans import audiences, charts, customers
from boxoffice.warehouse import Warehouse
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = {
    "overlap": (audiences.movie_audience_overlap, audiences.MOVIE_AUDIENCE_OVERLAP_SQL),
    "recommendations": (audiences.movie_recommendations, audiences.MOVIE_RECOMMENDATIONS_SQL),
    "cohorts": (customers.customer_retention_cohorts, customers.CUSTOMER_RETENTION_COHORTS_SQL),
    "chart": (charts.weekly_box_office_chart, charts.WEEKLY_BOX_OFFICE_CHART_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, path)), rows_of_sql(duck(path), sql))


def sales(spark, rows, titles=("A", "B", "C", "D", None)):
    """A warehouse of made-up tickets: (customer, day, showing, price); showing i plays title i."""
    tickets = [(i, i, day, customer, showing, price) for i, (customer, day, showing, price) in enumerate(rows)]
    fact = spark.createDataFrame(tickets, "ticket_id long, transaction_id long, date_key int, customer_key long, showing_key long, price double")
    return {
        "fact_ticket_sales": fact.withColumn("ticket_price", F.col("price").cast("decimal(8,2)")).drop("price"),
        "dim_customer": spark.range(1, 200).withColumnRenamed("id", "customer_key"),
        "dim_showing": spark.createDataFrame(list(enumerate(titles)), "showing_key long, movie_title string"),
    }


def test_shared_bits_in_small_steps(monkeypatch):
    monkeypatch.setattr(audiences, "TITLES_AT_ONCE", 3)
    monkeypatch.setattr(audiences, "CUSTOMERS_AT_ONCE", 64)
    bits = np.random.default_rng(1).random((10, 1000)) < 0.3
    assert (audiences.shared_in_bitmaps(np.packbits(bits, axis=1)) == bits.astype(int) @ bits.T.astype(int)).all()


def test_overlap_across_customer_blocks_and_unusual_keys(spark):
    keys = [-40_000, -1, 0, 2, 3, 32_768, 32_769, 500_000]
    rows = [(key, 0, showing, 1.0) for key in keys for showing in (0, 1)] + [(key, 0, 2, 1.0) for key in keys[:4]] + [(1, 0, 2, 1.0), (9, 0, 4, 1.0)]
    found = {(r.movie_title, r.other_title): r[2:] for r in audiences.movie_audience_overlap(spark, sales(spark, rows)).collect()}
    assert found == {("A", "B"): (8, 1.0, 1), ("B", "A"): (8, 1.0, 1), ("A", "C"): (4, 0.5, 2), ("B", "C"): (4, 0.5, 2), ("C", "A"): (4, 0.5, 1), ("C", "B"): (4, 0.5, 1)}


def test_overlap_in_small_blocks_and_squares(spark, sf0001, monkeypatch):
    monkeypatch.setattr(audiences, "TITLES_AT_ONCE", 7)
    monkeypatch.setattr(audiences, "CUSTOMERS_IN_A_BLOCK", 10)
    seen = audiences.visits(Warehouse.open(spark, sf0001)).toArrow().sort_by("customer_key")
    batches = list(audiences._count_shared(iter(seen.to_batches(max_chunksize=23))))
    assert len(batches) > 20 and max(map(len, batches)) <= 49  # no batch holds more than a square of titles
    found, audience = Counter(), defaultdict(set)
    for row in (row for batch in batches for row in batch.to_pylist()):
        found[row["movie_title"], row["other_title"]] += row["shared"]
    for row in seen.to_pylist():
        audience[row["movie_title"]].add(row["customer_key"])
    assert found == {(a, b): len(audience[a] & audience[b]) for a in audience for b in audience if audience[a] & audience[b]}


def test_suggestions_take_customers_in_parts(spark, monkeypatch):
    monkeypatch.setattr(audiences, "TICKETS_TO_SCORE", 2)
    # Customer 4 has seen A; of those who also did, two saw B and one saw C.
    rows = [(2, 0, 0, 1.0), (2, 0, 1, 1.0), (3, 0, 0, 1.0), (3, 0, 1, 1.0), (3, 0, 2, 1.0), (4, 0, 0, 1.0), (4, 0, 0, 1.0), (999, 0, 0, 1.0)]
    result = audiences.movie_recommendations(spark, sales(spark, rows))
    assert ", 5), REPARTITION_BY_NUM" in result._jdf.queryExecution().toString()  # 8 tickets, 2 a part, and one part more
    assert {tuple(row) for row in result.collect()} == {(2, "C", 2, 1), (4, "B", 1, 1), (4, "C", 1, 2)}


def test_chart_looks_back_by_calendar_week(spark):
    # Title A charts in weeks 1, 2 and 4; with a chart of one title, B leads week 3.
    rows = [(2, 20200106, 0, 9.0), (2, 20200113, 0, 9.0), (2, 20200120, 1, 9.0), (2, 20200120, 0, 1.0), (2, 20200127, 0, 9.0), (2, 20200127, 2, 9.0), (2, 20200127, 3, None)]
    chart = charts.weekly_box_office_chart(spark, sales(spark, rows), size=1).orderBy("week_start", "movie_title").collect()
    assert [(r.week_start.day, r.movie_title, r.chart_rank, r.last_week_rank, r.weeks_on_chart, float(r.sales_to_date)) for r in chart] == [
        (6, "A", 1, None, 1, 9), (13, "A", 1, 1, 2, 18), (20, "B", 1, None, 1, 9), (27, "A", 1, None, 3, 28), (27, "C", 1, None, 1, 9)]


def test_cohorts_show_years_without_buyers(spark):
    rows = [(2, 20180301, 0, 1.0), (2, 20210301, 0, 1.0), (3, 20180301, 0, 1.0), (4, 20200229, 0, 1.0), (4, 20190229, 0, 1.0), (1, 20230101, 0, 1.0)]
    found = {(r.cohort_year, r.sale_year): (r.cohort_customers, r.active_customers, r.retention) for r in customers.customer_retention_cohorts(spark, sales(spark, rows)).collect()}
    assert found == {(2018, 2018): (2, 2, 1.0), (2018, 2019): (2, 0, 0.0), (2018, 2020): (2, 0, 0.0), (2018, 2021): (2, 1, 0.5), (2020, 2020): (1, 1, 1.0), (2020, 2021): (1, 0, 0.0)}


def ranked_right(rows):
    """The share of pairs in which the customer who returned has the higher score, equal ones by half."""
    came, stayed = (np.array([r.score for r in rows if r.returned is back]) for back in (True, False))
    return ((came[:, None] > stayed).mean() + (came[:, None] >= stayed).mean()) / 2


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_return_scores_hold_up(spark, request, folder):
    rows = customers.return_purchase_scores(spark, request.getfixturevalue(folder)).collect()
    assert ranked_right(rows) > 0.75 and abs(np.mean([r.score for r in rows]) - np.mean([r.returned for r in rows])) < 0.1


def test_later_sales_and_repeats_change_no_score(spark, sf001):
    wh, as_of = Warehouse.open(spark, sf001), dt.date(2021, 6, 30)
    expected = {r.customer_key: r.score for r in customers.return_purchase_scores(spark, wh, as_of).collect()}
    early = wh.fact.where("date_key <= 20210630 or ticket_id % 3 = 0")
    changed = wh.with_tables(fact_ticket_sales=early.union(wh.fact.where("date_key < 20190101")).repartition(5))
    assert {r.customer_key: r.score for r in customers.return_purchase_scores(spark, changed, as_of).collect()} == expected


def test_scores_without_history(spark):
    source = sales(spark, [(2, 20200101, 0, 1.0), (3, 20210101, 0, 1.0)])
    assert [tuple(r) for r in customers.return_purchase_scores(spark, source, dt.date(2020, 6, 1)).collect()] == [(2, 0.5, False)]
    assert customers.return_purchase_scores(spark, sales(spark, [(2, 0, 0, 1.0)])).collect() == []
