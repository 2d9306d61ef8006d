"""Labels, stored weekly totals, late sales, subtotals and unusual days, against SQL and on small made-up sales."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from boxoffice.plans import charts, labels, subtotals, weekly_totals
from boxoffice.warehouse import Warehouse
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql
from tests.test_customers import sales

CASES = {
    "labels": (labels.conform_labels, labels.CONFORM_LABELS_SQL),
    "totals": (weekly_totals.weekly_totals_refresh, weekly_totals.WEEKLY_TOTALS_REFRESH_SQL),
    "subtotals": (subtotals.sales_subtotals, subtotals.SALES_SUBTOTALS_SQL),
    "unusual days": (charts.unusual_sales_days, charts.UNUSUAL_SALES_DAYS_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_job_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, path)), rows_of_sql(duck(path), sql))


def test_conformed_labels_stay(spark, odd, scratch_dir):
    labels.conform_labels(spark, odd, scratch_dir)
    again = labels.conform_labels(spark, scratch_dir)
    assert again.where("raw_value is distinct from clean_value").isEmpty()
    for name, columns in labels.LABELS.items():
        before, after = Warehouse.open(spark, odd).table(name), Warehouse.open(spark, scratch_dir).table(name)
        rest = [column for column in before.columns if column not in columns]
        assert after.columns == before.columns and before.select(rest).exceptAll(after.select(rest)).isEmpty() and before.count() == after.count()


def test_spelling_rules(spark):
    values = ["Rome", "Rome", " rome ", "ROME", "Oslo", "oslo", "  ", "", None, "São", "SÃO ", "sao"]
    table = spark.createDataFrame([(v,) for v in values], "city string")
    found = {r.raw_value: (r.clean_value, r.row_count) for r in labels.label_spellings(table, ("city",)).collect()}
    assert found == {"Rome": ("Rome", 2), " rome ": ("Rome", 1), "ROME": ("Rome", 1), "Oslo": ("Oslo", 1), "oslo": ("Oslo", 1), "  ": (None, 1), "": (None, 1),
                     "São": ("SÃO", 1), "SÃO ": ("SÃO", 1), "sao": ("sao", 1)}


def test_only_touched_weeks_are_written(spark, sf0001, scratch_dir):
    wh = Warehouse.open(spark, sf0001)
    feed = wh.table("ticket_feed")
    weekly_totals.weekly_totals_refresh(spark, wh.with_tables(ticket_feed=feed.where("feed_line_id % 2 = 0")), scratch_dir).collect()
    stored = {path: os.path.getmtime(path) for path in _files(scratch_dir)}
    both = sorted(weekly_totals.weekly_totals_refresh(spark, wh, scratch_dir).collect())
    assert sorted(weekly_totals.weekly_totals_refresh(spark, wh, scratch_dir).collect()) == both
    assert sorted(weekly_totals.weekly_totals_refresh(spark, wh).collect()) == both
    assert all(os.path.getmtime(path) == time for path, time in stored.items())
    log = weekly_totals.LoadLog(spark, scratch_dir)
    touched = [row.week_start for row in both if row.refreshed]
    assert len(log.loads()) == 3 and {r.week_start for r in log.read("totals", first=1).collect()} == set(touched) and len(touched) < 10


def _files(folder):
    return [os.path.join(top, name) for top, _, names in os.walk(folder) for name in names if "_SUCCESS" not in name]


def test_a_stop_before_the_log_counts_no_line_twice(spark, sf0001, scratch_dir, monkeypatch):
    expected = sorted(weekly_totals.weekly_totals_refresh(spark, sf0001).collect())
    finish = weekly_totals.LoadLog.finish

    def stop(*args):
        raise InterruptedError

    for allowed in (0, 1):
        if allowed:
            monkeypatch.setattr(weekly_totals.LoadLog, "finish", lambda self, load_no, *rest: finish(self, load_no, *rest) if load_no == 0 else stop())
        else:
            monkeypatch.setattr(weekly_totals.LoadLog, "finish", stop)
        with pytest.raises(InterruptedError):
            weekly_totals.weekly_totals_refresh(spark, sf0001, scratch_dir)
    monkeypatch.setattr(weekly_totals.LoadLog, "finish", finish)
    assert sorted(weekly_totals.weekly_totals_refresh(spark, sf0001, scratch_dir).collect()) == expected


@pytest.mark.parametrize("as_of", [None, dt.datetime(2019, 3, 4), dt.datetime(2023, 7, 12, 13)])
def test_late_sales_come_closer(spark, sf001, as_of):
    rows = weekly_totals.late_sales_estimate(spark, sf001, as_of)
    known, estimated, actual = map(float, rows.agg(F.sum("known_sales"), F.sum("estimated_sales"), F.sum("actual_sales")).first())
    assert abs(estimated - actual) < abs(known - actual) * 2 / 3


def test_later_arrivals_change_no_estimate(spark, sf001):
    wh, as_of = Warehouse.open(spark, sf001), dt.datetime(2021, 6, 7)
    early = wh.with_tables(fact_ticket_sales=wh.fact.where("received_at < timestamp'2021-06-07 00:00:00'"))
    estimates = lambda source: {r.week_start: r.estimated_sales for r in weekly_totals.late_sales_estimate(spark, source, as_of).collect()}
    assert estimates(early) == estimates(wh)


def test_growth_of_a_known_pattern(spark):
    """Each week sells 80 at once, 20 a week later: the newest week is a fifth short."""
    arrivals = spark.createDataFrame([(dt.date(2020, 1, 6) + dt.timedelta(7 * i), delay, amount) for i in range(5) for delay, amount in ((0, 80.0), (1, 20.0)) if i + delay < 5],
                                     "week_start date, delay int, sales double")
    weeks = spark.createDataFrame([(dt.date(2020, 1, 6) + dt.timedelta(7 * i), 5 - i) for i in range(5)], "week_start date, finished int")
    assert {r.finished: round(r.growth, 9) for r in weekly_totals.growth_ahead(arrivals, weeks).collect()} == {1: 1.25}


def test_days_without_sales_are_low(spark):
    days = [dt.date(2020, 1, 6) + dt.timedelta(i) for i in range(70)]
    rows = [(2, int(day.strftime("%Y%m%d")), 0, 100.0 if i == 69 else 10.0) for i, day in enumerate(days) if i != 65]
    source = sales(spark, rows)
    source["dim_showing"] = source["dim_showing"].withColumn("cinema_city", F.lit(None).cast("string"))
    found = charts.unusual_sales_days(spark, source).orderBy("sale_date").collect()
    assert [(r.sale_date, r.day_sales, r.usual_sales, r.direction) for r in found] == [(days[65], 0, 10, "low"), (days[69], 100, 10, "high")]


def test_subtotals_take_customers_in_parts(spark, monkeypatch):
    monkeypatch.setattr(subtotals, "TICKETS_IN_A_PART", 2)
    far = 10**15
    tables = sales(spark, [(2, 20200101, 0, 1.5), (2, 20200102, 1, 2.0), (far, 20200101, 0, 3.0), (far, 20210101, 0, None), (1, 20200101, 2, 4.0), (1, 20200101, 2, 4.0)])
    tables["fact_ticket_sales"] = tables["fact_ticket_sales"].withColumn("channel_key", F.lit(1))
    tables["dim_showing"] = spark.createDataFrame([(0, "X", "Drama"), (1, "Y", None), (2, None, "Drama")], "showing_key long, cinema_city string, genre_name string")
    tables["dim_channel"] = spark.createDataFrame([(1, "ONLINE")], "channel_key long, channel_type string")
    result = subtotals.sales_subtotals(spark, tables)
    assert ", 4), REPARTITION_BY_NUM" in result._jdf.queryExecution().toString()  # 6 tickets, 2 a part, and one part more
    found = {tuple(row[:5]): (row.tickets, row.sales and float(row.sales), row.buyers) for row in result.collect()}
    assert found["", None, None, None, None] == (6, 14.5, 2)
    assert {key[2]: value for key, value in found.items() if key[0] == "cinema_city"} == {"X": (3, 4.5, 2), "Y": (1, 2.0, 1), None: (2, 8.0, 0)}
    assert {key[3]: value for key, value in found.items() if key[0] == "genre_name"} == {"Drama": (5, 12.5, 2), None: (1, 2.0, 1)}
    assert {key[1]: value for key, value in found.items() if key[0] == "year_num"} == {2020: (5, 14.5, 2), 2021: (1, None, 1)}
