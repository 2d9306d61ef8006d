"""Edge cases of the building blocks and of the reports built on them, on rows the tests build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.operators.ranking import dense_rank_in_group, rank_in_group, top_k, top_n_per_group
from boxoffice.operators.windows import moving_average
from boxoffice.warehouse import Warehouse


def test_rank_and_dense_rank_ties(spark):
    df = spark.createDataFrame([("a", 30), ("a", 30), ("a", 20), ("a", 10)], "g string, m int")
    ranks = sorted(r.rank for r in rank_in_group(df, ["g"], "m").collect())
    dense = sorted(r.dense_rank for r in dense_rank_in_group(df, ["g"], "m").collect())
    assert ranks == [1, 1, 3, 4] and dense == [1, 1, 2, 3]
    assert top_n_per_group(df, ["g"], "m", 2).count() == 3


def test_null_measure_ranks_highest(spark):
    df = spark.createDataFrame([("a", None), ("a", 5)], "g string, m int")
    got = {r.m: r.rank for r in rank_in_group(df, ["g"], "m").collect()}
    assert got == {None: 1, 5: 2}


def test_moving_average_counts_rows_not_weeks(spark):
    weeks = [dt.date(2018, 1, 1), dt.date(2018, 1, 8), dt.date(2018, 1, 15), dt.date(2018, 1, 29), dt.date(2018, 2, 5)]
    df = spark.createDataFrame(list(zip(weeks, [100, 200, 300, 400, 500])), "w date, s int")
    got = [r.ma for r in moving_average(df, "w", "s", 4, "ma").orderBy("w").collect()]
    assert got == [100.0, 150.0, 200.0, 250.0, 350.0]


def test_top_k_breaks_ties_by_order(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, d), 5.0) for d in (22, 1, 15, 8)], "w date, v double")
    got = [r.w.day for r in top_k(df, [F.col("v").desc(), F.col("w").asc()], 3).collect()]
    assert got == [1, 8, 15]


def _fact(ticket, date_key, showing=1, price="10.00"):
    return (ticket, ticket, date_key, 1000, 2, 1, 6, showing, Decimal(price), 1, dt.datetime(2020, 1, 1))


def _showing(key, city, cinema="Cinema 01"):
    names = S.DIM_SHOWING.fieldNames()
    row = [None] * len(names)
    row[names.index("showing_key")] = key
    row[names.index("cinema_city")] = city
    row[names.index("cinema_name")] = cinema
    return tuple(row)


def _warehouse(spark, facts, showings):
    return Warehouse(spark, {
        "fact_ticket_sales": spark.createDataFrame(facts, S.FACT_RECEIVED),
        "dim_showing": spark.createDataFrame(showings, S.DIM_SHOWING),
    })


def test_date_key_validity_matches_the_calendar(spark):
    from boxoffice.functions.calendar import date_from_key

    keys = [y * 10000 + m * 100 + d for y in (1900, 2000, 2016, 2018, 2100, 2400) for m in range(0, 14) for d in range(0, 33)]
    keys += [0, -20180101, 99999999, 123, 2018011]
    rows = spark.createDataFrame([(k,) for k in keys], "k int").select("k", date_from_key("k").alias("d")).collect()

    def expected(k):
        try:
            return dt.date(k // 10000, k // 100 % 100, k % 100) if 10000101 <= k <= 99991231 else None
        except ValueError:
            return None

    assert all(r.d == expected(r.k) for r in rows)


def test_age_matches_completed_years_both_ways(spark):
    import random

    from boxoffice.functions.calendar import age_in_years

    def completed(dob, on):
        if on >= dob:
            return on.year - dob.year - ((on.month, on.day) < (dob.month, dob.day))
        return -(dob.year - on.year - ((dob.month, dob.day) < (on.month, on.day)))

    rng = random.Random(7)
    base = dt.date(1900, 1, 1)
    pairs = [(base + dt.timedelta(days=rng.randrange(80000)), base + dt.timedelta(days=rng.randrange(80000)))
             for _ in range(20000)]
    pairs += [(dt.date(1976, 2, 29), dt.date(2017, 2, 28)), (dt.date(1976, 2, 29), dt.date(2017, 3, 1)),
              (dt.date(2016, 2, 29), dt.date(2015, 2, 28)), (dt.date(2016, 2, 29), dt.date(2015, 3, 1)),
              (dt.date(2016, 5, 10), dt.date(2015, 5, 9)), (dt.date(2016, 5, 10), dt.date(2015, 5, 11))]
    df = spark.createDataFrame(pairs, "dob date, on date").select("dob", "on", age_in_years("dob", "on").alias("age"))
    assert all(r.age == completed(r.dob, r.on) for r in df.collect())
