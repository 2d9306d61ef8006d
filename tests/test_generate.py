"""Generator invariants: exact counts, dense ids, value domains, partition independence, safe publishing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.operators.dense_ids import exclusive_prefix_sum
from boxoffice.plans import dimensions, generate as G
from boxoffice.warehouse import Warehouse


def test_calendar(spark):
    d = dimensions.dim_date(spark)
    assert d.count() == 4748
    rows = {r.full_date: r for r in d.where(F.col("date_key").isin(20160101, 20181231, 20180104, 20180105, 20180106, 20180107)).collect()}
    assert (rows[dt.date(2016, 1, 1)].iso_year, rows[dt.date(2016, 1, 1)].iso_week) == (2015, 53)
    assert rows[dt.date(2016, 1, 1)].week_start_date == dt.date(2015, 12, 28)
    assert (rows[dt.date(2018, 12, 31)].iso_year, rows[dt.date(2018, 12, 31)].iso_week) == (2019, 1)
    assert [rows[dt.date(2018, 1, d)].is_weekend for d in (4, 5, 6, 7)] == [False, True, True, False]
    assert rows[dt.date(2018, 1, 4)].month_name == "January" and rows[dt.date(2018, 1, 4)].quarter_num == 1
    assert dimensions.dim_date(spark, "2018-01-02", "2018-01-01").count() == 0
    assert d.schema.simpleString() == S.DIM_DATE.simpleString()


def test_clock(spark):
    t = {r.full_time: r.time_slot for r in dimensions.dim_time(spark).collect()}
    assert len(t) == 288
    assert [t[x] for x in ("05:55:00", "06:00:00", "11:55:00", "12:00:00", "17:55:00", "18:00:00")] == [
        "NIGHT", "MORNING", "MORNING", "AFTERNOON", "AFTERNOON", "NIGHT"]


def test_channels_and_promotions(spark):
    ch = {r.channel_key: r for r in dimensions.dim_channel(spark).collect()}
    assert sorted(ch) == list(range(1, 66))
    assert ch[6 + 12 * 2 + 4 * 1 + 3].pay_method == "BenefitPay" and ch[37].system_name == "Android" and ch[37].browser_name == "Edge" and ch[34].browser_name == "Chrome"
    assert all(ch[k].channel_type == "OFFLINE" and ch[k].browser_name is None for k in range(1, 6))
    promos = dimensions.dim_promotion(spark).orderBy("promotion_key").collect()
    assert [p.description for p in promos] == ["No Promotion", "Discount", "Student", "Weekend Deal"]
    assert promos[0].promotion_id is None and promos[0].start_date is None


def test_customers_domains_and_repeatability(spark):
    c = G.build_dim_customer(spark, n=2000, seed=7)
    rows = c.collect()
    assert sorted(r.customer_key for r in rows) == list(range(1, 2001))
    assert all(1940 <= r.dob.year <= 2012 and r.dob.day <= 28 for r in rows)
    assert {r.gender for r in rows} == {"M", "F", "Other"}
    assert all(r.address.endswith(", Qatar") for r in rows)
    again = G.build_dim_customer(spark, n=2000, seed=7).repartition(5)
    assert c.exceptAll(again).count() == 0
    assert G.build_dim_customer(spark, n=2000, seed=8).exceptAll(c).count() > 0


def test_showings_copy_their_lookups(spark):
    s = G.showing_table(spark, n=3000)
    movies = G.build_movies(spark)
    cinemas = G.build_cinemas(spark)
    assert s.count() == 3000
    joined = s.join(movies.select("movie_id", F.col("movie_title").alias("t")), "movie_id").join(
        cinemas.select("cinema_id", F.col("city").alias("c")), "cinema_id")
    assert joined.where((F.col("t") != F.col("movie_title")) | (F.col("c") != F.col("cinema_city"))).count() == 0
    bad = s.where(~F.col("hall_size").between(40, 260) | ~F.substring("showing_time", 1, 2).cast("int").between(10, 23)
                  | (F.col("has_featured_star") != F.col("cast_list").contains("Omar Sharif")))
    assert bad.count() == 0
    share = movies.where(F.col("cast_list").startswith("Omar Sharif, ")).count() / 800
    assert 0.005 < share < 0.07


def test_prefix_sum_shortens_the_last_transaction(spark):
    tx = spark.createDataFrame([(1, 4), (2, 6), (3, 5)], "transaction_id long, size int")
    off = exclusive_prefix_sum(tx, "transaction_id", "size", "offset", max_id=3, block=2)
    kept = off.where("offset < 12").withColumn("kept_size", F.least("size", F.lit(12) - F.col("offset")))
    assert sorted((r.transaction_id, r.kept_size) for r in kept.collect()) == [(1, 4), (2, 6), (3, 2)]
    tickets = G.tickets_of(kept)
    assert sorted(r.ticket_id for r in tickets.collect()) == list(range(1, 13))


def test_fact_is_exact_dense_and_partition_independent(spark, sf001):
    wh = Warehouse.open(spark, sf001)
    a = G.expand_tickets(spark, wh, n_rows=20_000)
    stats = a.agg(F.count("*"), F.min("ticket_id"), F.max("ticket_id"), F.count_distinct("ticket_id")).collect()[0]
    assert tuple(stats) == (20_000, 1, 20_000, 20_000)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = G.expand_tickets(spark, wh, n_rows=20_000)
        assert a.exceptAll(b).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    tx = G.build_transactions(spark, wh, n_rows=20_000)
    keys = {r.channel_key for r in wh.table("dim_channel").collect()}
    assert {r.channel_key for r in tx.select("channel_key").distinct().collect()} <= keys
    assert tx.where(~F.col("size").between(1, 6)).count() == 0


def test_prices_in_bounds(spark, sf001):
    prices = G.price_tickets(spark, sf001, n_rows=20_000)
    lo, hi, n = prices.agg(F.min("ticket_price"), F.max("ticket_price"), F.count("*")).collect()[0]
    assert n == 20_000 and float(lo) >= 10.0 and float(hi) <= 88.0


def test_warehouse_create_makes_empty_typed_tables(spark):
    out = {r.table_name: (r.column_count, r.row_count) for r in G.warehouse_create(spark, namespace="dw_empty").collect()}
    assert out == {"dim_date": (11, 0), "dim_time": (5, 0), "dim_customer": (6, 0), "dim_promotion": (6, 0),
                   "dim_channel": (5, 0), "dim_showing": (27, 0), "fact_ticket_sales": (11, 0)}
    assert spark.table("dw_empty.dim_showing").schema.simpleString() == S.DIM_SHOWING.simpleString()


@pytest.mark.parametrize("name", ["dim_date", "dim_time", "dim_promotion", "dim_channel"])
def test_fixed_dimensions_match_sql(spark, name):
    import duckdb

    from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql

    built = {"dim_date": G.build_dim_date, "dim_time": G.build_dim_time,
             "dim_promotion": G.build_dim_promotion, "dim_channel": G.build_dim_channel}[name](spark)
    sql = getattr(dimensions, f"{name.upper()}_SQL")
    assert_same_rows(rows_of_spark(built), rows_of_sql(duckdb.connect(), sql))


def test_warehouse_create_matches_sql(spark):
    import duckdb

    from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql

    got = rows_of_spark(G.warehouse_create(spark, namespace="dw_sql"))
    assert_same_rows(got, rows_of_sql(duckdb.connect(), G.WAREHOUSE_CREATE_SQL))
