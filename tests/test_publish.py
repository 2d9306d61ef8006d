"""Publishing received tables: outcomes, dense ids and what the written warehouse holds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.plans import integrity, loads, publish
from boxoffice.warehouse import Warehouse
from boxoffice.workspace import discard
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_counts_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(publish.warehouse_publish(spark, path)), rows_of_sql(duck(path), publish.WAREHOUSE_PUBLISH_SQL))


def test_written_warehouse(spark, sf0001, scratch_dir):
    written = publish.publish_tables(spark, sf0001, scratch_dir)
    assert integrity.warehouse_integrity_report(spark, written).where("violations > 0").count() == 0
    aside = spark.read.parquet(f"{scratch_dir}/set_aside/fact_ticket_sales.parquet")
    received = Warehouse.open(spark, sf0001).fact
    columns = received.columns
    both = written.fact.select(columns).union(aside.select(columns))
    assert both.exceptAll(received).count() == 0 and received.exceptAll(both).count() == 0
    # Ids follow the arrival order of all received rows, without gaps.
    ids = [r.fact_id for r in written.fact.orderBy(*publish.arrival_order(received)).select("fact_id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    reopened = Warehouse.open(spark, f"{scratch_dir}/published")
    assert reopened.table("dim_date").count() == 4748 and reopened.table("dim_time").count() == 288


def received_tables(spark):
    """A few made-up rows: customers that share ids, and tickets for each outcome."""
    customers = [(1, 1, "Guest"), (2, 7, "Ann"), (3, 7, "Bo"), (4, None, "Cy"), (5, 8, None), (6, 8, "Di"), (7, 9, "Ed"), (7, 10, "Ed")]
    tickets = [(i, key, price) for i, (key, price) in enumerate([(1, 5), (2, 5), (3, 5), (4, 5), (6, 5), (7, 5), (99, 5), (2, None), (99, None)])]
    one = lambda name, row: spark.createDataFrame([tuple(row.get(f.name) for f in S.TABLES[name].fields)], S.TABLES[name])
    showing = {"showing_key": 1, "showing_id": 1, "showing_time": "10:00:00", "showing_is_weekend": False, "showing_time_slot": "MORNING", "hall_size_category": "MID", "has_featured_star": False}
    return {
        "dim_customer": spark.createDataFrame(customers, "customer_key long, customer_id long, name string"),
        "dim_showing": one("dim_showing", showing).withColumn("showing_date", F.to_date(F.lit("2020-01-01"))),
        "dim_channel": one("dim_channel", {"channel_key": 1, "channel_type": "KIOSK", "pay_method": "CARD"}),
        "dim_promotion": one("dim_promotion", {"promotion_key": 1, "description": "None"}),
        "fact_ticket_sales": spark.createDataFrame(tickets, "ticket_id long, customer_key long, price int").selectExpr(
            "ticket_id", "ticket_id as transaction_id", "20200101 as date_key", "100000 as time_key", "customer_key", "1L as promotion_key", "1L as channel_key",
            "1L as showing_key", "cast(price as decimal(8,2)) as ticket_price", "cast(1 as smallint) as ticket_count", "timestamp'2020-01-02' as received_at"),
    }


def test_each_outcome(spark, scratch_dir):
    counts = {(r.table_name, r.outcome): r.row_count for r in publish.warehouse_publish(spark, received_tables(spark), scratch_dir).collect()}
    assert len(counts) == 20
    # Bo shares an id with Ann, Di with a nameless row, and the second Ed a key; Cy has no id.
    aside = {r[0]: r[1] for r in spark.read.parquet(f"{scratch_dir}/set_aside/dim_customer.parquet").select("customer_key", "outcome").collect()}
    assert aside == {3: "not_unique", 4: "not_null", 5: "not_null", 6: "not_unique", 7: "not_unique"}
    assert [counts["dim_customer", x] for x in publish.OUTCOMES] == [3, 2, 3, 0]
    assert [counts["fact_ticket_sales", x] for x in publish.OUTCOMES] == [3, 2, 0, 4]


def test_published_namespace_answers_reports(spark, sf0001):
    publish.warehouse_publish(spark, sf0001, namespace="published_test")
    fact = spark.table("published_test.fact_ticket_sales")
    assert fact.columns[0] == "fact_id" and fact.where("sale_year = 2018").count() > 0
    assert loads.reports.weekly_moving_average(spark, "catalog:published_test").count() > 40


def test_only_own_folders_are_discarded(spark, scratch_dir):
    with pytest.raises(ValueError):
        discard(spark, scratch_dir)
    assert os.path.isdir(scratch_dir)
