"""Integrity checks against DuckDB, and a planted bad load that must not publish."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from boxoffice import schema as S
from boxoffice.plans import integrity as I
from boxoffice.plans import dimensions
from boxoffice.warehouse import Warehouse
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = {
    "check_not_null": (I.check_not_null, I.CHECK_NOT_NULL_SQL),
    "check_unique": (I.check_unique, I.CHECK_UNIQUE_SQL),
    "check_foreign_keys": (I.check_foreign_keys, I.CHECK_FOREIGN_KEYS_SQL),
    "warehouse_integrity_report": (I.warehouse_integrity_report, I.WAREHOUSE_INTEGRITY_REPORT_SQL),
    "table_row_count": (I.table_row_count, I.TABLE_ROW_COUNT_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_check_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, path)), rows_of_sql(duck(path), sql))


def _clean_warehouse(spark):
    showing = [None] * len(S.DIM_SHOWING.fields)
    names = S.DIM_SHOWING.fieldNames()
    for col, value in {"showing_key": 1, "showing_id": 1, "showing_date": dt.date(2018, 1, 1), "showing_time": "10:00:00",
                       "showing_is_weekend": False, "showing_time_slot": "MORNING", "hall_size_category": "SMALL",
                       "has_featured_star": False}.items():
        showing[names.index(col)] = value
    customer = (1, 1, "Test Buyer", dt.date(1990, 1, 1), "M", None)

    def fact(fact_id, showing_key=1, price="10.00"):
        return (fact_id, fact_id, fact_id, 20180101, 1000, 1, 1, 1, showing_key,
                None if price is None else Decimal(price), 1)

    tables = {
        "dim_showing": spark.createDataFrame([tuple(showing)], S.DIM_SHOWING),
        "dim_customer": spark.createDataFrame([customer], S.DIM_CUSTOMER),
        "dim_channel": dimensions.dim_channel(spark),
        "dim_promotion": dimensions.dim_promotion(spark),
        "ticket_feed": spark.createDataFrame([], S.TICKET_FEED),
    }
    return tables, fact


def test_clean_load_publishes(spark):
    tables, fact = _clean_warehouse(spark)
    tables["fact_ticket_sales"] = spark.createDataFrame([fact(1), fact(2)], S.FACT_TICKET_SALES)
    wh = Warehouse(spark, tables)
    I.assert_publishable(I.warehouse_integrity_report(spark, wh))


def test_planted_violations_block_publishing(spark):
    tables, fact = _clean_warehouse(spark)
    rows = [fact(1), fact(1), fact(2, showing_key=99), fact(3, price=None)]
    tables["fact_ticket_sales"] = spark.createDataFrame(rows, S.FACT_TICKET_SALES)
    wh = Warehouse(spark, tables)
    report = {(r.check_name, r.column_name): r.violations for r in I.warehouse_integrity_report(spark, wh).collect()}
    assert report[("unique", "fact_id")] == 1
    assert report[("foreign_key", "showing_key")] == 1
    assert report[("not_null", "ticket_price")] == 1
    assert sum(report.values()) == 3
    with pytest.raises(I.IntegrityError):
        I.assert_publishable(I.warehouse_integrity_report(spark, wh))
