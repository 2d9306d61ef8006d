"""Feed parsing, appends, exports and dense keys against DuckDB, plus round trips and reruns."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.plans import loads as L
from boxoffice.sources import delimited
from boxoffice.warehouse import Warehouse
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = {
    "ticket_feed_load": (L.ticket_feed_load, L.TICKET_FEED_LOAD_SQL),
    "ticket_feed_check": (L.ticket_feed_check, L.TICKET_FEED_CHECK_SQL),
    "table_append": (L.table_append, L.TABLE_APPEND_SQL),
    "column_defaults": (L.column_defaults, L.COLUMN_DEFAULTS_SQL),
    "tsv_export": (L.tsv_export, L.TSV_EXPORT_SQL),
    "surrogate_keys": (L.surrogate_keys, L.SURROGATE_KEYS_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, path)), rows_of_sql(duck(path), sql))


def _feed(spark, lines):
    rows = [(i + 1, "tickets_test.tsv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, S.TICKET_FEED)


GOOD = "\t".join(["7", "3", "20261201", "101500", "5", "1", "6", "9", "12.5", "2"])


def test_all_or_nothing_publish(spark, scratch_dir):
    target = os.path.join(scratch_dir, "fact")
    with pytest.raises(L.FeedRejected):
        L.publish_feed(spark, _feed(spark, [GOOD, "bad line"]), target)
    assert not os.path.exists(target)
    assert L.publish_feed(spark, _feed(spark, [GOOD, GOOD]), target) == 2


def test_tsv_round_trip_keeps_values(spark, sf0001, scratch_dir):
    target = os.path.join(scratch_dir, "tsv")
    wh = Warehouse.open(spark, sf0001)
    delimited.write_tsv(wh.fact, target)
    back = delimited.read_tsv(spark, target)
    assert back.schema == S.FACT_LOAD
    original = wh.fact.select(*S.FACT_LOAD.fieldNames())
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_column_defaults_keep_supplied_nulls(spark):
    rows = [(1, 1, 20180101, 1000, 1, 1, 1, 1, Decimal("10.00"), None, dt.datetime(2020, 1, 1))]
    fact = spark.createDataFrame(rows, S.FACT_RECEIVED)
    supplied = L.insert_columns(fact, "fact_load", S.FACT_LOAD.fieldNames()).collect()[0]
    omitted = L.insert_columns(fact.drop("ticket_count"), "fact_load", S.FACT_LOAD.fieldNames()[:-1]).collect()[0]
    assert supplied.ticket_count is None and omitted.ticket_count == 1
    showing = L.insert_columns(spark.createDataFrame([(1,)], "showing_key bigint"), "dim_showing", ["showing_key"])
    assert showing.collect()[0].has_featured_star is False


def test_surrogate_keys_are_dense_for_any_partitioning(spark, sf0001):
    a = L.surrogate_keys(spark, sf0001)
    n = a.count()
    ids = a.agg(F.min("fact_id"), F.max("fact_id"), F.count_distinct("fact_id")).collect()[0]
    assert tuple(ids) == (1, n, n)
    ordered = [r.received_at for r in a.orderBy("fact_id").select("received_at").collect()]
    assert ordered == sorted(ordered)


def test_report_csv_quotes_and_spaces(spark, scratch_dir):
    target = os.path.join(scratch_dir, "csv")
    # Made-up names for the test, with a comma, quotes and padding spaces.
    df = spark.createDataFrame([(' A, "B" ', 1.5), (None, 2.0)], "name string, v double")
    delimited.write_csv_report(df, target)
    text = "".join(open(os.path.join(target, f)).read() for f in sorted(os.listdir(target)) if f.endswith(".csv"))
    assert '" A, ""B"" "' in text
    back = delimited.read_csv_report(spark, target, df.schema).collect()
    assert {r.name for r in back} == {' A, "B" ', None}


def test_empty_report_keeps_header(spark, scratch_dir):
    target = os.path.join(scratch_dir, "empty")
    df = spark.createDataFrame([], "cinema_city string, tickets bigint")
    delimited.write_csv_report(df, target)
    text = "".join(open(os.path.join(target, f)).read() for f in os.listdir(target) if f.endswith(".csv"))
    assert text.startswith("cinema_city,tickets")


def test_tsv_bulk_load_fails_on_a_bad_line(spark, scratch_dir):
    import pytest as _pytest

    target = os.path.join(scratch_dir, "bad")
    os.makedirs(target)
    with open(os.path.join(target, "part-0.tsv"), "w", encoding="utf-8") as out:
        out.write(GOOD + "\n")
        out.write(GOOD.replace("\t5\t", "\tC-123\t") + "\n")
    with _pytest.raises(Exception):
        delimited.read_tsv(spark, target).collect()


def _numbered(spark, first, lines, name="tickets_test.tsv"):
    return spark.createDataFrame([(first + i, name, first + i, line) for i, line in enumerate(lines)], S.TICKET_FEED)


def test_appends_add_lines_and_corrections_replace_them(spark, scratch_dir):
    # Ticket lines made up for this test.
    target = os.path.join(scratch_dir, "fact")
    tickets = [GOOD.replace("7", str(n), 1) for n in range(10, 15)]

    def held():
        return sorted(r.ticket_id for r in L.appended_lines(spark, target).where("accepted").collect())

    assert L.publish_feed(spark, _numbered(spark, 1, tickets[:3]), target) == 3
    assert L.publish_feed(spark, _numbered(spark, 4, tickets[3:]), target) == 2
    assert held() == [10, 11, 12, 13, 14]
    L.append_feed(spark, _numbered(spark, 1, tickets), target)
    assert held() == [10, 11, 12, 13, 14]
    L.append_feed(spark, _numbered(spark, 1, [tickets[0].replace("10", "90", 1), "bad line"]), target)
    assert held() == [12, 13, 14, 90]


def test_an_append_reads_only_the_folders_of_its_files(spark, scratch_dir):
    # Ticket lines made up for this test; the stored lines of the first file are made unreadable on purpose.
    target = os.path.join(scratch_dir, "fact")
    L.append_feed(spark, _numbered(spark, 1, [GOOD], "monday.tsv"), target)
    [stored] = glob.glob(f"{target}/{L.GROUP_COLUMN}=*/*.parquet")
    with open(stored, "w", encoding="utf-8") as out:
        out.write("not Parquet")
    for _ in range(2):
        L.append_feed(spark, _numbered(spark, 1, [GOOD], "tuesday.tsv"), target)
    assert len(glob.glob(f"{target}/{L.GROUP_COLUMN}=*/*.parquet")) == 2


def test_an_empty_feed_appends_nothing(spark, scratch_dir):
    target = os.path.join(scratch_dir, "fact")
    for _ in range(2):
        L.append_feed(spark, _numbered(spark, 1, [GOOD]).limit(0), target)
        assert L.appended_lines(spark, target).count() == 0
    L.append_feed(spark, _numbered(spark, 1, [GOOD]), target)
    assert L.appended_lines(spark, target).count() == 1
