"""Appends to the numbered fact: outcomes, ids that continue, and runs that stop at any step."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.plans import checked_feeds
from boxoffice.plans.checked_feeds import NumberedFact, checked_feed_append
from boxoffice.warehouse import Warehouse
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_outcomes_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(checked_feed_append(spark, path)), rows_of_sql(duck(path), checked_feeds.CHECKED_FEED_APPEND_SQL))


def files_below(folder):
    return {os.path.join(top, name): os.path.getmtime(os.path.join(top, name)) for top, _, names in os.walk(folder) for name in names if "_SUCCESS" not in name}


def test_exports_follow_each_other(spark, sf0001, scratch_dir):
    wh = Warehouse.open(spark, sf0001)
    export, fact = wh.table("ticket_feed"), wh.fact
    early = export.where("feed_line_id % 3 = 0")
    first = checked_feed_append(spark, wh.with_tables(ticket_feed=early), scratch_dir).collect()
    stored = files_below(scratch_dir)
    both = checked_feed_append(spark, wh, scratch_dir).collect()
    assert set(first) <= set(both) and len(both) == export.count()
    assert stored.items() <= files_below(scratch_dir).items()
    again = checked_feed_append(spark, wh, scratch_dir).collect()
    assert sorted(again) == sorted(both)

    rows = NumberedFact(spark, scratch_dir).rows()
    received, appended = fact.count(), sum(row.outcome == "appended" for row in both)
    assert rows.agg(F.min("fact_id"), F.max("fact_id"), F.count_distinct("fact_id"), F.count("*")).first()[:] == (1, *[received + appended] * 3)
    unchanged = rows.where(F.col("fact_id") <= received).drop("fact_id")
    assert unchanged.exceptAll(fact.drop("received_at")).isEmpty()


def test_a_stop_before_any_write_loses_and_doubles_nothing(spark, sf0001, scratch_dir, monkeypatch):
    wh = Warehouse.open(spark, sf0001)
    expected = sorted(checked_feed_append(spark, wh).collect(), key=str)
    writer = type(wh.fact.write)
    write, stops = writer.parquet, 0
    for allowed in range(40):
        left = [allowed]

        def stopping(self, *args, **options):
            if not left[0]:
                raise InterruptedError
            left[0] -= 1
            return write(self, *args, **options)

        monkeypatch.setattr(writer, "parquet", stopping)
        try:
            found = checked_feed_append(spark, wh, scratch_dir)
        except InterruptedError:
            stops += 1
            continue
        finally:
            monkeypatch.setattr(writer, "parquet", write)
        assert isinstance(found, DataFrame) and sorted(found.collect(), key=str) == expected
        break
    assert stops >= 6


def test_no_lines(spark, sf0001):
    wh = Warehouse.open(spark, sf0001)
    assert checked_feed_append(spark, wh.with_tables(ticket_feed=wh.table("ticket_feed").limit(0))).collect() == []
