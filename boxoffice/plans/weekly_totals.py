"""Stored weekly totals that follow new exports, and what late tickets will still add to recent weeks.

``weekly_totals_refresh`` keeps the weekly ticket sales as a stored result. A
new export adds to the weeks that its lines touch: their new totals are
written as a further load (see :mod:`boxoffice.sources.load_log`), and of each
week the newest total counts. The fact is read once, when the result is
started, and files of other weeks are never written again.

``late_sales_estimate`` compares recent weeks with old ones, although some of
their tickets have not arrived yet. Old weeks show how much sales grow from
one week of delay to the next; a recent week's known sales are multiplied by
the growth that it has still ahead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.plans.checked_feeds import new_lines
from boxoffice.plans.common import each_ticket_once
from boxoffice.plans.loads import FEED_FIELDS_CTE_SQL
from boxoffice.plans.reports import CALENDAR_CTE_SQL
from boxoffice.sources import feed
from boxoffice.sources.load_log import LoadLog
from boxoffice.warehouse import Warehouse
from boxoffice.workspace import new_folder


def _totals(rows: DataFrame) -> DataFrame:
    """``week_sales`` and ``tickets`` per ``week_start``, of fact rows."""
    return _summed(rows.select("week_start", F.col("ticket_price").alias("week_sales"), F.lit(1).alias("tickets")))


def _summed(totals: DataFrame) -> DataFrame:
    """Several totals of a week as one."""
    return totals.groupBy("week_start").agg(F.sum("week_sales").cast("decimal(18,2)").alias("week_sales"), F.sum("tickets").cast("long").alias("tickets"))


def stored_totals(log: LoadLog) -> DataFrame:
    """The newest total of every week."""
    newest = F.max_by(F.struct("week_sales", "tickets"), "load_no").alias("total")
    return log.read("totals").groupBy("week_start").agg(newest).select("week_start", "total.*")


def weekly_totals_refresh(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Bring the weekly totals stored in ``target`` up to date with the ticket export, and return them all.

    Where nothing is stored yet, the totals are started from the fact.
    ``refreshed`` marks the weeks of the export's valid lines. A line that was
    counted before, by file, number and id, is not counted again, so a
    repeated run gives the same rows.
    """
    wh, log = Warehouse.open(spark, source), LoadLog(spark, target or new_folder(spark, "weekly-totals"))
    if not log.loads():
        folder = log.new_folder()
        _totals(wh.sales()).withColumn("load_no", F.lit(0)).write.parquet(log.path(folder, "totals"))
        log.finish(0, folder)

    lines = feed.valid_lines(wh.table("ticket_feed"), ("file_name", "line_no"))
    fresh = new_lines(lines, log.read("lines", first=1))
    if not fresh.isEmpty():
        load_no, folder = log.loads()[-1].load_no + 1, log.new_folder()
        fresh.write.parquet(log.path(folder, "lines"))
        added = _totals(wh.sales(fact=spark.read.parquet(log.path(folder, "lines"))))
        before = stored_totals(log).join(added.select("week_start"), "week_start", "left_semi")
        _summed(before.union(added)).withColumn("load_no", F.lit(load_no)).write.parquet(log.path(folder, "totals"))
        log.finish(load_no, folder)

    touched = wh.sales(fact=lines).select("week_start", F.lit(True).alias("__touched")).distinct()
    return stored_totals(log).join(touched, "week_start", "left").select("week_start", "week_sales", "tickets", F.coalesce("__touched", F.lit(False)).alias("refreshed"))


def growth_ahead(arrivals: DataFrame, weeks: DataFrame) -> DataFrame:
    """By number of finished weeks of delay, the factor by which sales still grow afterwards.

    ``arrivals`` has the sales of each ``week_start`` by ``delay``, ``weeks``
    the number of delays ``finished`` for each. One delay's growth is the
    sales that it added, as a share of what had come before, over all weeks
    for which it is finished. Both tables are as small as the calendar.
    """
    last = F.broadcast(arrivals.agg(F.max("delay").alias("last")))
    grid = weeks.where("finished > 0").join(last).select("week_start", F.explode(F.sequence(F.lit(0), F.least(F.col("finished") - 1, "last"))).alias("delay"))
    before = Window.partitionBy("week_start").orderBy("delay").rowsBetween(Window.unboundedPreceding, -1)
    filled = grid.join(arrivals, ["week_start", "delay"], "left").fillna(0.0, ["sales"]).withColumn("before", F.sum("sales").over(before))
    steps = filled.where("delay > 0").groupBy("delay").agg(F.ln(F.when(F.sum("before") > 0, 1 + F.sum("sales") / F.sum("before")).otherwise(1.0)).alias("step"))
    later = Window.orderBy(F.col("delay").desc())  # one row for each week of delay
    return steps.select(F.col("delay").alias("finished"), F.exp(F.sum("step").over(later)).alias("growth"))


def late_sales_estimate(spark: SparkSession, source, as_of: dt.datetime | None = None) -> DataFrame:
    """For each past week, the sales known at ``as_of``, what they are estimated to become, and what they became.

    ``as_of`` is a UTC moment, by default the end of the last week that ends
    by the latest sale date. The estimate uses only tickets received before
    it. A ticket that was sent twice counts once.
    """
    wh = Warehouse.open(spark, source)
    sales = each_ticket_once(wh.sales(), "week_start", "sale_date", "ticket_price", "received_at")
    if as_of is None:
        latest = wh.sales().agg(F.max("sale_date")).first()[0] or dt.date.fromisoformat(str(wh.start))
        monday = latest + dt.timedelta(1) - dt.timedelta((latest.weekday() + 1) % 7)
        as_of = dt.datetime(monday.year, monday.month, monday.day)
    moment = F.to_timestamp(F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f+00:00")))
    seconds = lambda time: F.unix_micros(time) / 1_000_000
    started = F.unix_date("week_start") * 86400
    delay = F.greatest(F.lit(0), F.floor((seconds(F.col("received_at")) - started) / (7 * 86400))).cast("int")
    finished = F.floor((seconds(moment) - started) / (7 * 86400)).cast("int")
    known = F.coalesce(F.col("received_at") < moment, F.lit(False))
    price = F.coalesce("ticket_price", F.lit(0))
    # One row for each week, delay and side of as_of; all else works on these.
    cells = sales.groupBy("week_start", delay.alias("delay"), known.alias("known")).agg(F.sum(price).alias("sales")).withColumn("finished", finished).where("finished > 0")
    weeks = cells.groupBy("week_start", "finished").agg(
        F.sum(F.when(F.col("known"), F.col("sales"))).alias("known_sales"), F.sum("sales").alias("actual_sales")
    ).where("known_sales is not null")
    arrivals = cells.where("known").select("week_start", "delay", F.col("sales").cast("double").alias("sales"))
    growth = growth_ahead(arrivals, weeks.select("week_start", "finished"))
    estimate = F.col("known_sales").cast("double") * F.coalesce("growth", F.lit(1.0))
    return weeks.join(growth, "finished", "left").select(
        "week_start", F.col("known_sales").cast("decimal(18,2)"), estimate.cast("decimal(18,2)").alias("estimated_sales"), F.col("actual_sales").cast("decimal(18,2)")
    )


WEEKLY_TOTALS_REFRESH_SQL = f"""
WITH {CALENDAR_CTE_SQL}, {FEED_FIELDS_CTE_SQL},
rows_of_both AS (
  SELECT date_key, ticket_price, FALSE AS is_new FROM fact_ticket_sales
  UNION ALL SELECT date_key, ticket_price, TRUE FROM checked WHERE reason IS NULL
)
SELECT c.week_start, CAST(SUM(r.ticket_price) AS DECIMAL(18,2)) AS week_sales, COUNT(*) AS tickets, bool_or(r.is_new) AS refreshed
FROM rows_of_both r JOIN calendar c USING (date_key) GROUP BY c.week_start
"""
