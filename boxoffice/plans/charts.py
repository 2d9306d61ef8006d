"""Movies and days that stand out: the weekly chart of best sellers, and days on which a city sold unusually much or little."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.plans.common import each_ticket_once, totals_by
from boxoffice.plans.reports import CALENDAR_CTE_SQL
from boxoffice.warehouse import Warehouse


def weekly_box_office_chart(spark: SparkSession, source, size: int = 10) -> DataFrame:
    """The ``size`` best-selling titles of each week, with last week's rank, weeks on the chart and sales to date.

    Ties share a rank and all stay. A ticket that was sent twice counts once.
    ``last_week_rank`` looks back one calendar week, not one row, and
    ``sales_to_date`` runs through weeks in which the title missed the chart.
    """
    wh = Warehouse.open(spark, source)
    sales = each_ticket_once(wh.sales(), "week_start", "showing_key", "ticket_price")
    totals = totals_by(wh, sales, "dim_showing", "showing_key", ["movie_title"], ["week_start"]).where(F.col("movie_title").isNotNull())
    weekly = totals.select("week_start", "movie_title", F.coalesce("sales", F.lit(0)).cast("decimal(18,2)").alias("week_sales"))
    by_title = Window.partitionBy("movie_title").orderBy("week_start")
    in_week = Window.partitionBy("week_start").orderBy(F.col("week_sales").desc())
    # Sales to date need every week, so they are summed before the chart is cut.
    ranked = weekly.withColumn("sales_to_date", F.sum("week_sales").over(by_title).cast("decimal(18,2)")).withColumn("chart_rank", F.rank().over(in_week))
    charted = ranked.where(F.col("chart_rank") <= size)
    week_before = F.lag("week_start").over(by_title) == F.date_sub("week_start", 7)
    return charted.select(
        "week_start", "movie_title", "chart_rank", "week_sales", F.when(week_before, F.lag("chart_rank").over(by_title)).alias("last_week_rank"),
        F.row_number().over(by_title).alias("weeks_on_chart"), "sales_to_date",
    )


WEEKLY_BOX_OFFICE_CHART_SQL = f"""
WITH {CALENDAR_CTE_SQL},
tickets AS (SELECT ticket_id, ANY_VALUE(date_key) AS date_key, ANY_VALUE(showing_key) AS showing_key, MAX(ticket_price) AS ticket_price FROM fact_ticket_sales GROUP BY ticket_id),
weekly AS (
  SELECT CAST(date_trunc('week', strptime(CAST(t.date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS week_start, s.movie_title,
         CAST(coalesce(SUM(t.ticket_price), 0) AS DECIMAL(18,2)) AS week_sales
  FROM tickets t JOIN calendar c ON c.date_key = t.date_key JOIN dim_showing s ON s.showing_key = t.showing_key
  WHERE s.movie_title IS NOT NULL GROUP BY ALL
),
chart AS (
  SELECT w.*, (SELECT COUNT(*) FROM weekly o WHERE o.week_start = w.week_start AND o.week_sales > w.week_sales) + 1 AS chart_rank FROM weekly w
)
SELECT a.week_start, a.movie_title, a.chart_rank, a.week_sales,
       (SELECT b.chart_rank FROM chart b WHERE b.movie_title = a.movie_title AND b.week_start = a.week_start - 7 AND b.chart_rank <= 10) AS last_week_rank,
       (SELECT COUNT(*) FROM chart b WHERE b.movie_title = a.movie_title AND b.week_start <= a.week_start AND b.chart_rank <= 10) AS weeks_on_chart,
       (SELECT SUM(b.week_sales) FROM weekly b WHERE b.movie_title = a.movie_title AND b.week_start <= a.week_start) AS sales_to_date
FROM chart a WHERE a.chart_rank <= 10
"""


def daily_city_sales(wh: Warehouse) -> DataFrame:
    """``day_sales`` of every ``cinema_city`` on every day from its first sale to the latest of all, days without sales as 0."""
    sales = each_ticket_once(wh.sales(), "sale_date", "showing_key", "ticket_price")
    sold = totals_by(wh, sales, "dim_showing", "showing_key", ["cinema_city"], ["sale_date"]).select("cinema_city", "sale_date", "sales")
    # From here on there is a row for each city and day at most.
    cities = sold.groupBy("cinema_city").agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    last = F.broadcast(cities.agg(F.max("last").alias("latest")))
    days = cities.join(last).select(F.col("cinema_city").alias("city"), F.explode(F.sequence("first", "latest")).alias("day"))
    filled = days.join(sold, F.col("city").eqNullSafe(F.col("cinema_city")) & (F.col("day") == F.col("sale_date")), "left")
    return filled.select(F.col("city").alias("cinema_city"), F.col("day").alias("sale_date"), F.coalesce("sales", F.lit(0)).cast("decimal(18,2)").alias("day_sales"))


def unusual_sales_days(spark: SparkSession, source, weeks: int = 9, factor: int = 3) -> DataFrame:
    """The days on which a city sold less than a ``factor``-th or more than ``factor`` times its usual amount.

    Usual is the median of the same weekday in the ``weeks`` weeks before;
    days with a shorter history, or whose usual sales are 0, are not judged.
    """
    wh = Warehouse.open(spark, source)
    before = Window.partitionBy("cinema_city", F.weekday("sale_date")).orderBy("sale_date").rowsBetween(-weeks, -1)
    history = daily_city_sales(wh).withColumn("history", F.sort_array(F.collect_list("day_sales").over(before))).where(F.size("history") == weeks)
    middle = [F.col("history")[(weeks - 1) // 2], F.col("history")[weeks // 2]]
    judged = history.withColumn("usual_sales", ((middle[0] + middle[1]) / 2).cast("decimal(18,2)"))
    low, high = F.col("day_sales") * factor < F.col("usual_sales"), F.col("day_sales") > F.col("usual_sales") * factor
    found = judged.where("usual_sales > 0").withColumn("direction", F.when(low, "low").when(high, "high")).where("direction is not null")
    return found.select("cinema_city", "sale_date", "day_sales", "usual_sales", "direction")


UNUSUAL_SALES_DAYS_SQL = f"""
WITH {CALENDAR_CTE_SQL},
tickets AS (SELECT ticket_id, ANY_VALUE(date_key) AS date_key, ANY_VALUE(showing_key) AS showing_key, MAX(ticket_price) AS ticket_price FROM fact_ticket_sales GROUP BY ticket_id),
sold AS (
  SELECT s.cinema_city, c.sale_date, coalesce(SUM(t.ticket_price), 0) AS sales
  FROM tickets t JOIN calendar c ON c.date_key = t.date_key JOIN dim_showing s ON s.showing_key = t.showing_key GROUP BY ALL
),
days AS (
  SELECT f.cinema_city, c.sale_date FROM (SELECT cinema_city, MIN(sale_date) AS first_date FROM sold GROUP BY cinema_city) f
  JOIN calendar c ON c.sale_date BETWEEN f.first_date AND (SELECT MAX(sale_date) FROM sold)
),
series AS (
  SELECT d.cinema_city, d.sale_date, coalesce(s.sales, 0) AS day_sales
  FROM days d LEFT JOIN sold s ON s.cinema_city IS NOT DISTINCT FROM d.cinema_city AND s.sale_date = d.sale_date
),
judged AS (
  SELECT a.cinema_city, a.sale_date, a.day_sales, COUNT(*) AS weeks, MEDIAN(b.day_sales) AS usual_sales
  FROM series a JOIN series b ON b.cinema_city IS NOT DISTINCT FROM a.cinema_city AND b.sale_date BETWEEN a.sale_date - 63 AND a.sale_date - 7
    AND dayofweek(b.sale_date) = dayofweek(a.sale_date)
  GROUP BY ALL
)
SELECT cinema_city, sale_date, day_sales, usual_sales, CASE WHEN day_sales * 3 < usual_sales THEN 'low' ELSE 'high' END AS direction
FROM judged WHERE weeks = 9 AND usual_sales > 0 AND (day_sales * 3 < usual_sales OR day_sales > usual_sales * 3)
"""
