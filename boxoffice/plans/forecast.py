"""Weekly sales forecasts per cinema city.

Extends the moving-average reports forward.  For each city the forecast is
a level plus a long-run trend:

- level: the mean weekly sales of the last ``level_weeks`` weeks;
- trend: the least-squares slope of weekly sales over the last
  ``trend_weeks`` weeks;
- forecast for a coming week: level + slope x (weeks from the level window's
  centre), floored at zero.

A city's history runs from its first week with sales to the newest week that
has ended; a week without sales counts as zero.  The week that is still
running when the data ends is left out, and a line that was sent twice counts
once.

Everything is built-in aggregation (``avg``, ``regr_slope``) per city over
already aggregated weekly rows, so a city's work is bounded by its number of
weeks however many tickets it sells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.functions.columns import mean_as_double
from boxoffice.plans.common import each_ticket_once
from boxoffice.plans.reports import weekly_sales
from boxoffice.warehouse import Warehouse


def complete_weeks(wh: Warehouse, dated: DataFrame | None = None) -> DataFrame:
    """``cinema_city``, ``age`` (0 for the newest week that has ended), ``newest`` and ``week_sales``, without gaps.

    The newest date is taken from ``dated`` where reading it there is cheaper than from the sales of ``wh``.
    """
    weekly = weekly_sales(wh, keys=["cinema_city"]).select("cinema_city", "week_start", "week_sales")
    # The Monday after the newest week that has ended, less seven days.
    newest = F.date_sub(F.date_trunc("week", F.date_add(F.max("sale_date"), 1)).cast("date"), 7)
    # One row, so broadcasting it is bounded whatever the data size.
    last = F.broadcast((wh.sales() if dated is None else dated).agg(newest.alias("newest")))
    aged = weekly.join(last, F.col("week_start") <= F.col("newest")).withColumn("age", F.floor(F.datediff("newest", "week_start") / 7).cast("int"))
    sold = F.map_from_entries(F.collect_list(F.struct("age", F.coalesce(F.col("week_sales").cast("double"), F.lit(0.0)))))
    cities = aged.groupBy("cinema_city").agg(sold.alias("sold"), F.max("age").alias("oldest"), F.first("newest").alias("newest"))
    weeks = cities.select("cinema_city", "newest", "sold", F.explode(F.sequence(F.lit(0), "oldest")).alias("age"))
    return weeks.select("cinema_city", "newest", "age", F.coalesce(F.try_element_at("sold", F.col("age")), F.lit(0.0)).alias("week_sales"))


def fit_trends(weeks: DataFrame, level_weeks: int, trend_weeks: int) -> DataFrame:
    """Per city: level (recent mean), the mean age of its weeks, and the long-run slope per week."""
    in_level = F.col("age") < level_weeks
    in_trend = F.col("age") < trend_weeks
    return weeks.groupBy("cinema_city").agg(
        F.avg(F.when(in_level, F.col("week_sales"))).alias("level"),
        F.avg(F.when(in_level, F.col("age"))).alias("level_age"),
        F.regr_slope(F.when(in_trend, F.col("week_sales")), F.when(in_trend, -F.col("age"))).alias("slope"),
        F.count(F.when(in_level, F.lit(1))).alias("level_weeks"),
        F.first("newest").alias("newest"),
    )


def weekly_sales_forecast(
    spark: SparkSession, source, horizon: int = 4, level_weeks: int = 26, trend_weeks: int = 156
) -> DataFrame:
    """Projected sales per cinema city for each of the ``horizon`` weeks after the newest week that has ended."""
    wh = Warehouse.open(spark, source)
    once = wh.with_tables(fact_ticket_sales=each_ticket_once(wh.fact, "date_key", "showing_key", "ticket_price"))
    fits = fit_trends(complete_weeks(once, wh.sales()), level_weeks, trend_weeks)
    future = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    trend = F.coalesce(F.col("slope"), F.lit(0.0)) * (F.col("step") + F.col("level_age"))
    projected = F.greatest(F.lit(0.0), F.col("level") + trend)
    return future.select(
        "cinema_city",
        F.date_add("newest", F.col("step") * 7).alias("week_start"),
        F.col("step").cast("int"),
        mean_as_double(projected).alias("forecast_sales"),
        F.col("level_weeks").cast("bigint").alias("fitted_weeks"),
    )
