"""Approximate dashboards: distinct counts, quantiles and heavy hitters from mergeable sketches.

Exact distinct counts and quantiles need every value of a group in one
place.  These jobs instead build small mergeable sketches: each task keeps
one partial sketch per group and the shuffle carries only those, so a hot
group costs no more than any other.  Where showings are too many to
broadcast, one sketch per showing meets them and is merged into its group's,
so single transactions and prices are never shuffled.

- Distinct transactions and buyers: HyperLogLog sketches
  (``hll_sketch_agg``) with 2^14 registers, a relative
  standard error below 1%; small groups stay exact in the sketch's sparse
  mode.
- Price quantiles: KLL sketches (``kll_sketch_agg_double``) whose
  normalised rank error is about 0.3% at the chosen size.
- Popular titles: exact per-title counts from per-showing partial counts in
  one scan of the fact; a title is reported when it holds at least the
  given share of all tickets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.plans.common import dimension
from boxoffice.plans.reports import online_rows
from boxoffice.warehouse import Warehouse

# log2 of the number of HyperLogLog registers.
HLL_LG_K = 14
# KLL sketch size parameter.
KLL_K = 1000


def approx_buyers_by_year(spark: SparkSession, source) -> DataFrame:
    """Estimated distinct buying customers per sale year (unknown customer keys included)."""
    wh = Warehouse.open(spark, source)
    return wh.sales().groupBy("year_num").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", HLL_LG_K)).cast("double").alias("buyers_estimate")
    )


def approx_city_browser_transactions(spark: SparkSession, source, channel_type: str = "ONLINE") -> DataFrame:
    """Estimated distinct transactions of one channel type per (cinema city, browser).

    The shuffle carries one small HLL sketch per group and task.
    """
    wh = Warehouse.open(spark, source)
    rows, sketch = online_rows(wh, channel_type), F.hll_sketch_agg("transaction_id", HLL_LG_K)
    if not wh.fits_broadcast("dim_showing", "showing_key", "cinema_city"):
        rows, sketch = rows.groupBy("showing_key", "browser_name").agg(sketch.alias("sketch")), F.hll_union_agg("sketch")
    cities = dimension(wh, "dim_showing", "showing_key", "cinema_city")
    return rows.join(cities, "showing_key").groupBy("cinema_city", "browser_name").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("tx_estimate")
    )


def approx_price_quantiles_by_city(spark: SparkSession, source) -> DataFrame:
    """Estimated median and 90th percentile of the ticket price per cinema city (NULL prices dropped).

    The shuffle carries one KLL sketch per group and task.
    """
    wh = Warehouse.open(spark, source)
    prices = wh.fact.where(F.col("ticket_price").isNotNull()).select("showing_key", "ticket_price")
    sketch = F.kll_sketch_agg_double(F.col("ticket_price").cast("double"), KLL_K)
    if not wh.fits_broadcast("dim_showing", "showing_key", "cinema_city"):
        prices, sketch = prices.groupBy("showing_key").agg(sketch.alias("sketch")), F.kll_merge_agg_double("sketch", KLL_K)
    cities = dimension(wh, "dim_showing", "showing_key", "cinema_city")
    sketched = prices.join(cities, "showing_key").groupBy("cinema_city").agg(sketch.alias("sketch"))
    return sketched.select(
        "cinema_city",
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("p50_price"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.9)).alias("p90_price"),
    )


def approx_top_movies(spark: SparkSession, source, share: float = 0.01) -> DataFrame:
    """Movie titles holding at least ``share`` of all matched tickets, with their ticket counts."""
    wh = Warehouse.open(spark, source)
    per_showing = wh.fact.groupBy("showing_key").agg(F.count(F.lit(1)).alias("tickets"))
    matched = per_showing.join(wh.table("dim_showing").select("showing_key", "movie_title"), "showing_key")
    per_title = matched.groupBy("movie_title").agg(F.sum("tickets").alias("tickets"))
    # The total is one row, so broadcasting it is bounded whatever the data size.
    total = matched.agg(F.sum("tickets").alias("total")).withColumn("__one", F.lit(1))
    return (
        per_title.withColumn("__one", F.lit(1))
        .join(F.broadcast(total), "__one")
        .where(F.col("tickets") >= F.lit(share) * F.col("total"))
        .select("movie_title", F.col("tickets").cast("double").alias("tickets_estimate"))
    )


# ---------------------------------------------------------------------------
# Exact DuckDB statements; the estimates are tested against them within the stated error.
# ---------------------------------------------------------------------------

EXACT_BUYERS_BY_YEAR_SQL = """
WITH calendar AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(year(d) AS INTEGER) AS year_num
  FROM generate_series(TIMESTAMP '2014-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT c.year_num, CAST(COUNT(DISTINCT f.customer_key) AS DOUBLE) AS buyers_estimate
FROM fact_ticket_sales f JOIN calendar c ON c.date_key = f.date_key
GROUP BY c.year_num
"""

EXACT_PRICE_QUANTILES_BY_CITY_SQL = """
SELECT s.cinema_city,
       CAST(quantile_disc(f.ticket_price, 0.5) AS DOUBLE) AS p50_price,
       CAST(quantile_disc(f.ticket_price, 0.9) AS DOUBLE) AS p90_price
FROM fact_ticket_sales f JOIN dim_showing s ON s.showing_key = f.showing_key
WHERE f.ticket_price IS NOT NULL
GROUP BY 1
"""

EXACT_TOP_MOVIES_SQL = """
WITH t AS (
  SELECT s.movie_title, COUNT(*) AS tickets
  FROM fact_ticket_sales f JOIN dim_showing s ON s.showing_key = f.showing_key
  GROUP BY 1
)
SELECT movie_title, CAST(tickets AS DOUBLE) AS tickets_estimate FROM t
WHERE tickets >= 0.01 * (SELECT SUM(tickets) FROM t)
"""
