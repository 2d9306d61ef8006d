"""Sales summaries beyond the eight reports: mixes, bands, ranks, per-entity totals.

The same rules as the reports apply (see ``boxoffice.plans.reports``):
every fact row counts, sales ignore NULL prices, text groups compare
exactly, and jobs that say "valid dates" read the fact through the calendar.
Facts are pre-aggregated on the dimension key before each join to a
dimension that grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.functions.calendar import age_in_years, time_key_valid
from boxoffice.functions.columns import mean_as_double, money
from boxoffice.functions.text import cast_contains
from boxoffice.operators.ranking import rank_in_group, top_n_per_group
from boxoffice.operators.windows import moving_average
from boxoffice.plans.common import dimension, each_ticket_once, roll_up, sales_and_tickets, totals_by
from boxoffice.plans.reports import CALENDAR_CTE_SQL, weekly_sales
from boxoffice.warehouse import Warehouse

# Performer whose screenings the featured-star report separates out.
FEATURED_PERFORMER = "Selim Avaranth"


def _by_showing(wh: Warehouse, sales: DataFrame, keys: list[str], showing_cols: list[str]) -> DataFrame:
    """Sales and tickets per (keys, showing attributes), joined by the size-checked plan of ``totals_by``."""
    return totals_by(wh, sales, "dim_showing", "showing_key", showing_cols, keys)


def _finish(df: DataFrame, *cols: str) -> DataFrame:
    """Project ``cols``, typing ``sales`` as decimal(18,2) and ``tickets`` as bigint."""
    out = []
    for c in cols:
        if c == "sales":
            out.append(money("sales").alias("sales"))
        elif c == "tickets":
            out.append(F.col("tickets").cast("bigint").alias("tickets"))
        else:
            out.append(F.col(c))
    return df.select(*out)


def promotion_sales_summary(spark: SparkSession, source) -> DataFrame:
    """Tickets, sales and mean paid price per promotion over all rows; the discount is not applied."""
    wh = Warehouse.open(spark, source)
    per = wh.fact.groupBy("promotion_key").agg(
        F.sum("ticket_price").alias("sales"),
        F.count(F.lit(1)).alias("tickets"),
        F.count("ticket_price").alias("priced"),
    )
    joined = per.join(wh.table("dim_promotion").select("promotion_key", "description"), "promotion_key")
    return joined.select(
        "promotion_key",
        "description",
        F.col("tickets").cast("bigint"),
        money("sales").alias("sales"),
        mean_as_double(F.col("sales") / F.col("priced")).alias("avg_price"),
    )


def featured_star_sales(spark: SparkSession, source, performer: str = FEATURED_PERFORMER) -> DataFrame:
    """Yearly tickets and sales of screenings whose cast contains ``performer`` (case-sensitive) against the rest."""
    wh = Warehouse.open(spark, source)
    per_cast = _by_showing(wh, wh.sales(), ["year_num"], ["cast_list"])
    flagged = per_cast.withColumn("has_star", cast_contains("cast_list", performer))
    return _finish(roll_up(flagged, ["year_num", "has_star"]), "year_num", "has_star", "tickets", "sales")


def _ages(wh: Warehouse, keys: list[str]) -> DataFrame:
    """Partial sales of buyers with a birth date, per birth date and sale date (and ``keys``), with ``age``."""
    buyers = dimension(wh, "dim_customer", "customer_key", "dob").where(F.col("dob").isNotNull())
    rows = sales_and_tickets(wh.sales().join(buyers, "customer_key"), ["dob", "sale_date", *keys])
    return rows.withColumn("age", age_in_years("dob", "sale_date"))


def age_band_sales(spark: SparkSession, source) -> DataFrame:
    """Tickets and sales by sale year and the buyer's ten-year age band (39 gives 30, -3 gives -10)."""
    wh = Warehouse.open(spark, source)
    aged = _ages(wh, ["year_num"]).withColumn("age_band", (F.floor(F.col("age") / 10) * 10).cast("int"))
    return _finish(roll_up(aged, ["year_num", "age_band"]), "year_num", "age_band", "tickets", "sales")


def ticket_buyer_age(spark: SparkSession, source) -> DataFrame:
    """Every ticket with a known buyer birth date and the buyer's completed years on the sale date."""
    wh = Warehouse.open(spark, source)
    tickets = wh.sales().select("ticket_id", "customer_key", "sale_date")
    buyers = dimension(wh, "dim_customer", "customer_key", "dob").where(F.col("dob").isNotNull())
    return tickets.join(buyers, "customer_key").select(
        "ticket_id", "customer_key", "sale_date", age_in_years("dob", "sale_date").alias("age")
    )


def gender_genre_tickets(spark: SparkSession, source) -> DataFrame:
    """Tickets per buyer gender and genre over all rows, ranked within each gender."""
    wh = Warehouse.open(spark, source)
    rows = wh.fact.join(dimension(wh, "dim_customer", "customer_key", "gender"), "customer_key")
    totals = totals_by(wh, rows, "dim_showing", "showing_key", ["genre_name"], ["gender"])
    grouped = totals.select("gender", "genre_name", F.col("tickets").cast("bigint").alias("tickets"))
    return rank_in_group(grouped, ["gender"], "tickets", "genre_rank")


def hall_category_sales(spark: SparkSession, source) -> DataFrame:
    """Tickets and sales per sale year and hall size category."""
    wh = Warehouse.open(spark, source)
    g = _by_showing(wh, wh.sales(), ["year_num"], ["hall_size_category"])
    return _finish(g, "year_num", "hall_size_category", "tickets", "sales")


def city_yearly_sales_rank(spark: SparkSession, source) -> DataFrame:
    """Sales and tickets per year and cinema city, with each city's sales rank within its year."""
    wh = Warehouse.open(spark, source)
    g = _finish(_by_showing(wh, wh.sales(), ["year_num"], ["cinema_city"]), "year_num", "cinema_city", "sales", "tickets")
    return rank_in_group(g, ["year_num"], "sales", "city_rank")


def director_yearly_top_movies(spark: SparkSession, source, n: int = 3) -> DataFrame:
    """Per director and year, the movies holding the ``n`` highest ticket counts, ties kept."""
    wh = Warehouse.open(spark, source)
    g = _by_showing(wh, wh.sales(), ["year_num"], ["director_name", "movie_title"])
    g = g.select("director_name", "year_num", "movie_title", F.col("tickets").cast("bigint").alias("tickets_sold"))
    return top_n_per_group(g, ["director_name", "year_num"], "tickets_sold", n)


def monthly_genre_sales(spark: SparkSession, source) -> DataFrame:
    """Sales and tickets per sale year, month and genre."""
    wh = Warehouse.open(spark, source)
    g = _by_showing(wh, wh.sales(), ["year_num", "month_num"], ["genre_name"])
    return _finish(g, "year_num", "month_num", "genre_name", "sales", "tickets")


def time_slot_weekend_sales(spark: SparkSession, source) -> DataFrame:
    """Tickets and sales by the showing's part of day and weekend flag, over all rows."""
    wh = Warehouse.open(spark, source)
    g = _by_showing(wh, wh.fact, [], ["showing_time_slot", "showing_is_weekend"])
    return _finish(g, "showing_time_slot", "showing_is_weekend", "tickets", "sales")


def showing_occupancy(spark: SparkSession, source) -> DataFrame:
    """Seats sold per screening against its hall size; NULL occupancy without a positive size."""
    wh = Warehouse.open(spark, source)
    per = wh.fact.groupBy("showing_key").agg(F.count(F.lit(1)).alias("tickets"))
    joined = per.join(wh.table("dim_showing").select("showing_key", "hall_size"), "showing_key")
    size = F.col("hall_size")
    return joined.select(
        "showing_key",
        F.col("tickets").cast("bigint"),
        "hall_size",
        F.when(size.isNotNull() & (size != 0), F.col("tickets") / size).cast("double").alias("occupancy"),
    )


def weekly_rollup(spark: SparkSession, source) -> DataFrame:
    """Sales and tickets per Monday-start week over the whole history; empty weeks give no row."""
    wh = Warehouse.open(spark, source)
    return weekly_sales(wh)


def city_weekly_moving_average(spark: SparkSession, source, weeks: int = 4) -> DataFrame:
    """Every city's weekly sales with a trailing ``weeks``-row mean restarting per city."""
    wh = Warehouse.open(spark, source)
    weekly = weekly_sales(wh, keys=["cinema_city"]).select("cinema_city", "week_start", "week_sales")
    return moving_average(weekly, "week_start", "week_sales", weeks, f"ma_{weeks}wk", keys=["cinema_city"])


def sales_star_view(spark: SparkSession, source) -> DataFrame:
    """One wide row per valid-dated ticket with its customer, channel, promotion and showing attributes."""
    wh = Warehouse.open(spark, source)
    facts = wh.sales().select(
        "ticket_id", "transaction_id", "sale_date", "year_num", "month_num", "ticket_price",
        "customer_key", "channel_key", "promotion_key", "showing_key",
    )
    joined = (
        facts.join(dimension(wh, "dim_channel", "channel_key", "channel_type", "browser_name", "pay_method"), "channel_key")
        .join(dimension(wh, "dim_promotion", "promotion_key", "description"), "promotion_key")
        .join(dimension(wh, "dim_customer", "customer_key", "name", "gender"), "customer_key")
        .join(
            dimension(wh, "dim_showing", "showing_key", "cinema_city", "cinema_name", "movie_title", "genre_name"),
            "showing_key",
        )
    )
    return joined.select(
        "ticket_id", "transaction_id", "sale_date", "year_num", "month_num", "ticket_price", "name", "gender",
        "channel_type", "browser_name", "pay_method", "description", "cinema_city", "cinema_name", "movie_title",
        "genre_name",
    )


def transaction_summary(spark: SparkSession, source) -> DataFrame:
    """Per transaction: ticket lines, distinct tickets, total price, smallest customer key, first arrival."""
    wh = Warehouse.open(spark, source)
    return wh.fact.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("ticket_id").alias("tickets"),
        money(F.sum("ticket_price")).alias("total_price"),
        F.min("customer_key").alias("customer_key"),
        F.min("received_at").alias("first_received_at"),
    )


def customer_sales_summary(spark: SparkSession, source) -> DataFrame:
    """Per customer: tickets, distinct transactions, total spend, first and last sale dates."""
    wh = Warehouse.open(spark, source)
    per_tx = wh.sales().groupBy("customer_key", "transaction_id").agg(
        F.sum("ticket_price").alias("sales"),
        F.count(F.lit(1)).alias("tickets"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )
    per_customer = per_tx.groupBy("customer_key").agg(
        F.sum("tickets").cast("bigint").alias("tickets"),
        F.count(F.lit(1)).alias("transactions"),
        money(F.sum("sales")).alias("total_sales"),
        F.min("first_sale_date").alias("first_sale_date"),
        F.max("last_sale_date").alias("last_sale_date"),
    )
    joined = per_customer.join(wh.table("dim_customer").select("customer_key", "name"), "customer_key")
    return joined.select("customer_key", "name", "tickets", "transactions", "total_sales", "first_sale_date", "last_sale_date")


def yearly_channel_mix(spark: SparkSession, source) -> DataFrame:
    """Tickets, sales, distinct transactions and ticket share per sale year and channel type."""
    wh = Warehouse.open(spark, source)
    rows = wh.sales().join(dimension(wh, "dim_channel", "channel_key", "channel_type"), "channel_key")
    per = sales_and_tickets(rows, ["year_num", "channel_type", "transaction_id"])
    g = per.groupBy("year_num", "channel_type").agg(
        F.sum("tickets").cast("bigint").alias("tickets"),
        money(F.sum("sales")).alias("sales"),
        F.count("transaction_id").alias("transactions"),
    )
    year_total = F.sum("tickets").over(Window.partitionBy("year_num"))
    return g.withColumn("share", (F.col("tickets") / year_total).cast("double"))


def arrival_delay_summary(spark: SparkSession, source, threshold_hours: float = 48.0) -> DataFrame:
    """Per sale week: rows, rows arriving more than ``threshold_hours`` after the sale, and the largest delay.

    The sale moment is the sale date at the clock time of ``time_key`` in UTC;
    a key off the five-minute grid counts as midnight.
    """
    wh = Warehouse.open(spark, source)
    key = F.col("time_key")
    clock_seconds = F.when(time_key_valid(key), F.floor(key / 10000) * 3600 + (F.floor(key / 100) % 100) * 60).otherwise(0)
    sale_seconds = F.unix_date("sale_date").cast("long") * 86400 + clock_seconds
    delay_micros = F.unix_micros("received_at") - sale_seconds * 1_000_000
    rows = wh.sales().select("week_start", delay_micros.alias("delay"))
    return rows.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("delay") > threshold_hours * 3_600_000_000).alias("late_rows"),
        (F.max("delay").cast("double") / 3_600_000_000).alias("max_delay_hours"),
    )


def promotion_uplift(spark: SparkSession, source) -> DataFrame:
    """Average transaction value and size with and without a promotion, per sale year and channel type.

    A transaction's value is the sum of its non-NULL prices.  Rows are first
    totalled per (transaction, year, channel, promoted), one partial row per
    purchase, before the channel join.  ``promoted`` is true when the
    promotion key is not 1, the no-promotion member.  A line that was sent
    twice counts once.
    """
    wh = Warehouse.open(spark, source)
    sales = each_ticket_once(wh.sales(), "transaction_id", "date_key", "year_num", "channel_key", "promotion_key", "ticket_price")
    per_tx = (
        sales.withColumn("promoted", F.col("promotion_key") != 1)
        .groupBy("transaction_id", "year_num", "channel_key", "promoted")
        .agg(F.sum("ticket_price").alias("value"), F.count(F.lit(1)).alias("tickets"))
    )
    joined = per_tx.join(wh.table("dim_channel").select("channel_key", "channel_type"), "channel_key")
    return joined.groupBy("year_num", "channel_type", "promoted").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.try_divide(F.sum("value").cast("double"), F.count("value")).alias("avg_transaction_value"),
        mean_as_double(F.avg("tickets")).alias("avg_tickets_per_transaction"),
    )


def showing_sell_through(spark: SparkSession, source) -> DataFrame:
    """Screenings, tickets and mean hall occupancy by part of day, weekday and hall size category.

    Occupancy is tickets over hall size per screening (screenings without a
    positive hall size are left out of the mean); the weekday is the
    screening date's, Monday = 0.  A line that was sent twice counts once.
    """
    wh = Warehouse.open(spark, source)
    per_showing = each_ticket_once(wh.fact, "showing_key").groupBy("showing_key").agg(F.count(F.lit(1)).alias("tickets"))
    showings = wh.table("dim_showing").select(
        "showing_key", "showing_time_slot", F.weekday("showing_date").alias("weekday"), "hall_size_category", "hall_size"
    )
    joined = per_showing.join(showings, "showing_key")
    size = F.col("hall_size")
    occupancy = F.when(size.isNotNull() & (size > 0), F.col("tickets") / size)
    return joined.groupBy("showing_time_slot", "weekday", "hall_size_category").agg(
        F.count(F.lit(1)).alias("screenings"),
        F.sum("tickets").cast("bigint").alias("tickets"),
        mean_as_double(F.avg(occupancy)).alias("avg_occupancy"),
    )


# ---------------------------------------------------------------------------
# Independent statements in DuckDB SQL over views named after the tables.
# ---------------------------------------------------------------------------

PROMOTION_SALES_SUMMARY_SQL = """
SELECT p.promotion_key, p.description, COUNT(*) AS tickets,
       CAST(SUM(f.ticket_price) AS DECIMAL(18,2)) AS sales, AVG(f.ticket_price) AS avg_price
FROM fact_ticket_sales f JOIN dim_promotion p ON p.promotion_key = f.promotion_key
GROUP BY p.promotion_key, p.description
"""

FEATURED_STAR_SALES_SQL = f"""
WITH {CALENDAR_CTE_SQL}
SELECT c.year_num, coalesce(contains(s.cast_list, 'Selim Avaranth'), false) AS has_star,
       COUNT(*) AS tickets, CAST(SUM(f.ticket_price) AS DECIMAL(18,2)) AS sales
FROM fact_ticket_sales f
JOIN calendar c ON c.date_key = f.date_key
JOIN dim_showing s ON s.showing_key = f.showing_key
GROUP BY 1, 2
"""

AGE_BAND_SALES_SQL = f"""
WITH {CALENDAR_CTE_SQL}
SELECT c.year_num,
       CAST(10 * floor(date_part('year', age(c.sale_date, cu.dob)) / 10) AS INTEGER) AS age_band,
       COUNT(*) AS tickets, CAST(SUM(f.ticket_price) AS DECIMAL(18,2)) AS sales
FROM fact_ticket_sales f
JOIN calendar c ON c.date_key = f.date_key
JOIN dim_customer cu ON cu.customer_key = f.customer_key
WHERE cu.dob IS NOT NULL
GROUP BY 1, 2
"""

TICKET_BUYER_AGE_SQL = f"""
WITH {CALENDAR_CTE_SQL}
SELECT f.ticket_id, f.customer_key, c.sale_date,
       CAST(date_part('year', age(c.sale_date, cu.dob)) AS INTEGER) AS age
FROM fact_ticket_sales f
JOIN calendar c ON c.date_key = f.date_key
JOIN dim_customer cu ON cu.customer_key = f.customer_key
WHERE cu.dob IS NOT NULL
"""

GENDER_GENRE_TICKETS_SQL = """
WITH g AS (
  SELECT cu.gender, s.genre_name, COUNT(*) AS tickets
  FROM fact_ticket_sales f
  JOIN dim_customer cu ON cu.customer_key = f.customer_key
  JOIN dim_showing s ON s.showing_key = f.showing_key
  GROUP BY 1, 2
)
SELECT gender, genre_name, tickets,
       CAST(RANK() OVER (PARTITION BY gender ORDER BY tickets DESC) AS INTEGER) AS genre_rank
FROM g
"""

HALL_CATEGORY_SALES_SQL = f"""
WITH {CALENDAR_CTE_SQL}
SELECT c.year_num, s.hall_size_category, COUNT(*) AS tickets, CAST(SUM(f.ticket_price) AS DECIMAL(18,2)) AS sales
FROM fact_ticket_sales f
JOIN calendar c ON c.date_key = f.date_key
JOIN dim_showing s ON s.showing_key = f.showing_key
GROUP BY 1, 2
"""

CITY_YEARLY_SALES_RANK_SQL = f"""
WITH {CALENDAR_CTE_SQL},
g AS (
  SELECT c.year_num, s.cinema_city, SUM(f.ticket_price) AS sales, COUNT(*) AS tickets
  FROM fact_ticket_sales f
  JOIN calendar c ON c.date_key = f.date_key
  JOIN dim_showing s ON s.showing_key = f.showing_key
  GROUP BY 1, 2
)
SELECT year_num, cinema_city, CAST(sales AS DECIMAL(18,2)) AS sales, tickets,
       CAST(RANK() OVER (PARTITION BY year_num ORDER BY sales DESC NULLS FIRST) AS INTEGER) AS city_rank
FROM g
"""

DIRECTOR_YEARLY_TOP_MOVIES_SQL = f"""
WITH {CALENDAR_CTE_SQL},
g AS (
  SELECT s.director_name, c.year_num, s.movie_title, COUNT(*) AS tickets_sold
  FROM fact_ticket_sales f
  JOIN calendar c ON c.date_key = f.date_key
  JOIN dim_showing s ON s.showing_key = f.showing_key
  GROUP BY 1, 2, 3
),
r AS (
  SELECT *, DENSE_RANK() OVER (PARTITION BY director_name, year_num ORDER BY tickets_sold DESC) AS rnk FROM g
)
SELECT director_name, year_num, movie_title, tickets_sold FROM r WHERE rnk <= 3
"""

MONTHLY_GENRE_SALES_SQL = f"""
WITH {CALENDAR_CTE_SQL}
SELECT c.year_num, c.month_num, s.genre_name, CAST(SUM(f.ticket_price) AS DECIMAL(18,2)) AS sales, COUNT(*) AS tickets
FROM fact_ticket_sales f
JOIN calendar c ON c.date_key = f.date_key
JOIN dim_showing s ON s.showing_key = f.showing_key
GROUP BY 1, 2, 3
"""

TIME_SLOT_WEEKEND_SALES_SQL = """
SELECT s.showing_time_slot, s.showing_is_weekend, COUNT(*) AS tickets,
       CAST(SUM(f.ticket_price) AS DECIMAL(18,2)) AS sales
FROM fact_ticket_sales f JOIN dim_showing s ON s.showing_key = f.showing_key
GROUP BY 1, 2
"""

SHOWING_OCCUPANCY_SQL = """
SELECT s.showing_key, COUNT(*) AS tickets, s.hall_size,
       CASE WHEN s.hall_size IS NULL OR s.hall_size = 0 THEN NULL
            ELSE COUNT(*) / s.hall_size END AS occupancy
FROM fact_ticket_sales f JOIN dim_showing s ON s.showing_key = f.showing_key
GROUP BY s.showing_key, s.hall_size
"""

WEEKLY_ROLLUP_SQL = f"""
WITH {CALENDAR_CTE_SQL}
SELECT c.week_start, CAST(SUM(f.ticket_price) AS DECIMAL(18,2)) AS week_sales, COUNT(*) AS tickets
FROM fact_ticket_sales f JOIN calendar c ON c.date_key = f.date_key
GROUP BY c.week_start
"""

SALES_STAR_VIEW_SQL = f"""
WITH {CALENDAR_CTE_SQL}
SELECT f.ticket_id, f.transaction_id, c.sale_date, c.year_num, c.month_num, f.ticket_price,
       cu.name, cu.gender, ch.channel_type, ch.browser_name, ch.pay_method, p.description,
       s.cinema_city, s.cinema_name, s.movie_title, s.genre_name
FROM fact_ticket_sales f
JOIN calendar c ON c.date_key = f.date_key
JOIN dim_customer cu ON cu.customer_key = f.customer_key
JOIN dim_channel ch ON ch.channel_key = f.channel_key
JOIN dim_promotion p ON p.promotion_key = f.promotion_key
JOIN dim_showing s ON s.showing_key = f.showing_key
"""

TRANSACTION_SUMMARY_SQL = """
SELECT transaction_id, COUNT(*) AS lines, COUNT(DISTINCT ticket_id) AS tickets,
       CAST(SUM(ticket_price) AS DECIMAL(18,2)) AS total_price, MIN(customer_key) AS customer_key,
       MIN(received_at) AS first_received_at
FROM fact_ticket_sales GROUP BY transaction_id
"""

CUSTOMER_SALES_SUMMARY_SQL = f"""
WITH {CALENDAR_CTE_SQL}
SELECT cu.customer_key, cu.name, COUNT(*) AS tickets, COUNT(DISTINCT f.transaction_id) AS transactions,
       CAST(SUM(f.ticket_price) AS DECIMAL(18,2)) AS total_sales,
       MIN(c.sale_date) AS first_sale_date, MAX(c.sale_date) AS last_sale_date
FROM fact_ticket_sales f
JOIN calendar c ON c.date_key = f.date_key
JOIN dim_customer cu ON cu.customer_key = f.customer_key
GROUP BY cu.customer_key, cu.name
"""

YEARLY_CHANNEL_MIX_SQL = f"""
WITH {CALENDAR_CTE_SQL},
g AS (
  SELECT c.year_num, ch.channel_type, COUNT(*) AS tickets, SUM(f.ticket_price) AS sales,
         COUNT(DISTINCT f.transaction_id) AS transactions
  FROM fact_ticket_sales f
  JOIN calendar c ON c.date_key = f.date_key
  JOIN dim_channel ch ON ch.channel_key = f.channel_key
  GROUP BY 1, 2
)
SELECT year_num, channel_type, tickets, CAST(sales AS DECIMAL(18,2)) AS sales, transactions,
       tickets / SUM(tickets) OVER (PARTITION BY year_num) AS share
FROM g
"""

ARRIVAL_DELAY_SUMMARY_SQL = f"""
WITH {CALENDAR_CTE_SQL},
d AS (
  SELECT c.week_start,
         epoch_us(f.received_at)
           - 1000000 * (epoch(CAST(c.sale_date AS TIMESTAMP))::BIGINT
              + CASE WHEN f.time_key >= 0 AND f.time_key // 10000 <= 23 AND (f.time_key // 100) % 100 <= 55
                          AND ((f.time_key // 100) % 100) % 5 = 0 AND f.time_key % 100 = 0
                     THEN (f.time_key // 10000) * 3600 + ((f.time_key // 100) % 100) * 60 ELSE 0 END) AS delay
  FROM fact_ticket_sales f JOIN calendar c ON c.date_key = f.date_key
)
SELECT week_start, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE delay > 48 * 3600000000) AS late_rows,
       CAST(MAX(delay) AS DOUBLE) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY week_start
"""

PROMOTION_UPLIFT_SQL = f"""
WITH {CALENDAR_CTE_SQL},
per_tx AS (
  SELECT f.transaction_id, c.year_num, f.channel_key, f.promotion_key <> 1 AS promoted,
         SUM(f.ticket_price) AS value, COUNT(*) AS tickets
  FROM (SELECT DISTINCT ticket_id, transaction_id, date_key, channel_key, promotion_key, ticket_price
        FROM fact_ticket_sales) f
  JOIN calendar c ON c.date_key = f.date_key
  GROUP BY 1, 2, 3, 4
)
SELECT p.year_num, ch.channel_type, p.promoted, COUNT(*) AS transactions,
       AVG(p.value) AS avg_transaction_value, AVG(p.tickets) AS avg_tickets_per_transaction
FROM per_tx p JOIN dim_channel ch ON ch.channel_key = p.channel_key
GROUP BY 1, 2, 3
"""

SHOWING_SELL_THROUGH_SQL = """
WITH per AS (
  SELECT showing_key, COUNT(*) AS tickets
  FROM (SELECT DISTINCT ticket_id, showing_key FROM fact_ticket_sales) GROUP BY showing_key
)
SELECT s.showing_time_slot, CAST(isodow(s.showing_date) - 1 AS INTEGER) AS weekday, s.hall_size_category,
       COUNT(*) AS screenings, SUM(p.tickets) AS tickets,
       AVG(CASE WHEN s.hall_size > 0 THEN p.tickets / s.hall_size END) AS avg_occupancy
FROM per p JOIN dim_showing s ON s.showing_key = p.showing_key
GROUP BY 1, 2, 3
"""
