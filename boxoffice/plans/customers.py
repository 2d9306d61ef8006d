"""Whether customers come back: yearly cohorts, and the chance of a further purchase.

Cohorts are worked out on one number for each customer, in which a bit stands
for every year with a purchase. Customers with the same years are counted
together, so everything after the first aggregation runs on a few thousand
rows, however many customers there are.

Return scores come from a logistic regression on how long ago, how often and
how often within the last year a customer has bought. It is fitted one year
back, where it is known who returned, and applied to the present. The
customers of the fit are first counted in cells of equal features; the fit on
those counts is small, exact in its input and the same for any partitioning.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.plans.reports import CALENDAR_CTE_SQL
from boxoffice.plans.segments import WALK_IN_GUEST
from boxoffice.warehouse import Warehouse

YEAR_DAYS = 365
FEATURES = ("recency", "visits", "recent_visits")


def customer_retention_cohorts(spark: SparkSession, source) -> DataFrame:
    """For the customers won in each year, how many of them bought in that year and every later one.

    A customer belongs to the year of the first valid sale. Years without
    buyers appear up to the last year with a sale of a named customer; the
    walk-in guest takes no part.
    """
    wh = Warehouse.open(spark, source)
    first_year = int(str(wh.start)[:4])
    sales = wh.sales().where(F.col("customer_key") != WALK_IN_GUEST)
    years = F.bit_or(F.expr(f"shiftleft(1L, year_num - {first_year})")).alias("years")
    # At most one row for each combination of years from here on.
    patterns = sales.groupBy("customer_key").agg(years).groupBy("years").agg(F.count(F.lit(1)).alias("customers"))
    last = patterns.agg(F.expr("cast(floor(log2(bit_or(years))) as int)").alias("last"))
    cohort = F.expr("cast(log2(years & -years) as int)").alias("cohort")
    every = patterns.select("years", "customers", cohort).join(F.broadcast(last)).select("*", F.explode(F.sequence("cohort", "last")).alias("year"))
    counted = every.groupBy("cohort", "year").agg(
        F.sum("customers").alias("cohort_customers"), F.sum(F.when(F.expr("getbit(years, year) = 1"), F.col("customers")).otherwise(0)).alias("active_customers")
    )
    return counted.select(
        (F.col("cohort") + first_year).alias("cohort_year"), (F.col("year") + first_year).alias("sale_year"), "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


def purchase_history(visits: DataFrame, until: dt.date) -> DataFrame:
    """``recency``, ``visits`` and ``recent_visits`` of every customer with a visit up to ``until``, and whether they ``returned``.

    ``visits`` has one row for each customer and day of purchase. Features are
    numbered steps of the logarithm, two for each doubling.
    """
    day, cut = F.col("sale_date"), F.lit(until)
    past, ahead = day <= cut, (day > cut) & (day <= F.date_add(cut, YEAR_DAYS))
    step = lambda value: F.floor(2 * F.log2(1 + value)).cast("int")
    history = visits.groupBy("customer_key").agg(
        step(F.datediff(cut, F.max(F.when(past, day)))).alias("recency"),
        step(F.count_if(past)).alias("visits"),
        step(F.count_if(past & (day > F.date_sub(cut, YEAR_DAYS)))).alias("recent_visits"),
        (F.count_if(ahead) > 0).alias("returned"),
    )
    return history.where(F.col("recency").isNotNull())


def fit_return(cells: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Weights of a constant and the features, from rows of features, customers and those who returned.

    A slight pull towards zero keeps the weights finite where all or none
    returned. Without any row all weights are zero, which scores one half.
    """
    inputs = np.column_stack([np.ones(len(cells)), cells[:, : len(FEATURES)] / 10])
    customers, returned = cells[:, -2], cells[:, -1]
    weights = np.zeros(inputs.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (returned - customers * chance) - weights
        curve = (inputs * (customers * chance * (1 - chance))[:, None]).T @ inputs + np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def _score(weights: np.ndarray) -> Column:
    constant, *slopes = weights.tolist()
    total = sum((F.col(name) * (slope / 10) for name, slope in zip(FEATURES, slopes)), F.lit(constant))
    return 1 / (1 + F.exp(-total))


def return_purchase_scores(spark: SparkSession, source, as_of: dt.date | None = None) -> DataFrame:
    """Each customer's chance of buying within 365 days after ``as_of``, and whether they did.

    Covers the customers of ``dim_customer`` with a sale up to ``as_of``, by
    default 365 days before the latest sale. Scores depend on sales up to
    ``as_of`` only: the model learns from who returned in the year before it.
    Several purchases on a day, and repeated rows, count once.
    """
    wh = Warehouse.open(spark, source)
    if as_of is None:
        latest = wh.sales().agg(F.max("sale_date")).first()[0]
        as_of = (latest or dt.date.fromisoformat(str(wh.start))) - dt.timedelta(YEAR_DAYS)
    known = wh.table("dim_customer").select("customer_key").where(F.col("customer_key") != WALK_IN_GUEST).distinct()
    visits = wh.sales().select("customer_key", "sale_date").distinct().join(known, "customer_key")
    past = purchase_history(visits.where(F.col("sale_date") <= F.lit(as_of)), as_of - dt.timedelta(YEAR_DAYS))
    cells = past.groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("customers"), F.count_if("returned").alias("back"))
    # A few thousand cells at most: each feature has about thirty steps.
    counted = sorted(tuple(row) for row in cells.collect())
    weights = fit_return(np.array(counted, float).reshape(-1, len(FEATURES) + 2))
    return purchase_history(visits, as_of).select("customer_key", _score(weights).alias("score"), "returned")


CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH {CALENDAR_CTE_SQL},
active AS (
  SELECT DISTINCT f.customer_key, f.date_key // 10000 AS sale_year
  FROM fact_ticket_sales f JOIN calendar c USING (date_key) WHERE f.customer_key <> 1
),
won AS (SELECT customer_key, MIN(sale_year) AS cohort_year FROM active GROUP BY customer_key),
cohorts AS (SELECT cohort_year, COUNT(*) AS cohort_customers FROM won GROUP BY cohort_year),
years AS (SELECT y AS sale_year FROM range(2014, 2027) t(y) WHERE y <= (SELECT MAX(sale_year) FROM active))
SELECT CAST(c.cohort_year AS INTEGER) AS cohort_year, CAST(y.sale_year AS INTEGER) AS sale_year, c.cohort_customers,
       coalesce(a.customers, 0) AS active_customers, coalesce(a.customers, 0) / c.cohort_customers AS retention
FROM cohorts c JOIN years y ON y.sale_year >= c.cohort_year
LEFT JOIN (SELECT cohort_year, sale_year, COUNT(*) AS customers FROM active JOIN won USING (customer_key) GROUP BY ALL) a
  ON a.cohort_year = c.cohort_year AND a.sale_year = y.sale_year
"""
