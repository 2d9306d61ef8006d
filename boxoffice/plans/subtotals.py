"""Sales by year, city, genre and channel type with every subtotal, as the source of pivot reports.

The fact is read once. Tickets and sales add up, but customers don't: one who
bought in two cities is one buyer of the whole. So all subtotals are first
taken for each customer, in parts that hold whole customers, and then added
up, each customer counting once. The number of parts follows the number of
tickets, so the memory that a part needs does not grow with the warehouse.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.plans.common import dimension
from boxoffice.plans.reports import CALENDAR_CTE_SQL
from boxoffice.plans.segments import WALK_IN_GUEST
from boxoffice.warehouse import Warehouse

LABELS = ("year_num", "cinema_city", "genre_name", "channel_type")
SUBSETS = [subset for size in range(len(LABELS) + 1) for subset in combinations(LABELS, size)]

#: Tickets whose customers one task takes at a time, on average.
TICKETS_IN_A_PART = 250_000


def sales_subtotals(spark: SparkSession, source) -> DataFrame:
    """``tickets``, ``sales`` and ``buyers`` for every combination of values of every subset of the labels.

    ``grouped_by`` names the labels of the subset, separated by commas, and is
    empty for the grand total; labels outside it are NULL. So a missing label
    and a subtotal are told apart. The walk-in guest is no buyer.
    """
    wh = Warehouse.open(spark, source)
    rows = wh.sales().select("year_num", "showing_key", "channel_key", "customer_key", "ticket_price")
    rows = rows.join(dimension(wh, "dim_showing", "showing_key", "cinema_city", "genre_name"), "showing_key")
    rows = rows.join(dimension(wh, "dim_channel", "channel_key", "channel_type"), "channel_key")
    cents = (F.sum("ticket_price") * 100).cast("long").alias("cents")
    finest = rows.groupBy("customer_key", *LABELS).agg(F.count(F.lit(1)).alias("tickets"), cents)
    whole = finest.repartition(1 + wh.fact.count() // TICKETS_IN_A_PART, "customer_key")
    # Of each row one for every subset, without the labels outside it.
    copies = [
        F.struct(F.lit(number).alias("subset"), *[(F.col(name) if name in subset else F.lit(None).cast(rows.schema[name].dataType)).alias(name) for name in LABELS])
        for number, subset in enumerate(SUBSETS)
    ]
    copied = whole.select("customer_key", "tickets", "cents", F.inline(F.array(*copies)))
    of_customers = copied.groupBy("customer_key", "subset", *LABELS).agg(F.sum("tickets").alias("tickets"), F.sum("cents").alias("cents"))
    totals = of_customers.groupBy("subset", *LABELS).agg(
        F.sum("tickets").alias("tickets"),
        (F.sum("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("sales"),
        F.count_if(F.col("customer_key") != WALK_IN_GUEST).alias("buyers"),
    )
    names = F.array(*[F.lit(",".join(subset)) for subset in SUBSETS])
    return totals.select(names[F.col("subset")].alias("grouped_by"), *LABELS, "tickets", "sales", "buyers")


SALES_SUBTOTALS_SQL = f"""
WITH {CALENDAR_CTE_SQL}
SELECT concat_ws(',', {", ".join(f"CASE WHEN GROUPING({name}) = 0 THEN '{name}' END" for name in LABELS)}) AS grouped_by,
       {", ".join(LABELS)}, COUNT(*) AS tickets, CAST(SUM(ticket_price) AS DECIMAL(18,2)) AS sales,
       COUNT(DISTINCT customer_key) FILTER (WHERE customer_key <> 1) AS buyers
FROM fact_ticket_sales JOIN calendar USING (date_key) JOIN dim_showing USING (showing_key) JOIN dim_channel USING (channel_key)
GROUP BY CUBE ({", ".join(LABELS)})
"""
