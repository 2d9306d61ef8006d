"""Aggregation helpers shared by the report and summary jobs.

Joining the fact to a dimension takes one of two plans, chosen by the
measured size of the dimension's selected columns:

- up to ``BROADCAST_MAX_BYTES`` they are broadcast and joined to the fact rows
  map-side, so the only shuffle carries partial aggregates of the report's own
  groups;
- a larger one is met by the fact pre-aggregated on the join key.  The join
  is many-to-one, so summing partial sums after the join gives the same
  totals as joining raw rows, while the shuffle carries one partial row per
  key and map task instead of every ticket.  A hot key such as a popular
  showing collapses into one partial row per task, which keeps the skew out of
  the join.

Customers are different: grouped by customer, date and showing the fact hardly
shrinks.  Reports on buyers therefore join the fact rows as they are, in one
shuffle whose hot keys adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


PRICE = "ticket_price"


def sales_and_tickets(df: DataFrame, keys: Sequence[str], price: str = PRICE) -> DataFrame:
    """Per key: ``sales`` (sum of non-NULL prices, NULL if none) and ``tickets`` (row count)."""
    return df.groupBy(*keys).agg(F.sum(price).alias("sales"), F.count(F.lit(1)).alias("tickets"))


def each_ticket_once(rows: DataFrame, *cols: str) -> DataFrame:
    """``ticket_id`` and the given columns of fact ``rows``, with lines that were sent twice counted once."""
    return rows.select("ticket_id", *cols).distinct()


def roll_up(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine partial ``sales``/``tickets`` rows into totals per ``keys``."""
    return df.groupBy(*keys).agg(F.sum("sales").alias("sales"), F.sum("tickets").alias("tickets"))


def totals_by(
    wh, rows: DataFrame, dim: str, key: str, dim_cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """``sales`` and ``tickets`` of fact ``rows`` per (``keys``, dimension attributes ``dim_cols``).

    Rows without a dimension match are dropped.  The plan depends on the
    dimension's measured size (see the module notes).
    """
    attrs = wh.table(dim).select(key, *dim_cols)
    if wh.fits_broadcast(dim, key, *dim_cols):
        return sales_and_tickets(rows.join(F.broadcast(attrs), key), [*keys, *dim_cols])
    per_key = sales_and_tickets(rows, [key, *keys])
    return roll_up(per_key.join(attrs, key), [*keys, *dim_cols])


def dimension(wh, name: str, *cols: str) -> DataFrame:
    """Selected columns of a dimension, hinted for broadcast when their measured size allows."""
    df = wh.table(name).select(*cols)
    return F.broadcast(df) if wh.fits_broadcast(name, *cols) else df
