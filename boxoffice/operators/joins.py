"""Joins of the fact to its dimensions.

A broadcast hint is given only where the small side has a known bound: a
size fixed by parameters (generator lookups, one row per partition) or a
size measured before the join (see ``Warehouse.fits_broadcast``).  Above
the bound no hint is given; Spark's planner and adaptive execution choose a
sort-merge join, with skewed partitions split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count we broadcast on the strength of a parameter-derived bound.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, known_rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast when ``known_rows`` (an upper bound from parameters) is small.

    Above the limit the frame is returned unchanged and the planner chooses.
    """
    if known_rows <= max_rows:
        return F.broadcast(df)
    return df
