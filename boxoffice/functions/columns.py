"""Small column helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str, precision: int = 18) -> Column:
    """Cast to a two-place decimal; sums of decimal(8,2) fit decimal(18,2)."""
    return as_col(c).cast(f"decimal({precision},2)")


def mean_as_double(c: Column | str) -> Column:
    """A decimal mean as a double, rounded to six places first.

    Spark averages decimals exactly to six places; rounding there before the
    cast keeps results identical to engines that average in double precision.
    """
    return F.round(as_col(c), 6).cast("double")
