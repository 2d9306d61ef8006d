"""Trailing moving averages over ordered rows.

Frames count rows, not calendar periods: a missing week is skipped rather
than taken as zero, and the first rows of a series average fewer values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.functions.columns import mean_as_double


def moving_average(
    df: DataFrame, order: str, measure: str, n: int, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Mean of ``measure`` over the current row and up to ``n - 1`` preceding rows.

    With ``keys`` the frame restarts for every group.  NULL measures are
    ignored by the mean.  The result is a double.
    """
    w = Window.orderBy(order) if not keys else Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(name, mean_as_double(F.avg(measure).over(w.rowsBetween(1 - n, 0))))
