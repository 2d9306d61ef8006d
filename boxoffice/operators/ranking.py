"""Ranks within groups, top-n per group with ties, and global top-k.

Ranks run over already aggregated rows, so each window partition holds one
group's members rather than raw facts.  ``top_n_per_group`` filters on a
dense rank, which Spark plans as a ``WindowGroupLimit`` below the window so
that partial top-n happens before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(measure: str, nulls_highest: bool) -> Column:
    c = F.col(measure)
    return c.desc_nulls_first() if nulls_highest else c.desc_nulls_last()


def rank_in_group(
    df: DataFrame, keys: Sequence[str], measure: str, name: str = "rank", nulls_highest: bool = True
) -> DataFrame:
    """Descending rank with gaps after ties (30, 30, 20 give 1, 1, 3).

    A NULL measure ranks as the highest value, as in SQL engines that sort
    NULLs first in descending order.
    """
    w = Window.partitionBy(*keys).orderBy(_desc(measure, nulls_highest))
    return df.withColumn(name, F.rank().over(w).cast("int"))


def dense_rank_in_group(
    df: DataFrame, keys: Sequence[str], measure: str, name: str = "dense_rank", nulls_highest: bool = True
) -> DataFrame:
    """Descending rank without gaps (30, 30, 20 give 1, 1, 2)."""
    w = Window.partitionBy(*keys).orderBy(_desc(measure, nulls_highest))
    return df.withColumn(name, F.dense_rank().over(w).cast("int"))


def top_n_per_group(df: DataFrame, keys: Sequence[str], measure: str, n: int) -> DataFrame:
    """Rows whose measure is among their group's ``n`` largest distinct values.

    Ties are kept, so a group can return more than ``n`` rows.
    """
    rank_col = "__dense_rank"
    return dense_rank_in_group(df, keys, measure, rank_col).where(F.col(rank_col) <= n).drop(rank_col)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under a total order; ties at the cut are decided by ``order``."""
    return df.orderBy(*order).limit(k)
