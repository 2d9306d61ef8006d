"""Repeatable pseudo-random columns.

A draw is a hash of (seed, label, row id): ``xxhash64`` of the three values,
keeping the top 53 bits as a uniform number in [0, 1).  It depends only on
its inputs, never on partitioning or task order (unlike ``rand(seed)``), so
the same seed gives the same rows on any cluster.  Different labels give
independent draws for the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxoffice.functions.columns import as_col

_MANTISSA = float(1 << 53)


def uniform(seed: int, label: str, *ids: Column | str) -> Column:
    """Uniform double in [0, 1)."""
    h = F.xxhash64(F.lit(seed), F.lit(label), *[as_col(i) for i in ids])
    return F.shiftrightunsigned(h, 11).cast("double") / _MANTISSA


def uniform_between(seed: int, label: str, lo: float, hi: float, *ids: Column | str) -> Column:
    """Uniform double in [lo, hi)."""
    return F.lit(lo) + uniform(seed, label, *ids) * F.lit(hi - lo)


def integer_between(seed: int, label: str, lo: int, hi: int, *ids: Column | str) -> Column:
    """Uniform integer in [lo, hi], both ends included."""
    return (F.lit(lo) + F.floor(uniform(seed, label, *ids) * F.lit(hi - lo + 1))).cast("long")


def chance(seed: int, label: str, p: float, *ids: Column | str) -> Column:
    """True with probability ``p``."""
    return uniform(seed, label, *ids) < F.lit(p)


def pick_index(seed: int, label: str, n: int, *ids: Column | str) -> Column:
    """Uniform 1-based position in a list of ``n`` items (an int, as ``element_at`` needs)."""
    return integer_between(seed, label, 1, n, *ids).cast("int")


def pick(seed: int, label: str, values: Sequence, *ids: Column | str) -> Column:
    """One of ``values``, uniformly."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), pick_index(seed, label, len(values), *ids))


def pick_at(values: Sequence, index: Column) -> Column:
    """The item at a 1-based position, for drawing several linked attributes with one index."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)
