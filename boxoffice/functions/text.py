"""Text and money column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxoffice.functions.columns import as_col


def cast_contains(cast_list: Column | str, name: str) -> Column:
    """True when the cast list contains ``name`` as a case-sensitive substring; false for a NULL list."""
    return F.coalesce(as_col(cast_list).contains(name), F.lit(False))


def money_round_floor(amount: Column | str, minimum: float | None = None, precision: int = 8) -> Column:
    """Apply an optional minimum, then round half up to cents as decimal(precision, 2)."""
    value = as_col(amount)
    if minimum is not None:
        value = F.greatest(F.lit(float(minimum)), value)
    return F.round(value, 2).cast(f"decimal({precision},2)")
