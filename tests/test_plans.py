"""Physical plan shapes that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from boxoffice.plans import approximate, integrity
from boxoffice.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_foreign_keys_are_checked_after_reducing_to_distinct_keys(spark, sf001):
    plan = _plan(integrity.check_foreign_keys(spark, sf001))
    join = plan.index("LeftOuter")
    assert "HashAggregate" in plan[join:]


def test_sketches_are_built_before_the_shuffle_to_many_showings(spark, sf001):
    wh = Warehouse.open(spark, sf001, broadcast_max_bytes=0)
    for plan in (_plan(approximate.approx_city_browser_transactions(spark, wh)), _plan(approximate.approx_price_quantiles_by_city(spark, wh))):
        assert re.search(r"(partial_)?(hll|kll)_sketch_agg", plan[plan.index("[showing_key"):])
