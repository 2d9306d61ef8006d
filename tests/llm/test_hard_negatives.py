"""Hard negatives against a search of all rows, on random vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxoffice.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain_search(rows, every, positives=5, negatives=10):
    """All scores of each anchor, sorted."""
    usable = {}
    for vec_id, vector, label in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = label, [math.floor(256 * float(np.float32(x))) for x in vector]
            usable[vec_id] = min(row, usable.get(vec_id, row))
    found = []
    for anchor in (x for x in usable if x % every == 0):
        label, vector = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), vec_id) for vec_id, (_, other) in usable.items())
        for score, positive in [x for x in scored if x[1] != anchor and usable[x[1]][0] == label][:positives]:
            near = [x for x in scored if usable[x[1]][0] != label and -30 * score <= -100 * x[0] <= -90 * score][:negatives]
            found += [(anchor, positive, rank + 1, vec_id, -score, -other) for rank, (other, vec_id) in enumerate(near)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 8))
    found = [(i, (centres[i % 6] * draw.choice([0.2, 1, 3]) + draw.normal(size=8) * 0.4).tolist(), int(draw.integers(0, 4))) for i in range(700)]
    found += [(i, found[5][1], i % 3) for i in range(700, 900)]  # many equal vectors: ties
    found += [(901, None, 1), (902, found[0][1], None), (903, [math.nan] * 8, 1), (904, [math.inf] * 8, 1), (905, [None] * 8, 1), (None, found[0][1], 1)]
    return found + [(910, [0.0] * 8, 1), (920, [0.5] * 3, 2), (930, [], 0), (20, found[3][1], 3), (40, found[40][1], found[40][2])]


@pytest.mark.parametrize("bucket", [H.ROWS_IN_BUCKET, 7])
def test_equals_search_of_all_rows(spark, monkeypatch, rows, bucket):
    monkeypatch.setattr(H.LengthBuckets.__init__, "__defaults__", (bucket,))
    vectors = spark.createDataFrame([(*row, "other") for row in rows], SCHEMA).repartition(3)
    found = sorted(tuple(row) for row in H.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect())
    assert found == plain_search(rows, 10)


def test_buckets_leave_rows_out_but_no_match():
    draw = np.random.default_rng(2)
    vectors = np.floor(draw.normal(size=(3000, 6)) * 100)
    buckets, scored = H.LengthBuckets(vectors, 300), 0
    for anchor in vectors[:40]:
        exact = vectors @ anchor
        least = np.sort(exact)[-10]
        near = [rows for rows, _ in buckets.scores(anchor, iter(lambda: least, None))]
        scored += sum(map(len, near))
        assert set(np.flatnonzero(exact >= least)) <= set(np.concatenate(near))
    assert scored < 0.2 * 40 * 3000


def test_large_components_stay_exact_or_raise():
    wide = H.pa.table({"vector": [[2**30, 1], [3, 5]]})
    ours, theirs = H._both(wide, wide)
    assert (ours @ theirs[0]).tolist() == [2**60 + 1, 3 * 2**30 + 5]
    with pytest.raises(OverflowError):
        H._both(H.pa.table({"vector": [[2**40]]}), H.pa.table({"vector": [[2**40]]}))


def test_no_anchor_and_empty_table(spark, rows):
    vectors = spark.createDataFrame([(*row, "other") for row in rows], SCHEMA)
    assert H.hard_negatives(vectors, F.col("vec_id") < 0).collect() == []
    assert H.hard_negatives(vectors.limit(0), F.col("vec_id") >= 0).collect() == []
