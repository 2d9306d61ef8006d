"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

The search follows LEMP. Rows lie in buckets of similar length, and each
bucket holds its rows sorted by every coordinate of their directions. What an
anchor still looks for sets a least score; with the longest row of a bucket
that is a least cosine, and it confines each coordinate of a row's direction
to a range around the anchor's own. The ranges of the anchor's largest
coordinates, its focus, are read from the sorted lists, and the rows in all
of them are scored exactly.

Anchors and rows meet in blocks: each task compares one block of anchors with
one block of rows and returns its best few for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_IN_BLOCK = 65_536
LEAST_BLOCKS = 12
ANCHORS_IN_BLOCK = 4096
ROWS_IN_BUCKET = 1024
FOCUS = 3

POSITIVES, NEGATIVES = 5, 10
LEAST_PERCENT, MOST_PERCENT = 30, 90

_EXACT = 2**53


class LengthBuckets:
    """Rows in buckets from the longest to the shortest, with the coordinates of their directions sorted."""

    def __init__(self, vectors: np.ndarray, size: int = ROWS_IN_BUCKET):
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        self.buckets = []
        for at in range(0, len(order), size):
            rows = order[at : at + size]
            directions = vectors[rows].astype(np.float64) / np.maximum(lengths[rows], 1e-300)[:, None]
            by_value = np.argsort(directions, axis=0)
            self.buckets.append((float(lengths[rows[0]]), rows, vectors[rows], by_value.T.copy(), np.take_along_axis(directions, by_value, 0).T.copy()))

    def scores(self, anchor: np.ndarray, least: Iterator[float]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each bucket, rows with their scores; among them all that reach the next value of ``least``."""
        length = float(np.sqrt((anchor.astype(np.float64) ** 2).sum()))
        direction = anchor.astype(np.float64) / max(length, 1e-300)
        focus = np.argsort(-np.abs(direction))[:FOCUS].tolist()
        for longest, rows, vectors, by_value, values in self.buckets:
            wanted = next(least)
            if wanted > length * longest * (1 + 1e-9):
                continue
            if wanted <= 0:
                yield rows, vectors @ anchor
                continue
            angle = np.arccos(min(1.0, wanted / (length * longest)))
            held = np.zeros(len(rows), np.int8)
            for axis in focus:
                own = np.arccos(np.clip(direction[axis], -1, 1))
                low, high = np.cos(min(np.pi, own + angle)) - 1e-7, np.cos(max(0.0, own - angle)) + 1e-7
                held[by_value[axis][np.searchsorted(values[axis], low) : np.searchsorted(values[axis], high, "right")]] += 1
            found = np.flatnonzero(held == len(focus))
            if len(found):
                yield rows[found], vectors[found] @ anchor


class Best:
    """The first ``size`` of all (score, id) pairs seen, by falling score, then id."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(self.scores) == self.size:
            near = scores >= self.scores[-1]
            scores, ids = scores[near], ids[near]
        if len(scores):
            scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
            first = np.lexsort((ids, -scores))[: self.size]
            self.scores, self.ids = scores[first], ids[first]

    def least(self) -> float:
        """The score that a further pair must reach."""
        return self.scores[-1] if len(self.scores) == self.size else -np.inf


def usable_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole steps of ``1 / scale``, rounded down.

    Rows without ``vec_id``, label or vector, or with a component that is null
    or not finite, are left out. Of rows that share ``vec_id``, the first by
    label, then vector, counts.
    """
    known = F.expr("vec_id is not null and label is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    steps = F.expr(f"transform(embedding, x -> cast(floor(cast(x as double) * {scale}) as long))").alias("vector")
    rows = vectors.where(known).select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("int").alias("label"), steps).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    lists = pa.concat_arrays([pa.array([], column.type), *column.chunks])
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    found = np.zeros((len(lists), width), np.int64)
    found[np.repeat(np.arange(len(lists)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return found


def _both(rows: pa.Table, anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of rows and anchors, as floating point where all scores are exact in it."""
    width = max([0, *(int(size) for table in (rows, anchors) for chunk in table["vector"].chunks for size in np.diff(chunk.offsets.to_numpy()))])
    ours, theirs = _matrix(rows["vector"], width), _matrix(anchors["vector"], width)
    bound = float(np.abs(ours).max(initial=0)) * float(np.abs(theirs).max(initial=0)) * width
    if bound >= 2**63:
        raise OverflowError("scores don't fit 64 bits; use a smaller scale")
    return (ours.astype(np.float64), theirs.astype(np.float64)) if bound < _EXACT else (ours, theirs)


def _in_blocks(rows: DataFrame, anchors: DataFrame, row_blocks: int, anchor_blocks: int, compare, schema: str) -> DataFrame:
    """Bring every block of anchors to every block of rows, and apply ``compare`` to each pair of blocks."""
    own, other = F.expr(f"pmod(xxhash64(vec_id), {row_blocks})"), F.expr(f"pmod(xxhash64(vec_id), {anchor_blocks})")
    all_of = lambda blocks: F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))
    placed = rows.select("*", own.alias("rows_block")).select("*", all_of(anchor_blocks).alias("anchors_block"))
    named_anew = [F.col(name).alias(name) for name in anchors.columns]  # both sides may come from the same table
    asking = anchors.select(*named_anew, other.alias("anchors_block")).select("*", all_of(row_blocks).alias("rows_block"))
    keys = ["rows_block", "anchors_block"]
    return placed.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(compare, schema)


def _nearest_of_label(count: int):
    """Compare blocks: for each anchor the best rows of its own label, without itself."""

    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        vectors, asking = _both(rows, anchors)
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        buckets, found = LengthBuckets(vectors), []
        for anchor, label, vector in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), asking):
            best = Best(count)
            for near, scores in buckets.scores(vector, iter(best.least, None)):
                alike = (labels[near] == label) & (ids[near] != anchor)
                best.add(scores[alike], ids[near[alike]])
            found.append((np.full(len(best.ids), anchor), best.ids, best.scores))
        return _columns(found, "anchor_id", "positive_id", "positive_score")

    return compare


def _nearest_of_others(count: int, least_percent: int, most_percent: int):
    """Compare blocks: for each anchor and positive the best rows of other labels within the range of scores."""

    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        vectors, asking = _both(rows, anchors)
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        buckets, found = LengthBuckets(vectors), []
        for anchor, label, positives, vector in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), anchors["positives"].to_pylist(), asking):
            wanted = [(x["positive_id"], x["positive_score"], Best(count)) for x in positives if x["positive_score"] >= 0]
            if not wanted:
                continue
            still = lambda: min(max(best.least(), score * least_percent / 100) for _, score, best in wanted)
            for near, scores in buckets.scores(vector, iter(still, None)):
                other = labels[near] != label
                scores, others = scores[other], ids[near[other]]
                for _, score, best in wanted:
                    fits = (100 * scores >= least_percent * score) & (100 * scores <= most_percent * score)
                    best.add(scores[fits], others[fits])
            found += [(np.full(len(best.ids), anchor), np.full(len(best.ids), positive), np.full(len(best.ids), score), best.ids, best.scores) for positive, score, best in wanted]
        return _columns(found, "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")

    return compare


def _columns(found: list[tuple[np.ndarray, ...]], *names: str) -> pa.Table:
    columns = [np.concatenate(column).astype(np.int64) for column in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = POSITIVES, negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT,
) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels in a range below the positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; see
    :func:`usable_rows` for what counts. ``is_anchor`` picks the anchors, by
    ``vec_id`` or ``label``. A score is the inner product of two vectors in
    whole steps, so ties are exact and go to the smaller ``vec_id``; a shorter
    vector ends in zeros. An anchor's positives are the ``positives`` best
    other rows of its label. A negative scores ``least_percent`` to
    ``most_percent`` of the positive. ``rank`` counts from 1. No anchors, no
    rows or only one label give an empty result.
    """
    rows = usable_rows(vectors, scale)
    row_blocks = max(LEAST_BLOCKS, -(-vectors.count() // ROWS_IN_BLOCK))
    anchors = rows.where(is_anchor)
    anchor_blocks = max(1, -(-vectors.where(is_anchor).count() // ANCHORS_IN_BLOCK))
    first = lambda keys, score, by: F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(score).desc(), by))

    near = _in_blocks(rows, anchors, row_blocks, anchor_blocks, _nearest_of_label(positives), "anchor_id long, positive_id long, positive_score long")
    near = near.withColumn("place", first(["anchor_id"], "positive_score", "positive_id")).where(F.col("place") <= positives)
    asking = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = anchors.join(asking.withColumnRenamed("anchor_id", "vec_id"), "vec_id")

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _in_blocks(rows, asking, row_blocks, anchor_blocks, _nearest_of_others(negatives, least_percent, most_percent), schema)
    ranked = found.withColumn("rank", first(["anchor_id", "positive_id"], "negative_score", "negative_id")).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
