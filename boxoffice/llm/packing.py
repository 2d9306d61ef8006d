"""Packing of documents into training sequences by non-negative least squares.

Each document is cut into whole windows and one shorter rest. The rests are
packed by their histogram alone, which has fewer bins than a window has
tokens, whatever the size of the corpus:

1. enumerate shallow combinations (two or three lengths) that fill a window;
2. solve how often to repeat each so that together they use up the histogram,
   as a non-negative least squares problem;
3. round the counts down to what the histogram holds, and pack the residual
   greedily, the longest rest first, into the fullest sequence with room.

The outcome is a short table of sequence shapes. Every rest gets a number
within its length, and reads its sequence and offset off that table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.llm import symbols
from boxoffice.llm.encoding import encoder, tokenizer_file
from boxoffice.workspace import new_folder

WINDOW = 1024
END_ID = 0
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _cut(path: str, window: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in symbols.text_slices(batches):
            ids, offsets = encoder(path).encode(batch.column("text"))
            docs = batch.column("doc_id").to_pylist()
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            rows = []
            for doc, start, stop in zip(docs, (offsets[:-1] + np.arange(len(docs))).tolist(), (offsets[1:] + np.arange(1, len(docs) + 1)).tolist()):
                for at in range(start, stop, window):
                    piece = ids[at : min(at + window, stop)]
                    rows.append((doc, at - start, len(piece), zlib.crc32(piece), stop - start))
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows)], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return cut


def combinations(counts: np.ndarray, window: int, most: int = 6) -> np.ndarray:
    """Pairs and triples of present lengths that add up to exactly ``window``; a pair has 0 as its third.

    For each longest part, the ``most`` triples whose middle parts are most
    frequent are listed, which keeps the problem small.
    """
    found = []
    for longest in np.flatnonzero(counts).tolist():
        rest = window - longest
        if 0 < rest <= longest and counts[rest]:
            found.append((longest, rest, 0))
        middle = np.arange((rest + 1) // 2, min(longest, rest - 1) + 1)
        middle = middle[(counts[middle] > 0) & (counts[rest - middle] > 0)] if len(middle) else middle
        best = np.argsort(-np.minimum(counts[middle], counts[rest - middle]), kind="stable")[:most]
        found += [(longest, m, rest - m) for m in middle[best].tolist()]
    return np.array(found, np.int64).reshape(-1, 3)


def repeat_counts(shapes: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative repeats x that minimise |A x - counts|, A holding how often each shape uses each length.

    Projected gradient steps with momentum; the step is the inverse of a bound
    on the largest eigenvalue, from the row and column sums of A.
    """
    def used(x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(counts))
        for part in shapes.T:
            total += np.bincount(part, x, len(counts))
        total[0] = 0
        return total

    bound = 3 * max(used(np.ones(len(shapes))).max(initial=1), 1)
    x = ahead = np.zeros(len(shapes))
    for k in range(rounds):
        miss = used(ahead) - counts
        miss[0] = 0
        new = np.maximum(ahead - miss[shapes].sum(1) / bound, 0)
        x, ahead = new, new + k / (k + 3) * (new - x)
    return x


def plan_sequences(counts: np.ndarray, window: int = WINDOW) -> list[tuple[int, tuple[int, ...]]]:
    """How often to use each shape (a tuple of lengths of at most ``window`` in all), so that all rests are packed."""
    left = counts.astype(np.int64).copy()
    left[0] = 0
    plan = []
    shapes = combinations(left, window)
    if len(shapes):
        wanted = repeat_counts(shapes, left.astype(float))
        for i in np.argsort(-wanted, kind="stable").tolist():
            parts = [p for p in shapes[i].tolist() if p]
            fits = min(int(left[p]) // parts.count(p) for p in parts)
            if times := min(int(wanted[i] + 0.5), fits):
                plan.append((times, tuple(parts)))
                for p in parts:
                    left[p] -= times
    return plan + _greedy(left, window)


def _greedy(left: np.ndarray, window: int) -> list[tuple[int, tuple[int, ...]]]:
    """Fill one sequence at a time with the longest rests that still fit, and repeat it while they last."""
    plan = []
    while left.any():
        room, parts = window, []
        used = np.zeros_like(left)
        while room and len(fitting := np.flatnonzero(left[: room + 1] > used[: room + 1])):
            parts.append(int(fitting[-1]))
            used[fitting[-1]] += 1
            room -= parts[-1]
        times = int((left[used > 0] // used[used > 0]).min())
        plan.append((times, tuple(parts)))
        left -= times * used
    return plan


def shape_table(plan: list[tuple[int, tuple[int, ...]]]) -> pd.DataFrame:
    """For each length, which of its rests go to which sequences and offsets.

    Rests ``first`` to ``last`` of a length go, in turn, to sequence
    ``sequence + number - first`` at ``offset``.
    """
    rows, given, sequence = [], {}, 0
    for times, parts in plan:
        offset = 0
        for length in parts:
            first = given.get(length, 0)
            rows.append((length, first, first + times - 1, sequence, offset))
            given[length] = first + times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "last", "sequence", "offset"]).astype("int64")


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Place every document's ids, closed by ``end_id``, in sequences of at most ``window`` ids.

    Returns one row for each piece: ``doc_id``, ``start`` and ``length`` within
    the document, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset``. A null or empty text is one ``end_id``. Other columns are
    ignored; a repeated ``doc_id`` is packed as often as it occurs. The pieces
    are written to the shared checkpoint folder, so that the texts are
    tokenised once.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "pieces")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts.mapInArrow(_cut(tokenizer, window, end_id), PIECES).write.parquet(folder)
    pieces = spark.read.schema(PIECES).parquet(folder)
    whole = F.col("length") == window
    # Number the pieces of each length without gaps: parts first, then within each part.
    parts = pieces.withColumn("part", F.when(whole, F.pmod(F.xxhash64("doc_id"), F.lit(1 << 16))).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 10))))
    sizes = parts.groupBy("length", "part").count()
    ahead = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.withColumn("before", F.coalesce(F.sum("count").over(ahead), F.lit(0))).drop("count")
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start")
    numbered = parts.withColumn("number", F.row_number().over(within) - 1).join(firsts, ["length", "part"]).withColumn("number", F.col("number") + F.col("before"))

    counts = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row for each length up to the window
        counts[row["length"]] = row["count"]
    wholes, counts[window] = int(counts[window]), 0
    places = spark.createDataFrame(shape_table(plan_sequences(counts, window)), "length long, first long, last long, sequence long, offset long")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    full = numbered.where(whole).select(*columns, F.col("number").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    fits = (numbered["length"] == places["length"]) & numbered["number"].between(places["first"], places["last"])
    rests = numbered.where(~whole).join(F.broadcast(places), fits).select(
        *(numbered[c] for c in columns), (places["sequence"] + numbered["number"] - places["first"] + wholes).alias("sequence_id"), places["offset"]
    )
    return full.unionByName(rests)


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 ids, with a checksum of its ids."""
    return pack_documents(spark.read.parquet(f"{source}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
