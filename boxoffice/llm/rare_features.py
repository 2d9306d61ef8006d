"""Document fingerprints from statistically improbable features.

1. Every window of 64 bytes has an entropy, from how often its bytes repeat in
   it. Windows of very low or very high entropy are common to many texts; how
   common each entropy is gives its rank.
2. A window is selected if it ranks rarest among its neighbours often enough.
3. The selected windows' hashes go into Bloom filters of 2048 bits, a new one
   whenever the last holds 160, so a fingerprint grows with its text.
4. Two fingerprints are compared filter by filter: the bits they share, less
   what two unrelated filters share by chance, against the most they could.

A text shorter than a window is one feature, all of it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm import symbols
from boxoffice.llm.exchange import buckets_for
from boxoffice.workspace import new_folder

WINDOW = 64
LEVELS = 256
POPULAR = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_EACH = 5
RANGE_BYTES = 4 << 20

_COUNTS = np.arange(WINDOW + 1)
#: What a byte that occurs so often in a window adds to its entropy, as an integer, so that sums are exact wherever a text stands.
_TERMS = np.concatenate([[0], np.rint(_COUNTS[1:] / WINDOW * np.log2(WINDOW / _COUNTS[1:]) * 2**32)]).astype(np.int64)


def window_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of each window of 64 bytes, as one of 256 levels.

    Sliding by one byte changes two counts only. How often the leaving byte
    occurs in the rest of its window, and the entering one in its own, comes
    from comparing the text with itself at every shift.
    """
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.uint8)
    ahead, behind = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for shift in range(1, WINDOW):
        same = (data[shift:] == data[:-shift]).view(np.uint8)
        ahead[:-shift] += same
        behind[shift:] += same
    leaving, entering = ahead[: n - 1], behind[WINDOW:]
    steps = _TERMS[leaving - 1] - _TERMS[leaving] + _TERMS[entering] - _TERMS[entering - 1]
    start = _TERMS[np.bincount(data[:WINDOW], minlength=256)].sum()
    entropy = start + np.concatenate([[0], np.cumsum(steps)])
    return np.clip(entropy * (LEVELS - 1) // int(np.log2(WINDOW) * 2**32), 0, LEVELS - 1).astype(np.uint8)


def selected(data: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Hashes of a text's selected windows, in order; those of repeated windows once."""
    if len(data) < WINDOW:
        return symbols.span_hashes(symbols.byte_codes(data), np.zeros(1, np.int64), np.array([len(data)]))
    order = ranks[window_levels(data)].astype(np.uint64) << np.uint64(32)
    wins = np.bincount(symbols.sliding_argmin(order, min(WINDOW, len(order))), minlength=len(order))
    hashes = symbols.rolling_hashes(symbols.byte_codes(data), WINDOW)
    chosen = hashes[wins >= min(POPULAR, wins.max())]
    return chosen[np.sort(np.unique(chosen, return_index=True)[1])]


def fingerprint(data: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The text's chain of Bloom filters, one row of bits each."""
    features = selected(data, ranks)
    bits = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), bool)
    filters = np.arange(len(features)) // FILTER_FEATURES
    for i in range(BITS_EACH):
        bits[filters, (features >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)] = True
    return bits


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """0 for no more common bits than chance gives, 1 if every filter of the shorter chain has its equal in the other."""
    if len(one) > len(two):
        one, two = two, one
    ours, theirs = one.sum(1), two.sum(1)
    common = one.astype(np.float32) @ two.T.astype(np.float32)
    chance = np.outer(ours, theirs) / FILTER_BITS
    most = np.minimum.outer(ours, theirs)
    near = np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1).max(1)
    return float(np.average(near, weights=ours))


def as_text(bits: np.ndarray) -> str:
    """The filters' bits in base 64."""
    return base64.b64encode(np.packbits(bits).tobytes()).decode()


def level_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level by how rare it is among all windows of all texts; the rarest is 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(LEVELS, np.int64)
        for batch in symbols.text_slices(batches):
            data, offsets = symbols.joined(batch["text"])
            levels = window_levels(data)
            totals += np.bincount(levels[symbols.inside(offsets, WINDOW, len(data))], minlength=LEVELS)
        yield pa.record_batch({"level": np.arange(LEVELS), "windows": totals})

    rows = docs.select("text").mapInArrow(count, "level long, windows long").groupBy("level").agg(F.sum("windows").alias("windows")).collect()  # 256 rows
    windows = np.zeros(LEVELS, np.int64)
    for row in rows:
        windows[row["level"]] = row["windows"]
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((np.arange(LEVELS), windows))] = np.arange(LEVELS)
    return ranks


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document. A null text counts as empty; other columns are ignored."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ranks = level_ranks(texts)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in symbols.text_slices(batches):
            data, offsets = symbols.joined(batch["text"])
            prints = [as_text(fingerprint(data[a:b], ranks)) for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": prints})

    return texts.mapInArrow(digest, "doc_id long, fingerprint string")


RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
EDGES = "part long, edge string, text string"


def _compared(doc: int | None, text: str, bits: np.ndarray, following: str, next_bits: np.ndarray, ranks: np.ndarray) -> tuple:
    replaced = len(text) // 3
    edited = (text[: len(text) - replaced] + following[:replaced]).encode()
    edited_bits = fingerprint(np.frombuffer(edited, np.uint8), ranks)
    return doc, len(text), hashlib.sha256(edited).hexdigest(), as_text(bits), as_text(edited_bits), likeness(bits, edited_bits), likeness(bits, next_bits)


def _bits(text: str, ranks: np.ndarray) -> np.ndarray:
    return fingerprint(np.frombuffer(text.encode(), np.uint8), ranks)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it, whose last third comes from the next document.

    The next document has the next smaller ``doc_id``; after the smallest comes
    the largest. Its first characters, as many as are replaced or all it has,
    take the place of the last third. Also returns how alike the fingerprints
    of the text, of its edited form and of the next document are. A null text
    counts as empty; rows without ``doc_id`` come last; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ranks = level_ranks(texts)
    schema = f"{RESULT}, {EDGES}"
    names = [field.split()[0] for field in schema.split(", ")]

    def rows_out(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64(), pa.int64(), pa.string(), pa.string()]
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

    def within_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), None
        for batch in symbols.text_slices(batches):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                bits = _bits(text, ranks)
                if held:
                    rows.append((*_compared(*held, text, bits, ranks), None, None, None))
                else:
                    rows.append((doc, *[None] * 6, part, "first", text))
                held = doc, text, bits
            if rows:
                yield rows_out(rows)
        if held:
            yield rows_out([(held[0], *[None] * 6, part, "last", held[1])])

    def across_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                result = _compared(row["doc_id"], row["text"], _bits(row["text"], ranks), row["following"], _bits(row["following"], ranks), ranks)
                yield rows_out([(*result, None, None, None)])

    folder = new_folder(spark, "fingerprints")
    ordered = texts.repartitionByRange(buckets_for(texts, RANGE_BYTES), F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id"))
    ordered.mapInArrow(within_range, schema).write.parquet(folder)
    found = spark.read.schema(schema).parquet(folder)
    # The text after a range's last one is the first of the next range that has any.
    parts = sorted(row["part"] for row in found.where("edge = 'first'").select("part").collect())  # one number a range
    after = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part long, next_part long")
    firsts = found.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    lasts = found.where("edge = 'last'").select("doc_id", "text", "part").join(after, "part").join(firsts, "next_part").select("doc_id", "text", "following")
    return found.where("edge is null").union(lasts.mapInArrow(across_ranges, schema)).drop("part", "edge", "text")


def fingerprint_likeness(spark: SparkSession, source: str) -> DataFrame:
    """How each document's fingerprint compares with that of its edited form and of the next document."""
    return compare_with_edits(spark.read.parquet(f"{source}/documents.parquet"))
