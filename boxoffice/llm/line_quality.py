"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for it are measures of its own
characters and words and those of the lines before and after; one weight says
how much neighbouring lines agree. Forward and backward messages along a
document give each line's probability of being good, and the document's score
is their mean, weighted by line length.

Labels exist for documents only, so in training every line takes its
document's label. The model is fitted on a bounded sample of labelled
documents and applied to all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm import symbols

SAMPLE_DOCUMENTS = 6000
THRESHOLD = 0.3
OWN_FEATURES = 12


def _class(*characters: int) -> np.ndarray:
    table = np.zeros(256, np.float32)
    table[list(characters)] = 1
    return table


#: Byte classes whose share of a line is measured: capitals, small letters, digits, other characters, closing marks, exclamations, bars, symbols.
_CLASSES = [
    _class(*range(65, 91)),
    _class(*range(97, 123)),
    _class(*range(48, 58)),
    _class(*range(128, 256)),
    _class(*b".,;:?"),
    _class(*b"!"),
    _class(*b"|"),
    _class(*b"#$%&*+/<=>@\\^_`{}~"),
]


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line its measures and its length in bytes; and where each text's lines begin. An empty text is one empty line."""
    data, offsets = symbols.joined(texts)
    breaks = np.flatnonzero(data == 10)
    # A line ends at its line break or at its text's end.
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    first_lines = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    sizes = ends - starts
    scale = 1 / np.maximum(sizes, 1)
    features = np.zeros((len(starts), OWN_FEATURES), np.float32)
    for i, table in enumerate(_CLASSES):
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.float64)])
        features[:, i] = (sums[ends] - sums[starts]) * scale
    word_starts, word_ends, _ = symbols.word_bounds(data, offsets)
    words = symbols.word_hashes(data, word_starts, word_ends)
    again = np.zeros(len(words) + 1)
    again[1:-1] = words[1:] == words[:-1] if len(words) else 0
    repeats = np.concatenate([[0], np.cumsum(again[:-1])])
    low, high = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    counts = np.maximum(high - low, 1)
    features[:, 8] = (repeats[high] - repeats[low]) / counts
    features[:, 9] = np.minimum(sizes / counts, 30) / 10
    features[:, 10] = np.log1p(sizes) / 5
    features[:, 11] = high - low <= 2
    return features, sizes, first_lines


def with_neighbours(features: np.ndarray, first_lines: np.ndarray) -> np.ndarray:
    """Each line's measures with those of the line before and the line after; zeros where there is none."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[first_lines[:-1]] = 0
    after[first_lines[1:] - 1] = 0
    return np.concatenate([features, before, after], 1)


def _message(odds: np.ndarray, bond: float) -> np.ndarray:
    """What a line's log odds say about its neighbour's, for agreement of weight ``bond``."""
    return np.logaddexp(odds + bond, 0) - np.logaddexp(odds, bond)


def messages(own: np.ndarray, first_lines: np.ndarray, bond: float) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each line from itself and all before it, and from all after it. All documents advance together."""
    lengths = np.diff(first_lines)
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = first_lines[:-1][order], lengths[order]
    forward, backward = own.copy(), np.zeros_like(own)
    active = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=1) + 1), "right")
    for step in range(1, lengths.max(initial=1)):
        at = firsts[: active[step]] + step
        forward[at] += _message(forward[at - 1], bond)
    lasts = firsts + lengths - 1
    for step in range(1, lengths.max(initial=1)):
        at = lasts[: active[step]] - step
        backward[at] = _message(own[at + 1] + backward[at + 1], bond)
    return forward, backward


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


@dataclass
class LineModel:
    weights: np.ndarray
    bias: float
    bond: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The length-weighted mean of each text's line probabilities."""
        features, sizes, first_lines = line_features(texts)
        own = with_neighbours(features, first_lines) @ self.weights + self.bias
        forward, backward = messages(own, first_lines, self.bond)
        weight = sizes + 1.0
        return np.add.reduceat(_chance(forward + backward) * weight, first_lines[:-1]) / np.add.reduceat(weight, first_lines[:-1])


def fit(features: np.ndarray, first_lines: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1, penalty: float = 1e-4) -> LineModel:
    """Maximise the likelihood of the labels, each document counting the same, by Adam steps."""
    joint = with_neighbours(features, first_lines)
    mean, spread = joint.mean(0), joint.std(0) + 1e-3
    joint = (joint - mean) / spread
    lengths = np.diff(first_lines)
    target = np.repeat(labels.astype(float), lengths)
    share = np.repeat(1 / lengths, lengths) / len(labels)
    inner = np.ones(len(joint), bool)
    inner[first_lines[1:] - 1] = False
    pairs = np.flatnonzero(inner)
    values = np.zeros(joint.shape[1] + 2)
    drift, size = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        bond = values[-1]
        own = joint @ values[:-2] + values[-2]
        forward, backward = messages(own, first_lines, bond)
        miss = (target - _chance(forward + backward)) * share
        left, right = forward[pairs], own[pairs + 1] + backward[pairs + 1]
        same = _chance(bond + np.logaddexp(left + right, 0) - np.logaddexp(left, right))
        slope = np.concatenate([miss @ joint, [miss.sum(), ((1 - same) * share[pairs]).sum()]]) - penalty * values
        drift, size = 0.9 * drift + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        values = values + rate * (drift / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        values[-1] = np.clip(values[-1], 0, 3)
    weights = values[:-2] / spread
    return LineModel(weights, float(values[-2] - mean @ weights), float(values[-1]))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is set aside for tests: one in five, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LineModel:
    """Fit the model on at most ``sample`` labelled documents, drawn by hash from those not held out."""
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in symbols.text_slices(batches):
            features, _, first_lines = line_features(batch["text"])
            rows = [features[a:b].tobytes() for a, b in zip(first_lines, first_lines[1:])]
            yield pa.record_batch({"quality": batch["quality"].cast(pa.int32()), "lines": pa.array(rows, pa.binary())})

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("quality", "text")
    rows = texts.mapInArrow(measure, "quality int, lines binary").collect()  # bounded by the sample
    if not rows:
        return LineModel(np.zeros(3 * OWN_FEATURES), 0.0, 0.0)
    lines = [np.frombuffer(row["lines"], np.float32).reshape(-1, OWN_FEATURES) for row in rows]
    return fit(np.concatenate(lines), np.concatenate([[0], np.cumsum([len(x) for x in lines])]), np.array([row["quality"] for row in rows]))


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document, 0 to 1. A null text counts as empty; other columns are ignored."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in symbols.text_slices(batches, limit=1 << 20):
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": model.scores(batch["text"])})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that the model accepts, with all their columns; rows without ``doc_id`` and repeated rows are judged like any other."""
    model = train(docs, labels)

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(part["text"]) for part in symbols.text_slices(iter([batch]), limit=1 << 20)]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= threshold))

    return docs.mapInArrow(accept, docs.schema)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Each document's quality score, and whether its label was held out from training."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    scores = score_documents(docs, train(docs, spark.read.parquet(f"{source}/labels.parquet")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
