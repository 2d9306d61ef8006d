"""Repeated windows around anchors that are too frequent for one task.

All segments of an anchor usually meet in one task. Where an anchor stands in
very many places, as in a text or passage with very many copies, that task
would grow with the corpus. For these anchors

1. equal segments are counted once, with their smallest ``doc_id``;
2. the distinct segments are split into windows, and equal windows summed up;
3. the windows that recur are joined back to the segments and their places.

Sums are partly worked out before each exchange and joins can split a frequent
key, so no task has to hold all places of an anchor, a segment or a window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm import symbols
from boxoffice.llm.exchange import PACKED, estimated_bytes, joined_ranges, packed_ranges
from boxoffice.workspace import new_folder

#: An anchor with more places than this is crowded.
MOST_PLACES = 200_000
#: Crowded anchors are found in a sample of this size or share. One that it misses is treated like any other.
SAMPLE_BYTES = 8 << 20
SAMPLE_SHARE = 1 / 2000

#: From texts end to end: a code for each symbol, its first byte and the byte after it, and each text's first symbol.
Reader = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words as symbols."""
    starts, ends, first_words = symbols.word_bounds(data, offsets)
    return symbols.word_hashes(data, starts, ends), starts, ends, first_words


def read_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes as symbols."""
    places = np.arange(len(data))
    return symbols.byte_codes(data), places, places + 1, offsets


def crowded_anchors(texts: DataFrame, width: int, gram: int, read: Reader) -> np.ndarray:
    """The hashes of anchors that stand in more than ``MOST_PLACES`` places, by a sample of the texts."""
    share = min(1.0, max(SAMPLE_SHARE, SAMPLE_BYTES / max(estimated_bytes(texts), 1)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in symbols.text_slices(batches):
            codes, _, _, firsts = read(*symbols.joined(batch.column("text")))
            anchors, places = np.unique(symbols.anchored_segments(codes, firsts, width, gram)[3], return_counts=True)
            yield pa.record_batch({"anchor": anchors.view(np.int64), "places": places})

    counted = texts.sample(share, seed=1).mapInArrow(count, "anchor long, places long").groupBy("anchor").agg(F.sum("places").alias("places"))
    found = counted.where(F.col("places") > MOST_PLACES * share).select("anchor").collect()  # few, as each has many places
    return np.array([row["anchor"] for row in found], np.int64).view(np.uint64)


def _segments(width: int, gram: int, read: Reader, crowded: np.ndarray):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in symbols.text_slices(batches):
            data, offsets = symbols.joined(batch.column("text"))
            codes, starts, ends, firsts = read(data, offsets)
            begin, length, _, hashes = symbols.anchored_segments(codes, firsts, width, gram)
            kept = np.isin(hashes, crowded)
            begin, length = begin[kept], length[kept]
            if not len(begin):
                continue
            owner = np.searchsorted(firsts, begin, "right") - 1
            low, high = starts[begin], ends[begin + length - 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(batch.column("doc_id").to_numpy(zero_copy_only=False)[owner]),
                    "at": pa.array(begin - firsts[owner]),
                    "segment": pa.array(symbols.span_hashes(codes, begin, begin + length).view(np.int64)),
                    "content": symbols.binary_array(data[symbols.ragged(low, high - low)], high - low),
                }
            )

    return cut


def _windows(width: int, read: Reader):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, _, _, firsts = read(*symbols.joined(batch.column("content").cast(pa.large_binary())))
            windows = np.flatnonzero(symbols.inside(firsts, width, len(codes)))
            rows = np.searchsorted(firsts, windows, "right") - 1
            held = {name: batch.column(name).to_numpy()[rows] for name in ("segment", "least", "copies")}
            yield pa.record_batch(held | {"ahead": windows - firsts[rows], "window": symbols.rolling_hashes(codes, width)[windows].view(np.int64)})

    return split


def crowded_ranges(texts: DataFrame, width: int, gram: int, read: Reader, crowded: np.ndarray, buckets: int, keep_first: bool) -> DataFrame:
    """The ranges of repeated windows around the crowded anchors, packed for :func:`~boxoffice.llm.exchange.edit_texts`.

    With ``keep_first``, the document with the smallest id keeps its windows.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column("windows")).to_numpy(zero_copy_only=False))
            windows = batch.column("windows").flatten()
            docs, starts = batch.column("doc_id").to_numpy()[rows], batch.column("at").to_numpy()[rows] + windows.field("ahead").to_numpy()
            found = np.stack([docs, starts, starts + width])
            if keep_first:
                found = found[:, docs > windows.field("least").to_numpy()]
            if found.size:
                yield from packed_ranges(*joined_ranges(found), buckets).to_batches()

    spark = texts.sparkSession
    folder = new_folder(spark, "crowds")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        """The frame by way of a file: Spark splits a frequent key only in joins of unaggregated sides."""
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    places = texts.mapInArrow(_segments(width, gram, read, crowded), "doc_id long, at long, segment long, content binary")
    segments = kept(places.groupBy("segment", "content").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")), "segments")
    windows = segments.mapInArrow(_windows(width, read), "segment long, least long, copies long, ahead long, window long")
    recurring = kept(windows.groupBy("window").agg(F.min("least").alias("least"), F.sum("copies").alias("copies")).where("copies > 1").select("window", "least"), "recurring")
    held = windows.select("segment", "ahead", "window").join(recurring, "window")
    held = kept(held.groupBy("segment").agg(F.collect_set(F.struct("ahead", "least")).alias("windows")), "held")
    return places.select("doc_id", "at", "segment").join(held, "segment").select("doc_id", "at", "windows").mapInArrow(locate, PACKED)
