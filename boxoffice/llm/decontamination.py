"""Finding benchmark items inside documents by greedy string tiling.

Reordered or partly quoted passages escape a search for whole items. Tiling
covers each item with pieces that the document holds, whatever their order:

1. join documents and items on seeds, the hashes of ``least`` consecutive words;
2. per document and item, find the longest common runs of words by running
   Karp-Rabin hashes, mark them on both sides as tiles, and repeat with ever
   shorter runs down to ``least`` words; marked words are never used again;
3. an item counts as leaked if its tiles cover at least ``coverage`` of its words.

Words are compared in lower case and without punctuation around them.

Documents are read once for their seeds, whatever the size of the benchmark. A
bitmap of bounded size tells which seeds may be an item's; only the words
around these leave the task, as no others can be part of a tile. The join
counts the seeds that a text and an item share, and only pairs with enough of
them for ``coverage`` are tiled. Equal texts are searched once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm import symbols
from boxoffice.workspace import new_folder

LEAST_WORDS = 4
COVERAGE = 0.6
#: The bitmap takes 64 bits for each seed, up to this many in all (16 MB). A fuller one only lets more words through.
MOST_BITS = 1 << 27
_ITEMS = "item string, item_codes binary, width int, seeds array<long>"
_RUNS = "doc_id long, digest string, codes binary, seeds array<long>"
_TILED = "digest string, item string, coverage double, tiles int, matched_words int, item_words int"

#: ASCII letters, digits and all bytes of other characters make up words; the rest separates them.
_SEPARATOR = np.ones(256, bool)
_SEPARATOR[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def normal_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and where each text's words begin."""
    data, offsets = symbols.joined(texts)
    data = np.where(_SEPARATOR[data], np.uint8(32), symbols.LOWER[data])
    starts, ends, first_words = symbols.word_bounds(data, offsets)
    return symbols.word_hashes(data, starts, ends), first_words


def tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiling: start in the item, start in the text and length of each tile, longest first."""
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    found, length = [], _longest(item, text, free_item, free_text, least, len(item))
    while length >= least:
        for a, b in _matches(item, text, free_item, free_text, length):
            if free_item[a : a + length].all() and free_text[b : b + length].all():
                free_item[a : a + length] = free_text[b : b + length] = False
                found.append((a, b, length))
        length = _longest(item, text, free_item, free_text, least, length)
    return found


def _free_runs(codes: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the runs of ``length`` words that are still free."""
    if len(codes) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    taken = np.concatenate([[0], np.cumsum(~free)])
    starts = np.flatnonzero(taken[length:] == taken[:-length])
    return symbols.rolling_hashes(codes, length)[starts], starts


def _matches(item: np.ndarray, text: np.ndarray, free_item: np.ndarray, free_text: np.ndarray, length: int) -> list[tuple[int, int]]:
    ours, places = _free_runs(item, free_item, length)
    theirs, spots = _free_runs(text, free_text, length)
    common = np.isin(theirs, ours)
    by_hash = defaultdict(list)
    for value, spot in zip(theirs[common].tolist(), spots[common].tolist()):
        by_hash[value].append(spot)
    return [(a, b) for value, a in zip(ours.tolist(), places.tolist()) for b in by_hash.get(value, ())]


def _longest(item: np.ndarray, text: np.ndarray, free_item: np.ndarray, free_text: np.ndarray, least: int, most: int) -> int:
    """The length of the longest common free run, if it has at least ``least`` words; else 0. A run's parts are common too, so halving finds it."""
    low, high = least - 1, min(most, len(text))
    while low < high:
        middle = (low + high + 1) // 2
        if np.isin(_free_runs(item, free_item, middle)[0], _free_runs(text, free_text, middle)[0]).any():
            low = middle
        else:
            high = middle - 1
    return low if low >= least else 0


def _numbers(codes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Word hashes as one binary value for each text."""
    return symbols.binary_array(codes.view(np.uint8), 8 * lengths)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values.view(np.int64)))


def _item_seeds(least: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in symbols.text_slices(batches):
            codes, first_words = normal_words(batch["text"])
            lengths = np.diff(first_words)
            for width in range(1, least + 1):
                rows = np.flatnonzero(lengths >= width if width == least else lengths == width)
                if len(rows):
                    words, seeds = lengths[rows], lengths[rows] - width + 1
                    found = symbols.rolling_hashes(codes, width)[symbols.ragged(first_words[rows], seeds)]
                    own = codes[symbols.ragged(first_words[rows], words)]
                    yield pa.record_batch([batch["item"].take(pa.array(rows)), _numbers(own, words), pa.array(np.full(len(rows), width, np.int32)), _lists(found, seeds)], names=["item", "item_codes", "width", "seeds"])

    return cut


def _places(seeds: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A seed's two places in a bitmap of ``bits`` bits, a power of two."""
    return seeds & np.uint64(bits - 1), (seeds >> np.uint64(32)) & np.uint64(bits - 1)


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """The places of all seeds, eight to a byte; at most ``MOST_BITS``."""
    bits = min(max(1 << (64 * seeds.count()).bit_length(), 1 << 15), MOST_BITS)
    low, high = (F.shiftrightunsigned("seed", shift).bitwiseAND(F.lit(bits - 1)) + 1 for shift in (0, 32))
    places = seeds.select(F.explode(F.array(low, high)).alias("place"))
    parts = places.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("held"))
    found = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for row in parts.toLocalIterator():
        found[row["part"] - 1] = np.frombuffer(row["held"], np.uint8)
    return found.ravel()


def _shared_runs(widths: list[int], bitmap: np.ndarray):
    """Per text, its seeds that may be an item's, and the runs of words they cover, each after a zero."""

    def held(seeds: np.ndarray) -> np.ndarray:
        one, two = ((bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 for at in _places(seeds, 8 * len(bitmap)))
        return (one & two).astype(bool)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in symbols.text_slices(batches):
            codes, first_words = normal_words(batch["text"])
            found = [np.zeros((3, 0), np.int64)]
            for width in widths:
                seeds = symbols.rolling_hashes(codes, width)
                at = np.flatnonzero(held(seeds) & symbols.inside(first_words, width, len(codes)))
                found.append(np.stack([at, at + width, seeds[at].view(np.int64)]))
            starts, stops, seeds = np.concatenate(found, 1)
            if not len(starts):
                continue
            words = np.flatnonzero(symbols.covered(starts, stops, len(codes)))
            owners = np.searchsorted(first_words, words, "right") - 1
            opens = np.flatnonzero((np.diff(words, prepend=-2) != 1) | (np.diff(owners, prepend=-1) != 0))
            rows, sizes = np.unique(np.insert(owners, opens, owners[opens]), return_counts=True)
            own = np.unique(np.stack([np.searchsorted(first_words, starts, "right") - 1, seeds]), axis=1)
            taken = pa.array(rows)
            runs = np.insert(codes[words], opens, np.uint64(0))
            yield pa.record_batch([batch["doc_id"].take(taken), batch["digest"].take(taken), _numbers(runs, sizes), _lists(own[1], np.unique(own[0], return_counts=True)[1])], names=["doc_id", "digest", "codes", "seeds"])

    return cut


def _tiled(coverage: float):
    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for digest, item, text, words, width in zip(*(batch[name] for name in ("digest", "item", "codes", "item_codes", "width"))):
                text, words = (np.frombuffer(x.as_buffer(), np.uint64) for x in (text, words))
                rows += _scored(digest.as_py(), item.as_py(), words, text, width.as_py(), coverage)
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.string(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.int32())
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["digest", "item", "coverage", "tiles", "matched_words", "item_words"])

    return tile


def _scored(digest: str, item: str, words: np.ndarray, text: np.ndarray, least: int, coverage: float) -> list[tuple]:
    """The pair's row if enough of the item is covered; words that the text lacks cannot be, which settles most pairs at once."""
    if np.isin(words, text).mean() < coverage:
        return []
    found = tiles(words, text, least)
    matched = sum(length for *_, length in found)
    return [(digest, item, matched / len(words), len(found), matched, len(words))] if matched >= coverage * len(words) else []


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("string"), 256)


def _leaks(texts: DataFrame, benchmark: DataFrame, least: int, coverage: float) -> tuple[DataFrame, DataFrame]:
    """The ids and digests of texts that share seeds with the benchmark, and the tiled pairs of text and item by their digests."""
    spark = texts.sparkSession
    folder = new_folder(spark, "leaks")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    wanted = benchmark.where("text is not null").select(_digest(F.col("text")).alias("item"), F.col("text").cast("string").alias("text")).dropDuplicates(["item"])
    items = kept(wanted.mapInArrow(_item_seeds(least), _ITEMS), "items")
    widths = sorted(row["width"] for row in items.select("width").distinct().collect())  # at most `least`
    seeds = items.select("item", "width", (F.octet_length("item_codes") / 8).alias("words"), F.explode("seeds").alias("seed"))
    seeds = seeds.groupBy("item", "width", "words", "seed").agg(F.count("*").alias("places"))
    found = texts.select(F.col("doc_id").cast("long").alias("doc_id"), _digest(F.col("text")).alias("digest"), F.col("text").cast("string").alias("text"))
    runs = kept(found.where("text is not null").mapInArrow(_shared_runs(widths, _bitmap(seeds.select("seed"))), _RUNS), "runs")
    distinct = runs.groupBy("digest").agg(F.first("codes").alias("codes"), F.first("seeds").alias("seeds"))
    # A tile of n words holds at least n / width of the item's seeds.
    shared = distinct.select("digest", F.explode("seeds").alias("seed")).join(seeds, "seed").groupBy("digest", "item", "width", "words").agg(F.sum("places").alias("places"))
    pairs = shared.where(F.col("places") * F.col("width") >= coverage * F.col("words") - 1e-6).select("digest", "item")
    tiled = pairs.join(distinct.select("digest", "codes"), "digest").join(items.select("item", "item_codes", "width"), "item").mapInArrow(_tiled(coverage), _TILED)
    return runs.select("doc_id", "digest"), kept(tiled, "tiled")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least: int = LEAST_WORDS, coverage: float = COVERAGE) -> DataFrame:
    """Each document and benchmark item whose words the document holds for the most part, in any order.

    Returns ``doc_id``, ``item_id``, ``coverage``, ``tiles``,
    ``matched_words`` and ``item_words``. An item with fewer than ``least``
    words must occur whole; items and texts that are null or without words
    match nothing, nor do rows without ``doc_id``. Equal items are each
    reported, as are repeated rows. Other columns are ignored.
    """
    rows, tiled = _leaks(docs.where("doc_id is not null"), benchmark, least, coverage)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), _digest(F.col("text")).alias("item"))
    return rows.join(tiled, "digest").join(items, "item").select("doc_id", "item_id", "coverage", "tiles", "matched_words", "item_words")


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: int = LEAST_WORDS, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; rows without ``doc_id`` and repeated rows are searched like any other."""
    leaked = _leaks(docs, benchmark, least, coverage)[1].select("digest").distinct()
    return docs.join(leaked, _digest(docs["text"]) == leaked["digest"], "left_anti")


def leaked_benchmark_items(spark: SparkSession, source: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return benchmark_leaks(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/benchmark.parquet"))
