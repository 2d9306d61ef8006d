"""Removal of passages that recur anywhere in the corpus, found by phrase automata.

1. Every window of ``width`` words belongs to one segment around a sampled
   anchor (:func:`~boxoffice.llm.symbols.anchored_segments`); segments meet in
   shards by the anchor's hash, so all places of a window meet in one shard.
2. Each shard confirms which passages recur and compiles one copy of each into
   an Aho-Corasick automaton over word numbers.
3. All segments of the shard stream through the automaton, which locates every
   occurrence; the word ranges found are gathered per document and cut out.

All windows are judged on the input. A passage repeated within one document
counts as well as one shared between documents. Anchors with very many places
are left to :mod:`~boxoffice.llm.crowds`.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm import crowds, symbols
from boxoffice.llm.exchange import PACKED, Packer, buckets_for, edit_texts, packed_ranges, unpacked

WIDTH = 35
ANCHOR_WORDS = 6
SHARD_BYTES = 1 << 20


def _segments(width: int, gram: int, buckets: int, crowded: np.ndarray):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(buckets)
        for batch in symbols.text_slices(batches):
            data, offsets = symbols.joined(batch.column("text"))
            starts, ends, first_words = symbols.word_bounds(data, offsets)
            begin, length, _, hashes = symbols.anchored_segments(symbols.word_hashes(data, starts, ends), first_words, width, gram)
            other = ~np.isin(hashes, crowded)
            begin, length, hashes = (x[other] for x in (begin, length, hashes))
            if not len(begin):
                continue
            owner = np.searchsorted(first_words, begin, "right") - 1
            low, high = starts[begin], ends[begin + length - 1]
            content = data[symbols.ragged(low, high - low)]
            edges = np.concatenate([[0], np.cumsum(high - low)]).astype(np.int32)
            passages = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(edges), pa.py_buffer(content)])
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[owner]
            yield from packer.add(hashes, pa.record_batch({"doc_id": pa.array(ids), "at": pa.array(begin - first_words[owner]), "passage": passages}))
        yield from packer.flush()

    return cut


def recurring_passages(codes: np.ndarray, offsets: np.ndarray, copies: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where one copy of each recurring passage starts and stops; ``copies`` tells how often each text counts.

    A passage goes on from one recurring window to the next only if all copies
    of both do. It ends where copies part ways, so every recurring window lies
    in a passage that stands there whole.
    """
    windows = np.flatnonzero(symbols.inside(offsets, width, len(codes)))
    rows = np.searchsorted(offsets, windows, "right") - 1
    kinds = np.unique(symbols.rolling_hashes(codes, width)[windows], return_inverse=True)[1]
    recurs = np.bincount(kinds, copies[rows])[kinds] > 1 if len(kinds) else np.zeros(0, bool)
    if not recurs.any():
        return (np.zeros(0, np.int64),) * 2
    windows, rows, kinds = windows[recurs], rows[recurs], np.unique(kinds[recurs], return_inverse=True)[1]
    order = np.argsort(kinds, kind="stable")
    first = np.flatnonzero(np.diff(kinds[order], prepend=-1))

    def only(neighbours: np.ndarray) -> np.ndarray:
        """For each kind of window, the kind that all its copies have beside them, or -1."""
        least = np.minimum.reduceat(neighbours[order], first)
        return np.where(least == np.maximum.reduceat(neighbours[order], first), least, -1)

    beside = (windows[1:] == windows[:-1] + 1) & (rows[1:] == rows[:-1])
    following = only(np.append(np.where(beside, kinds[1:], -1), -1))
    preceding = only(np.append(-1, np.where(beside, kinds[:-1], -1)))
    goes_on = (following >= 0) & (preceding[following] == np.arange(len(first)))
    opens = np.ones(len(first), bool)
    opens[following[goes_on]] = False
    begins, breaks = order[first[opens]], np.flatnonzero(~goes_on[kinds])
    return windows[begins], windows[breaks[np.searchsorted(breaks, begins)]] + width


def compiled(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> ahocorasick.Automaton:
    """An automaton that finds the given passages in sequences of word numbers."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for start, stop in zip(starts.tolist(), stops.tolist()):
        automaton.add_word(tuple(codes[start:stop].tolist()))
    automaton.make_automaton()
    return automaton


def _occurrences(automaton: ahocorasick.Automaton, words: tuple[int, ...]) -> list[tuple[int, int]]:
    """Where the automaton's passages stand among the words, overlapping ones as one range."""
    ranges: list[tuple[int, int]] = []
    for last, size in automaton.iter(words):
        start = last + 1 - size
        while ranges and ranges[-1][1] >= start:
            start = min(start, ranges.pop()[0])
        ranges.append((start, last + 1))
    return ranges


def _located(width: int, buckets: int):
    def locate(group: pa.Table) -> pa.Table:
        records = unpacked(group)
        # Copies of a segment are kept and searched once.
        held = records["passage"].combine_chunks().dictionary_encode()
        copy_of = held.indices.to_numpy()
        copies = np.bincount(copy_of, minlength=len(held.dictionary))
        places, docs = records["at"].to_numpy(), records["doc_id"].to_numpy()
        data, offsets = symbols.joined(held.dictionary.cast(pa.large_binary()))
        del records, held
        starts, ends, first_words = symbols.word_bounds(data, offsets)
        codes = symbols.word_hashes(data, starts, ends)
        opens, closes = recurring_passages(codes, first_words, copies, width)
        located: list[list[tuple[int, int]]] = [[] for _ in copies]
        if len(opens):
            numbers = np.unique(codes, return_inverse=True)[1].astype(np.int32)
            automaton = compiled(numbers, opens, closes)
            # A segment without the first words of any passage holds none, which spares it the automaton.
            beginnings = symbols.rolling_hashes(codes, min(width, ANCHOR_WORDS))
            begun = np.flatnonzero(np.isin(beginnings, beginnings[opens]))
            for row in np.unique(np.searchsorted(first_words, begun, "right") - 1).tolist():
                located[row] = _occurrences(automaton, tuple(numbers[first_words[row] : first_words[row + 1]].tolist()))
        counts = np.array([len(x) for x in located], np.int64)
        spans = np.array([x for ranges in located for x in ranges], np.int64).reshape(-1, 2)
        spans = spans[symbols.ragged((np.cumsum(counts) - counts)[copy_of], counts[copy_of])]
        rows = np.repeat(np.arange(len(copy_of)), counts[copy_of])
        return packed_ranges(docs[rows], places[rows] + spans[:, 0], places[rows] + spans[:, 1], buckets)

    return locate


def _cut_out(ids: pa.Array, texts: pa.Array, rows: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> pa.Table:
    data, offsets = symbols.joined(texts)
    starts, ends, first_words = symbols.word_bounds(data, offsets)
    removed = symbols.covered(first_words[rows] + begins, first_words[rows] + stops, len(starts))
    owner = np.searchsorted(first_words, np.flatnonzero(~removed), "right") - 1
    # Each kept word takes one more byte for the space after it, which the text's last word drops.
    sizes = (ends - starts)[~removed] + 1
    positions = symbols.ragged(starts[~removed], sizes)
    closing = np.cumsum(sizes) - 1
    positions[closing] = len(data)
    final = np.ones(len(owner), bool)
    final[:-1] = owner[1:] != owner[:-1]
    keep = np.ones(len(positions), bool)
    keep[closing[final]] = False
    edges = np.concatenate([[0], np.cumsum(np.bincount(owner, sizes - final, len(ids)).astype(np.int64))])
    kept = pa.Array.from_buffers(pa.large_string(), len(ids), [None, pa.py_buffer(edges), pa.py_buffer(np.append(data, np.uint8(32))[positions[keep]])])
    counts = np.diff(first_words)
    return pa.table({"doc_id": ids, "kept_text": kept.cast(pa.string()), "n_words": counts, "n_removed": counts - np.bincount(owner, minlength=len(ids))})


def remove_recurring_phrases(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Cut out of each text every word covered by ``width`` consecutive words that also stand elsewhere.

    Returns ``doc_id``, ``kept_text`` (the remaining words, one space apart),
    ``n_words`` and ``n_removed``. A null text counts as empty; rows without
    ``doc_id`` are neither compared nor cut; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    buckets = buckets_for(texts, SHARD_BYTES)
    gram = min(ANCHOR_WORDS, width)
    compared = texts.where("doc_id is not null and text is not null")
    crowded = crowds.crowded_anchors(compared, width, gram, crowds.read_words)
    found = compared.mapInArrow(_segments(width, gram, buckets, crowded), PACKED).groupBy("bucket").applyInArrow(_located(width, buckets), PACKED)
    if len(crowded):
        found = found.union(crowds.crowded_ranges(compared, width, gram, crowds.read_words, crowded, buckets, keep_first=False))
    return edit_texts(texts, found, buckets, _cut_out, "doc_id long, kept_text string, n_words long, n_removed long")


def recurring_phrase_removal(spark: SparkSession, source: str) -> DataFrame:
    """Per document, how many of its words recur elsewhere in runs of 35, and the hash of what remains."""
    kept = remove_recurring_phrases(spark.read.parquet(f"{source}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
