"""Removal of byte strings that an earlier document already holds, by merging sorted suffixes.

1. Every window of ``width`` bytes belongs to one segment around a sampled
   anchor, so only the suffixes that start at anchors are sorted: about one
   in twenty bytes. Equal windows have equal anchors at equal distances.
2. Each task sorts its suffixes into runs, front-codes them (the length of
   the prefix shared with the suffix before, then the rest) and sends them to
   the range that their anchor's hash picks.
3. A loser tree merges the runs of a range. Every comparison starts from the
   prefix lengths already known, so no common prefix is compared twice, and
   the merged order comes with the length that each suffix shares with the
   one before it.
4. Suffixes that share enough to the right and equal bytes to the left hold
   the same window; the smallest ``doc_id`` keeps it.

Anchors with very many places are left to :mod:`~boxoffice.llm.crowds`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm import crowds, symbols
from boxoffice.llm.exchange import PACKED, Packer, buckets_for, edit_texts, joined_ranges, packed_ranges, unpacked

WIDTH = 50
ANCHOR_BYTES = 8
RANGE_BYTES = 1 << 20


def padded(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` bytes for each span, filled up with zeros."""
    rows = np.zeros((len(starts), size), np.uint8)
    rows[np.arange(size) < lengths[:, None]] = data[symbols.ragged(starts, lengths)]
    return rows


def shared_prefixes(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first bytes each row has in common with the row before; none for the first."""
    shared = np.zeros(len(rows), np.int64)
    if len(rows) > 1:
        differs = rows[1:] != rows[:-1]
        shared[1:] = np.where(differs.any(1), differs.argmax(1), rows.shape[1])
        shared[1:] = np.minimum(shared[1:], np.minimum(lengths[1:], lengths[:-1]))
    return shared


def _suffixes(width: int, gram: int, buckets: int, crowded: np.ndarray):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(buckets)
        for batch in symbols.text_slices(batches, limit=1 << 20):
            data, offsets = symbols.joined(batch.column("text"))
            begin, length, anchor, hashes = symbols.anchored_segments(symbols.byte_codes(data), offsets, width, gram)
            other = ~np.isin(hashes, crowded)
            begin, length, anchor, hashes = (x[other] for x in (begin, length, anchor, hashes))
            if not len(begin):
                continue
            right = begin + length - anchor
            rows = padded(data, anchor, right, 2 * width)
            order = np.lexsort((right, rows.view(f"S{2 * width}").ravel(), hashes % np.uint64(buckets)))
            begin, length, anchor, hashes, right, rows = (x[order] for x in (begin, length, anchor, hashes, right, rows))
            shared = shared_prefixes(rows, right)
            shared[np.flatnonzero(np.diff(hashes % np.uint64(buckets), prepend=np.uint64(buckets)))] = 0
            owner = np.searchsorted(offsets, begin, "right") - 1
            left = anchor - begin
            records = {
                "doc_id": pa.array(batch.column("doc_id").to_numpy(zero_copy_only=False)[owner]),
                "at": pa.array(anchor - offsets[owner]),
                "shared": pa.array(shared.astype(np.uint8)),
                "rest": symbols.binary_array(data[symbols.ragged(anchor + shared, right - shared)], right - shared),
                "left": symbols.binary_array(data[symbols.ragged(begin, left)], left),
            }
            yield from packer.add(hashes, pa.record_batch(records))
        yield from packer.flush()

    return cut


def decoded(shared: np.ndarray, rest: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The front-coded strings as padded rows, and their lengths."""
    data, offsets = symbols.joined(rest.cast(pa.large_binary()))
    own = np.diff(offsets)
    lengths = shared + own
    rows = np.zeros((len(shared), size), np.uint8)
    columns = np.arange(size)
    rows[(columns >= shared[:, None]) & (columns < lengths[:, None])] = data
    index = np.arange(len(shared))
    for column in range(int(shared.max(initial=0))):
        source = np.maximum.accumulate(np.where(shared <= column, index, 0))
        rows[:, column] = rows[source, column]
    return rows, lengths


def merged_runs(texts: list[bytes], shared: list[int], runs: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of strings; returns their order and the prefix each shares with the one before.

    ``shared`` holds, within each run, the prefix a string shares with the one
    before it. Each leaf carries the prefix it shares with the last winner.
    Of two such leaves, the one that shares more is smaller; only when both
    share the same length are further bytes compared, from there on.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [start for start, _ in runs] + [-1] * (size - len(runs))
    ends = [stop for _, stop in runs] + [-1] * (size - len(runs))
    known = [0] * size
    losers = [0] * size

    def play(one: int, two: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows the prefix it shares with the winner."""
        if heads[one] < 0 or heads[two] < 0:
            return (two, one) if heads[one] < 0 else (one, two)
        if known[one] != known[two]:
            return (one, two) if known[one] > known[two] else (two, one)
        first, second, at = texts[heads[one]], texts[heads[two]], known[one]
        if first[at:] == second[at:]:
            known[two] = len(second)
            return one, two
        most = min(len(first), len(second))
        while at < most and first[at] == second[at]:
            at += 1
        if at == len(first) or at < len(second) and first[at] < second[at]:
            known[two] = at
            return one, two
        known[one] = at
        return two, one

    winners = list(range(size)) * 2
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node] if 2 * node < size else 2 * node - size, winners[2 * node + 1] if 2 * node + 1 < size else 2 * node + 1 - size)
    winner = winners[1] if size > 1 else 0
    order, prefixes = [], []
    while heads[winner] >= 0:
        at = heads[winner]
        order.append(at)
        prefixes.append(known[winner])
        at += 1
        if at < ends[winner]:
            heads[winner], known[winner] = at, shared[at]
        else:
            heads[winner] = -1
        node = (winner + size) >> 1
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1
    return order, prefixes


def _recurring(rows: np.ndarray, right: np.ndarray, left_rows: np.ndarray, left: np.ndarray, width: int) -> np.ndarray:
    """Whether a suffix may hold a window of another one.

    A common window reaches at least ``half`` bytes from the anchor to the
    right, or else to the left; so the bytes there recur as well.
    """
    half = width // 2
    keep = np.zeros(len(rows), bool)
    for side, lengths, reach in ((rows, right, half), (left_rows, left, width - half)):
        eligible = np.flatnonzero(lengths >= reach)
        if len(eligible):
            keys = np.ascontiguousarray(side[eligible, :reach]).view(f"V{reach}").ravel()
            hashes = symbols.rolling_hashes(symbols.byte_codes(keys.view(np.uint8)), reach)[::reach]
            order = np.argsort(hashes)
            same = hashes[order[1:]] == hashes[order[:-1]]
            keep[eligible[order[1:][same]]] = keep[eligible[order[:-1][same]]] = True
    return keep


def _repeats(width: int, buckets: int):
    def resolve(group: pa.Table) -> pa.Table:
        records = unpacked(group)
        shared = records["shared"].to_numpy().astype(np.int64)
        rows, right = decoded(shared, records["rest"].combine_chunks(), 2 * width)
        left_data, left_offsets = symbols.joined(records["left"].combine_chunks().cast(pa.large_binary()))
        left = np.diff(left_offsets)
        # The bytes before the anchor, nearest first.
        backwards = padded(left_data[::-1], len(left_data) - left_offsets[1:], left, width)
        run = np.cumsum(shared == 0)
        keep = np.flatnonzero(_recurring(rows, right, backwards, left, width))
        rows, right, backwards, left, run = rows[keep], right[keep], backwards[keep], left[keep], run[keep]
        docs, at = records["doc_id"].to_numpy()[keep], records["at"].to_numpy()[keep]
        firsts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
        inner = shared_prefixes(rows, right)
        flat, ends = rows.tobytes(), right.tolist()
        texts = [flat[i * 2 * width : i * 2 * width + n] for i, n in enumerate(ends)]
        order, prefixes = merged_runs(texts, inner.tolist(), list(zip(firsts, [*firsts[1:], len(keep)]))) if len(keep) else ([], [])
        order, prefixes = np.array(order, np.int64), np.array(prefixes, np.int64)
        right, left, docs, at, backwards = right[order], left[order], docs[order], at[order], backwards[order]
        before = _prefix_hashes(backwards)
        found = [np.zeros((3, 0), np.int64)]
        for back in range(width):
            # Windows that start `back` bytes before the anchor: equal if they agree on both sides of it.
            ahead = width - back
            rows_here = np.flatnonzero((left >= back) & (right >= ahead))
            if not len(rows_here):
                continue
            key = symbols.mixed(before[rows_here, back] + np.cumsum(prefixes < ahead)[rows_here].astype(np.uint64))
            by = np.lexsort((docs[rows_here], key))
            key, rows_here = key[by], rows_here[by]
            first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
            least = np.repeat(docs[rows_here[first]], np.diff(np.append(first, len(key))))
            later = rows_here[docs[rows_here] > least]
            found.append(np.stack([docs[later], at[later] - back, at[later] + ahead]))
        return packed_ranges(*joined_ranges(np.concatenate(found, 1)), buckets)

    return resolve


def _prefix_hashes(rows: np.ndarray) -> np.ndarray:
    """For each row, a hash of its first 0, 1, 2, ... bytes."""
    hashes = np.zeros((len(rows), rows.shape[1] + 1), np.uint64)
    for column in range(rows.shape[1]):
        hashes[:, column + 1] = symbols.mixed(hashes[:, column] + symbols.byte_codes(rows[:, column]))
    return hashes


def _cut_out(ids: pa.Array, texts: pa.Array, rows: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> pa.Table:
    data, offsets = symbols.joined(texts)
    removed = symbols.covered(offsets[rows] + begins, offsets[rows] + stops, len(data))
    opening = removed.copy()
    opening[1:] &= ~removed[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    opening[firsts] = removed[firsts]
    cut, runs = np.concatenate([[0], np.cumsum(removed)]), np.concatenate([[0], np.cumsum(opening)])
    sizes, n_removed = np.diff(offsets), np.diff(cut[offsets])
    return pa.table({"doc_id": ids, "kept": symbols.binary_array(data[~removed], sizes - n_removed), "n_bytes": sizes, "n_removed": n_removed, "n_spans": np.diff(runs[offsets])})


def remove_repeated_bytes(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Cut out of each text every byte covered by ``width`` bytes that also stand in a document with a smaller id.

    Returns ``doc_id``, ``kept`` (the remaining UTF-8 bytes; a cut may split a
    character), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed). A
    null text counts as empty; rows without ``doc_id`` are neither compared nor
    cut; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    buckets = buckets_for(texts, RANGE_BYTES)
    gram = min(ANCHOR_BYTES, width)
    compared = texts.where("doc_id is not null and text is not null")
    crowded = crowds.crowded_anchors(compared, width, gram, crowds.read_bytes)
    found = compared.mapInArrow(_suffixes(width, gram, buckets, crowded), PACKED).groupBy("bucket").applyInArrow(_repeats(width, buckets), PACKED)
    if len(crowded):
        found = found.union(crowds.crowded_ranges(compared, width, gram, crowds.read_bytes, crowded, buckets, keep_first=True))
    return edit_texts(texts, found, buckets, _cut_out, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_byte_removal(spark: SparkSession, source: str) -> DataFrame:
    """Per document, the bytes that an earlier document already holds in strings of 50, and the hash of the rest."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{source}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
