"""Vectorised building blocks for text: word boundaries, rolling hashes and sampled anchors.

Every function works on a whole batch of texts laid end to end in one byte
array, so that the per-word and per-byte work stays inside numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

#: The characters that separate words: space and the ASCII controls from tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, a longer text alone; null texts become empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = batch.set_column(at, column, texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each starts; the last offset is the length."""
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[ends[0] : ends[-1]], ends - ends[0]


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Strings of the given lengths, cut from the bytes in order."""
    edges = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (with the total at the end)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~IS_SPACE[data]
    first = np.empty(len(data), bool)
    first[0] = True
    first[1:] = ~solid[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    last = np.empty(len(data), bool)
    last[:-1] = first[1:] | ~solid[1:]
    last[-1] = True
    starts = np.flatnonzero(solid & first)
    return starts, np.flatnonzero(solid & last) + 1, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, after which every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 1 << 20)
        for_base, for_inverse = np.full(size, _BASE), np.full(size, _INVERSE)
        for_base[0] = for_inverse[0] = 1
        _powers, _inverses = np.cumprod(for_base), np.cumprod(for_inverse)
    return _powers, _inverses


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the codes in each span; equal sequences have equal hashes wherever they stand."""
    powers, inverses = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def rolling_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` codes, by its first position; none if there are fewer codes."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, inverses = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * inverses[:n])


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit code for each byte, to hash bytes by."""
    return _BYTE_CODES[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, worked out in blocks that stay in the processor's cache."""
    hashes = np.empty(len(starts), np.uint64)
    for low in range(0, len(starts), 1 << 14):
        begin, end = starts[low : low + (1 << 14)], ends[low : low + (1 << 14)]
        hashes[low : low + (1 << 14)] = span_hashes(byte_codes(data[begin[0] : end[-1]]), begin - begin[0], end - begin[0])
    return hashes


def inside(offsets: np.ndarray, width: int, total: int) -> np.ndarray:
    """Whether a run of ``width`` symbols from each position stays within its text."""
    n = max(total - width + 1, 0)
    inner = offsets[1:-1]
    open_here = np.bincount(np.clip(inner - width + 1, 0, n), minlength=n + 1)
    closed_here = np.bincount(np.clip(inner, 0, n), minlength=n + 1)
    return np.cumsum((open_here - closed_here)[:n]) == 0


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the position of the smallest by its upper half; the first of equal ones."""
    ranked = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    step = 1
    while step < width:
        shift = min(step, width - step)
        ranked = np.minimum(ranked[shift:], ranked[:-shift])
        step += shift
    return (ranked & np.uint64(0xFFFFFFFF)).astype(np.int64)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all given runs, one run after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def covered(starts: np.ndarray, stops: np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in any of the ranges."""
    change = np.bincount(starts, minlength=total + 1) - np.bincount(stops, minlength=total + 1)
    return np.cumsum(change[:total]) > 0


def anchored_segments(codes: np.ndarray, offsets: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cover every window of ``width`` symbols by segments that share one sampled anchor.

    A window's anchor is its first run of ``gram`` symbols with the smallest
    hash, so equal windows have equal anchors wherever they stand. Consecutive
    windows with the same anchor form a segment. Returns each segment's first
    symbol and length, the anchor's position and its hash. Two equal windows
    always lie in segments with equal anchor hashes.
    """
    hashes = rolling_hashes(codes, gram)
    windows = np.flatnonzero(inside(offsets, width, len(codes)))
    if not len(windows):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    anchors = sliding_argmin(hashes, width - gram + 1)[windows]
    fresh = np.ones(len(windows), bool)
    fresh[1:] = (anchors[1:] != anchors[:-1]) | (windows[1:] != windows[:-1] + 1)
    first = np.flatnonzero(fresh)
    counts = np.diff(np.append(first, len(windows)))
    return windows[first], counts + width - 1, anchors[first], hashes[anchors[first]]
