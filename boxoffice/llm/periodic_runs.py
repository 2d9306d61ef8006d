"""Stretches of text that repeat themselves: runs such as a line said ten times in a row, found and collapsed.

A run is a stretch of consecutive words with smallest period ``p`` (words
``p`` apart are identical) that holds at least ``times`` periods and ``least``
words, and that no neighbouring word continues.

A suffix automaton takes the words one by one. In its tree of suffix links,
the way from the root to the newest prefix passes all suffixes of what has
been read; each knows where it ended last. The way is stored in segments with
a common last end, as in a link-cut tree, so that a new word recolours whole
segments, not single suffixes. A segment whose longest suffix has ``n`` words
and ended ``p`` words ago says that the last ``n + p`` words have period
``p``; where ``n >= p`` that is a square, and the longest such stretch is the
run. Only stretches whose short word sequences all occur often enough in the
document to belong to a run are read.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm import symbols

LEAST_WORDS = 6
LEAST_PERIODS = 4

RUNS = "array<struct<start: long, length: long, period: long>>"
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

Run = tuple[int, int, int]


class LastEnds:
    """The tree of suffix links in segments of suffixes that ended last at the same word.

    Every segment goes down one way of the tree. ``enter`` colours the way
    from the root to a new leaf; where it leaves a segment, the shorter part
    moves, so that long segments stay where they are.
    """

    def __init__(self) -> None:
        self.segment: dict[int, list] = {}

    def insert_above(self, below: int, node: int) -> None:
        """Put a new node, which ended where ``below`` did, right above it."""
        segment = self.segment[below]
        nodes = segment[0]
        if nodes[0] == below:
            nodes.appendleft(node)
        else:
            nodes.insert(nodes.index(below), node)
        self.segment[node] = segment

    def enter(self, leaf: int, link: list[int], now: int) -> list[tuple[int, int]]:
        """Colour the way to ``leaf``; each segment that it took, as its deepest node on the way and its last end."""
        owner, passed = self.segment, []
        owner[leaf] = way = [deque((leaf,)), now]
        node = link[leaf]
        while node:
            segment = owner[node]
            nodes, end = segment
            passed.append((node, end))
            if nodes[-1] != node:
                segment = self._upper_part(segment, node)
                nodes = segment[0]
            top = nodes[0]
            if len(nodes) >= len(way[0]):
                for moved in way[0]:
                    owner[moved] = segment
                nodes.extend(way[0])
                way = segment
            else:
                for moved in nodes:
                    owner[moved] = way
                way[0].extendleft(reversed(nodes))
            node = link[top]
        way[1] = now
        return passed

    def _upper_part(self, segment: list, last: int) -> list:
        """Split a segment below ``last``, looking from both ends at once, and return the upper part."""
        owner, nodes = self.segment, segment[0]
        for step in range(len(nodes)):
            if nodes[step] == last:
                part = [deque([nodes.popleft() for _ in range(step + 1)]), segment[1]]
                for moved in part[0]:
                    owner[moved] = part
                return part
            if nodes[-2 - step] == last:
                part = [deque(reversed([nodes.pop() for _ in range(step + 1)])), segment[1]]
                for moved in part[0]:
                    owner[moved] = part
                return segment
        raise ValueError("the node is not in its segment")


def runs_in(words: list, least: int = LEAST_WORDS, times: int = LEAST_PERIODS) -> list[Run]:
    """All runs of a word sequence as start, length and period, by start, then period."""
    step, link, length, ends = [{}], [-1], [0], LastEnds()
    found: dict[tuple[int, int], int] = {}
    leaf = 0
    for now, word in enumerate(words):
        at, leaf = leaf, len(length)
        step.append({})
        length.append(now + 1)
        link.append(0)
        while at >= 0 and word not in step[at]:
            step[at][word] = leaf
            at = link[at]
        if at >= 0:
            to = step[at][word]
            if length[to] > length[at] + 1:
                clone = len(length)
                step.append(step[to].copy())
                length.append(length[at] + 1)
                link.append(link[to])
                ends.insert_above(to, clone)
                link[to] = clone
                while at >= 0 and step[at].get(word) == to:
                    step[at][word] = clone
                    at = link[at]
                to = clone
            link[leaf] = to
        for node, end in ends.enter(leaf, link, now):
            period = now - end
            if length[node] >= (times - 1) * period and length[node] + period >= least:
                found[end - length[node] + 1, period] = now
    return [(start, last + 1 - start, period) for (start, period), last in sorted(found.items())]


def seed_width(least: int, times: int) -> int:
    """The longest word sequence length of which every run holds ``times - 1`` copies of each that it begins with, one a period."""
    short = least // times
    return max(1, min(least - (times - 1) * short, short + 1) + 1)


def repetitive_stretches(words: np.ndarray, first_words: np.ndarray, least: int, times: int) -> Iterator[tuple[int, int]]:
    """The parts of the texts where each short word sequence occurs often enough in its text; no run lies elsewhere.

    ``words`` are hashes, ``first_words`` the index of each text's first word, with the total at the end.
    """
    width = seed_width(least, times)
    inside = np.flatnonzero(symbols.inside(first_words, width, len(words)))
    if not len(inside):
        return
    owners = np.searchsorted(first_words, inside, "right").astype(np.uint64)
    seeds = symbols.mixed(symbols.rolling_hashes(words, width)[inside] ^ symbols.mixed(owners))
    order = np.argsort(seeds)
    fresh = np.flatnonzero(np.diff(seeds[order], prepend=~seeds[order[:1]]))
    counts = np.diff(np.append(fresh, len(seeds)))
    often = np.zeros(len(seeds), bool)
    often[order] = np.repeat(counts >= times - 1, counts)
    places, texts = inside[often], owners[often]
    if not len(places):
        return
    begins = np.ones(len(places), bool)
    begins[1:] = (np.diff(places) > 1) | (texts[1:] != texts[:-1])
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(places)) - 1
    for start, end in zip(places[starts].tolist(), (places[ends] + width).tolist()):
        if end - start >= least:
            yield start, end


def find_runs(docs: DataFrame, least: int = LEAST_WORDS, times: int = LEAST_PERIODS) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, its ``runs`` by start and period, and its ``text`` with one period left of each.

    Words are what spaces and the ASCII controls from tab to carriage return
    separate; runs count them from 0. ``text`` holds the words that no run
    covers after its first period, one space apart. A null or empty text has
    no runs and an empty ``text``. Repeated rows and rows without ``doc_id``
    are treated like any other; further columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in symbols.text_slices(batches):
            data, offsets = symbols.joined(batch["text"])
            starts, ends, first_words = symbols.word_bounds(data, offsets)
            hashes = symbols.word_hashes(data, starts, ends)
            runs: list[list[dict]] = [[] for _ in range(len(batch))]
            dropped = []
            for low, high in repetitive_stretches(hashes, first_words, least, times):
                row = int(np.searchsorted(first_words, low, "right")) - 1
                for start, length, period in runs_in(hashes[low:high].tolist(), least, times):
                    runs[row].append({"start": low + start - int(first_words[row]), "length": length, "period": period})
                    dropped.append((low + start + period, low + start + length))
            kept = np.ones(len(starts), bool)
            if dropped:
                kept = ~symbols.covered(*np.array(dropped).T, len(starts))
            texts = kept_words(data, starts, ends, first_words, kept)
            yield pa.record_batch([batch["doc_id"], pa.array(runs, _RUNS), texts], names=["doc_id", "runs", "text"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(search, f"doc_id long, runs {RUNS}, text string")


def kept_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first_words: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, one space apart."""
    before = np.concatenate([[0], np.cumsum(kept)])[first_words]
    sizes = (ends - starts + 1)[kept]
    edges = np.concatenate([[0], np.cumsum(sizes)])
    joined = np.append(data, np.uint8(32))[symbols.ragged(starts[kept], sizes)]
    joined[edges[1:] - 1] = 32
    low, high = edges[before[:-1]], edges[before[1:]]
    lengths = np.maximum(high - low - 1, 0)
    return symbols.binary_array(joined[symbols.ragged(low, lengths)], lengths).cast(pa.string())


def run_digests(docs: DataFrame, least: int = LEAST_WORDS, times: int = LEAST_PERIODS) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods, the first by start, then period, is
    shown; ``exponent_milli`` is its number of periods in thousandths, cut off.
    """
    longer = "run.length * best.period > best.length * run.period"
    top = F.expr(f"aggregate(slice(runs, 2, greatest(size(runs) - 1, 0)), try_element_at(runs, 1), (best, run) -> if({longer}, run, best))")
    lines = F.expr("array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')")
    found = find_runs(docs, least, times).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")
    )
    exponent = F.expr("top.length * 1000 div top.period").alias("exponent_milli")
    return found.select("doc_id", "n_runs", "top.start", "top.length", "top.period", exponent, "runs_sha256", "collapsed_sha256")
