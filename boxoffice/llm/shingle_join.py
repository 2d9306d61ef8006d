"""Exact similarity join on word shingles by PartEnum signatures.

Sets with a Jaccard similarity of at least ``s`` and sizes a and b differ in at
most ``(a + b) * (1 - s) / (1 + s)`` elements. Sizes form bands, each ``1 / s``
times as wide as the one before, so partners lie in the same or a
neighbouring band. For a band the difference is at most ``k``. Its signatures:

1. divide the features into ``n1`` first-level partitions by their hash; one of
   them holds at most ``k / n1`` of the differences;
2. divide each into ``n2`` second-level partitions, and sign every subset that
   leaves out ``k / n1`` of them; two similar sets agree on one such subset.

Bands up to ``SUBSET_SIZE`` use one difference per first-level partition and
subsets of two out of three; larger ones have features enough for ``k / n1 = 0``,
where each partition is signed whole.

Equal sets are joined first, by one fingerprint, and only one of each class
goes on. Sets that share a signature are compared by their features, so the
result has no false and no missing link.

Edited copies of one text share signatures even where they are no longer
similar, so their pairs would grow with the square of their number. Each set is
therefore compared with one leader first, which puts most similar sets in one
group. Of the pairs left, those go that can be ruled out without comparing them:
what one set has, and no other set, counts as a difference to every partner, and
so does what only one of the two changed against their common leader.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm import symbols
from boxoffice.llm.exchange import PACKED, Packer, buckets_for, unpacked
from boxoffice.llm.links import components
from boxoffice.workspace import new_folder

SHINGLE = 5
SIMILARITY = 0.8
SUBSET_SIZE = 64
BUCKET_BYTES = 4 << 20
#: A task sends its records on once it holds this much; sorting and packing take several times as much.
HELD_BYTES = 12 << 20


def shingle_sets(texts: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, end to end; and where each text's begin.

    A text with fewer than ``width`` words has its whole word sequence as one shingle; one without words has none.
    """
    data, offsets = symbols.joined(texts)
    data = symbols.LOWER[data]
    starts, ends, first_words = symbols.word_bounds(data, offsets)
    codes = symbols.word_hashes(data, starts, ends)
    valid = np.flatnonzero(symbols.inside(first_words, width, len(codes)))
    hashes = symbols.rolling_hashes(codes, width)[valid]
    owner = np.searchsorted(first_words, valid, "right") - 1
    counts = np.diff(first_words)
    short = np.flatnonzero((counts > 0) & (counts < width))
    hashes = np.concatenate([hashes, symbols.span_hashes(codes, first_words[short], first_words[short + 1])])
    owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(texts) + 1))


def bands(similarity: float) -> list[int]:
    """The largest set size of each band; a partner of a set lies in its own or a neighbouring band."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, math.floor((tops[-1] + 1) / similarity)))
    return tops


def _signed(features: np.ndarray, firsts: np.ndarray, band: int, top: int, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of sets for one band, the set each belongs to, and how many of them each set shares with any partner at least."""
    sizes = np.diff(firsts)
    limit = int(2 * top * (1 - similarity) / (1 + similarity) + 1e-9)
    if not limit:  # only equal sets are similar enough
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.ones(len(sizes), np.int64)
    subsets = top <= SUBSET_SIZE
    # Sized so that more than `limit` partitions have features; a set with fewer also signs the empty ones.
    groups = (limit + 2) // 2 if subsets else limit + limit * 3 // 10 + 10
    owner = np.repeat(np.arange(len(sizes)), sizes)
    spread = symbols.mixed(features ^ np.uint64(band * 2 + 1))
    cell = owner * groups + (spread % np.uint64(groups)).astype(np.int64)
    salt = np.uint64((band + 1) * 0x9E3779B97F4A7C15 % 2**64)
    if subsets:
        third = ((spread >> np.uint64(40)) % np.uint64(3)).astype(np.int64)
        sums = np.zeros(3 * len(sizes) * groups, np.uint64)
        np.add.at(sums, cell * 3 + third, spread)
        sums = symbols.mixed(sums).reshape(-1, 3)
        pairs = np.stack([symbols.mixed(sums[:, a] * np.uint64(3) + sums[:, b] + np.uint64(a)) for a, b in ((0, 1), (0, 2), (1, 2))], 1).ravel()
        place = np.tile(np.arange(groups * 3, dtype=np.uint64), len(sizes))
        return symbols.mixed(pairs + symbols.mixed(place + salt)), np.repeat(np.arange(len(sizes)), groups * 3), np.ones(len(sizes), np.int64)
    order = np.argsort(cell, kind="stable")
    cell, spread = cell[order], spread[order]
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    sums = np.add.reduceat(spread, first) if len(first) else spread
    cells = cell[first]
    signatures = symbols.mixed(sums + symbols.mixed((cells % groups).astype(np.uint64) + salt))
    owners = cells // groups
    sure = np.bincount(owners, minlength=len(sizes)) - limit
    sparse = np.flatnonzero(sure <= 0)
    return np.concatenate([signatures, np.full(len(sparse), symbols.mixed(np.array([salt]))[0])]), np.concatenate([owners, sparse]), np.maximum(sure, 1)


def signatures(features: np.ndarray, firsts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All signatures of the sets, for the band of their size and for the next one; their sets; and how many each set surely shares with a partner."""
    tops = bands(similarity)
    sizes = np.diff(firsts)
    own = np.searchsorted(tops, sizes)
    found, needed = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], np.full(len(sizes), 1 << 30)
    for band in np.unique(np.concatenate([own, own + 1])).tolist():
        # Sets of this band meet those of the band below, which sign for it too.
        rows = np.flatnonzero((sizes > 0) & ((own == band) | (own + 1 == band) & (sizes >= similarity * (tops[band - 1] + 1))))
        if len(rows):
            places = symbols.ragged(firsts[rows], sizes[rows])
            values, owners, sure = _signed(features[places], np.concatenate([[0], np.cumsum(sizes[rows])]), band, tops[band], similarity)
            found.append((values, rows[owners]))
            needed[rows] = np.minimum(needed[rows], sure)
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found]), needed


def _fingerprints(width: int):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in symbols.text_slices(batches):
            features, firsts = shingle_sets(batch.column("text"), width)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols.mixed(features ^ np.uint64(salt)))]) for salt in (1, 2)]
            high, low = (symbols.mixed(x[firsts[1:]] - x[firsts[:-1]]).view(np.int64) for x in sums)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": np.diff(firsts), "high": high, "low": low})

    return digest


def _packed_signatures(width: int, similarity: float, buckets: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(buckets, HELD_BYTES)
        for batch in symbols.text_slices(batches):
            features, firsts = shingle_sets(batch.column("text"), width)
            values, owners, needed = signatures(features, firsts, similarity)
            ids = batch["doc_id"].to_numpy()[owners]
            yield from packer.add(values, pa.record_batch({"signature": values, "doc_id": ids, "needed": needed[owners].astype(np.int32)}))
        yield from packer.flush()

    return sign


def _shared(group: pa.Table) -> pa.Table:
    """The groups of sets that share a signature in this bucket.

    Near copies share most of their signatures, so a group is named after its
    members and comes once, with the number of times it was found.
    """
    records = unpacked(group)
    values, docs, needed = (records[name].to_numpy() for name in ("signature", "doc_id", "needed"))
    order = np.lexsort((docs, values))
    values, docs, needed = values[order], docs[order], needed[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (docs[1:] != docs[:-1])
    values, docs, needed = values[fresh], docs[fresh], needed[fresh]
    first = np.flatnonzero(np.diff(values, prepend=~values[:1]))
    sizes = np.diff(np.append(first, len(values)))
    names = symbols.mixed(np.add.reduceat(symbols.mixed(docs.view(np.uint64)), first) + sizes.astype(np.uint64)) if len(first) else values
    shared = np.flatnonzero(sizes > 1)
    _, one, times = np.unique(names[shared], return_index=True, return_counts=True)
    shared = shared[one]
    rows = symbols.ragged(first[shared], sizes[shared])
    return pa.table({"signature": np.repeat(names[shared].view(np.int64), sizes[shared]), "doc_id": docs[rows], "needed": needed[rows], "times": np.repeat(times, sizes[shared]), "size": np.repeat(sizes[shared], sizes[shared])})


def _features(width: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in symbols.text_slices(batches):
            features, firsts = shingle_sets(batch.column("text"), width)
            edges = (8 * firsts).astype(np.int32)
            held = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(edges), pa.py_buffer(features)])
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": held})

    return collect


def _packed_features(buckets: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(buckets, HELD_BYTES)
        for batch in batches:
            for doc_id, features in zip(batch["doc_id"].to_pylist(), batch["features"]):
                values = np.frombuffer(features.as_buffer(), np.uint64)
                yield from packer.add(values, pa.record_batch({"feature": values, "doc_id": np.full(len(values), doc_id)}))
        yield from packer.flush()

    return pack


def _alone(group: pa.Table) -> pa.Table:
    """How many features of this bucket each set has that no other set has."""
    records = unpacked(group)
    _, first, times = np.unique(records["feature"].to_numpy(), return_index=True, return_counts=True)
    docs, alone = np.unique(records["doc_id"].to_numpy()[first[times == 1]], return_counts=True)
    return pa.table({"doc_id": docs, "alone": alone})


def _compared(similarity: float):
    hundredths = round(100 * similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart, linked = [], []
            for one, two in zip(batch["one"], batch["two"]):
                first, second = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
                union = len(np.union1d(first, second))
                common = len(first) + len(second) - union
                apart.append(union - common)
                linked.append(100 * common >= hundredths * union)
            yield pa.record_batch({"a": batch["a"], "b": batch["b"], "apart": pa.array(apart, pa.int64()), "linked": pa.array(linked, pa.bool_())})

    return compare


def similar_sets(docs: DataFrame, width: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` of the group. A document without words, or with a null text, is
    linked with nothing. Rows without ``doc_id`` are not compared and have no
    ``component_id``. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "shingle-join")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = kept(texts.mapInArrow(_fingerprints(width), "doc_id long, n_shingles long, high long, low long"), "sets")
    worded = sets.where("n_shingles > 0 and doc_id is not null")
    classes = worded.groupBy("high", "low", "n_shingles").agg(F.min("doc_id").alias("root"), F.count("*").alias("copies")).where("copies > 1")
    copies = kept(worded.join(classes, ["high", "low", "n_shingles"]).where("doc_id <> root").select("doc_id", "root"), "copies")

    # One document of each class is signed. Spark broadcasts the list of copies only while it is small.
    distinct = texts.where("doc_id is not null and text is not null").join(copies.select("doc_id"), "doc_id", "left_anti")
    buckets = buckets_for(texts, BUCKET_BYTES)
    shared = distinct.mapInArrow(_packed_signatures(width, similarity, buckets), PACKED).groupBy("bucket").applyInArrow(_shared, "signature long, doc_id long, needed int, times long, size long")
    shared = kept(shared, "shared")
    # A common passage lets documents share a few signatures; one with a partner shares far more.
    enough = shared.groupBy("doc_id").agg((F.sum("times") >= F.max("needed")).alias("enough"), F.sum(F.col("times") * F.col("size")).alias("weight")).where("enough").select("doc_id", "weight")
    grouped = shared.join(enough, "doc_id").groupBy("signature", "doc_id")
    members = kept(grouped.agg(F.max("needed").alias("needed"), F.sum("times").alias("times"), F.max("weight").alias("weight")), "members")
    candidates = kept(members.select("doc_id").distinct(), "candidates")
    features = kept(distinct.join(candidates, "doc_id", "left_semi").mapInArrow(_features(width), "doc_id long, features binary"), "features")

    def compared(pairs: DataFrame) -> DataFrame:
        one = features.select(F.col("doc_id").alias("a"), F.col("features").alias("one"))
        two = features.select(F.col("doc_id").alias("b"), F.col("features").alias("two"))
        return pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInArrow(_compared(similarity), "a long, b long, apart long, linked boolean")

    # Compare each set with one leader: the most connected set of a signature group, from the group pair that shares most signatures.
    leaders = members.groupBy("signature").agg(F.max(F.struct("weight", "doc_id")).alias("top")).select("signature", F.col("top.doc_id").alias("a"))
    pairs = members.join(leaders, "signature").where("doc_id <> a").groupBy("a", F.col("doc_id").alias("b")).agg(F.sum("times").alias("times"))
    first = kept(compared(pairs.groupBy("b").agg(F.max(F.struct("times", "a")).alias("best")).select("best.a", "b")), "first")
    settled = first.where("linked").select("a", "b")
    placed = candidates.join(first.withColumnsRenamed({"b": "doc_id", "a": "leader"}), "doc_id", "left").join(components(settled), "doc_id", "left")
    own = F.col("doc_id")
    placed = kept(placed.select("doc_id", F.coalesce("leader", own).alias("leader"), F.coalesce("apart", F.lit(0)).alias("apart"), F.coalesce("linked", F.lit(True)).alias("linked"), F.coalesce("root", own).alias("root")), "placed")

    # What shares signatures and is not yet in one group stays open.
    rooted = members.join(placed.select("doc_id", "root"), "doc_id")
    mixed = rooted.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("signature")
    still = kept(members.join(mixed, "signature").select("signature", "doc_id", "times", "needed"), "open")
    met = placed.join(still.select("doc_id").distinct(), "doc_id")
    counted = features.join(met.select("doc_id").union(met.select("leader")).distinct(), "doc_id", "left_semi")
    packed = counted.mapInArrow(_packed_features(buckets_for(features, BUCKET_BYTES)), PACKED)
    alone = packed.groupBy("bucket").applyInArrow(_alone, "doc_id long, alone long").groupBy("doc_id").agg(F.sum("alone").alias("alone"))
    sizes = counted.select("doc_id", (F.length("features") / 8).cast("long").alias("size"))
    known = met.join(sizes, "doc_id").join(alone, "doc_id", "left").withColumn("alone", F.coalesce("alone", F.lit(0)))
    known = kept(known.where(F.col("alone") <= (1 - similarity) * F.col("size") + 1e-6), "known")

    def side(frame: DataFrame, name: str) -> DataFrame:
        return frame.withColumnsRenamed({column: f"{column}_{name}" for column in frame.columns if column not in ("signature", "times")})

    most = (F.col("size_a") + F.col("size_b")) * (1 - similarity) / (1 + similarity) + 1e-6
    possible = (F.col("root_a") != F.col("root_b")) & (F.abs(F.col("size_a") - F.col("size_b")) <= most) & (F.col("alone_a") + F.col("alone_b") <= most)
    # Both differ from the leader; only differences that neither has alone can be common to both.
    common = F.least(*(F.greatest(F.col(f"apart_{x}") - F.col(f"alone_{x}"), F.lit(0)) for x in "ab"))
    apart = F.col("apart_a") + F.col("apart_b") - 2 * common
    once = F.col("linked_b") | (F.col("doc_id_a") < F.col("doc_id_b"))
    led = side(known.where("not linked"), "a").join(side(known, "b"), (F.col("leader_a") == F.col("leader_b")) & once & possible & (apart <= most))
    signed = still.join(known, "doc_id")
    meeting = side(signed, "a").join(side(signed.drop("times"), "b"), "signature").where((F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("leader_a") != F.col("leader_b")) & possible)
    enough = meeting.groupBy("doc_id_a", "doc_id_b").agg(F.sum("times").alias("times"), F.max(F.greatest("needed_a", "needed_b")).alias("needed")).where("times >= needed")
    rest = led.select("doc_id_a", "doc_id_b").union(enough.select("doc_id_a", "doc_id_b")).toDF("a", "b")
    # Only one document of each class takes part in the search; its copies follow it.
    found = kept(components(compared(rest).where("linked").select("a", "b").union(settled)).toDF("own", "found"), "found")
    classed = sets.select("doc_id", "n_shingles").join(copies, "doc_id", "left").withColumn("own", F.coalesce("root", "doc_id"))
    return classed.join(found, "own", "left").select("doc_id", "n_shingles", F.coalesce("found", "own").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, and all documents that are linked with nothing, with all their columns.

    The smallest ``doc_id`` of a group stays. A row without ``doc_id`` goes by
    a hash of its text instead. Of rows that repeat both ``doc_id`` and text,
    one stays; different texts under one ``doc_id`` stay or go together. Rows
    without words always stay.
    """
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    copies = similar_sets(keyed.select(F.col("_key").alias("doc_id"), "text")).where("doc_id <> component_id").select(F.col("doc_id").alias("_key")).distinct()
    single = keyed.join(copies, "_key", "left_anti").withColumn("_text", F.xxhash64("text"))
    repeated = keyed.where("text rlike '[^ \\t-\\r]'").groupBy("_key", F.xxhash64("text").alias("_text")).count().where("count > 1").drop("count")
    once = single.join(repeated, ["_key", "_text"], "left_semi").dropDuplicates(["_key", "_text"])
    return single.join(repeated, ["_key", "_text"], "left_anti").unionByName(once).select(docs.columns)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Each document's group of near copies: five-word shingles, similarity of 0.8 or more."""
    return similar_sets(spark.read.parquet(f"{source}/documents.parquet"))
