"""Token ids in compact binary files: patched frame-of-reference blocks.

A file holds the documents of one range of ids, in ascending order. Its ids
form blocks of 256. A block stores the smallest id, the others less that id
in a fixed number of bits, and apart from these the few that need more bits
(its exceptions). The width is the percentile of the bit lengths that makes
the block smallest.

Layout, all little-endian::

    blocks      4 * width 64-bit words, then exceptions: 1 byte place each, then 4 bytes value each
    doc ids     int64 each
    doc starts  int64 each, and the number of ids as the last
    block index start uint64, minimum uint32, width uint8, exceptions uint16, each as one array
    trailer     number of documents, ids and blocks as int64, then the 8 bytes PFORIDS1

Any document can be read by its block starts alone, without decoding others.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm import symbols
from boxoffice.llm.encoding import encoder, tokenizer_file
from boxoffice.llm.exchange import buckets_for
from boxoffice.workspace import new_folder

BLOCK = 256
MAGIC = b"PFORIDS1"
PERCENTILES = (0.90, 0.96, 0.99, 1.0)
END_ID = 2
FILE_BYTES = 16 << 20
#: Text encoded at a time: the more, the fewer pieces are looked up again.
TEXT_BYTES = 2 << 20


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 256 values below ``2 ** width`` as rows of ``4 * width`` words."""
    words = np.zeros((4 * width, len(values)), np.uint64)
    for i, column in enumerate(np.ascontiguousarray(values.T).astype(np.uint64)):
        word, shift = divmod(i * width, 64)
        if width:
            words[word] |= column << np.uint64(shift)
            if shift + width > 64:
                words[word + 1] |= column >> np.uint64(64 - shift)
    return words.T


def unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of :func:`pack_bits`."""
    values = np.zeros((BLOCK, len(words)), np.uint64)
    columns = np.ascontiguousarray(words.T)
    for i in range(BLOCK if width else 0):
        word, shift = divmod(i * width, 64)
        values[i] = columns[word] >> np.uint64(shift)
        if shift + width > 64:
            values[i] |= columns[word + 1] << np.uint64(64 - shift)
    return (values & np.uint64((1 << width) - 1)).T


def encode_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of the ids, whose number is a multiple of 256: bytes, and each block's size, minimum, width and exceptions."""
    blocks = ids.reshape(-1, BLOCK).astype(np.uint32)
    least = blocks.min(1)
    blocks = blocks - least[:, None]
    needed = np.frexp(blocks.astype(np.float64))[1]
    ordered = np.sort(needed.astype(np.int8), 1)
    choices = np.stack([ordered[:, int(p * (BLOCK - 1))] for p in PERCENTILES])
    beyond = np.stack([(needed > w[:, None]).sum(1) for w in choices])
    best = np.argmin(32 * choices + 5 * beyond, 0)
    widths, exceptions = (x[best, np.arange(len(blocks))].astype(np.int64) for x in (choices, beyond))
    sizes = 32 * widths + 5 * exceptions
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        packed = pack_bits(blocks[rows] & np.uint32((1 << width) - 1), width)
        out[starts[rows, None] + np.arange(32 * width)] = np.ascontiguousarray(packed).view(np.uint8).reshape(len(rows), 32 * width)
    row, place = np.nonzero(needed > widths[:, None])
    nth = np.arange(len(row)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    base = (starts + 32 * widths)[row]
    out[base + nth] = place
    values = blocks[row, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    out[(base + exceptions[row] + 4 * nth)[:, None] + np.arange(4)] = values
    return out.tobytes(), sizes, least, widths, exceptions


def decode_blocks(data: np.ndarray, starts: np.ndarray, least: np.ndarray, widths: np.ndarray, exceptions: np.ndarray) -> np.ndarray:
    """The ids of all given blocks."""
    blocks = np.zeros((len(starts), BLOCK), np.uint32)
    starts, widths, exceptions = (x.astype(np.int64) for x in (starts, widths, exceptions))
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        words = data[starts[rows, None] + np.arange(32 * width)].reshape(-1).view("<u8").reshape(len(rows), 4 * width)
        blocks[rows] = unpack_bits(words, width)
    row = np.repeat(np.arange(len(starts)), exceptions)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    base = (starts + 32 * widths)[row]
    values = data[(base + exceptions[row] + 4 * nth)[:, None] + np.arange(4)].reshape(-1).view("<u4")
    blocks[row, data[base + nth]] = values
    return (blocks + least[:, None]).reshape(-1)


class TokenFileWriter:
    """Writes documents' ids to one file, block by block."""

    def __init__(self, path: str):
        system, place = fs.FileSystem.from_uri(path)
        system.create_dir(place.rpartition("/")[0])
        self.out = system.open_output_stream(place)
        self.waiting = np.zeros(0, np.uint32)
        self.docs, self.lengths, self.index = [], [], []

    def add(self, docs: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.docs.append(docs)
        self.lengths.append(lengths)
        self.waiting = np.concatenate([self.waiting, ids])
        whole = len(self.waiting) // BLOCK * BLOCK
        self._write(self.waiting[:whole])
        self.waiting = self.waiting[whole:].copy()

    def _write(self, ids: np.ndarray) -> None:
        if len(ids):
            data, *index = encode_blocks(ids)
            self.out.write(data)
            self.index.append(index)

    def close(self) -> int:
        """Complete the file and return its number of ids."""
        if len(self.waiting):
            self._write(np.pad(self.waiting, (0, BLOCK - len(self.waiting)), "edge"))
        starts = np.concatenate([[0], np.cumsum(np.concatenate(self.lengths))])
        sizes, least, widths, exceptions = (np.concatenate(x) for x in zip(*self.index)) if self.index else (np.zeros(0, np.int64),) * 4
        parts = [(np.concatenate(self.docs), "<i8"), (starts, "<i8"), (np.cumsum(sizes) - sizes, "<u8"), (least, "<u4"), (widths, "<u1"), (exceptions, "<u2")]
        for values, kind in parts:
            self.out.write(values.astype(kind).tobytes())
        self.out.write(np.array([len(starts) - 1, starts[-1], len(sizes)], "<i8").tobytes() + MAGIC)
        self.out.close()
        return int(starts[-1])


class TokenFile:
    """A file of token ids, read by ranges."""

    def __init__(self, path: str):
        system, place = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(place)
        size = self.file.size()
        trailer = self.file.read_at(32, size - 32)
        if trailer[24:] != MAGIC:
            raise ValueError(f"{path} is not a complete token file")
        n_docs, self.n_ids, n_blocks = np.frombuffer(trailer[:24], "<i8").tolist()
        sizes = [8 * n_docs, 8 * (n_docs + 1), 8 * n_blocks, 4 * n_blocks, n_blocks, 2 * n_blocks]
        self.blocks_end = size - 32 - sum(sizes)
        rest = self.file.read_at(sum(sizes), self.blocks_end)
        edges = np.concatenate([[0], np.cumsum(sizes)]).tolist()
        kinds = ("<i8", "<i8", "<u8", "<u4", "<u1", "<u2")
        self.docs, self.starts, self.block_starts, *self.index = (np.frombuffer(rest[low:high], kind) for low, high, kind in zip(edges, edges[1:], kinds))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from place ``start`` to ``stop``."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (stop - 1) // BLOCK + 1
        low = int(self.block_starts[first])
        high = int(self.block_starts[last]) if last < len(self.block_starts) else self.blocks_end
        data = np.frombuffer(self.file.read_at(high - low, low), np.uint8)
        found = decode_blocks(data, self.block_starts[first:last] - np.uint64(low), *(x[first:last] for x in self.index))
        return found[start - first * BLOCK : stop - first * BLOCK]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, fold: bool = False, end_id: int = END_ID) -> DataFrame:
    """Encode every text, close it with ``end_id`` and write all ids to files below ``folder`` in ascending ``doc_id`` order.

    Returns the manifest, one row a file: ``part`` (the files' order),
    ``path`` and ``n_ids``; it is kept as ``folder``/manifest. A file counts
    only if the manifest names it, so what a lost or repeated task leaves
    behind does no harm. A null text counts as empty; rows without ``doc_id``
    come first; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    base = folder if "://" in folder else "file://" + folder.removeprefix("file:")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = f"{base}/ids/{uuid.uuid4().hex}.pfor", None
        for batch in symbols.text_slices(batches, limit=TEXT_BYTES):
            out = out or TokenFileWriter(path)
            ids, offsets = encoder(tokenizer, fold).encode(batch.column("text"))
            keys = batch.column("doc_id").fill_null(-(2**63)).to_numpy(zero_copy_only=False)
            out.add(keys, np.diff(offsets) + 1, np.insert(ids, offsets[1:], end_id).astype(np.uint32))
        if out:
            yield pa.record_batch({"part": pa.array([TaskContext.get().partitionId()]), "path": [path], "n_ids": pa.array([out.close()])})

    ordered = texts.repartitionByRange(buckets_for(texts, FILE_BYTES), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "part long, path string, n_ids long").write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_documents(manifest: DataFrame) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    files = sorted(manifest.collect(), key=lambda row: row["part"])  # one row a file
    before = np.cumsum([0] + [row["n_ids"] for row in files]).tolist()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            file = TokenFile(row["path"])
            for low in range(0, len(file.docs), 512):
                starts = file.starts[low : low + 513]
                ids = file.ids(int(starts[0]), int(starts[-1])).astype("<u4")
                places = (starts - starts[0]).tolist()
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(places, places[1:])]
                keys = pa.array(file.docs[low : low + 512], mask=file.docs[low : low + 512] == -(2**63))
                yield pa.record_batch({"doc_id": keys, "start": starts[:-1] + row["start"], "n_tokens": np.diff(starts), "ids_crc32": pa.array(sums, pa.int64())})

    spark = manifest.sparkSession
    rows = spark.createDataFrame([(row["path"], start) for row, start in zip(files, before)], "path string, start long")
    return rows.repartition(max(len(files), 1)).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_documents(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents' ids to token files and report each document as the files hold it."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return read_documents(write_token_files(docs, tokenizer_file("word_bpe_49k.json"), new_folder(spark, "token-files"), fold=True))
