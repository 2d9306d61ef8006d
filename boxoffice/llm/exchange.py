"""Exchange of many small records by hash bucket, packed into compressed Arrow blocks.

Sampled passages number many times the documents. Sent as single rows they
would cost more in row headers than in content; packed by bucket they travel
compressed, and each bucket is one group for ``applyInArrow``. The number of
buckets follows the size of the input, so a bucket's size does not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from boxoffice.llm import symbols

PACKED = "bucket int, packed binary"
_OPTIONS = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
_SCHEMA = pa.schema([("bucket", pa.int32()), ("packed", pa.binary())])


def estimated_bytes(frame: DataFrame) -> int:
    """The optimizer's estimate of the frame's size, from the sizes of the files it reads."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def buckets_for(frame: DataFrame, bytes_each: int) -> int:
    """How many buckets spread the frame's estimated size at ``bytes_each``."""
    return int(min(max(estimated_bytes(frame) // bytes_each, 16), 1 << 30))


class Packer:
    """Collects record batches with a bucket for each row, and gives them out as packed blocks."""

    def __init__(self, buckets: int, limit: int = 32 << 20):
        self.buckets, self.limit, self.held, self.size = buckets, limit, [], 0

    def add(self, hashes: np.ndarray, records: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        self.held.append(((hashes % np.uint64(self.buckets)).astype(np.int32), records))
        self.size += records.nbytes
        if self.size >= self.limit:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self.held:
            return
        buckets = np.concatenate([x for x, _ in self.held])
        records = pa.Table.from_batches([x for _, x in self.held]).combine_chunks()
        self.held, self.size = [], 0
        order = np.argsort(buckets, kind="stable")
        records, buckets = records.take(pa.array(order)).combine_chunks(), buckets[order]
        first = np.flatnonzero(np.diff(buckets, prepend=-1))
        blocks = []
        for start, stop in zip(first.tolist(), [*first[1:].tolist(), len(buckets)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, records.schema, options=_OPTIONS) as out:
                out.write_table(records.slice(start, stop - start))
            blocks.append(sink.getvalue().to_pybytes())
        for at in range(0, len(first), 256):
            yield pa.record_batch([pa.array(buckets[first[at : at + 256]]), pa.array(blocks[at : at + 256], pa.binary())], schema=_SCHEMA)


def unpacked(group: pa.Table) -> pa.Table:
    """The records of one bucket."""
    return pa.concat_tables(pa.ipc.open_stream(x.as_buffer()).read_all() for x in group["packed"].combine_chunks()).combine_chunks()


def _document_hashes(ids: pa.Array) -> np.ndarray:
    return symbols.mixed(pc.fill_null(ids, 0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))


def packed_ranges(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray, buckets: int) -> pa.Table:
    """Ranges of documents' texts as packed blocks, in the buckets that :func:`edit_texts` gives the documents."""
    packer = Packer(buckets)
    records = pa.record_batch({"doc_id": docs, "start": starts, "stop": stops})
    return pa.Table.from_batches([*packer.add(_document_hashes(records["doc_id"]), records), *packer.flush()], _SCHEMA)


def joined_ranges(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping ranges of a document as one; all are equally long."""
    docs, starts, stops = found[:, np.lexsort((found[1], found[0]))]
    fresh = np.ones(len(docs), bool)
    fresh[1:] = (docs[1:] != docs[:-1]) | (starts[1:] > stops[:-1])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(docs)) - 1 if len(first) else first
    return docs[first], starts[first], stops[last]


def edit_texts(texts: DataFrame, ranges: DataFrame, buckets: int, edit: Callable[..., pa.Table], schema: str) -> DataFrame:
    """Bring documents and the ranges found in them together, and apply ``edit`` to each bucket of documents.

    ``edit`` gets the ids, the texts, and for each range its row among them,
    its start and its stop.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(buckets)
        for batch in symbols.text_slices(batches, limit=4 << 20):
            yield from packer.add(_document_hashes(batch["doc_id"]), batch)
        yield from packer.flush()

    def apply(group: pa.Table) -> pa.Table:
        blocks = [pa.ipc.open_stream(x.as_buffer()).read_all() for x in group["packed"].combine_chunks()]
        found = [x for x in blocks if "start" in x.column_names]
        documents = [x for x in blocks if "text" in x.column_names]
        rows = pa.concat_tables(documents).combine_chunks()
        ids = rows["doc_id"].combine_chunks()
        at = (np.zeros(0, np.int64),) * 3
        if found:
            found = pa.concat_tables(found).sort_by("doc_id")
            keys = found["doc_id"].to_numpy()
            wanted = pc.fill_null(ids, -1).to_numpy(zero_copy_only=False)
            low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
            places = symbols.ragged(low, high - low)
            at = np.repeat(np.arange(len(ids)), high - low), found["start"].to_numpy()[places], found["stop"].to_numpy()[places]
        return edit(ids, rows["text"].combine_chunks(), *at)

    return texts.mapInArrow(pack, PACKED).union(ranges).groupBy("bucket").applyInArrow(apply, schema)
