"""Best-fit packing of documents into fixed-length training sequences.

Each task reads its documents once and keeps a fixed number of sequences open.
A piece goes into the open sequence with the least room that still holds it.
A bitset with one bit per amount of free space finds that sequence in one
step. When too many are open, the fullest closes. Nothing is shuffled or
collected, and memory is bounded by the open sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from struct import pack

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltgrid.llm.common import map_arrow
from voltgrid.llm.tokens import shared_encoder

OPEN_SEQUENCES = 1024
# Sequences handed to Spark at a time.
BATCH_ROWS = 512

SCHEMA = ("sequence_id bigint, ids binary, "
          "pieces array<struct<doc_id:bigint,piece:int,start:bigint,length:bigint,offset:bigint>>")


class BestFit:
    """Open sequences by free space. ``add`` and ``close`` return the sequences that are finished."""

    def __init__(self, capacity: int, open_sequences: int):
        self._capacity, self._limit, self._open = capacity, open_sequences, 0
        self._free = 0  # bit n: some open sequence has room for exactly n ids
        self._by_free: list[list[list]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> list:
        sequence = self._by_free[free].pop()
        if not self._by_free[free]:
            self._free &= ~(1 << free)
        self._open -= 1
        return sequence

    def add(self, item: object, length: int) -> list[list]:
        done = []
        fitting = self._free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self._capacity, []
            if self._open == self._limit:
                done.append(self._take((self._free & -self._free).bit_length() - 1))
        sequence.append(item)
        free -= length
        if free:
            self._by_free[free].append(sequence)
            self._free |= 1 << free
            self._open += 1
        else:
            done.append(sequence)
        return done

    def close(self) -> list[list]:
        return [sequence for same in self._by_free for sequence in same]


def _pieces(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[tuple]:
    """Cuts ids (4 bytes each) into full pieces after a first one that may be shorter."""
    total = len(ids) // 4
    end = total % capacity or capacity
    start = piece = 0
    while start < total:
        yield doc_id, piece, start, end - start, ids[4 * start:4 * end]
        start, end, piece = end, end + capacity, piece + 1


def _pack(batches: Iterator[pa.RecordBatch], definition: str, capacity: int, open_sequences: int,
          end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, packer, end = shared_encoder(definition), BestFit(capacity, open_sequences), pack("<I", end_id)
    number = TaskContext.get().partitionId() << 40
    kind = pa.schema([("sequence_id", pa.int64()), ("ids", pa.binary()), ("pieces", pa.list_(pa.struct(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
         ("offset", pa.int64())])))])
    ready: list[list] = []

    def rows() -> pa.RecordBatch:
        nonlocal number
        columns: tuple[list, list, list] = ([], [], [])
        for sequence in ready:
            placed, offset = [], 0
            for doc_id, piece, start, length, _ in sequence:
                placed.append({"doc_id": doc_id, "piece": piece, "start": start, "length": length, "offset": offset})
                offset += length
            for column, value in zip(columns, (number, b"".join([item[4] for item in sequence]), placed)):
                column.append(value)
            number += 1
        ready.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], schema=kind)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for item in _pieces(doc_id, encoder.encode(text.as_py() or "") + end, capacity):
                ready += packer.add(item, item[3])
                if len(ready) >= BATCH_ROWS:
                    yield rows()
    for sequence in packer.close():
        ready.append(sequence)
        if len(ready) >= BATCH_ROWS:
            yield rows()
    yield rows()


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0,
                   open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Training sequences of at most ``capacity`` token ids from ``doc_id`` and ``text``.

    Every document ends with ``end_id``; only documents over ``capacity`` are
    cut. Returns ``sequence_id``, ``ids`` (little-endian unsigned 32-bit) and
    ``pieces`` (``doc_id``, ``piece``, ``start`` in the document, ``length``,
    ``offset`` in the sequence). A null or empty text is its end id alone.
    Repeated rows are packed each time they stand. Null ids stay null. An empty
    table gives no sequences, and other columns are ignored.
    """
    run = partial(_pack, definition=definition, capacity=capacity, open_sequences=open_sequences, end_id=end_id)
    return map_arrow(docs.select(F.col("doc_id").cast("bigint"), "text"), run, SCHEMA)


def piece_placements(sequences: DataFrame) -> DataFrame:
    """One row per piece: where it lies, and the CRC-32 of its ids."""
    placed = sequences.select("sequence_id", "ids", F.explode("pieces").alias("p"))
    own = F.substring("ids", (4 * F.col("p.offset") + 1).cast("int"), (4 * F.col("p.length")).cast("int"))
    return placed.select("p.doc_id", "p.piece", "p.start", "p.length", F.crc32(own).alias("ids_crc32"),
                         "sequence_id", "p.offset")
