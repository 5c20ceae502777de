"""Pack documents into training sequences with the sum-of-squares rule."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import word_encoder
from .wordscan import text_slices


def encoded_slices(texts: pa.Array, tokenizer: str, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, ids, borders)`` of slices of texts; ``end_id`` closes each text (null is empty)."""
    encoder = word_encoder(tokenizer)
    for first, part in text_slices(texts):
        ids, lengths = encoder.encode(part)
        ends = np.cumsum(lengths)
        yield first, np.insert(ids, ends, end_id).astype("<u4"), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, key: str = "doc_id") -> DataFrame:
    """Encode ``text`` and cut it into pieces of at most ``length`` ids.

    Returns ``key, piece, start, length, ids_crc32``; only the last piece of a
    document may be shorter.  Null and empty texts have one piece, the end id.
    """
    kind = docs.schema[key].dataType.simpleString()

    def pieces(batches):
        for batch in batches:
            keys = batch.column(0)
            for first, ids, borders in encoded_slices(batch.column(1), tokenizer, end_id):
                sizes = np.diff(borders)
                counts = -(-sizes // length)
                row = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * length
                size = np.minimum(length, sizes[row] - start)
                at, data = borders[row] + start, memoryview(ids).cast("B")
                crcs = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + size).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(first + row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(size, pa.int64()), pa.array(crcs, pa.int64())],
                    [key, "piece", "start", "length", "ids_crc32"])

    return docs.select(key, "text").mapInArrow(
        pieces, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


_ABSENT = 1 << 60


class SumOfSquares:
    """Open bins counted by the room they have left.

    An item goes to the open bin whose choice makes the sum of squared counts
    smallest; a new bin opens only when no open one has room.  That keeps every
    kind of gap rare, so later items find a bin they fill exactly.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        #: How many open bins have each room; room 0 is closed and never counts.
        self.counts = np.zeros(capacity + 1, np.int64)
        #: The same, but far below zero for rooms that no bin has.
        self.present = np.full(capacity + 1, -_ABSENT)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.opened = 0

    def _count(self, room: int, change: int) -> None:
        if room:
            self.counts[room] += change
            self.present[room] = self.counts[room] or -_ABSENT

    def place(self, size: int) -> tuple[int, int]:
        """Bin and offset for an item of 1 to ``capacity``."""
        # Half the change of the sum, less one, when room g shrinks to g - size.
        change = self.counts[:self.capacity - size + 1] - self.present[size:]
        room = int(change.argmin()) + size
        if self.bins[room]:
            number = self.bins[room].pop()
            self._count(room, -1)
        else:
            room, number, self.opened = self.capacity, self.opened, self.opened + 1
        if room > size:
            self.bins[room - size].append(number)
            self._count(room - size, 1)
        return number, self.capacity - room


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; no sequence holds more than ``length`` ids.

    Rows are dealt by a hash of all columns.  Every partition packs its rows
    from the longest down, as they come, and keeps only its open bins, so its
    size is no limit.  The fixed order makes a repeated task give the same
    sequences.  Lengths must be from 1 to ``length``.
    """
    spread = F.xxhash64(*pieces.columns)
    dealt = pieces.withColumn("_order", spread).repartition("_order").sortWithinPartitions(
        F.desc("length"), "_order").drop("_order")

    def place(batches):
        packer, base = SumOfSquares(length), TaskContext.get().partitionId() << 40
        for batch in batches:
            spots = [packer.place(size) for size in batch.column("length").to_pylist()]
            if spots:
                number, offset = np.array(spots, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(base + number), pa.array(offset)],
                    [*batch.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.mapInArrow(place, f"{schema}, sequence_id long, offset long")
