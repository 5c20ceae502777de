"""Write token ids as word-aligned coded blocks, and read them back.

The files are Parquet, which every store and Spark reader handles; a row is one
chunk of whole documents: their keys and numbers of ids, and the ids of all of
them as the parts that :mod:`wordcoding` makes.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialise
from .packing import encoded_slices
from .tables import small_side
from .wordcoding import decode, encode

_CHUNK = "part int, chunk int, {key} array<{kind}>, n_tokens array<long>, n_ids long, words binary, block_ends binary, escapes binary"


def write_token_files(docs: DataFrame, root: str, tokenizer: str, end_id: int, key: str = "doc_id") -> None:
    """Encode each whole ``text``, close it with ``end_id`` and write ids below ``root`` in ascending key order.

    Null texts are empty.  Rows are dealt by key ranges, so ``part`` and then
    ``chunk`` give the order over all files.  Rows with equal keys follow each
    other, ordered by text; null keys come first.
    """
    kind = docs.schema[key].dataType.simpleString()

    def chunks(batches):
        part, chunk = TaskContext.get().partitionId(), 0
        for batch in batches:
            keys = batch.column(0)
            for first, ids, borders in encoded_slices(batch.column(1), tokenizer, end_id):
                words, block_ends, escapes = encode(ids)
                sizes = np.diff(borders)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "chunk": pa.array([chunk], pa.int32()),
                    key: pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), keys.slice(first, len(sizes))),
                    "n_tokens": pa.array([sizes], pa.list_(pa.int64())), "n_ids": pa.array([len(ids)], pa.int64()),
                    "words": [words.astype("<u8").tobytes()], "block_ends": [block_ends.astype("<i8").tobytes()],
                    "escapes": [escapes.astype("<u8").tobytes()]})
                chunk += 1

    (docs.select(key, "text").repartitionByRange(key).sortWithinPartitions(key, "text")
     .mapInArrow(chunks, _CHUNK.format(key=f"`{key}`", kind=kind)).write.parquet(root))


def read_token_files(spark: SparkSession, root: str, key: str = "doc_id") -> DataFrame:
    """Per document ``key, start, n_tokens, ids_crc32``, decoded from the files below ``root``.

    ``start`` is the number of ids of all documents before it, and the checksum
    covers the ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(root)
    kind = files.schema[key].dataType.elementType.simpleString()

    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                part, chunk, count = (batch.column(k)[row].as_py() for k in (0, 1, 4))
                words, block_ends, escapes = (np.frombuffer(batch.column(k)[row].as_buffer(), t)
                                              for k, t in ((5, "<u8"), (6, "<i8"), (7, "<u8")))
                data = memoryview(decode(words, block_ends, escapes, count).astype("<u4")).cast("B")
                sizes = np.asarray(batch.column(3)[row].values)
                ends = np.cumsum(sizes)
                starts = ends - sizes
                crcs = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), part, np.int32)), pa.array(np.full(len(sizes), chunk, np.int32)),
                     batch.column(2)[row].values, pa.array(starts), pa.array(sizes), pa.array(crcs, pa.int64())],
                    ["_part", "_chunk", key, "start", "n_tokens", "ids_crc32"])

    # Offsets of parts first, then of chunks in their part, so that no window spans more than one part's chunks.
    chunks = files.select("part", "chunk", "n_ids")
    before = lambda by, order: Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(before([], "part")), F.lit(0)).alias("_of_part"))
    offsets = chunks.join(parts, "part").select(
        "part", "chunk",
        (F.col("_of_part") + F.coalesce(F.sum("n_ids").over(before(["part"], "chunk")), F.lit(0))).alias("_before"))
    read = files.mapInArrow(documents, f"_part int, _chunk int, `{key}` {kind}, start long, n_tokens long, ids_crc32 long")
    joined = read.join(small_side(materialise(offsets)), (F.col("_part") == F.col("part")) & (F.col("_chunk") == F.col("chunk")))
    return joined.select(key, (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32")
