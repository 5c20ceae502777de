"""Exact Jaccard similarity join of texts on their word n-grams.

Most texts share few n-grams with any other, so the join first finds which
n-grams occur in several texts, each by a hash in one bucket.  Only texts with
enough shared n-grams for a partner go on: those that share one of their rarest
n-grams form clusters, and a prefix tree groups each cluster's sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialise
from .components import connected_components
from .set_trie import SimilarSets
from .wordscan import Words, give_back_memory, mix, text_slices

#: N-grams that one bucket task counts, and sets that one tree holds.
BUCKET_GRAMS = 4_000_000
TREE_SETS = 2000

_SECOND = np.uint64(0x8CB92BA72F3D8DD7)
_SHORT = np.uint64(0xA0761D6478BD642F)

#: Stands for an n-gram's set where several sets of a slice have it; a slice lists fewer sets than this.
_SEVERAL = 0xFFFF
_LISTED = np.dtype([("key", "V16"), ("size", "<u4")])
_SENT = np.dtype([("low", "<u4"), ("high", "<u2"), ("owner", "<u2")])
_OFTEN = np.dtype([("place", "<u4"), ("times", "<u4")])
#: What is known of n-grams that several sets have; kept as columns, which compress better than records.
_SHARED = {"grams": "<u8", "slices": "<i8", "spread": "<u4", "codes": "<u4"}


def gram_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct ``width``-word n-grams, A-Z lower-cased.

    A text with fewer words has its whole word sequence as its only element; one without words has none.
    """
    words = Words(texts, fold_case=True)
    hashes = words.hashes()
    grams, first = words.windows(hashes, width)
    borders = np.searchsorted(first, words.first)
    out = [np.unique(grams[a:b]) for a, b in zip(borders[:-1].tolist(), borders[1:].tolist())]
    counts = np.diff(words.first)
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        whole = np.array([counts[row]], np.uint64) * _SHORT
        for k in range(words.first[row], words.first[row + 1]):
            whole = mix(whole ^ hashes[k])
        out[row] = whole
    return out


def _key(grams: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    return mix(grams).sum().tobytes() + mix(grams ^ _SECOND).sum().tobytes()


def text_sets(docs: DataFrame, id_column: str, width: int) -> DataFrame:
    """``id_column, n_shingles, _set`` per row; ``_set`` identifies the set and is null if it is empty."""
    kind = docs.schema[id_column].dataType.simpleString()

    def describe(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                sets = gram_sets(texts, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array([len(x) for x in sets], pa.int64()),
                     pa.array([_key(x) if len(x) else None for x in sets], pa.binary())], [id_column, "n_shingles", "_set"])

    return docs.select(id_column, "text").mapInArrow(describe, f"`{id_column}` {kind}, n_shingles long, _set binary")


def _rows_of(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    """A binary column whose rows are the spans of ``values`` between ``borders``."""
    offsets = pa.py_buffer((borders * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(borders) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def _joined(column: pa.ChunkedArray, kind) -> tuple[np.ndarray, np.ndarray]:
    """The values in all rows of a binary column, and how many each row holds; null rows hold none."""
    kind = np.dtype(kind)
    parts = [np.frombuffer(x.as_buffer(), kind) if x.is_valid else np.zeros(0, kind) for x in column]
    return np.concatenate([np.zeros(0, kind), *parts]), np.array([len(x) for x in parts], np.int64)


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of ``counts`` entries from each of ``starts`` on."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _parts(slices: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` gathers what is known of each slice."""
    return (mix(slices.astype(np.uint64)) >> np.uint64(32)).astype(np.int64) % parts


def _slice_rows(sets: dict[bytes, np.ndarray], number: int, buckets: int) -> pa.RecordBatch:
    """One row that lists a slice's sets, and one row of n-grams per bucket of hashes."""
    listed = np.zeros(len(sets), _LISTED)
    listed["key"] = np.frombuffer(b"".join(sets), "V16")
    listed["size"] = [len(x) for x in sets.values()]
    grams = np.concatenate(list(sets.values()))
    order = np.argsort(grams, kind="stable")
    grams, owners = grams[order], np.repeat(np.arange(len(sets), dtype=np.uint16), listed["size"])[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    times = np.diff(np.append(first, len(grams)))
    grams, several = grams[first], times > 1
    sent = np.zeros(len(grams), _SENT)
    sent["low"], sent["high"] = grams.astype(np.uint32), (grams >> np.uint64(32)).astype(np.uint16)
    sent["owner"] = np.where(several, _SEVERAL, owners[first])
    often = np.zeros(int(several.sum()), _OFTEN)
    often["place"], often["times"] = np.arange(len(often)), times[several]

    bucket = ((grams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)  # rises with the hash
    used, starts = np.unique(bucket, return_index=True)
    borders = np.append(starts, len(grams))
    own = len(used)
    none = lambda count: pa.nulls(count, pa.binary())
    return pa.RecordBatch.from_arrays([
        pa.array(np.append(used, _parts(np.array([number]), buckets)), pa.int32()), pa.array(np.full(own + 1, number), pa.int64()),
        pa.concat_arrays([_rows_of(sent, borders), none(1)]),
        pa.concat_arrays([_rows_of(often, np.concatenate([[0], np.cumsum(several)])[borders]), none(1)]),
        pa.concat_arrays([none(own), pa.array([listed.tobytes()], pa.binary())]),
        pa.concat_arrays([none(own), pa.array([owners[_spans(first[several], times[several])].tobytes()], pa.binary())]),
        pa.concat_arrays([none(own), pa.array([times[several].astype(np.uint32).tobytes()], pa.binary())]),
    ], ["bucket", "slice", "sent", "often", "listed", "members", "times"])


def _dealt_grams(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """All n-grams in packed rows, one per slice of texts and bucket of hashes, and one row per slice that lists its sets.

    An n-gram is sent once per slice, in eight bytes: the 48 low bits of its
    hash (the bucket holds the high ones) and its set's place in the slice.
    Which sets have it, if several do, stays with the slice's list, so a very
    common n-gram is one entry per slice.  Slices are numbered, so rows are
    sorted first: a repeated task gives the same slices.
    """
    def deal(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                sets = [(_key(x), x) for x in gram_sets(texts, width) if len(x)]
                for at in range(0, len(sets), _SEVERAL):
                    yield _slice_rows(dict(sets[at:at + _SEVERAL]), number, buckets)
                    number += 1

    return docs.select("text").sortWithinPartitions(F.xxhash64("text")).mapInArrow(
        deal, "bucket int, slice long, sent binary, often binary, listed binary, members binary, times binary")


def _shared_grams(table: pa.Table, parts: int) -> pa.Table:
    """Of one bucket: the n-grams that several sets have, and how many have each.  Lists of sets pass through."""
    sent, counts = _joined(table.column("sent"), _SENT)
    often, _ = _joined(table.column("often"), _OFTEN)
    several = sent["owner"] == _SEVERAL
    times, codes = np.ones(len(sent), np.uint32), sent["owner"].astype(np.uint32)
    times[several] = often["times"]
    codes[several] += often["place"]
    grams = sent["high"].astype(np.uint64) << np.uint64(32) | sent["low"]
    del sent, several, often
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    first = np.flatnonzero(np.append(len(ranked) > 0, ranked[1:] != ranked[:-1])[:len(ranked)])
    ranked = times[order]
    spread = np.add.reduceat(ranked, first) if len(first) else ranked
    spread = np.repeat(spread, np.diff(np.append(first, len(grams))))
    kept, spread = order[spread > 1], spread[spread > 1]
    del order, ranked, times
    slices = table.column("slice").to_numpy()[np.searchsorted(np.cumsum(counts), kept, "right")]
    # Packed by the part that gathers a slice, so that rows don't multiply with slices.
    part = _parts(slices, parts)
    order = np.lexsort((slices, part))
    used, counts = np.unique(part, return_counts=True)
    borders = np.append(0, np.cumsum(counts))
    # Buckets may repeat the 48 bits that are kept; their number tells them apart.
    high = np.uint64(table.column("bucket")[0].as_py() & 0xFFFF) << np.uint64(48)
    shared = {"grams": grams[kept] | high, "slices": slices, "spread": spread, "codes": codes[kept]}
    lists = table.filter(pc.is_valid(table.column("listed")))
    none = lambda kind: pa.nulls(len(used), kind)
    return pa.concat_tables([
        pa.table({"part": pa.array(used, pa.int32()), "slice": none(pa.int64()),
                  **{name: _rows_of(shared[name][order].astype(kind), borders) for name, kind in _SHARED.items()},
                  "listed": none(pa.binary()), "members": none(pa.binary()), "times": none(pa.binary())}),
        pa.table({"part": pa.array(_parts(lists.column("slice").to_numpy(), parts), pa.int32()), "slice": lists.column("slice"),
                  **{name: pa.nulls(lists.num_rows, pa.binary()) for name in _SHARED},
                  **{name: lists.column(name) for name in ("listed", "members", "times")}})])


def _candidates(table: pa.Table, percent: int) -> pa.Table:
    """Sets that share at least ``percent`` hundredths of their n-grams, from what all buckets say of some slices."""
    grams, slices, spread, codes = (_joined(table.column(name), kind)[0] for name, kind in _SHARED.items())
    lists = table.filter(pc.is_valid(table.column("listed"))).sort_by("slice")
    listed, counts = _joined(lists.column("listed"), _LISTED)
    members, _ = _joined(lists.column("members"), np.uint16)
    times, places = _joined(lists.column("times"), np.uint32)
    times = times.astype(np.int64)
    at = np.searchsorted(lists.column("slice").to_numpy(), slices)
    base, codes = (np.cumsum(counts) - counts)[at], codes.astype(np.int64)
    several = codes >= _SEVERAL
    place = (np.cumsum(places) - places)[at[several]] + codes[several] - _SEVERAL
    repeats = np.ones(len(grams), np.int64)
    repeats[several] = times[place]
    owner = np.repeat(base + np.where(several, 0, codes), repeats)
    owner[np.repeat(several, repeats)] += members[_spans((np.cumsum(times) - times)[place], times[place])]
    sizes = listed["size"].astype(np.int64)
    kept = 100 * np.bincount(owner, minlength=len(sizes)) >= percent * sizes
    rows, owner = np.repeat(np.arange(len(grams)), repeats)[kept[owner]], owner[kept[owner]]
    order = np.lexsort((grams[rows], owner))
    rows, owner = rows[order], owner[order]
    borders = np.append(0, np.searchsorted(owner, np.flatnonzero(kept), "right"))
    return pa.table({"_set": pa.array([key.tobytes() for key in listed["key"][kept]], pa.binary()), "size": pa.array(sizes[kept]),
                     "grams": _rows_of(grams[rows], borders), "spread": _rows_of(spread[rows], borders)})


def _leanly(function: Callable[[pa.Table, int], pa.Table], setting: int) -> Callable[[pa.Table], pa.Table]:
    """The function of one group, with the memory it worked in returned after each."""
    def call(table: pa.Table) -> pa.Table:
        out = function(table, setting)
        give_back_memory()
        return out
    return call


def _rarest(percent: int):
    """Per set the n-grams of which a partner must have one: the rarest ones, beyond what it may lack."""
    def rarest(batches):
        for batch in batches:
            sets, grams = [], []
            for key, size, own, spread in zip(*(batch.column(k) for k in range(4))):
                own, spread = np.frombuffer(own.as_buffer(), "<i8"), np.frombuffer(spread.as_buffer(), "<u4")
                least = -(-percent * size.as_py() // 100)
                kept = own[np.lexsort((own, spread))][:max(0, len(own) - least + 1)]
                grams.append(kept)
                sets += [key.as_py()] * len(kept)
            if sets:
                yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), pa.array(np.concatenate(grams))], ["_set", "gram"])
    return rarest


def _group_sets(percent: int):
    def group(table: pa.Table) -> pa.Table:
        keys = table.column("_set").to_pylist()
        grams = [np.frombuffer(x.as_buffer(), "<u8") for x in table.column("grams")]
        first = SimilarSets(percent).group(grams, table.column("size").to_pylist())
        return pa.Table.from_pydict({"a": pa.array(keys, pa.binary()), "b": pa.array([keys[k] for k in first], pa.binary())})
    return group


def similar_sets(docs: DataFrame, n_grams: int, width: int, percent: int) -> DataFrame:
    """``node, component`` of the distinct n-gram sets that are linked to others, as :func:`text_sets` names them."""
    buckets = max(-(-n_grams // BUCKET_GRAMS), docs.sparkSession.sparkContext.defaultParallelism)
    shared = _dealt_grams(docs, width, buckets).groupBy("bucket").applyInArrow(
        _leanly(_shared_grams, buckets),
        "part int, slice long, grams binary, slices binary, spread binary, codes binary, listed binary, members binary, times binary")
    # Slices may repeat a set.
    candidates = materialise(shared.groupBy("part").applyInArrow(
        _leanly(_candidates, percent), "_set binary, size long, grams binary, spread binary").dropDuplicates(["_set"]))

    rare = candidates.mapInArrow(_rarest(percent), "_set binary, gram long")
    heads = rare.groupBy("gram").agg(F.min("_set").alias("b"), F.count("*").alias("n")).where("n > 1")
    clusters = connected_components(rare.join(heads, "gram").select(F.col("_set").alias("a"), "b").distinct())

    # A cluster too large for one tree is cut into blocks, and each two blocks share a tree.
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / TREE_SETS).alias("blocks"))
    block = F.pmod(F.xxhash64("_set"), F.col("blocks"))
    dealt = (candidates.select("_set", "size", "grams").join(clusters.join(sizes, "component"), F.col("_set") == F.col("node"))
             .withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where((F.col("blocks") == 1) | (F.col("own") != F.col("other")))
             .select("_set", "size", "grams", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    edges = dealt.groupBy("component", "low", "high").applyInArrow(_group_sets(percent), "a binary, b binary")
    return connected_components(edges)


def jaccard_components(docs: DataFrame, id_column: str = "doc_id", width: int = 4, percent: int = 85) -> DataFrame:
    """``id_column, n_shingles, component_id`` of every row.

    Rows link when their sets of ``width``-word n-grams have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the
    smallest id that links reach, the row's own included.  Texts without words
    (null, empty, white space) link with nothing.  Rows that repeat an id are
    rows of their own.
    """
    sets = materialise(text_sets(docs, id_column, width))
    n_grams = sets.agg(F.sum("n_shingles")).first()[0] or 0
    linked = similar_sets(docs, n_grams, width, percent)
    grouped = sets.join(linked, F.col("_set") == F.col("node"), "left").select(
        id_column, "n_shingles", F.coalesce("component", "_set").alias("_group"))
    grouped = materialise(grouped)
    least = grouped.where(F.col("_group").isNotNull()).groupBy(F.col("_group").alias("_of")).agg(F.min(id_column).alias("_least"))
    return grouped.join(least, F.col("_group") == F.col("_of"), "left").select(
        id_column, "n_shingles", F.coalesce("_least", id_column).alias("component_id"))
