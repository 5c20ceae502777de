"""Exact near-duplicate search among embeddings by a metric range join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialise
from .components import connected_components

#: Vectors that a pivot stands for; most pivots of one label; vectors compared in one block.
PER_PIVOT = 4096
MOST_PIVOTS = 256
BLOCK = 2048
_ROUNDING = 1e-6


def _unit(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length one, in double precision."""
    rows = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pivots(vectors: DataFrame) -> dict[tuple, np.ndarray]:
    """Per label and length some of the vectors, chosen by hash: one for each ``PER_PIVOT``, at most ``MOST_PIVOTS``.

    Labels that one pivot would stand for need none, so small labels send nothing here, however many there are.
    """
    large = vectors.groupBy("label", "_length").count().where(F.col("count") > PER_PIVOT)
    sizes = {(r["label"], r["_length"]): r["count"] for r in large.collect()}
    share = {k: min(MOST_PIVOTS, -(-n // PER_PIVOT)) / n for k, n in sizes.items()}
    # Twice the wanted share, so that enough come back; the smallest hashes stay.
    rates = F.create_map(*[F.lit(x) for (label, length), s in share.items() for x in (f"{label} {length}", min(1.0, 4 * s))]) \
        if share else F.lit(None)
    draw = F.pmod(F.xxhash64("_row"), F.lit(1 << 40)) / float(1 << 40)
    chosen: dict[tuple, list] = {}
    if share:
        name = F.concat_ws(" ", F.col("label").cast("string"), F.col("_length").cast("string"))
        drawn = vectors.withColumn("_draw", draw).where(F.col("_draw") < F.element_at(rates, name))
        for row in drawn.select("label", "_length", "_draw", "embedding").collect():
            chosen.setdefault((row["label"], row["_length"]), []).append((row["_draw"], row["embedding"]))
    return {key: _unit(pa.array([v for _, v in sorted(rows)[:max(1, round(share[key] * sizes[key]))]]))
            for key, rows in chosen.items()}


def _cells(pivots: dict[tuple, np.ndarray], reach: float):
    """Send each vector to the cell of its nearest pivot, and as a guest to later cells that may hold a neighbour.

    A vector and its neighbour lie at most ``reach`` apart, so by the triangle
    inequality neither is more than twice that farther from the other's pivot
    than from its own.  Of two cells the later one compares their vectors.
    """
    def cells(batches):
        for batch in batches:
            labels, lengths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            groups: dict[tuple, list[int]] = {}
            for k, key in enumerate(zip(labels, lengths)):
                groups.setdefault(key, []).append(k)
            for key, members in groups.items():
                part = batch.take(pa.array(members))
                centres = pivots.get(key)
                if centres is None:
                    rows, cell, home = np.arange(len(members)), np.zeros(len(members), np.int64), np.ones(len(members), bool)
                else:
                    away = np.sqrt(np.maximum(0, 2 - 2 * _unit(part.column(3)) @ centres.T))
                    own = away.argmin(1)
                    near = away <= away.min(1, keepdims=True) + 2 * reach + _ROUNDING
                    near &= np.arange(len(centres)) >= own[:, None]
                    rows, cell = np.nonzero(near)
                    home = cell == own[rows]
                sent = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(cell, pa.int32()), pa.array(home)],
                                                 [*batch.schema.names, "cell", "home"])
    return cells


def _smallest_linked(one: np.ndarray, other: np.ndarray, count: int) -> np.ndarray:
    """The smallest index that links reach from each of ``count`` items; ``one`` is sorted and links go both ways."""
    reached = np.arange(count)
    if not len(one):
        return reached
    has, first = np.unique(one, return_index=True)
    while True:
        now = reached.copy()
        now[has] = np.minimum(now[has], np.minimum.reduceat(reached[other], first))
        now = now[now]
        if (now == reached).all():
            return reached
        reached = now


def _links(least: float):
    """Within one block, or between two, count each vector's links and name the smallest row it reaches."""
    def links(table: pa.Table) -> pa.Table:
        rows = table.column("_row").to_numpy()
        unit = _unit(table.column("embedding").combine_chunks())
        home, own = table.column("home").to_numpy(), table.column("own").to_numpy()
        linked = unit @ unit.T >= least
        linked &= home[:, None] | home  # two guests meet elsewhere
        if (own != own[0]).any():
            linked &= own[:, None] != own  # each block by itself has its own task
        np.fill_diagonal(linked, False)
        order = np.argsort(rows)
        one, other = np.nonzero(linked[order][:, order])
        reached = np.empty(len(rows), np.int64)
        reached[order] = rows[order][_smallest_linked(one, other, len(rows))]
        return pa.table({"a": rows, "b": reached, "n": linked.sum(1)})
    return links


def near_duplicates(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vec_id, embedding, label``.

    Vectors with the same label and length link when their cosine is at least
    ``least``.  Null labels and vectors that are null, empty, zero or hold null
    or non-finite numbers link with nothing.  Every row is a vector of its own,
    also where ids repeat; a component is named by its smallest id.

    Pivots deal the vectors to cells that are joined by themselves; a cell of
    more than one block is compared block by block, so no task holds more than
    two.  In many dimensions, where all vectors lie about equally far from all
    pivots, most of them are guests in most cells, and the work nears that of
    comparing every block with every other.
    """
    rows = materialise(embeddings.select("vec_id", "label", "embedding", F.monotonically_increasing_id().alias("_row")))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(F.col("label").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)).select(
        "_row", "label", F.size("embedding").alias("_length"), "embedding")
    reach = float(np.sqrt(2 - 2 * least))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    cells = vectors.mapInArrow(_cells(_pivots(vectors), reach), f"{schema}, cell int, home boolean")

    key = ["label", "_length", "cell"]
    sizes = cells.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    blocks = (cells.join(sizes, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("own", F.pmod(F.xxhash64("_row"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("_row", "embedding", "home", "own", *key, F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))
    found = materialise(blocks.groupBy(*key, "low", "high").applyInArrow(_links(least), "a long, b long, n long"))

    counts = found.groupBy(F.col("a").alias("_row")).agg(F.sum("n").alias("n_links"))
    groups = rows.select("vec_id", "_row").join(counts, "_row", "left").join(
        connected_components(found.select("a", "b")), F.col("_row") == F.col("node"), "left")
    groups = groups.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "_row").alias("_group"))
    names = groups.groupBy(F.col("_group").alias("_of")).agg(F.min("vec_id").alias("component_id"))
    return groups.join(names, F.col("_group") == F.col("_of")).select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
