"""Whiten embeddings: uncorrelated leading components, each with variance one."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialise
from .symmetric_eigen import leading_eigenvectors

#: Components with less than this share of the leading one's variance are rounding errors.
_LEAST_VARIANCE = 1e-12
#: Groups in which the partial sums of partitions are added.
_GROUPS = 32


def grid_cells(vector: Column, steps: int = 64) -> Column:
    """Each entry as the number of its grid cell, ``steps`` cells to a unit; null where it has none."""
    cell = lambda x: F.when(~F.isnan(x), F.floor(x.cast("double") * float(steps)).try_cast("int"))
    return F.transform(vector, cell)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), width)


def _total(rows: DataFrame, partial, kind: str) -> np.ndarray:
    """The sum of ``partial(column)`` over all batches of the only column.

    Every partition adds up its own batches to one row.  These rows are added
    in groups and then by one task, which sees no more than a row per group.
    """
    def adder(own):
        def add(batches):
            total = None
            for batch in batches:
                if batch.num_rows:
                    more = own(batch.column(0))
                    total = more if total is None else total + more
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total])], ["total"])
        return add

    schema = f"total array<{kind}>"
    together = adder(lambda column: np.stack([np.asarray(x.values) for x in column]).sum(0))
    groups = rows.mapInArrow(adder(partial), schema).repartition(_GROUPS).mapInArrow(together, schema)
    return np.array(groups.coalesce(1).mapInArrow(together, schema).first().total)


def covariance(vectors: DataFrame, width: int, count: int, centred) -> np.ndarray:
    """Covariance, divisor ``count``, of the rows that ``centred`` makes of the only column of ``vectors``."""
    upper = np.triu_indices(width)

    def products(column):
        rows = centred(column)
        return (rows.T @ rows)[upper]

    out = np.zeros((width, width))
    out[upper] = _total(vectors, products, "double") / count
    return out + np.triu(out, 1).T


@dataclass(frozen=True)
class Whitening:
    """What ``learn`` found: how to centre and project grid cells."""

    count: int
    sums: np.ndarray
    #: One column per component: a unit eigenvector over the root of its eigenvalue.
    projection: np.ndarray
    #: Each component's share of the whole variance.
    explained: np.ndarray
    identity_error: float = 0.0

    def deviations(self, column: pa.Array) -> np.ndarray:
        """``count`` times the cells minus their sums: exact integers."""
        return self.count * _matrix(column, len(self.sums)).astype(np.int64) - self.sums

    def whitened(self, column: pa.Array) -> np.ndarray:
        return self.deviations(column) / self.count @ self.projection


def learn(cells: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on the only column of ``cells``, each distinct vector counting once; null without vectors.

    Vectors must be of one length.  Components without variance are left out.
    """
    distinct = materialise(cells.distinct())
    first = distinct.first()
    if first is None:
        return None
    width = len(first[0])
    sized = lambda column: np.concatenate([[len(column)], _matrix(column, width).sum(0, dtype=np.int64)])
    count, *sums = _total(distinct, sized, "long").tolist()
    centre = Whitening(count, np.array(sums, np.int64), np.eye(width), np.zeros(width))
    spread = covariance(distinct, width, count, centre.whitened)
    values, vectors = leading_eigenvectors(spread, min(components, width))
    found = values > max(values[0], 0) * _LEAST_VARIANCE
    fitted = Whitening(count, centre.sums, vectors[:, found] / np.sqrt(values[found]), values[found] / np.trace(spread))
    kept = int(found.sum())
    if not kept:
        return fitted
    off = covariance(distinct, kept, count, fitted.whitened) - np.eye(kept)
    return Whitening(fitted.count, fitted.sums, fitted.projection, fitted.explained, float(np.abs(off).max()))


def _square_sums(deviations: np.ndarray) -> pa.Array:
    """Exact sums of squares per row; null where one needs more than 64 bits."""
    largest = int(np.abs(deviations).max(initial=0))
    if largest ** 2 * deviations.shape[1] < 1 << 63:
        return pa.array((deviations ** 2).sum(1))
    exact = (deviations.astype(object) ** 2).sum(1)
    return pa.array([x if x < 1 << 63 else None for x in exact], pa.int64())


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = 16,
           steps: int = 64) -> DataFrame:
    """Project vectors on their leading components, scaled to variance one.

    Entries are read as cells of a grid with ``steps`` cells to a unit, so
    counts and sums are exact and equal for every order of the rows.  The
    covariance is that of the distinct vectors.  Returns a row per vector and
    component (numbered from 1 by falling variance): ``key, component, n,
    deviation, whitened, explained, identity_error``; ``n`` counts the
    distinct vectors, ``deviation`` is the sum over entries of ``(n * cell -
    sum of cells) ** 2`` (null beyond 64 bits), ``explained`` the component's
    share of the variance, and ``identity_error`` how far the covariance of
    the whitened vectors is from the identity, as measured on them.

    Vectors that are null or empty, hold null or non-finite entries or entries
    without a 32-bit cell number, or differ in length from most others, give
    no rows.  Neither does a table whose vectors are all equal.  Repeated rows
    and null keys are kept.  Other columns are left out.
    """
    spark, kind = vectors.sparkSession, vectors.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    cells = vectors.select(F.col(key), grid_cells(F.col(column), steps).alias("_cells")).where(
        F.forall("_cells", lambda x: x.isNotNull()) & (F.size("_cells") > 0))
    lengths = cells.groupBy(F.size("_cells").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return spark.createDataFrame([], schema)
    cells = cells.where(F.size("_cells") == usual.length)
    fitted = learn(cells.select("_cells"), components)
    number = len(fitted.explained)

    def project(batches):
        for batch in batches:
            rows = batch.num_rows
            if not rows or not number:
                continue
            each = pa.array(np.repeat(np.arange(rows), number))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, number + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * number, fitted.count)), _square_sums(fitted.deviations(batch.column(1))).take(each),
                 pa.array(fitted.whitened(batch.column(1)).ravel()), pa.array(np.tile(fitted.explained, rows)),
                 pa.array(np.full(rows * number, fitted.identity_error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    # The fitted numbers travel with the function; their size is that of one projection matrix.
    return cells.mapInArrow(project, schema)
