"""Whitening vectors onto their principal components by shifted CholeskyQR.

The eigenvectors of a covariance matrix could be had from the matrix itself, but forming it
squares the ratio of the largest to the smallest spread, and small components drown in rounding.
Here the centred table is factored into Q and R instead.  Each pass over the table sums the Gram
matrix of its rows, takes the Cholesky factor of that and solves the rows against it, which leaves
them closer to orthogonal; a small shift keeps the first factor defined whatever the table.  The
factors multiply to R, whose singular vectors are the components, each as exact as its own spread
allows.  The table stays where it is: a pass sends one matrix as large as a vector is long squared.

Vectors hold whole numbers, as quantised embeddings do, so sums and centring are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.tables import cut_lineage

#: Passes are made until rows are orthogonal to this precision, or so many were made.
PRECISION, PASSES = 1e-12, 8

_CHUNK = 4096  # rows multiplied at a time


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, which have one length, as rows."""
    return batch["vector"].flatten().to_numpy().reshape(len(batch), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of the arrays (of ``kind``) that ``part`` makes of chunks of rows, flattened.

    Tasks add up their own chunks, Spark adds up the tasks, and the driver gets one array."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = _rows(batch)
            for at in range(0, len(rows), _CHUNK):
                new = part(rows[at : at + _CHUNK]).ravel()
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    found = vectors.select("vector").mapInArrow(parts, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(found.collect())])


class Centred:
    """Turns vectors into their distance from the mean, ``n`` times it as whole numbers."""

    def __init__(self, n: int, sums: np.ndarray):
        self.n, self.sums = n, sums

    def exact(self, rows: np.ndarray) -> np.ndarray:
        if self.n * max(1, int(np.abs(rows).max(initial=0))) >= 1 << 61:
            rows = rows.astype(object)  # Python's own integers
        return rows * self.n - self.sums

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return self.exact(rows).astype(float) / self.n

    def squared(self, rows: np.ndarray) -> list[int]:
        """The sum of squares of each row of ``exact``."""
        rows = self.exact(rows)
        if int(np.abs(rows).max(initial=0)) ** 2 * rows.shape[1] >= 1 << 62:
            rows = rows.astype(object)
        return (rows * rows).sum(axis=1).tolist()


def triangular_factor(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """R of the QR factorisation of the centred rows of ``vectors``, which have ``size`` entries."""
    factors: list[np.ndarray] = []

    def gram(rows: np.ndarray) -> np.ndarray:
        q = reduce(lambda a, r: np.linalg.solve(r.T, a), factors, centred(rows).T)
        return q @ q.T

    for turn in range(PASSES):
        products = _summed(vectors, gram).reshape(size, size)
        if turn and np.abs(products - np.eye(size)).max() < PRECISION:
            break
        shift = 11 * size * (size + 1) * np.finfo(float).eps * max(np.trace(products), np.finfo(float).tiny)
        try:
            factor = np.linalg.cholesky(products + shift * (turn == 0) * np.eye(size))
        except np.linalg.LinAlgError:  # some entries follow from others
            factor = np.linalg.cholesky(products + shift * np.eye(size))
        factors.append(factor.T)
    return reduce(lambda r, f: f @ r, factors, np.eye(size))


def _whitened(vectors: DataFrame, size: int, id_column: str, components: int) -> DataFrame:
    """``whitened_vectors`` for vectors of one length."""
    fit = cut_lineage(vectors.select("vector").distinct(), "distinct_vectors")
    n = fit.count()
    centred = Centred(n, _summed(fit, lambda rows: rows.sum(axis=0), "long"))
    _, spread, axes = np.linalg.svd(triangular_factor(fit, centred, size))
    known = spread > size * 2.0**-50 * spread[0]
    explained = (spread**2 / max((spread**2).sum(), np.finfo(float).tiny))[known][:components]
    weights = (axes[known] / spread[known, None] * np.sqrt(n))[:components].T
    kept = weights.shape[1]

    def moments(rows: np.ndarray) -> np.ndarray:
        w = centred(rows) @ weights
        w = np.column_stack([w, np.ones(len(w))])
        return w.T @ w

    error = 0.0
    if kept:
        sums = _summed(fit, moments).reshape(kept + 1, kept + 1) / n
        error = float(np.abs(sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _CHUNK):
                part = batch.slice(at, _CHUNK)
                rows, many = _rows(part), len(part) * kept
                each = pa.array(np.repeat(np.arange(len(part)), kept))
                columns = [
                    part["id"].take(each),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(part))),
                    pa.array(np.full(many, n)),
                    pa.array(centred.squared(rows), pa.decimal128(38, 0)).take(each),
                    pa.array((centred(rows) @ weights).ravel()),
                    pa.array(np.tile(explained, len(part))),
                    pa.array(np.full(many, error)),
                ]
                names = [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return vectors.select("id", "vector").mapInArrow(project, _columns(vectors, id_column))


def _columns(vectors: DataFrame, id_column: str) -> str:
    return (
        f"`{id_column}` {vectors.schema['id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double"
    )


def whitened_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "vector", components: int = 16) -> DataFrame:
    """Every vector of whole numbers on the ``components`` directions of largest variance.

    The mean and the directions come from the distinct vectors, so copies do not weigh more.
    Returns one row for each vector and component: the id; ``component``, counted from 1;
    ``n``, the number of distinct vectors; ``deviation``, ``n`` squared times the vector's squared
    distance from the mean; ``whitened``, its coordinate, scaled to a variance of 1;
    ``explained``, the component's share of the variance; and ``identity_error``, the largest
    difference between the covariance of the coordinates and the identity.

    Null vectors and those with null entries are left out.  Vectors of different lengths are
    whitened apart, a pass of jobs for each length.  Directions without variance are no
    components, so a table of equal vectors gives no rows.  Other columns are not read.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<long>").alias("vector"))
    rows = cut_lineage(rows.where("vector is not null and not exists(vector, x -> x is null) and size(vector) > 0"), "vectors")
    sizes = sorted(r[0] for r in rows.select(F.size("vector")).distinct().collect())
    found = [_whitened(rows.where(F.size("vector") == size), size, id_column, components) for size in sizes]
    return reduce(DataFrame.unionByName, found, rows.sparkSession.createDataFrame([], _columns(rows, id_column)))
