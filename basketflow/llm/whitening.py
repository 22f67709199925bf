"""Whitened embeddings: uncorrelated coordinates of unit variance along the directions in
which the vectors vary most.

Vectors are whole numbers, so counts, sums and products are exact, however the rows are
partitioned. Spark sums them; only totals per dimension and per pair of dimensions reach the
driver, which finds the leading eigenvectors by spectrum slicing (``spectrum``).
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.spectrum import leading_eigenpairs
from basketflow.llm.vectors import matrix
from basketflow.session import reliable_checkpoint

_TOTALS = "i int, j int, total decimal(38,0)"
_EXACT = 2**53


def _totals(i: np.ndarray, j: np.ndarray, totals: list[int]) -> pa.RecordBatch:
    return pa.record_batch({
        "i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "total": pa.array(map(Decimal, totals), pa.decimal128(38, 0)),
    })


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums per dimension; the last row of each batch, dimension -1, is its number of vectors."""
    for batch in batches:
        x = matrix(batch.column("vector"))
        limit = int(np.abs(x).max(initial=0)) * len(x)
        sums = (x if limit < 2**63 else x.astype(object)).sum(0).tolist()
        at = np.r_[np.arange(x.shape[1]), -1]
        yield _totals(at, at, [*sums, len(x)])


def _products(centre: np.ndarray):
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of products of the centred dimensions, for i <= j."""
        i, j = np.triu_indices(len(centre))
        total = np.zeros(len(i), object)
        for batch in batches:
            y = matrix(batch.column("vector"), len(centre)) - centre
            if int(np.abs(y).max(initial=0)) ** 2 * len(y) < _EXACT:
                y = y.astype(float)  # every sum is a whole number that a double holds exactly
                total += (y.T @ y)[i, j].astype(np.int64)
            else:
                y = y.astype(object)
                total += y.T.dot(y)[i, j]
        yield _totals(i, j, total.tolist())

    return products


class _Projection:
    """Turns vectors into whitened coordinates."""

    def __init__(self, n: int, sums: list[int], values: np.ndarray, vectors: np.ndarray):
        self.n, self.sums = n, np.array(sums, object)
        self.axes = (vectors / np.sqrt(values)[:, None]).T

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n times the centred vectors as whole numbers: n * x - S, without any rounding."""
        fits = self.n * int(np.abs(x).max(initial=0)) < 2**61
        return self.n * x - self.sums.astype(np.int64) if fits else self.n * x.astype(object) - self.sums

    def coordinates(self, z: np.ndarray) -> np.ndarray:
        return (z / self.n).astype(float) @ self.axes


def _spread(projection: _Projection):
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of products of the whitened coordinates, whose mean is 0."""
        k = projection.axes.shape[1]
        total = np.zeros((k, k))
        for batch in batches:
            w = projection.coordinates(projection.centred(matrix(batch.column("vector"), len(projection.sums))))
            total += w.T @ w
        i, j = np.indices((k, k), np.int32).reshape(2, -1)
        yield pa.record_batch({"i": i, "j": j, "total": total.ravel()})

    return spread


def _whitened(projection: _Projection, explained: np.ndarray):
    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in batches:
            z = projection.centred(matrix(batch.column("vector"), len(projection.sums)))
            small = int(np.abs(z).max(initial=0)) ** 2 * z.shape[1] < 2**63
            square = ((z if small else z.astype(object)) ** 2).sum(1)
            row = np.repeat(np.arange(len(z)), k)
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").take(pa.array(row)),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(z)),
                "deviation": pa.array([Decimal(int(s)) for s in square], pa.decimal128(38, 0)).take(pa.array(row)),
                "whitened": projection.coordinates(z).ravel(),
                "explained": np.tile(explained, len(z)),
            })

    return whitened


def whiten(rows: DataFrame, components: int = 8) -> DataFrame:
    """The first ``components`` whitened coordinates of every vector.

    Takes ``vec_id`` and ``embedding``, complete vectors of whole numbers (see
    ``vectors.fixed_point``) below 2^53; other columns are ignored. Components are the
    unit eigenvectors of the covariance of all vectors, numbered from 1 by falling eigenvalue.
    Returns per row and component ``vec_id, component, n`` (vectors), ``deviation`` (the
    squared length of n times the centred vector, exact), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the covariance of the
    whitened coordinates is from the identity, measured over all rows).

    Rows with a NULL vector take no part. Repeated rows count as often as they occur, and a
    NULL vec_id is kept as it is. Shorter vectors count as ending in zeros. Directions
    without variance have no component, so equal vectors and empty tables give no rows.
    """
    x = reliable_checkpoint(rows.filter("embedding IS NOT NULL").select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<bigint>").alias("vector")))
    total = lambda found: {(r.i, r.j): int(r.total) for r in found.groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()}
    sums = total(x.select("vector").mapInArrow(_sums, _TOTALS))
    n = sums.pop((-1, -1), 0)
    sums = [sums[i, i] for i in range(len(sums))]
    centre = [round(s / n) for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre)]
    products = total(x.select("vector").mapInArrow(_products(np.array(centre, np.int64)), _TOTALS)) if n else {}
    covariance = np.zeros((len(sums), len(sums)))
    for (i, j), p in products.items():
        # The centre is the whole number next to the mean; what it misses is taken off exactly.
        covariance[i, j] = covariance[j, i] = (n * p - rest[i] * rest[j]) / n**2
    values, vectors = leading_eigenpairs(covariance, components)
    schema = "vec_id bigint, component int, deviation decimal(38,0), whitened double, explained double"
    if len(values):
        projection = _Projection(n, sums, values, vectors)
        spread = x.select("vector").mapInArrow(_spread(projection), "i int, j int, total double").groupBy("i", "j").agg(F.sum("total") / n)
        error = max(abs(c - (i == j)) for i, j, c in spread.collect())
        out = x.mapInArrow(_whitened(projection, values / covariance.trace()), schema)
    else:
        error, out = None, x.sparkSession.createDataFrame([], schema)
    return out.select(
        "vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).cast("double").alias("identity_error"),
    )
