"""Whitening of embedding vectors: components without correlation and with variance 1.

The centred scatter is a small square table that Spark adds up from all
vectors.  A Cholesky factorisation with pivoting splits it into a triangular
factor, and one-sided Jacobi rotations make the factor's columns orthogonal.
Their squared lengths are then the eigenvalues and their directions the
components.  As the scatter is never squared or solved for, small eigenvalues
keep their relative precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.vectors import matrix, usable

SCALE = 1024
SHIFT = 100_000
COMPONENTS = 8
LARGEST = float(1 << 31)
RANK_TOLERANCE = 1e-13
SWEEPS = 60


@dataclass
class Whitening:
    """Sums over the fitted vectors, and the eigenvalues and directions of their covariance, largest first."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    trace: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - self.sums / max(self.n, 1)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.values)


def pivoted_cholesky(scatter: np.ndarray, tolerance: float = RANK_TOLERANCE) -> np.ndarray:
    """A factor L with L @ L.T equal to the scatter: triangular once its rows are in pivot order.

    It has as many columns as the scatter has independent directions.
    """
    rest = np.diag(scatter).copy()
    factor = np.zeros((len(scatter), 0))
    least = tolerance * max(rest.max(initial=0), 0)
    while factor.shape[1] < len(scatter):
        at = int(rest.argmax())
        if rest[at] <= least:
            break
        column = (scatter[:, at] - factor @ factor[at]) / np.sqrt(rest[at])
        column[np.isneginf(rest)] = 0  # rows that were pivots before
        column[at] = np.sqrt(rest[at])
        rest -= column**2
        rest[at] = -np.inf
        factor = np.column_stack((factor, column))
    return factor


def one_sided_jacobi(factor: np.ndarray, sweeps: int = SWEEPS) -> np.ndarray:
    """The factor after rotations that make its columns orthogonal, longest first.

    A step rotates disjoint pairs of columns together; a sweep meets every pair once.
    """
    a = factor.copy()
    k = a.shape[1]
    ring = list(range(k)) + [-1] * (k % 2)
    for _ in range(sweeps if k > 1 else 0):
        largest = 0.0
        for _ in range(len(ring) - 1):
            pairs = [(p, q) for p, q in zip(ring[: len(ring) // 2], ring[::-1]) if min(p, q) >= 0]
            ring = [ring[0], ring[-1], *ring[1:-1]]
            p, q = np.array(pairs).T
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            angle = np.abs(xy) / np.sqrt(xx * yy)
            largest = max(largest, angle.max())
            turn = angle > 1e-16
            zeta = (yy - xx) / (2 * np.where(turn, xy, 1))
            t = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            c = 1 / np.hypot(1, t)
            a[:, p], a[:, q] = c * (x - t * y), c * (y + t * x)
        if largest < 1e-15:
            break
    return a[:, np.argsort(-(a * a).sum(0), kind="stable")]


def whole_components(embedding: Column) -> Column:
    """Components as whole numbers floor(1024 * c) + 100000, limited to what 31 bits hold."""
    whole = lambda v: F.floor(F.greatest(F.least(v.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))) + SHIFT
    return F.transform(embedding, whole)


def _sum_cells(vectors: DataFrame, shape: tuple[int, ...], add: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all vectors of the small table that ``add`` makes of a batch."""
    start = np.zeros(shape, np.int64 if kind == "long" else float)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = start.copy()
        for batch in batches:
            total += add(matrix(batch.column(0), shape[0]))
        yield pa.record_batch({"cell": np.arange(total.size, dtype=np.int32), "v": total.ravel()})

    cells = vectors.select("x").mapInArrow(partial, f"cell int, v {kind}").groupBy("cell").agg(F.sum("v").alias("v"))
    for r in cells.collect():  # as many as the shape has
        start.flat[r.cell] = r.v
    return start


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit to all rows of ``vectors``, which has the whole components as ``x``.

    ``identity_error`` is measured on the whitened vectors themselves, in a
    pass of its own.
    """
    n, width = vectors.agg(F.count("*"), F.max(F.size("x"))).first()
    centre = Whitening(n, np.zeros(width or 0), np.zeros(0), np.zeros((width or 0, 0)), 0.0)
    if not width:
        return centre
    centre.sums = _sum_cells(vectors, (width,), lambda x: x.astype(np.int64).sum(0), "long")

    def spread(x: np.ndarray) -> np.ndarray:
        x = centre.centred(x)
        return x.T @ x

    scatter = _sum_cells(vectors, (width, width), spread)
    turned = one_sided_jacobi(pivoted_cholesky(scatter))[:, :components]
    lengths = np.sqrt((turned * turned).sum(0))
    fitted = Whitening(n, centre.sums, lengths**2 / n, turned / lengths, float(np.trace(scatter)) / n)
    if not len(lengths):
        return fitted

    def leftover(x: np.ndarray) -> np.ndarray:
        out = np.zeros((width, len(lengths)))
        w = fitted.whiten(x)
        out[: len(lengths)] = w.T @ w
        return out

    covariance = _sum_cells(vectors, (width, len(lengths)), leftover)[: len(lengths)] / n
    fitted.identity_error = float(np.abs(covariance - np.eye(len(lengths))).max())
    return fitted


def _squares(deviations: np.ndarray) -> list[int]:
    """Sums of squares of whole numbers, exact whatever their size."""
    if np.abs(deviations).max(initial=0).astype(float) ** 2 * deviations.shape[1] < 2**62:
        return (deviations * deviations).sum(1).tolist()
    return [sum(v * v for v in row) for row in deviations.tolist()]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first whitened components of every usable vector.

    Gives (vec_id, component, n, deviation, whitened, explained,
    identity_error), a row for each vector and component.  ``deviation`` is
    n**2 times the squared distance to the mean, as an exact decimal, and
    ``explained`` the component's share of the whole variance.

    Rows whose vector is null or holds a null or non-finite component take no
    part.  Repeated rows and null ids count like others.  Shorter vectors are
    filled up with zeros.  There are no more components than directions in
    which the vectors differ, so equal vectors, like an empty table, give an
    empty result.
    """
    fine = embeddings.where(usable(F.col("embedding"))).select("vec_id", whole_components(F.col("embedding")).alias("x"))
    shared = fine.sparkSession.sparkContext.broadcast(fit_whitening(fine, components))  # width times components

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        k = len(fit.values)
        for batch in batches:
            rows = batch.num_rows if k else 0
            if rows:
                x = matrix(batch.column(1), len(fit.sums))
                deviation = pa.array(_squares(fit.n * x.astype(np.int64) - fit.sums), pa.decimal128(38, 0))
                each = np.repeat(np.arange(rows), k)
                columns = [batch.column(0).take(pa.array(each)), np.tile(np.arange(1, k + 1, dtype=np.int32), rows), np.full(rows * k, fit.n), deviation.take(pa.array(each))]
                columns += [fit.whiten(x).ravel(), np.tile(fit.values / fit.trace, rows), np.full(rows * k, fit.identity_error)]
                yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return fine.mapInArrow(describe, f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
