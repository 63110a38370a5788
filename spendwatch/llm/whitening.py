"""Whitening of vectors: decorrelated components of unit variance.

The covariance of all vectors is summed up in two passes, the mean first. Its
components come from spectral divide and conquer: the unitary polar factor of
the covariance, shifted to the middle of its spectrum, is +1 on the components
above the shift and -1 on those below, which gives the projector on either
side. Both sides are split again until single components are left. Polar
factors are computed by QR-based dynamically weighted Halley steps (QDWH),
which need only products and QR factorisations. The matrices are as wide as a
vector; the rows stay in Spark, and each task receives the whitening matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The unitary polar factor of a symmetric matrix: its eigenvectors with the signs of their eigenvalues."""
    x, eye, low = a / np.linalg.norm(a), np.eye(len(a)), EPS
    while 1 - low > 4 * EPS:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        wa = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, eye]))
        x = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:len(a)] @ q[len(a):].T
        x = (x + x.T) / 2
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
    return x


def _split(a: np.ndarray, size: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces above and below a shift; None when all eigenvalues are equal.

    ``size`` is the norm of the whole matrix, of which ``a`` is a part.
    """
    n, diagonal = len(a), np.sort(a.diagonal())
    if np.linalg.norm(a - np.eye(n) * diagonal.mean()) <= n * EPS * size:
        return None
    start = np.random.default_rng(n).standard_normal((n, n))
    best = None
    for shift in (np.median(diagonal), diagonal.mean(), *(diagonal[1:] + diagonal[:-1]) / 2):
        if not (shifted := a - np.eye(n) * shift).any():
            continue
        above = (polar_factor(shifted) + np.eye(n)) / 2
        rank = round(above.trace())
        if 0 < rank < n:
            basis, _ = np.linalg.qr(above @ start[:, :rank])
            basis, _ = np.linalg.qr(above @ basis, mode="complete")
            left = np.linalg.norm(basis[:, rank:].T @ a @ basis[:, :rank])
            if best is None or left < best[0]:
                best = left, basis[:, :rank], basis[:, rank:]
            if left <= 8 * n * EPS * size:
                break
    return best and best[1:]


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and the unit eigenvectors (columns) of a symmetric matrix."""
    size, parts, done = np.linalg.norm(covariance), [np.eye(len(covariance))], []
    while parts:
        basis = parts.pop()
        inner = basis.T @ covariance @ basis
        sides = _split((inner + inner.T) / 2, size) if basis.shape[1] > 1 else None
        if sides is None:
            done.append(basis)
        else:
            parts += [basis @ side for side in sides]
    vectors = np.hstack(done) if done else np.zeros((0, 0))
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass(frozen=True)
class Moments:
    """Number, sums and covariance (divisor ``n``) of vectors. Sums of whole numbers are exact."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole = self.sums // self.n
        return (x - whole) - (self.sums - whole * self.n) / self.n


def _total(parts: DataFrame) -> np.ndarray:
    """Rows ``at``, ``v`` (one of each ``at`` from every partition) summed up by ``at``, as a matrix."""
    def add(table: pa.Table) -> pa.Table:
        rows = table["v"].combine_chunks()
        total = _matrix(rows, len(rows[0])).sum(axis=0)
        return pa.table({"at": table["at"][:1], "v": pa.array([total], table.schema.field("v").type)})

    rows = parts.groupBy("at").applyInArrow(add, parts.schema).toArrow().sort_by("at")
    return np.array(rows["v"].to_pylist())


def moments(vectors: DataFrame, width: int) -> Moments:
    """Moments of the only column of ``vectors``: arrays of ``width`` numbers without nulls."""
    kind = vectors.schema[0].dataType.simpleString()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0), width)
                part = np.append(x.sum(axis=0), x.dtype.type(len(x)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": pa.array([0], pa.int32()), "v": pa.array([total])})

    total = _total(vectors.mapInArrow(sums, f"at int, v {kind}"))
    if not len(total):
        return Moments(0, np.zeros(width), np.zeros((width, width)))
    mean = Moments(int(total[0, -1]), total[0, :-1], np.zeros(0))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = mean.centred(_matrix(batch.column(0), width))
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(width), pa.int32()), "v": pa.array(list(total))})

    return Moments(mean.n, mean.sums, _total(vectors.mapInArrow(products, "at int, v array<double>")) / mean.n)


@dataclass(frozen=True)
class Whitening:
    """Whitens vectors of one table: the leading components, each divided by its standard deviation."""

    moments: Moments
    values: np.ndarray
    matrix: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Share of the whole variance that each component holds."""
        return self.values / self.moments.covariance.trace()

    def whitened(self, vector: Column) -> Column:
        """Array of the components of each vector; null for a null vector."""
        centred, matrix = self.moments.centred, self.matrix

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                out = np.full(len(batch), None, object)
                given = np.flatnonzero(batch.is_valid().to_numpy(zero_copy_only=False))
                if len(given):
                    out[given] = list(centred(_matrix(batch.drop_null(), len(matrix))) @ matrix)
                yield pa.array(out, pa.list_(pa.float64()))

        return arrow_udf(run, "array<double>")(vector)

    def identity_error(self, vectors: DataFrame) -> float:
        """Largest difference between the covariance of the whitened vectors, measured on all of them, and the identity."""
        kept = self.matrix.shape[1]
        measured = moments(vectors.select(self.whitened(F.col(vectors.columns[0]))), kept).covariance
        return float(np.abs(measured - np.eye(kept)).max(initial=0))


def usable_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector can be whitened: not null, without null or non-finite entries, and of the most common length
    among those (the greatest such length, where several are equally common)."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    rows = table.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    lengths = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(vector) == (lengths["length"] if lengths else 0))


def fit_whitening(vectors: DataFrame, vector: str = "embedding", most: int = 32) -> Whitening:
    """The whitening of a table's leading ``most`` components.

    ``vectors`` are rows as ``usable_vectors`` gives them; repeated rows count as often as they occur. Whole
    numbers are summed exactly. Components without variance cannot be scaled and are left out, so a table without
    rows, or of equal rows, has none.
    """
    column = vectors.select(vector)
    first = column.first()
    width = len(first[0]) if first else 0
    found = moments(column, width)
    values, basis = components(found.covariance)
    kept = int((values > width * EPS * values.max(initial=0)).sum())
    kept = min(kept, most)
    return Whitening(found, values[:kept], basis[:, :kept] / np.sqrt(values[:kept]))
