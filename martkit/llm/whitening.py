"""Whitening of embeddings: uncorrelated components of unit variance.

Spark sums up the covariance of all vectors, one small matrix for each task. The matrix, whose
size depends on the number of dimensions alone, is split by spectral divide and conquer: the
polar factor of the covariance less a shift tells the directions above the shift from those
below, and each half is split again until single components are left. The resulting matrix then
travels to the tasks, which project every vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps in QR form.

    Its eigenvalues are the signs of those of ``a``. ``low`` bounds the smallest singular value from
    below and sets the weights, so that about six steps suffice however close it is to zero.
    """
    x, eye, low = a / np.linalg.norm(a), np.eye(len(a)), EPS
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        q = (p - 1)**2 / 4
        r = p + q - 1
        both, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))
        step = q / r * x + (p - q / r) / np.sqrt(r) * both[:len(a)] @ both[len(a):].T
        step = (step + step.T) / 2
        low, moved, x = min(1.0, low * (p + q * low**2) / (1 + r * low**2)), np.linalg.norm(step - x), step
        if low > 1 - 10 * EPS and moved < np.cbrt(EPS):
            break
    return x


def _split(a: np.ndarray, size: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces above and below a shift; None if ``a`` is a multiple of the identity."""
    n, middle = len(a), np.median(np.diag(a))
    spread = np.linalg.norm(a - middle * np.eye(n))
    if spread <= 4 * n * EPS * size:
        return None
    start = np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))[0]
    # a shift that meets an eigenvalue doesn't split; one beside it does
    for part in (0, 0.01, -0.01, 0.03, -0.03, 0.1, -0.1, 0.3, -0.3):
        above = (polar_factor(a - (middle + part * spread) * np.eye(n)) + np.eye(n)) / 2
        k = round(np.trace(above))
        if 0 < k < n and np.linalg.norm(above @ above - above) < 1e-10 * n:
            upper, lower = above @ start[:, :k], start[:, k:] - above @ start[:, k:]
            for _ in range(2):
                upper, lower = np.linalg.qr(above @ upper)[0], np.linalg.qr(lower - above @ lower)[0]
            both = np.linalg.qr(np.hstack([upper, lower]))[0]
            return both[:, :k], both[:, k:]
    return None


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    size, vectors, open_ = np.linalg.norm(a), [], [np.eye(len(a))]
    while open_:
        basis = open_.pop()
        inner = basis.T @ a @ basis
        halves = _split((inner + inner.T) / 2, size) if basis.shape[1] > 1 else None
        if halves is None:
            vectors.append(basis)
        else:
            open_ += [basis @ half for half in halves]
    v = np.hstack(vectors)
    values = np.einsum("ij,ij->j", v, a @ v)
    order = np.argsort(-values, kind="stable")
    return values[order], v[:, order]


@dataclass(frozen=True)
class Whitening:
    """``components`` holds one column for each component; ``values`` are their variances, ``total`` that of all."""
    rows: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    total: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / max(1, self.rows)) @ (self.components / np.sqrt(self.values))


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """The rows with a vector of finite numbers, as long as most rows' vectors (the longer ones if two lengths tie)."""
    whole = rows.where(F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))
    usual = whole.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(vector) == (usual["size"] if usual else -1))


def _matrix(batch: pa.RecordBatch, vector: str) -> np.ndarray:
    lists = batch.column(vector)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)


def _summed(rows: DataFrame, vector: str, sum_up) -> np.ndarray | None:
    """The sum of ``sum_up(matrix)`` over all batches: each task adds up its own, then groups of tasks do."""
    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = sum_up(_matrix(batch, vector))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["part"])

    def add_parts(batches):
        parts = [_matrix(batch, "part").sum(0) for batch in batches if batch.num_rows]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0)], pa.list_(pa.float64()))], ["part"])

    parts = rows.select(vector).mapInArrow(add, "part array<double>")
    few = parts.repartition(8).mapInArrow(add_parts, "part array<double>").collect()
    return np.sum([np.array(r[0]) for r in few], axis=0) if few else None


def covariance(rows: DataFrame, vector: str, rows_in: int, mean: np.ndarray) -> np.ndarray:
    """The covariance of all vectors: centred first, then multiplied, divided by their number."""
    total = _summed(rows, vector, lambda m: (m - mean).T @ (m - mean))
    return total.reshape(len(mean), len(mean)) / rows_in


def fit(rows: DataFrame, vector: str, most: int) -> Whitening:
    """Learns up to ``most`` components from all ``rows``, which must be ``usable``.

    Directions without variance have no component. Without rows there are none at all.
    """
    counted = _summed(rows, vector, lambda m: np.append(m.sum(0), len(m)))
    if counted is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    n, sums = int(counted[-1]), counted[:-1]
    spread = covariance(rows, vector, n, sums / n)
    values, vectors = eigenvectors(spread)
    k = min(most, int((values > len(sums) * EPS * max(values[0], 0.0)).sum())) if len(values) else 0
    return Whitening(n, sums, vectors[:, :k], values[:k], float(np.trace(spread)))


def whiten(rows: DataFrame, model: Whitening, vector: str, out: str = "whitened") -> DataFrame:
    """``rows`` with the whitened vector as a further column, which must not be among them."""
    names = rows.columns

    def run(batches):
        for batch in batches:
            done = model.apply(_matrix(batch, vector)) if batch.num_rows and model.rows else np.zeros((batch.num_rows, 0))
            lists = pa.ListArray.from_arrays(np.arange(len(done) + 1, dtype=np.int32) * done.shape[1], done.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*names, out])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(out, T.ArrayType(T.DoubleType()))]))


def identity_error(whitened: DataFrame, model: Whitening, vector: str = "whitened") -> float:
    """How far the covariance of whitened vectors is from the identity: the largest difference of an entry."""
    k = len(model.values)
    if not k:
        return 0.0
    mean = _summed(whitened, vector, lambda m: m.sum(0)) / model.rows
    return float(np.abs(covariance(whitened, vector, model.rows, mean) - np.eye(k)).max())
