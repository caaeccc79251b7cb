"""Whitening of embeddings: components without correlation and with unit variance.

The covariance of the distinct vectors is summed up in the tasks, centred first: a task sends
on one number for each pair of dimensions. Its eigenvectors are found in single precision and
then corrected by Ogita and Aishima's iteration, which needs only matrix products in double
precision and doubles the correct digits each time. Eigenvalues too close to be told apart
at that stage are a cluster; its vectors are corrected as a space, and separated by solving
the small problem that remains within it.

Defined results: every vector has the length of the others, or the fit fails; repeated
vectors count once in the fit and are each whitened; components without variance are left
out; no vectors give no components and no rows; other columns pass through in ``row``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from soundreel.sources.sinks import write_new_table

COMPONENTS = 16
#: Eigenvalues at most this far apart, as a share of the largest, are always corrected as a cluster.
CLUSTER = 1e-10


@dataclass(frozen=True)
class Whitening:
    """A fit over ``n`` distinct vectors with the given ``sums``; ``axes`` has a column for each component."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors less the mean; whole numbers are subtracted exactly before dividing."""
        return (vectors * self.n - self.sums) / self.n if vectors.dtype == np.int64 else vectors - self.sums / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.axes / np.sqrt(self.variances))


def is_finite_vector(vector: Column | str) -> Column:
    """Whether a vector is there and holds neither nulls nor infinite or undefined numbers."""
    column = F.col(vector) if isinstance(vector, str) else vector
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return column.isNotNull() & ~F.exists(column, bad)


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors as the rows of a matrix, of whole numbers or doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    flat = flat.astype(np.int64 if flat.dtype.kind in "iu" else np.float64, copy=False)
    if len(column) and len(set(np.diff(column.offsets.to_numpy()))) > 1:
        raise ValueError("vectors differ in length")
    return flat.reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all vectors of ``part``, which takes a batch's matrix; as many numbers as ``part`` gives."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                sums = part(_matrix(batch["vector"])).ravel()
                total = sums if total is None else total + sums
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    parts = vectors.mapInArrow(add, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in parts.orderBy("at").collect()])


def eigenvectors(matrix: np.ndarray, most_steps: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and eigenvectors of a symmetric matrix, found in single
    precision and corrected to double precision."""
    size = np.linalg.norm(matrix, 2) or 1.0
    a, one = matrix / size, np.eye(len(matrix))
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    for _ in range(most_steps):
        r, s = one - x.T @ x, x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        apart = values[None, :] - values[:, None]
        unsure = max(2 * (np.linalg.norm(s - np.diag(values), 2) + np.linalg.norm(r, 2)), CLUSTER)
        clear = np.abs(apart) > unsure
        step = np.where(clear, (s + values * r) / np.where(clear, apart, 1), r / 2)
        x = x + x @ step
        order = np.argsort(values)
        for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > unsure) + 1):
            if len(cluster) > 1:
                v = x[:, cluster]
                # The matrix within the cluster, less what its values have in common.
                inner = v.T @ (a @ v - v * values[cluster].mean())
                x[:, cluster] = v @ np.linalg.eigh((inner + inner.T) / 2)[1]
        if np.abs(step).max() < 1e-9:
            break
    for _ in range(2):  # close values leave the vectors not quite orthogonal
        x = x + x @ (one - x.T @ x) / 2
    values = np.sum(x * (a @ x), axis=0)
    order = np.argsort(-values)
    return values[order] * size, x[:, order]


def fit_whitening(vectors: DataFrame, vector: str, folder: str, components: int = COMPONENTS) -> tuple[Whitening | None, float]:
    """The whitening of the distinct vectors, and how far the covariance of their whitened
    forms is from the identity at most. Without vectors there is none."""
    kind = vectors.schema[vector].dataType.elementType.simpleString()
    distinct = write_new_table(vectors.select(F.col(vector).alias("vector")).distinct(), f"{folder}/distinct_vectors")
    n = distinct.count()
    if n == 0:
        return None, 0.0
    sums = _summed(distinct, lambda m: m.sum(axis=0), "long" if kind in ("bigint", "int") else "double")
    d = len(sums)
    none = Whitening(n, sums, np.empty(0), np.empty((d, 0)), 0.0)

    def products(matrix: np.ndarray) -> np.ndarray:
        centred = none.centred(matrix)
        return centred.T @ centred

    covariance = _summed(distinct, products).reshape(d, d) / n
    values, axes = eigenvectors((covariance + covariance.T) / 2)
    kept = int(np.sum(values[:components] > d * np.finfo(float).eps * max(values[0], 0)))
    fitted = Whitening(n, sums, values[:kept], axes[:, :kept], float(np.trace(covariance)))

    def whitened_products(matrix: np.ndarray) -> np.ndarray:
        whitened = fitted.whitened(matrix)
        return whitened.T @ whitened

    unit = _summed(distinct, whitened_products).reshape(kept, kept) / n if kept else np.empty((0, 0))
    return fitted, float(np.abs(unit - np.eye(kept)).max(initial=0.0))


def whiten(rows: DataFrame, vector: str, fitted: Whitening) -> DataFrame:
    """``row, whitened``: each row and its vector's components, the one of most variance first."""
    nested = rows.select(F.struct(*rows.columns).alias("row"))
    at = rows.columns.index(vector)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = fitted.whitened(_matrix(batch["row"].field(at)))
            ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], ["row", "whitened"])

    return nested.mapInArrow(project, StructType([StructField("row", nested.schema["row"].dataType), StructField("whitened", ArrayType(DoubleType()))]))
