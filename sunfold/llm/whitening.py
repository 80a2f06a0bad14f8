"""Whitening of embeddings: centred, decorrelated leading components of unit variance.

Tasks add up the vectors, then the products of the centred vectors; Spark adds
the tasks' results, so what reaches the driver is one matrix whose size depends
on the vectors' length alone. Its leading eigenvectors are found there:

1. Householder reflections make the matrix tridiagonal.
2. Counting the signs of a Sturm sequence tells how many eigenvalues lie below
   a value; bisection on that count gives the largest ones.
3. Inverse iteration gives a vector for each. Vectors of nearly equal
   eigenvalues are made orthogonal to each other.

The projection onto them is sent to the tasks that whiten the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Eigenvalues closer than this share of the largest belong to one cluster.
CLUSTER_GAP = 1e-3


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with their sums, the trace of their covariance, its leading eigenvalues and unit eigenvectors."""

    n: int
    sums: np.ndarray
    trace: float
    eigenvalues: np.ndarray
    components: np.ndarray


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the unit normals of the reflections used."""
    left = np.array(matrix, np.float64)
    normals = []
    for step in range(len(left) - 2):
        normal = left[step + 1 :, step].copy()
        normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
        length = np.linalg.norm(normal)
        normal = normal / length if length else normal
        normals.append(normal)
        rest = left[step + 1 :, step:]
        rest -= 2 * np.outer(normal, normal @ rest)
        rest = left[step:, step + 1 :]
        rest -= 2 * np.outer(rest @ normal, normal)
    return np.diag(left).copy(), np.diag(left, -1).copy(), normals


def values_below(diagonal: np.ndarray, beside: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each limit."""
    smallest = np.finfo(np.float64).tiny / np.finfo(np.float64).eps
    squares = np.concatenate([[0.0], beside**2])
    ratio = np.ones(len(limits))
    below = np.zeros(len(limits), np.int64)
    for value, square in zip(diagonal, squares, strict=True):
        ratio = value - limits - square / ratio
        ratio = np.where(np.abs(ratio) < smallest, -smallest, ratio)
        below += ratio < 0
    return below


def leading_values(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling."""
    reach = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    rank = len(diagonal) - np.arange(count)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = values_below(diagonal, beside, middle) < rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows.

    Eigenvalues that rounding errors cannot tell from 0 are left out.
    """
    size = len(matrix)
    diagonal, beside, normals = tridiagonal(matrix)
    values = leading_values(diagonal, beside, min(count, size))
    noise = size * np.finfo(np.float64).eps * max(abs(values).max(initial=0.0), np.finfo(np.float64).tiny)
    values = values[values > noise]
    band = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    start = np.random.default_rng(1).normal(size=(len(values), size))
    vectors = np.zeros((len(values), size))
    for i, value in enumerate(values):
        cluster = vectors[:i][values[:i] - value <= CLUSTER_GAP * values[0]]
        # a shift of a few rounding errors keeps the system solvable and equal eigenvalues apart
        shifted = band - (value + noise * (i + 1) / size) * np.eye(size)
        vector = start[i]
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector = vector - (cluster @ vector) @ cluster
        vectors[i] = vector / np.linalg.norm(vector)
    for step in reversed(range(len(normals))):
        part = vectors[:, step + 1 :]
        part -= 2 * np.outer(part @ normals[step], normals[step])
    return values, vectors


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _added(vectors: DataFrame, length: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over blocks of vectors: added up in each task, then row by row of the result."""

    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0), length))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["at", "line"])

    def together(table: pa.Table) -> pa.Table:
        lines = np.stack(table.column("line").to_numpy())
        return pa.table({"at": table.column("at")[:1], "line": pa.array([lines.sum(0)])})

    lines = vectors.mapInArrow(in_task, f"at int, line array<{kind}>").groupBy("at").applyInArrow(
        together, f"at int, line array<{kind}>"
    )
    return np.array([row["line"] for row in sorted(lines.collect())])


def covariance(vectors: DataFrame, length: int, n: int, mean: np.ndarray) -> np.ndarray:
    """Covariance (divisor ``n``) of the one column of ``vectors``, centred before multiplying."""

    def products(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        return centred.T @ centred

    return _added(vectors, length, products, "double") / n


def usable(vector: Column) -> Column:
    """Whether a vector is there and has entries, all of them finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _usual_length(vectors: DataFrame) -> int | None:
    lengths = vectors.groupBy(F.size("vector").alias("length")).count()
    found = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return found and found["length"]


def fit_whitening(vectors: DataFrame, vector_column: str = "vector", components: int = 8) -> Whitening | None:
    """Learn the whitening of all vectors of a table, or None if it has none.

    Vectors are arrays of long or double; long ones are summed exactly. Null and
    empty vectors, those with null or infinite entries and those of another
    length than most are left out. There are at most ``components`` components:
    fewer if the vectors are shorter or vary in fewer directions, none if all
    vectors are equal.
    """
    given = vectors.select(F.col(vector_column).alias("vector")).filter(usable(F.col("vector")))
    length = _usual_length(given)
    if length is None:
        return None
    given = given.filter(F.size("vector") == length)
    kind = given.schema["vector"].dataType.elementType.simpleString()

    def count_and_sums(block: np.ndarray) -> np.ndarray:
        return np.concatenate([np.array([len(block)], block.dtype), block.sum(0)])[None, :]

    totals = _added(given, length, count_and_sums, kind)[0]
    n, sums = int(totals[0]), totals[1:]
    spread = covariance(given, length, n, sums / n)
    return Whitening(n, sums, float(np.trace(spread)), *leading_components(spread, components))


def whitened(vector: Column, model: Whitening) -> Column:
    """The whitened components of a vector, null where ``fit_whitening`` would leave it out."""
    mean = model.sums / model.n
    projection = (model.components / np.sqrt(model.eigenvalues)[:, None]).T

    @F.arrow_udf("array<double>")
    def projected(column: pa.Array) -> pa.Array:
        present = np.asarray(column.is_valid())
        found = (_matrix(column.drop_null(), len(mean)) - mean) @ projection
        ends = np.concatenate([[0], np.cumsum(present) * projection.shape[1]]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, found.ravel(), mask=pa.array(~present))

    return projected(F.when(usable(vector) & (F.size(vector) == len(mean)), vector))


def identity_error(rows: DataFrame, whitened_column: str = "whitened") -> float | None:
    """The largest absolute entry of the whitened vectors' covariance minus the identity; None without components."""
    given = rows.select(F.col(whitened_column).alias("vector")).filter("size(vector) > 0")
    length = _usual_length(given)
    if length is None:
        return None
    n = given.count()
    sums = _added(given, length, lambda block: block.sum(0)[None, :], "double")[0]
    return float(np.abs(covariance(given, length, n, sums / n) - np.eye(length)).max())
