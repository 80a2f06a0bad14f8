"""Whitening against numpy's own eigenvectors, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sunfold.llm.whitening import fit_whitening, identity_error, leading_components, whitened


def matrices() -> dict[str, np.ndarray]:
    source = np.random.default_rng(4)
    turned, _ = np.linalg.qr(source.normal(size=(30, 30)))
    spread = source.normal(size=(12, 12))
    return {
        "random": spread @ spread.T,
        "repeated values": turned @ np.diag([5.0] * 10 + [2.0] * 20) @ turned.T,
        "close values": turned @ np.diag(1 + np.arange(30) * 1e-9) @ turned.T,
        "few directions": turned[:, :3] @ np.diag([9.0, 4.0, 1.0]) @ turned[:, :3].T,
        "diagonal": np.diag([3.0, 7.0, 1.0, 7.0]),
        "small": np.array([[2.0, 1.0], [1.0, 2.0]]),
        "single": np.array([[4.0]]),
        "nothing": np.zeros((5, 5)),
    }


@pytest.mark.parametrize("name", matrices())
def test_leading_components(name):
    matrix = matrices()[name]
    values, vectors = leading_components(matrix, 8)
    true = np.linalg.eigvalsh(matrix)[::-1]
    wanted = true[:8][true[:8] > 1e-12]
    assert values == pytest.approx(wanted, rel=1e-12)
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max(initial=0) < 1e-10
    assert np.abs(matrix @ vectors.T - vectors.T * values).max(initial=0) < 1e-12 * max(1, np.abs(matrix).max()) * len(matrix)


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    source = np.random.default_rng(8)
    return (source.normal(size=(400, 12)) @ source.normal(size=(12, 12)) * 300).astype(np.int64) + 100_000


def test_whitened_vectors_are_uncorrelated(spark, vectors):
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), "repeated"), (None, None, None)]
    table = spark.createDataFrame(rows, "id long, vector array<long>, whitened string").repartition(5)
    model = fit_whitening(table)
    given = np.vstack([vectors, vectors[:1]])
    assert model.n == len(given) and model.sums.tolist() == given.sum(0).tolist()
    centred = given - given.mean(0)
    values, columns = np.linalg.eigh(centred.T @ centred / len(given))
    assert model.trace == pytest.approx(values.sum(), rel=1e-12)
    found = table.select("id", whitened(F.col("vector"), model).alias("found"))
    assert identity_error(found, "found") < 1e-10
    expected = centred @ columns[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    rows = {r["id"]: r["found"] for r in found.collect()}
    assert rows.pop(None) is None
    close = np.array([rows[i] for i in range(len(vectors))])
    signs = np.sign((close * expected[:-1]).sum(0))
    assert np.abs(close * signs - expected[:-1]).max() < 1e-9


def test_unusable_vectors_are_left_out(spark):
    good = [[1.0, 2.0], [2.0, 1.5], [4.0, 0.0]]
    bad = [None, [], [1.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    table = spark.createDataFrame([(v,) for v in good + bad], "vector array<double>")
    model = fit_whitening(table)
    assert model.n == 3 and model.sums.tolist() == [7.0, 3.5]
    found = table.select("vector", whitened(F.col("vector"), model).alias("found")).collect()
    assert all((r["found"] is not None) == (r["vector"] in good) for r in found)


def test_vectors_without_spread(spark):
    empty = spark.createDataFrame([], "vector array<double>")
    assert fit_whitening(empty) is None
    equal = spark.createDataFrame([([1.0, 2.0],)] * 4, "vector array<double>")
    model = fit_whitening(equal)
    assert len(model.eigenvalues) == 0 and model.trace == 0
    found = equal.select(whitened(F.col("vector"), model).alias("found"))
    assert [r["found"] for r in found.collect()] == [[]] * 4
    assert identity_error(found, "found") is None
