"""Whitening against a plain eigendecomposition, and the solver on matrices that are hard to solve."""

import math

import numpy as np
import pytest

from salestrends.llm.bidiagonal import largest_directions
from salestrends.llm.whitening import whiten_vectors_job


def rotated(values):
    rng = np.random.default_rng(5)
    left, right = (np.linalg.qr(rng.normal(size=(len(values), len(values))))[0] for _ in range(2))
    return left @ np.diag(values) @ right


@pytest.mark.parametrize(
    "matrix",
    [
        np.random.default_rng(1).normal(size=(30, 30)),
        np.triu(np.ones((20, 20))),
        rotated([5.0] * 8 + list(np.linspace(1, 4, 20))),
        rotated([5 + n * 1e-9 for n in range(8)] + [1.0] * 12),
        rotated([4.0, 3.0, 2.0] + [0.0] * 12),
        np.diag([3.0, 3.0, 0.0, 1.0]),
        np.zeros((3, 3)),
        np.array([[2.0]]),
    ],
)
def test_directions_are_eigenvectors_of_the_product(matrix):
    values, directions = largest_directions(matrix, 10)
    product = matrix.T @ matrix
    scale = max(product.max(), 1e-9)
    assert np.allclose(values, np.linalg.eigvalsh(product)[::-1][:10], atol=1e-12 * scale)
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-9)
    assert np.allclose(product @ directions, directions * values, atol=1e-11 * scale)


def written(spark, folder, rows, kind="array<float>"):
    spark.createDataFrame(rows, f"vec_id bigint, embedding {kind}, x string").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_components_of_all_distinct_vectors(spark, tmp_path):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(300, 20)) @ np.diag(np.linspace(0.2, 3, 20))).astype("f4").tolist()
    odd = [None, [], [None] * 20, [math.nan] + [1.0] * 19, [math.inf] + [1.0] * 19, [1.0, 2.0]]
    rows = [(n, v, "clash") for n, v in enumerate([*vectors, *[vectors[0]] * 50, *odd])]
    found = whiten_vectors_job(spark, written(spark, tmp_path, [*rows, (None, vectors[1], None)])).toPandas()

    x = np.floor(64 * np.array(vectors, "f8")).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ directions[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert len(found) == 16 * 351 and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-9
    by_id = found[found["vec_id"] < n].sort_values(["component", "vec_id"])
    got = by_id["whitened"].to_numpy().reshape(16, n).T
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose(np.abs((got * want).sum(axis=0)), n)
    assert by_id["deviation"].tolist()[:n] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(by_id["explained"].to_numpy().reshape(16, n)[:, 0], values[::-1][:16] / values.sum())


@pytest.mark.parametrize("rows", [[], [(1, None, "a")], [(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "a")]])
def test_no_variance_gives_no_component(spark, tmp_path, rows):
    assert whiten_vectors_job(spark, written(spark, tmp_path, rows)).count() == 0
