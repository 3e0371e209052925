"""Whitening against a full eigendecomposition, on numbers made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm.eigen import largest_eigenpairs, minres
from tillroll.llm.vectors import whiten_embeddings
from tillroll.llm.whitening import _squares

SCHEMA = "vec_id long, embedding array<float>, x string"


def _whitened(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return whiten_embeddings(spark, str(folder)).toPandas()


def test_matches_full_decomposition(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 40)) * np.linspace(1, 4, 40) + 5).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [None] * 40, "x"), (902, [float("nan")] * 40, "x"),
           (903, [1.0] * 39 + [float("-inf")], "x")]
    got = _whitened(spark, tmp_path, rows + odd + rows[:1])
    x = np.floor(64 * np.vstack([vectors, vectors[:1]]).astype(float)).astype(int) + 1_000_000
    n = len(x)
    centred = (x * n - x.sum(axis=0)) / n
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    values, turn = values[::-1][:32], turn[:, ::-1][:, :32]
    want = centred @ turn / np.sqrt(values)
    assert len(got) == n * 32 and set(got["n"]) == {n}
    found = got[got["vec_id"] > 0].pivot(index="vec_id", columns="component", values="whitened")
    np.testing.assert_allclose(np.abs(found.to_numpy()), np.abs(want[1:-1]), atol=1e-9)
    explained = got.groupby("component")["explained"].first()
    np.testing.assert_allclose(explained, values / (centred ** 2).sum() * n, rtol=1e-10)
    assert got["identity_error"].max() < 1e-10
    deviations = got.groupby("vec_id")["deviation"].first()
    assert deviations.tolist() == [
        sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0))) for v in x[:-1]]


def test_directions_without_variation_are_left_out(spark, tmp_path):
    rows = [(i, [float(i), 2.0 * i, 7.0], "x") for i in range(10)]
    got = _whitened(spark, tmp_path, rows)
    assert set(got["component"]) == {1} and len(got) == 10


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [1.0, 2.0], "x")] * 4])
def test_nothing_to_whiten(spark, tmp_path, rows):
    assert _whitened(spark, tmp_path, rows).empty


def test_vectors_of_different_length_are_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="length"):
        _whitened(spark, tmp_path, [(1, [1.0, 2.0], "x"), (2, [1.0], "x")])


@pytest.mark.parametrize("size, repeated", [(1, 1), (30, 1), (200, 1), (200, 5)])
def test_eigenpairs(size, repeated):
    rng = np.random.default_rng(size)
    turn, _ = np.linalg.qr(rng.standard_normal((size, size)))
    spectrum = np.repeat(np.sort(rng.random(-(-size // repeated)))[::-1], repeated)[:size]
    matrix = (turn * spectrum) @ turn.T
    values, vectors = largest_eigenpairs(lambda b: matrix @ b, size, 12)
    np.testing.assert_allclose(values, spectrum[:12], atol=1e-13)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-13)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_minres_solves_indefinite_systems():
    rng = np.random.default_rng(2)
    turn, _ = np.linalg.qr(rng.standard_normal((20, 20)))
    matrix = (turn * np.linspace(-3, 4, 20)) @ turn.T
    right = np.hstack([rng.standard_normal((20, 3)), np.zeros((20, 1))])
    found = minres(lambda b: matrix @ b, right, steps=200, tolerance=1e-12)
    np.testing.assert_allclose(matrix @ found, right, atol=1e-9)


def test_squares_stay_exact_or_become_null():
    off = np.array([[3, -4], [2**31, 2**30], [2**32, 1]])
    assert _squares(off) == [25, 2**62 + 2**60, None]
    assert _squares(off[:1]) == [25]
