"""Whitening against numpy's own decomposition. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from soundreel.llm.whitening import eigenvectors, fit_whitening, is_finite_vector, whiten


@pytest.mark.parametrize("values", [
    np.linspace(5, 0.1, 40), [5, 5, 5, 3 + 1e-9, 3, 3 - 1e-9, *[1] * 10, 1e-3, 1e-6], [1e6, *(1 + 1e-7 * np.arange(20))], [0] * 4, [1] * 7, [1, 0, 0, 0],
])
def test_eigenvectors_with_close_and_equal_values(values):
    values = np.sort(np.array(values, float))[::-1]
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    found, x = eigenvectors((matrix + matrix.T) / 2)
    top = max(values[0], 1e-300)
    assert np.abs(found - values).max() <= 1e-14 * top and np.abs(matrix @ x - x * found).max() <= 1e-14 * top
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-14


@pytest.mark.parametrize("kind", ["long", "double", "float"])
def test_whitened_rows(spark, tmp_path, kind):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 50 + 1_000_000 * (kind == "long")
    x[:, 5] = 3  # a dimension without variance
    x[100:200] = x[0]  # repeated vectors weigh once
    x = np.floor(x).astype(int) if kind == "long" else x.astype(np.float32 if kind == "float" else float)
    odd = [(900, None), (901, [None] * 6)] + ([] if kind == "long" else [(902, [float("nan")] * 6), (903, [float("inf")] * 6)])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, f"vec_id long, whitened array<{kind}>").repartition(3)
    usable = df.filter(is_finite_vector("whitened"))
    fitted, error = fit_whitening(usable, "whitened", str(tmp_path / "a"), components=16)
    distinct = np.unique(x, axis=0).astype(float)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (x - distinct.mean(axis=0)) @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    got = np.array([r["whitened"] for r in sorted(whiten(usable, "whitened", fitted).collect(), key=lambda r: r["row"]["vec_id"])])
    assert fitted.n == len(distinct) == 300 and got.shape == want.shape == (400, 5) and error < 1e-10
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-7
    assert fit_whitening(usable.limit(0), "whitened", str(tmp_path / "b")) == (None, 0.0)


def test_vectors_of_different_lengths_are_refused(spark, tmp_path):
    df = spark.createDataFrame([([1.0, 2.0],), ([1.0],)], "v array<double>").coalesce(1)
    with pytest.raises(Exception, match="differ in length"):
        fit_whitening(df, "v", str(tmp_path / "a"))
