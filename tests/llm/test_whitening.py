"""Whitening: components against NumPy's eigenvectors, rows against the definitions."""

from __future__ import annotations

import numpy as np
import pytest

from ridgeline.llm import whitening


def rotated(values: np.ndarray) -> np.ndarray:
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = turn * values @ turn.T
    return (matrix + matrix.T) / 2


SPECTRA = {"even": np.linspace(50, 40, 64), "steep": np.exp(-np.arange(64) / 3), "ties": np.repeat(np.arange(1, 9.), 5),
           "low rank": np.arange(40.) * (np.arange(40) >= 35), "one": np.array([3.]), "none": np.zeros(4),
           "equal": np.full(20, 7.), "close": 5 + np.arange(64) * 1e-6}


@pytest.mark.parametrize("name", SPECTRA)
def test_largest_components(name):
    matrix = rotated(SPECTRA[name])
    want = np.sort(SPECTRA[name])[::-1]
    values, vectors = whitening.largest_components(matrix, 16)
    assert len(values) == min(16, (want > 0).sum())
    np.testing.assert_allclose(values, want[:len(values)], rtol=0, atol=1e-13 * max(want[0], 1))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(want[0], 1))
    for shift in (want[0] + 1, want[-1] - 1, want.mean() + 0.123):
        assert whitening.count_above(matrix, shift) == (want > shift).sum()


def test_rows(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((60, 5)) * [3, 1, 1, 0.2, 0] + [100, 0, -7, 0, 1]).round(3)
    good[10:40] = good[0]
    bad = [None, [None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0], [1.0, 2.0], []]
    rows = [(i, v, "clash") for i, v in enumerate([*good.tolist(), *bad])] + [(0, good[1].tolist(), "again")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")
    got = whitening.whiten(df).collect()
    x = np.floor(64 * good).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 61 * 4 and {r.n for r in got} == {len(fit)} and max(r.identity_error for r in got) < 1e-9
    for r in got:
        own = x[r.vec_id] if list(r.embedding) == good[r.vec_id].tolist() else x[1]
        white = (own - fit.mean(0)) @ vectors[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(abs(white) - abs(r.whitened)) < 1e-8
        assert r.deviation == ((len(fit) * own - fit.sum(0)) ** 2).sum()
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)


def test_without_variance(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert whitening.whiten(df).collect() == []
    assert whitening.whiten(df.limit(0)).columns == [
        "vec_id", "embedding", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert whitening.whiten(df.limit(0)).collect() == []
