"""Whitening against numpy's own decompositions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import whitening
from cairn.llm.bidiagonal import bidiagonalise, right_singular_vectors, squared_singular_values

RNG = np.random.default_rng(7)


def clustered(n):
    """A matrix whose singular values come in nearly equal pairs."""
    m = np.diag(np.abs(np.arange(n) - n // 2).astype(float)) + np.diag(np.ones(n - 1), 1) + np.diag(np.ones(n - 1), -1)
    return np.linalg.cholesky(m @ m + 1e-9 * np.eye(n)).T


@pytest.mark.parametrize("r", [
    RNG.normal(size=(40, 40)), np.eye(12), np.zeros((5, 5)), np.array([[3.0]]), clustered(31), np.linalg.qr(RNG.normal(size=(20, 20)))[0],
    np.linalg.qr(RNG.normal(size=(99, 6)) @ RNG.normal(size=(6, 30)), mode="r"),
    np.linalg.qr(np.repeat(RNG.normal(size=(200, 6)), 3, axis=1), mode="r"), np.triu(RNG.normal(size=(24, 24))) * 10.0**-np.arange(24)[:, None],
], ids=["random", "identity", "zero", "single", "pairs", "orthogonal", "deficient", "repeated", "graded"])
def test_singular_vectors(r):
    values, vectors = right_singular_vectors(r, 16)
    size = max(np.linalg.norm(r) ** 2, 1e-300)
    assert np.allclose(np.sqrt(squared_singular_values(*bidiagonalise(r)[:2])), np.linalg.svd(r, compute_uv=False), atol=1e-13 * size**0.5, rtol=0)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-11
    assert np.abs(r.T @ (r @ vectors) - vectors * values).max() < 1e-12 * size


def test_whitened_vectors_have_unit_covariance(spark):
    spread = RNG.normal(size=(700, 20)) @ RNG.normal(size=(20, 20))
    vectors = [*spread.tolist(), *[spread[0].tolist()] * 300, None, [], [1.0], [float("nan")] * 20, [float("inf")] * 20, [None] * 20, [1e30] * 20]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(5)
    df = df.select("vec_id", whitening.quantised(F.col("embedding")).alias("x"))
    model, distinct = whitening.fit_whitening(df, components=6)
    x = np.unique(np.floor(spread * 64).astype(int) + 1_000_000, axis=0)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    assert model.n == len(x) and np.allclose(model.explained, values[::-1][:6] / values.sum(), rtol=1e-12)
    assert whitening.identity_error(model, distinct) < 1e-11
    got = {r["vec_id"]: r for r in df.select("vec_id", whitening.whitened(model).alias("w"), whitening.squared_deviation(model).alias("d")).collect()}
    assert [got[i]["w"] for i in range(1000, 1007)] == [None] * 7 and len(got) == len(vectors)
    own = np.floor(spread * 64).astype(int) + 1_000_000
    want = (own - x.mean(axis=0)) @ directions[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    w = np.array([got[i]["w"] for i in range(700)])
    assert np.abs(w * np.sign((w * want).sum(axis=0)) - want).max() < 1e-9
    assert [got[i]["d"] for i in (3, 999)] == [sum((len(x) * int(a) - int(s))**2 for a, s in zip(own[j], x.sum(axis=0))) for j in (3, 0)]


def test_whitening_without_spread_or_vectors(spark):
    df = spark.createDataFrame([(1, [5, 6]), (2, [5, 6]), (3, None)], "vec_id long, x array<long>")
    model, distinct = whitening.fit_whitening(df)
    assert model.n == 1 and [r[0] for r in df.orderBy("vec_id").select(whitening.whitened(model)).collect()] == [[], [], None]
    assert whitening.identity_error(model, distinct) == 0
    model, distinct = whitening.fit_whitening(df.limit(0))
    assert model is None and distinct.count() == 0
