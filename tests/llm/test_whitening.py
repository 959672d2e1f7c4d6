"""Whitening against numpy's own decompositions and exact sums, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import whitening

COLUMNS = "vec_id long, embedding array<float>, n string, deviation string"
UNUSABLE = [None, [], [None] * 12, [1.0, None] * 6, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0] * 5, [1e30] * 12]


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    drawn = np.random.default_rng(4).normal(size=(900, 12)) @ np.diag(np.linspace(1, 3, 12))
    drawn[100:400] = drawn[100]
    return drawn.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors, tmp_path_factory) -> str:
    rows = [(i % 800, v.tolist(), "x", "y") for i, v in enumerate(vectors)] + [(2000 + i, v, "x", "y") for i, v in enumerate(UNUSABLE)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, COLUMNS).repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_components_are_those_of_the_covariance(spark, table, vectors):
    whole = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    centred = whole - whole.mean(0)
    n = len(whole)
    _, found, axes = np.linalg.svd(centred, full_matrices=False)
    variances = found**2 / n
    expected = centred @ axes.T / np.sqrt(variances)
    distances = [sum((n * x - s) ** 2 for x, s in zip(row, sums)) for sums in [whole.sum(0).tolist()] for row in whole.tolist()]

    rows = whitening.whitened_embeddings(spark, table).collect()
    assert len(rows) == n * 12
    assert {r["n"] for r in rows} == {n} and max(r["identity_error"] for r in rows) < 1e-10
    for r in rows:
        assert math.isclose(r["explained"], variances[r["component"] - 1] / variances.sum(), rel_tol=1e-10)
    once = {i: k for k, i in enumerate(np.arange(n) % 800) if 99 < i < 800}
    signs = {}
    for r in rows:
        if r["vec_id"] in once:
            k, c = once[r["vec_id"]], r["component"] - 1
            assert r["deviation"] == distances[k]
            signs.setdefault(c, math.copysign(1, r["whitened"] * expected[k, c]))
            assert abs(r["whitened"] * signs[c] - expected[k, c]) < 1e-9


def test_degenerate_tables(spark, table):
    rows = whitening.whole_vectors(spark.read.parquet(f"{table}/embeddings.parquet"), "embedding", 64)
    assert whitening.fit_whitening(rows.where("false"), "embedding") is None
    same = rows.where("vec_id between 100 and 399")
    model = whitening.fit_whitening(same, "embedding")
    assert model.axes.shape[1] == 0 and whitening.identity_error(same, "embedding", model) == 0
    assert {tuple(r["whitened"]) for r in whitening.whitened(same, "embedding", "vec_id", model).collect()} == {()}
    few = whitening.fit_whitening(rows.where("vec_id between 400 and 403"), "embedding")
    assert few.axes.shape[1] == 3


def test_solver_on_repeated_and_tiny_singular_values():
    drawn = np.random.default_rng(1).normal(size=(60, 20))
    for a in (drawn, drawn * np.logspace(0, -7, 20), np.repeat(np.eye(20), 3, 0), np.zeros((20, 20))):
        factor = np.linalg.qr(a, mode="r")
        diagonal, upper, v = whitening.bidiagonal(factor)
        values = whitening.squared_singular_values(diagonal, upper)
        assert np.allclose(np.sqrt(values), np.linalg.svd(a, compute_uv=False), rtol=1e-9, atol=1e-15)
        if a.any():
            axes = v @ whitening.singular_vectors(diagonal, upper, values)
            assert np.abs(axes.T @ axes - np.eye(20)).max() < 1e-10
            assert np.abs(a.T @ (a @ axes) - axes * values).max() < 1e-12 * values[0]


def test_distances_beyond_64_bits_are_null():
    assert whitening._squared_lengths(np.array([[2**31, 3], [2**32, 0]])).to_pylist() == [2**62 + 9, None]
