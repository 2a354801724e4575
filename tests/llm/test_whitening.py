"""Whitened vectors against numpy's covariance and exact sums in Python's integers."""

import math
import os

import numpy as np
import pytest

from shelfcast.llm.whitening import exact_squares, identity_error, whiten, whitened_components
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<double>, n string"


def test_components_equal_a_plain_whitening(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) * 3 + 100
    odd = [None, [], [1.0] * 5 + [None], [math.nan] * 6, [math.inf] + [0.0] * 5]
    rows = [(i, v, "x") for i, v in enumerate([*vectors.tolist(), *odd, vectors[0].tolist()])]
    white = whiten(spark.createDataFrame(rows, SCHEMA), components=4)
    got = {r.vec_id: r for r in white.collect()}
    assert identity_error(white) < 1e-9
    x = np.floor(64 * np.vstack([vectors, vectors[:1]])) + 1_000_000
    assert sorted(got) == [*range(500), 505] and {r.n for r in got.values()} == {501}
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([got[i].whitened for i in sorted(got)])
    np.testing.assert_allclose(found * np.sign(found[0]), expected * np.sign(expected[0]), atol=1e-7)
    np.testing.assert_allclose(got[0].explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    sums = [sum(int(v) for v in column) for column in x.T]
    for i, row in zip(sorted(got), x):
        assert int(got[i].deviation) == sum((501 * int(v) - s) ** 2 for v, s in zip(row, sums))


def test_lengths_are_fitted_apart_and_flat_directions_have_no_value(spark):
    rows = [(i, [float(i), 2.0 * i, 5.0], "x") for i in range(9)] + [(20, [1.0], "x"), (21, [1.0], "x"), (22, [1e300, 1.0], "x")]
    got = {r.vec_id: r for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 12 and got[20].n == 2 and math.isnan(got[20].whitened[0])
    assert [math.isnan(v) for v in got[0].whitened] == [False, True, True]
    assert got[0].whitened[0] == pytest.approx(-got[8].whitened[0])
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []


def test_squares_beyond_64_bits_stay_exact():
    assert exact_squares(np.array([[2**40], [3]]), axis=0).tolist() == [2**80 + 9]


def test_every_embedding_has_all_its_components(spark):
    rows = whitened_components(spark, data_dir("odd")).collect()
    stored = spark.read.parquet(os.path.join(data_dir("odd"), "embeddings.parquet")).collect()
    usable = [r.vec_id for r in stored if r.embedding and all(v is not None and math.isfinite(v) for v in r.embedding)]
    assert sorted((r.vec_id, r.component) for r in rows) == sorted((v, c) for v in usable for c in range(1, 33))
    assert {r.n for r in rows} == {len(usable)} and {r.identity_error < 1e-9 for r in rows} == {True}
