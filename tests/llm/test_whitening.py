"""Whitened embeddings against a full eigendecomposition."""

import math

import numpy as np
import pytest

from pingscope.llm.whitening import leading_eigenpairs, whitened_embeddings


def embeddings(spark, rows):
    return spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id bigint, embedding array<float>, component int")


def whitened(spark, rows):
    return {(r.id, r.component): r for r in whitened_embeddings(embeddings(spark, rows)).collect()}


@pytest.mark.parametrize("size", [1, 3, 20, 150])
def test_eigenpairs_reach_double_precision(size):
    rng = np.random.default_rng(size)
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    values = np.sort(1 + rng.random(size))[::-1]
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = leading_eigenpairs(lambda v: matrix @ v, size, 4, 1e-14 * values.sum())
    np.testing.assert_allclose(found, values[:4], rtol=1e-13)
    assert abs(abs((vectors * turn[:, :4]).sum(axis=0)) - 1).max() < 1e-9


def test_matches_full_decomposition(spark):
    rng = np.random.default_rng(2)
    made_up = (rng.standard_normal((400, 12)) * np.linspace(1, 2, 12) + 0.3).astype(np.float32)
    rows = list(enumerate(made_up.tolist()))
    rows += [(1000 + i, rows[i % 3][1]) for i in range(300)]  # copies count once in the fit
    left_out = [(2000, None), (2001, []), (2002, [None] * 12), (2003, [math.nan] * 12), (2004, [math.inf] + [0.0] * 11), (2005, [1.0, 2.0]), (2006, [3e38] + [0.0] * 11)]
    got = whitened(spark, rows + left_out + [(None, rows[0][1])])
    x = np.floor(256 * np.array([v for _, v in rows]))
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    covariance = (fit - mean).T @ (fit - mean) / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    expected = (x - mean) @ vectors / np.sqrt(values)
    white = np.array([[got[i, c].whitened for c in range(1, 5)] for i, _ in rows])
    np.testing.assert_allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-9)
    assert {i for i, _ in got} == {i for i, _ in rows} | {None}
    deviation = ((n * x.astype(int) - fit.sum(axis=0).astype(int)) ** 2).sum(axis=1)
    assert [got[i, 1].deviation for i, _ in rows] == deviation.tolist()
    np.testing.assert_allclose([got[0, c].explained for c in range(1, 5)], values / np.trace(covariance), rtol=1e-12)
    assert got[0, 1].n == n and got[0, 1].identity_error < 1e-12


def test_fewer_dimensions_of_variance_than_components(spark):
    rows = [(1, [0.0, 0.0, 1.0]), (2, [1.0, 1.0, 1.0]), (3, [2.0, 2.0, 1.0])]
    got = whitened(spark, rows)
    assert set(got) == {(1, 1), (2, 1), (3, 1)}
    assert abs(got[1, 1].whitened) == pytest.approx(math.sqrt(1.5)) and got[2, 1].whitened == pytest.approx(0, abs=1e-12)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_tell_apart(spark, rows):
    assert whitened(spark, rows) == {}


def test_deviation_beyond_a_long_is_null(spark):
    got = whitened(spark, [(i, [1e15 * i, 1.0]) for i in range(3)])
    assert got[0, 1].deviation is None and got[0, 1].identity_error < 1e-9
