"""Whitened vectors against numpy's own eigenvectors and exact whole numbers."""

import numpy as np
import pytest

from wardflow.llm.whitening import eigenvalues_above, strongest_directions, whiten


@pytest.mark.parametrize("width,wanted", [(1, 16), (7, 16), (64, 16), (64, 3)])
def test_directions_match_a_full_decomposition(width, wanted):
    x = np.random.default_rng(width).normal(size=(4 * width, width)) * np.linspace(0.1, 5, width)
    v = x.T @ x
    all_values = np.linalg.eigvalsh(v)[::-1]
    for shift in (all_values[0] * 1.1, all_values.mean(), -1.0):
        assert eigenvalues_above(v, shift) == (all_values > shift).sum()
    values, directions = strongest_directions(v, wanted)
    assert np.allclose(values, all_values[:wanted], rtol=1e-12)
    assert np.abs(v @ directions - directions * values).max() < 1e-12 * all_values[0]


@pytest.mark.parametrize("v", [np.zeros((4, 4)), np.eye(30), np.ones((20, 20)), np.diag([5.0] * 10 + [1.0] * 30),
                               np.array([[1.0, 1.0], [1.0, 1.0]])])
def test_repeated_eigenvalues(v):
    values, directions = strongest_directions(v, 16)
    assert np.allclose(values, np.linalg.eigvalsh(v)[::-1][:16])
    assert np.allclose(v @ directions, directions * values)
    assert np.allclose(directions.T @ directions, np.eye(len(values)))


def test_counts_without_a_usable_diagonal():
    v = np.kron(np.eye(3), [[0.0, 2.0], [2.0, 0.0]])   # eigenvalues 2 and -2
    assert [eigenvalues_above(v, s) for s in (-3, 0, 1, 3)] == [6, 3, 3, 0]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) / 4).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900 + k, x[0].tolist()) for k in range(50)] + [(None, x[1].tolist())]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [None] + [1.0] * 11, [nan] * 12, [inf] * 12, [1.0, 2.0], [3e38] * 12]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + [(2000, v) for v in odd]],
                                  "vec_id long, embedding array<float>, x string")
    found = {r.vec_id: r for r in whiten(table, 5).collect()}
    assert set(found) == {i for i, _ in rows}
    whole = np.floor(64 * x.astype(float)).astype(int) + 1000000
    distinct = np.unique(whole, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    assert {r.n for r in found.values()} == {n}
    for i in range(300):
        assert found[i].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(whole[i], sums))
    centred = distinct - sums / n
    v = centred.T @ centred / n
    values, directions = np.linalg.eigh(v)
    wanted = (whole - sums / n) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.array([found[i].whitened for i in range(300)])
    assert np.allclose(np.abs(got), np.abs(wanted), atol=1e-8)
    assert np.allclose(got * np.sign(got[0]), wanted * np.sign(wanted[0]), atol=1e-8)
    assert np.allclose(found[0].explained, values[::-1][:5] / np.trace(v))
    assert found[900].whitened == found[0].whitened and found[0].identity_error < 1e-9


def test_large_entries_and_few_vectors(spark):
    table = spark.createDataFrame([(1, [1e12, 0.0]), (2, [-1e12, 0.0]), (3, [0.0, 0.0])], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in whiten(table).collect()}
    assert [len(r.whitened) for r in found.values()] == [1, 1, 1]   # the second dimension never changes
    assert found[1].deviation is None and found[3].deviation == 0
    alone = whiten(table.where("vec_id = 1")).first()
    assert alone.whitened == [] and alone.n == 1 and alone.deviation == 0
    assert whiten(table.where("vec_id = 0")).isEmpty()
