"""Whitened vectors against a dense eigendecomposition."""

import numpy as np
import pytest

from salesmart.llm import whitening
from salesmart.llm.bidiagonal import leading_directions
from salesmart.llm.whitening import fit_whitening, whiten

NAN = float("nan")


def brute(vectors, components):
    """x, the distinct x, eigenvalues and whitened rows, up to the sign of each column."""
    x = np.array([[int(np.floor(64 * np.float32(c))) + 1_000_000 for c in v] for v in vectors])
    distinct = np.unique(x, axis=0)
    mean = distinct.mean(axis=0)
    values, directions = np.linalg.eigh((distinct - mean).T @ (distinct - mean) / len(distinct))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    return x, distinct, values, (x - mean) @ directions / np.sqrt(values)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    rows = (rng.normal(size=(90, 6)) * [3, 2, 2, 1, 0.5, 0.2]).astype(np.float32).tolist()
    return rows + rows[:7]


def frame(spark, vectors):
    return spark.createDataFrame([(k, v, 0.5) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, x double").repartition(20)


def test_rows_equal_an_eigendecomposition(spark, vectors, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)  # several rounds of merging
    odd = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [1.0, NAN, 1.0, 1.0, 1.0, 1.0], [float("inf")] * 6, [], [1.0, 2.0]]
    df = frame(spark, vectors + odd)
    model = fit_whitening(df, components=4)
    x, distinct, values, want = brute(vectors, 4)
    assert (model.n, model.sums.tolist()) == (len(distinct), distinct.sum(axis=0).tolist())
    assert model.identity_error < 1e-9
    np.testing.assert_allclose(model.explained, values / np.trace(np.cov(distinct.T, bias=True)), rtol=1e-9)
    found = sorted(whiten(df, model).collect())
    assert [r.vec_id for r in found] == list(range(len(vectors)))
    assert [r.deviation for r in found] == ((len(distinct) * x - distinct.sum(axis=0)) ** 2).sum(axis=1).tolist()
    got = np.array([r.whitened for r in found])
    np.testing.assert_allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-8)


def test_without_variance_there_is_no_component(spark, vectors):
    for rows in ([], [None], vectors[:1] * 3):
        df = frame(spark, rows)
        found = whiten(df, fit_whitening(df)).collect()
        assert [(r.deviation, list(r.whitened)) for r in found] == [(0, [])] * (len(rows) if rows and rows[0] else 0)


def test_huge_entries_stay_exact_or_null(spark):
    df = frame(spark, [[1e30, 0.0], [-1e30, 1.0], [0.0, 2.0]])
    model = fit_whitening(df)
    assert [r.deviation for r in sorted(whiten(df, model).collect())][0] is None
    assert model.identity_error < 1e-3


@pytest.mark.parametrize("case", ["random", "graded", "equal values", "repeated blocks", "low rank"])
def test_directions_are_singular_vectors(case):
    rng = np.random.default_rng(7)
    small = rng.normal(size=(8, 8))
    none = np.zeros((8, 8))
    matrix = {
        "random": rng.normal(size=(24, 24)),
        "graded": rng.normal(size=(24, 24)) * np.logspace(-6, 0, 24),
        "equal values": 3 * np.eye(12),
        "repeated blocks": np.block([[small, none, none], [none, small, none], [none, none, small]]),
        "low rank": np.hstack([np.vstack([small, none])] * 2),
    }[case]
    values, directions = leading_directions(np.linalg.qr(matrix, mode="r"), 12)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert len(values) == (8 if case == "low rank" else 12)
    np.testing.assert_allclose(values, want[: len(values)], rtol=1e-8)
    np.testing.assert_allclose(directions.T @ directions, np.eye(len(values)), atol=1e-11)
    np.testing.assert_allclose(matrix.T @ (matrix @ directions), directions * values, atol=1e-11 * want[0])
