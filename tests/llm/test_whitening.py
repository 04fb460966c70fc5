"""Whitening against a dense decomposition."""

import numpy as np
import pytest

from rillet.llm.whitening import fit_whitening, leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<double>, component int, numbers string"


def _rows(vectors):
    return [(k, None if v is None else [None if x is None else float(x) for x in v], 1, "x") for k, v in enumerate(vectors)]


def test_whitened_vectors(spark):
    draw = np.random.default_rng(5)
    good = [*(draw.normal(size=(300, 12)) * np.linspace(0.2, 2, 12)), np.zeros(12)]
    good += good[:5]  # equal rows
    odd = [None, [], [1.0] * 5, [None, *[1.0] * 11], [float("nan"), *[1.0] * 11], [float("inf"), *[1.0] * 11], [1e300, *[1.0] * 11]]
    found = whiten(fit_whitening(spark.createDataFrame(_rows([*good, *odd]), SCHEMA))).collect()
    x = np.floor(1024 * np.array(good)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    white = (centred @ vectors / np.sqrt(values))[:, ::-1]
    assert {(r["vec_id"], r["component"]) for r in found} == {(k, c) for k in range(n) for c in range(1, 9)}
    assert len(found) == 8 * n
    got = np.zeros((n, 8))
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == sum((n * int(a) - int(t)) ** 2 for a, t in zip(x[r["vec_id"]], total))
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-9)
    signs = np.sign((got * white[:, :8]).sum(axis=0))
    assert np.abs(got - signs * white[:, :8]).max() < 1e-9


def test_few_or_equal_vectors(spark):
    for vectors, components in (([], 0), ([None], 0), ([[1, 2]], 0), ([[1, 2]] * 4, 0), ([[1, 2], [3, 5]], 1), ([[1], [2], [3]], 1)):
        rows = whiten(fit_whitening(spark.createDataFrame(_rows(vectors), SCHEMA))).collect()
        assert len(rows) == components * len(vectors)
        assert all(abs(r["whitened"]) < 2 for r in rows)


@pytest.mark.parametrize("matrix", [np.eye(30), np.zeros((9, 9)), np.diag(np.r_[np.full(12, 5.0), np.arange(60) / 60]),
                                    np.diag(1.001 ** np.arange(200))])
def test_eigenpairs_of_close_and_equal_values(matrix):
    values, vectors = leading_eigenpairs(lambda w: matrix @ w, len(matrix), 8)
    assert values == pytest.approx(np.sort(np.diag(matrix))[::-1][:8], rel=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * max(1, values[0]) * len(matrix)
    assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-12
