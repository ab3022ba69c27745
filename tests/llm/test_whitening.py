"""Whitening against numpy's own decomposition, on made-up vectors."""

import numpy as np
import pytest

from starforge.llm.bidiagonal import right_vectors
from starforge.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, component string, vector int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "c", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_components_match_an_eigendecomposition(spark):
    rng = np.random.default_rng(8)
    sound = [[float(v) for v in row] for row in (rng.normal(size=(300, 12)) * np.arange(1, 13) * 0.4).astype("f4")]
    broken = [None, [], [None] * 12, [float("nan")] + [1.0] * 11, [float("inf")] * 12, [1e20] * 12, [1.0] * 5]
    got = whiten(table(spark, [*sound, *broken, *sound[:40]]), components=5).collect()

    x = np.floor(np.array([*sound, *sound[:40]]) * 64).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    covariance = np.cov((distinct - total / n).T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x - total / n) @ vectors / np.sqrt(values)
    ids = [*range(300), *range(307, 347)]
    assert sorted({r.vec_id for r in got}) == ids and len(got) == 5 * len(ids)
    by_key = {(r.vec_id, r.component): r for r in got}
    for k in range(5):
        column = np.array([by_key[i, k + 1].whitened for i in ids])
        sign = np.sign(column @ want[:, k])
        assert np.abs(column * sign - want[:, k]).max() < 1e-9
    for row, i in zip(x.tolist(), ids):
        r = by_key[i, 1]
        assert r.n == n and r.deviation == sum((n * v - int(s)) ** 2 for v, s in zip(row, total))
        assert r.identity_error < 1e-9 and abs(r.explained - values[0] / values.sum()) < 1e-12


@pytest.mark.parametrize("vectors", [[], [None, None], [[]], [[1.0, 2.0]] * 5])
def test_tables_without_variance_give_no_rows(spark, vectors):
    assert whiten(table(spark, vectors)).collect() == []


def test_directions_without_variance_are_left_out(spark):
    rng = np.random.default_rng(3)
    plane = rng.integers(-9, 9, (50, 2)) @ np.array([[1, 0, 1, 2], [0, 1, 1, -1]]) / 64
    got = whiten(table(spark, plane.tolist())).collect()
    assert {r.component for r in got} == {1, 2} and max(r.identity_error for r in got) < 1e-9


@pytest.mark.parametrize("kind", ["random", "graded", "equal", "clustered", "few rows"])
def test_singular_vectors(kind):
    rng = np.random.default_rng(5)
    rows = {
        "random": rng.normal(size=(200, 30)), "graded": rng.normal(size=(200, 30)) * np.logspace(0, -6, 30),
        "equal": np.linalg.qr(rng.normal(size=(30, 30)))[0], "few rows": np.vstack([rng.normal(size=(20, 30)), np.zeros((10, 30))]),
        "clustered": np.linalg.qr(rng.normal(size=(30, 30)))[0] * np.repeat([3.0, 1.0 + 1e-13, 1.0], 10),
    }[kind]
    values, vectors = right_vectors(np.linalg.qr(rows, mode="r"), 16)
    want = np.linalg.svd(rows, compute_uv=False) ** 2
    assert np.abs(values - want).max() < 1e-13 * want[0]
    assert np.abs(vectors.T @ vectors - np.eye(16)).max() < 1e-13
    assert np.abs(rows.T @ (rows @ vectors) - vectors * values[:16]).max() < 1e-13 * want[0]
