"""Whitening and near-duplicate search against numpy on small vectors."""

import math
from collections import Counter

import numpy as np
import pytest

from canlens.llm.contour import count_below, largest_pairs, tridiagonal
from canlens.llm.near_vectors import near_vectors, pass_count
from canlens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, size int, row int, n string"
# Made-up vectors that no operator can use, the last for its length alone.
ODD = [None, [], [None] + [1.0] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11, [1.0] * 5]


def table(spark, vectors, labels, ids=None):
    rows = [(k, v, label, 1, 2, "x") for k, v, label in zip(ids or range(len(vectors)), vectors, labels)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("kind", ["spread", "equal", "rank three", "one", "paired"])
def test_largest_pairs_are_eigenpairs(kind):
    pick = np.random.default_rng(1)
    factor = {"rank three": pick.normal(size=(40, 3)), "one": np.ones((1, 1))}.get(kind, pick.normal(size=(40, 90)))
    matrix = factor @ factor.T
    if kind in ("equal", "paired"):
        turn, _ = np.linalg.qr(matrix)
        matrix = turn * (5 if kind == "equal" else np.repeat(np.arange(1, 21), 2)) @ turn.T
        matrix = (matrix + matrix.T) / 2
    values, vectors = largest_pairs(matrix, 8)
    want = np.linalg.eigvalsh(matrix)[::-1]
    n = min(8, (want > 1e-9 * want[0]).sum())
    assert len(values) == n and np.allclose(values, want[:n], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * np.trace(matrix)
    assert np.allclose(vectors.T @ vectors, np.eye(n), atol=1e-12)


def test_inertia_counts_eigenvalues_below():
    matrix = np.random.default_rng(2).normal(size=(30, 30))
    matrix += matrix.T
    shifts = np.linspace(-12, 12, 40)
    want = (np.linalg.eigvalsh(matrix)[:, None] < shifts).sum(axis=0)
    assert (count_below(*tridiagonal(matrix), shifts) == want).all()


def test_whitened_vectors(spark):
    good = np.random.default_rng(3).normal(size=(60, 12)).astype(np.float32)
    good[7] = good[8]
    rows = [*good.tolist(), *ODD]
    ids = [None, *range(1, 8), 7, *range(9, len(rows))]
    got = whiten(table(spark, rows, [1] * len(rows), ids)).collect()
    grid = np.floor(1024 * good.astype(float)).astype(np.int64) + 100_000
    centred = grid - grid.sum(axis=0) / 60
    values = np.linalg.eigvalsh(centred.T @ centred / 60)[::-1]
    far = ((60 * grid - grid.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert Counter((r.vec_id, int(r.deviation)) for r in got if r.component == 1) == Counter(zip(ids, far))
    for k in range(1, 9):
        own = [r for r in got if r.component == k]
        assert len(own) == 60 and own[0].n == 60 and own[0].identity_error < 1e-10
        assert own[0].explained == pytest.approx(values[k - 1] / values.sum())
        assert np.var([r.whitened for r in own]) == pytest.approx(1)


def test_nothing_to_whiten(spark):
    rows = table(spark, [[1.0, 2.0]] * 3 + ODD[:5], [1] * 8)
    for empty in (rows, rows.limit(0), rows.where("vec_id = 1")):
        assert whiten(empty).count() == 0


def brute_force(vectors, labels, cosine):
    """Neighbours of each vector by direct comparison, and its component."""
    units = [np.array(v, float) / np.linalg.norm(np.array(v, float)) for v in vectors]
    near = [[i != j and labels[i] == labels[j] and a @ b >= cosine for j, b in enumerate(units)] for i, a in enumerate(units)]
    near, root = np.array(near), np.arange(len(units))
    for _ in units:
        root = np.minimum(root, np.where(near, root, len(units)).min(axis=1))
    return near.sum(axis=1), root


def test_near_vectors(spark, monkeypatch):
    # Small blocks, so that groups span several and windows are cut.
    monkeypatch.setattr("canlens.llm.near_vectors.WINDOW", 8)
    monkeypatch.setattr("canlens.llm.near_vectors.BLOCK", 32)
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(30, 12))
    # A large tight group, groups whose edges are not linked with each other, and a chain.
    spread = [(0, 0.02)] * 90 + [(k, 0.02 * (k % 14)) for k in range(1, 30) for _ in range(6)]
    vectors = [centres[k] + pick.normal(size=12) * s for k, s in spread]
    vectors += [np.r_[math.cos(k / 4), math.sin(k / 4), [0.0] * 10] for k in range(12)] + [vectors[0]] * 5
    vectors = [v.astype(np.float32).tolist() for v in vectors]
    labels = [k % 2 if k > 90 else 0 for k in range(len(vectors))]
    n_links, roots = brute_force(vectors, labels, 0.93)
    rows = [*vectors, *ODD[:5], [0.0] * 12, vectors[0]]
    got = near_vectors(table(spark, rows, [*labels, *[0] * 6, None])).collect()
    assert len(got) == len(rows)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got}
    n = len(vectors)
    want = {k: (a, b, k == b) for k, a, b in zip(range(n), n_links.tolist(), roots.tolist())}
    assert found == want | {k: (0, k, True) for k in range(n, len(rows))}


def test_near_vectors_with_odd_ids(spark):
    rows = table(spark, [[1.0, 0.0]] * 3 + [[1.0], [0.0, 1.0], [1e-30, 0.0]], [1] * 6, [5, 5, None, 3, None, 9])
    got = Counter(tuple(r) for r in near_vectors(rows).collect())
    assert got == Counter([(5, 3, 5, True), (5, 3, 5, True), (None, 3, 5, False), (3, 0, 3, True), (None, 0, None, True), (9, 3, 5, False)])
    assert near_vectors(rows.limit(0)).count() == 0


def test_more_passes_for_more_vectors():
    assert pass_count(100, 0.93) == 1 < pass_count(10_000, 0.93) < pass_count(1_000_000, 0.93)
