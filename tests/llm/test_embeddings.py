"""Whitening and clustering of embeddings against plain computations of the same."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from funnelkit.llm.clustering import cluster, nearest
from funnelkit.llm.eigen import Spectrum
from funnelkit.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x string, cluster int"


def table(spark, vectors):
    """Vectors with an id each, and columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, v, 1, "own", 7) for i, v in vectors], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def vectors():
    """Correlated vectors with repeated rows and ids, ties, and vectors that take no part."""
    rng = np.random.default_rng(4)
    data = (rng.normal(0, 0.3, (400, 8)) @ rng.normal(0, 1, (8, 8))).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(data)]
    rows += [(1000 + k, rows[3][1]) for k in range(150)] + [rows[5], (5, rows[6][1]), (None, rows[7][1])]
    unusable = [None, [], [None] * 8, [0.1] * 7 + [float("nan")], [0.1] * 7 + [float("inf")], [0.1] * 7 + [None], [0.1] * 5]
    return rows, [(2000 + k, v) for k, v in enumerate(unusable)]


def in_steps(rows, steps):
    return np.floor(np.array([v for _, v in rows], np.float32).astype(float) * steps).astype(int)


def test_whitened_vectors_match_a_plain_decomposition(spark, vectors):
    rows, unusable = vectors
    x = in_steps(rows, 256)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    got = whiten(table(spark, rows + unusable)).collect()
    assert len(got) == 4 * len(rows)
    for k in range(4):
        want = (x - sums / n) @ directions[:, -1 - k] / np.sqrt(values[-1 - k])
        mine = sorted(((str(r.vec_id), r.whitened) for r in got if r.component == k + 1))
        options = [sorted(zip((str(i) for i, _ in rows), sign * want)) for sign in (1, -1)]
        assert any(all(a[0] == b[0] and abs(a[1] - b[1]) < 1e-9 for a, b in zip(mine, o)) for o in options)
        assert all(abs(r.explained - values[-1 - k] / values.sum()) < 1e-12 for r in got if r.component == k + 1)
    exact = sorted((str(i), ((n * v - sums) ** 2).sum()) for (i, _), v in zip(rows, x))
    assert sorted((str(r.vec_id), r.deviation) for r in got if r.component == 1) == exact
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9


def test_whitening_of_few_or_equal_vectors(spark):
    assert whiten(table(spark, [])).collect() == []
    assert whiten(table(spark, [(1, [0.5, 0.5]), (2, [0.5, 0.5])])).collect() == []
    line = whiten(table(spark, [(k, [k / 4, k / 2]) for k in range(5)])).collect()  # one direction only
    assert len(line) == 5 and {(r.component, round(r.explained, 9)) for r in line} == {(1, 1.0)}


@pytest.mark.parametrize("name", ["noise", "small integers", "few directions", "equal", "axes", "scales"])
def test_incremental_spectra_match_a_plain_one(name):
    rng = np.random.default_rng(1)
    rows = {
        "noise": rng.normal(5, 80, (300, 24)), "small integers": rng.integers(-2, 3, (300, 8)).astype(float),
        "few directions": np.repeat(rng.integers(-9, 9, (3, 24)), 20, 0).astype(float), "equal": np.ones((40, 6)),
        "axes": np.vstack([np.eye(16) * 100] * 2), "scales": rng.normal(0, 1, (300, 12)) * np.logspace(0, 4, 12),
    }[name]
    parts = [Spectrum(rows.shape[1]) for _ in range(3)]
    for row in rows[:30]:
        parts[0].add(row)
    parts[1].add_all(rows[30:])
    for part in parts[1:]:
        parts[0].merge(part)
    away = rows - rows.mean(axis=0)
    found, scatter = parts[0], away.T @ away
    size = max(1, np.abs(scatter).max())
    assert np.abs((found.vectors * found.values) @ found.vectors.T - scatter).max() < 1e-11 * size
    assert np.abs(found.vectors.T @ found.vectors - np.eye(len(scatter))).max() < 1e-12
    assert found.n == len(rows) and np.allclose(found.mean, rows.mean(axis=0))


def plain_clusters(rows, k, rounds):
    x = in_steps(rows, 64)
    first = sorted(range(len(x)), key=lambda i: (hashlib.sha256(f"1:{'' if rows[i][0] is None else rows[i][0]}".encode()).hexdigest(), x[i].tolist()))
    centres = x[first[:k]]
    for turn in range(rounds + 1):
        distances = ((x[:, None] - centres) ** 2).sum(axis=2)
        chosen = distances.argmin(axis=1)
        if turn < rounds:
            centres = np.array([x[chosen == c].sum(axis=0) // (chosen == c).sum() if (chosen == c).any() else centres[c] for c in range(len(centres))])
    return chosen, distances.min(axis=1), centres


@pytest.mark.parametrize("k, rounds", [(16, 3), (5, 9), (900, 1)])
def test_clusters_match_all_distances(spark, vectors, k, rounds):
    rows, unusable = vectors
    chosen, distances, centres = plain_clusters(rows, k, rounds)
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    inertia = np.bincount(chosen, distances, len(centres)).astype(int)
    want = [(i, c, d, inertia[c], distances.sum(), sha[c]) for (i, _), c, d in zip(rows, chosen, distances)]
    got = cluster(table(spark, rows + unusable), k, rounds, dimensions=8).collect()
    assert sorted(map(tuple, got), key=str) == sorted((tuple(w) for w in want), key=str)


def test_clusters_of_no_vectors(spark):
    assert cluster(table(spark, [])).collect() == []


def test_bounds_rule_out_most_distances():
    rng = np.random.default_rng(2)
    centres = rng.integers(-900, 900, (20, 8))
    x = (centres[rng.integers(0, 20, 3000)] + rng.normal(0, 30, (3000, 8))).astype(np.int64)
    history, moves = centres[None], rng.integers(-9, 9, (6, 20, 8))
    group, known, at = np.zeros(3000, np.int64), np.zeros((3000, 20)), np.zeros((3000, 20), np.int64)
    for move in moves:
        group, best, computed = nearest(x, history, group, known, at)
        exact = ((x[:, None] - history[-1]) ** 2).sum(axis=2)
        assert (group == exact.argmin(axis=1)).all() and (best == exact.min(axis=1)).all()
        history = np.concatenate([history, (history[-1] + move)[None]])
    assert computed < 0.2 * exact.size
