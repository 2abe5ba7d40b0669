"""Eigendecompositions of scatter matrices, kept up to date by rank-one updates."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps

#: Relative error at which a root is good enough; the eigenvectors are orthogonal all the same.
ROOT_ERROR = 1e-13


def secular_roots(d: np.ndarray, z2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(z2 / (d - x)) for ascending, distinct ``d`` and positive ``z2``.

    One root lies above each ``d``. Each is returned as the nearest ``d``'s
    index and its distance from it, so that differences to all ``d`` are exact.
    """
    n = len(d)
    gap = np.append(np.diff(d), z2.sum())
    middle = d + gap / 2
    value = 1 + (z2 / (d - middle[:, None])).sum(axis=1)
    upper = (value < 0) & (np.arange(n) < n - 1)  # the root lies nearer to the next d
    near = np.arange(n) + upper
    away = d - d[near][:, None]
    low, high = np.where(upper, -gap / 2, np.where(value < 0, gap / 2, 0)), np.where(upper, 0, np.where(value < 0, gap, gap / 2))
    x = (low + high) / 2
    below = np.tri(n)  # for each root, the poles below it
    rows, after = np.arange(n), np.minimum(np.arange(n) + 1, n - 1)
    for _ in range(60):
        from_x = away - x[:, None]
        terms = z2 / from_x
        f = 1 + terms.sum(axis=1)
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        # Both neighbouring poles stay as they are and stand for all poles on their side: a quadratic for the step.
        slopes = terms / from_x
        slope, left = slopes.sum(axis=1), np.einsum("ij,ij->i", slopes, below)
        before, behind = from_x[rows, rows], from_x[rows, after]
        a = (before + behind) * f - before * behind * slope
        b = before * behind * f
        c = f - before * left - behind * (slope - left)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            # The last root has no pole above it.
            step[-1] = x[-1] + before[-1] + slope[-1] * before[-1] ** 2 / (f[-1] - slope[-1] * before[-1])
        step = np.where((step >= low) & (step <= high) & (step != 0), step, (low + high) / 2)
        step = np.where(np.abs(f) <= 8 * EPS * np.abs(terms).sum(axis=1), x, step)  # as exact as f can tell
        close = np.abs(step - x) <= ROOT_ERROR * np.abs(x)
        x = step
        if close.all():
            break
    return near, x


def add_rank_one(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) after adding v v' to a matrix known by its own.

    Directions that v does not touch, and all but one of each group of equal
    eigenvalues, are left out of the secular equation (deflation).
    """
    z = v @ vectors
    size = max(np.abs(values).max(initial=0), z @ z)
    if size == 0:
        return values, vectors
    near = np.diff(values) <= 8 * EPS * size
    if near.any():
        vectors = vectors.copy()
        starts = np.flatnonzero(near & ~np.append(False, near[:-1]))
        for a in starts:  # turn each group of equal eigenvalues so that v meets only its last direction
            b = a + 1
            while b < len(near) and near[b]:
                b += 1
            part, length = z[a : b + 1].copy(), np.linalg.norm(z[a : b + 1])
            if length > 0:
                mirror = part.copy()
                sign = 1.0 if part[-1] >= 0 else -1.0
                mirror[-1] += sign * length
                mirror /= np.linalg.norm(mirror)
                vectors[:, a : b + 1] -= 2 * np.outer(vectors[:, a : b + 1] @ mirror, mirror)
                z[a : b + 1] = 0
                z[b] = -sign * length
    active = np.abs(z) > EPS * np.sqrt(size)
    if not active.any():
        return values, vectors
    d, w = values[active], z[active]
    at, x = secular_roots(d, w * w)
    differences = d - d[at][:, None] - x[:, None]  # row: root, column: d
    # The vector for which these roots are exact gives orthogonal eigenvectors.
    others = d - d[:, None]
    np.fill_diagonal(others, 1)
    ratio = -differences / np.where(others == 0, 1, others).T
    exact = np.sqrt(np.abs(np.prod(ratio, axis=0))) * np.sign(w)
    turn = exact / differences
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    out_values, out = values.copy(), vectors.copy()
    out_values[active] = d[at] + x
    out[:, active] = vectors[:, active] @ turn.T
    order = np.argsort(out_values, kind="stable")
    return out_values[order], out[:, order]


class Spectrum:
    """Number, mean and eigendecomposition of the scatter around the mean of the vectors seen so far."""

    def __init__(self, size: int):
        self.n, self.mean = 0, np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, x: np.ndarray) -> None:
        """One more vector."""
        self._join(1, x, [])

    def add_all(self, rows: np.ndarray) -> None:
        """Many vectors (rows). Turned into as many rows as they have dimensions, they scatter just the same."""
        if len(rows):
            mean = rows.mean(axis=0)
            self._join(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def merge(self, other: "Spectrum") -> None:
        """All vectors of another spectrum, by its directions."""
        if other.n:
            self._join(other.n, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def _join(self, count: int, mean: np.ndarray, scatter: np.ndarray | list) -> None:
        """Centred rank-one updates: one for each row of ``scatter`` and one for the distance of the means."""
        away, n = mean - self.mean, self.n + count
        for change in [*scatter, away * np.sqrt(self.n * count / n)]:
            self.values, self.vectors = add_rank_one(self.values, self.vectors, change)
        self.n, self.mean = n, self.mean + away * (count / n)
