"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections. There,
Sturm counts tell how many eigenvalues lie below a value, so bisection closes in
on each. Inverse iteration gives the vectors; those of eigenvalues that lie close
together are made orthogonal to each other in every step.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Eigenvalues nearer to each other than this share of the largest belong to one cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and the unit vectors of the reflections; vector k acts on the coordinates from k + 1 on."""
    a, n, reflections = matrix.astype(float), len(matrix), []
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        v[0] += np.copysign(length, v[0])
        v = v / size if (size := np.linalg.norm(v)) else v
        reflections.append(v)
        a[k + 1, k] = a[k, k + 1] = a[k + 1, k] - 2 * v[0] * (v @ a[k + 1 :, k])
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def count_below(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value."""
    tiny = np.finfo(float).tiny / EPS
    q = diagonal[0] - values
    below = (q < 0).astype(int)
    for d, e in zip(diagonal[1:], side):
        q = d - values - e * e / np.where(np.abs(q) < tiny, -tiny, q)
        below += q < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, each bisected until no double lies between its bounds."""
    reach = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    margin = 2 * EPS * max(abs(low[0]), abs(high[0])) + np.finfo(float).tiny
    low, high = low - margin, high + margin
    wanted = len(diagonal) - 1 - np.arange(count)  # as many eigenvalues lie below
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        above = count_below(diagonal, side, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solutions of (T - value) x = right for each value and column, by elimination with row exchanges."""
    n, tiny = len(diagonal), EPS * max(np.abs(diagonal).max(), np.abs(side).max(initial=0), np.finfo(float).tiny / EPS**2)
    rows, x = np.zeros((n, 3, len(values))), right.copy()
    own, upper = diagonal[0] - values, np.full(len(values), side[0] if n > 1 else 0.0)
    for k in range(n - 1):
        below, after = diagonal[k + 1] - values, side[k + 1] if k + 2 < n else 0.0
        swap = abs(side[k]) > np.abs(own)
        pivot = np.where(swap, side[k], np.where(own == 0, tiny, own))
        factor = np.where(swap, own, side[k]) / pivot
        rows[k] = pivot, np.where(swap, below, upper), np.where(swap, after, 0.0)
        own = np.where(swap, upper, below) - factor * rows[k, 1]
        upper = np.where(swap, 0.0, after) - factor * rows[k, 2]
        first, second = np.where(swap, x[k + 1], x[k]), np.where(swap, x[k], x[k + 1])
        x[k], x[k + 1] = first, second - factor * first
    rows[n - 1, 0] = np.where(np.abs(own) < tiny, tiny, own)
    for k in range(n - 1, -1, -1):
        if k + 1 < n:
            x[k] -= rows[k, 1] * x[k + 1]
        if k + 2 < n:
            x[k] -= rows[k, 2] * x[k + 2]
        x[k] /= rows[k, 0]
    return x


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    n = len(matrix)
    count = min(count, n)
    scale = np.abs(matrix).max(initial=0)
    if not count or not scale:
        return np.zeros(count), np.eye(n)[:, :count]
    diagonal, side, reflections = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, side, count)
    near = CLUSTER * np.abs(values).max()
    cluster = np.cumsum(np.append(0, values[:-1] - values[1:] > near))
    vectors = np.random.default_rng(3).normal(size=(n, count))
    for _ in range(5):
        vectors = _solve(diagonal, side, values, vectors / np.linalg.norm(vectors, axis=0))
        vectors /= np.abs(vectors).max(axis=0)
        for k in range(count):
            before = vectors[:, :k][:, cluster[:k] == cluster[k]]
            for _ in range(2):
                vectors[:, k] -= before @ (before.T @ vectors[:, k])
            vectors[:, k] /= np.linalg.norm(vectors[:, k])
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        vectors[k + 1 :] -= 2 * np.outer(v, v @ vectors[k + 1 :])
    return values * scale, vectors
