"""Leading eigenvectors of a symmetric matrix that fits in memory."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Eigenvalues closer than this share of the largest are one cluster; inverse iteration alone would mix their vectors.
_CLUSTER = 1e-3
_SWEEPS = 4


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of ``T``, and ``Q``, with ``matrix = Q T Q'``, by Householder reflections."""
    a, n = np.array(matrix, float), len(matrix)
    q, off = np.eye(n), np.zeros(max(n - 1, 0))
    for k in range(n - 1):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        off[k] = v[0]
        if np.any(v[1:]):
            off[k] = -np.copysign(length, v[0])
            v[0] -= off[k]
            v /= np.linalg.norm(v)
            rest = a[k + 1:, k + 1:]
            w = 2 * rest @ v
            w -= (v @ w) * v
            rest -= np.outer(v, w) + np.outer(w, v)
            q[:, k + 1:] -= np.outer(2 * q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), off, q


def count_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value (its Sturm sequence's sign changes)."""
    least = max(np.abs(off).max(initial=0.0) ** 2 * _EPS ** 2, np.finfo(float).tiny)
    count, ratio = np.zeros(len(values), int), np.ones(len(values))
    for d, squared in zip(diagonal, np.concatenate([[0.0], off ** 2])):
        ratio = d - values - squared / ratio
        ratio = np.where(np.abs(ratio) < least, -least, ratio)
        count += ratio < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each halved in until no double lies between its bounds."""
    n = len(diagonal)
    reach = np.concatenate([[0.0], np.abs(off)]) + np.concatenate([np.abs(off), [0.0]])
    margin = _EPS * n * np.abs(diagonal).max() + np.finfo(float).tiny
    low = np.full(count, (diagonal - reach).min() - margin)
    high = np.full(count, (diagonal + reach).max() + margin)
    place = n - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, off, middle) <= place
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve ``(T - shift) x = right`` by elimination with row exchange; zero pivots become ``least``."""
    n = len(diagonal)
    main, upper, second, x = diagonal - shift, np.append(off, 0.0), np.zeros(n), right.copy()
    for k in range(n - 1):
        below, next_main, next_upper = off[k], main[k + 1], upper[k + 1]
        if abs(below) > abs(main[k]):
            factor = main[k] / below
            main[k], main[k + 1] = below, upper[k] - factor * next_main
            upper[k], second[k], upper[k + 1] = next_main, next_upper, -factor * next_upper
            x[k], x[k + 1] = x[k + 1], x[k] - factor * x[k + 1]
        else:
            main[k] = main[k] or least
            factor = below / main[k]
            main[k + 1] = next_main - factor * upper[k]
            x[k + 1] -= factor * x[k]
    for k in range(n - 1, -1, -1):
        after = (upper[k] * x[k + 1] if k + 1 < n else 0.0) + (second[k] * x[k + 2] if k + 2 < n else 0.0)
        x[k] = (x[k] - after) / (main[k] if abs(main[k]) > least else np.copysign(least, main[k]))
    return x


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Vectors come from inverse iteration on the tridiagonal form.  Those of a
    cluster of close eigenvalues are kept orthogonal to each other in every step.
    """
    diagonal, off, q = tridiagonalise(matrix)
    values = leading_eigenvalues(diagonal, off, count)
    scale = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0)) or 1.0
    draw, found = np.random.default_rng(0), np.zeros((len(diagonal), count))
    first = 0
    for k in range(count):
        if k and values[k - 1] - values[k] > _CLUSTER * scale:
            first = k
        x = draw.standard_normal(len(diagonal))
        for _ in range(_SWEEPS):
            x = _solve(diagonal, off, values[k], x / np.linalg.norm(x), _EPS * scale)
            for _ in range(2):
                x /= np.linalg.norm(x)
                x -= found[:, first:k] @ (found[:, first:k].T @ x)
        found[:, k] = x / np.linalg.norm(x)
    return values, q @ found
