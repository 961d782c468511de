"""Leading eigenpairs of a symmetric matrix, for matrices as wide as a vector is long.

Householder reflections make the matrix tridiagonal; Sturm counts, the number of
eigenvalues below a value, bisect to each wanted eigenvalue; inverse iteration finds its
vector.  Eigenvalues that lie close together share one set of vectors, which are kept
orthogonal to each other in every step.
"""

from __future__ import annotations

import numpy as np

CLUSTER = 1e-3      # of the largest entry: closer eigenvalues belong together
STEPS = 5


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections that lead there."""
    a, reflections = matrix.astype(np.float64), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
        reflections.append(v)
        rest = a[k + 1:, k + 1:]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value."""
    tiny = np.finfo(np.float64).tiny ** 0.5
    count, pivot = np.zeros(len(values), dtype=np.int64), np.ones(len(values))
    for a, b in zip(diagonal, np.append(0.0, beside), strict=True):
        pivot = a - values - b * b / pivot
        pivot[np.abs(pivot) < tiny] = -tiny
        count += pivot < 0
    return count


def largest_values(diagonal: np.ndarray, beside: np.ndarray, wanted: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, in falling order."""
    radius = np.append(0.0, np.abs(beside)) + np.append(np.abs(beside), 0.0)
    low = np.full(wanted, (diagonal - radius).min())
    high = np.full(wanted, (diagonal + radius).max())
    below = len(diagonal) - np.arange(wanted)  # as many lie below anything above the value sought
    while True:
        middle = low + (high - low) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        above = count_below(diagonal, beside, middle) >= below
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def leading_pairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues in falling order, and their unit vectors as columns."""
    size = len(matrix)
    wanted = min(wanted, size)
    scale = np.abs(matrix).max(initial=0.0)
    if not wanted or not scale:
        return np.zeros(wanted), np.eye(size)[:, :wanted]
    diagonal, beside, reflections = tridiagonal(matrix / scale)
    values = largest_values(diagonal, beside, wanted)
    small = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    vectors, random, first = np.zeros((size, wanted)), np.random.default_rng(1), 0
    for k in range(wanted):
        if k and values[k - 1] - values[k] > CLUSTER:
            first = k
        # Equal shifts would make the matrix singular.
        shifted = small - (values[k] + (k - first + 1) * 4 * np.finfo(np.float64).eps) * np.eye(size)
        v = random.standard_normal(size)
        for _ in range(STEPS):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            v /= np.linalg.norm(v)
            for _ in range(2):
                v -= vectors[:, first:k] @ (vectors[:, first:k].T @ v)
        vectors[:, k] = v / np.linalg.norm(v)
    for k in range(len(reflections) - 1, -1, -1):
        part = vectors[k + 1:]
        part -= 2 * np.outer(reflections[k], reflections[k] @ part)
    return values * scale, vectors
