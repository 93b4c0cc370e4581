"""Leading eigenpairs of a symmetric matrix: Householder reduction, Sturm-count bisection, inverse iteration."""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(np.float64).eps)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit mirror vectors that bring a symmetric matrix to three diagonals."""
    a = np.array(matrix, dtype=np.float64)
    mirrors = []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = np.sqrt(v @ v)
        if length == 0:
            mirrors.append(np.zeros_like(v))
            continue
        corner = -np.copysign(length, v[0])
        v[0] -= corner
        v /= np.sqrt(v @ v)
        block = a[k + 1 :, k + 1 :]
        p = block @ v
        p -= (p @ v) * v
        block -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1, k] = corner
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value of `at` (negative pivots of its Sturm sequence)."""
    squares = np.concatenate(([0.0], off**2))
    tiny = EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + np.finfo(np.float64).tiny
    pivot = np.ones_like(at)
    count = np.zeros(len(at), np.int64)
    for d, square in zip(diagonal, squares):
        pivot = d - at - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def largest_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues of a tridiagonal matrix, falling, each bisected until its bounds are neighbours."""
    reach = np.abs(np.concatenate(([0.0], off))) + np.abs(np.concatenate((off, [0.0])))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    width = 2 * EPS * max(abs(low[0]), abs(high[0]), np.finfo(np.float64).tiny)
    low, high = low - width, high + width
    wanted = len(diagonal) - np.arange(k)
    while (high - low).max() > width:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        below = count_below(diagonal, off, middle) >= wanted
        low, high = np.where(below, low, middle), np.where(below, middle, high)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve (T - shift) y = right by elimination with row exchanges; a zero pivot becomes `tiny`."""
    n = len(diagonal)
    main, upper, second = [float(x) for x in diagonal - shift], [*map(float, off), 0.0], [0.0] * n
    y = [float(x) for x in right]
    for i in range(n - 1):
        below = float(off[i])
        if abs(below) > abs(main[i]):
            factor = main[i] / below
            main[i], upper[i], second[i], main[i + 1], upper[i + 1] = (
                below,
                main[i + 1],
                upper[i + 1],
                upper[i] - factor * main[i + 1],
                -factor * upper[i + 1],
            )
            y[i], y[i + 1] = y[i + 1], y[i] - factor * y[i + 1]
        else:
            main[i] = main[i] or tiny
            factor = below / main[i]
            main[i + 1] -= factor * upper[i]
            y[i + 1] -= factor * y[i]
    for i in reversed(range(n)):
        total = y[i]
        if i + 1 < n:
            total -= upper[i] * y[i + 1]
        if i + 2 < n:
            total -= second[i] * y[i + 2]
        y[i] = total / (main[i] if abs(main[i]) > tiny else tiny)
    return np.array(y)


def leading_pairs(matrix: np.ndarray, k: int, near: float = 1e-3, rounds: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues, falling, and their unit eigenvectors as columns.

    Vectors of eigenvalues within `near` of each other (as a share of the
    largest) are made orthogonal to each other after every step, so equal
    eigenvalues get a basis of their common space.
    """
    k = min(k, len(matrix))
    diagonal, off, mirrors = tridiagonal(matrix)
    values = largest_values(diagonal, off, k)
    size = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)
    tiny = EPS * size + np.finfo(np.float64).tiny
    random = np.random.default_rng(0)
    vectors = np.zeros((len(matrix), k))
    for j in range(k):
        first = j
        while first and values[first - 1] - values[first] <= near * size:
            first -= 1
        cluster = vectors[:, first:j]
        y = random.uniform(0.5, 1, len(matrix))
        for _ in range(rounds):
            y = solve_shifted(diagonal, off, values[j], y / np.abs(y).max(), tiny)
            y /= np.abs(y).max()
            for _ in range(2):
                y -= cluster @ (cluster.T @ y)
            y /= np.sqrt(y @ y)
        vectors[:, j] = y
    for i in reversed(range(len(mirrors))):
        v, rest = mirrors[i], vectors[i + 1 :]
        rest -= 2 * np.outer(v, v @ rest)
    return values, vectors
