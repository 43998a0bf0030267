"""Singular values and right singular vectors of a small square matrix by its bidiagonal form.

Householder reflections make the matrix bidiagonal.  The differential qd
algorithm with shifts (dqds) finds its squared singular values, each to high
relative accuracy, and twisted factorisations give the vector of each value
without reference to the others.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo("f8").eps
# Values closer than this, relative to their size, get their vectors together.
CLUSTER = 1e-6


def reflector(x: np.ndarray) -> np.ndarray:
    """A vector ``h`` so that ``x - h (h @ x)`` is zero but for its first entry."""
    h = np.array(x, "f8")
    size = np.linalg.norm(h)
    if size == 0 or not len(h):
        return h
    h[0] += np.copysign(size, h[0])
    return h * (np.sqrt(2) / np.linalg.norm(h))


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``U.T @ matrix @ V``, and ``V``."""
    work = np.array(matrix, "f8")
    n = len(work)
    right = np.eye(n)
    for k in range(n):
        h = reflector(work[k:, k])
        work[k:] -= np.outer(h, h @ work[k:])
        h = reflector(work[k, k + 1 :])
        work[:, k + 1 :] -= np.outer(work[:, k + 1 :] @ h, h)
        right[:, k + 1 :] -= np.outer(right[:, k + 1 :] @ h, h)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def safe_shift(q: list[float], e: list[float]) -> float:
    """A lower bound of the smallest value: one over the trace of the inverse.

    A qd sweep without a shift yields the inverse's diagonal on its way.
    """
    d, trace = q[0], 0.0
    for i in range(len(q) - 1):
        if d <= 0:
            return 0.0
        trace += 1 / d
        d *= q[i + 1] / (d + e[i])
    return 1 / (trace + 1 / d) if d > 0 else 0.0


def sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds step; None if the shift was above the smallest value."""
    d, new_q, new_e = q[0] - shift, [], []
    for i in range(len(q) - 1):
        total = d + e[i]
        if d < 0 or total <= 0:
            return None
        ratio = q[i + 1] / total
        new_q.append(total)
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
    return ([*new_q, d], new_e) if d >= 0 else None


def squared_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, the largest first."""
    q, e, moved, found = (a**2).tolist(), (b**2).tolist(), 0.0, []
    while len(q) > 1:
        least = EPS * (moved + q[-1])
        if e[-1] <= least and e[-1] * q[-1] <= least**2:
            found.append(moved + q.pop())
            e.pop()
            continue
        shift = safe_shift(q, e) * (1 - 4 * EPS)
        after = sweep(q, e, shift)
        if after is None:
            shift, after = 0.0, sweep(q, e, 0.0)
        if after is None:  # two zeros meet: next to nothing in their place lets the sweep pass
            q = [x or EPS**2 * max(q) for x in q]
            continue
        q, e = after
        moved += shift
    return np.sort(np.array([*found, *(moved + x for x in q)]))[::-1]


def twisted_vector(a: np.ndarray, b: np.ndarray, value: float) -> np.ndarray:
    """The unit eigenvector of ``B.T @ B`` for one of its eigenvalues.

    The shifted matrix is factored from the top and from the bottom; where both
    meet with the smallest remainder, the vector is large and safe to start from.
    """
    n, tiny = len(a), EPS**2 * max(value, np.finfo("f8").tiny)
    top, bottom = np.empty(n), np.empty(n)
    down, up = np.zeros(n), np.zeros(n)
    top[0] = -value
    for i in range(n - 1):
        pivot = top[i] + a[i] ** 2 or tiny
        down[i] = a[i] * b[i] / pivot
        top[i + 1] = b[i] ** 2 * (top[i] / pivot) - value
    bottom[-1] = a[-1] ** 2 - value
    for i in reversed(range(n - 1)):
        pivot = bottom[i + 1] + b[i] ** 2 or tiny
        up[i] = a[i] * b[i] / pivot
        bottom[i] = a[i] ** 2 * (bottom[i + 1] / pivot) - value
    twist = int(np.argmin(np.abs(top + bottom + value)))
    z = np.zeros(n)
    z[twist] = 1
    for i in reversed(range(twist)):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def untangled(a: np.ndarray, b: np.ndarray, value: float, vectors: np.ndarray) -> np.ndarray:
    """Orthogonal vectors of a cluster of values, by inverse iteration on all of them at once."""
    matrix = np.diag(a) + np.diag(b, 1)
    matrix = matrix.T @ matrix
    shifted = matrix - value * (1 + 8 * EPS) * np.eye(len(a))
    vectors = vectors + np.random.default_rng(1).normal(0, 1e-3, vectors.shape)
    for _ in range(4):
        vectors = np.linalg.qr(np.linalg.solve(shifted, vectors))[0]
    _, turn = np.linalg.eigh(vectors.T @ matrix @ vectors)
    return vectors @ turn[:, ::-1]


def block_vectors(a: np.ndarray, b: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared values of a block without zeros beside its diagonal, and their vectors."""
    values = squared_values(a, b)
    size = min(most, len(values))
    # A cluster that the limit would cut through is taken whole.
    while size < len(values) and values[size - 1] - values[size] <= CLUSTER * values[size - 1]:
        size += 1
    values = values[:size]
    vectors = np.stack([twisted_vector(a, b, x) for x in values], axis=1)
    edges = [0, *(np.flatnonzero(values[:-1] - values[1:] > CLUSTER * values[:-1]) + 1), size]
    for first, last in zip(edges, edges[1:]):
        if last - first > 1 and values[first] > 0:
            vectors[:, first:last] = untangled(a, b, float(values[first]), vectors[:, first:last])
    return values, vectors


def largest_directions(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest squared singular values of a square matrix, falling, and their right vectors as columns."""
    a, b, right = bidiagonalise(matrix)
    sizes = np.abs(a)
    b[np.abs(b) <= EPS * (sizes[:-1] + sizes[1:])] = 0
    edges = [0, *(np.flatnonzero(b == 0) + 1), len(a)]
    values, vectors = [], []
    for first, last in zip(edges, edges[1:]):
        own, found = block_vectors(a[first:last], b[first : last - 1], most)
        values.append(own)
        padded = np.zeros((len(a), len(own)))
        padded[first:last] = found
        vectors.append(padded)
    together = np.concatenate(values)
    order = np.argsort(-together, kind="stable")[:most]
    return together[order], right @ np.concatenate(vectors, axis=1)[:, order]
