"""Singular values and right singular vectors of a small square matrix.

Householder reflections make the matrix bidiagonal, quotient-difference steps
with shifts (dqds) find its singular values to high relative accuracy, and a
twisted factorisation of the shifted matrix gives each one's vector.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, superdiagonal, v)`` with ``r @ v = u @ bidiagonal`` for some orthogonal ``u``."""
    a, n = np.array(r, float), len(r)
    v = np.eye(n)
    for k in range(n):
        _reflect(a[k:, k:])
        if k < n - 2:
            # The same reflection from the right acts on the rows of the transposed views.
            _reflect(a[k:, k + 1:].T, v[:, k + 1:].T)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _reflect(a: np.ndarray, *others: np.ndarray) -> None:
    """Mirror the rows of ``a`` (and of ``others`` alike) so that its first column is zero below the first entry."""
    w = a[:, 0].copy()
    size = np.abs(w).max()
    if size == 0 or not w[1:].any():
        return
    w /= size
    w[0] += np.copysign(np.linalg.norm(w), w[0])
    w /= np.linalg.norm(w)
    for m in (a, *others):
        m -= np.outer(2 * w, w @ m)
    a[1:, 0] = 0


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Eigenvalues of ``B.T @ B``, falling, for the bidiagonal B."""
    found, blocks = [], [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        if q[0] < q[-1]:  # small values are found at the end
            q, e = q[::-1], e[::-1]
        bound = 0.0
        while len(q) > 1:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS**2 * (moved + q[i + 1])), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], moved))
                q, e, bound = q[cut + 1:], e[cut + 1:], 0.0
                continue
            shift = bound
            while (step := _step(q, e, shift)) is None:  # the shift was above the smallest value
                shift = shift / 4 if shift > EPS * bound else 0.0
            q, e, least = step
            moved += shift
            # The least pivot is just above the smallest value, by no more than its coupling to the others.
            bound = max(least - 2 * (least * e[-1]) ** 0.5, least / 4)
        found.append(moved + q[0])
    return np.sort(found)[::-1]


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One differential step to the values less ``shift``; none if that is more than the smallest."""
    d = least = q[0] - shift
    new_q, new_e = [], []
    for above, after in zip(e, q[1:]):
        if d < 0:
            return None
        total = d + above
        ratio = after / total if total else 0.0
        new_q.append(total)
        new_e.append(above * ratio)
        d = (d * ratio if total else after) - shift
        least = min(least, d)
    return (new_q + [d], new_e, least) if d >= 0 else None


def _twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float):
    """Vectors that ``B.T @ B`` nearly maps to ``value`` times themselves, best first.

    Elimination from both ends meets in one row; the smaller the pivot left there, the better the vector.
    """
    n, tiny = len(diagonal), EPS**2 * max(value, EPS)
    q, e, across = diagonal**2, above**2, diagonal[:-1] * above
    down, up = np.empty(n), np.empty(n)
    from_top, from_end = np.empty(n - 1), np.empty(n - 1)
    down[0] = -value
    for i in range(n - 1):
        pivot = down[i] + q[i] or tiny
        from_top[i] = across[i] / pivot
        down[i + 1] = e[i] / pivot * down[i] - value
    up[-1] = q[-1] - value
    for i in reversed(range(n - 1)):
        pivot = e[i] + up[i + 1] or tiny
        from_end[i] = across[i] / pivot
        up[i] = q[i] / pivot * up[i + 1] - value
    for k in np.argsort(np.abs(down + up + value)):
        z = np.zeros(n)
        z[k] = 1
        for i in reversed(range(k)):
            z[i] = -from_top[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] = -from_end[i] * z[i]
        yield z / np.linalg.norm(z)


def right_singular_vectors(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square matrix, falling, and their vectors as columns."""
    diagonal, above, v = bidiagonalise(r)
    above[np.abs(above) <= EPS * max(np.abs(diagonal).max(), np.abs(above).max(initial=0))] = 0
    ends = [0, *(np.flatnonzero(above == 0) + 1), len(diagonal)]
    found = []  # (value, first row of its block, vector)
    for start, stop in zip(ends, ends[1:]):
        a, b = diagonal[start:stop], above[start:stop - 1]
        near = []
        for value in squared_singular_values(a, b)[:count]:
            near = [(x, z) for x, z in near if x - value <= 1e-3 * x]
            for z in _twisted_vectors(a, b, value):
                for _, other in near * 2:
                    z = z - (other @ z) * other
                if np.linalg.norm(z) > 0.1:
                    break
            near.append((value, z / np.linalg.norm(z)))
            found.append((value, start, near[-1][1]))
    found.sort(key=lambda f: -f[0])
    values, vectors = np.array([f[0] for f in found[:count]]), np.zeros((len(diagonal), min(count, len(found))))
    for j, (_, start, z) in enumerate(found[:count]):
        vectors[:, j] = v[:, start:start + len(z)] @ z
    return values, vectors
