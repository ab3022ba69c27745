"""Singular values and right singular vectors of a small triangular factor.

The factor is made bidiagonal by Householder reflections. The differential
quotient-difference algorithm with shifts (dqds) finds the singular values of the
bidiagonal matrix to high relative accuracy, and a twisted factorisation at each
of them gives its vector in one sweep from both ends.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal ``a``, superdiagonal ``b`` and orthogonal ``right`` with matrix = left @ bidiagonal @ right.T."""
    work, size = matrix.astype(float), matrix.shape[1]
    right = np.eye(size)

    def mirror(x: np.ndarray) -> np.ndarray:
        """Unit vector whose reflection sends ``x`` to a multiple of the first axis."""
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for i in range(size):
        v = mirror(work[i:, i])
        work[i:, i:] -= 2 * np.outer(v, v @ work[i:, i:])
        if i + 2 < size:
            v = mirror(work[i, i + 1:])
            work[i:, i + 1:] -= 2 * np.outer(work[i:, i + 1:] @ v, v)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds transform; None when ``shift`` exceeds the smallest eigenvalue."""
    new_q, new_e, d = [], [], q[0] - shift
    for k, off in enumerate(e):
        if d < 0:
            return None
        top = max(d + off, TINY)
        ratio = q[k + 1] / top
        new_q.append(top)
        new_e.append(off * ratio)
        d = d * ratio - shift
    return (new_q + [d], new_e) if d >= 0 else None


def squared_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling."""
    scale = max(np.abs(a).max(), np.abs(b).max(initial=0)) or 1.0
    q, e = list((a / scale) ** 2), list((b / scale) ** 2)
    found, moved = [], 0.0  # ``moved`` is the sum of all shifts so far
    while q:
        if len(q) == 1 or e[-1] <= EPS * EPS * (moved + q[-1]) or q[-1] + e[-1] + moved <= TINY:
            found.append(moved + q.pop())
            e = e[:len(q) - 1] if q else []
            continue
        if q[0] < q[-1]:  # the smallest value settles at the end only if the large ones stand in front
            q, e = q[::-1], e[::-1]
        # The smaller eigenvalue of the last 2 x 2 block bounds the smallest of all from above.
        half = (q[-2] + q[-1] + e[-1]) / 2
        shift = q[-2] * q[-1] / (half + max(half * half - q[-2] * q[-1], 0.0) ** 0.5)
        for share in (1 - 4 * EPS, 0.75, 0.25, 0.0):
            stepped = _step(q, e, shift * share)
            if stepped:
                q, e = stepped
                moved += shift * share
                break
    return np.sort(found)[::-1] * scale * scale


def twisted(a: np.ndarray, b: np.ndarray, value: float, start: np.ndarray | None = None) -> np.ndarray:
    """Vector of bidiagonal' @ bidiagonal for its eigenvalue ``value``, of length 1.

    The matrix less ``value`` is factored from the top and from the bottom; the two
    meet where the pivot is smallest. There the solution for that unit vector is the
    eigenvector. With ``start`` the factors solve for this right-hand side instead.
    """
    size, guard = len(a), EPS * EPS * value + TINY
    diagonal, beside = a * a, a[:-1] * b
    down, up = np.zeros(size), np.zeros(size)
    s, p = np.zeros(size), np.zeros(size)
    s[0], p[-1] = -value, diagonal[-1] - value
    for i in range(size - 1):
        down[i] = s[i] + diagonal[i]
        down[i] = down[i] if abs(down[i]) > guard else -guard
        s[i + 1] = b[i] ** 2 * (s[i] / down[i]) - value
    for i in range(size - 2, -1, -1):
        up[i + 1] = b[i] ** 2 + p[i + 1]
        up[i + 1] = up[i + 1] if abs(up[i + 1]) > guard else -guard
        p[i] = p[i + 1] * (diagonal[i] / up[i + 1]) - value
    pivots = s + p + value
    r = int(np.abs(pivots).argmin())
    z = np.zeros(size)
    if start is None:
        z[r] = 1.0
    else:
        z[:] = start
        for i in range(r):
            z[i + 1] -= beside[i] / down[i] * z[i]
        for i in range(size - 1, r, -1):
            z[i - 1] -= beside[i - 1] / up[i] * z[i]
        pivot = pivots[r] if abs(pivots[r]) > guard else guard
        z = z / np.where(np.arange(size) < r, down, np.where(np.arange(size) > r, up, pivot))
    for i in range(r - 1, -1, -1):
        z[i] -= beside[i] / down[i] * z[i + 1]
    for i in range(r, size - 1):
        z[i + 1] -= beside[i] / up[i + 1] * z[i]
    return z / np.linalg.norm(z)


def right_vectors(factor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of ``factor``, falling, and the right vectors of the first ``count`` as columns.

    Vectors of values that nearly coincide are made orthogonal by further solves.
    """
    scale = np.abs(factor).max(initial=0) or 1.0
    a, b, right = bidiagonalise(factor / scale)
    values = squared_values(a, b)
    if not values[0]:
        return values, right[:, :count]
    basis = np.zeros((len(a), 0))
    for k, value in enumerate(values[:count]):
        z = twisted(a, b, value)
        near = basis[:, np.abs(values[:k] - value) <= 1e-3 * value]
        for attempt in range(4):
            rest = z - near @ (near.T @ z)
            if np.linalg.norm(rest) > 0.7:
                break
            if np.linalg.norm(rest) < 1e-8:  # the same vector again: begin from another one
                rest = np.cos(np.arange(len(a)) * (attempt + 1.3))
                rest -= near @ (near.T @ rest)
            z = twisted(a, b, value, rest / np.linalg.norm(rest))
        rest = z - basis @ (basis.T @ z)
        rest -= basis @ (basis.T @ rest)
        basis = np.column_stack([basis, rest / np.linalg.norm(rest)])
    return values * scale * scale, right @ basis
