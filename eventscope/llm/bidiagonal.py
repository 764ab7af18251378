"""Singular values and right singular vectors of a small matrix, with high relative accuracy.

The matrix is reduced to an upper bidiagonal B by Householder reflections.  The
differential quotient-difference algorithm with shifts (dqds) finds the squares of B's
singular values; a twisted factorisation of B'B for each of them gives its vector.
Both work on the entries of B and never form B'B, so small singular values keep
their digits.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Shares of the upper bound on the smallest value that are tried as shift, largest first.
_SHIFTS = (0.9999, 0.99, 0.9, 0.5, 0.1, 0.0)
#: Values closer than this, relative to the larger, need vectors made orthogonal.
_CLOSE = 1e-3


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, above, right`` with ``a = U B right.T`` for some orthogonal U and the
    bidiagonal B of these two diagonals; ``a`` is square."""
    b = np.array(a, dtype=float)
    d = len(b)
    right = np.eye(d)
    for i in range(d):
        v = _reflector(b[i:, i])
        b[i:, i:] -= 2 * np.outer(v, v @ b[i:, i:])
        if i < d - 2:
            v = _reflector(b[i, i + 1 :])
            b[i:, i + 1 :] -= 2 * np.outer(b[i:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return np.diagonal(b).copy(), np.diagonal(b, 1).copy(), right


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection takes ``x`` to a multiple of the first axis."""
    v = x / (np.abs(x).max() or 1.0)
    size = np.linalg.norm(v)
    if size == 0:
        return v
    v[0] += np.copysign(size, v[0])
    return v / np.linalg.norm(v)


def _dqds(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float] | None:
    """One transform of the qd arrays that lowers all values by ``shift``, with the
    least ``d`` met; None if the shift was above the smallest value."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = least = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
        least = min(least, d)
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e, least)


def singular_squares(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, in falling order."""
    found = []
    parts = [(np.square(diagonal), np.square(above), 0.0)]
    while parts:
        q, e, lowered = parts.pop()
        least = q.min()
        while len(q) > 1:
            small = np.flatnonzero(e <= _EPS**2 * (lowered + np.minimum(q[:-1], q[1:])))
            if len(small):
                cut = small[-1] + 1
                parts.append((q[:cut], e[: cut - 1], lowered))
                q, e = q[cut:], e[cut:]
                least = q.min()
                continue
            tried = ((s, _dqds(q, e, s)) for s in (share * least for share in _SHIFTS))
            shift, (q, e, least) = next((s, out) for s, out in tried if out is not None)
            lowered += shift
        found.append(q[0] + lowered)
    return np.sort(found)[::-1]


def _twisted(q: np.ndarray, r: np.ndarray, value: float) -> tuple[np.ndarray, float]:
    """An eigenvector of B'B for ``value`` and the correction of ``value`` it implies.

    B'B = L D L' with D = ``q`` and L's lower diagonal ``r``.  B'B - value is factored
    from the top and from the bottom; they meet where the least is left over."""
    m = len(q)
    tiny = np.finfo(float).tiny / _EPS
    down, up = np.empty(m - 1), np.empty(m - 1)
    s = np.empty(m)
    s[0] = -value
    for i in range(m - 1):
        pivot = s[i] + q[i] or tiny
        down[i] = q[i] * r[i] / pivot
        s[i + 1] = down[i] * r[i] * s[i] - value
    p = np.empty(m)
    p[-1] = q[-1] - value
    for i in range(m - 2, -1, -1):
        pivot = q[i] * r[i] ** 2 + p[i + 1] or tiny
        up[i] = r[i] * q[i] / pivot
        p[i] = p[i + 1] * q[i] / pivot - value
    left = s + p + value
    k = int(np.argmin(np.abs(left)))
    z = np.zeros(m)
    z[k] = 1.0
    for i in range(k - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(k, m - 1):
        z[i + 1] = -up[i] * z[i]
    size = np.linalg.norm(z)
    return z / size, left[k] / size**2


def right_singular_vectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squares of the singular values of the square matrix ``a``, in falling order, and
    as columns its right singular vectors: the eigenvalues and eigenvectors of ``a'a``."""
    diagonal, above, right = bidiagonalise(a)
    size = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if size == 0:
        return np.zeros(len(a)), right
    diagonal, above = diagonal / size, above / size
    diagonal = np.where(np.abs(diagonal) < _EPS**2, _EPS**2, diagonal)
    values = singular_squares(diagonal, above)
    q, r = np.square(diagonal), above / diagonal[:-1]
    vectors = np.empty((len(a), len(a)))
    for i, value in enumerate(values):
        vector, change = _twisted(q, r, value)
        if abs(change) < _CLOSE * value:
            vector = _twisted(q, r, value + change)[0]
        close = vectors[:, :i][:, values[:i] - value <= _CLOSE * values[:i]]
        vectors[:, i] = _apart(vector, close, diagonal, above, value)
    return values * size**2, right @ vectors


def _apart(vector: np.ndarray, others: np.ndarray, diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """``vector`` made orthogonal to ``others``, the vectors of almost the same value.
    If it is nearly one of them, another is found by inverse iteration."""
    if not others.shape[1]:
        return vector
    vector = vector - others @ (others.T @ vector)
    if np.linalg.norm(vector) < 0.9:
        b = np.diag(diagonal) + np.diag(above, 1)
        moved = b.T @ b - (value + 16 * _EPS * max(value, _EPS)) * np.eye(len(b))  # just not singular
        vector = np.random.default_rng(others.shape[1]).normal(size=len(b))
        for _ in range(4):
            vector -= others @ (others.T @ vector)
            vector = np.linalg.solve(moved, vector / np.linalg.norm(vector))
            vector /= np.linalg.norm(vector)
    for _ in range(2):
        vector = vector - others @ (others.T @ vector)
        vector /= np.linalg.norm(vector)
    return vector
