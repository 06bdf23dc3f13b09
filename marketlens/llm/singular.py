"""Singular values and right singular vectors of a small square matrix, to high relative accuracy.

Householder reflections make the matrix upper bidiagonal. Its squared singular
values come from differential quotient-difference (qd) sweeps with shifts,
which only divide and add positive numbers, so even small values keep their
digits. Each vector then follows from one twisted factorisation at its value.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
# Values closer than this, relative to each other, get vectors made orthogonal explicitly.
CLOSE = 1e-5


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``U.T @ matrix @ W``, and ``W``."""
    a = np.array(matrix, float)
    n = len(a)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < n:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One shifted qd step; None if the shift is above the smallest value."""
    d, new_q, new_e = q[0] - shift, [], []
    for i, off in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + off)
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e.append(off * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def _bounds(q: list[float], e: list[float]) -> tuple[float, float]:
    """Bounds of the smallest value, from the diagonal of the inverse."""
    d = least = q[0]
    inverse = 1 / d if d else float("inf")
    for i, off in enumerate(e):
        d = d * (q[i + 1] / (d + off)) if d + off else 0.0
        inverse += 1 / d if d else float("inf")
        least = min(least, d)
    return (1 - 8 * len(q) * EPS) / inverse, least


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, largest first."""
    found, work = [], [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above], 0.0)]
    while work:
        q, e, shifted = work.pop()
        cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= (10 * EPS) ** 2 * (shifted + q[i + 1]) or not e[i]), None)
        if not e:
            found += [shifted + x for x in q]
        elif cut is not None:
            work += [(q[:cut + 1], e[:cut], shifted), (q[cut + 1:], e[cut + 1:], shifted)]
        else:
            low, high = _bounds(q, e)
            shift, swept = low, None
            while 2 * low < high and swept is None:  # the lower bound is still far away: try to halve what is left
                shift = (low + high) / 2
                swept, high = _sweep(q, e, shift), shift
            if swept is None:
                shift = low
                swept = _sweep(q, e, shift)
            if swept is None:
                shift, swept = 0.0, _sweep(q, e, 0.0)
            work.append((*swept, shifted + shift))
    return np.sort(found)[::-1]


def _twisted(a: np.ndarray, b: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of ``B.T @ B - value`` from the top and from the bottom, and how well each row joins them."""
    n, tiny = len(a), EPS * float(np.max(a ** 2)) * EPS
    pivots, ratio = a ** 2, b / a[:-1]
    top, bottom, s, p = np.zeros(n - 1), np.zeros(n - 1), np.zeros(n), np.zeros(n)
    s[0], p[-1] = -value, pivots[-1] - value
    for i in range(n - 1):
        top[i] = pivots[i] * ratio[i] / (pivots[i] + s[i] or tiny)
        s[i + 1] = top[i] * ratio[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        share = pivots[i] / (pivots[i] * ratio[i] ** 2 + p[i + 1] or tiny)
        bottom[i] = ratio[i] * share
        p[i] = p[i + 1] * share - value
    return top, bottom, np.abs(s + p + value)


def _vector(top: np.ndarray, bottom: np.ndarray, twist: int) -> np.ndarray:
    z = np.zeros(len(top) + 1)
    z[twist] = 1
    for i in range(twist - 1, -1, -1):
        z[i] = -top[i] * z[i + 1]
    for i in range(twist, len(top)):
        z[i + 1] = -bottom[i] * z[i]
    return z / np.linalg.norm(z)


def right_singular(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest singular values that are not zero to working accuracy, and their right vectors as columns."""
    a, b, right = bidiagonal(matrix)
    norm = float(np.max(np.abs([*a, *b, 0.0])))
    if not norm:
        return np.zeros(0), np.zeros((len(matrix), 0))
    a = np.where(np.abs(a) < EPS * norm, EPS * norm, a)
    edges = [0, *(np.flatnonzero(np.abs(b) <= EPS * norm) + 1), len(a)]
    pairs = [(value, i, j) for i, j in zip(edges, edges[1:]) for value in squared_singular_values(a[i:j], b[i:j - 1])]
    pairs.sort(reverse=True)
    pairs = [x for x in pairs[:most] if x[0] > (100 * len(a) * EPS) ** 2 * pairs[0][0]]
    columns = []
    for k, (value, i, j) in enumerate(pairs):
        z = np.zeros(len(a))
        near = [c for c, (v, i2, _) in zip(columns, pairs[:k]) if i2 == i and v - value <= CLOSE * v]
        top, bottom, joins = _twisted(a[i:j], b[i:j - 1], value)
        for twist in np.argsort(joins, kind="stable"):
            own = _vector(top, bottom, int(twist))
            for _ in range(2):
                for other in near:
                    own = own - (other[i:j] @ own) * other[i:j]
            size = np.linalg.norm(own)
            if size > 0.1:
                break
        z[i:j] = own / size
        columns.append(z)
    return np.sqrt([v for v, _, _ in pairs]), right @ np.column_stack(columns)
