"""Singular values and right singular vectors of a small dense matrix.

The matrix is reduced to an upper bidiagonal by Householder reflections.  The
differential quotient-difference algorithm with shifts then finds every squared
singular value to high relative accuracy, and twisted factorisations at those
values give the vectors.
"""

from __future__ import annotations

import numpy as np

NEGLIGIBLE = (50 * np.finfo(float).eps) ** 2
CLOSE = 1e-3  # relative distance below which squared singular values are neighbours
TINY = 1e-300


def reflector(column: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection turns `column` to the first axis, or zeros."""
    v = column.copy()
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    size = np.linalg.norm(v)
    return v / size if size > 0 else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, superdiagonal and the reflections applied from the right."""
    a, n, right = matrix.copy(), matrix.shape[1], []
    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 1:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One quotient-difference step.  The last value is the least pivot: below
    zero, the shift was above the smallest eigenvalue and the step is void."""
    new_q, new_e, d = [], [], q[0] - shift
    least = d
    for k, off in enumerate(e):
        if d < 0:
            return q, e, d
        pivot = d + off
        ratio = q[k + 1] / pivot if pivot > 0 else 1.0
        new_q.append(pivot)
        new_e.append(off * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return [*new_q, d], new_e, least


def guess(q: list[float], e: list[float]) -> float:
    """The smaller eigenvalue of the last two rows, near which the smallest lies."""
    top, off, last = q[-2] + e[-1], q[-1] * e[-1], q[-1]
    half = (top + last) / 2
    return max(0.0, (q[-2] * q[-1]) / (half + np.sqrt(max(half * half - q[-2] * q[-1], 0.0)))) if half > 0 and off >= 0 else 0.0


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All squared singular values of an upper bidiagonal, largest first."""
    parts, found = [([float(v) for v in diagonal**2], [float(v) for v in above**2], 0.0)], []
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= NEGLIGIBLE * (moved + min(q[k], q[k + 1])) + TINY), None)
            if cut is not None:
                parts.append((q[: cut + 1], e[:cut], moved))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            if 1.5 * q[0] < q[-1]:
                # Small values are found fastest at the end, and the transpose of the
                # reversed bidiagonal has the same ones.
                q, e = q[::-1], e[::-1]
            shift = guess(q, e)
            for attempt in (shift, shift * 0.98, shift / 4, 0.0):
                new_q, new_e, least = shifted(q, e, attempt)
                if least >= 0:
                    q, e, moved = new_q, new_e, moved + attempt
                    break
        found.extend(v + moved for v in q)
    return np.sort(np.array(found))[::-1]


class Twisted:
    """The factorisation of B'B - value for an upper bidiagonal B, eliminated from
    both ends towards the row where the remaining pivot is smallest."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float):
        n, d, low = len(diagonal), diagonal**2, above / diagonal[:-1]
        least = np.finfo(float).eps * value  # no pivot is smaller, so no direction drowns another
        down, up = np.empty(n), np.empty(n)
        self.below, self.over = np.empty(n - 1), np.empty(n - 1)
        s = np.empty(n)
        s[0] = -value
        for k in range(n - 1):
            s[k] += least * (s[k] + d[k] == 0)
            down[k] = s[k] + d[k]
            self.below[k] = d[k] * low[k] / down[k]
            s[k + 1] = self.below[k] * low[k] * s[k] - value
        down[-1] = s[-1] + d[-1]
        p = np.empty(n)
        p[-1] = d[-1] - value
        for k in range(n - 2, -1, -1):
            p[k + 1] += least * (d[k] * low[k] ** 2 + p[k + 1] == 0)
            up[k + 1] = d[k] * low[k] ** 2 + p[k + 1]
            ratio = d[k] / up[k + 1]
            self.over[k] = low[k] * ratio
            p[k] = p[k + 1] * ratio - value
        rest = s + p + value
        self.at = int(np.argmin(np.abs(rest)))
        self.pivots = np.concatenate([down[: self.at], [rest[self.at]], up[self.at + 1 :]])
        self.pivots[np.abs(self.pivots) < least] = least

    def solve(self, b: np.ndarray) -> np.ndarray:
        x, at, n = b.copy(), self.at, len(b)
        for k in range(at):
            x[k + 1] -= self.below[k] * x[k]
        for k in range(n - 2, at - 1, -1):
            x[k] -= self.over[k] * x[k + 1]
        x /= self.pivots
        for k in range(at - 1, -1, -1):
            x[k] -= self.below[k] * x[k + 1]
        for k in range(at, n - 1):
            x[k + 1] -= self.over[k] * x[k]
        return x


def leading_directions(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a square matrix, at most `most` and
    none that rounding cannot tell from zero, and their right singular vectors as
    columns."""
    scale = np.abs(matrix).max(initial=0.0)
    if not scale:
        return np.empty(0), np.empty((matrix.shape[1], 0))
    diagonal, above, right = bidiagonalise(matrix / scale)
    diagonal = np.where(np.abs(diagonal) < 1e-25, 1e-25, diagonal)
    values = squared_singular_values(diagonal, above)
    values = values[values > values[0] * 1e-22][:most]
    vectors = np.empty((len(diagonal), len(values)))
    for k, value in enumerate(values):
        factors = Twisted(diagonal, above, value)
        close = vectors[:, :k][:, values[:k] - value < CLOSE * value]
        x = np.cos(np.arange(len(diagonal)) * (k + 1.0)) + 1.5
        for _ in range(4):
            x = factors.solve(x / np.linalg.norm(x))
            x /= np.linalg.norm(x)
            x -= close @ (close.T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    for k in range(len(right) - 1, -1, -1):
        vectors[k + 1 :] -= 2 * np.outer(right[k], right[k] @ vectors[k + 1 :])
    return values * scale**2, vectors
