"""Leading eigenpairs of a symmetric matrix by spectrum slicing."""

from __future__ import annotations

import numpy as np

# Pivots of one row are taken while the diagonal is at least this share of the largest entry;
# it balances the growth of one-row and two-row steps.
_PIVOT = (1 + 17**0.5) / 8


def eigenvalues_above(v: np.ndarray, shift: float) -> int:
    """How many eigenvalues of ``v`` are above ``shift``.

    By Sylvester's law of inertia they are the positive eigenvalues of D where
    v - shift I = L D L'. D has blocks of one row, or of two with one eigenvalue of either sign.
    """
    a, above = v - shift * np.eye(len(v)), 0
    while len(a):
        size = np.abs(a)
        diagonal = size.diagonal().copy()
        np.fill_diagonal(size, 0)
        p, q = np.unravel_index(size.argmax(), size.shape)
        one = diagonal.max() >= _PIVOT * size[p, q]
        pivot = [int(diagonal.argmax())] if one else [p, q]
        if one and diagonal.max() == 0:
            break
        rest = np.delete(np.arange(len(a)), pivot)
        d, c = a[np.ix_(pivot, pivot)], a[np.ix_(rest, pivot)]
        above += int(d[0, 0] > 0) if one else 1
        a = a[np.ix_(rest, rest)] - c @ np.linalg.solve(d, c.T)
    return above


def _refined(v: np.ndarray, low: float, high: float, found: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of an interval, at right angles to ``found``."""
    x = np.random.default_rng(seed).standard_normal(len(v))
    shift, scale = (low + high) / 2, np.abs(v).sum(1).max()
    best = (np.inf, shift, x)
    for step in range(40):
        try:
            x = np.linalg.solve(v - shift * np.eye(len(v)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += scale * 2.0**-52
            continue
        x /= np.abs(x).max()
        for _ in range(2):
            x = x - found.T @ (found @ x)
        x /= np.linalg.norm(x)
        value = x @ v @ x
        error = np.linalg.norm(v @ x - value * x)
        if error < best[0]:
            best = (error, value, x)
        elif step > 3 and error < 1e-10 * scale:
            break
        if step >= 2:  # the first steps at a fixed shift turn x towards the interval's own vector
            shift = value
    return best[1], best[2]


def leading_eigenpairs(v: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues of a covariance, falling, and their unit vectors as rows.

    Inertia counts halve intervals until the k-th holds the k-th eigenvalue alone; the
    refined value must lie in it, which proves its number. Equal eigenvalues cannot be told
    apart: they share an interval of rounding width, and their vectors are any that stand at
    right angles. Eigenvalues that are zero up to rounding are left out. The largest entry of
    every vector is positive.
    """
    top = np.abs(v).sum(1).max(initial=0.0) * (1 + 1e-12)
    if top == 0:
        return np.empty(0), np.empty((0, len(v)))
    zero = top * len(v) * 2.0**-50
    above = {zero: eigenvalues_above(v, zero), top: 0}
    values, vectors = [], np.empty((0, len(v)))
    for k in range(1, min(count, above[zero]) + 1):
        while True:
            low = max(s for s, n in above.items() if n >= k)
            high = min(s for s, n in above.items() if n < k)
            narrow = high - low <= top * 2.0**-46
            if narrow or (above[low] == k and above[high] == k - 1):
                value, x = _refined(v, low, high, vectors, k)
                if narrow or low <= value <= high:
                    break
            middle = (low + high) / 2
            above[middle] = eigenvalues_above(v, middle)
        values.append(value)
        vectors = np.vstack([vectors, x * np.sign(x[np.abs(x).argmax()])])
    return np.array(values), vectors
