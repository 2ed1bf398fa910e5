"""Rates of small groups drawn towards what all groups show (empirical Bayes with a beta prior)."""

from __future__ import annotations

import math

import numpy as np

# Prior sizes a + b that are tried first, from next to nothing to next to certainty.
SIZES = np.geomspace(1e-6, 1e12, 73)
SHIFT = 16


def _rise(x: float, k: np.ndarray) -> np.ndarray:
    """digamma(x + k) - digamma(x), accurate even where both are large and nearly equal."""
    start, end = x + SHIFT, x + SHIFT + k
    tail = lambda y: -1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - 1 / (252 * y**6) + 1 / (240 * y**8)
    steps = sum(1 / (x + j) - 1 / (x + k + j) for j in range(SHIFT))
    return np.log1p(k / start) + tail(end) - tail(start) + steps


def _likeliest_mean(size: float, n: np.ndarray, k: np.ndarray, groups: np.ndarray) -> float:
    """The prior mean that suits a prior size best; the likelihood is concave in it."""
    low, high = 0.0, 1.0
    for _ in range(60):
        mean = (low + high) / 2
        slope = groups @ (_rise(mean * size, k) - _rise((1 - mean) * size, n - k))
        low, high = (mean, high) if slope > 0 else (low, mean)
    return (low + high) / 2


def _slope(size: float, n: np.ndarray, k: np.ndarray, groups: np.ndarray) -> float:
    """Whether a larger prior size would be likelier (above 0) or less likely."""
    mean = _likeliest_mean(size, n, k, groups)
    return float(groups @ (mean * _rise(mean * size, k) + (1 - mean) * _rise((1 - mean) * size, n - k) - _rise(size, n)))


def _log_likelihood(a: float, b: float, n: np.ndarray, k: np.ndarray, groups: np.ndarray) -> float:
    log_beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    return sum(g * (log_beta(a + x, b + m - x) - log_beta(a, b)) for m, x, g in zip(n.tolist(), k.tolist(), groups.tolist()))


def beta_prior(totals: np.ndarray, hits: np.ndarray) -> tuple[float, float] | None:
    """The a and b of the beta distribution under which the ``hits`` of all groups are likeliest, each
    group counting once; None if no single finite pair is.

    There is none if the groups differ no more than chance would have them differ, or if every
    group is all or nothing.
    """
    pairs, groups = np.unique(np.column_stack([totals, hits]).astype(float), axis=0, return_counts=True)
    n, k = pairs.T
    if not len(n) or k.sum() == 0 or k.sum() == n.sum() or n.max() < 2:
        return None
    slopes = [_slope(size, n, k, groups) for size in SIZES]
    best, found = None, None
    for low, high, before, after in zip(SIZES, SIZES[1:], slopes, slopes[1:]):
        if not before > 0 >= after:
            continue
        for _ in range(60):
            middle = math.sqrt(low * high)
            low, high = (middle, high) if _slope(middle, n, k, groups) > 0 else (low, middle)
        mean = _likeliest_mean(low, n, k, groups)
        value = _log_likelihood(mean * low, (1 - mean) * low, n, k, groups)
        if best is None or value > best:
            best, found = value, (mean * low, (1 - mean) * low)
    rate = (groups @ k) / (groups @ n)
    same_rate = groups @ (k * math.log(rate) + (n - k) * math.log1p(-rate))
    return found if found and best > same_rate else None
