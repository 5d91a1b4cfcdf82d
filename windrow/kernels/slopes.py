"""Vectorized Theil-Sen slope estimation for many series, without enumerating point pairs.

The number of slopes below s equals the number of inversions in y - s * x, which can be counted
with a merge sort. Bisection on s then converges to the slope of any given rank.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def median_slopes(xs: Sequence[np.ndarray], ys: Sequence[np.ndarray]) -> np.ndarray:
    """Return the median pairwise slope of each series.

    Each series must have at least two integer points, with strictly increasing x.
    """
    sizes = np.array([len(x) for x in xs], dtype=np.int64)
    padded_widths = 1 << np.ceil(np.log2(sizes)).astype(np.int64)
    medians = np.empty(len(sizes))
    for width in np.unique(padded_widths):
        series_indices = np.flatnonzero(padded_widths == width)
        is_point = np.arange(width) < sizes[series_indices, None]
        x, y = np.zeros(is_point.shape), np.full(is_point.shape, np.inf)
        x[is_point] = np.concatenate([xs[i] - xs[i][0] for i in series_indices])
        y[is_point] = np.concatenate([ys[i] for i in series_indices])
        n_pairs = sizes[series_indices] * (sizes[series_indices] - 1) // 2
        lower, upper = (
            _select_slopes_by_rank(x, y, rank)
            for rank in ((n_pairs - 1) // 2, n_pairs // 2)
        )
        medians[series_indices] = (lower + upper) / 2
    return medians


def _select_slopes_by_rank(
    x: np.ndarray, y: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Find the slope of the given rank in each series by bisection.

    A slope is a fraction with denominator at most ``max_dx``, so a narrow interval identifies it.
    """
    max_dx = int(x.max())
    slope_bound = np.ptp(y[np.isfinite(y)]) + 1
    low, high = np.full(len(x), -slope_bound), np.full(len(x), slope_bound)
    for _ in range(math.ceil(math.log2(4 * slope_bound * max_dx * max_dx))):
        mid = (low + high) / 2
        is_above = _count_inversions(y - mid[:, None] * x) > ranks
        low, high = np.where(is_above, low, mid), np.where(is_above, mid, high)
    return np.array(
        [
            float(Fraction(approx).limit_denominator(max_dx))
            for approx in (low + high) / 2
        ]
    )


def _count_inversions(rows: np.ndarray) -> np.ndarray:
    """Count the inversions in each row. The row width must be a power of two."""
    counts = np.zeros(len(rows), dtype=np.int64)
    run_length = 1
    while run_length < rows.shape[1]:
        order = np.argsort(
            rows.reshape(len(rows), -1, 2 * run_length), axis=2, kind="stable"
        )
        counts += np.where(
            order >= run_length, order - np.arange(2 * run_length), 0
        ).sum(axis=(1, 2))
        run_length *= 2
    return counts
