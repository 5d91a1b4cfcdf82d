"""Sigma clipping in exact integer arithmetic, so values exactly on a bound are retained."""

import math
from collections import deque
from collections.abc import Iterable
from typing import NamedTuple

SIGMA_THRESHOLD = 3


class ClippingStats(NamedTuple):
    """Summary statistics of an integer sample, with inclusive bounds for non-outliers."""

    kept: int
    mean_value: float
    std_value: float
    low: int
    high: int


def compute_clipping_stats(count: int, total: int, sum_squares: int) -> ClippingStats:
    """Compute statistics and clipping bounds from a count, sum and sum of squares."""
    scaled_variance = count * sum_squares - total * total
    scaled_margin = math.isqrt(SIGMA_THRESHOLD * SIGMA_THRESHOLD * scaled_variance)
    low = -((scaled_margin - total) // count)
    high = (total + scaled_margin) // count
    return ClippingStats(
        count, total / count, math.sqrt(scaled_variance) / count, low, high
    )


def clip_histogram(bins: Iterable[tuple[int, int]]) -> ClippingStats:
    """Iteratively remove outliers from ascending (value, count) bins until convergence."""
    bins = deque(bins)
    moments = [sum(count * value**power for value, count in bins) for power in range(3)]
    while True:
        stats, outliers = compute_clipping_stats(*moments), []
        while bins[0][0] < stats.low:
            outliers.append(bins.popleft())
        while bins[-1][0] > stats.high:
            outliers.append(bins.pop())
        if not outliers:
            return stats
        for power in range(3):
            moments[power] -= sum(count * value**power for value, count in outliers)
