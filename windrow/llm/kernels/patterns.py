"""Plan sequence packing from a length histogram. The cost depends only on the sequence capacity.

This follows Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021.
"""

import bisect
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9


class Layout(NamedTuple):
    """A group of ``repeats`` sequences with the same ``free`` space and (length, copies) runs."""

    free: int
    repeats: int
    runs: tuple[tuple[int, int], ...]

    def extended(self, repeats: int, length: int, copies: int) -> "Layout":
        """Return a layout for ``repeats`` of these sequences with a (length, copies) run added."""
        return Layout(
            self.free - length * copies, repeats, (*self.runs, (length, copies))
        )


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, n_buckets: int
) -> list[Layout]:
    """Return layouts that pack exactly the pieces counted in the length histogram."""
    remaining = Counter(histogram)
    return best_fit(fit_patterns(remaining, capacity, n_buckets), remaining, capacity)


def enumerate_full_patterns(total: int) -> np.ndarray:
    """List all patterns of up to three length buckets summing to ``total``. 0 is an empty slot."""
    smallest, middle = np.triu_indices(total // 2 + 1)
    patterns = np.stack([total - smallest - middle, middle, smallest], axis=1)
    return patterns[patterns[:, 0] >= middle]


def non_negative_least_squares(patterns: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Solve for the non-negative pattern counts that best match the demand per length bucket.

    Uses the Lawson-Hanson active set method, so it selects no more patterns than there are buckets.
    The inverse Gram matrix of the active patterns is updated incrementally, never recomputed.
    """
    n_buckets, slots = len(demand), patterns.T.copy()
    threshold = _TOLERANCE * max(demand.max(), 1)

    def count_usage(pattern_idx: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        usage = np.bincount(
            patterns[pattern_idx].ravel(), np.repeat(repeats, len(slots)), n_buckets
        )
        usage[0] = 0
        return usage

    active, repeats, inverse = np.empty(0, np.intp), np.empty(0), np.empty((0, 0))
    error = np.inf
    while len(patterns):
        residual = demand - count_usage(active, repeats)
        gains = residual.take(slots).sum(axis=0)
        best = gains.argmax()
        column = count_usage(best[None], np.ones(1))
        gram_column = column[patterns[active]].sum(axis=1)
        update = np.append(inverse @ gram_column, -1)
        schur_complement = column @ column - gram_column @ update[:-1]
        previous_error, error = error, residual @ residual
        if (
            gains[best] <= threshold
            or schur_complement <= _TOLERANCE
            or error >= previous_error
        ):
            break
        inverse = np.pad(inverse, (0, 1)) + np.outer(update, update / schur_complement)
        active, repeats = np.append(active, best), np.append(repeats, 0)
        while (
            unconstrained := inverse @ demand[patterns[active]].sum(axis=1)
        ).min() < 0:
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[infeasible] / (
                repeats[infeasible] - unconstrained[infeasible]
            )
            repeats = repeats + step_sizes.min() * (unconstrained - repeats)
            drop_idx = infeasible[step_sizes.argmin()]
            inverse -= np.outer(
                inverse[drop_idx], inverse[drop_idx] / inverse[drop_idx, drop_idx]
            )
            inverse = np.delete(np.delete(inverse, drop_idx, 0), drop_idx, 1)
            active, repeats = np.delete(active, drop_idx), np.delete(repeats, drop_idx)
        repeats = unconstrained
    return np.bincount(active, repeats, len(patterns))


def fit_patterns(remaining: Counter, capacity: int, n_buckets: int) -> list[Layout]:
    """Build layouts from rounded NNLS pattern counts and subtract their pieces from ``remaining``.

    Lengths are rounded up into at most ``n_buckets`` buckets. A pattern is repeated only while
    all its buckets have pieces available.
    """
    bucket_width = -(-capacity // n_buckets)
    max_bucket = capacity // bucket_width
    lengths: list[list[int]] = [[] for _ in range(max_bucket + 1)]
    for length in sorted(
        length for length in remaining if length <= max_bucket * bucket_width
    ):
        lengths[-(-length // bucket_width)].append(length)
    counts = np.array([sum(remaining[length] for length in group) for group in lengths])
    patterns = enumerate_full_patterns(max_bucket)
    patterns = patterns[((counts[patterns] > 0) | (patterns == 0)).all(axis=1)]
    fitted = non_negative_least_squares(patterns, counts.astype(float))

    layouts = []
    for idx in np.argsort(-fitted, kind="stable")[: np.count_nonzero(fitted)]:
        usage = Counter(patterns[idx][patterns[idx] > 0].tolist())
        n_pending = min(
            round(fitted[idx]),
            *(int(counts[bucket]) // n for bucket, n in usage.items()),
        )
        counts[list(usage)] -= n_pending * np.array(list(usage.values()))
        while n_pending:
            runs = Counter()
            for bucket in usage.elements():
                runs[
                    next(
                        size
                        for size in reversed(lengths[bucket])
                        if remaining[size] > runs[size]
                    )
                ] += 1
            repeats = min(
                n_pending,
                *(remaining[length] // copies for length, copies in runs.items()),
            )
            remaining.subtract(
                {length: repeats * copies for length, copies in runs.items()}
            )
            layouts.append(
                Layout(capacity - sum(runs.elements()), repeats, tuple(runs.items()))
            )
            n_pending -= repeats
    return layouts


def best_fit(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack pieces using best-fit decreasing: longest first, into the fullest sequence with room.

    Identical sequences are filled together, so each length adds at most three layouts.
    """
    layouts = sorted(layouts)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            idx = bisect.bisect_left(layouts, (length,))
            is_new = idx == len(layouts)
            target = Layout(capacity, count, ()) if is_new else layouts.pop(idx)
            copies = min(target.free // length, count)
            repeats = min(target.repeats, count // copies)
            bisect.insort(layouts, target.extended(repeats, length, copies))
            if not is_new and repeats < target.repeats:
                bisect.insort(
                    layouts, target._replace(repeats=target.repeats - repeats)
                )
            count -= repeats * copies
    return layouts
