"""Bin-packing plans computed from a histogram of item sizes alone.

The method is non-negative least squares histogram packing (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). Its cost depends on the capacity of a bin, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

# The sizes of the items in one bin, in descending order.
Combination = tuple[int, ...]

TOLERANCE = 1e-9


def plan_bins(histogram: np.ndarray, depth: int) -> Counter[Combination]:
    """Return the number of bins to fill with each combination, so that every item has exactly one slot.

    `histogram[size]` is the number of items of that size, and the last index is the bin capacity. Combinations of at
    most `depth` items that fill a bin exactly get the repeat counts that best fit the histogram. Items that remain
    after rounding are packed greedily, with no depth limit.
    """
    capacity = len(histogram) - 1
    combinations = list(
        enumerate_exact_fits(capacity, np.flatnonzero(histogram).tolist(), depth)
    )
    remaining, plan = histogram.copy(), Counter()
    if combinations:
        slots = np.array(
            [
                combination + (0,) * (depth - len(combination))
                for combination in combinations
            ]
        )
        repeat_counts = np.rint(non_negative_least_squares(slots, histogram))
        for idx in np.argsort(-repeat_counts, kind="stable")[
            : np.count_nonzero(repeat_counts)
        ]:
            sizes, items_per_bin = np.unique(combinations[idx], return_counts=True)
            n_bins = int(min(repeat_counts[idx], *(remaining[sizes] // items_per_bin)))
            remaining[sizes] -= n_bins * items_per_bin
            plan[combinations[idx]] = n_bins
    return plan + best_fit_decreasing(remaining)


def enumerate_exact_fits(
    capacity: int, sizes: list[int], depth: int
) -> Iterator[Combination]:
    """Yield all combinations, with replacement, of at most `depth` of the ascending `sizes` that sum to `capacity`."""
    for idx, size in enumerate(sizes):
        if size == capacity:
            yield (size,)
        elif size < capacity <= size * depth:
            yield from (
                (size, *rest)
                for rest in enumerate_exact_fits(
                    capacity - size, sizes[: idx + 1], depth - 1
                )
            )


def non_negative_least_squares(slots: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Find the repeat counts x >= 0 that minimise |Ax - histogram|, using the Lawson-Hanson active-set method.

    Column j of A counts the sizes in `slots[j]`, where 0 is an empty slot. The solution uses no more columns than
    there are sizes, so rounding it introduces little error.
    """
    scale = histogram.max()
    target = histogram / scale
    active = np.empty(0, int)
    weights = np.empty(0)
    columns = np.empty((len(target), 0))
    for _ in range(10 * len(target)):
        neg_gradient = (target - columns @ weights)[slots].sum(axis=1)
        neg_gradient[active] = 0
        best = neg_gradient.argmax()
        if neg_gradient[best] <= TOLERANCE:
            break
        column = np.bincount(slots[best], slots[best] > 0, len(target))
        active = np.append(active, best)
        weights = np.append(weights, 0)
        columns = np.column_stack([columns, column])
        while (
            unconstrained := np.linalg.solve(columns.T @ columns, columns.T @ target)
        ).min() < 0:
            negative = unconstrained < 0
            weights += (unconstrained - weights) * (
                weights[negative] / (weights[negative] - unconstrained[negative])
            ).min()
            keep_mask = ~negative | (weights > TOLERANCE)
            active = active[keep_mask]
            weights = weights[keep_mask]
            columns = columns[:, keep_mask]
        weights = unconstrained
    repeat_counts = np.zeros(len(slots))
    repeat_counts[active] = weights * scale
    return repeat_counts


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Combination]:
    """Pack items using best-fit decreasing, updating bins with identical contents as a single batch."""
    capacity = len(histogram) - 1
    bins_by_free_space: list[list[tuple[Combination, int]]] = [[] for _ in histogram]
    bins_by_free_space[capacity].append(((), int(histogram.sum())))
    for size in range(capacity, 0, -1):
        remaining = int(histogram[size])
        while remaining:
            free_space = next(
                free_space
                for free_space in range(size, capacity + 1)
                if bins_by_free_space[free_space]
            )
            combination, n_bins = bins_by_free_space[free_space].pop()
            items_per_bin = min(free_space // size, remaining)
            n_filled = min(n_bins, remaining // items_per_bin)
            bins_by_free_space[free_space - items_per_bin * size].append(
                (combination + (size,) * items_per_bin, n_filled)
            )
            if n_filled < n_bins:
                bins_by_free_space[free_space].append((combination, n_bins - n_filled))
            remaining -= n_filled * items_per_bin
    plan = Counter()
    for bins in bins_by_free_space[:capacity]:
        for combination, n_bins in bins:
            plan[combination] += n_bins
    return plan
