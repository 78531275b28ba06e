"""Compute a packing plan from a size histogram: the size combinations that fill sequences, and their repeat counts.

Implements non-negative least squares histogram packing (Krell, Kosec, Perez and Fitzgibbon, 2021). Its cost depends
only on the number of sizes, not on the number of segments.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

# Maps each combination of sizes to its repeat count.
PackingPlan = Counter[tuple[int, ...]]


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Return a plan that uses exactly ``histogram[size]`` segments of each size.

    The last index is the sequence capacity, and 0 is not a valid size. All combinations of up to three sizes that fill
    a sequence are fitted to the histogram. Their repeat counts are rounded and capped by the available segments, and
    the remaining segments are packed with best-fit decreasing.
    """
    combinations = enumerate_full_combinations(len(histogram) - 1)
    repeats = fit_repeat_counts(combinations, histogram)
    plan, remaining = PackingPlan(), histogram.copy()
    for index in sorted(np.flatnonzero(repeats), key=lambda index: -repeats[index]):
        sizes = tuple(int(size) for size in combinations[index] if size)
        plan[sizes] = min(
            round(repeats[index]),
            *(int(remaining[size]) // sizes.count(size) for size in sizes),
        )
        np.subtract.at(remaining, list(sizes), plan[sizes])
    return plan + pack_best_fit_decreasing(remaining)


def enumerate_full_combinations(capacity: int) -> np.ndarray:
    """Return all ascending triples of sizes that sum to ``capacity``, where 0 means no segment."""
    return np.array(
        [
            (small, middle, capacity - small - middle)
            for small in range(capacity // 3 + 1)
            for middle in range(small, (capacity - small) // 2 + 1)
        ]
    )


def fit_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts to the histogram with the Lawson-Hanson active-set method.

    Squared errors are weighted by size, since short segments are easy to pack afterwards. The solution uses at most one
    combination per size, so rounding leaves few segments unpacked.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    tolerance = 1e-9 * max(histogram.max(), 1)
    active, repeats = np.empty(0, int), np.empty(0)
    packing_matrix = np.empty((len(histogram), 0))
    for _ in range(10 * len(histogram)):
        gain = (weights * (histogram - packing_matrix @ repeats))[combinations].sum(
            axis=1
        )
        gain[active] = 0
        if gain.max() <= tolerance:
            break
        active = np.append(active, gain.argmax())
        repeats = np.append(repeats, 0)
        packing_matrix = np.column_stack(
            [
                packing_matrix,
                np.bincount(combinations[active[-1]], minlength=len(histogram)),
            ]
        )
        while True:
            weighted = packing_matrix.T * weights
            unconstrained = np.linalg.solve(
                weighted @ packing_matrix, weighted @ histogram
            )
            if (unconstrained >= 0).all():
                break
            step = (
                repeats[unconstrained < 0]
                / (repeats - unconstrained)[unconstrained < 0]
            ).min()
            repeats += step * (unconstrained - repeats)
            keep_mask = (repeats > tolerance) | (unconstrained > 0)
            active = active[keep_mask]
            repeats = repeats[keep_mask]
            packing_matrix = packing_matrix[:, keep_mask]
        repeats = unconstrained
    return np.bincount(active, repeats, len(combinations))


def pack_best_fit_decreasing(histogram: np.ndarray) -> PackingPlan:
    """Pack segments longest first, each into the fullest bin (sequence) it fits. Identical bins are batched."""
    capacity = len(histogram) - 1
    bins_by_space: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for size in range(capacity, 0, -1):
        remaining = int(histogram[size])
        while remaining:
            free_space = next(
                (space for space in range(size, capacity) if bins_by_space[space]),
                capacity,
            )
            sizes, num_bins = (
                bins_by_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            per_bin = min(free_space // size, remaining)
            num_filled = min(num_bins, remaining // per_bin)
            bins_by_space[free_space - per_bin * size].append(
                ((size,) * per_bin + sizes, num_filled)
            )
            if sizes and num_filled < num_bins:
                bins_by_space[free_space].append((sizes, num_bins - num_filled))
            remaining -= per_bin * num_filled
    plan = PackingPlan()
    for entries in bins_by_space.values():
        for sizes, num_bins in entries:
            plan[sizes] += num_bins
    return plan
