"""Bin packing by bin completion (Korf, 2002), on a histogram of item lengths.

`counts[n]` is the number of items of length n, up to the bin capacity. Identical bins are processed
together, so the cost depends on the capacity rather than on the number of items.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

# A pattern lists the item lengths in one bin, longest first. A plan pairs each pattern with its bin count.
BinPattern = tuple[int, ...]
PackingPlan = list[tuple[BinPattern, int]]

# Complete the partial plan with best-fit decreasing whenever the search depth is a multiple of this.
_FINISH_EVERY = 64


def n_bins(plan: PackingPlan) -> int:
    return sum(repeats for _, repeats in plan)


def best_fit_decreasing(counts: np.ndarray) -> PackingPlan:
    """Pack items longest first, placing each in the fullest bin that can hold it."""
    capacity = len(counts) - 1
    bins_by_residual: dict[int, PackingPlan] = defaultdict(list)
    residual_mask = 0
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            feasible_mask = (residual_mask | 1 << capacity) >> length
            residual = length + (feasible_mask & -feasible_mask).bit_length() - 1
            pattern, available = (
                bins_by_residual[residual].pop()
                if residual < capacity
                else ((), remaining)
            )
            per_bin = min(residual // length, remaining)
            repeats = min(available, remaining // per_bin)
            if pattern and repeats < available:
                bins_by_residual[residual].append((pattern, available - repeats))
            if not bins_by_residual[residual]:
                residual_mask &= ~(1 << residual)
            bins_by_residual[residual - per_bin * length].append(
                (pattern + (length,) * per_bin, repeats)
            )
            residual_mask |= 1 << residual - per_bin * length
            remaining -= per_bin * repeats
    return [bins for plan in bins_by_residual.values() for bins in plan]


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bin count, from total length plus gaps by long items that short ones can't fill."""
    capacity = len(counts) - 1
    gaps = np.arange((capacity + 1) // 2)
    waste = int(np.cumsum(gaps * (counts[capacity - gaps] - counts[gaps])).max())
    return -(-(int(counts @ np.arange(capacity + 1)) + waste) // capacity)


def solve_bin_packing(counts: np.ndarray, max_steps: int = 10_000) -> PackingPlan:
    """Return the best plan from up to two searches of `max_steps` steps each; never worse than best-fit decreasing.

    The first search repeats each pattern as often as the items allow, which suits large counts. The
    second fills one bin at a time, so its plan is optimal if it finishes within the step budget.
    """
    plan = _branch_and_bound(
        counts, best_fit_decreasing(counts), max_steps, in_bulk=True
    )
    can_reach_leaf = n_bins(plan) < max_steps
    return (
        _branch_and_bound(counts, plan, max_steps, in_bulk=False)
        if can_reach_leaf
        else plan
    )


def _branch_and_bound(
    counts: np.ndarray, incumbent: PackingPlan, max_steps: int, in_bulk: bool
) -> PackingPlan:
    """Search depth first, placing the longest remaining item in a bin and branching on its undominated completions.

    A branch is pruned when its bin count plus the lower bound for its remaining items can't beat the incumbent.
    """
    counts, step_budget = counts.copy(), iter(range(max_steps))
    upper_bound = n_bins(incumbent)
    min_bins = lower_bound(counts)
    bins_used = 0
    path: PackingPlan = []
    branches = [_patterns_with_longest_item(counts, upper_bound - 1, step_budget)]
    while branches and upper_bound > min_bins and next(step_budget, None) is not None:
        if len(path) == len(branches):
            pattern, repeats = path.pop()
            np.add.at(counts, list(pattern), repeats)
            bins_used -= repeats
        pattern = next(branches[-1], None)
        if pattern is None:
            branches.pop()
            continue
        repeats = (
            min(int(counts[length]) // n for length, n in Counter(pattern).items())
            if in_bulk
            else 1
        )
        path.append((pattern, repeats))
        np.subtract.at(counts, list(pattern), repeats)
        bins_used += repeats
        if bins_used + lower_bound(counts) >= upper_bound:
            continue
        if in_bulk and len(path) % _FINISH_EVERY == 0 or not counts.any():
            incumbent = min(incumbent, path + best_fit_decreasing(counts), key=n_bins)
            upper_bound = n_bins(incumbent)
        if counts.any():
            branches.append(
                _patterns_with_longest_item(
                    counts, upper_bound - 1 - bins_used, step_budget
                )
            )
    return min(incumbent, path + best_fit_decreasing(counts), key=n_bins)


def _patterns_with_longest_item(
    counts: np.ndarray, bins_left: int, step_budget: Iterator[int]
) -> Iterator[BinPattern]:
    """Yield patterns that contain the longest item and waste no more than the total slack in `bins_left` bins."""
    capacity = len(counts) - 1
    longest = int(np.flatnonzero(counts)[-1])
    max_waste = bins_left * capacity - int(counts @ np.arange(capacity + 1))
    remaining_counts = counts.tolist()
    remaining_counts[longest] -= 1
    for completion in undominated_patterns(
        remaining_counts, capacity - longest, max_waste, step_budget
    ):
        yield longest, *completion


def undominated_patterns(
    counts: list[int], capacity: int, max_waste: int, step_budget: Iterator[int]
) -> Iterator[BinPattern]:
    """Yield patterns for `capacity` that no swap with an unused item improves, in order of increasing waste.

    Stops when `step_budget` is exhausted. Sets of lengths and subset sums are stored as integer bitsets.
    """
    if capacity == 0 or counts[capacity]:
        yield (capacity,) if capacity else ()
        return
    lengths = [length for length in range(1, capacity) if counts[length]]
    available_mask = sum(1 << length for length in lengths)
    sums_by_prefix = [1]
    for length in lengths:
        sums_by_prefix.append(
            _extend_subset_sums(
                sums_by_prefix[-1], length, min(counts[length], capacity // length)
            )
            & (2 << capacity) - 1
        )

    def is_dominated(pattern: BinPattern, waste: int, is_complete: bool) -> bool:
        """Check whether an unused item could replace several items or a shorter one, or fit in the leftover space."""
        sums, multi_item_sums = 0, 0
        for length in pattern:
            multi_item_sums |= sums << length
            sums |= (sums | 1) << length
        unused_mask = available_mask - sum(
            1 << length for length, n in Counter(pattern).items() if n == counts[length]
        )
        longer_mask = (
            _extend_subset_sums((sums | is_complete) << 1, 1, waste - 1) if waste else 0
        )
        return bool(unused_mask & (multi_item_sums | longer_mask))

    def extend(
        pattern: BinPattern, n_lengths: int, remaining: int, waste: int
    ) -> Iterator[BinPattern]:
        if next(step_budget, None) is None or is_dominated(
            pattern, waste, remaining == 0
        ):
            return
        if remaining == 0:
            yield pattern
        for i in reversed(range(min(n_lengths, bisect_right(lengths, remaining)))):
            length = lengths[i]
            for n in range(min(counts[length], remaining // length), 0, -1):
                if sums_by_prefix[i] >> remaining - n * length & 1:
                    yield from extend(
                        pattern + (length,) * n, i, remaining - n * length, waste
                    )

    for waste in range(min(capacity, max_waste) + 1):
        if sums_by_prefix[-1] >> capacity - waste & 1:
            yield from extend((), len(lengths), capacity - waste, waste)


def _extend_subset_sums(sums: int, length: int, n: int) -> int:
    """Extend the subset-sum bitset `sums` with up to `n` items of the given length."""
    batch_size = 1
    while n > 0:
        sums |= sums << length * min(batch_size, n)
        n, batch_size = n - batch_size, 2 * batch_size
    return sums
