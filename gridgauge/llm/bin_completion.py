"""Bin packing by bin completion (Korf, 2002), on a histogram of item lengths.

Items of equal length are interchangeable, so a plan is a list of bin patterns, each paired with the
number of bins that use it. Plan size depends on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping

BinPattern = tuple[int, ...]
PackingPlan = list[tuple[BinPattern, int]]

MAX_SEARCH_STEPS = 500_000


def bin_count(plan: PackingPlan) -> int:
    """Return the number of bins a plan uses."""
    return sum(n_bins for _, n_bins in plan)


def lower_bound(histogram: Mapping[int, int], capacity: int) -> int:
    """Compute a lower bound on the bin count from total item size plus unavoidable waste."""
    residuals = {
        capacity - size: n_bins
        for size, n_bins in histogram.items()
        if 2 * size > capacity
    }
    waste = carry = 0
    for size in sorted({*histogram, *residuals}):
        if 2 * size <= capacity:
            carry += size * (histogram.get(size, 0) - residuals.get(size, 0))
            waste = waste + max(-carry, 0)
            carry = max(carry, 0)
    return -(-(_total_size(histogram) + waste) // capacity)


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Pack items with best-fit decreasing, updating bins that share a pattern in one step."""
    groups: list[tuple[int, BinPattern, int]] = []
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_index = bisect_left(groups, (size,))
            has_open_bin = best_index < len(groups)
            residual, pattern, n_bins = (
                groups.pop(best_index) if has_open_bin else (capacity, (), remaining)
            )
            items_per_bin = min(residual // size, remaining)
            bins_used = min(n_bins, remaining // items_per_bin)
            insort(
                groups,
                (
                    residual - items_per_bin * size,
                    pattern + (size,) * items_per_bin,
                    bins_used,
                ),
            )
            if has_open_bin and bins_used < n_bins:
                insort(groups, (residual, pattern, n_bins - bins_used))
            remaining -= items_per_bin * bins_used
    return [(pattern, n_bins) for _, pattern, n_bins in groups]


def solve_bin_packing(
    histogram: Mapping[int, int], capacity: int, steps: int = MAX_SEARCH_STEPS
) -> PackingPlan:
    """Return the best plan for packing all items that branch and bound finds within ``steps``.

    Best-fit decreasing gives the initial incumbent. Each search level completes a bin containing
    the largest remaining item, and a branch is pruned once it wastes too much space to beat the
    incumbent. The result is optimal unless the step budget runs out, in which case the deepest
    branch is completed with best-fit decreasing as a final candidate.
    """
    incumbent = best_fit_decreasing(histogram, capacity)
    min_bins = lower_bound(histogram, capacity)
    total = _total_size(histogram)
    search = _SearchState(
        histogram, capacity, steps, (bin_count(incumbent) - 1) * capacity - total
    )
    branch: PackingPlan = []
    deepest: PackingPlan = []
    stack = [search.choices()]
    while stack and bin_count(incumbent) > min_bins:
        choice = next(stack[-1], None)
        if choice is None:
            deepest = list(branch) if len(branch) > len(deepest) else deepest
            stack.pop()
            if branch:
                pattern, n_bins = branch.pop()
                search.place(pattern, -n_bins)
            continue
        branch.append(choice)
        search.place(*choice)
        if not search.left:
            search.spare -= (bin_count(incumbent) - bin_count(branch)) * capacity
            incumbent = list(branch)
        stack.append(search.choices())
    remaining = Counter(histogram)
    for pattern, n_bins in deepest:
        for size in pattern:
            remaining[size] -= n_bins
    return min(
        incumbent, deepest + best_fit_decreasing(remaining, capacity), key=bin_count
    )


class _SearchState:
    """Tracks the unplaced items and the remaining waste budget for beating the incumbent."""

    def __init__(
        self, histogram: Mapping[int, int], capacity: int, steps: int, waste_budget: int
    ):
        self.left = +Counter(histogram)
        self.sizes = sorted(self.left)
        self.capacity = capacity
        self.steps = steps
        self.spare = waste_budget

    def place(self, pattern: BinPattern, n_bins: int) -> None:
        """Fill ``n_bins`` bins with the pattern. A negative count undoes the placement."""
        self.spare -= n_bins * (self.capacity - sum(pattern))
        for size in pattern:
            if size not in self.left:
                insort(self.sizes, size)
            self.left[size] -= n_bins
            if not self.left[size]:
                del self.left[size], self.sizes[bisect_left(self.sizes, size)]

    def choices(self) -> Iterator[tuple[BinPattern, int]]:
        """Yield ``(pattern, n_bins)`` candidates containing the largest item, fullest first.

        Each pattern is tried with the maximum feasible number of bins, then with a single bin.
        """
        for pattern in self._undominated_fillings() if self.left else ():
            max_bins = min(
                self.left[size] // count for size, count in Counter(pattern).items()
            )
            for n_bins in sorted({max_bins, 1}, reverse=True):
                if (
                    self.steps > 0
                    and n_bins * (self.capacity - sum(pattern)) <= self.spare
                ):
                    yield pattern, n_bins

    def _undominated_fillings(self) -> Iterator[BinPattern]:
        largest = self.sizes[-1]
        residual = self.capacity - largest
        self.steps -= 1
        if self._has_more(residual, (largest,)):
            yield largest, residual
            return
        waste = 0
        while waste <= min(residual, self.spare) and self.steps > 0:
            for pattern in self._exact_fillings((largest,), residual - waste):
                if not self._is_dominated(pattern, waste):
                    yield pattern
            waste += 1

    def _exact_fillings(
        self, prefix: BinPattern, residual: int
    ) -> Iterator[BinPattern]:
        """Yield every extension of ``prefix`` that fills ``residual`` exactly, larger items first."""
        stack = [(prefix, residual, min(residual, prefix[-1]))]
        while stack and self.steps > 0:
            pattern, residual, max_size = stack.pop()
            self.steps -= 1
            if not residual:
                yield pattern
            elif max_size >= self.sizes[0]:
                size = self.sizes[bisect_right(self.sizes, max_size) - 1]
                min_items = -(-residual // size)
                if min_items * self.sizes[0] <= residual:
                    stack.append((pattern, residual, size - 1))
                    if self._has_more(size, pattern):
                        stack.append(
                            (
                                (*pattern, size),
                                residual - size,
                                min(residual - size, size),
                            )
                        )

    def _is_dominated(self, pattern: BinPattern, waste: int) -> bool:
        """Return whether one unplaced item can replace a subset of equal or smaller total size."""
        subset_sums, multi_item_sums = {0}, set()
        for size in pattern[1:]:
            multi_item_sums |= {total + size for total in subset_sums if total}
            subset_sums |= {total + size for total in subset_sums}
        swap_sizes = multi_item_sums | {
            total + gain for total in subset_sums for gain in range(1, waste + 1)
        }
        self.steps -= len(subset_sums) * (len(pattern) + waste)
        return any(self._has_more(size, pattern) for size in swap_sizes)

    def _has_more(self, size: int, pattern: BinPattern) -> bool:
        return size in self.left and self.left[size] > pattern.count(size)


def _total_size(histogram: Mapping[int, int]) -> int:
    return sum(size * count for size, count in histogram.items())
