"""Bin packing for a single bounded group of item sizes, using bin completion.

The branch-and-bound search fills one bin at a time, starting from the largest remaining item. It
tries only undominated completions and prunes a branch once it wastes too much space to improve on
the incumbent (Korf, "A New Algorithm for Optimal Bin Packing", 2002). Best-fit decreasing provides
the initial incumbent.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence

Bin = list[int]


def pack_sizes(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack positive ``sizes`` of at most ``capacity``, using no more bins than best-fit decreasing.

    The bin count is optimal unless the search exhausts ``max_steps``.
    """
    return _BinCompletionSearch(sorted(sizes), capacity, max_steps).run()


def best_fit_decreasing(sorted_sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin it fits. Sizes must be ascending."""
    bins, bins_by_free_space = [], []
    for size in reversed(sorted_sizes):
        index = bisect_left(bins_by_free_space, (size, 0))
        if index == len(bins_by_free_space):
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        else:
            free_space, bin_index = bins_by_free_space.pop(index)
        bins[bin_index].append(size)
        insort(bins_by_free_space, (free_space - size, bin_index))
    return bins


def waste_lower_bound(sorted_sizes: Sequence[int], capacity: int) -> int:
    """Return the space wasted even if small items could be split. Sizes must be ascending."""
    waste = carryover = 0
    left, right = 0, len(sorted_sizes) - 1
    while left <= right:
        free_space = capacity - sorted_sizes[right]
        right -= 1
        while left <= right and sorted_sizes[left] <= free_space:
            carryover += sorted_sizes[left]
            left += 1
        waste = waste + max(0, free_space - carryover)
        carryover = max(0, carryover - free_space)
    return waste


class _BinCompletionSearch:
    """Depth-first search that removes items from ``stock`` and restores them when backtracking."""

    def __init__(self, sorted_sizes: list[int], capacity: int, max_steps: int):
        self.stock = sorted_sizes
        self.capacity = capacity
        self.steps_left = max_steps
        self.total = sum(sorted_sizes)
        self.incumbent = best_fit_decreasing(sorted_sizes, capacity)
        self.bins: list[Bin] = []
        self.wasted = 0

    def run(self) -> list[Bin]:
        min_bins = -(
            -(self.total + waste_lower_bound(self.stock, self.capacity))
            // self.capacity
        )
        stack = [self._completions()]
        while stack and len(self.incumbent) > min_bins and self.steps_left > 0:
            if not next(stack[-1], False):
                stack.pop()
            elif self.stock:
                stack.append(self._completions())
            else:
                self._finish_by_best_fit()
        self._finish_by_best_fit()
        return self.incumbent

    def _finish_by_best_fit(self) -> None:
        self.incumbent = min(
            self.incumbent,
            self.bins + best_fit_decreasing(self.stock, self.capacity),
            key=len,
        )

    def _affordable_waste(self) -> int:
        return (len(self.incumbent) - 1) * self.capacity - self.total - self.wasted

    def _completions(self) -> Iterator[bool]:
        """Apply each completion of the largest item's bin, yield, then backtrack."""
        largest = self.stock.pop()
        for waste, completion in self._fillings(self.capacity - largest):
            if waste > self._affordable_waste():
                break
            for size in completion:
                del self.stock[bisect_left(self.stock, size)]
            if not self._dominated(completion, waste):
                self.bins.append([largest, *completion])
                self.wasted += waste
                yield True
                self.wasted -= waste
                self.bins.pop()
            for size in completion:
                insort(self.stock, size)
        self.stock.append(largest)

    def _fillings(self, free_space: int) -> Iterator[tuple[int, Bin]]:
        """Yield feasible item sets that no smaller item can extend, least waste first."""
        unpacked = self.stock
        selected = []
        inexact_fits = []
        end = len(unpacked)
        while self.steps_left > 0:
            while end := bisect_right(unpacked, free_space, 0, end):
                end -= 1
                selected.append(end)
                free_space -= unpacked[end]
            self.steps_left -= 1 + len(selected)
            if free_space == 0:
                yield 0, [unpacked[i] for i in selected]
            elif free_space <= self._affordable_waste():
                inexact_fits.append((free_space, [unpacked[i] for i in selected]))
            while selected and not end:
                removed_size = unpacked[selected.pop()]
                free_space += removed_size
                end = bisect_left(unpacked, removed_size)
            if not end:
                break
        yield from sorted(inexact_fits)

    def _dominated(self, completion: Bin, waste: int) -> bool:
        """Check if an unpacked item can replace a subset of ``completion`` without adding waste."""
        subset_sums = {0}
        for size in completion:
            multi_item_sums = {size + total for total in subset_sums if total}
            if self._in_stock(size + 1, size + waste) or any(
                self._in_stock(total, total + waste) for total in multi_item_sums
            ):
                return True
            subset_sums |= multi_item_sums | {size}
            self.steps_left -= len(multi_item_sums)
        return self._in_stock(1, waste)

    def _in_stock(self, min_size: int, max_size: int) -> bool:
        return bisect_left(self.stock, min_size) < bisect_right(self.stock, max_size)
