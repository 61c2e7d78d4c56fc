"""Best-fit decreasing bin packing, computed from a histogram of item lengths.

Items of equal length are interchangeable, as are bins with equal free space. A bin that has just received an item is
the best fit for the next one, provided it still fits. Ranges of items can therefore be assigned to ranges of bins in
bulk, with exactly the same result as placing them individually. The plan's size depends on the capacity, not the counts.
"""

from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of items `first_item` through `last_item` of one `length` to consecutive bins from `first_bin`.

    Each bin receives `per_bin` items, starting at `first_offset`.
    """

    length: int
    first_item: int
    last_item: int
    first_bin: int
    per_bin: int
    first_offset: int


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign items in decreasing length order to the best-fitting bin, opening a new bin if none fits."""
    open_bins = OpenBins(capacity)
    bin_count = 0
    plan = []
    for length, count in sorted(counts.items(), reverse=True):
        placed = 0
        while remaining := count - placed:
            if free_space := open_bins.tightest(length):
                bins = open_bins.take(free_space)
            else:
                free_space = capacity
                bins = range(
                    bin_count, bin_count + max(remaining // (capacity // length), 1)
                )
                bin_count = bins.stop
            per_bin = min(free_space // length, remaining)
            used_bins = bins[: remaining // per_bin]
            plan.append(
                Placement(
                    length,
                    placed,
                    placed + len(used_bins) * per_bin - 1,
                    used_bins[0],
                    per_bin,
                    capacity - free_space,
                )
            )
            placed += len(used_bins) * per_bin
            open_bins.put(free_space - per_bin * length, used_bins)
            open_bins.put(free_space, bins[len(used_bins) :])
    return plan


class OpenBins:
    """Bin ranges indexed by free space. A segment tree tracks the maximum free space under each node."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._first_leaf)
        self._bins: list[list[range]] = [[] for _ in range(capacity + 1)]

    def tightest(self, length: int) -> int:
        """Return the smallest free space among bins that can fit `length`, or 0 if none can."""
        if self._greatest[1] < length:
            return 0
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._greatest[2 * node] < length)
        return self._greatest[node]

    def take(self, free_space: int) -> range:
        """Remove and return a range of bins with exactly `free_space` remaining."""
        bins = self._bins[free_space].pop()
        self._refresh(free_space)
        return bins

    def put(self, free_space: int, bins: range) -> None:
        """Make bins available for later items, unless they are full."""
        if free_space and bins:
            self._bins[free_space].append(bins)
            self._refresh(free_space)

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._greatest[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )
