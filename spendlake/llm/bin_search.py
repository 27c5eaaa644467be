"""Bin packing within a task: best-fit decreasing, then local search over underfull bins.

A bin is a list of item indices. A swap is accepted if it increases the sum of squared bin loads,
which shifts free space from fuller bins to emptier ones until some are empty. When no swap improves
the sum, full bins swap two items for one of the same total size, giving the search smaller items to
work with. Both phases are guaranteed to terminate.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from heapq import heappop, heappush
from itertools import combinations

import numpy as np

Bin = list[int]

# Skip repacking full bins if at most this fraction of all bins could be saved.
_NEGLIGIBLE_WASTE = 0.001


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the bin where it leaves the least free space."""
    bins: list[Bin] = []
    bins_by_gap: dict[int, list[Bin]] = defaultdict(list)
    sorted_gaps: list[int] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_fit_idx = bisect_left(sorted_gaps, sizes[item])
        if best_fit_idx == len(sorted_gaps):
            gap, target_bin = capacity, []
            bins.append(target_bin)
        else:
            gap = sorted_gaps[best_fit_idx]
            target_bin = bins_by_gap[gap].pop()
            if not bins_by_gap[gap]:
                del sorted_gaps[best_fit_idx]
        target_bin.append(item)
        if new_gap := gap - sizes[item]:
            if not bins_by_gap[new_gap]:
                insort(sorted_gaps, new_gap)
            bins_by_gap[new_gap].append(target_bin)
    return bins


def improve_packing(
    bins: Sequence[Bin], sizes: Sequence[int], capacity: int
) -> list[Bin]:
    """Apply moves, 1-for-1 swaps and 2-for-1 swaps while they increase the sum of squared loads."""
    return _LocalSearch(bins, sizes, capacity).run()


class _SwapCandidateIndex:
    """Swap candidates, indexed by the free space their bin would have after removing them.

    This finds a swap partner without comparing bins pairwise. A candidate becomes stale when its
    bin's version changes.
    """

    def __init__(self, capacity: int, versions: list[int]):
        self._capacity = capacity
        self._versions = versions
        self._by_room: list[list[tuple]] = [[] for _ in range(capacity + 1)]
        self._lightest = np.full(capacity + 1, capacity)

    def add(
        self, free_space: int, size: int, bin_id: int, items: tuple[int, ...]
    ) -> None:
        heappush(
            self._by_room[free_space], (size, bin_id, self._versions[bin_id], items)
        )
        self._lightest[free_space] = self._by_room[free_space][0][0]

    def tightest(self, size: int, gap: int) -> tuple[int, int, tuple[int, ...]] | None:
        """Find the best-fit bin that can accept `size` in exchange for a smaller subset.

        Return its new gap, bin ID and outgoing items, or None if no new gap is smaller than `gap`.
        """
        for new_gap in np.flatnonzero(
            self._lightest[size : size + gap] < size
        ).tolist():
            candidates = self._by_room[size + new_gap]
            while candidates and candidates[0][2] != self._versions[candidates[0][1]]:
                heappop(candidates)
            self._lightest[size + new_gap] = (
                candidates[0][0] if candidates else self._capacity
            )
            if candidates and candidates[0][0] < size:
                return new_gap, candidates[0][1], candidates[0][3]
        return None


class _LocalSearch:
    def __init__(self, bins: Sequence[Bin], sizes: Sequence[int], capacity: int):
        self._bins = [list(items) for items in bins]
        self._sizes, self._capacity = sizes, capacity
        self._gaps = [capacity - sum(sizes[item] for item in items) for items in bins]
        self._versions = [0] * len(bins)
        self._one_or_none = _SwapCandidateIndex(capacity, self._versions)
        self._two = _SwapCandidateIndex(capacity, self._versions)

    def run(self) -> list[Bin]:
        for bin_id in self._underfull():
            self._publish(bin_id)
        improved = True
        while improved or self._free_small_items():
            improved = False
            for bin_id in sorted(
                self._underfull(), key=lambda bin_id: -self._gaps[bin_id]
            ):
                self._versions[bin_id] += 1
                while self._lighten(bin_id):
                    improved = True
                self._publish(bin_id)
        return [items for items in self._bins if items]

    def _underfull(self) -> list[int]:
        return [
            bin_id for bin_id, gap in enumerate(self._gaps) if 0 < gap < self._capacity
        ]

    def _lighten(self, source: int) -> bool:
        """Apply the best-fit swap, provided the target bin ends up fuller than `source` was."""
        singles, pairs = self._subsets(source)
        swap_types = (
            (singles, self._one_or_none),
            (singles, self._two),
            (pairs, self._one_or_none),
        )
        matches = [
            (*match, source_items)
            for subsets, index in swap_types
            for size, source_items in subsets.items()
            if (match := index.tightest(size, self._gaps[source]))
        ]
        if not matches:
            return False
        _, target, target_items, source_items = min(matches)
        self._move(source_items, source, target)
        self._move(target_items, target, source)
        self._versions[target] += 1
        self._publish(target)
        return True

    def _free_small_items(self) -> bool:
        """Swap pairs in full bins for single items in underfull bins. Return True on any swap."""
        underfull_bins = self._underfull()
        changed_bins = set()
        max_bins_saved = (
            sum(self._gaps[bin_id] for bin_id in underfull_bins) // self._capacity
        )
        if max_bins_saved <= _NEGLIGIBLE_WASTE * len(self._bins):
            return False
        candidates_by_size = defaultdict(list)
        for bin_id in underfull_bins:
            for item in self._bins[bin_id]:
                candidates_by_size[self._sizes[item]].append((bin_id, item))
        for full_bin_id in (bin_id for bin_id, gap in enumerate(self._gaps) if not gap):
            for size, pair in self._subsets(full_bin_id)[1].items():
                if candidates_by_size[size]:
                    underfull_bin_id, item = candidates_by_size[size].pop()
                    self._move(pair, full_bin_id, underfull_bin_id)
                    self._move((item,), underfull_bin_id, full_bin_id)
                    changed_bins.add(underfull_bin_id)
                    break
        for bin_id in changed_bins:
            self._versions[bin_id] += 1
            self._publish(bin_id)
        return bool(changed_bins)

    def _move(self, items: tuple[int, ...], source: int, target: int) -> None:
        for item in items:
            self._bins[source].remove(item)
            self._bins[target].append(item)
            self._gaps[source] += self._sizes[item]
            self._gaps[target] -= self._sizes[item]

    def _publish(self, bin_id: int) -> None:
        gap = self._gaps[bin_id]
        if not 0 < gap < self._capacity:
            return
        singles, pairs = self._subsets(bin_id)
        for subsets, index in ({0: ()} | singles, self._one_or_none), (
            pairs,
            self._two,
        ):
            for size, items in subsets.items():
                index.add(gap + size, size, bin_id, items)

    def _subsets(self, bin_id: int) -> tuple[dict[int, tuple], dict[int, tuple]]:
        """Return the bin's single items and item pairs, keeping one of each per total size."""
        sizes, items = self._sizes, self._bins[bin_id]
        first_by_size = {sizes[item]: item for item in reversed(items)}
        last_by_size = {sizes[item]: item for item in items}
        two_per_size = sorted({*first_by_size.values(), *last_by_size.values()})
        pairs = {sizes[a] + sizes[b]: (a, b) for a, b in combinations(two_per_size, 2)}
        return {size: (item,) for size, item in first_by_size.items()}, pairs
