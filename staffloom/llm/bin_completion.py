"""Bin packing within a single task, using bin completion (Korf, 2002 and 2003).

The branch-and-bound search fills one bin at a time. It takes the largest remaining length and branches on the
undominated completions of its bin, fullest first. The incumbent solution, initially best-fit decreasing, bounds the
total space a better packing can waste, and a branch is pruned as soon as it would exceed that bound.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

Bin = Sequence[int]


def pack_lengths(lengths: Sequence[int], capacity: int, max_steps: float) -> list[Bin]:
    """Pack ``lengths`` into bins and return each bin's contents. Lengths must be between 1 and ``capacity``.

    The bin count is optimal if the search finishes within ``max_steps``. Otherwise, best-fit decreasing completes the
    current branch, and the better of that and the incumbent is returned. The result is never worse than best fit.
    """
    best = best_fit_decreasing(lengths, capacity)
    min_bins = bin_count_lower_bound(lengths, capacity)
    total = sum(lengths)
    remaining = _RemainingLengths(lengths, capacity, max_steps)
    bins = []
    waste = 0
    branches = [remaining.completions()]
    while branches and len(best) > min_bins:
        if len(bins) == len(branches):
            waste -= capacity - sum(bins.pop())
        try:
            candidate = next(branches[-1], None)
        except _StepLimitExceeded:
            unassigned = Counter(lengths) - Counter(
                length for packed_bin in bins for length in packed_bin
            )
            return min(
                best,
                bins + best_fit_decreasing(unassigned.elements(), capacity),
                key=len,
            )
        if (
            candidate is None
            or waste + capacity - sum(candidate) > (len(best) - 1) * capacity - total
        ):
            branches.pop().close()
            continue
        bins.append(candidate)
        waste += capacity - sum(candidate)
        if remaining.sizes:
            branches.append(remaining.completions())
        else:
            best = bins.copy()
    return best


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, in descending order, to the fullest bin that can hold it."""
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        if (index := bisect_left(open_bins, (length, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
            bins[bin_id].append(length)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([length])
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including space in large items' bins wasted even if items are split."""
    small_lengths = sorted(
        (length for length in lengths if 2 * length <= capacity), reverse=True
    )
    waste = carry = 0
    for free_space in sorted(
        capacity - length for length in lengths if 2 * length > capacity
    ):
        while small_lengths and small_lengths[-1] <= free_space:
            carry += small_lengths.pop()
        waste = waste + max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(lengths) + waste) // capacity)


class _StepLimitExceeded(Exception):
    pass


class _RemainingLengths:
    """Multiset of lengths not yet assigned to a bin. Sets of lengths and subset sums are stored as integer bitsets."""

    def __init__(self, lengths: Iterable[int], capacity: int, max_steps: float):
        self._counts = Counter(lengths)
        self._capacity = capacity
        self._steps_left = max_steps
        self.sizes = sorted(self._counts)
        self._present = sum(1 << size for size in self.sizes)
        # For each size, the subset sums reachable with lengths up to that size, as of the last recomputation.
        self._sums: dict[int, int] = {}
        self._dead_ends = 0

    def completions(self) -> Iterator[Bin]:
        """Yield undominated bins with the largest length, fullest first. A bin's lengths are reserved while yielded."""
        largest, subset = self.sizes[-1], ()
        free_space = target = self._capacity - largest
        self._take([largest])
        try:
            while target >= 0:
                for subset in self._fillings(target, target):
                    self._take(subset)
                    if not self._is_dominated(subset, free_space - target):
                        yield largest, *subset
                    self._put_back(subset)
                    subset = ()
                reachable_sums = self._sums.get(self.sizes[-1], -1) if self.sizes else 1
                target = (reachable_sums & ((1 << target) - 1)).bit_length() - 1
        finally:
            self._put_back([largest, *subset])

    def _fillings(self, target: int, max_length: int) -> Iterator[tuple[int, ...]]:
        """Yield every subset of lengths up to ``max_length`` that sums to ``target``, larger lengths first."""
        if not target:
            yield ()
            return
        for index in reversed(range(bisect_right(self.sizes, min(target, max_length)))):
            size = self.sizes[index]
            if not self._sums.get(size, -1) >> target & 1:
                break
            for count in range(min(self._counts[size], target // size), 0, -1):
                for rest in self._fillings(target - count * size, size - 1):
                    yield (size,) * count + rest
        self._spend(1)
        self._dead_ends += 1
        if self._dead_ends > len(self.sizes):
            self._work_out_sums()

    def _is_dominated(self, subset: Bin, slack: int) -> bool:
        """Check whether a remaining length could replace part of ``subset`` to give a fuller bin or fewer items."""
        self._spend(1 + slack // 16)
        single_sums = multi_sums = 0
        for size in subset:
            multi_sums |= (multi_sums | single_sums) << size
            single_sums |= 1 << size
        sums = multi_sums | single_sums | 1
        return bool(multi_sums & self._present) or any(
            sums << gain & self._present for gain in range(1, slack + 1)
        )

    def _work_out_sums(self) -> None:
        """Recompute subset sums to prune dead ends. Costs about as much as the dead ends hit since the last call."""
        self._spend(len(self.sizes))
        sums, capacity_mask, self._dead_ends = 1, (2 << self._capacity) - 1, 0
        for size in self.sizes:
            for _ in range(min(self._counts[size], self._capacity // size)):
                sums |= sums << size & capacity_mask
            self._sums[size] = sums

    def _take(self, lengths: Bin) -> None:
        for size in lengths:
            self._counts[size] -= 1
            if not self._counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]
                self._present ^= 1 << size

    def _put_back(self, lengths: Bin) -> None:
        self._sums.clear()
        for size in lengths:
            if not self._counts[size]:
                insort(self.sizes, size)
                self._present ^= 1 << size
            self._counts[size] += 1

    def _spend(self, steps: int) -> None:
        self._steps_left -= steps
        if self._steps_left < 0:
            raise _StepLimitExceeded
