"""Histogram-based bin packing that plans which piece lengths share a sequence.

The histogram has at most `capacity` entries regardless of corpus size, and each step consumes an entry or a
pattern. Running time and plan size therefore depend only on the capacity.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences: `runs` of (length, copies), with `gap` tokens left unused."""

    gap: int
    repeats: int
    runs: tuple[tuple[int, int], ...]


class PieceInventory:
    """Counts of the remaining pieces, with a subset-sum index over combinations of up to three pieces.

    `ways[k, s]` is the number of ways `k` pieces can sum to `s`, counting at most three pieces of each length.
    Sums are small integers, so they index the array directly. The index is updated whenever the counts change, so
    checking whether a gap can be filled exactly takes a single lookup.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in histogram.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Adjust the number of pieces of the given length by `delta` and update the index."""
        old_count = min(self.counts[length], MAX_COMPLEMENT_PIECES)
        self.counts[length] += delta
        new_count = min(self.counts[length], MAX_COMPLEMENT_PIECES)
        for _ in range(old_count, new_count):
            self.ways[1:, length:] += self.ways[:-1, :-length].copy()
        for _ in range(new_count, old_count):
            for num_pieces in range(MAX_COMPLEMENT_PIECES):
                self.ways[num_pieces + 1, length:] -= self.ways[num_pieces, :-length]

    def longest(self, limit: int) -> int:
        """Return the largest available length that is at most `limit`, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def take_complement(self, gap: int) -> list[int]:
        """Remove and return the fewest pieces (up to three) that fill the gap exactly, or [] if there is no exact fit."""
        feasible_sizes = np.flatnonzero(self.ways[:, gap])
        return self._take(int(feasible_sizes[0]), gap) if len(feasible_sizes) else []

    def _take(self, num_pieces: int, gap: int) -> list[int]:
        """Remove `num_pieces` pieces summing to `gap`, preferring similar lengths to save short ones for small gaps."""
        if num_pieces == 0:
            return []
        lengths = np.arange(gap // num_pieces, 0, -1)
        for length in lengths[
            (self.counts[lengths] > 0) & (self.ways[num_pieces - 1, gap - lengths] > 0)
        ].tolist():
            self.change(length, -1)
            if self.ways[num_pieces - 1, gap - length]:
                return [*self._take(num_pieces - 1, gap - length), length]
            self.change(length, 1)
        raise AssertionError("The index promised a combination that the stock lacks.")


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that assign every piece exactly once, using exact fits first and best fit for the remainder.

    When short pieces are scarce, using two or three on one gap can require extra sequences later. A second plan that
    fills gaps with single pieces only is therefore also computed, and is chosen if it uses fewer sequences.
    """
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every length must be between 1 and {capacity}.")
    partial_plans = (
        find_exact_fit_patterns(histogram, capacity, singles_only)
        for singles_only in (False, True)
    )
    plans = (
        exact + find_best_fit_patterns(residual, capacity)
        for exact, residual in partial_plans
    )
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def find_exact_fit_patterns(
    histogram: Mapping[int, int], capacity: int, singles_only: bool = False
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return patterns that fill a sequence exactly, along with a histogram of the remaining pieces.

    Each sequence starts with the longest piece. The longest piece that fits is then added until one, two or three
    pieces can fill the gap exactly. Each exact fit is repeated as many times as the counts allow.
    """
    inventory = PieceInventory(histogram, capacity)
    patterns = []
    residual = {}
    while first_length := inventory.longest(capacity):
        lengths, gap = [], capacity
        while longest := inventory.longest(gap):
            inventory.change(longest, -1)
            complement = inventory.take_complement(gap - longest)
            lengths += [longest, *complement]
            gap -= longest + sum(complement)
        runs = tuple(
            (length, lengths.count(length)) for length in dict.fromkeys(lengths)
        )
        is_rejected = gap > 0 or (singles_only and len(lengths) > 2)
        repeats = (
            0
            if is_rejected
            else 1
            + min(int(inventory.counts[length]) // copies for length, copies in runs)
        )
        for length, copies in runs:
            inventory.change(length, copies * (1 - repeats))
        if is_rejected:
            residual[first_length] = int(inventory.counts[first_length])
            inventory.change(first_length, -residual[first_length])
        else:
            patterns.append(PackingPattern(0, repeats, runs))
    return patterns, residual


def find_best_fit_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, processing groups of identical sequences in bulk."""
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(patterns, (length,))
            gap, available, runs = (
                patterns.pop(best_idx)
                if best_idx < len(patterns)
                else PackingPattern(capacity, remaining, ())
            )
            copies = min(gap // length, remaining)
            repeats = min(available, remaining // copies)
            insort(
                patterns,
                PackingPattern(
                    gap - copies * length, repeats, (*runs, (length, copies))
                ),
            )
            if runs and repeats < available:
                insort(patterns, PackingPattern(gap, available - repeats, runs))
            remaining -= repeats * copies
    return patterns
