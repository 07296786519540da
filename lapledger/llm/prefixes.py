"""Adaptive prefix filtering and set similarity search within a single task.

Under a global shingle order, two sets with an overlap of `o` share at least `m` of their first `size - o + m` shingles.
Each set picks the `m` with the lowest estimated cost given its shingle frequencies, and only candidates with at least
`m` prefix matches are verified (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np

from lapledger.llm.arrays import Lists, lengths_to_offsets

MAX_MATCHES = 8
# Cost of verifying one shingle of a candidate, relative to the cost of scanning one index entry.
VERIFY_COST = 0.5

Sizes = TypeVar("Sizes", int, np.ndarray)


class OrderedShingleSet(NamedTuple):
    """A set of `size` shingles. Those unique to the set sort first, then the `shared` ones by ascending frequency."""

    node: int
    size: int
    matches: int
    shared: np.ndarray


def min_required_overlap(size: int, other_size: Sizes, percent: int) -> Sizes:
    """Return the minimum overlap for two sets of these sizes to reach a Jaccard similarity of `percent`."""
    return -(-percent * (size + other_size) // (100 + percent))


def max_unmatched_shingles(size: int, n_shared: int, percent: int) -> int:
    """Return how many of a set's shared shingles a similar set may lack. Add `m` for the `m`-match prefix length."""
    return n_shared + percent * size // -100


def choose_match_count(frequencies: np.ndarray, size: int, percent: int) -> int:
    """Choose how many prefix matches to require, given the ordered frequencies of a set's shared shingles.

    Probing an `m`-match prefix scans the posting lists of its shingles, and at most one in `m` entries can become
    a candidate to verify. The prefix is therefore extended over rare shingles and stops at a frequent one.
    """
    max_unmatched = max_unmatched_shingles(size, len(frequencies), percent)
    scan_costs = np.cumsum(frequencies[: max_unmatched + MAX_MATCHES] - 1.0)[
        max_unmatched:
    ]
    return (
        int(
            np.argmin(
                scan_costs
                * (1 + VERIFY_COST * size / np.arange(1, len(scan_costs) + 1))
            )
        )
        + 1
    )


class PrefixIndex:
    """An inverted index over each set's maximum-length prefix. Sets are removed as they are processed."""

    def __init__(self, sets: Sequence[OrderedShingleSet], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([shingle_set.size for shingle_set in sets])
        self.is_open = np.ones(len(sets), bool)
        self.n_open = len(sets)
        prefix_lengths = (
            max_unmatched_shingles(shingle_set.size, len(shingle_set.shared), percent)
            + MAX_MATCHES
            for shingle_set in sets
        )
        prefixes = Lists.of(
            [
                shingle_set.shared[:length]
                for shingle_set, length in zip(sets, prefix_lengths)
            ],
            np.int64,
        )
        ends = prefixes.offsets[:-1] + [len(shingle_set.shared) for shingle_set in sets]
        order = np.argsort(prefixes.values)
        # Each entry holds a shingle, its set index, and the number of shingles left in that set, including this one.
        self._entries = (
            prefixes.values[order],
            (set_indices := prefixes.owners[order]),
            ends[set_indices] - order,
        )
        self._n_listed = len(sets)

    def take_out(self, set_idx: int) -> None:
        """Exclude a set from future candidate lookups."""
        self.is_open[set_idx], self.n_open = False, self.n_open - 1

    def partners(self, set_idx: int) -> Iterator[tuple[int, float]]:
        """Yield the index and Jaccard similarity of each remaining set that is similar to the given set."""
        query = self.sets[set_idx]
        for other_idx in self.candidates(query) if self.n_open else ():
            overlap = len(
                np.intersect1d(
                    query.shared, self.sets[other_idx].shared, assume_unique=True
                )
            )
            if overlap >= min_required_overlap(
                query.size, self.sets[other_idx].size, self.percent
            ):
                yield other_idx, overlap / (
                    query.size + self.sets[other_idx].size - overlap
                )

    def candidates(self, query: OrderedShingleSet) -> list[int]:
        """Return the remaining sets with at least `query.matches` matches in the prefixes implied by both set sizes."""
        if 2 * self.n_open < self._n_listed:
            is_active = self.is_open[self._entries[1]]
            self._entries, self._n_listed = (
                tuple(column[is_active] for column in self._entries),
                self.n_open,
            )
        shingles, set_indices, suffix_lengths = self._entries
        prefix = query.shared[
            : max_unmatched_shingles(query.size, len(query.shared), self.percent)
            + query.matches
        ]
        posting_starts = np.searchsorted(shingles, prefix)
        posting_lengths = np.searchsorted(shingles, prefix, "right") - posting_starts
        prefix_positions = np.repeat(np.arange(len(prefix)), posting_lengths)
        hits = (
            np.arange(len(prefix_positions))
            + (posting_starts - lengths_to_offsets(posting_lengths)[:-1])[
                prefix_positions
            ]
        )
        sizes = self.sizes[set_indices[hits]]
        min_overlap = min_required_overlap(query.size, sizes, self.percent)
        in_prefix = (
            np.minimum(len(query.shared) - prefix_positions, suffix_lengths[hits])
            + query.matches
            > min_overlap
        )
        is_eligible = self.is_open[set_indices[hits]] & (
            np.minimum(sizes, query.size) >= min_overlap
        )
        candidate_indices, match_counts = np.unique(
            set_indices[hits[in_prefix & is_eligible]], return_counts=True
        )
        return candidate_indices[match_counts >= query.matches].tolist()


def find_similar_pairs(
    sets: Sequence[OrderedShingleSet], percent: int
) -> Iterator[tuple[int, int, float]]:
    """Yield the indices and Jaccard similarity of every pair of similar sets."""
    index = PrefixIndex(sets, percent)
    for set_idx in range(len(sets)):
        index.take_out(set_idx)
        yield from (
            (set_idx, other_idx, similarity)
            for other_idx, similarity in index.partners(set_idx)
        )


def find_connected_components(
    sets: Sequence[OrderedShingleSet], percent: int
) -> Iterator[list[int]]:
    """Yield the set indices of each connected component of the similarity graph, skipping singletons.

    A set is removed from the index as soon as it is visited, so a cluster of near-duplicates needs one comparison
    per member rather than one per pair.
    """
    index = PrefixIndex(sets, percent)
    for root in range(len(sets)):
        if index.is_open[root]:
            index.take_out(root)
            component = [root]
            for member in component:
                for neighbour, _ in index.partners(member):
                    index.take_out(neighbour)
                    component.append(neighbour)
            if len(component) > 1:
                yield component
