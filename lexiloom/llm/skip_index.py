"""Exact Jaccard similarity self-join over a single bounded tile of sets.

Implements both skipping techniques from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set
Similarity Join" (2017): index-level skipping, and answer-level skipping, which reuses results across similar sets.
"""

from collections.abc import Iterator

import numpy as np

from lexiloom.llm.batches import expand_ranges, lengths_to_offsets


def required_overlap(size_sum, threshold_pct: int):
    """Return the minimum overlap for two sets with combined size ``size_sum`` to meet the Jaccard threshold."""
    return -(-threshold_pct * size_sum // (100 + threshold_pct))


class SkipIndex:
    """Inverted index with posting lists split into blocks by set size, each sorted by token position in the set.

    Set ids are assigned in ascending size order. ``tokens`` concatenates the tokens of all sets, and ``lengths`` gives
    the number stored for each. All sets must use the same global token order. A set's leading tokens may be omitted
    if they appear in no other set.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        tokens: np.ndarray,
        lengths: np.ndarray,
        threshold_pct: int,
    ):
        self.sizes = sizes
        self._percent = threshold_pct
        self._bounds = lengths_to_offsets(lengths)
        set_ids = np.repeat(np.arange(len(sizes)), lengths)
        positions = expand_ranges(sizes - lengths, sizes)
        order = np.lexsort((sizes[set_ids] << 32 | positions, tokens))
        is_list_start = np.append(True, tokens[order[1:]] != tokens[order[:-1]])
        self._tokens = np.empty(len(tokens), np.int64)
        self._tokens[order] = list_ids = is_list_start.cumsum() - 1
        self._holders = set_ids[order]
        self._list_starts = np.append(np.flatnonzero(is_list_start), len(tokens))

        self._radix, entry_set_sizes = int(sizes[-1]) + 1, sizes[self._holders]
        is_block_start = is_list_start | np.append(
            True, entry_set_sizes[1:] != entry_set_sizes[:-1]
        )
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_keys = (list_ids * self._radix + entry_set_sizes)[
            self._block_starts
        ]
        self._entry_keys = (is_block_start.cumsum() - 1) * self._radix + positions[
            order
        ]
        self._marked = np.zeros(len(self._list_starts), bool)

    def tokens_of(self, set_id: int) -> np.ndarray:
        return self._tokens[self._bounds[set_id] : self._bounds[set_id + 1]]

    def holders(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each set contains."""
        entries = expand_ranges(
            self._list_starts[tokens], self._list_starts[tokens + 1]
        )
        return np.bincount(self._holders[entries], minlength=len(self.sizes))

    def candidates(self, set_id: int) -> np.ndarray:
        """Return a mask of the sets that are at least as large as this one and pass the prefix filter.

        Blocks whose sets are too large to match this set's remaining tokens are skipped. Within the other blocks,
        the scan stops at the first entry positioned too late in its own set to reach the required overlap.
        """
        size = int(self.sizes[set_id])
        tokens = self.tokens_of(set_id)
        max_sizes = (
            np.arange(len(tokens), 0, -1) * (100 + self._percent) // self._percent
            - size
        )
        list_keys = tokens[max_sizes >= size] * self._radix
        max_sizes = max_sizes[max_sizes >= size]
        first_blocks = self._block_keys.searchsorted(list_keys + size)
        blocks = expand_ranges(
            first_blocks,
            self._block_keys.searchsorted(
                list_keys + np.minimum(max_sizes + 1, self._radix)
            ),
        )
        other_sizes = self._block_keys[blocks] % self._radix
        max_positions = other_sizes - required_overlap(
            size + other_sizes, self._percent
        )
        stops = self._entry_keys.searchsorted(
            blocks * self._radix + max_positions, "right"
        )
        entries = expand_ranges(self._block_starts[blocks], stops)
        return np.bincount(self._holders[entries], minlength=len(self.sizes)) > 0

    def overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return the size of this set's intersection with each set in ``other_ids``."""
        starts = self._bounds[other_ids]
        stops = self._bounds[other_ids + 1]
        cumulative_hits = lengths_to_offsets(
            self.has(set_id, self._tokens[expand_ranges(starts, stops)])
        )
        return np.diff(cumulative_hits[lengths_to_offsets(stops - starts)])

    def has(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        self._marked[self.tokens_of(set_id)] = True
        found = self._marked[tokens]
        self._marked[self.tokens_of(set_id)] = False
        return found

    def similar(self, set_id: int, overlaps: np.ndarray) -> np.ndarray:
        return overlaps >= required_overlap(
            self.sizes[set_id] + self.sizes, self._percent
        )


def self_join(index: SkipIndex) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(set_id, match_ids, overlaps)`` tuples that cover each similar pair exactly once.

    Only *pivot* sets probe the index. A pivot's neighbors (the sets it matches) are at least as large as the pivot,
    so each match of a neighbor either also matches the pivot or contains a token that the neighbor has and the pivot
    lacks. A neighbor's overlaps are derived incrementally from the pivot's, using the posting lists of the few tokens
    in their symmetric difference.
    """
    pending = np.ones(len(index.sizes), bool)
    for pivot in range(len(pending) - 1):
        if not pending[pivot]:
            continue
        pending[pivot] = False
        computed = index.candidates(pivot) & pending
        overlaps = np.zeros(len(pending), np.int64)
        overlaps[computed] = index.overlaps(pivot, np.flatnonzero(computed))
        matches_pivot = index.similar(pivot, overlaps)
        yield pivot, np.flatnonzero(matches_pivot), overlaps[matches_pivot]

        for neighbor in np.flatnonzero(matches_pivot).tolist():
            pending[neighbor] = False
            if not pending.any():
                return
            neighbor_tokens = index.tokens_of(neighbor)
            pivot_tokens = index.tokens_of(pivot)
            added_overlap = index.holders(
                neighbor_tokens[~index.has(pivot, neighbor_tokens)]
            )
            removed_overlap = index.holders(
                pivot_tokens[~index.has(neighbor, pivot_tokens)]
            )
            is_candidate = (matches_pivot | (added_overlap > 0)) & pending
            if len(missing_ids := np.flatnonzero(is_candidate & ~computed)):
                overlaps[missing_ids], computed[missing_ids] = (
                    index.overlaps(pivot, missing_ids),
                    True,
                )
            neighbor_overlaps = overlaps + added_overlap - removed_overlap
            match_ids = np.flatnonzero(
                is_candidate & index.similar(neighbor, neighbor_overlaps)
            )
            yield neighbor, match_ids, neighbor_overlaps[match_ids]
