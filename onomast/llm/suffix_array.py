"""A suffix array over one shard of symbols, with vectorized multi-pattern search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_SYMBOLS_PER_STEP = 1 << 20


class InsertionPoints(NamedTuple):
    """Each pattern's insertion index in `order` (`place`) and its LCP lengths with the suffixes `below` and `above`."""

    place: np.ndarray
    below: np.ndarray
    above: np.ndarray

    @property
    def longest(self) -> np.ndarray:
        """The length of each pattern's longest matching prefix."""
        return np.maximum(self.below, self.above)


class SuffixArray:
    """Suffix array over `symbols`. `order` holds the suffix start positions in lexicographic order.

    Symbols are non-negative integers, and the last must be a unique sentinel larger than all others. Patterns are
    slices of a single `query` array, given by `starts` and `lengths`; they may contain -1 and any symbol smaller
    than the sentinel. LCP stands for longest common prefix.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)
        self._openings = self._opening(
            symbols[self.order], symbols.take(self.order + 1, mode="clip")
        )

    def insert(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> InsertionPoints:
        """Find the insertion point of each pattern, without modifying the suffix array."""
        index = self._bisect(query, starts, lengths, past_equal=False)
        neighbor_lcps = (
            self._shared(
                query, starts, lengths, self.order.take(index + offset, mode="clip")
            )
            for offset in (-1, 0)
        )
        return InsertionPoints(index, *neighbor_lcps)

    def found_at(self, insertions: InsertionPoints) -> np.ndarray:
        """Return, for each pattern, one position where its longest matching prefix occurs."""
        return self.order.take(
            insertions.place - (insertions.below > insertions.above), mode="clip"
        )

    def agreement(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        insertions: InsertionPoints,
    ) -> np.ndarray:
        """Return each suffix's maximum LCP with any pattern, by checking the nearest pattern on each side in sort order."""
        size = len(self.order)
        max_lcp = np.zeros(len(self.order), dtype=np.int64)
        directions = (self.order, insertions.place, insertions.above), (
            self.order[::-1],
            size - insertions.place,
            insertions.below,
        )
        for order, index, neighbor_lcp in directions:
            # Among patterns at one insertion point, the best match for the next suffix is also best for all later ones.
            best_lcp = np.zeros(size + 1, dtype=np.int64)
            np.maximum.at(best_lcp, index, neighbor_lcp)
            best_patterns = np.flatnonzero(
                (neighbor_lcp == best_lcp[index]) & (neighbor_lcp > 0)
            )
            pattern_at = np.full(size + 1, -1)
            pattern_at[index[best_patterns]] = best_patterns
            nearest = pattern_at[
                np.maximum.accumulate(
                    np.where(pattern_at >= 0, np.arange(size + 1), 0)
                )[:size]
            ]
            positions = order[nearest >= 0]
            nearest = nearest[nearest >= 0]
            lcp = self._shared(query, starts[nearest], lengths[nearest], positions)
            max_lcp[positions] = np.maximum(max_lcp[positions], lcp)
        return max_lcp

    def ranges(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each pattern, the half-open range of `order` that contains its occurrences."""
        lower_bound = self._bisect(query, starts, lengths, past_equal=False)
        return lower_bound, self._bisect(query, starts, lengths, past_equal=True)

    def _opening(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Encode a bigram as a single order-preserving integer key."""
        return first.astype(np.int64) * (int(self.symbols[-1]) + 2) + second

    def _bisect(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_equal: bool,
    ) -> np.ndarray:
        """Binary search for each pattern. Most start with a bigram that never occurs and are resolved by that lookup alone."""
        first = query[starts]
        second = query.take(starts + 1, mode="clip")
        min_key, max_key = (
            self._opening(first, np.where(lengths > 1, second, pad))
            for pad in (-1, self.symbols[-1])
        )
        low = self._openings.searchsorted(min_key)
        high = low.copy()
        bigram_found = self._openings[low] <= max_key
        high[bigram_found] = self._openings.searchsorted(
            max_key[bigram_found], side="right"
        )
        while (active := np.flatnonzero(low < high)).size:
            mid = (low[active] + high[active]) // 2
            start = starts[active]
            length = lengths[active]
            position = self.order[mid]
            lcp = self._shared(query, start, length, position)
            suffix_is_smaller = self.symbols[position + lcp] < query.take(
                start + lcp, mode="clip"
            )
            go_right = np.where(lcp == length, past_equal, suffix_is_smaller)
            low[active[go_right]] = mid[go_right] + 1
            high[active[~go_right]] = mid[~go_right]
        return low

    def _shared(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return each pattern's LCP length with the suffix at its position, comparing wider blocks as matches continue."""
        lcp = np.zeros(len(starts), dtype=np.int64)
        active = np.arange(len(starts))
        width = 1
        while active.size:
            offsets = lcp[active, None] + np.arange(width)
            pattern_block = query.take(starts[active, None] + offsets, mode="clip")
            suffix_block = self.symbols.take(
                positions[active, None] + offsets, mode="clip"
            )
            matches = (pattern_block == suffix_block) & (
                offsets < lengths[active, None]
            )
            all_match = matches.all(axis=1)
            lcp[active] += np.where(all_match, width, matches.argmin(axis=1))
            active = active[all_match]
            width = min(4 * width, 1 + _SYMBOLS_PER_STEP // max(active.size, 1))
        return lcp


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied (Larsson and Sadakane, 2007)."""
    base = max(len(symbols), int(symbols.max()) + 1)
    order = np.arange(len(symbols))
    rank = symbols.astype(np.int64)
    tied, depth = np.arange(len(symbols)), 1
    while tied.size:
        positions = order[tied]
        keys = rank[positions] * base + rank.take(positions + depth, mode="clip")
        key_order = np.argsort(keys, kind="quicksort" if depth == 1 else "stable")
        positions = positions[key_order]
        keys = keys[key_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        order[tied] = positions
        rank[positions] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        depth *= 2
    return order
