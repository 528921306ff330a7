"""Indexes for finding repeated substrings: a suffix array and a wavelet tree over its positions.

Queries on both are vectorised, so a batch of texts takes a few array passes with no per-word loop.
"""

import numpy as np

from valuelink.llm.batches import run_starts


class SuffixArray:
    """A suffix array built by prefix doubling. The sequence must end with a unique sentinel symbol.

    Attributes:
        places: The start position of each suffix, in lexicographic order.
        ranks: For each level and position, the first index in ``places`` whose suffix starts with the same
            ``2**level`` symbols. Two substrings of that length are equal if their ranks are equal. All ranks in the
            last level are unique.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.places = np.arange(len(symbols), dtype=np.int32)
        self.ranks: list[np.ndarray] = []
        # Re-sort only the suffixes that are still tied (Larsson and Sadakane, 2007); natural language has few ties.
        tied = self.places.copy()
        keys = symbols
        rank = np.zeros_like(self.places)
        while len(tied):
            order = np.argsort(keys)
            self.places[tied] = self.places[tied[order]]
            starts = run_starts(keys[order])
            sizes = np.diff(starts, append=len(tied))
            rank = rank.copy()
            rank[self.places[tied]] = np.repeat(tied[starts], sizes)
            tied = tied[np.repeat(sizes > 1, sizes)]
            keys = (
                rank[self.places[tied]].astype(np.int64) << 32
                | rank[self.places[tied] + (1 << len(self.ranks))]
            )
            self.ranks.append(rank)

    def occurrences(
        self, level: int, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of ``places`` matching the substring of length ``2**level`` at each of ``starts``."""
        low = self.ranks[level][starts]
        return low, low + np.bincount(self.ranks[level])[low].astype(np.int32)

    def common_after(self, positions: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Return the longest common prefix lengths of the suffixes at ``positions`` and ``positions + shift``."""
        ends = positions.copy()
        for level, rank in reversed(list(enumerate(self.ranks))):
            ends[rank[ends] == rank[ends + shift]] += 1 << level
        return ends - positions

    def common_before(self, positions: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Return the longest common suffix lengths of the prefixes before ``positions`` and ``positions + shift``."""
        starts = positions.copy()
        for level, rank in reversed(list(enumerate(self.ranks))):
            candidates = starts - (1 << level)
            is_equal = rank.take(candidates, mode="clip") == rank.take(
                candidates + shift, mode="clip"
            )
            starts = np.where((candidates >= 0) & is_equal, candidates, starts)
        return positions - starts


class WaveletTree:
    """A wavelet tree for range successor queries on integers in ``[0, limit)``, taking one step per bit.

    Uses the wavelet matrix layout (Claude, Navarro and Ordóñez, 2015): each level's nodes are concatenated with all
    left children first, so a level stores only the cumulative count of its zero bits.
    """

    def __init__(self, values: np.ndarray, limit: int) -> None:
        self.limit = limit
        self._levels: list[tuple[int, np.ndarray]] = []
        for bit in (1 << power for power in reversed(range(limit.bit_length()))):
            is_zero = values & bit == 0
            zero_counts = np.zeros(len(values) + 1, np.int32)
            np.cumsum(is_zero, out=zero_counts[1:])
            self._levels.append((bit, zero_counts))
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )

    def successor(
        self, low: np.ndarray, high: np.ndarray, min_values: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value >= ``min_values`` in each index range ``[low, high)``, or ``limit`` if none exists."""
        bounds = np.stack([low, high])
        num_smaller = self._count_below(bounds, min_values.clip(0, self.limit))
        matched = np.flatnonzero(num_smaller < high - low)
        successors = np.full(len(low), self.limit, np.int32)
        successors[matched] = self._select(
            bounds.take(matched, axis=1), num_smaller[matched]
        )
        return successors

    def _count_below(self, bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(values), np.int32)
        for bit, zero_counts in self._levels:
            left = zero_counts.take(bounds)
            goes_right = values & bit != 0
            counts += (left[1] - left[0]) * goes_right
            bounds = left + (zero_counts[-1] + bounds - 2 * left) * goes_right
        return counts

    def _select(self, bounds: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the k-th smallest value in each range, with zero-based k given by ``ranks``."""
        values = np.zeros(len(ranks), np.int32)
        for bit, zero_counts in self._levels:
            left = zero_counts.take(bounds)
            goes_right = ranks >= left[1] - left[0]
            ranks = ranks - (left[1] - left[0]) * goes_right
            values += np.int32(bit) * goes_right
            bounds = left + (zero_counts[-1] + bounds - 2 * left) * goes_right
        return values
