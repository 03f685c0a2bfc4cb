"""Suffix array over one shard of text, with vectorized search for many patterns at once."""

import numpy as np

from sprintlake.llm.arrays import is_run_start

# Limit on the symbols compared in one step, summed over all patterns.
_MAX_COMPARISONS = 1 << 20


class SuffixArray:
    """The start positions of all suffixes of an integer sequence, in lexicographic order.

    The sequence must end in a unique sentinel symbol. Patterns are slices of another sequence, specified
    by their ``starts`` and ``lengths``.
    """

    def __init__(self, symbols: np.ndarray):
        """Build the array by prefix doubling, re-sorting only the suffixes that are still tied."""
        self.symbols = symbols
        self.positions = np.arange(len(symbols))
        ranks = np.zeros(len(symbols), np.int64)
        tied = np.arange(len(symbols))
        keys = symbols
        sorted_length = 1
        while len(tied):
            order = np.argsort(keys)
            positions = self.positions[tied] = self.positions[tied][order]
            is_group_start = is_run_start(keys[order])
            ranks[positions] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
            still_tied = ~(is_group_start & np.roll(is_group_start, -1))
            tied = tied[still_tied]
            positions = positions[still_tied]
            keys = ranks[positions] * len(symbols) + ranks[positions + sorted_length]
            sorted_length *= 2

    def longest_matches(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the length of each pattern's longest prefix that occurs in the sequence."""
        _, low_lcp, high_lcp = self._bisect(patterns, starts, lengths, past_equal=False)
        return np.maximum(low_lcp, high_lcp)

    def occurrences(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each pattern, the half-open range of ``positions`` where the full pattern occurs."""
        low, high = (
            self._bisect(patterns, starts, lengths, past_equal)[0]
            for past_equal in (False, True)
        )
        return low, high

    def _bisect(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_equal: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pattern's insertion point and its common prefix lengths with the suffixes on either side."""
        low, low_lcp, high_lcp = np.zeros((3, len(starts)), np.int64)
        high = np.full(len(starts), len(self.symbols))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            start = starts[active]
            length = lengths[active]
            position = self.positions[middle]
            lcp = self._extend(
                patterns, start, length, position, np.minimum(low_lcp, high_lcp)[active]
            )
            is_less = self.symbols[position + lcp] < patterns.take(
                start + lcp, mode="clip"
            )
            go_right = np.where(lcp == length, past_equal, is_less)
            low[active[go_right]], low_lcp[active[go_right]] = (
                middle[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], high_lcp[active[~go_right]] = (
                middle[~go_right],
                lcp[~go_right],
            )
        return low, low_lcp, high_lcp

    def _extend(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        positions: np.ndarray,
        lcp: np.ndarray,
    ) -> np.ndarray:
        """Extend the known common prefix lengths ``lcp`` in place to the first mismatch, doubling the step size."""
        active, step = np.arange(len(starts)), 1
        while len(active):
            offsets = lcp[active, None] + np.arange(step)
            suffix_symbols = self.symbols.take(
                positions[active, None] + offsets, mode="clip"
            )
            matches = (
                suffix_symbols
                == patterns.take(starts[active, None] + offsets, mode="clip")
            ) & (offsets < lengths[active, None])
            all_match = matches.all(axis=1)
            lcp[active] += np.where(all_match, step, matches.argmin(axis=1))
            active = active[all_match]
            step = min(2 * step, 1 + _MAX_COMPARISONS // (len(active) + 1))
        return lcp
