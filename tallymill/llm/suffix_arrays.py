"""Suffix array over one shard of texts, with vectorized search for all suffixes of a batch of query texts."""

from collections.abc import Callable

import numpy as np

from tallymill.llm.workers import offsets_to_segment_ids

Intervals = tuple[np.ndarray, np.ndarray]


class SuffixArray:
    """Word-level suffix array. ``order`` lists suffix start positions in sorted order, and ``rank`` is its inverse.

    Text ``i`` consists of the word IDs ``words[bounds[i]:bounds[i + 1]]`` and starts at position
    ``starts[i]``. Each text ends with a unique sentinel, so matches never cross text boundaries.
    """

    def __init__(self, words: np.ndarray, bounds: np.ndarray):
        self.texts = len(bounds) - 1
        self.starts = bounds + np.arange(len(bounds))
        symbols = np.insert(
            words.astype(np.int64) + self.texts, bounds[1:], np.arange(self.texts)
        )
        self.order, self.rank = _sort_suffixes(symbols)
        self.text_of_suffix = offsets_to_segment_ids(self.starts)[self.order]
        self._first_symbols = symbols[self.order]

    def of_words(self, words: np.ndarray) -> Intervals:
        """Return the interval of ``order`` whose suffixes start with each word; empty for negative IDs."""
        symbols = np.where(words < 0, -1, words + self.texts)
        return self._first_symbols.searchsorted(
            symbols
        ), self._first_symbols.searchsorted(symbols, "right")

    def followed_by(
        self, prefixes: Intervals, lengths: np.ndarray, continuations: Intervals
    ) -> Intervals:
        """Narrow each prefix interval (a phrase of ``lengths`` words) to the suffixes with the given continuation.

        Suffixes with a common prefix are sorted by the rank of their remainder, so each binary search
        step compares two integers regardless of phrase length.
        """

        def find_lower_bound(target_ranks: np.ndarray) -> np.ndarray:
            low, high = prefixes[0].copy(), prefixes[1].copy()
            active = np.flatnonzero(
                (low < high) & (continuations[0] < continuations[1])
            )
            while len(active):
                middle = (low[active] + high[active]) // 2
                below_target = (
                    self.rank[self.order[middle] + lengths[active]]
                    < target_ranks[active]
                )
                low[active[below_target]], high[active[~below_target]] = (
                    middle[below_target] + 1,
                    middle[~below_target],
                )
                active = active[low[active] < high[active]]
            return low

        return find_lower_bound(continuations[0]), find_lower_bound(continuations[1])


class SuffixSearch:
    """Look up the suffixes of query texts in a suffix array.

    ``words`` holds the query texts encoded with the array's word IDs. A negative ID terminates each
    text and also marks out-of-vocabulary words. Intervals for phrases of 1, 2, 4, ... words are
    precomputed at every position, and other phrase lengths are composed from them (binary lifting).
    """

    def __init__(self, suffix_array: SuffixArray, words: np.ndarray):
        self._array, self._levels = suffix_array, []
        low, high = suffix_array.of_words(words)
        while (low < high).any():
            width = 2 ** len(self._levels)
            self._levels.append((low.astype(np.int32), high.astype(np.int32)))
            continuations = np.roll(low, -width), np.roll(high, -width)
            low, high = suffix_array.followed_by(
                (low, high), np.full(len(words), width), continuations
            )

    def longest(
        self,
        positions: np.ndarray,
        max_length: np.ndarray | float = np.inf,
        counts: Callable = np.less,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the length and interval of the longest match at each position, capped at ``max_length``.

        ``counts(low, high)`` is a predicate for whether an interval contains a qualifying match.
        """
        lengths = np.zeros(len(positions), np.int64)
        low = np.zeros(len(positions), np.int64)
        high = np.full(len(positions), len(self._array.order))
        for level, (lows, highs) in reversed([*enumerate(self._levels)]):
            next_positions = positions + lengths
            continuations = lows[next_positions], np.where(
                lengths + 2**level <= max_length, highs[next_positions], 0
            )
            extended = self._array.followed_by((low, high), lengths, continuations)
            found = counts(*extended)
            low = np.where(found, extended[0], low)
            high = np.where(found, extended[1], high)
            lengths += found * 2**level
        return lengths, low, high


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling. Each round re-sorts only tied suffixes, using twice the prefix length."""
    order = np.argsort(symbols)
    rank = np.empty(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    keys = symbols[order]
    prefix_length = 1
    while len(tied):
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[order[tied]] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        positions = order[tied]
        keys = rank[positions] * len(symbols) + rank[positions + prefix_length]
        sort_indices = np.argsort(keys)
        order[tied], keys, prefix_length = (
            positions[sort_indices],
            keys[sort_indices],
            2 * prefix_length,
        )
    return order, rank
