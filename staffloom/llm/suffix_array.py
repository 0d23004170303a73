"""Word-level suffix array for a single shard, with vectorized binary search."""

from typing import NamedTuple

import numpy as np


class Matches(NamedTuple):
    """Results per query suffix: the ``length`` and one position (``place``) of its longest match, and the suffix
    array range ``[first, last)`` of suffixes that start with its full window."""

    length: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray


class SuffixArray:
    """Suffix array over ``tokens``, with suffix offsets stored in lexicographic suffix order in ``starts``.

    Each text must end with a unique sentinel token.
    """

    def __init__(self, tokens: np.ndarray):
        self._tokens = tokens
        n_tokens = len(tokens)
        bits_per_token = max(int(tokens.max()).bit_length(), 16)
        depth = 63 // bits_per_token
        sort_keys = np.zeros(n_tokens, np.int64)
        padded_tokens = np.pad(tokens, (0, depth))
        for offset in range(depth):
            sort_keys = (
                sort_keys << bits_per_token | padded_tokens[offset : offset + n_tokens]
            )

        # Prefix doubling: each round re-sorts only the suffixes that are still tied.
        self.starts = np.empty(n_tokens, np.int64)
        ranks = np.empty(n_tokens, np.int64)
        slots = tied_suffixes = np.arange(n_tokens)
        while len(tied_suffixes):
            order = np.argsort(sort_keys)
            sort_keys = sort_keys[order]
            tied_suffixes = tied_suffixes[order]
            is_boundary = np.concatenate(
                ([True], sort_keys[1:] != sort_keys[:-1], [True])
            )
            self.starts[slots] = tied_suffixes
            ranks[tied_suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
            is_tied = ~(is_boundary[:-1] & is_boundary[1:])
            slots = slots[is_tied]
            tied_suffixes = tied_suffixes[is_tied]
            sort_keys = ranks[tied_suffixes] * n_tokens + ranks[tied_suffixes + depth]
            depth *= 2

    def search(self, query_tokens: np.ndarray, window_sizes: np.ndarray) -> Matches:
        """Find matches for every suffix of ``query_tokens``, where -1 terminates each text and never matches.

        The matching suffix array range is narrowed one token at a time. ``window_sizes`` gives, for each suffix,
        the prefix length at which to record that range.
        """
        matches = Matches(*np.zeros((4, len(query_tokens)), np.int64))
        active = np.flatnonzero(query_tokens >= 0)
        low = np.zeros_like(active)
        high = np.full_like(active, len(self.starts))
        depth = 0
        while len(active):
            targets = query_tokens[active + depth]
            low, high = self._bisect(low, high, depth, targets), self._bisect(
                low, high, depth, targets + 1
            )
            has_match = low < high
            active = active[has_match]
            low = low[has_match]
            high = high[has_match]
            depth = depth + 1
            matches.length[active], matches.place[active] = depth, self.starts[low]
            at_window_end = window_sizes[active] == depth
            (
                matches.first[active[at_window_end]],
                matches.last[active[at_window_end]],
            ) = (low[at_window_end], high[at_window_end])
        return matches

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound in each range: the first index whose suffix has a token >= the target at ``depth``."""
        for _ in range(int((high - low).max()).bit_length()):
            mid = (low + high) >> 1
            is_less = (
                self._tokens.take(
                    self.starts.take(mid, mode="clip") + depth, mode="clip"
                )
                < targets
            )
            low = np.where(is_less, np.minimum(mid + 1, high), low)
            high = np.where(is_less, high, mid)
        return low
