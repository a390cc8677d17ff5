"""Hash-based suffix sorting, vectorized over many independent groups.

Two suffixes are compared by a binary search over their polynomial prefix hashes for the longest
common prefix (LCP), and then by the next byte. A bottom-up merge sort batches all comparisons of
each step. The result is verified against the raw bytes, and the sort is retried with another base
after a hash collision.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from costloom.llm.arrays import positions_within_groups, splitmix64

_HASH_BASES = tuple(int(base) | 1 for base in splitmix64(np.arange(16)))


class SuffixArray(NamedTuple):
    """Sorted suffix indices and each one's LCP length with its predecessor (-1 at group starts)."""

    order: np.ndarray
    shared: np.ndarray


def powers(base: int, count: int) -> np.ndarray:
    """Return ``base, base ** 2, ...`` modulo ``2 ** 64``."""
    return np.cumprod(np.full(count, base, np.uint64))


def sort_suffixes(
    suffixes: np.ndarray,
    lengths: np.ndarray,
    group_sizes: np.ndarray,
    bases: Iterable[int] = _HASH_BASES,
) -> SuffixArray:
    """Sort the rows of a byte matrix within consecutive groups.

    Row i is compared on its first ``lengths[i]`` bytes. Lengths must be less than the matrix width.
    """
    positions = positions_within_groups(group_sizes)
    non_first_indices = np.flatnonzero(positions)
    for base in bases:
        hashed = _HashedSuffixes(suffixes, lengths, base)
        order = _merge_sort(hashed, positions)
        previous = order[non_first_indices - 1]
        current = order[non_first_indices]
        lcp = hashed.common_extension(previous, current)
        if hashed.confirms(previous, current, lcp):
            lcp_array = np.full(len(order), -1)
            lcp_array[non_first_indices] = lcp
            return SuffixArray(order, lcp_array)
    raise ArithmeticError("suffix hashes collide under every base")


class _HashedSuffixes:
    """Element-wise comparison of suffixes selected by two equal-length arrays of row indices."""

    def __init__(self, suffixes: np.ndarray, lengths: np.ndarray, base: int) -> None:
        self.suffixes, self.lengths = suffixes, lengths
        self.width = suffixes.shape[1]
        hashes = np.zeros(suffixes.shape, np.uint64)
        np.multiply(suffixes[:, :-1], powers(base, self.width - 1), out=hashes[:, 1:])
        self.prefix_hashes = np.cumsum(hashes, axis=1, out=hashes).ravel()

    def common_extension(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        limit = np.minimum(self.lengths[first], self.lengths[second])
        first = first * self.width
        second = second * self.width
        lcp = np.zeros_like(limit)
        for bit in reversed(range(self.width.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limit)
            equal = (
                self.prefix_hashes[first + candidate]
                == self.prefix_hashes[second + candidate]
            )
            lcp = np.where(equal, candidate, lcp)
        return lcp

    def precedes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        lcp = self.common_extension(first, second)
        return self._byte_at(first, lcp) < self._byte_at(second, lcp)

    def confirms(self, first: np.ndarray, second: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that each pair is in order and has LCP length ``lcp``."""
        differs = self.suffixes[first] != self.suffixes[second]
        differs[
            np.arange(len(first)), np.minimum(self.lengths[first], self.lengths[second])
        ] = True
        in_order = self._byte_at(first, lcp) <= self._byte_at(second, lcp)
        return bool(np.all(in_order & (differs.argmax(axis=1) == lcp)))

    def _byte_at(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        values = self.suffixes[rows, positions].astype(np.int16)
        return np.where(positions < self.lengths[rows], values, -1)


def _merge_sort(hashed: _HashedSuffixes, positions: np.ndarray) -> np.ndarray:
    """Merge runs of doubling width, placing right-run items by binary search in the left run."""
    order = np.arange(len(positions))
    for level in range(int(positions.max(initial=0)).bit_length()):
        width = 1 << level
        in_right_run = (positions & width) > 0
        right_items = order[in_right_run]
        run_offsets = positions[in_right_run] % width
        high = np.flatnonzero(in_right_run) - run_offsets
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = hashed.precedes(right_items[active], order[middle])
            high[active[is_less]] = middle[is_less]
            low[active[~is_less]] = middle[~is_less] + 1
        merged = np.full(len(order), -1)
        # Hash collisions can make comparisons inconsistent. Keep the insertion points monotonic
        # so that no suffix is overwritten.
        merged[np.maximum.accumulate(low) + run_offsets] = right_items
        merged[merged < 0] = order[~in_right_run]
        order = merged
    return order
