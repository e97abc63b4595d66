"""Suffix mergesort that compares polynomial hashes instead of bytes.

The suffixes are the rows of a byte matrix, which is as wide as the longest match of interest.
A binary search over precomputed prefix hashes finds the longest common prefix (LCP) of two
rows, and the next byte determines their order. All merges at the same level are vectorized together.
"""

import itertools

import numpy as np

from tallyhouse.llm.arrays import runs

MERSENNE_PRIME = 2**31 - 1


def sort_suffixes(
    suffixes: np.ndarray, groups: np.ndarray, modulus: int = MERSENNE_PRIME
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows within each run of equal ``groups``.

    Returns the suffix array and the LCP array, which holds each entry's common prefix length with
    the previous entry, or -1 for the first in a group. The result is verified against the raw bytes.
    After a hash collision the sort is retried with another base, so the result is always exact.
    """
    starts, sizes = runs(groups)
    non_first = np.delete(np.arange(len(groups)), starts)
    lcp = np.full(len(groups), -1)
    for attempt in itertools.count():
        hashed = _HashedSuffixes(
            suffixes, int(np.random.default_rng(attempt).integers(2, modulus)), modulus
        )
        order = _mergesort(hashed, np.repeat(starts, sizes), np.repeat(sizes, sizes))
        previous = order[non_first - 1]
        current = order[non_first]
        lcp[non_first] = hashed.common_extension(previous, current)
        if _verify_sort_order(suffixes[previous], suffixes[current], lcp[non_first]):
            break
    return order, lcp


class _HashedSuffixes:
    def __init__(self, suffixes: np.ndarray, base: int, modulus: int):
        self._suffixes = suffixes
        self._width = suffixes.shape[1]
        # All rows start at the same power, so prefix sums are comparable without shifting or modular reduction.
        terms = suffixes * np.array(
            [pow(base, position, modulus) for position in range(self._width)]
        )
        self._prefix_hashes = np.cumsum(terms, axis=1, out=terms).ravel()

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest prefix with equal hashes for each pair of rows."""
        left = left * self._width - 1
        right = right * self._width - 1
        length = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._width.bit_length())):
            candidate = np.minimum(length + 2**bit, self._width)
            hashes_match = self._prefix_hashes.take(
                left + candidate
            ) == self._prefix_hashes.take(right + candidate)
            length = np.where(hashes_match, candidate, length)
        return length

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the left row of each pair sorts before the right. Ties are broken by row index."""
        position = np.minimum(self.common_extension(left, right), self._width - 1)
        left_byte = self._suffixes[left, position]
        right_byte = self._suffixes[right, position]
        return np.where(left_byte == right_byte, left < right, left_byte < right_byte)


def _mergesort(
    hashed: _HashedSuffixes, group_start: np.ndarray, group_size: np.ndarray
) -> np.ndarray:
    """Run a bottom-up mergesort, binary searching the left run for each right-run row's insertion point."""
    order = np.arange(len(group_start))
    index_in_group = order - group_start
    run_length = 1
    while run_length < group_size.max(initial=0):
        is_right = index_in_group & run_length > 0
        right_positions = np.flatnonzero(is_right)
        rank = index_in_group[right_positions] % run_length
        right_rows = order[right_positions]
        low = right_positions - rank - run_length
        high = right_positions - rank
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_after = hashed.precedes(order[middle], right_rows[active])
            low[active[is_after]] = middle[is_after] + 1
            high[active[~is_after]] = middle[~is_after]
        # A hash collision can leave insertion points out of order; the running maximum ensures no row is lost.
        from_right = np.zeros(len(order), bool)
        from_right[np.maximum.accumulate(low) + rank] = True
        order[~from_right], order[from_right] = order[~is_right], right_rows
        run_length *= 2
    return order


def _verify_sort_order(
    previous: np.ndarray, current: np.ndarray, lcp: np.ndarray
) -> bool:
    differs = previous != current
    rows = np.arange(len(previous))
    position = differs.argmax(axis=1)
    actual_lcp = np.where(differs[rows, position], position, previous.shape[1])
    return np.array_equal(lcp, actual_lcp) and bool(
        (previous[rows, position] <= current[rows, position]).all()
    )
