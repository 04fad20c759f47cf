"""Mergesort suffixes, comparing them by polynomial prefix hashes.

Barring collisions, two suffixes share their first k bytes if those prefixes have equal hashes. A
binary search over k finds their longest common prefix (LCP), and the next byte determines their
order. The result is verified against the raw bytes, and the sort is retried with another base if
hashes collided.
"""

from collections.abc import Iterable

import numpy as np

from wardloom.llm import arrays

HASH_BASES = tuple(arrays.generate_hash_multipliers(8, seed=5))


def sort_suffixes(
    suffixes: np.ndarray, group_offsets: np.ndarray, bases: Iterable[int] = HASH_BASES
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix within each group delimited by ``group_offsets``.

    Returns the suffix array and the LCP array, which holds the length of the prefix each entry
    shares with the previous one, or -1 for the first entry of a group.
    """
    non_first_rows = np.delete(np.arange(len(suffixes)), group_offsets[:-1])
    for base in bases:
        hashed = _HashedSuffixes(suffixes, base)
        order = _mergesort(hashed, group_offsets)
        previous = order[non_first_rows - 1]
        current = order[non_first_rows]
        pair_lcp = hashed.extension(previous, current)
        if _verify_order_and_lcp(suffixes[previous], suffixes[current], pair_lcp):
            lcp = np.full(len(suffixes), -1)
            lcp[non_first_rows] = pair_lcp
            return order, lcp
    raise ArithmeticError("prefix hashes collided under every base")


class _HashedSuffixes:
    def __init__(self, suffixes: np.ndarray, base: int):
        count, self.length = suffixes.shape
        # Pad rows to a power of two so that the binary search stays within its row.
        self.steps = self.length.bit_length()
        padded = np.zeros((count, 1 << self.steps), np.uint8)
        padded[:, : self.length] = suffixes
        powers = np.cumprod(np.full(1 << self.steps, base, np.uint64))
        self.data = padded.ravel()
        self.hashes = np.cumsum(padded * powers, axis=1).ravel()

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of rows."""
        position = left << self.steps
        delta = (right - left) << self.steps
        for step in reversed(range(self.steps)):
            probe = position + ((1 << step) - 1)
            position += (self.hashes[probe] == self.hashes[probe + delta]) * (1 << step)
        return np.minimum(position - (left << self.steps), self.length)

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``left`` row sorts strictly before the paired ``right`` row."""
        lcp = self.extension(left, right)
        return (
            self.data[(left << self.steps) + lcp]
            < self.data[(right << self.steps) + lcp]
        )


def _mergesort(hashed: _HashedSuffixes, group_offsets: np.ndarray) -> np.ndarray:
    """Run a bottom-up mergesort, vectorized across all groups."""
    sizes = np.diff(group_offsets)
    order = np.arange(group_offsets[-1])
    local_index = arrays.concat_ranges(0, sizes)
    group_end = np.repeat(group_offsets[1:], sizes)
    width = 1
    while width < sizes.max(initial=0):
        middle = np.arange(len(order)) - local_index % (2 * width) + width
        merge_mask = middle < group_end
        left = np.flatnonzero(merge_mask & (local_index & width == 0))
        right = np.flatnonzero(merge_mask & (local_index & width != 0))
        # Shift each entry of a left run by the number of smaller entries in the right run.
        low = middle[left]
        high = np.minimum(middle[left] + width, group_end[left])
        while len(active := np.flatnonzero(low < high)):
            probe = (low[active] + high[active]) // 2
            is_less = hashed.precedes(order[probe], order[left[active]])
            low[active[is_less]], high[active[~is_less]] = (
                probe[is_less] + 1,
                probe[~is_less],
            )
        # The running maximum keeps this a permutation even if a hash collision corrupts a search.
        targets = left + np.maximum.accumulate(low) - middle[left]
        left_values = order[left]
        right_values = order[right]
        merge_mask[targets] = False
        order[targets], order[merge_mask] = left_values, right_values
        width *= 2
    return order


def _verify_order_and_lcp(
    previous: np.ndarray, current: np.ndarray, lcp: np.ndarray
) -> bool:
    differs = previous != current
    rows = np.arange(len(lcp))
    first_diff = differs.argmax(axis=1)
    actual_lcp = np.where(differs[rows, first_diff], first_diff, previous.shape[1])
    return bool(
        np.all(actual_lcp == lcp)
        and np.all(previous[rows, first_diff] <= current[rows, first_diff])
    )
