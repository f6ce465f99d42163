"""An FM-index over short symbol sequences, with vectorized batch queries.

The text itself is not stored. Its Burrows-Wheeler transform is bit-packed in a wavelet tree, and
backward search over it yields matching statistics (Ohlebusch et al., 2010).
"""

from __future__ import annotations

import numpy as np

from roomtide.llm import arrays


class WaveletTree:
    """A sequence stored as one bit vector per tree level, with one level per symbol bit."""

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        self._levels = []
        for shift in range((alphabet - 1).bit_length()):
            bits = (symbols >> shift) & 1 == 1
            left = symbols.compress(~bits)
            self._levels.append((arrays.BitVector.of(bits), len(left)))
            symbols = np.concatenate([left, symbols.compress(bits)])

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus the rank at each position."""
        for shift, (bits, n_zeros) in enumerate(self._levels):
            rank1 = bits.rank(positions)
            rank0 = positions - rank1
            positions = rank0 + ((symbols >> shift) & 1) * (n_zeros + rank1 - rank0)
        return positions


class MinTree:
    """A range-minimum segment tree for finding values below a threshold."""

    def __init__(self, values: np.ndarray) -> None:
        self._leaves = width = 1 << len(values).bit_length()
        self._tree = np.full(2 * width, np.iinfo(values.dtype).max, values.dtype)
        self.values = self._tree[width : width + len(values)]
        self.values[:] = values
        while width > 1:
            level = self._tree[width : 2 * width]
            self._tree[width // 2 : width] = np.minimum(level[0::2], level[1::2])
            width //= 2

    def any_below(
        self, starts: np.ndarray, ends: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return whether each half-open range contains a value below its threshold."""
        found = np.zeros(len(thresholds), bool)
        active = np.flatnonzero(starts < ends)
        left = starts[active] + self._leaves
        right = ends[active] - 1 + self._leaves
        while active.size:
            is_below = (
                np.minimum(self._tree[left], self._tree[right]) < thresholds[active]
            )
            found[active] = is_below
            left, right = (left + 1) >> 1, (right - 1) >> 1
            remaining = np.flatnonzero((left <= right) & ~is_below)
            active = active[remaining]
            left = left[remaining]
            right = right[remaining]
        return found

    def nearest_below(
        self, positions: np.ndarray, thresholds: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the index of the first value below each threshold, searching along ``step``.

        Each search includes its starting position.
        """
        nodes = positions + self._leaves
        near_side = int(step < 0)
        active = np.flatnonzero(self._tree[nodes] >= thresholds)
        while active.size:
            adjacent = nodes[active] + step
            nodes[active] = adjacent = adjacent >> (adjacent & 1 == near_side)
            active = active[self._tree[adjacent] >= thresholds[active]]
        active = np.flatnonzero(nodes < self._leaves)
        while active.size:
            near_child = 2 * nodes[active] + near_side
            nodes[active] = child = near_child + step * (
                self._tree[near_child] >= thresholds[active]
            )
            active = active[child < self._leaves]
        return nodes - self._leaves


class FmIndex:
    """An FM-index over sequences whose symbols lie in ``range(alphabet)``.

    Each symbol has a corpus position, so that a search can be restricted to earlier matches.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
        alphabet: int,
    ) -> None:
        text = np.insert(symbols + 1, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._rows = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], alphabet + 1)
        self._common = MinTree(lcp.astype(np.min_scalar_type(lcp.max() + 1)))
        self._places = MinTree(
            np.insert(positions.astype(np.int32), offsets[1:], 0)[suffix_array]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match from each symbol at an earlier corpus position.

        Backward search runs on all sequences at once. In each iteration, a sequence either extends
        its match by one symbol or shortens it from the right until more rows of the index match.
        """
        statistics = np.zeros(len(symbols), np.int32)
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        cursors = offsets[1:][non_empty] - 1
        lengths = np.zeros(len(cursors), np.int64)
        intervals = np.stack([lengths, lengths + self._rows])
        while cursors.size:
            extended = self._transform.sorted_place(
                symbols[cursors].astype(np.int64) + 1, intervals
            )
            found = self._places.any_below(*extended, positions[cursors])
            advance = found | (lengths == 0)
            lengths += 1
            failed = np.flatnonzero(~found)
            extended[:, failed], lengths[failed] = self._shortened(intervals[:, failed])
            statistics[cursors] = lengths
            cursors = cursors - advance
            active = np.flatnonzero(cursors >= starts)
            starts = starts[active]
            cursors = cursors[active]
            lengths = lengths[active]
            intervals = extended.take(active, 1)
        return statistics

    def _shortened(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each interval's parent LCP interval and the length of its common prefix."""
        lengths = self._common.values[intervals].max(axis=0)
        parents = np.zeros_like(intervals)
        parents[1] = self._rows
        non_root = np.flatnonzero(lengths)
        for side, step in enumerate((-1, 1)):
            parents[side, non_root] = self._common.nearest_below(
                intervals[side, non_root], lengths[non_root], step
            )
        return parents, lengths


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the longest common prefix (LCP) array.

    Each 0 is a unique sequence terminator that matches nothing. The LCP array is padded with a 0
    at both ends.
    """
    terminator_counts = np.cumsum(text == 0)
    rank = np.where(text == 0, terminator_counts, text + terminator_counts[-1])
    rank_levels = []
    while True:
        prefix_len = 1 << len(rank_levels)
        rank_levels.append(rank.astype(np.int32))
        sort_key = rank << 32
        sort_key[:-prefix_len] += rank[prefix_len:]
        suffix_array = np.argsort(sort_key)
        is_new_rank = arrays.run_start_mask(sort_key[suffix_array])
        if is_new_rank.all():
            break
        rank[suffix_array] = np.cumsum(is_new_rank)
    lcp = np.zeros(len(text) - 1, np.int64)
    for exponent, level in reversed(list(enumerate(rank_levels))):
        lcp += (level[suffix_array[1:] + lcp] == level[suffix_array[:-1] + lcp]) * (
            1 << exponent
        )
    return suffix_array, np.pad(lcp, 1)
