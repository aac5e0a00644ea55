"""Hash-based suffix array construction and duplicate window detection.

Polynomial prefix hashes allow any two substrings to be tested for equality in constant time. A
binary search finds the longest common prefix (LCP) of two suffixes, and the next byte determines
their order. This O(log n) comparison drives a mergesort vectorised across all buckets of a task.
The result is verified byte by byte, and the sort is retried with a new base if a hash collision
corrupted it.
"""

from __future__ import annotations

from dataclasses import dataclass
from random import Random

import numpy as np

from addrecon.llm.arrays import (
    GROUP_BYTES,
    TextArray,
    lengths_to_offsets,
    ranges,
    find_run_starts,
    iter_chunk_ranges,
)

#: Maximum number of hash bases to try. Even a single retry is very unlikely.
MAX_ATTEMPTS = 8


class PolynomialHash:
    """Polynomial substring hashes, modulo 2**64, over a buffer of up to ``size`` bytes."""

    def __init__(self, size: int, seed: int) -> None:
        # A base congruent to 3 modulo 8 has the maximum period and best resists collisions on
        # structured text.
        base = Random(seed).getrandbits(61) << 3 | 3
        self._powers = np.full(size + 1, base, np.uint64).cumprod()
        self._to_common_power = self._powers[::-1]
        self._prefixes = np.zeros(size + 1, np.uint64)

    def load(self, data: np.ndarray) -> PolynomialHash:
        """Compute the prefix hashes of ``data``, overwriting any previously loaded hashes."""
        prefixes = self._prefixes[1 : len(data) + 1]
        np.cumsum(
            np.multiply(data, self._powers[: len(data)], out=prefixes), out=prefixes
        )
        return self

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the position-independent hash of each ``data[start:end]``."""
        return (self._prefixes[ends] - self._prefixes[starts]) * self._to_common_power[
            starts
        ]


@dataclass(frozen=True)
class Suffixes:
    """Bucketed suffixes, where suffix ``i`` is ``data[starts[i]:starts[i] + lengths[i]]``.

    Suffixes in the same bucket must be contiguous.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    buckets: np.ndarray

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-bucket suffix array and each entry's LCP length with its predecessor."""
        for seed in range(MAX_ATTEMPTS):
            hasher = PolynomialHash(len(self.data), seed).load(self.data)
            order = self._mergesort(hasher)
            successors = 1 + np.flatnonzero(self.buckets[1:] == self.buckets[:-1])
            a, b = order[successors - 1], order[successors]
            lcp = self._common_extension(hasher, a, b)
            if self._is_proven(a, b, lcp) and np.bincount(order).max() == 1:
                lcp_array = np.zeros(len(order), np.int64)
                lcp_array[successors] = lcp
                return order, lcp_array
        raise ArithmeticError(
            f"hash collisions spoiled {MAX_ATTEMPTS} suffix sorts in a row"
        )

    def _mergesort(self, hasher: PolynomialHash) -> np.ndarray:
        """Run a bottom-up mergesort, placing each entry of a right run by binary search."""
        bucket_starts = find_run_starts(self.buckets)
        bucket_sizes = np.diff(bucket_starts, append=len(self.buckets))
        order = np.arange(len(self.buckets))
        bucket_pos = order - np.repeat(bucket_starts, bucket_sizes)
        width = 1
        while width < bucket_sizes.max():
            is_right = (bucket_pos & width) > 0
            right = np.flatnonzero(is_right)
            run_pos = bucket_pos[right] % width
            low = right - run_pos - width
            high = right - run_pos
            while len(active := np.flatnonzero(low < high)):
                mid = (low[active] + high[active]) // 2
                a, b = order[mid], order[right[active]]
                lcp = self._common_extension(hasher, a, b)
                sorts_after = self._byte(a, lcp) <= self._byte(b, lcp)
                low[active[sorts_after]] = mid[sorts_after] + 1
                high[active[~sorts_after]] = mid[~sorts_after]
            merged = np.zeros_like(order)
            is_free = np.ones(len(order), bool)
            merged[low + run_pos], is_free[low + run_pos] = order[right], False
            merged[np.flatnonzero(is_free)[: len(order) - len(right)]] = order[
                ~is_right
            ]
            order, width = merged, 2 * width
        return order

    def _common_extension(
        self, hasher: PolynomialHash, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length of each suffix pair, found by binary search over the hashes."""
        start_a, start_b = self.starts[a], self.starts[b]
        max_lcp = np.minimum(self.lengths[a], self.lengths[b])
        lcp = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            hash_a, hash_b = (
                hasher.between(start, start + candidate) for start in (start_a, start_b)
            )
            lcp = np.where(hash_a == hash_b, candidate, lcp)
        return lcp

    def _byte(self, suffixes: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the byte at ``position`` in each suffix, or -1 if it is past the end."""
        values = self.data.take(self.starts[suffixes] + position, mode="clip").astype(
            np.int16
        )
        return np.where(position < self.lengths[suffixes], values, -1)

    def _is_proven(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Verify against the raw bytes that each ``lcp`` is exact and ``a`` sorts before ``b``."""
        next_a = self._byte(a, lcp)
        next_b = self._byte(b, lcp)
        return bool(((next_a < next_b) | (next_a < 0)).all()) and all(
            np.array_equal(
                self.data[ranges(self.starts[a[start:end]], lcp[start:end])],
                self.data[ranges(self.starts[b[start:end]], lcp[start:end])],
            )
            for start, end in iter_chunk_ranges(lengths_to_offsets(lcp), GROUP_BYTES)
        )


def find_repeated_windows(
    segments: TextArray, left_lengths: np.ndarray, buckets: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask, by segment and start offset, of windows that also occur in another segment.

    The anchor of segment ``i`` is at byte offset ``left_lengths[i]``. Every window in a segment
    covers its anchor, and equal windows have the same relative anchor offset and the same bucket.
    Two windows are therefore equal if both the suffixes starting at their anchors and the reversed
    prefixes ending there have a long enough LCP. Each condition corresponds to a contiguous run in
    the forward or backward suffix array.
    """
    anchors = segments.offsets[:-1] + left_lengths
    size = len(segments.data)
    right_lengths = segments.lengths - left_lengths
    forward_order, forward_lcp = Suffixes(
        segments.data, anchors, right_lengths, buckets
    ).sort()
    backward_order, backward_lcp = Suffixes(
        segments.data[::-1].copy(), size - anchors, left_lengths, buckets
    ).sort()
    forward_rank = np.argsort(forward_order)
    backward_rank = np.argsort(backward_order)
    is_repeated = np.zeros((len(segments), left_lengths.max() + 1), bool)
    for offset in range(left_lengths.max() + 1):
        candidates = np.flatnonzero(
            (left_lengths >= offset) & (right_lengths >= window - offset)
        )
        forward_run = np.cumsum(forward_lcp < window - offset)[forward_rank[candidates]]
        backward_run = np.cumsum(backward_lcp < offset)[backward_rank[candidates]]
        run_keys = forward_run << 32 | backward_run
        _, inverse, counts = np.unique(
            run_keys, return_inverse=True, return_counts=True
        )
        duplicates = candidates[counts[inverse] > 1]
        is_repeated[duplicates, left_lengths[duplicates] - offset] = True
    return is_repeated
