"""Elias-Fano encoding of sorted integers, with vectorized lookups."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class EliasFano(NamedTuple):
    """Stores n non-decreasing integers up to u < 2**56 in about 2 + log2(u / n) bits each.

    The low bits of all values are bit-packed. The high bits are unary-coded: a zero starts the
    bucket for each possible high part, followed by a one for each value in that bucket. ``ones``
    and ``zeros`` hold the cumulative bit counts before each word of ``high``. All fields are
    arrays so that they can be views of a memory-mapped file.
    """

    low_bits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        count = len(values)
        max_value = int(values[-1]) if len(values) else 0
        width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        lows = (values & ((1 << width) - 1)).astype(np.uint64)
        word_idx, shift = np.divmod(np.arange(count) * width, 64)
        shift = shift.astype(np.uint64)
        low = np.zeros(count * width // 64 + 2, np.uint64)
        np.add.at(low, word_idx, lows << shift)
        np.add.at(low, word_idx + 1, (lows >> 1) >> (63 - shift))

        unary = np.zeros((count + (max_value >> width) + 2) // 64 * 64 + 64, bool)
        unary[(values >> width) + np.arange(1, count + 1)] = True
        high = np.packbits(unary, bitorder="little").view(np.uint64)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
        zeros = 64 * np.arange(len(ones)) - ones
        return cls(
            np.array([width]), low, high, ones.astype(np.int32), zeros.astype(np.int32)
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        highs = self._select(indices, True) - indices - 1
        return highs << int(self.low_bits[0]) | self._lows(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        width = int(self.low_bits[0])
        highs = np.minimum(targets >> width, self.zeros[-1] - 2)
        lows = targets & ((1 << width) - 1)
        left = self._select(highs, False) - highs
        bucket_end = self._select(highs + 1, False) - highs - 1
        right = bucket_end.copy()
        active = np.flatnonzero(left < bucket_end)
        while len(active):
            mid = (left[active] + right[active]) >> 1
            is_below = self._lows(mid) < lows[active]
            left[active[is_below]] = mid[is_below] + 1
            right[active[~is_below]] = mid[~is_below]
            active = active[left[active] < right[active]]
        return left, (left < bucket_end) & (self._lows(left) == lows)

    def _lows(self, indices: np.ndarray) -> np.ndarray:
        width = int(self.low_bits[0])
        unaligned_words = np.ndarray(self.low.nbytes - 7, "<i8", self.low, strides=1)
        bit_offset = indices * width
        return (unaligned_words[bit_offset >> 3] >> (bit_offset & 7)) & (
            (1 << width) - 1
        )

    def _select(self, ranks: np.ndarray, bit: bool) -> np.ndarray:
        """Return the position in ``high`` of the occurrence of ``bit`` with each 0-based rank."""
        prefix_counts = self.ones if bit else self.zeros
        ranks = ranks.astype(np.int32)
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        remaining = (ranks - prefix_counts[word_idx]).astype(np.uint8)
        bits = self.high[word_idx] if bit else ~self.high[word_idx]
        offset = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(bits & np.uint64((1 << half_width) - 1))
            in_upper_half = remaining >= lower_count
            shift = in_upper_half * np.uint8(half_width)
            remaining -= in_upper_half * lower_count
            bits >>= shift
            offset += shift
        return 64 * word_idx + offset
