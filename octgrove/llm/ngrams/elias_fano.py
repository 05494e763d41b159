"""Compact integer sequences that support vectorized random access without decompression."""

from collections.abc import Iterator

import numpy as np

_ONE = np.uint64(1)


class PackedInts:
    """Fixed-width integers bit-packed into 64-bit words, with the width in a header word."""

    def __init__(self, sections: Iterator[np.ndarray]):
        words = next(sections)
        self.width, self._words = int(words[0]), words[1:]

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> list[np.ndarray]:
        """Pack the low ``width`` bits of each value. The default width fits the largest value."""
        width = int(values.max(initial=0)).bit_length() if width is None else width
        as_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(as_bytes, axis=1, count=width, bitorder="little")
        return [np.insert(_pack_bits(bits.ravel()), 0, width)]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self.width
        word_index = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        combined = self._words[word_index] >> shift | (
            self._words[word_index + 1] << _ONE
        ) << (63 - shift)
        return combined.view(np.int64) & (2**self.width - 1)


class EliasFano:
    """A non-decreasing sequence with bit-packed low bits and unary-coded high bits.

    In the unary bit vector, a zero starts each bucket of equal high bits and a one marks each value.
    """

    def __init__(self, sections: Iterator[np.ndarray]):
        self._low = PackedInts(sections)
        self._high = next(sections)
        self._ones_before = np.insert(
            np.cumsum(np.bitwise_count(self._high), dtype=np.int64), 0, 0
        )
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        low_width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        one_positions = (values >> low_width) + np.arange(len(values)) + 1
        unary = np.zeros(one_positions[-1] + 1, np.uint8)
        unary[one_positions] = 1
        return [*PackedInts.encode(values, low_width), _pack_bits(unary)]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, ones=True) - indices - 1
        ) << self._low.width | self._low[indices]

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the length if there is none."""
        bucket = np.minimum(targets >> self._low.width, self._zeros_before[-1] - 2)
        left, right = (
            self._select(rank, ones=False) - rank for rank in (bucket, bucket + 1)
        )
        target_low_bits = targets & (2**self._low.width - 1)
        active = np.flatnonzero(left < right)
        while len(active):
            start, end = left[active], right[active]
            middle = (start + end) >> 1
            is_below = self._low[middle] < target_low_bits[active]
            left[active] = start = np.where(is_below, middle + 1, start)
            right[active] = end = np.where(is_below, end, middle)
            active = active[start < end]
        return left

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the one (or zero) with each rank in the unary bit vector."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_index = np.searchsorted(prefix_counts, ranks, side="right") - 1
        word = self._high[word_index] if ones else ~self._high[word_index]
        remaining = (ranks - prefix_counts[word_index]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for width in (32, 16, 8, 4, 2, 1):
            popcount = np.bitwise_count((word >> bit_offset) & np.uint64(2**width - 1))
            in_upper_half = (remaining >= popcount).view(np.uint8)
            remaining -= popcount * in_upper_half
            bit_offset += width * in_upper_half
        return word_index * 64 + bit_offset


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, padded with zero words so that reading past the end is safe."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8 + 16)).view("<u8")
