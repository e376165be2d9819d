"""Elias-Fano encoding of sorted integers: n values below u take about 2 + log2(u / n) bits each.

The low bits of all values are packed contiguously. The high bits are unary-encoded: value i sets bit i + high. The
position of every 256th set bit is also stored, so a lookup scans only a few words.
"""

from __future__ import annotations

import struct

import numpy as np

# Header fields: value count, low bits per value, and the lengths of the low and high bit arrays in 64-bit words.
_HEADER = struct.Struct("<IIII")
_SAMPLE_STEP = 256
_ONE = np.uint64(1)

MAX_VALUES = 2**30


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers."""
    values = np.asarray(values, np.uint64)
    count = len(values)
    if count > MAX_VALUES or np.any(values[1:] < values[:-1]):
        raise ValueError(
            f"Elias-Fano coding takes at most {MAX_VALUES} values, in ascending order"
        )
    n_low_bits = max((int(values.max(initial=0)) // max(count, 1)).bit_length() - 1, 0)
    low_bits = np.zeros((count, n_low_bits), np.uint8)
    for bit in range(n_low_bits):
        low_bits[:, bit] = (values >> bit) & _ONE
    set_bit_positions = (values >> n_low_bits).view(np.int64) + np.arange(count)
    high_bits = np.zeros(set_bit_positions.max(initial=0) + 1, np.uint8)
    high_bits[set_bit_positions] = 1
    low_words = _pack_bits(low_bits.ravel())
    high_words = _pack_bits(high_bits)
    header = _HEADER.pack(count, n_low_bits, len(low_words) // 8, len(high_words) // 8)
    return (
        header
        + low_words
        + high_words
        + set_bit_positions[::_SAMPLE_STEP].astype("<u4").tobytes()
    )


class EliasFano:
    """Random access to an Elias-Fano sequence without decoding it in full."""

    def __init__(self, buffer: bytes):
        self._count, self._low_bits, n_low_words, n_high_words = _HEADER.unpack_from(
            buffer
        )
        self._lows = np.frombuffer(buffer, "<u8", n_low_words, _HEADER.size)
        self._highs = np.frombuffer(
            buffer, "<u8", n_high_words, _HEADER.size + 8 * n_low_words
        )
        self._samples = np.frombuffer(
            buffer, "<u4", offset=_HEADER.size + 8 * (n_low_words + n_high_words)
        )

    def __len__(self) -> int:
        return self._count

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self._count)):
            raise IndexError(f"there are only {self._count} values")
        high_bits = (self._select_ones(indices) - indices).view(np.uint64)
        return high_bits << self._low_bits | self._select_lows(indices)

    def _select_ones(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each given rank (select1)."""
        samples = self._samples[ranks // _SAMPLE_STEP].astype(np.uint64)
        remaining = ranks % _SAMPLE_STEP
        word_indices = (samples // 64).view(np.int64)
        words = self._highs[word_indices] >> samples % 64 << samples % 64
        pending = np.arange(len(ranks))
        while len(
            pending := pending[np.bitwise_count(words[pending]) <= remaining[pending]]
        ):
            remaining[pending] -= np.bitwise_count(words[pending])
            word_indices[pending] += 1
            words[pending] = self._highs[word_indices[pending]]
        positions = word_indices * 64
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(words & np.uint64(2**half_width - 1))
            in_upper_half = lower_popcount <= remaining
            remaining -= lower_popcount * in_upper_half
            positions += half_width * in_upper_half
            words = np.where(in_upper_half, words >> half_width, words)
        return positions

    def _select_lows(self, indices: np.ndarray) -> np.ndarray:
        word_indices, bit_offsets = np.divmod(indices * self._low_bits, 64)
        bit_offsets = bit_offsets.view(np.uint64)
        next_word_bits = (
            self._lows[np.minimum(word_indices + 1, len(self._lows) - 1)]
            << _ONE
            << (63 - bit_offsets)
        )
        return (self._lows[word_indices] >> bit_offsets | next_word_bits) & np.uint64(
            2**self._low_bits - 1
        )


def _pack_bits(bits: np.ndarray) -> bytes:
    """Pack bits into one or more zero-padded 64-bit words."""
    packed = np.packbits(bits, bitorder="little").tobytes()
    return packed.ljust(max(8, len(packed) + -len(packed) % 8), b"\0")
