"""Elias-Fano coding of ascending integers with constant-time selection.

Each value is split: its low bits are stored as they are, its high part in
unary in one bit vector. A sample of the positions of set bits lets
``select`` read a single value without decoding the rest. The space is about
``2 + log2(universe / n)`` bits a value.

Layout, little-endian: count and universe (unsigned 64 bits each), low-bit
width (8 bits), samples (unsigned 32 bits each), low bits, high bits.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QQB")
SAMPLE = 256  # values between two sampled positions


def _low_width(count: int, universe: int) -> int:
    return max(0, (universe // max(count, 1)).bit_length() - 1)


def encode(values: np.ndarray, universe: int) -> bytes:
    """Code ascending ``values``, none above ``universe`` (below 2**32)."""
    values = np.asarray(values, np.int64)
    width = _low_width(len(values), universe)
    low = (values[:, None] >> np.arange(width)) & 1
    at = (values >> width) + np.arange(len(values))
    high = np.zeros(len(values) + (universe >> width) + 1, np.uint8)
    high[at] = 1
    return b"".join([HEADER.pack(len(values), universe, width), at[::SAMPLE].astype("<u4").tobytes(),
                     np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                     np.packbits(high, bitorder="little").tobytes()])


class EliasFano:
    """Reader of one coded sequence."""

    def __init__(self, coded: bytes):
        self.count, self.universe, self.width = HEADER.unpack_from(coded)
        at = HEADER.size
        n_samples = -(-self.count // SAMPLE)
        self.samples = np.frombuffer(coded, "<u4", n_samples, at)
        at += 4 * n_samples
        low_bytes = -(-self.count * self.width // 8)
        self.low = np.frombuffer(coded, np.uint8, low_bytes, at)
        self.high = np.frombuffer(coded, np.uint8, offset=at + low_bytes)

    def _low_part(self, i: int) -> int:
        first = i * self.width
        chunk = int.from_bytes(self.low[first // 8:(first + self.width + 7) // 8].tobytes(), "little")
        return (chunk >> first % 8) & ((1 << self.width) - 1)

    def select(self, i: int) -> int:
        """Value ``i``, from the nearest sampled position before it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte, skip = divmod(at, 8)
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + SAMPLE], bitorder="little")[skip:])
            if left < len(ones):
                return (byte * 8 + skip + int(ones[left]) - i << self.width) | self._low_part(i)
            left -= len(ones)
            byte, skip = byte + SAMPLE, 0

    def values(self) -> np.ndarray:
        """The whole sequence."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        bits = np.unpackbits(self.low, count=self.count * self.width, bitorder="little")
        low = bits.reshape(self.count, self.width).astype(np.int64) @ (1 << np.arange(self.width))
        return (high << self.width) | low
