"""Elias-Fano coding of a non-decreasing sequence, with a select structure.

Each value is split: its low bits are stored as they are, its high part in unary in a bit
vector, about two bits for each value. The position of every 256th one bit is kept, so any value
is found by reading a few bytes of the bit vector.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np

SAMPLE = 256
_HEADER = struct.Struct("<QqQQQ")  # count, first value, low bits, bytes of low bits, bytes of high bits


def encode(values: np.ndarray) -> bytes:
    """``values``: non-decreasing int64."""
    n = values.size
    if not n:
        return _HEADER.pack(0, 0, 0, 0, 0)
    first = int(values[0])
    rest = values.astype(np.uint64) - np.uint64(first % 2**64)
    low = max(0, (int(rest[-1]) // n).bit_length() - 1)
    bits = (rest[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
    lows = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
    ones = (rest >> np.uint64(low)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
    high[ones] = 1
    highs = np.packbits(high, bitorder="little")
    return b"".join((_HEADER.pack(n, first, low, lows.size, highs.size), lows.tobytes(), highs.tobytes(),
                     ones[::SAMPLE].astype("<u8").tobytes()))


class Sequence:
    """Reads single values or all values of an encoded sequence."""

    def __init__(self, data: bytes):
        self.n, self.first, self.low, lows, highs = _HEADER.unpack_from(data)
        self.lows = np.frombuffer(data, np.uint8, lows, _HEADER.size)
        self.highs = np.frombuffer(data, np.uint8, highs, _HEADER.size + lows)
        self.samples = np.frombuffer(data, "<u8", -(-self.n // SAMPLE), _HEADER.size + lows + highs)

    def __len__(self) -> int:
        return self.n

    def select(self, i: int) -> int:
        """The ``i``-th value."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        start, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = start // 8
        bits = np.unpackbits(self.highs[byte : byte + 1], bitorder="little")
        bits[: start % 8] = 0
        while (ones := int(bits.sum())) <= left:
            left -= ones
            byte += 1
            bits = np.unpackbits(self.highs[byte : byte + 1], bitorder="little")
        high = byte * 8 + int(np.flatnonzero(bits)[left]) - i
        at = i * self.low
        span = int.from_bytes(self.lows[at // 8 : (at + self.low + 7) // 8].tobytes(), "little")
        return self.first + (high << self.low | span >> at % 8 & (1 << self.low) - 1)

    def __iter__(self) -> Iterator[int]:
        """The values in order, found by the samples of the select structure, a block at a time."""
        for block, start in enumerate(self.samples.tolist()):
            first = block * SAMPLE
            n = min(SAMPLE, self.n - first)
            stop = int(self.samples[block + 1]) if block + 1 < len(self.samples) else 8 * self.highs.size
            bits = np.unpackbits(self.highs[start // 8 : -(-stop // 8)], bitorder="little")
            ones = np.flatnonzero(bits[start % 8 :])[:n] + start
            at = first * self.low // 8  # a block's low bits fill whole bytes
            lows = np.unpackbits(self.lows[at : at + SAMPLE // 8 * self.low], bitorder="little")[: n * self.low].reshape(n, self.low)
            weights = np.uint64(1) << np.arange(self.low, dtype=np.uint64)
            for high, low in zip((ones - np.arange(first, first + n)).tolist(), (lows * weights).sum(1, dtype=np.uint64).tolist(), strict=True):
                yield self.first + (high << self.low | low)

    def decode(self) -> np.ndarray:
        """All values as int64."""
        ones = np.flatnonzero(np.unpackbits(self.highs, bitorder="little"))
        values = (ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low)
        if self.low:
            bits = np.unpackbits(self.lows, bitorder="little")[: self.n * self.low].reshape(self.n, self.low)
            for k in range(self.low):
                values |= bits[:, k].astype(np.uint64) << np.uint64(k)
        return (values + np.uint64(self.first % 2**64)).astype(np.int64)
