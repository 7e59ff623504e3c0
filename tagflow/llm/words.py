"""Hashes of the words of a text and of runs of words, computed with numpy over whole texts.

Words are runs of bytes other than the ASCII white space characters. A hash depends
on the bytes of a word alone, so equal words, and equal runs of words, have equal
hashes in every document and task.
"""

from __future__ import annotations

import numpy as np

_BASE, _RUN_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BLOCK = 1 << 20
_IS_GAP = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_VALUE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, at least ``n`` of each."""
    if base not in _powers or _powers[base][0].size < n:
        size = 1 << max(12, int(n).bit_length())
        tables = []
        for factor in (base, pow(base, -1, 2**64)):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers[base] = tuple(tables)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where the words of ``data`` start and end."""
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = _IS_GAP[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash for each word, in order."""
    starts, ends = word_spans(data)
    out = np.empty(starts.size, dtype=np.uint64)
    values = np.frombuffer(data, dtype=np.uint8)
    first = 0
    while first < starts.size:  # blocks of whole words keep the power tables short
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK, side="right")))
        lo, hi = int(starts[first]), int(ends[last - 1])
        power, inverse = _power_tables(_BASE, hi - lo + 1)
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[values[lo:hi]] * power[: hi - lo], out=sums[1:])
        s, e = starts[first:last] - lo, ends[first:last] - lo
        out[first:last] = (sums[e] - sums[s]) * inverse[s]
        first = last
    return mix(out)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit hash for each run of ``length`` consecutive words, by its first word."""
    n = words.size - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.empty(n, dtype=np.uint64)
    block = max(_BLOCK, length)
    power, inverse = _power_tables(_RUN_BASE, min(block, n) + length)
    for first in range(0, n, block):  # blocks keep the power tables short
        some = words[first : first + block + length - 1]
        sums = np.zeros(some.size + 1, dtype=np.uint64)
        np.cumsum(some * power[: some.size], out=sums[1:])
        found = sums[length:] - sums[:-length]
        out[first : first + block] = found * inverse[: found.size]
    return mix(out)
