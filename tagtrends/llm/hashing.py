"""Hashes of words and of runs of symbols, computed for a whole text at once.

A run of symbols s_i ... s_{j-1} hashes to the sum of s_t * B^(t-i) modulo 2^64. With prefix sums of
s_t * B^t each run then costs one subtraction and one product, whatever its length.
"""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_INVERSE = pow(BASE, -1, 1 << 64)
#: Random values for the 256 bytes, so that runs of similar bytes hash far apart.
BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
#: Bytes with A-Z in lower case.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


@cache
def _powers(factor: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(size - 1, factor, np.uint64))))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread all bits of a hash over all others (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Runs:
    """Hashes of runs of ``symbols`` (unsigned 64-bit)."""

    def __init__(self, symbols: np.ndarray):
        size = 1 << max(16, len(symbols).bit_length())
        self.inverse = _powers(_INVERSE, size)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _powers(BASE, size)[: len(symbols)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` symbols."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n]) if n > 0 else np.zeros(0, np.uint64)


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words (runs of anything but ASCII blanks) of UTF-8 bytes."""
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~BLANK[raw]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def word_hashes(raw: bytes) -> np.ndarray:
    symbols = np.frombuffer(raw, np.uint8)
    starts, ends = word_bounds(symbols)
    return Runs(BYTES[symbols]).hash(starts, ends) if len(starts) else np.zeros(0, np.uint64)
