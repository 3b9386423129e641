"""Positions on a Hilbert curve, which visits neighbouring cells of a grid one after the other."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell (row of unsigned coordinates below 2^bits) on the curve, as an unsigned number.

    From the highest bit down, each coordinate's bit tells how the curve is turned inside that half:
    a set bit mirrors the first axis, a clear one exchanges it with this axis. The turned
    coordinates in Gray code, their bits interleaved, are the place.
    """
    x = cells.T.astype(np.uint64).copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for axis in range(axes):
            mirrored = (x[axis] & bit) > 0
            swapped = np.where(mirrored, np.uint64(0), (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(mirrored, below, swapped)
            x[axis] ^= swapped
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    turn = np.zeros(x.shape[1], np.uint64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & np.uint64(1 << level), np.uint64((1 << level) - 1), np.uint64(0))
    x ^= turn
    place = np.zeros(x.shape[1], np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in range(axes):
            place = (place << np.uint64(1)) | ((x[axis] >> np.uint64(level)) & np.uint64(1))
    return place
