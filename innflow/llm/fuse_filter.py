"""Static binary-fuse filters: about nine bits per key for set membership.

A key is stored as the XOR of three one-byte cells, one in each of three
neighbouring segments.  Every key of the set is found; another key is found by
chance once in 256.  Construction peels, round by round, the keys that are
alone in some cell, then fills cells in the reverse order.
"""

from __future__ import annotations

import math

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys.astype(np.uint64) + np.uint64((seed * int(MIX) + 1) & (2**64 - 1))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


def _cells(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three cells of each mixed key, one row per cell."""
    span = np.uint64(segment * segments)
    first = ((h >> np.uint64(32)) * span) >> np.uint64(32)
    inner = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & inner)
    third = (first + np.uint64(2 * segment)) ^ (h & inner)
    return np.stack([first, second, third]).astype(np.int64)


def _marks(h: np.ndarray) -> np.ndarray:
    return ((h ^ (h >> np.uint64(29))) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, int, bytes]:
    """Filter of 64-bit keys as ``(seed, segment length, cells)``; repeats are dropped."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)) + 8
    segments = max(1, math.ceil(room / segment) - 2)
    seed = 0
    while True:
        h = _mixed(keys, seed)
        cells = _cells(h, segment, segments)
        order = _peel(cells, segment * (segments + 2))
        if order is not None:
            break
        seed += 1
        if seed % 20 == 0:      # very small sets may need more room
            segments += 1
    table = np.zeros(segment * (segments + 2), np.uint8)
    marks = _marks(h)
    for alone, at in reversed(order):
        a, b, c = cells[:, alone]
        table[at] = 0
        table[at] = marks[alone] ^ table[a] ^ table[b] ^ table[c]
    return seed, segment, table.tobytes()


def _peel(cells: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys alone in a cell, that cell), or None if keys are left over."""
    count = np.bincount(cells.ravel(), minlength=size)
    owner = np.zeros(size, np.int64)      # XOR of the keys in a cell: the key itself if alone
    for row in cells:
        np.bitwise_xor.at(owner, row, np.arange(cells.shape[1]))
    left, rounds = cells.shape[1], []
    look = np.flatnonzero(count == 1)
    while len(look):
        alone, first = np.unique(owner[look], return_index=True)
        rounds.append((alone, look[first]))
        left -= len(alone)
        touched = cells[:, alone]
        for row in touched:
            np.subtract.at(count, row, 1)
            np.bitwise_xor.at(owner, row, alone)
        look = np.unique(touched)
        look = look[count[look] == 1]
    return None if left else rounds


def contains(built: tuple[int, int, bytes], keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be in the filter's set; members always are."""
    seed, segment, data = built
    table = np.frombuffer(data, np.uint8)
    h = _mixed(keys, seed)
    a, b, c = _cells(h, segment, len(table) // segment - 2)
    return _marks(h) == table[a] ^ table[b] ^ table[c]
