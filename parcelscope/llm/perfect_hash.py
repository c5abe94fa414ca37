"""Minimal perfect hashing of 128-bit keys in about five bits per key (Limasset et al., SEA 2017).

Each level hashes the remaining keys into a bit array. Keys without collisions set their bit, and
colliding keys move to the next level. A key's slot is its rank: the number of preceding set bits.
"""

import numpy as np

from parcelscope.llm.batches import lengths_to_offsets, mix64

_BITS_PER_KEY = 2


def _hash_positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (mix64(mix64(high + np.uint64(level)) ^ low) % np.uint64(size)).astype(
        np.int64
    )


def build_perfect_hash(high: np.ndarray, low: np.ndarray) -> dict[str, np.ndarray]:
    """Build a table mapping n distinct keys, given as uint64 halves, to slots 0 to n - 1."""
    levels = []
    while len(high):
        size = 64 * (_BITS_PER_KEY * len(high) // 64 + 1)
        positions = _hash_positions(high, low, len(levels), size)
        levels.append(np.bincount(positions, minlength=size) == 1)
        collided = ~levels[-1][positions]
        high, low = high[collided], low[collided]
    bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
    return {
        "bits": bits,
        "ranks": lengths_to_offsets(np.bitwise_count(bits)).astype(np.uint32),
        "level_sizes": np.array([len(level) for level in levels]),
    }


def find_slots(
    table: dict[str, np.ndarray], high: np.ndarray, low: np.ndarray
) -> np.ndarray:
    """Look up the slot of each key. Keys not in the table return an arbitrary slot or -1."""
    slots = np.full(len(high), -1)
    pending, level_start = np.arange(len(high)), 0
    for level, size in enumerate(table["level_sizes"].tolist()):
        word, bit = np.divmod(
            level_start + _hash_positions(high[pending], low[pending], level, size), 64
        )
        bit_mask = np.uint64(1) << bit.astype(np.uint64)
        bits = table["bits"][word]
        rank = table["ranks"][word] + np.bitwise_count(bits & (bit_mask - np.uint64(1)))
        is_set = (bits & bit_mask) != 0
        slots[pending[is_set]] = rank[is_set]
        pending = pending[~is_set]
        level_start = level_start + size
    return slots
