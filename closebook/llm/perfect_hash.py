"""A minimal perfect hash function built on cascaded bit arrays (Limasset, Rizk, Chikhi and Peterlongo, SEA 2017).

Each level hashes the remaining keys into a bit array. Collision-free keys set their bit, and colliding keys move to the
next level. A key's slot is its bit's rank (the number of set bits before it), so n keys map onto slots 0 to n - 1.
"""

from typing import NamedTuple

import numpy as np

from closebook.llm.arrays import sizes_to_bounds, mix64

# With this many bits per key, about 90% of the keys at each level are collision-free.
_BITS_PER_KEY = 8
_MAX_LEVELS = 64


class PerfectHash(NamedTuple):
    """A mapping from distinct 64-bit keys to slots. `keys` is stored in slot order so lookups can reject unknown keys.

    Each entry in `levels` holds a bitmap of 64-bit words and the number of set bits before each word.
    """

    levels: list[tuple[np.ndarray, np.ndarray]]
    keys: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash for `keys`. The result is independent of their order."""
        levels, assigned_keys = [], np.empty(0, np.int64)
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            bitmap = np.zeros(
                1 << (len(keys) * _BITS_PER_KEY // 64).bit_length(), np.uint64
            )
            bits = _bit_index(keys, len(levels), bitmap)
            order = np.argsort(bits)
            keys, bits = keys[order], bits[order]
            is_boundary = np.pad(bits[1:] != bits[:-1], 1, constant_values=True)
            is_unique = is_boundary[:-1] & is_boundary[1:]
            np.bitwise_or.at(
                bitmap,
                bits[is_unique] >> 6,
                np.uint64(1) << (bits[is_unique] & 63).view(np.uint64),
            )
            levels.append(
                (
                    bitmap,
                    len(assigned_keys) + sizes_to_bounds(np.bitwise_count(bitmap))[:-1],
                )
            )
            assigned_keys = np.concatenate([assigned_keys, keys[is_unique]])
            keys = keys[~is_unique]
        return cls(levels, assigned_keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or -1 for unknown keys."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (bitmap, ranks) in enumerate(self.levels):
            bits = _bit_index(keys[pending], level, bitmap)
            shifted_words = bitmap[bits >> 6] << (63 - (bits & 63)).view(np.uint64)
            is_set = shifted_words.view(np.int64) < 0
            slots[pending] = (
                np.where(is_set, ranks[bits >> 6] + np.bitwise_count(shifted_words), 0)
                - 1
            )
            pending = pending[~is_set]
        return (
            np.where(self.keys[slots] == keys, slots, -1) if len(self.keys) else slots
        )


def _bit_index(keys: np.ndarray, level: int, bitmap: np.ndarray) -> np.ndarray:
    return mix64(keys ^ mix64(np.array([level]))) & (64 * len(bitmap) - 1)
