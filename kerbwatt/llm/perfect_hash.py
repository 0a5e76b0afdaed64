"""A minimal perfect hash that maps n distinct keys to slots 0 to n - 1, at about four bits per key.

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into a smaller array at the next level. A key's slot is the rank of its bit, that is, the
number of set bits before it (Limasset et al., "Fast and scalable minimal perfect hashing for
massive key sets", 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from kerbwatt.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, mix64

_BITS_PER_KEY = 2


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * GOLDEN_GAMMA % 2**64)
    return (mix64(keys.astype(np.uint64) + seed) % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """A hash stored as level ``sizes``, concatenated level ``bits`` and ``keys`` in slot order."""

    sizes: np.ndarray
    bits: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash of integer keys, ignoring their order and any duplicates."""
        keys = pending = np.unique(keys)
        levels = []
        while len(pending):
            size = -(-len(pending) * _BITS_PER_KEY // 64) * 64
            positions = _places(pending, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            pending = pending[~levels[-1][positions]]
        flags = np.concatenate([np.zeros(0, bool), *levels])
        bits = np.packbits(flags, bitorder="little").view("<u8")
        result = cls(
            np.array([len(level) for level in levels], np.int64),
            bits,
            np.empty_like(keys),
        )
        result.keys[result._unverified(keys)] = keys
        return result

    def __len__(self) -> int:
        return len(self.keys)

    @cached_property
    def _ranks(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.bits))

    def _unverified(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.sizes.tolist()):
            positions = offset + _places(keys[pending], level, size)
            word = self.bits[positions >> 6]
            bit = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = word & bit != 0
            ranks = self._ranks[positions >> 6] + np.bitwise_count(
                word & (bit - np.uint64(1))
            )
            slots[pending[is_set]] = ranks[is_set]
            pending, offset = pending[~is_set], offset + size
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, verified against the stored key, or -1 for unknown keys."""
        slots = self._unverified(keys)
        return np.where(self.keys[slots] == keys, slots, -1) if len(self) else slots
