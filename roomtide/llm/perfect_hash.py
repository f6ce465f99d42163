"""A minimal perfect hash function built on cascading bit arrays (BBHash; Limasset et al., 2017)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from roomtide.llm import arrays

_BITS_PER_KEY = 2
_MAX_LEVELS = 64

# Composite keys in columnar form: one array of 64-bit integers per key column.
Keys = Sequence[np.ndarray]


def hash_keys(keys: Keys, seed: int) -> np.ndarray:
    """Return a 64-bit hash of each key. Different seeds give independent hashes."""
    hashes = np.array([seed + 1], np.uint64) * arrays.GOLDEN_GAMMA
    for column in keys:
        hashes = arrays.mix64(hashes + column.astype(np.uint64))
    return hashes


class PerfectHash:
    """Maps n distinct keys to the indices 0 to n - 1, using about 3.3 bits per key.

    Each level hashes the remaining keys into a bit array and sets the bits of those that do not
    collide. A key's index is the rank of its bit, i.e. the number of set bits before it. A lookup
    probes 1.6 levels on average.
    """

    def __init__(self, level_sizes: np.ndarray, bit_vector: arrays.BitVector) -> None:
        self._level_sizes = level_sizes
        self._marks = bit_vector

    @classmethod
    def build(cls, keys: Keys) -> PerfectHash:
        """Build a perfect hash function for the given distinct keys."""
        levels: list[np.ndarray] = []
        while n_remaining := len(keys[0]):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys are not distinct")
            size = _BITS_PER_KEY * n_remaining + 64
            positions = _places(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = [column[~levels[-1][positions]] for column in keys]
        bit_vector = arrays.BitVector.of(np.concatenate([*levels, [False]]))
        return cls(np.array([len(level) for level in levels], "<u8"), bit_vector)

    def numbers(self, keys: Keys) -> np.ndarray:
        """Return the index of each key. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys[0]), -1)
        pending, offset = np.arange(len(indices)), 0
        for level, size in enumerate(self._level_sizes.tolist()):
            if not pending.size:
                break
            positions = offset + _places(
                [column[pending] for column in keys], level, size
            )
            is_set = self._marks.get(positions)
            indices[pending[is_set]] = self._marks.rank(positions[is_set])
            pending, offset = pending[~is_set], offset + size
        return indices

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and bit vector as little-endian 64-bit words."""
        level_count = np.array([len(self._level_sizes)], "<u8")
        return np.concatenate(
            [level_count, self._level_sizes, self._marks.blocks]
        ).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        """Deserialize the output of ``to_bytes``."""
        words = np.frombuffer(data, "<u8")
        level_sizes, blocks = np.split(words[1:], [int(words[0])])
        return cls(level_sizes, arrays.BitVector(blocks))


def _places(keys: Keys, level: int, size: int) -> np.ndarray:
    return (hash_keys(keys, level) % size).view(np.int64)
