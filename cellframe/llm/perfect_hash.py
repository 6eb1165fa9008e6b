"""A minimal perfect hash function for one bucket of an index.

Implemented as a cascade of bitmaps (Limasset et al., "Fast and scalable minimal perfect hashing for
massive key sets", 2017). Each key is assigned to the first level where it has no collision, and its
slot is the rank of its bit, i.e. the number of set bits before it. This takes just over three bits
per key and fewer than two probes per lookup on average.
"""

from typing import NamedTuple, Self

import numpy as np

from cellframe.llm.batches import lengths_to_offsets, hash_uint64

BITS_PER_REMAINING_KEY = 2


class PerfectHash(NamedTuple):
    """The size of each level in bits, and the bitmaps of all levels packed into 64-bit words."""

    level_sizes: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a hash that maps the n distinct unsigned 64-bit ``keys`` to slots 0 to n - 1."""
        remaining, levels = np.unique(keys), []
        while len(remaining) or not levels:
            size = 64 * (BITS_PER_REMAINING_KEY * len(remaining) // 64 + 1)
            positions = _bit_positions(remaining, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            remaining = remaining[~levels[-1][positions]]
        words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(np.array([len(level) for level in levels], "<i8"), words)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        word_ranks = lengths_to_offsets(np.bitwise_count(self.words))
        slots = np.full(len(keys), -1)
        remaining = np.arange(len(keys))
        for level, (offset, size) in enumerate(
            zip(lengths_to_offsets(self.level_sizes), self.level_sizes)
        ):
            word, bit = np.divmod(
                offset + _bit_positions(keys[remaining], level, size), 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = (self.words[word] & mask) != 0
            rank = word_ranks[word] + np.bitwise_count(
                self.words[word] & (mask - np.uint64(1))
            )
            slots[remaining[is_set]] = rank[is_set]
            remaining = remaining[~is_set]
        return slots


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (hash_uint64(keys, level) % np.uint64(size)).astype(np.int64)
