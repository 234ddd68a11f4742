"""A minimal perfect hash function over 128-bit key digests, using under four bits per key.

Follows Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for massive
key sets" (SEA 2017). At each level, keys without a collision set their bit and colliding keys move
to the next level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

import numpy as np

from boletim.llm.texts import lengths_to_offsets, splitmix64_finalize

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


class PerfectHash:
    """Maps each of the n digests it was built from to a unique slot in [0, n). Each digest is a row of two uint64 values."""

    def __init__(self, level_bits: np.ndarray, words: np.ndarray):
        self.level_bits = level_bits
        self.words = words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, digests: np.ndarray) -> "PerfectHash":
        levels = []
        while len(digests):
            if len(levels) == _MAX_LEVELS:
                raise ValueError(
                    "The keys of a perfect hash function must be distinct."
                )
            n_bits = -(-len(digests) * _BITS_PER_KEY // 64) * 64
            positions = _bit_positions(digests, len(levels), n_bits)
            levels.append(np.bincount(positions, minlength=n_bits) == 1)
            digests = digests[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(
            np.array([len(level) for level in levels], np.int64), bits.view("<u8")
        )

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Look up each digest's slot, in under two probes on average. An unknown digest gets -1 or another key's slot."""
        slots = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        for level, (start, n_bits) in enumerate(
            zip(lengths_to_offsets(self.level_bits), self.level_bits)
        ):
            word_idx, bit_idx = np.divmod(
                start + _bit_positions(digests[pending], level, n_bits), 64
            )
            mask = np.uint64(1) << bit_idx.astype(np.uint64)
            found = self.words[word_idx] & mask != 0
            ranks = self._set_before[word_idx] + np.bitwise_count(
                self.words[word_idx] & (mask - np.uint64(1))
            )
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
            if not len(pending):
                break
        return slots


def _bit_positions(digests: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        splitmix64_finalize(
            splitmix64_finalize(digests[:, 0] + np.uint64(level)) ^ digests[:, 1]
        )
        % np.uint64(n_bits)
    ).astype(np.int64)
