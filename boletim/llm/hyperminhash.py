"""Compute shingle sets and HyperMinHash sketches for one batch of texts at a time.

Follows Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017). The top bits of a shingle's
hash select a bucket. For the minimum hash in each bucket, a 16-bit register stores the number of
leading zeros and the ten bits after the first set bit. An empty bucket has register 0.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from boletim.llm.texts import (
    lengths_to_offsets,
    to_byte_buffer,
    offsets_to_segment_ids,
    splitmix64_finalize,
    split_words,
)

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10

_VALUE_BITS = 53
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles.

    A non-empty text with fewer than ``shingle_size`` words yields a single shingle of all its words.
    """
    words = split_words(texts)
    # Padding stops shingles from crossing text boundaries and completes the shingle of a short text.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], shingle_size - 1), 0)
    hashes = np.zeros(max(len(padded) - shingle_size + 1, 0), np.uint64)
    for shift in range(shingle_size):
        hashes = hashes * _STEP + padded[shift : shift + len(hashes)]
    hashes = splitmix64_finalize(hashes)
    hash_sets = []
    for index, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        offset = start + index * (shingle_size - 1)
        count = max(end - start - shingle_size + 1, min(end - start, 1))
        ordered = np.sort(hashes[offset : offset + count])
        hash_sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return hash_sets


def build_sketches(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of ``BUCKETS`` registers for each sorted set of hashes."""
    hashes = np.concatenate([np.zeros(0, np.uint64), *hash_sets])
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    register_ids = (
        offsets_to_segment_ids(
            lengths_to_offsets([len(hashes) for hashes in hash_sets])
        )
        * BUCKETS
        + buckets
    )
    is_bucket_min = np.diff(register_ids, prepend=-1) != 0
    values = (
        hashes[is_bucket_min] << np.uint64(BUCKET_BITS) >> np.uint64(64 - _VALUE_BITS)
    )
    fraction, bit_length = np.frexp((values | np.uint64(1)).astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(len(hash_sets) * BUCKETS, np.uint16)
    registers[register_ids[is_bucket_min]] = (
        _VALUE_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, BUCKETS)


def decode_registers(sketches: pa.Array) -> np.ndarray:
    return to_byte_buffer(sketches)[0].view(np.uint16).reshape(-1, BUCKETS)


def band_keys(registers: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return one LSH key per band. Two sets share a key with probability ``similarity ** rows_per_band``.

    Each empty bucket copies the first non-empty one in its own random probe sequence, as in Shrivastava,
    "Optimal Densification for Fast and Accurate Minwise Hashing" (ICML 2017). All sets must be non-empty.
    """
    probes = np.argsort(
        splitmix64_finalize(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
            BUCKETS, BUCKETS
        ),
        axis=0,
    )
    values = registers.astype(np.uint64) | np.arange(
        BUCKETS, dtype=np.uint64
    ) << np.uint64(16)
    set_ids, empty_buckets = np.nonzero(registers == 0)
    for probe in probes:
        if not len(set_ids):
            break
        found = registers[set_ids, probe[empty_buckets]] != 0
        values[set_ids[found], empty_buckets[found]] = values[
            set_ids[found], probe[empty_buckets[found]]
        ]
        set_ids = set_ids[~found]
        empty_buckets = empty_buckets[~found]
    n_bands = BUCKETS // rows_per_band
    keys = splitmix64_finalize(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = splitmix64_finalize(
            keys + values[:, row * n_bands : (row + 1) * n_bands]
        )
    return keys.view(np.int64)


def estimate_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of non-empty buckets that match, corrected for collisions.

    Different minima with the same leading-zero count share a mantissa once in ``2**MANTISSA_BITS``,
    so the buckets that match only on leading zeros give an estimate of the number of collisions.
    """
    diff_bits = left ^ right
    n_filled = np.count_nonzero(left | right, axis=-1)
    n_mismatched = np.count_nonzero(diff_bits, axis=-1)
    n_same_leading_zeros = n_mismatched - np.count_nonzero(
        diff_bits >> MANTISSA_BITS, axis=-1
    )
    return (
        n_filled - n_mismatched - n_same_leading_zeros / (2**MANTISSA_BITS - 1)
    ) / np.maximum(n_filled, 1)
