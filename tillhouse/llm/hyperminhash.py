"""Vectorised shingling and HyperMinHash sketches (Yu and Weber 2017) for batches of texts.

Each shingle hashes to one of 256 buckets. A bucket's register encodes its minimum hash in 16 bits: the number
of leading zeros, and the ten bits after the first set bit. The register of an empty bucket is 0.
"""

from __future__ import annotations

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_starts,
    mix64,
)
from tillhouse.llm.words import hash_words

_BUCKET_BITS, _MANTISSA_BITS = 8, 10
BUCKETS = 1 << _BUCKET_BITS

# Divided by the number of mantissa values, this is the register collision probability for disjoint sets of equal size.
_COLLISION_CONSTANT = 0.169919


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, and the per-text offsets.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    word_hashes, offsets = hash_words(texts)
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    rolling_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for step in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[step : step + len(rolling_hashes)]
        )
    hashes = mix64(
        rolling_hashes[
            concat_ranges(offsets[:-1] + (width - 1) * np.arange(len(counts)), counts)
        ]
    )
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    distinct_mask = run_starts(hashes, offsets)
    return hashes[distinct_mask], lengths_to_offsets(row_sums(distinct_mask, offsets))


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of HyperMinHash registers for each sorted set of hashes."""
    buckets = (hashes >> (64 - _BUCKET_BITS)).astype(np.uint8)
    min_indices = np.flatnonzero(run_starts(buckets, offsets))
    fraction, exponent = np.frexp(
        ((hashes[min_indices] << _BUCKET_BITS) >> 11 | 1).astype(np.float64)
    )
    leading_zeros = 53 - exponent
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, BUCKETS), np.uint16)
    rows = np.repeat(
        np.arange(len(registers)), np.diff(np.searchsorted(min_indices, offsets))
    )
    registers[rows, buckets[min_indices]] = (
        leading_zeros + 1
    ) << _MANTISSA_BITS | mantissa
    return registers


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, size_ratio: np.ndarray
) -> np.ndarray:
    """Estimate row-wise Jaccard similarity as the fraction of non-empty buckets that match, adjusted for collisions."""
    in_left, in_right = left != 0, right != 0
    matches = np.count_nonzero((left == right) & in_left, axis=1)
    collision_probability = (
        _COLLISION_CONSTANT
        * 4
        * size_ratio
        / (1 + size_ratio) ** 2
        / (1 << _MANTISSA_BITS)
    )
    expected_collisions = (
        np.count_nonzero(in_left & in_right, axis=1) * collision_probability
    )
    return (matches - expected_collisions) / (
        np.count_nonzero(in_left | in_right, axis=1) - expected_collisions
    )


def band_keys(registers: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return one hash per LSH band of registers. The sketches must come from non-empty sets."""
    num_bands = BUCKETS // rows_per_band
    densified = _densify(registers)
    keys = np.tile(
        mix64(np.arange(1, num_bands + 1, dtype=np.uint64)), (len(registers), 1)
    )
    for row in range(rows_per_band):
        keys = mix64(keys + densified[:, row * num_bands : (row + 1) * num_bands])
    return keys.view(np.int64)


def rows_per_band(threshold: float, miss_rate: float) -> int:
    """Return the largest band size whose false negative rate at ``threshold`` is at most ``miss_rate``."""
    band_sizes = (
        rows
        for rows in range(1, BUCKETS + 1)
        if (1 - threshold**rows) ** (BUCKETS // rows) <= miss_rate
    )
    return max(band_sizes, default=1)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its probe sequence (Shrivastava 2017).

    Without densification, all short texts would collide on their empty bands.
    """
    densified = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for source_buckets in _densification_order():
        if not len(rows):
            break
        densified[rows, buckets] = fill_values = registers[
            rows, source_buckets[buckets]
        ]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return densified


@cache
def _densification_order() -> np.ndarray:
    return (
        mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
        .reshape(BUCKETS, BUCKETS)
        .argsort(axis=0)
    )
