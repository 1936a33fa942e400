"""Min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013) and locality-sensitive hashing (LSH) banding.

Under a random permutation, the maxima of two sets collide with the same probability as their minima: the Jaccard
similarity. Keeping both gives an unbiased signature from half as many permutations. The two collisions are negatively
correlated, so the variance is also slightly lower than that of a MinHash signature of the same length.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np

from searchlens.llm.arrays import mix_hash


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return one signature per set: the minimum under each permutation, then the maxima. Empty sets get all zeros."""
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    elements = (shingles >> np.uint64(32)).astype(np.uint32)
    coefficients = (
        mix_hash(np.arange(2 * n_permutations))
        .astype(np.uint32)
        .reshape(n_permutations, 2)
    )
    extrema = np.empty((2, n_permutations, len(starts)), np.uint32)
    permuted = np.empty_like(elements)
    for i, (multiplier, increment) in enumerate(coefficients):
        np.multiply(elements, multiplier | np.uint32(1), out=permuted)
        permuted += increment
        np.minimum.reduceat(permuted, starts, out=extrema[0, i])
        np.maximum.reduceat(permuted, starts, out=extrema[1, i])
    signatures = np.zeros((len(non_empty), 2 * n_permutations), np.uint32)
    signatures[non_empty] = extrema.reshape(2 * n_permutations, len(starts)).T
    return signatures


def min_bands_required(
    threshold: float, band_size: int, miss_probability: float
) -> int:
    """Return the smallest even band count whose false negative rate at ``threshold`` is at most ``miss_probability``."""
    if threshold == 1:
        return 2
    return 2 * math.ceil(
        math.log(miss_probability) / math.log1p(-(threshold**band_size)) / 2
    )


def max_band_size(threshold: float, max_bands: int, miss_probability: float) -> int:
    """Return the largest band size that needs at most ``max_bands`` bands. Larger bands yield fewer false positives."""
    return max(
        (
            n
            for n in range(1, 65)
            if min_bands_required(threshold, n, miss_probability) <= max_bands
        ),
        default=1,
    )


def compute_band_keys(
    shingles: np.ndarray, offsets: np.ndarray, n_bands: int, band_size: int
) -> np.ndarray:
    """Return one row of LSH bucket keys per set. A band holds only minima or only maxima, so its values are independent."""
    bands = compute_signatures(shingles, offsets, n_bands // 2 * band_size).reshape(
        -1, n_bands, band_size
    )
    keys = mix_hash(np.arange(n_bands))
    for i in range(band_size):
        keys = mix_hash(keys + bands[:, :, i])
    return keys


def compute_signature_bits(
    shingles: np.ndarray, offsets: np.ndarray, n_bits: int
) -> np.ndarray:
    """Return each set's signature reduced to one bit per value and packed into 64-bit words (Li and König, 2010)."""
    signatures = compute_signatures(shingles, offsets, n_bits // 2)
    return np.packbits(mix_hash(signatures).view(np.int64) < 0, axis=1).view(np.int64)


def max_differing_bits(threshold: float, n_bits: int, miss_probability: float) -> int:
    """Return the Hamming distance cutoff for signatures from ``compute_signature_bits``.

    A pair with similarity ``threshold`` exceeds the cutoff with probability at most ``miss_probability``.
    """
    mismatch_probability, pmf = (1 - threshold) / 2, np.ones(1)
    for _ in range(n_bits):
        pmf = np.convolve(pmf, [1 - mismatch_probability, mismatch_probability])
    return n_bits - sum(
        tail <= miss_probability for tail in accumulate(pmf[::-1].tolist())
    )
