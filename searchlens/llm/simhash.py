"""Sliding-window SimHash fingerprints (Charikar, 2002) and exact search within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from searchlens.llm.arrays import lengths_to_offsets, concat_ranges

_NUM_BLOCKS = 4
_BLOCK_VALUES = 2**16


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield the fingerprints of all windows of each size. Each bit is a weighted majority vote over the window's hashes."""
    counter_dtype = np.min_scalar_type(int(weights.max(initial=0)) * max(window_sizes))
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    # Pack several prefix sums into each machine word. Carries between them cancel when subtracting to get a window sum.
    packed = (bits * weights.astype(counter_dtype)[:, None]).view(np.uint64)
    bit_sums = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
    np.cumsum(packed, axis=0, out=bit_sums[1:])
    weight_sums = lengths_to_offsets(weights)
    for size in window_sizes:
        thresholds = ((weight_sums[size:] - weight_sums[:-size]) // 2).astype(
            counter_dtype
        )
        yield np.packbits(
            (bit_sums[size:] - bit_sums[:-size]).view(counter_dtype)
            > thresholds[:, None]
        ).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over the four 16-bit blocks of 64-bit fingerprints.

    Two fingerprints within ``radius`` of each other differ by at most ``radius // 4`` bits in at least one block. Each
    block is indexed under every value within that distance of it, so four lookups find every neighbour.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _NUM_BLOCKS
        ).astype(np.uint16)
        self._tables = []
        for block in fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T:
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append((counts > 0, lengths_to_offsets(counts), entries))

    def neighbours(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all distinct pairs within the Hamming radius."""
        pair_keys = []
        for block, (is_occupied, offsets, entries) in zip(
            queries.view(np.uint16).reshape(-1, _NUM_BLOCKS).T, self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(block))
            keys = block[hits].astype(np.int64)
            counts = offsets[keys + 1] - offsets[keys]
            query_indices = np.repeat(hits, counts)
            candidate_indices = entries[concat_ranges(offsets[keys], counts)]
            within_radius = (
                np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints[candidate_indices]
                )
                <= self._radius
            )
            pair_keys.append(
                query_indices[within_radius] * len(self._fingerprints)
                + candidate_indices[within_radius]
            )
        return np.divmod(np.unique(np.concatenate(pair_keys)), len(self._fingerprints))
