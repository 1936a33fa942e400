"""Tokenize batches of texts into integer arrays, so that operators can process words with vectorized operations."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from searchlens.llm.arrays import (
    GOLDEN_RATIO,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    hash_strings,
    segment_sums,
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts, where text ``i`` has the words ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.ids]

    def respelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Return the texts with the vocabulary replaced, dropping words that map to an empty string."""
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.ids]
        return TokenizedTexts(
            vocabulary,
            self.ids[is_nonempty],
            lengths_to_offsets(segment_sums(is_nonempty, self.offsets)),
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace (space and code points 9 to 13)."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(tokens.flatten())
    offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), offsets
    ).respelled(encoded.dictionary)


def compute_shingle_sets(
    hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes for each list of word hashes, along with their offsets.

    A list shorter than ``shingle_size`` produces a single shingle, and an empty list produces none.
    """
    lengths = np.diff(offsets)
    padded_starts = offsets[:-1] + np.arange(len(lengths)) * shingle_size
    padded = np.zeros(len(hashes) + (len(lengths) + 1) * shingle_size, np.uint64)
    padded[concat_ranges(padded_starts, lengths)] = hashes
    window_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for i in range(shingle_size):
        window_hashes = (
            window_hashes * GOLDEN_RATIO + padded[i : i + len(window_hashes)]
        )

    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles = mix_hash(window_hashes[concat_ranges(padded_starts, counts)])
    shingle_offsets = lengths_to_offsets(counts)
    for start, end in zip(shingle_offsets[:-1].tolist(), shingle_offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = run_start_mask(shingles)
    is_first_occurrence[shingle_offsets[:-1][counts > 0]] = True
    return shingles[is_first_occurrence], lengths_to_offsets(
        segment_sums(is_first_occurrence, shingle_offsets)
    )
