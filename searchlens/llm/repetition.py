"""Quality filter for repetitive texts, based on a word-level suffix array.

Suffixes with a common prefix form an interval of the suffix array, and the deepest interval containing a suffix gives
the longest repeat starting at that position. Repeats that cannot be extended to the left are the maximal repeats. The
filter limits both the fraction of a text covered by the union of their spans and the length of the longest repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.arrays import (
    to_byte_buffer,
    lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from searchlens.llm.batches import Columns, apply_text_kernel
from searchlens.llm.words import TokenizedTexts, split_words

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
    "longest_repeat BIGINT, repeat_spans ARRAY<STRUCT<start_word: BIGINT, end_word: BIGINT>>"
)


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array of a sequence whose last symbol is unique.

    Uses prefix doubling (Larsson and Sadakane, 2007), re-sorting only the suffixes that are still tied in each round.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    rank = np.zeros(size, np.int32)
    tied = np.arange(size)
    keys = symbols
    ranks_by_level = []
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = sorted_suffixes = suffixes[tied][order]
        is_group_start = run_start_mask(keys[order])
        rank = rank.copy()
        rank[sorted_suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            rank[suffixes[tied]].astype(np.int64) * size
            + rank[suffixes[tied] + 2 ** len(ranks_by_level)]
        )
        ranks_by_level.append(rank)

    # Equal ranks at level k imply 2**k matching symbols, so each level determines one bit of the LCP length.
    lcp = np.zeros(size - 1, np.int64)
    matching_pairs = np.flatnonzero(~run_start_mask(symbols[suffixes])[1:])
    left = suffixes[matching_pairs]
    right = suffixes[matching_pairs + 1]
    for level in reversed(range(len(ranks_by_level) - 1)):
        step = (ranks_by_level[level][left] == ranks_by_level[level][right]) * 2**level
        left, right = left + step, right + step
    lcp[matching_pairs] = left - suffixes[matching_pairs]
    return suffixes, lcp


def _find_repeats(words: TokenizedTexts, min_words: int) -> Columns:
    """Return, per text, the word count covered by repeats of at least ``min_words``, the longest repeat length, and the covered spans."""
    lengths = np.diff(words.offsets)
    text_offsets = lengths_to_offsets(lengths + 1)
    text_indices = offsets_to_parent_indices(text_offsets)
    # Give each text its own alphabet and sentinel, so the batch can share one suffix array and no repeat crosses texts.
    symbols = text_indices * (len(words.vocabulary) + 1)
    symbols[concat_ranges(text_offsets[:-1], lengths)] += words.ids + 1
    suffixes, lcp = build_suffix_array(symbols)
    repeat_lengths = np.empty_like(suffixes)
    repeat_lengths[suffixes] = np.maximum(np.append(lcp, 0), np.append(0, lcp))

    starts = np.flatnonzero(
        (repeat_lengths >= min_words)
        & (repeat_lengths >= np.append(0, repeat_lengths[:-1]))
    )
    ends = starts + repeat_lengths[starts]
    is_span_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    span_offsets = np.searchsorted(starts, text_offsets)
    text_starts = text_offsets[text_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start_word", "end_word"]
    )
    return [
        segment_sums(ends - starts, span_offsets),
        np.maximum.reduceat(repeat_lengths, text_offsets[:-1]),
        lists(spans, span_offsets),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = pc.dictionary_encode(lines.flatten())
    line_ids = encoded.indices.to_numpy()
    text_indices = pc.list_parent_indices(lines).to_numpy()
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[line_ids]
    keys = np.sort((text_indices * len(encoded.dictionary) + line_ids)[is_nonblank])
    return np.bincount(
        keys[~run_start_mask(keys)] // len(encoded.dictionary), minlength=len(texts)
    )


def measure_repetition(
    docs: DataFrame, min_repeat_words: int = 5, text_col: str = "text"
) -> DataFrame:
    """Add repetition metrics for each text. Words are split on ASCII whitespace and compared exactly.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``repeat_spans``: the union of all sequences of at least ``min_repeat_words`` words that occur more than once,
      including first and overlapping occurrences, as zero-based, end-exclusive word ranges;
    - ``n_repeat_words``: the number of words in those spans;
    - ``longest_repeat``: the length in words of the longest repeated sequence.

    A null or empty text has zero counts and no spans. All rows are preserved, including duplicates, and existing columns
    with these names are overwritten. Texts are never truncated, and empty input gives empty output.
    """
    if min_repeat_words < 1:
        raise ValueError("min_repeat_words must be at least 1")
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))

    def compute_metrics(texts: pa.Array) -> Columns:
        words = split_words(texts)
        vocab_bytes, vocab_offsets = to_byte_buffer(words.vocabulary)
        per_word_counts = (
            pc.utf8_length(words.vocabulary).to_numpy(),
            segment_sums(is_symbol[vocab_bytes], vocab_offsets),
        )
        totals = [
            segment_sums(counts[words.ids], words.offsets) for counts in per_word_counts
        ]
        return [
            np.diff(words.offsets),
            *totals,
            _count_duplicate_lines(texts),
            *_find_repeats(words, min_repeat_words),
        ]

    return apply_text_kernel(
        docs, text_col, compute_metrics, _METRICS_SCHEMA, max_bytes=2**18
    )


def apply_repetition_rule(
    docs: DataFrame,
    min_words: int = 10,
    max_covered_percent: int = 20,
    max_repeat_words: int = 200,
    min_repeat_words: int = 5,
    text_col: str = "text",
) -> DataFrame:
    """Add the ``measure_repetition`` columns, ``covered_fraction`` and the boolean flag ``kept``.

    A text is kept if it has at least ``min_words`` words, repeats cover at most ``max_covered_percent`` of them, and no
    repeat is longer than ``max_repeat_words``. A null or empty text therefore fails, with a covered fraction of 0.
    """
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    within_limits = (100 * n_repeat_words <= max_covered_percent * n_words) & (
        F.col("longest_repeat") <= max_repeat_words
    )
    return measure_repetition(docs, min_repeat_words, text_col).withColumns(
        {
            "covered_fraction": n_repeat_words / F.greatest(n_words, F.lit(1)),
            "kept": (n_words >= min_words) & within_limits,
        }
    )
