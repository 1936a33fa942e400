"""Detect benchmark items in documents, including reformatted or lightly edited copies.

A window of roughly an item's length slides over each text, and its SimHash is looked up in an index of the items.
Window sizes follow a geometric series with two steps per doubling: each item is indexed by its first and last window of
the largest size that fits. An edit can push those fingerprints outside the Hamming radius, so the index also includes a
window from each third of the item, at least one of which is unchanged after two edits. Each hit is then aligned with
the full item and verified by the weighted Jaccard similarity of their shingles, which down-weights text shared by many
items, such as a question template.

The corpus is scanned and fingerprinted once and is never shuffled. Items are distributed in blocks of bounded size: the
first is serialized with the task, and any others are read one at a time from the shared scratch folder.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.arrays import (
    lists,
    mix_hash,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from searchlens.llm.batches import Columns, apply_text_kernel, clean_text, file_system
from searchlens.llm.corpus import ROW_KEY, select_keyed_texts
from searchlens.llm.simhash import HammingIndex, window_fingerprints
from searchlens.llm.words import compute_shingle_sets, split_words
from searchlens.operators.joins import broadcast_if_small, lookup_join
from searchlens.sources.scratch import Workspace, materialize, create_scratch_folder

log = logging.getLogger(__name__)

BLOCK_WORDS = 200_000

_WINDOW_BATCH_SIZE = 2**14
# Stored blocks are re-indexed for every slice of texts, so use larger slices when there are any.
_SLICE_BYTES = 2**21
_SLICE_BYTES_WITH_STORED_BLOCKS = 2**23
_VERIFIED_WORDS_AT_ONCE = 2**19
# Weights are summed as fixed-point integers so that similarity does not depend on shingle order.
_FULL_WEIGHT = 2**30
# Matches one character or punctuation mark of a script written without spaces, plus any combining marks.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
    r"\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}"
    r"\x{3000}-\x{303F}\x{30FB}\x{30FC}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF1F}\x{FF5F}-\x{FF9F}]\pM*"
)


class MatchRule(NamedTuple):
    """Criteria for matching a passage to an item. Items shorter than ``min_fuzzy_words`` must match word for word.

    A passage with up to ``sure_edits`` word substitutions, insertions or deletions always reaches verification,
    provided the item has at least ``min_fuzzy_words * (edits + 1)`` words. With more edits, a window must stay within
    ``hamming_radius``. Every item with at least one word is searched for; raise ``min_item_words`` to exclude short
    answers such as "yes". In scripts without spaces, such as Chinese, Japanese and Thai, each character is a word.
    """

    min_similarity: float = 0.6
    shingle_words: int = 3
    hamming_radius: int = 7
    min_item_words: int = 1
    sure_edits: int = 2
    min_fuzzy_words: int = 5


def _extract_word_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, SimHash weights and offsets, after lowercasing and stripping punctuation."""
    words = split_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )
    words = words.respelled(
        pc.utf8_lower(
            pc.replace_substring_regex(words.vocabulary, r"[^\pL\pN\pM]+", "")
        )
    )
    # Down-weight short words: they are the most frequent, and at full weight would make all fingerprints similar.
    weights = (pc.binary_length(words.vocabulary).to_numpy() // 2).clip(1, 3)
    return words.hashes(), weights[words.ids], words.offsets


def _window_sizes(n_words: np.ndarray) -> np.ndarray:
    allowed_sizes = np.unique(np.exp2(np.arange(64) / 2).astype(np.int64))
    return allowed_sizes[np.searchsorted(allowed_sizes, n_words, "right") - 1]


def _select_index_windows(n_words: np.ndarray, rule: MatchRule) -> np.ndarray:
    """Return (size, item, start word) rows for each item's first and last window and its shorter, disjoint windows."""
    items, sizes = np.arange(len(n_words)), _window_sizes(n_words)
    outer_windows = [
        np.column_stack([sizes, items, shifts])
        for shifts in (np.zeros_like(sizes), n_words - sizes)
    ]
    n_parts = (n_words // max(rule.min_fuzzy_words, 1)).clip(1, rule.sure_edits + 1)
    items = np.repeat(items, n_parts)
    sizes = _window_sizes(n_words // n_parts)[items]
    shifts = (
        concat_ranges(0, n_parts)
        * (n_words[items] - sizes)
        // (n_parts[items] - 1).clip(1)
    )
    return np.unique(
        np.vstack([*outer_windows, np.column_stack([sizes, items, shifts])]), axis=0
    )


class _WindowIndex:
    """Index of item windows of one size. Equal fingerprints, such as those of a common template, share an entry."""

    def __init__(
        self,
        fingerprints: np.ndarray,
        items: np.ndarray,
        shifts: np.ndarray,
        radius: int,
    ):
        distinct, counts = np.unique(fingerprints, return_counts=True)
        self._index = HammingIndex(distinct, radius)
        self._offsets = lengths_to_offsets(counts)
        order = np.argsort(fingerprints)
        self._items = items[order]
        self._shifts = shifts[order]

    def hits(
        self, probes: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield every (probe, item, start word in the item) within the Hamming radius, in batches of bounded size."""
        probe_indices, entries = self._index.neighbours(probes)
        hit_offsets = lengths_to_offsets(
            self._offsets[entries + 1] - self._offsets[entries]
        )
        for batch_start in range(0, hit_offsets[-1], batch_size):
            hit_indices = np.arange(
                batch_start, min(batch_start + batch_size, hit_offsets[-1])
            )
            pairs = np.searchsorted(hit_offsets, hit_indices, "right") - 1
            windows = self._offsets[entries[pairs]] + hit_indices - hit_offsets[pairs]
            yield probe_indices[pairs], self._items[windows], self._shifts[windows]


def _sliding_windows(
    hashes: np.ndarray, weights: np.ndarray, sizes: list[int]
) -> Iterator[tuple]:
    """Yield batches of windows as (start word, size, fingerprints), small enough to be processed in the CPU cache."""
    for batch_start in range(0, len(hashes) if sizes else 0, _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE + max(sizes))
        for size, fingerprints in zip(
            sizes, window_fingerprints(hashes[batch], weights[batch], sizes)
        ):
            yield batch_start, size, fingerprints[:_WINDOW_BATCH_SIZE]


class _ItemBlock:
    """A block of benchmark items with weighted shingles, indexed by window fingerprint."""

    def __init__(self, block: pa.Table, rule: MatchRule):
        hashes, weights, offsets = _extract_word_features(
            block["text"].combine_chunks()
        )
        self._ids = block["item_id"]
        self._rule = rule
        self._lengths = np.diff(offsets)
        self._thresholds = np.where(
            self._lengths < rule.min_fuzzy_words, 1, rule.min_similarity
        )
        self._indexes: dict[int, _WindowIndex] = {}
        windows = _select_index_windows(self._lengths, self._rule)
        for size in np.unique(windows[:, 0]).tolist():
            _, items, shifts = windows[windows[:, 0] == size].T
            word_indices = concat_ranges(
                offsets[items] + shifts, np.full(len(items), size)
            )
            [fingerprints] = window_fingerprints(
                hashes[word_indices], weights[word_indices], [size]
            )
            self._indexes[size] = _WindowIndex(
                fingerprints[::size], items, shifts, self._rule.hamming_radius
            )

        weighted_shingles = block["shingles"].combine_chunks()
        shingle_offsets = lengths_to_offsets(
            pc.list_value_length(weighted_shingles).to_numpy()
        )
        shingles, float_weights = (
            field.to_numpy() for field in weighted_shingles.flatten().flatten()
        )
        keys = shingles.view(np.uint64) + mix_hash(
            offsets_to_parent_indices(shingle_offsets)
        )
        weights = np.ceil(float_weights * _FULL_WEIGHT).astype(np.int64)
        order = np.argsort(keys)
        self._shingle_keys = keys[order]
        self._shingle_weights = weights[order]
        self._item_weights = segment_sums(weights, shingle_offsets)

    def _candidates(
        self, runs: Iterable[tuple], offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (text, item, start, end) rows: the word span of the batch that a fingerprint hit aligns to an item."""
        for batch_start, size, fingerprints in runs:
            if size in self._indexes:
                batch_size = 1 + _VERIFIED_WORDS_AT_ONCE // (
                    size * (self._rule.sure_edits + 1)
                )
                for windows, items, shifts in self._indexes[size].hits(
                    fingerprints, batch_size
                ):
                    text_indices = (
                        np.searchsorted(offsets, batch_start + windows, "right") - 1
                    )
                    starts = batch_start + windows - shifts
                    ends = np.minimum(
                        starts + self._lengths[items], offsets[text_indices + 1]
                    )
                    # Drop windows that cross into the next text, which would make results depend on row order.
                    in_bounds = (
                        batch_start + windows + size <= offsets[text_indices + 1]
                    )
                    yield np.column_stack(
                        [
                            text_indices,
                            items,
                            np.maximum(starts, offsets[text_indices]),
                            ends,
                        ]
                    )[in_bounds]

    def _similarities(self, hashes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return each candidate's weighted Jaccard similarity. Shingles missing from the item get the full weight."""
        _, items, starts, ends = candidates.T
        word_hashes = hashes[concat_ranges(starts, ends - starts)]
        lengths = ends - starts
        shingles, shingle_offsets = compute_shingle_sets(
            word_hashes, lengths_to_offsets(lengths), self._rule.shingle_words
        )
        keys = shingles + mix_hash(items)[offsets_to_parent_indices(shingle_offsets)]
        positions = np.searchsorted(self._shingle_keys, keys) % len(self._shingle_keys)
        is_shared = self._shingle_keys[positions] == keys
        union = self._item_weights[items] + _FULL_WEIGHT * segment_sums(
            ~is_shared, shingle_offsets
        )
        return (
            segment_sums(self._shingle_weights[positions] * is_shared, shingle_offsets)
            / union
        )

    def passages(
        self, runs: Iterable[tuple], hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, tuple]]:
        """Return the best match for each text and item pair as (text index, (item_id, similarity, start, end))."""
        best_matches: dict[tuple[int, int], tuple] = {}
        for candidates in self._candidates(runs, offsets):
            similarities = self._similarities(hashes, candidates)
            is_match = similarities >= self._thresholds[candidates[:, 1]]
            for (text_idx, item_idx, start, end), similarity in zip(
                candidates[is_match].tolist(), similarities[is_match]
            ):
                match = (
                    -similarity,
                    start - offsets[text_idx],
                    end - offsets[text_idx],
                )
                best_matches[text_idx, item_idx] = min(
                    match, best_matches.get((text_idx, item_idx), match)
                )
        return (
            (text_idx, (self._ids[item_idx].as_py(), -neg_similarity, *span))
            for (text_idx, item_idx), (neg_similarity, *span) in best_matches.items()
        )


class _Matcher:
    """Match all items against batches of texts. Serialized without indexes; a task holds at most two block indexes."""

    def __init__(
        self,
        first_items: pa.Table,
        stored_blocks: list[str],
        sizes: list[int],
        rule: MatchRule,
    ):
        self._first_items = first_items
        self._stored_blocks = stored_blocks
        self._sizes = sizes
        self._rule = rule
        self._first_block: _ItemBlock | None = None
        self.slice_bytes = (
            _SLICE_BYTES_WITH_STORED_BLOCKS if stored_blocks else _SLICE_BYTES
        )

    def _blocks(self) -> Iterator[_ItemBlock]:
        self._first_block = self._first_block or _ItemBlock(
            self._first_items, self._rule
        )
        yield self._first_block
        for fs, path in map(file_system, self._stored_blocks):
            yield _ItemBlock(
                pq.read_table(
                    path, filesystem=fs, partitioning=None, use_threads=False
                ),
                self._rule,
            )

    def __call__(self, texts: pa.Array) -> Columns:
        hashes, weights, offsets = _extract_word_features(texts)
        runs = _sliding_windows(hashes, weights, self._sizes)
        runs = list(runs) if self._stored_blocks else runs
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for block in self._blocks():
            for text_idx, passage in block.passages(runs, hashes, offsets):
                matches[text_idx].append(passage)
        return [matches]


def _compute_item_weights(
    items: DataFrame, rule: MatchRule, workspace: Workspace
) -> DataFrame:
    """Deduplicate items and add weighted shingles. A shingle found in n distinct item texts has weight 1 / sqrt(n)."""

    def compute_shingles(texts: pa.Array) -> Columns:
        hashes, _, offsets = _extract_word_features(texts)
        shingles, shingle_offsets = compute_shingle_sets(
            hashes, offsets, rule.shingle_words
        )
        return [np.diff(offsets), lists(shingles.view(np.int64), shingle_offsets)]

    items = (
        items.select("item_id", clean_text("text").alias("text"))
        .distinct()
        .withColumn("wording", F.md5("text"))
    )
    items = workspace.materialize(
        apply_text_kernel(
            items, "text", compute_shingles, "n_words BIGINT, shingles ARRAY<BIGINT>"
        )
    )
    items = items.filter(F.col("n_words") >= max(rule.min_item_words, 1))
    if n_short := items.filter(F.col("n_words") < rule.min_fuzzy_words).count():
        log.warning(
            "%d benchmark items have under %d words and may occur by chance",
            n_short,
            rule.min_fuzzy_words,
        )
    shingles = items.select(
        "wording", F.explode("shingles").alias("shingle")
    ).distinct()
    weights = shingles.groupBy("shingle").agg(
        (1 / F.sqrt(F.count("*"))).alias("weight")
    )
    weighted = lookup_join(shingles, weights, "shingle", "inner").groupBy("wording")
    weighted = weighted.agg(
        F.array_sort(F.collect_list(F.struct("shingle", "weight"))).alias("shingles")
    )
    return workspace.materialize(
        lookup_join(items.drop("shingles"), weighted, "wording", "inner")
    )


def _stored_blocks(items: DataFrame) -> list[str]:
    """Write items to shared scratch storage, partitioned by ``block``, and return the partition paths."""
    folder = create_scratch_folder(items.sparkSession) / "items"
    items.repartition("block").write.partitionBy("block").parquet(str(folder))
    return [
        f"{folder.qualified()}/{name}"
        for name in folder.child_names()
        if name.startswith("block=")
    ]


def _build_matcher(items: DataFrame, rule: MatchRule, block_words: int) -> _Matcher:
    """Weight the items and hash-partition them into blocks of about ``block_words`` words. Collect only the first."""
    with Workspace(items.sparkSession) as workspace:
        items, is_first_block = (
            _compute_item_weights(items, rule, workspace),
            F.col("block") == 0,
        )
        n_words, lengths = items.agg(F.sum("n_words"), F.collect_set("n_words")).first()
        sizes = np.unique(
            _select_index_windows(np.array(lengths, np.int64), rule)[:, 0]
        ).tolist()
        n_blocks = math.ceil((n_words or 1) / block_words)
        items = items.withColumn(
            "block", F.pmod(F.xxhash64("item_id", "wording"), F.lit(n_blocks))
        )
        block_paths = (
            _stored_blocks(items.filter(~is_first_block)) if n_blocks > 1 else []
        )
        return _Matcher(
            items.filter(is_first_block).toArrow(), block_paths, sizes, rule
        )


def _with_matches(
    docs: DataFrame,
    items: DataFrame,
    rule: MatchRule,
    block_words: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, an array with the best-matching passage for each item found in the text."""
    matcher = _build_matcher(items, rule, block_words)
    fields = f"item_id: {dict(items.dtypes)['item_id']}, similarity: DOUBLE, start_word: BIGINT, end_word: BIGINT"
    return apply_text_kernel(
        docs,
        "text",
        matcher,
        f"{output_col} ARRAY<STRUCT<{fields}>>",
        max_bytes=matcher.slice_bytes,
    )


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    rule: MatchRule = MatchRule(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return the best-matching passage for each (doc_id, text) document and each (item_id, text) item found in it.

    The output columns are ``doc_id, text_hash, item_id, similarity, start_word, end_word``. Word offsets are zero-based
    with an exclusive end, and ties go to the earliest passage. Texts are searched in full; null or empty documents and
    items never match. Items are deduplicated but documents are not, ids may be null, and other columns are ignored.
    Empty input produces no rows. See ``MatchRule`` for tokenization; ``block_words`` does not affect the result.
    """
    return _with_matches(
        select_keyed_texts(docs), items, rule, block_words, "found"
    ).select(*ROW_KEY, F.inline("found"))


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and the best match's ``similarity`` and ``item_id`` for each document.

    Ties go to the smallest item id. A clean document has ``n_items`` 0, ``similarity`` 0 and a null ``item_id``. If
    ``items`` is empty, every document is clean.
    """
    best_item_id = F.min(F.struct((-F.col("similarity")).alias("loss"), "item_id"))[
        "item_id"
    ]
    matches = (
        materialize(find_benchmark_passages(docs, items, rule))
        .distinct()
        .groupBy(*ROW_KEY)
    )
    matches = matches.agg(
        F.count("*").alias("n_items"),
        F.max("similarity").alias("similarity"),
        best_item_id.alias("item_id"),
    )
    joined = lookup_join(
        select_keyed_texts(docs).drop("text"),
        broadcast_if_small(materialize(matches)),
        ROW_KEY,
    )
    joined = joined.fillna(0, ["n_items", "similarity"])
    return joined.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "similarity",
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: MatchRule = MatchRule(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return the rows for which ``find_benchmark_passages`` finds no match, with all their columns.

    This is a map-side filter, regardless of how many rows are dropped. Materialize the result if it is reused.
    """
    matches_col = f"found_{uuid.uuid4().hex}"
    return (
        _with_matches(docs, items, rule, block_words, matches_col)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )
