"""Distributed n-gram counting: for each token in a corpus, the training-set counts of the n-grams ending at it.

The counts grow with the corpus, so they are never collected on one node, and one row per token would be several times
the corpus size. Instead, documents are packed into *blocks* of a few megabytes. Each block sends every distinct n-gram
once, as a 64-bit hash with its local count, to the *shard* that owns that hash range. The shard sums the counts and
responds with only the totals, in request order. Even the most frequent n-gram therefore costs one entry per block.

Each (block, shard) request is a single row. With very many shards this approaches one row per distinct n-gram, as in a
plain join, so rows are built and read with vectorized array operations, never one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.arrays import (
    GOLDEN_RATIO,
    to_byte_buffer,
    lists,
    mix_hash,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    hash_strings,
    segment_sums,
)
from searchlens.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    clean_text,
    build_record_batch,
    iter_slices,
)
from searchlens.llm.words import split_words
from searchlens.operators.joins import union_by_name
from searchlens.operators.skew import get_shuffle_partitions
from searchlens.sources.scratch import Workspace

# Document roles: scored only, or also included in the training counts.
SCORED, COUNTED = range(2)

_BLOCK_BYTES = 4 * 2**20
_TOKENS_PER_SHARD = 2**20
# The document start and end tokens contain whitespace, so they cannot collide with a real word.
_BOUNDARY_TOKENS = (" start", " end")


def _to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.asarray(offsets, np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _pack_hashes(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return _to_binary_array(hashes, hashes.itemsize * np.asarray(offsets))


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode lists of mostly small integers as varints: seven data bits per byte plus a continuation bit."""
    n_bytes = 1 + np.searchsorted(128 ** np.arange(1, 9), counts, "right")
    content = (np.repeat(counts, n_bytes) >> 7 * concat_ranges(0, n_bytes)).astype(
        np.uint8
    ) | 128
    byte_offsets = lengths_to_offsets(n_bytes)
    content[byte_offsets[1:] - 1] &= 127
    return _to_binary_array(content, byte_offsets[offsets])


def _unpack_hashes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = to_byte_buffer(packed)
    return content.view(np.uint64), offsets // 8


def _unpack_counts(packed: pa.Array) -> np.ndarray:
    """Decode varint-encoded lists into one flat array."""
    content, _ = to_byte_buffer(packed)
    # The last byte of a varint is the most significant, and most values fit in a single byte.
    is_last = content < 128
    counts = content[is_last].astype(np.int64)
    continuation_idx = np.flatnonzero(~is_last)
    value_idx = continuation_idx - np.arange(len(continuation_idx))
    bounds = np.append(np.flatnonzero(run_start_mask(value_idx)), len(value_idx))
    multibyte_idx = value_idx[bounds[:-1]]
    sizes = np.diff(bounds)
    counts[multibyte_idx] = counts[multibyte_idx] << 7 * sizes | segment_sums(
        (content[continuation_idx] & 127) << 7 * concat_ranges(0, sizes), bounds
    )
    return counts


def _argsort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of the hashes and a mask marking the start of each run of equal hashes."""
    # Sorting values with their index packed into the low bits is several times faster than argsort.
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    sort_indices = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[sort_indices]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        full_hash_order = np.argsort(sorted_hashes, kind="stable")
        sort_indices = sort_indices[full_hash_order]
        sorted_hashes = sorted_hashes[full_hash_order]
    return sort_indices, run_start_mask(sorted_hashes)


def _scatter_run_values(
    sort_indices: np.ndarray, run_starts: np.ndarray, values: np.ndarray | None = None
) -> np.ndarray:
    """Scatter each run's value (by default, its length) back to the original positions of its elements."""
    lengths = np.diff(np.flatnonzero(run_starts), append=len(run_starts))
    result = np.empty(len(sort_indices), np.int64)
    result[sort_indices] = np.repeat(lengths if values is None else values, lengths)
    return result


class TokenBlock:
    """A block of documents as one array of token hashes, with start and end tokens around each document."""

    def __init__(self, row: pa.RecordBatch):
        self.role = row["role"][0].as_py()
        self.doc_ids = row["doc_ids"].flatten()
        vocabulary, _ = _unpack_hashes(row["vocabulary"])
        word_ids = _unpack_counts(row["word_ids"])
        lengths = _unpack_counts(row["lengths"])
        self.offsets = lengths_to_offsets(lengths + 2)
        self._tokens = np.empty(self.offsets[-1], np.uint64)
        self._tokens[self.offsets[:-1]], self._tokens[self.offsets[1:] - 1] = (
            hash_strings(pa.array(_BOUNDARY_TOKENS))
        )
        self._tokens[concat_ranges(self.offsets[:-1] + 1, lengths)] = vocabulary[
            word_ids
        ]
        self.predicted = concat_ranges(self.offsets[:-1] + 1, lengths + 1)
        self._sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position. The start token acts as left padding."""
        hashes = self._tokens
        doc_starts = self.offsets[:-1]
        for _ in range(order - 1):
            hashes = mix_hash(np.roll(hashes, 1) * GOLDEN_RATIO + self._tokens)
            hashes[doc_starts] = self._tokens[doc_starts]
        return hashes

    def sorted_places(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        if order not in self._sorted:
            self._sorted[order] = _argsort_hashes(self.ngrams(order))
        return self._sorted[order]

    def own_counts(self, order: int) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each position."""
        sort_indices, run_starts = self.sorted_places(order)
        return _scatter_run_values(
            sort_indices,
            run_starts
            | run_start_mask(offsets_to_parent_indices(self.offsets)[sort_indices]),
        )


def _blocks(docs: DataFrame, role: Column) -> DataFrame:
    id_type = docs.select("doc_id").dtypes[0][1]
    ddl = f"role INT, n_tokens BIGINT, doc_ids ARRAY<{id_type}>, vocabulary BINARY, word_ids BINARY, lengths BINARY"
    schema = ddl_to_arrow_schema(ddl)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_role in (SCORED, COUNTED):
                rows = batch.filter(pc.equal(batch["role"], block_role))
                for row_slice in iter_slices(rows["text"], _BLOCK_BYTES):
                    words = split_words(pc.ascii_lower(rows["text"][row_slice]))
                    doc_ids = rows["doc_id"][row_slice]
                    fields = [
                        (lists, doc_ids),
                        (_pack_hashes, hash_strings(words.vocabulary)),
                        (_pack_counts, words.ids),
                        (_pack_counts, np.diff(words.offsets)),
                    ]
                    packed = [
                        pack(values, np.array([0, len(values)]))
                        for pack, values in fields
                    ]
                    yield build_record_batch(
                        [[block_role], [len(words.ids) + len(doc_ids)], *packed], schema
                    )

    texts = docs.select("doc_id", clean_text("text").alias("text"), role.alias("role"))
    return texts.mapInArrow(pack_blocks, ddl).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _answers(blocks: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Return the global counts of each block's n-grams in hash order, one row per (block, shard).

    ``n_seen`` sums to the number of distinct n-grams in the training documents.
    """
    request_ddl = "block BIGINT, shard INT, hashes BINARY, counts BINARY"
    response_ddl = "block BIGINT, shard INT, totals BINARY, n_seen BIGINT"
    request_schema = ddl_to_arrow_schema(request_ddl)
    response_schema = ddl_to_arrow_schema(response_ddl)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block_id in enumerate(batch["block"].to_pylist()):
                block = TokenBlock(batch.slice(row_idx, 1))
                hashes, counts = np.unique(block.ngrams(order), return_counts=True)
                shard_ids = (hashes >> np.uint64(32)) * np.uint64(
                    n_shards
                ) >> np.uint64(32)
                shard_starts = np.flatnonzero(run_start_mask(shard_ids))
                offsets = np.append(shard_starts, len(hashes))
                packed = [
                    _pack_hashes(hashes, offsets),
                    _pack_counts(counts * (block.role != SCORED), offsets),
                ]
                yield build_record_batch(
                    [
                        np.full(len(shard_starts), block_id),
                        shard_ids[shard_starts],
                        *packed,
                    ],
                    request_schema,
                )

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        hashes, offsets = _unpack_hashes(requests["hashes"].combine_chunks())
        sort_indices, run_starts = _argsort_hashes(hashes)
        totals = np.add.reduceat(
            _unpack_counts(requests["counts"].combine_chunks())[sort_indices],
            np.flatnonzero(run_starts),
        )
        n_seen = np.zeros(len(requests), np.int64)
        packed_totals, n_seen[0] = _pack_counts(
            _scatter_run_values(sort_indices, run_starts, totals), offsets
        ), np.count_nonzero(totals)
        key_columns = [requests[name].combine_chunks() for name in ("block", "shard")]
        return pa.table(
            build_record_batch([*key_columns, packed_totals, n_seen], response_schema)
        )

    requests = blocks.mapInArrow(build_requests, request_ddl)
    return (
        requests.groupBy("shard")
        .applyInArrow(aggregate_counts, response_ddl)
        .withColumn("ngram_order", F.lit(order))
    )


class NgramCounts:
    """N-gram counts of orders 1 to ``order`` for (doc_id, text) rows, materialized in a workspace.

    ``n_tokens`` and ``n_types`` are the total and distinct numbers of training tokens, including end tokens.
    """

    def __init__(self, docs: DataFrame, role: Column, order: int, workspace: Workspace):
        self._blocks = workspace.materialize(_blocks(docs, role))
        tokens_by_role = dict(
            self._blocks.groupBy("role").agg(F.sum("n_tokens")).collect()
        )
        n_shards = max(
            get_shuffle_partitions(docs),
            sum(tokens_by_role.values()) // _TOKENS_PER_SHARD,
        )
        # Materialize one order at a time so that only one shuffle is on disk at once.
        self._answers = [
            workspace.materialize(_answers(self._blocks, n, n_shards))
            for n in range(1, order + 1)
        ]
        self.n_tokens = tokens_by_role.get(COUNTED, 0)
        self.n_types = (
            self._answers[0].agg(F.sum("n_seen")).first()[0] - 1 if self.n_tokens else 0
        )

    def map_blocks(
        self,
        function: Callable[[TokenBlock, list[np.ndarray]], Columns],
        columns: str,
        role: int | None = None,
        max_order: int | None = None,
    ) -> DataFrame:
        """Apply ``function`` to each block and its counts by order and position, optionally filtering by ``role``."""
        responses_by_order = self._answers[:max_order]
        schema = ddl_to_arrow_schema(columns)
        orders = range(1, len(responses_by_order) + 1)

        def process_block(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
            block = TokenBlock(block_rows.to_batches()[0])
            counts = []
            for order in orders:
                packed = responses.filter(
                    pc.equal(responses["ngram_order"], order)
                ).sort_by("shard")["totals"]
                totals = _unpack_counts(packed.combine_chunks())
                counts.append(_scatter_run_values(*block.sorted_places(order), totals))
            return pa.table(build_record_batch(function(block, counts), schema))

        blocks, responses = self._blocks, union_by_name(responses_by_order)
        if role is not None:
            blocks = blocks.filter(F.col("role") == role)
            responses = responses.join(
                blocks.select("block").distinct(), "block", "left_semi"
            )
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(process_block, columns)
        )
