"""Near-duplicate detection using min-max hash LSH, with candidates verified on their full shingle sets.

Documents with identical sets collapse into one *node*, and LSH banding assigns similar nodes to shared *buckets*. A
bucket can hold a large fraction of the corpus, so its pairs are never enumerated. Only pairs that could still merge two
connected components are compared, in three stages that each greatly reduce the work left for the next:

1. Each node is compared with a single leader chosen from its buckets. This resolves most duplicate groups.
2. Nodes in unresolved buckets are re-bucketed by their rarest shingles. Two nodes can only overlap in their rarest
   common shingle and more frequent ones (the positional filter of Xiao, Wang, Lin and Yu, 2008). This upper bound
   prunes documents that only share a passage. Each new bucket's members are then compared with its centre, the member
   with the highest bound relative to its set size.
3. The remaining nodes are compared with every member of another component that passes the bound, so no edge is missed.
   Texts generated from one template have no rare shingles and would all be paired here. Members of such oversized
   buckets are instead re-banded with much larger bands, and their pairs are filtered on a long bit signature before
   the full sets are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.arrays import lists, mix_hash, lengths_to_offsets, segment_sums
from searchlens.llm.batches import Columns, apply_text_kernel, with_struct_fields
from searchlens.llm.corpus import ROW_KEY, join_by_row_key, select_keyed_texts
from searchlens.llm.minmax_hash import (
    compute_band_keys,
    min_bands_required,
    max_band_size,
    max_differing_bits,
    compute_signature_bits,
)
from searchlens.llm.words import compute_shingle_sets, split_words
from searchlens.operators.graph import resolve_root_pointers
from searchlens.operators.joins import broadcast_if_small, is_broadcastable, lookup_join
from searchlens.operators.skew import repartition_for_compute
from searchlens.sources.scratch import Workspace, materialize

_EDGE_COLUMNS = ["node", "other_node"]
_MEMBERS_PER_BLOCK = 2_000
# A bucket is oversized (``crowded``) if it has more than this many members outside its largest component.
_MAX_OUTSIDERS = 64
_MAX_FINE_BANDS = 512
_SIGNATURE_BITS = 1_024
_SET_BATCH_SIZE = 128


def _compute_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    return compute_shingle_sets(words.hashes(), words.offsets, shingle_words)


def _compute_sketches(
    docs: DataFrame, shingle_words: int, n_bands: int, band_size: int
) -> DataFrame:
    """Compute each row's shingle count, a 128-bit digest of its shingle set, and its LSH bucket keys."""

    def kernel(texts: pa.Array) -> Columns:
        shingles, offsets = _compute_shingles(texts, shingle_words)
        digest_halves = [
            segment_sums(values, offsets).view(np.int64)
            for values in (shingles, mix_hash(shingles))
        ]
        buckets = compute_band_keys(shingles, offsets, n_bands, band_size).view(
            np.int64
        )
        return [
            np.diff(offsets),
            *digest_halves,
            lists(buckets.ravel(), np.arange(len(texts) + 1) * n_bands),
        ]

    output_schema = "n_shingles BIGINT, digest_high BIGINT, digest_low BIGINT, buckets ARRAY<BIGINT>"
    return apply_text_kernel(
        select_keyed_texts(docs), "text", kernel, output_schema
    ).drop("text")


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def kernel(batch: pa.Array) -> Columns:
        shingles, offsets = _compute_shingles(batch, shingle_words)
        return [lists(shingles.view(np.int64), offsets)]

    return apply_text_kernel(texts, "text", kernel, "shingles ARRAY<BIGINT>").drop(
        "text"
    )


def _compute_fine_sketches(
    shingle_sets: DataFrame, threshold: float, miss_probability: float
) -> DataFrame:
    """Replace ``shingles`` with ``buckets`` (LSH keys from larger bands) and ``bits`` (the bit signature)."""
    band_size = max_band_size(threshold, _MAX_FINE_BANDS, miss_probability)
    n_bands = min_bands_required(threshold, band_size, miss_probability)

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (
            batch.slice(start, _SET_BATCH_SIZE)
            for batch in batches
            for start in range(0, len(batch), _SET_BATCH_SIZE)
        ):
            flat_sets = chunk.flatten().to_numpy().view(np.uint64), lengths_to_offsets(
                pc.list_value_length(chunk).to_numpy()
            )
            matrices = compute_band_keys(*flat_sets, n_bands, band_size).view(
                np.int64
            ), compute_signature_bits(*flat_sets, _SIGNATURE_BITS)
            columns = [
                lists(matrix.ravel(), np.arange(len(chunk) + 1) * matrix.shape[1])
                for matrix in matrices
            ]
            yield pa.StructArray.from_arrays(columns, ["buckets", "bits"])

    sketch_udf = F.arrow_udf(
        sketch_batches, "STRUCT<buckets: ARRAY<BIGINT>, bits: ARRAY<BIGINT>>"
    ).asNondeterministic()
    return with_struct_fields(
        shingle_sets, sketch_udf("shingles"), ["buckets", "bits"]
    ).drop("shingles")


def _filter_cross_component_keys(
    df: DataFrame, key: str, *agg_exprs: Column
) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one component, adding ``agg_exprs`` computed per key."""
    key_stats = df.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("spans"), *agg_exprs
    )
    return lookup_join(df, key_stats.filter("spans").drop("spans"), key, "inner")


def _add_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.toDF(
        *[name if name in join_keys else f"other_{name}" for name in df.columns]
    )


def _canonicalize_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Drop self-loops and return the edges as (node, other_node), with the larger id first."""
    return (
        pairs.filter(F.col(src_col) != F.col(dst_col))
        .select(F.greatest(src_col, dst_col), F.least(src_col, dst_col))
        .toDF(*_EDGE_COLUMNS)
    )


class _ComponentMerger:
    """Merges similar nodes into connected components. ``labels`` maps each node to its component's smallest node id."""

    def __init__(
        self,
        shingle_sets: DataFrame,
        threshold: float,
        miss_probability: float,
        workspace: Workspace,
    ):
        self.labels = shingle_sets.select("node", F.col("node").alias("component"))
        self._sets = shingle_sets
        self._threshold = threshold
        self._miss_probability = miss_probability
        self._store = workspace.materialize
        rational_threshold = Fraction(threshold).limit_denominator(10**6)
        # Jaccard similarity meets the threshold when the overlap is at least this fraction of the summed set sizes.
        self._share = rational_threshold / (1 + rational_threshold)

    def link(self, members: DataFrame) -> None:
        """Run the three stages described in the module docstring on (bucket, node, leader) rows."""
        self._compare(members.groupBy("node").agg(F.min("leader").alias("other_node")))

        unresolved_nodes = (
            _filter_cross_component_keys(self._relabelled(members), "bucket")
            .select("node", "component")
            .distinct()
        )
        if (unresolved_nodes := self._store(unresolved_nodes)).isEmpty():
            return
        members = self._store(
            self._around_centres(self._store(self._by_rare_shingles(unresolved_nodes)))
        )
        if members.isEmpty():
            return
        cross_component_members = members.filter(
            F.col("component") != F.col("centre.component")
        )
        compared_pairs = self._compare(
            cross_component_members.select(
                "node", F.col("centre.node").alias("other_node")
            )
        )

        members = self._in_mixed_buckets(self._relabelled(members.drop("centre")))
        pairs = self._remaining_pairs(members.filter(~F.col("crowded")))
        oversized_buckets = members.filter("crowded")
        self._compare(
            (
                pairs
                if oversized_buckets.isEmpty()
                else pairs.union(self._likely_pairs(oversized_buckets))
            ),
            skipping=compared_pairs,
        )

    def _enough(self, overlap: Column, total_size: Column) -> Column:
        return (
            overlap.cast("long") * self._share.denominator
            >= total_size.cast("long") * self._share.numerator
        )

    def _relabelled(self, members: DataFrame) -> DataFrame:
        return lookup_join(members.drop("component"), self.labels, "node", "inner")

    def _compare(
        self, pairs: DataFrame, skipping: DataFrame | None = None
    ) -> DataFrame:
        """Verify candidate pairs on their full sets, merge the components of matches, and return all compared pairs."""
        pairs = _canonicalize_edges(pairs, *_EDGE_COLUMNS).distinct()
        pairs = self._store(
            pairs
            if skipping is None
            else pairs.join(skipping, _EDGE_COLUMNS, "left_anti")
        )
        if pairs.isEmpty():
            return pairs
        lookup_dfs = [pairs, pairs.select("other_node").distinct()]
        pair_lookup, other_nodes = (
            map(F.broadcast, lookup_dfs) if is_broadcastable(pairs) else lookup_dfs
        )
        other_sets = _add_other_prefix(self._sets).join(
            other_nodes, "other_node", "left_semi"
        )
        paired_sets = lookup_join(
            self._sets.join(pair_lookup, "node"), other_sets, "other_node", "inner"
        )
        overlap = F.size(F.array_intersect("shingles", "other_shingles"))
        is_similar = self._enough(
            overlap, F.size("shingles") + F.size("other_shingles")
        )
        self._merge(self._store(paired_sets.filter(is_similar).select(*_EDGE_COLUMNS)))
        return pairs

    def _merge(self, edges: DataFrame) -> None:
        """Merge each component into its neighbour with the smallest id, until no edge connects two components.

        A component that takes part in no merge in one iteration is merged in the next, so the number of unmerged
        components decreases geometrically.
        """
        while True:
            labelled_edges = lookup_join(
                self._relabelled(edges),
                _add_other_prefix(self.labels),
                "other_node",
                "inner",
            )
            edges = self._store(
                _canonicalize_edges(labelled_edges, "component", "other_component")
            )
            if edges.isEmpty():
                return
            parent_pointers = edges.groupBy(F.col("node").alias("component")).agg(
                F.min("other_node").alias("merged")
            )
            merged_labels = lookup_join(
                self.labels,
                resolve_root_pointers(
                    parent_pointers, "component", "merged", self._store
                ),
                "component",
            )
            self.labels = self._store(
                merged_labels.select(
                    "node", F.coalesce("merged", "component").alias("component")
                )
            )

    def _by_rare_shingles(self, nodes: DataFrame) -> DataFrame:
        """Emit a ``bucket`` for each shingle that could be the rarest a node shares with a match in another component.

        ``bound`` is the upper bound on their overlap in that case: this shingle plus the node's more frequent shingles
        that span components.
        """
        shingle_sets = self._sets.join(broadcast_if_small(nodes), "node").withColumn(
            "n_shingles", F.size("shingles")
        )
        shingles = shingle_sets.select(
            "node", "component", "n_shingles", F.explode("shingles").alias("bucket")
        )
        shingles = _filter_cross_component_keys(
            shingles, "bucket", F.count("*").alias("frequency")
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("frequency"), "bucket"
        )
        members = shingles.withColumn(
            "bound", F.row_number().over(frequency_window)
        ).drop("frequency")
        return members.filter(
            self._enough(F.col("bound"), F.col("n_shingles") + F.col("bound"))
        )

    def _around_centres(self, members: DataFrame) -> DataFrame:
        """Keep members whose overlap bound allows a match within their bucket, and add the bucket's ``centre``.

        In any similar pair, the smaller node's bound also meets the threshold against a set of its own size.
        """
        bound, size = F.col("bound"), F.col("n_shingles")
        centre = F.max(F.struct(bound / size, "node", "component")).alias("centre")
        min_size = F.min(F.when(self._enough(bound, size + size), size)).alias(
            "smallest"
        )
        return _filter_cross_component_keys(members, "bucket", centre, min_size).filter(
            self._enough(bound, size + F.col("smallest"))
        )

    def _in_mixed_buckets(self, members: DataFrame) -> DataFrame:
        """Keep members of multi-component buckets, adding the bucket's ``largest`` component and ``crowded`` flag."""
        counts = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
        bucket_stats = counts.groupBy("bucket").agg(
            F.max(F.struct("n", "component"))["component"].alias("largest"),
            F.ceil(F.sum("n") / _MEMBERS_PER_BLOCK).alias("n_blocks"),
            (F.sum("n") - F.max("n") > _MAX_OUTSIDERS).alias("crowded"),
            (F.count("*") > 1).alias("mixed"),
        )
        return self._store(
            lookup_join(members, bucket_stats.filter("mixed"), "bucket", "inner")
        )

    def _remaining_pairs(self, members: DataFrame) -> DataFrame:
        """Pair members outside a bucket's largest component with those of other components, using a salted self-join."""
        minority_members = members.filter(F.col("component") != F.col("largest"))
        minority_members = minority_members.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        salted_members = _add_other_prefix(
            members.withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks")),
            "bucket",
            "block",
        )
        passes_bound = self._enough(
            F.least("bound", "other_bound"),
            F.col("n_shingles") + F.col("other_n_shingles"),
        )
        is_canonical_order = (F.col("other_component") == F.col("largest")) | (
            F.col("other_component") < F.col("component")
        )
        return (
            minority_members.join(salted_members, ["bucket", "block"])
            .filter(is_canonical_order & passes_bound)
            .select(*_EDGE_COLUMNS)
        )

    def _likely_pairs(self, oversized_buckets: DataFrame) -> DataFrame:
        """Return member pairs that collide in a larger band and whose signatures are within the Hamming distance cutoff."""
        nodes = self._store(
            oversized_buckets.groupBy("node", "component", "n_shingles").agg(
                F.max("bound").alias("bound")
            )
        )
        shingle_sets = repartition_for_compute(
            self._sets.join(broadcast_if_small(nodes), "node"), "node"
        )
        sketches = self._store(
            _compute_fine_sketches(
                shingle_sets, self._threshold, self._miss_probability
            )
        )
        members = self._in_mixed_buckets(
            sketches.select(*nodes.columns, F.explode("buckets").alias("bucket"))
        )
        pairs = _canonicalize_edges(
            self._remaining_pairs(members), *_EDGE_COLUMNS
        ).distinct()
        signatures = sketches.select("node", "bits")
        pairs = lookup_join(
            lookup_join(pairs, signatures, "node", "inner"),
            _add_other_prefix(signatures),
            "other_node",
            "inner",
        )
        xor_words = (
            F.col("bits")[i].bitwiseXOR(F.col("other_bits")[i])
            for i in range(_SIGNATURE_BITS // 64)
        )
        max_distance = max_differing_bits(
            self._threshold, _SIGNATURE_BITS, self._miss_probability
        )
        return pairs.filter(sum(map(F.bit_count, xor_words)) <= max_distance).select(
            *_EDGE_COLUMNS
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    band_size: int = 6,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Cluster near-duplicate (doc_id, text) rows, returning ``doc_id, n_shingles, component_id, kept, text_hash``.

    Each text is ASCII-lowercased and represented as the set of 64-bit hashes of its ``shingle_words``-word shingles; a
    shorter text is a single shingle. Rows are linked if the Jaccard similarity of their sets is at least ``threshold``.
    For a pair exactly at the threshold, LSH banding and the two filters for oversized buckets each have a false
    negative rate of at most ``miss_probability``. ``component_id`` is the smallest ``doc_id`` in the row's connected
    component, and ``kept`` is true if it equals the row's own id.

    Rows with no words, a null text or a null id are never linked and are always kept. Rows with duplicate ids each
    produce a row based on their own text. Texts are never truncated, extra columns are ignored, and empty input returns
    no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    digest_cols = ["digest_high", "digest_low"]
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    with Workspace(docs.sparkSession) as workspace:
        n_bands = min_bands_required(threshold, band_size, miss_probability)
        sketches = workspace.materialize(
            _compute_sketches(docs, shingle_words, n_bands, band_size)
        )
        representatives = (
            sketches.filter(is_linkable)
            .groupBy(*digest_cols)
            .agg(F.min(F.struct(*ROW_KEY, "buckets")).alias("first"))
        )
        nodes = workspace.materialize(
            representatives.select(
                *digest_cols, "first.*", F.monotonically_increasing_id().alias("node")
            )
        )

        members = nodes.select(
            "node",
            F.col("node").alias("component"),
            F.explode("buckets").alias("bucket"),
        )
        members = workspace.materialize(
            _filter_cross_component_keys(
                members, "bucket", F.min("node").alias("leader")
            ).drop("component")
        )
        candidates = workspace.materialize(
            nodes.join(members, "node", "left_semi").select("node", *ROW_KEY)
        )
        texts = join_by_row_key(
            docs.select("doc_id", "text"), candidates, "inner"
        ).drop("doc_id")
        shingle_sets = workspace.materialize(
            _compute_shingle_sets(texts.dropDuplicates(["node"]), shingle_words)
        )
        merger = _ComponentMerger(shingle_sets, threshold, miss_probability, workspace)
        merger.link(members)

        labelled_nodes = nodes.drop("buckets").join(merger.labels, "node", "left")
        labelled_nodes = labelled_nodes.select(
            *digest_cols, "doc_id", F.coalesce("component", "node").alias("component")
        )
        min_doc_ids = labelled_nodes.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        component_lookup = lookup_join(
            labelled_nodes, min_doc_ids, "component", "inner"
        ).select(*digest_cols, "component_id")
        linked_df = lookup_join(
            sketches.filter(is_linkable), component_lookup, digest_cols, "inner"
        )
        result_df = linked_df.unionByName(
            sketches.filter(~is_linkable).withColumn("component_id", F.col("doc_id"))
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
        return materialize(
            result_df.select(
                "doc_id", "n_shingles", "component_id", is_kept, "text_hash"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, with all columns, deduplicated on (doc_id, text)."""
    key_counts = (
        find_near_duplicate_groups(docs, threshold, shingle_words)
        .groupBy(*ROW_KEY, "kept")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    unique_docs = join_by_row_key(docs, duplicate_keys.select(*ROW_KEY), "left_anti")
    kept_duplicate_keys = duplicate_keys.filter("kept").select(*ROW_KEY)
    if kept_duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_by_row_key(docs, kept_duplicate_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
