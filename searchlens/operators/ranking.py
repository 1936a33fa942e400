"""Exact ranking of documents by a sum of term weights, for all queries at once.

Joining queries to postings is cheap for rare terms, but a common term pairs every query that contains it with much of
the corpus. ``select_ranker`` measures that fan-out and, where it would dominate, picks a ranker that avoids most of it.
All rankers return the same results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.stats import array_sum, estimate_memory_bytes, total
from searchlens.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    is_broadcastable,
    lookup_join,
    union_by_name,
)
from searchlens.operators.labels import PAIR_KEYS
from searchlens.operators.skew import get_shuffle_partitions, estimate_num_partitions
from searchlens.operators.windows import (
    add_group_row_number,
    add_running_sums,
    top_per_group,
)
from searchlens.sources.scratch import materialize

# Scores are compared to nine decimals, so that floating-point summation order cannot break a tie.
_SCORE_SCALE = 1e9
_TIE_TOLERANCE = 2 / _SCORE_SCALE
# Branching factor of the multi-level probe index. An entry is compared with fewer than this many probes per level.
_LADDER_BASE = 32
# The columns that identify one top-k list.
_RANKING_KEYS = ["query_id", "weighting"]


@dataclass(frozen=True)
class RankerConfig:
    """Thresholds for choosing a ranking strategy. They affect performance only, never results."""

    # A term is common if its document frequency exceeds this value.
    common_above_docs: int = 1_000
    # All pairs are scored as long as the ratio of common-term pairs to rare-term pairs does not exceed this value.
    max_common_ratio: float = 2.0
    # Query terms are broadcast up to this size. Larger inputs use a shuffle join.
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    # A query with more pairs than this is split into chunks, whose top-k lists are then merged.
    max_piece_pairs: int = 50_000


def score_ordering() -> list[Column]:
    return [F.rint(F.col("score") * _SCORE_SCALE).desc(), F.col("doc_id").asc()]


def top_k_per_query(scores: DataFrame, k: int, *per: str) -> DataFrame:
    """Return the top ``k`` rows per query with their ``rank``, breaking ties by ascending document id as a string."""
    return top_per_group(scores, ["query_id", *per], score_ordering(), k)


def _top_k_per_weighting(scored_pairs: DataFrame, k: int, *per: str) -> DataFrame:
    scores = scored_pairs.select(
        *PAIR_KEYS, *per, F.posexplode("scores").alias("weighting", "score")
    )
    return top_k_per_query(scores, k, "weighting", *per)


def _boosted_weight_sum(weight: str) -> Column:
    return F.sum(F.col(weight) * F.col("boost"))


def _count_join_rows(asked: DataFrame) -> int:
    """Return the number of rows produced by joining these query terms to their postings."""
    return asked.agg(total("df")).first()[0]


def _materialize_weights(weights: DataFrame, formulas: dict[str, Column]) -> DataFrame:
    return materialize(weights.drop(*formulas) if formulas else weights).withColumns(
        formulas
    )


def _complete_partial_scores(
    partial_scores: DataFrame,
    asked: DataFrame,
    weights: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Add the ``asked`` terms' weights to partial ``scores``, looking up only those documents to avoid join fan-out.

    Each collected list is bounded by the number of terms in one query or one document.
    """
    terms_per_query = asked.groupBy("query_id").agg(
        F.collect_list(F.struct("term", "boost")).alias("wanted")
    )
    weights_by_term = F.map_from_entries(
        F.collect_list(F.struct("term", F.struct(*columns)))
    )
    pairs = lookup_join(partial_scores, terms_per_query, "query_id")
    pairs = lookup_join(
        pairs, weights.groupBy("doc_id").agg(weights_by_term.alias("held")), "doc_id"
    )

    def remaining_score(name: str) -> Column:
        term_scores = F.transform(
            "wanted",
            lambda query_term: query_term.boost
            * F.zeroifnull(F.col("held")[query_term.term][name]),
        )
        return F.zeroifnull(array_sum(term_scores))

    full_scores = [
        F.col("scores")[i] + remaining_score(name) for i, name in enumerate(columns)
    ]
    return pairs.select(*PAIR_KEYS, F.array(*full_scores).alias("scores"))


def _aggregate_between_probes(
    entries: DataFrame, probes: DataFrame, key: str
) -> DataFrame:
    """Collapse the entries between consecutive ``probes`` into one row with the summed ``amount``, preserving probe ranks.

    An entry's bucket (``gap``) is the number of probes that sort at or before it. It is found level by level in an
    index whose bounded-size nodes each hold evenly spaced probes from one interval of the parent node. Entries are
    therefore never materialized or sorted, regardless of how many probes a ranking has.
    """
    sort_key = F.struct(
        (-F.rint(F.col("score") * _SCORE_SCALE)).alias("loss"), "doc_id"
    )
    boundaries = materialize(
        probes.select(key, sort_key.loss.alias("loss"), "doc_id").distinct()
    )
    boundaries = materialize(
        add_group_row_number(boundaries, [key], ["loss", "doc_id"], "number")
    )
    max_probes = boundaries.agg(F.max("number")).first()[0] or 0
    can_broadcast = is_broadcastable(boundaries)
    row_number = F.col("number")
    strides = [
        _LADDER_BASE**level
        for level in range(max_probes.bit_length())
        if _LADDER_BASE**level <= max_probes
    ]

    entries = entries.withColumns({"place": sort_key, "gap": F.lit(0).cast("long")})
    for stride in reversed(strides):
        parent_stride = stride * _LADDER_BASE
        level_boundaries = boundaries.filter(
            (row_number % stride == 0) & (row_number % parent_stride != 0)
        ).withColumn("gap", F.floor(row_number / parent_stride))
        index_nodes = level_boundaries.groupBy(key, "gap").agg(
            F.collect_list(F.struct("loss", "doc_id")).alias("rungs")
        )
        n_preceding = F.zeroifnull(
            F.array_size(F.filter("rungs", lambda boundary: boundary <= F.col("place")))
        )
        entries = lookup_join(
            entries,
            F.broadcast(index_nodes) if can_broadcast else index_nodes,
            [key, "gap"],
        )
        entries = entries.withColumn(
            "gap", F.col("gap") * _LADDER_BASE + n_preceding
        ).drop("rungs")
    buckets = entries.groupBy(key, "gap")
    bucket_totals = buckets.agg(
        F.min(F.struct("score", "doc_id")).alias("one"), F.sum("amount").alias("amount")
    )
    return bucket_totals.select(key, "one.*", "amount")


def _rank_scored_pairs(pairs: DataFrame, rankings: dict[str, DataFrame]) -> DataFrame:
    """Rank scored pairs within ``rankings``, which are keyed by a column of the pairs and weight entries by ``amount``.

    Entries are aggregated in the pass that produces them. Each pair is then inserted into its rankings as a
    zero-weight probe, and the running sum at that row gives the number of documents ranked ahead of it.
    """
    counts = [
        pairs.select(
            *PAIR_KEYS, "score", F.lit(0).alias("ahead"), F.lit(0).alias("size")
        )
    ]
    for key, entries in rankings.items():
        probes = pairs.filter(F.col("score").isNotNull() & F.col(key).isNotNull())
        probes = probes.select(
            key,
            "doc_id",
            "score",
            F.lit(0).alias("amount"),
            F.col("query_id").alias("asker"),
        )
        buckets = materialize(_aggregate_between_probes(entries, probes, key))
        order_cols = [*score_ordering(), F.col("asker").asc_nulls_last()]
        ranked_probes = add_running_sums(
            union_by_name([buckets, probes]), [key], order_cols, ahead="amount"
        ).filter(F.col("asker").isNotNull())
        sizes = lookup_join(
            pairs, buckets.groupBy(key).agg(F.sum("amount").alias("size")), key, "inner"
        )
        counts += [
            ranked_probes.select(F.col("asker").alias("query_id"), "doc_id", "ahead"),
            sizes.select(*PAIR_KEYS, "size"),
        ]
    full_rank = F.when(F.count("score") > 0, F.sum("ahead") + 1)
    return (
        union_by_name(counts)
        .groupBy(*PAIR_KEYS)
        .agg(full_rank.alias("full_rank"), F.sum("size").alias("n_matching"))
    )


@dataclass(frozen=True)
class Ranker:
    """Scores every query against every document with which it shares a term.

    ``asked`` holds the query terms as distinct (query_id, term, df) rows of at most ``asked_bytes`` in total, each with
    a positive ``boost`` that multiplies the term's weights. ``weights`` holds the postings as (term, doc_id, df) and
    one or more positive weight columns, by default ``weight``. Weights defined in ``formulas`` are derived from the
    other columns after the join, so that shuffled rows do not grow with the number of weightings.
    """

    asked: DataFrame
    weights: DataFrame
    tuning: RankerConfig
    asked_bytes: int
    formulas: dict[str, Column] = field(default_factory=dict, kw_only=True)

    def scores(self) -> DataFrame:
        """Return ``n_terms`` and ``score`` for every query-document pair that shares a term."""
        return self._match(
            self.asked,
            self.weights,
            F.count("*").alias("n_terms"),
            _boosted_weight_sum("weight").alias("score"),
        )

    def top(self, k: int) -> DataFrame:
        """Return the ``score`` and ``rank`` of each query's top ``k`` documents."""
        return self.top_by_each(["weight"], k).drop("weighting")

    def top_by_each(self, columns: Sequence[str], k: int) -> DataFrame:
        """Compute ``top`` for each weight column, identified by its index in the ``weighting`` output column.

        Each chunk of a ranking is aggregated within one task, so only ``k`` documents per chunk are shuffled onward,
        regardless of the number of tasks.
        """
        n_chunks = F.ceil(
            F.sum("df").over(Window.partitionBy("query_id"))
            / self.tuning.max_piece_pairs
        )
        pairs = self._pairs(self.asked.withColumn("n_pieces", n_chunks), self.weights)
        pairs = pairs.withColumn(
            "piece", F.pmod(F.xxhash64("doc_id"), F.col("n_pieces"))
        )
        pairs = pairs.repartition(
            estimate_num_partitions(self.asked, _count_join_rows(self.asked)),
            "query_id",
            "piece",
        )
        scores = F.array(*map(_boosted_weight_sum, columns)).alias("scores")
        scored_pairs = (
            pairs.withColumns(self.formulas).groupBy(*PAIR_KEYS, "piece").agg(scores)
        )
        return top_k_per_query(
            _top_k_per_weighting(scored_pairs, k, "piece").drop("piece", "rank"),
            k,
            "weighting",
        )

    def top_above(
        self, thresholds: DataFrame, columns: Sequence[str], k: int
    ) -> DataFrame:
        """Compute ``top_by_each`` for the queries in (query_id, weighting, floor). Scores below ``floor`` may be pruned."""
        return self._only_for(thresholds).top_by_each(columns, k)

    def standings(self, pairs: DataFrame) -> DataFrame:
        """For distinct (query_id, doc_id), return the document's ``full_rank``, if any, and the query's ``n_matching``."""
        rankings = {"query_id": self.scores().withColumn("amount", F.lit(1))}
        return _rank_scored_pairs(materialize(self._scored(pairs)), rankings)

    def _only_for(self, queries: DataFrame) -> Ranker:
        query_terms = materialize(self.asked.join(queries, "query_id", "left_semi"))
        distinct_terms = broadcast_if_small(query_terms.select("term").distinct())
        weights = _materialize_weights(
            self.weights.join(distinct_terms, "term", "left_semi"), self.formulas
        )
        size_bytes = query_terms.agg(estimate_memory_bytes("query_id", "term")).first()[
            0
        ]
        return replace(self, asked=query_terms, weights=weights, asked_bytes=size_bytes)

    def _scored(self, pairs: DataFrame) -> DataFrame:
        """Return the ``score`` of each given pair, or null if the query and document share no term."""
        weights = lookup_join(
            self.weights, pairs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        scored_pairs = _complete_partial_scores(
            pairs.withColumn("scores", F.lit([0.0])), self.asked, weights, ["weight"]
        )
        return scored_pairs.select(
            *PAIR_KEYS, F.nullifzero(F.col("scores")[0]).alias("score")
        )

    def _sums(
        self, asked: DataFrame, weights: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        return self._match(
            asked, weights, F.array(*map(_boosted_weight_sum, columns)).alias("scores")
        )

    def _match(self, asked: DataFrame, weights: DataFrame, *aggs: Column) -> DataFrame:
        """Aggregate over the terms that each query and document share. ``asked`` must be a subset of ``self.asked``."""
        n_partitions = estimate_num_partitions(asked, _count_join_rows(asked))
        if self._broadcasts():
            # Partitioning by doc_id co-locates a document's weights, so its pairs are aggregated without a shuffle.
            pairs = self._pairs(asked, weights.repartition(n_partitions, "doc_id"))
        else:
            pairs = self._pairs(asked, weights).repartition(n_partitions, *PAIR_KEYS)
        return pairs.withColumns(self.formulas).groupBy(*PAIR_KEYS).agg(*aggs)

    def _broadcasts(self) -> bool:
        return self.asked_bytes <= self.tuning.max_broadcast_bytes

    def _pairs(self, asked: DataFrame, weights: DataFrame) -> DataFrame:
        """Join query terms to postings, returning one row per term that a query and a document share."""
        if self._broadcasts():
            return weights.join(F.broadcast(asked.drop("df")), "term")
        # Salt the join: split a common term's postings into bounded-size shards and replicate its queries to each one.
        n_shards = F.ceil(F.col("df") / self.tuning.common_above_docs)
        replicated_terms = asked.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), n_shards - 1))
        ).drop("df")
        salted_weights = weights.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), n_shards)
        )
        # The sort-merge join sorts both sides, so add partitions as the pair count grows to keep task size bounded.
        if (
            n_partitions := estimate_num_partitions(asked, _count_join_rows(asked))
        ) > get_shuffle_partitions(asked):
            salted_weights, replicated_terms = (
                side.repartition(n_partitions, "term", "shard")
                for side in (salted_weights, replicated_terms)
            )
        return salted_weights.join(replicated_terms.hint("merge"), ["term", "shard"])


@dataclass(frozen=True)
class MaxScoreRanker(Ranker):
    """Skips the postings of non-essential terms, which cannot reach the top k alone (MaxScore; Turtle and Flood, 1995)."""

    known_floors: DataFrame | None = None

    def top_by_each(self, columns: Sequence[str], k: int) -> DataFrame:
        top_k_lists = [
            _top_k_per_weighting(self._contenders(column, i, k), k)
            for i, column in enumerate(columns)
        ]
        return union_by_name(
            [
                ranked.withColumn("weighting", F.lit(i))
                for i, ranked in enumerate(top_k_lists)
            ]
        )

    def top_above(
        self, thresholds: DataFrame, columns: Sequence[str], k: int
    ) -> DataFrame:
        return replace(self._only_for(thresholds), known_floors=thresholds).top_by_each(
            columns, k
        )

    def _contenders(self, column: str, weighting: int, k: int) -> DataFrame:
        """Return full scores for a candidate set that includes each query's top ``k`` documents."""
        terms = self._rated_terms(column, weighting, k)
        min_scores = terms.groupBy("query_id").agg(F.min("needed").alias("needed"))
        partial_scores = lookup_join(
            self._sums(terms.filter(~F.col("weak")), self.weights, [column]),
            min_scores,
            "query_id",
            "inner",
        )
        candidates = partial_scores.filter(F.col("scores")[0] >= F.col("needed"))
        return _complete_partial_scores(
            candidates, terms.filter("weak"), self.weights, [column]
        )

    def _rated_terms(self, column: str, weighting: int, k: int) -> DataFrame:
        """Flag non-essential query terms as ``weak`` and add the minimum score ``needed`` from the essential terms."""
        top_postings = top_per_group(
            self.weights, ["term"], [F.desc(column), "doc_id"], k
        )
        top_postings = materialize(
            top_postings.select(
                "term", "doc_id", "rank", F.col(column).alias("ceiling")
            )
        )

        # The k-th best score among the terms' top documents is a lower bound on the k-th best score overall.
        seed_pairs = (
            lookup_join(self.asked, top_postings, "term", "inner")
            .select(*PAIR_KEYS)
            .distinct()
        )
        seed_pairs = _complete_partial_scores(
            seed_pairs.withColumn("scores", F.lit([0.0])),
            self.asked,
            self.weights,
            [column],
        )
        thresholds = _top_k_per_weighting(seed_pairs, k).filter(F.col("rank") == k)
        thresholds = thresholds.select(
            "query_id", (F.col("score") - _TIE_TOLERANCE).alias("floor")
        )
        if self.known_floors is not None:
            known_thresholds = self.known_floors.filter(F.col("weighting") == weighting)
            thresholds = (
                union_by_name([thresholds, known_thresholds])
                .groupBy("query_id")
                .agg(F.max("floor").alias("floor"))
            )

        terms = lookup_join(
            self.asked,
            top_postings.filter(F.col("rank") == 1).select("term", "ceiling"),
            "term",
            "inner",
        )
        terms = terms.withColumn("ceiling", F.col("ceiling") * F.col("boost"))
        terms = lookup_join(terms, thresholds, "query_id").fillna(0.0, ["floor"])
        query_window = Window.partitionBy("query_id")
        terms = terms.withColumn(
            "weak",
            F.sum("ceiling").over(query_window.orderBy("ceiling", "term"))
            < F.col("floor"),
        )
        non_essential_bound = F.sum(
            F.when(F.col("weak"), F.col("ceiling")).otherwise(0.0)
        ).over(query_window)
        return materialize(
            terms.withColumn("needed", F.col("floor") - non_essential_bound)
        )


@dataclass(frozen=True)
class SharedTermsRanker(Ranker):
    """Scores the documents for each distinct set of common terms once, however many queries share that set.

    A document that matches only a query's common terms scores the same for all queries with those common terms.
    ``leaders`` (query_id, leader) maps each query to one representative, which ``of_leaders`` ranks by its common terms
    alone. Each query then adds only the documents that match its rare terms. If those fill the top k with scores above
    the upper bound of its common terms, the representative's ranking is not needed.
    """

    leaders: DataFrame
    of_leaders: Ranker

    def top_by_each(self, columns: Sequence[str], k: int) -> DataFrame:
        """Merge rare-term and shared results by maximum score, since shared scores omit the weights of rare terms."""
        upper_bounds = materialize(self._reach(columns))
        partial_scores = self._rare_contenders(upper_bounds, columns, k)
        rare_top_k = materialize(
            _top_k_per_weighting(
                _complete_partial_scores(
                    partial_scores,
                    self._common_asked(),
                    self.of_leaders.weights,
                    columns,
                ),
                k,
            )
        )

        kth_scores = rare_top_k.filter(F.col("rank") == k).select(
            *_RANKING_KEYS, (F.col("score") - _TIE_TOLERANCE).alias("floor")
        )
        ranking_bounds = lookup_join(
            upper_bounds.select(
                "query_id", F.posexplode("reach").alias("weighting", "reach")
            ),
            kth_scores,
            _RANKING_KEYS,
        )
        unresolved = ranking_bounds.fillna(0.0, ["floor"]).filter(
            F.col("reach") >= F.col("floor")
        )
        unresolved_with_leader = materialize(
            lookup_join(unresolved, self.leaders, "query_id", "inner")
        )
        if unresolved_with_leader.isEmpty():
            return rare_top_k
        thresholds = (
            unresolved_with_leader.groupBy("leader", "weighting")
            .agg(F.min("floor"))
            .toDF(*_RANKING_KEYS, "floor")
        )
        shared_top_k = self.of_leaders.top_above(
            thresholds, columns, k
        ).withColumnRenamed("query_id", "leader")
        combined = union_by_name(
            [
                rare_top_k,
                lookup_join(
                    unresolved_with_leader,
                    shared_top_k,
                    ["leader", "weighting"],
                    "inner",
                ),
            ]
        ).groupBy(*PAIR_KEYS, "weighting")
        return top_k_per_query(
            combined.agg(F.max("score").alias("score")), k, "weighting"
        )

    def standings(self, pairs: DataFrame) -> DataFrame:
        """Count documents in the representative query's ranking, then correct for those that match a rare term.

        Each such document is subtracted (-1) at its shared score and added back (+1) at its full score.
        """
        # Rare terms contribute to the first sum only. Common terms contribute to both.
        columns = ["weight", "shared"]
        rare_scores = self._sums(
            self._rare(self.asked),
            self._rare(self.weights).withColumn("shared", F.lit(0.0)),
            columns,
        )
        common_weights = self.of_leaders.weights.withColumn("shared", F.col("weight"))
        corrections = _complete_partial_scores(
            rare_scores, self._common_asked(), common_weights, columns
        )
        corrections = corrections.select(
            *PAIR_KEYS, F.posexplode("scores").alias("is_shared", "score")
        ).filter(F.col("score") > 0)
        rankings = {
            "query_id": corrections.withColumn("amount", 1 - 2 * F.col("is_shared")),
            "leader": self.of_leaders.scores()
            .withColumnRenamed("query_id", "leader")
            .withColumn("amount", F.lit(1)),
        }
        return _rank_scored_pairs(
            materialize(lookup_join(self._scored(pairs), self.leaders, "query_id")),
            rankings,
        )

    def _reach(self, columns: Sequence[str]) -> DataFrame:
        """For each query with common terms, return an upper bound on their score contribution under each weighting."""
        max_weights = self.of_leaders.weights.groupBy("term").agg(
            *[F.max(name).alias(name) for name in columns]
        )
        terms = lookup_join(self._common_asked(), max_weights, "term", "inner")
        return terms.groupBy("query_id").agg(
            F.array(*map(_boosted_weight_sum, columns)).alias("reach")
        )

    def _rare_contenders(
        self, upper_bounds: DataFrame, columns: Sequence[str], k: int
    ) -> DataFrame:
        """Return rare-term ``scores`` for the documents that could still reach the top k once common terms are added.

        The minimum score of any ``k`` documents is a lower bound on the k-th best. Pairs are shuffled once, by query.
        """
        rare_terms = self._rare(self.asked)
        pairs = self._pairs(rare_terms, self._rare(self.weights)).repartition(
            estimate_num_partitions(rare_terms, _count_join_rows(rare_terms)),
            "query_id",
        )
        rare_scores = (
            pairs.withColumns(self.formulas)
            .groupBy(*PAIR_KEYS)
            .agg(*[_boosted_weight_sum(name).alias(name) for name in columns])
        )

        running_window = (
            Window.partitionBy("query_id")
            .orderBy(F.desc(columns[0]))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        is_candidate = in_top_k = F.col("place") <= k
        thresholds = F.array(
            *[
                F.min(F.when(in_top_k, F.col(name))).over(running_window)
                for name in columns
            ]
        )
        ranked = rare_scores.withColumn(
            "place", F.row_number().over(running_window)
        ).withColumn("floors", thresholds)
        for i, name in enumerate(columns):
            is_candidate |= (
                F.col(name) + F.zeroifnull(F.col("reach")[i])
                >= F.col("floors")[i] - _TIE_TOLERANCE
            )
        return (
            ranked.join(upper_bounds, "query_id", "left")
            .filter(is_candidate)
            .select(*PAIR_KEYS, F.array(*columns).alias("scores"))
        )

    def _common_asked(self) -> DataFrame:
        return self.asked.filter(F.col("df") > self.tuning.common_above_docs)

    def _rare(self, rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("df") <= self.tuning.common_above_docs)


def _term_set_representatives(common_terms: DataFrame) -> DataFrame:
    sorted_terms = F.sort_array(F.collect_list(F.struct("term", "boost")))
    term_sets = common_terms.groupBy("query_id").agg(sorted_terms.alias("terms"))
    leaders = term_sets.groupBy("terms").agg(F.min("query_id").alias("leader"))
    return lookup_join(term_sets, leaders, "terms", "inner").drop("terms")


def select_ranker(
    asked: DataFrame,
    weights: DataFrame,
    tuning: RankerConfig = RankerConfig(),
    **formulas: Column,
) -> Ranker:
    """Measure the materialized query terms in ``asked`` and choose the simplest ranker that limits join fan-out."""
    is_common = F.col("df") > tuning.common_above_docs
    aggs = [
        estimate_memory_bytes("query_id", "term"),
        total("df", where=is_common),
        total("df", where=~is_common),
    ]
    size_bytes, n_common_pairs, n_rare_pairs = asked.agg(*aggs).first()
    max_common_pairs = tuning.max_common_ratio * n_rare_pairs
    if n_common_pairs <= max_common_pairs:
        return Ranker(
            asked, weights.withColumns(formulas), tuning, size_bytes, formulas=formulas
        )

    weights = _materialize_weights(weights, formulas)
    leaders = materialize(_term_set_representatives(asked.filter(is_common)))
    leader_terms = asked.filter(is_common).join(
        leaders.filter(F.col("query_id") == F.col("leader")), "query_id", "left_semi"
    )
    ranker_cls = (
        Ranker
        if leader_terms.agg(total("df")).first()[0] <= max_common_pairs
        else MaxScoreRanker
    )
    leader_ranker = ranker_cls(
        leader_terms, weights.filter(is_common), tuning, size_bytes, formulas=formulas
    )
    return SharedTermsRanker(
        asked, weights, tuning, size_bytes, leaders, leader_ranker, formulas=formulas
    )
