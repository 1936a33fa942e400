"""Okapi BM25 (Robertson and Zaragoza, 2009) with non-negative IDF, summed over distinct query terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.operators.indexing import TextIndex, analyze_queries
from searchlens.operators.joins import is_broadcastable, lookup_join, prefilter_by_keys
from searchlens.operators.labels import PAIR_KEYS, distinct_positive_pairs
from searchlens.operators.ranking import (
    Ranker,
    RankerConfig,
    select_ranker,
    top_k_per_query,
)
from searchlens.operators.skew import estimate_num_partitions
from searchlens.operators.windows import top_per_group
from searchlens.sources.scratch import materialize

K1 = 1.2
B = 0.75

# Up to this many terms are pushed down as an IN filter, so the scan of a persisted index can skip all other postings.
_MAX_PUSHDOWN_TERMS = 500


def idf(doc_freq: Column, n_docs: Column) -> Column:
    return F.log10(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5))


def _bm25_weight(k1: float, b: float) -> Column:
    tf = F.col("tf")
    return (
        F.col("idf")
        * (k1 + 1)
        * tf
        / (tf + k1 * (1 - b + b * F.col("relative_length")))
    )


def _filter_to_corpus_terms(index: TextIndex, boosted_terms: DataFrame) -> DataFrame:
    return materialize(lookup_join(boosted_terms, index.terms, "term", "inner"))


def query_terms(index: TextIndex, queries: DataFrame) -> DataFrame:
    """Materialize each query's distinct terms that occur in the corpus, with their ``df`` and a ``boost`` of 1."""
    return _filter_to_corpus_terms(
        index, analyze_queries(queries, index.analyzer).withColumn("boost", F.lit(1.0))
    )


def _get_query_postings(index: TextIndex, boosted_terms: DataFrame) -> DataFrame:
    """Return the postings for the query terms, with the columns that ``_bm25_weight`` requires.

    Uses a hash join with the terms as the build side. A sort-merge join would buffer a partition of the full index in
    each task.
    """
    terms = materialize(boosted_terms.select("term", "df").distinct())
    postings = index.postings
    join_hint = "broadcast" if is_broadcastable(terms) else "shuffle_hash"
    if (
        len(term_rows := boosted_terms.take(_MAX_PUSHDOWN_TERMS + 1))
        <= _MAX_PUSHDOWN_TERMS
    ):
        postings = postings.filter(F.col("term").isin({row.term for row in term_rows}))
    terms = terms.withColumn("idf", idf(F.col("df"), index.statistic("n_docs")))
    postings = lookup_join(postings, terms.hint(join_hint), "term", "inner")
    return postings.withColumn(
        "relative_length", F.col("dl") / index.statistic("avgdl")
    )


def _build_ranker(
    index: TextIndex,
    boosted_terms: DataFrame,
    k1: float,
    b: float,
    tuning: RankerConfig,
) -> Ranker:
    weights = _get_query_postings(index, boosted_terms).select(
        "term", "doc_id", "df", _bm25_weight(k1, b).alias("weight")
    )
    return select_ranker(boosted_terms, weights, tuning)


def build_bm25_ranker(
    index: TextIndex,
    queries: DataFrame,
    k1: float = K1,
    b: float = B,
    tuning: RankerConfig = RankerConfig(),
) -> Ranker:
    """Build a BM25 ranker over the index for queries with columns (query_id, text)."""
    return _build_ranker(index, query_terms(index, queries), k1, b, tuning)


def bm25_scores(
    index: TextIndex, queries: DataFrame, k1: float = K1, b: float = B
) -> DataFrame:
    """Score every query against every document that shares a term with it."""
    return build_bm25_ranker(index, queries, k1, b).scores()


def _as_candidates(ranked: DataFrame) -> DataFrame:
    return ranked.select("query_id", "doc_id", "rank", F.lit("bm25").alias("source"))


def bm25_candidates(scores: DataFrame, topk: int = 10) -> DataFrame:
    """Return the top-k candidates per query from precomputed scores."""
    return _as_candidates(top_k_per_query(scores, topk))


def retrieve(
    index: TextIndex, queries: DataFrame, topk: int = 10, k1: float = K1, b: float = B
) -> DataFrame:
    """Return the same result as ``bm25_candidates(bm25_scores(...))``, pruning documents that cannot reach the top k."""
    return _as_candidates(build_bm25_ranker(index, queries, k1, b).top(topk))


def retrieve_with_feedback(
    index: TextIndex,
    queries: DataFrame,
    topk: int = 10,
    n_terms: int = 10,
    feedback_weight: float = 0.5,
    tuning: RankerConfig = RankerConfig(),
) -> DataFrame:
    """Retrieve with RM3 pseudo-relevance feedback, expanding each query with terms from its ``topk`` initial results.

    A term's weight is the sum, over those documents, of the score times the length-normalized term frequency. The top
    ``n_terms`` terms share ``feedback_weight`` in proportion to their weights, and the distinct original query terms
    share the remainder equally. The result has the new ``rank`` and ``score``, plus ``first_rank`` for documents that
    were also in the initial results.
    """
    if not 0 < feedback_weight < 1:
        raise ValueError(
            f"feedback_weight must lie strictly between 0 and 1, not {feedback_weight}"
        )
    feedback_docs = materialize(
        build_bm25_ranker(index, queries, tuning=tuning).top(topk)
    )
    postings = lookup_join(
        prefilter_by_keys(index.postings, feedback_docs, "doc_id"),
        feedback_docs,
        "doc_id",
        "inner",
    )
    postings = postings.repartition(
        estimate_num_partitions(
            postings, feedback_docs.count() * (index.stats.first().avgdl or 0)
        ),
        "query_id",
    )
    term_weights = postings.groupBy("query_id", "term").agg(
        F.sum(F.col("score") * F.col("tf") / F.col("dl")).alias("mass")
    )
    top_terms = top_per_group(
        term_weights,
        ["query_id"],
        [F.rint(F.col("mass") * 1e9).desc(), "term"],
        n_terms,
    )

    query_window = Window.partitionBy("query_id")
    expansion_terms = top_terms.select(
        "query_id",
        "term",
        feedback_weight * F.col("mass") / F.sum("mass").over(query_window),
    )
    original_terms = analyze_queries(queries, index.analyzer).select(
        "*", (1 - feedback_weight) / F.count("*").over(query_window)
    )
    boosts = (
        expansion_terms.union(original_terms)
        .toDF("query_id", "term", "boost")
        .groupBy("query_id", "term")
    )
    ranked = _build_ranker(
        index,
        _filter_to_corpus_terms(index, boosts.agg(F.sum("boost").alias("boost"))),
        K1,
        B,
        tuning,
    ).top(topk)
    with_first_rank = ranked.join(
        feedback_docs.select(*PAIR_KEYS, F.col("rank").alias("first_rank")),
        PAIR_KEYS,
        "left",
    )
    return with_first_rank.select("query_id", "rank", "doc_id", "score", "first_rank")


def settings_array(settings: Sequence[tuple[float, float]]) -> Column:
    """Convert the settings to an array column of (k1, b) structs."""
    return F.array(*[F.struct(F.lit(k1), F.lit(b)) for k1, b in settings]).cast(
        "array<struct<k1: double, b: double>>"
    )


def retrieve_with_settings(
    index: TextIndex,
    queries: DataFrame,
    settings: Sequence[tuple[float, float]],
    topk: int = 10,
    tuning: RankerConfig = RankerConfig(),
) -> DataFrame:
    """Retrieve the top-k results for each (k1, b) in ``settings``, in a single pass over the postings."""
    boosted_terms = query_terms(index, queries)
    weights = {f"weight_{i}": _bm25_weight(k1, b) for i, (k1, b) in enumerate(settings)}
    postings = _get_query_postings(index, boosted_terms).select(
        "term", "doc_id", "df", "idf", "tf", "relative_length"
    )
    ranked = select_ranker(boosted_terms, postings, tuning, **weights).top_by_each(
        list(weights), topk
    )
    return ranked.withColumn(
        "setting", settings_array(settings)[F.col("weighting")]
    ).select("setting.*", *PAIR_KEYS, "rank")


def diagnose_positive_ranks(
    index: TextIndex, queries: DataFrame, qrels: DataFrame, topk: int = 10
) -> DataFrame:
    """Return each human-labelled positive's rank in the full BM25 ranking, and the ``reason`` if it misses the top k."""
    positives = distinct_positive_pairs(qrels).select("query_id", "doc_id")
    labelled_queries = queries.join(
        positives.select("query_id").distinct(), "query_id", "left_semi"
    )
    positive_ranks = build_bm25_ranker(index, labelled_queries).standings(positives)
    positive_ranks = lookup_join(
        positive_ranks,
        queries.select("query_id", F.lit(True).alias("known_claim")),
        "query_id",
    )
    positive_ranks = lookup_join(positive_ranks, index.lengths, "doc_id")
    reason = (
        F.when(F.col("known_claim").isNull(), "unknown_claim")
        .when(F.col("dl").isNull(), "unknown_doc")
        .when(F.col("full_rank").isNull(), "no_shared_term")
        .when(F.col("full_rank") > topk, "ranked_low")
        .otherwise("retrieved")
    )
    return positive_ranks.select(
        "query_id", "doc_id", "full_rank", "n_matching", reason.alias("reason")
    )
