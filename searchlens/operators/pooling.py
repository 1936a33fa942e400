"""Build judging pools: the numbered documents shown to a judge for each query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.operators.joins import lookup_join, prefilter_by_keys
from searchlens.operators.labels import (
    PAIR_KEYS,
    positive_counts,
    distinct_positive_pairs,
    positives_per_query,
    positive_label_rows,
)
from searchlens.operators.ranking import top_k_per_query
from searchlens.operators.windows import add_group_row_number, top_per_group
from searchlens.sources.scratch import materialize

POOL_SIZE = 10
DEEP_POOL_SIZE = 20

# Sources whose rankings are derived from other rankings. They are not combined again.
COMBINED_SOURCES = FUSED, RERANKED = "fused", "reranked"


def fuse_runs(
    candidates: DataFrame, top_k: int = POOL_SIZE, rank_constant: int = 60
) -> DataFrame:
    """Merge all sources into one ranking per query by reciprocal rank fusion (Cormack, Clarke and Buettcher, 2009)."""
    rrf_score = F.sum(1 / (F.col("rank").cast("long") + rank_constant))
    fused = top_k_per_query(
        candidates.filter(F.col("rank") >= 1)
        .groupBy(*PAIR_KEYS)
        .agg(rrf_score.alias("score")),
        top_k,
    )
    return fused.select(*PAIR_KEYS, "rank", F.lit(FUSED).alias("source"))


def assign_positive_slots(qrels: DataFrame) -> DataFrame:
    """Assign each positive label row a 1-based slot, ordered by document id as a string. Positives are never truncated."""
    numbered = add_group_row_number(
        positive_label_rows(qrels), ["query_id"], ["doc_id"], "slot"
    )
    return numbered.select(*PAIR_KEYS, F.col("slot").cast("int"))


def _fill_slots(
    candidates: DataFrame, used_slot_counts: DataFrame, pool_size: int
) -> DataFrame:
    """Assign candidates in rank order to the slots after each query's first ``n_taken``, up to ``pool_size``."""
    top_candidates = top_per_group(
        candidates, ["query_id"], ["rank", "doc_id"], pool_size, "turn"
    )
    assigned = top_candidates.join(used_slot_counts, "query_id").select(
        *PAIR_KEYS, (F.col("n_taken") + F.col("turn")).cast("int").alias("slot")
    )
    return assigned.filter(F.col("slot") <= pool_size)


def select_pool_candidates(
    queries: DataFrame,
    qrels: DataFrame,
    candidates: DataFrame,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Assign the top-ranked non-positive candidates to the slots remaining after the positives."""
    non_positives = candidates.select(*PAIR_KEYS, "rank").join(
        distinct_positive_pairs(qrels), PAIR_KEYS, "left_anti"
    )
    return _fill_slots(
        non_positives,
        positive_counts(queries, qrels).withColumnRenamed("n_pos", "n_taken"),
        pool_size,
    )


def judge_set(
    queries: DataFrame,
    qrels: DataFrame,
    candidates: DataFrame,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Build each query's pool from all its positives, then candidates. It can be larger or smaller than ``pool_size``."""
    fill_rows = select_pool_candidates(
        queries, qrels, candidates, pool_size
    ).withColumn("source", F.lit("bm25_fill"))
    return (
        assign_positive_slots(qrels)
        .withColumn("source", F.lit("qrels_pos"))
        .unionByName(fill_rows)
    )


def shuffle_slots(pools: DataFrame, seed: int = 0) -> DataFrame:
    """Randomly permute each pool's slots, keeping the original slot as ``base_slot``.

    Listing positives first would inflate the scores of a judge that is biased towards early slots or whose answer is
    padded.
    """
    pools = materialize(pools.withColumnRenamed("slot", "base_slot"))
    sort_key = F.xxhash64(F.lit(seed), "query_id", "base_slot")
    shuffled = add_group_row_number(
        pools, ["query_id"], [sort_key, "base_slot"], "slot"
    )
    return shuffled.select(
        "query_id", "base_slot", "doc_id", "source", F.col("slot").cast("int")
    )


def select_pool_additions(
    pools: DataFrame,
    qrels: DataFrame,
    candidates: DataFrame,
    pool_size: int = DEEP_POOL_SIZE,
) -> DataFrame:
    """Return the rows to append to existing pools: all missing positives, then the top candidates from any source."""
    pooled_pairs = pools.select(*PAIR_KEYS).distinct()
    last_slots = pools.groupBy("query_id").agg(F.max("slot").alias("last_slot"))
    positives = distinct_positive_pairs(qrels).select(*PAIR_KEYS)

    missing_positives = materialize(
        lookup_join(
            positives.join(pooled_pairs, PAIR_KEYS, "left_anti"),
            last_slots,
            "query_id",
            "inner",
        )
    )
    added_positives = add_group_row_number(
        missing_positives, ["query_id"], ["doc_id"], "turn"
    )
    added_positives = added_positives.select(
        *PAIR_KEYS, (F.col("last_slot") + F.col("turn")).cast("int").alias("slot")
    )

    used_slot_counts = last_slots.join(
        missing_positives.groupBy("query_id").count(), "query_id", "left"
    )
    used_slot_counts = used_slot_counts.select(
        "query_id", (F.col("last_slot") + F.zeroifnull("count")).alias("n_taken")
    )
    best_ranks = candidates.groupBy(*PAIR_KEYS).agg(F.min("rank").alias("rank"))
    fill_rows = _fill_slots(
        best_ranks.join(pooled_pairs, PAIR_KEYS, "left_anti").join(
            positives, PAIR_KEYS, "left_anti"
        ),
        used_slot_counts,
        pool_size,
    )
    return added_positives.withColumn("source", F.lit("qrels_pos")).unionByName(
        fill_rows.withColumn("source", F.lit("run_fill"))
    )


def filter_slots_with_docs(pools: DataFrame, docs: DataFrame) -> DataFrame:
    """Keep the pool rows whose document exists. Dropped rows leave gaps; slots are never renumbered."""
    return lookup_join(
        pools.select(*PAIR_KEYS, "slot"),
        prefilter_by_keys(docs.select("doc_id"), pools, "doc_id"),
        "doc_id",
        "left_semi",
    )


def pool_requirements(shown_slots: DataFrame, qrels: DataFrame) -> DataFrame:
    """Return ``n_rel`` (documents to pick) and ``pool_size`` (documents shown) for each query that can be judged."""
    pool_sizes = shown_slots.groupBy("query_id").agg(
        F.count("*").cast("int").alias("pool_size")
    )
    return positives_per_query(qrels).join(pool_sizes, "query_id")


def build_judge_items(
    pools: DataFrame, queries: DataFrame, docs: DataFrame, qrels: DataFrame
) -> DataFrame:
    """Enrich pool rows with query text, positive count and document title and text, for known queries with a positive."""
    claims = queries.select("query_id", F.col("text").alias("query_text")).join(
        positives_per_query(qrels), "query_id"
    )
    items = lookup_join(
        lookup_join(pools, claims, "query_id", "inner"),
        prefilter_by_keys(docs, pools, "doc_id"),
        "doc_id",
        "inner",
    )
    return items.select(
        "query_id", "query_text", "n_rel", "doc_id", "title", "text", "slot"
    )
