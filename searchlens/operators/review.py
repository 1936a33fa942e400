"""Compare judge picks with human labels: agreement metrics and disagreements for manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.stats import fraction_where
from searchlens.functions.text import numeric_id_sort_keys
from searchlens.operators.joins import lookup_join, prefilter_by_keys, union_by_name
from searchlens.operators.judging import RUN_KEYS
from searchlens.operators.labels import (
    PAIR_KEYS,
    distinct_positive_pairs,
    positive_label_rows,
    with_positive_flag,
)
from searchlens.operators.windows import top_per_group
from searchlens.sources.scratch import materialize

DISAGREEMENT_OUTCOMES = ("human_only", "judge_only")
REVIEW_COUNT_COLUMNS = (
    "n_claims",
    "n_picks",
    "n_agreed",
    "n_missed",
    "n_rejudged",
    "n_same",
)

_LABEL_SOURCES = ("qrels", "judge")


def expand_pools_by_run(
    pool_rows: DataFrame, picks: DataFrame, id_col: str
) -> DataFrame:
    """Repeat pool rows for each run with picks for their query, and flag those it ``picked``, matching on ``id_col``."""
    run_pool_rows = lookup_join(
        pool_rows, picks.select(*RUN_KEYS, "query_id").distinct(), "query_id", "inner"
    )
    join_keys = [*RUN_KEYS, "query_id", id_col]
    pick_flags = picks.select(*join_keys).distinct().withColumn("picked", F.lit(True))
    return run_pool_rows.join(pick_flags, join_keys, "left").fillna(False, ["picked"])


def distinct_pooled_documents(pools: DataFrame) -> DataFrame:
    """Deduplicate each pool's documents, keeping the lowest slot."""
    return pools.groupBy(*PAIR_KEYS).agg(F.min("slot").alias("slot"))


def _outcome() -> Column:
    positive = F.col("positive")
    picked = F.col("picked")
    return (
        F.when(positive & picked, "both")
        .when(positive, "human_only")
        .when(picked, "judge_only")
        .otherwise("neither")
    )


def with_outcomes(
    documents: DataFrame, picks: DataFrame, qrels: DataFrame
) -> DataFrame:
    """Repeat distinct pooled documents per judge run and add ``outcome``, which records who selected the document."""
    return expand_pools_by_run(
        with_positive_flag(documents, qrels), picks, "doc_id"
    ).withColumn("outcome", _outcome())


def slot_outcomes(
    pool_items: DataFrame, run_picks: DataFrame, qrels: DataFrame
) -> DataFrame:
    """Return the outcome of every slot shown to one run. A document in two slots can have two outcomes."""
    pick_flags = run_picks.select("query_id", "slot", F.lit(True).alias("picked"))
    slots = with_positive_flag(pool_items, qrels).join(
        pick_flags, ["query_id", "slot"], "left"
    )
    return slots.fillna(False, ["picked"]).select(
        "query_id", "slot", "doc_id", _outcome().alias("outcome")
    )


def judge_outcomes(pools: DataFrame, picks: DataFrame, qrels: DataFrame) -> DataFrame:
    """Classify each document of each judged pool as ``both``, ``human_only``, ``judge_only`` or ``neither``."""
    return with_outcomes(distinct_pooled_documents(pools), picks, qrels).select(
        *RUN_KEYS, *PAIR_KEYS, "slot", "outcome"
    )


def disagreement_queue(
    outcomes: DataFrame, queries: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return disagreements with query and document text. ``judge_only`` marks a possible missing label, not an error."""
    disagreements = outcomes.filter(F.col("outcome").isin(*DISAGREEMENT_OUTCOMES))
    disagreements = lookup_join(
        disagreements,
        queries.select("query_id", F.col("text").alias("query_text")),
        "query_id",
        "inner",
    )
    return lookup_join(disagreements, docs, "doc_id", "inner")


def judge_recall_per_query(picks: DataFrame, qrels: DataFrame) -> DataFrame:
    """Compute recall over distinct positive documents for each run and judged query with at least one positive."""
    query_counts = with_positive_flag(
        picks.select(*RUN_KEYS, *PAIR_KEYS).distinct(), qrels
    ).groupBy(*RUN_KEYS, "query_id")
    query_counts = query_counts.agg(F.count_if("positive").alias("n_agreed"))
    query_counts = query_counts.join(
        distinct_positive_pairs(qrels)
        .groupBy("query_id")
        .agg(F.count("*").alias("n_rel")),
        "query_id",
    )
    return query_counts.select(
        *RUN_KEYS,
        "query_id",
        "n_rel",
        "n_agreed",
        (F.col("n_agreed") / F.col("n_rel")).alias("recall"),
    )


def _agreement_aggs() -> list[Column]:
    return [
        F.count("*").alias("n_picks"),
        F.count_if("positive").alias("n_agreed"),
        fraction_where(F.col("positive")).alias("agreement"),
    ]


def judge_agreement(picks: DataFrame, qrels: DataFrame, pools: DataFrame) -> DataFrame:
    """Compute the fraction of each run's picks that are positives, along with the baseline for random slot picks."""
    chance_rates = (
        with_positive_flag(pools, qrels)
        .groupBy("query_id")
        .agg(fraction_where(F.col("positive")).alias("chance"))
    )
    picks_by_run = lookup_join(
        with_positive_flag(picks, qrels), chance_rates, "query_id"
    ).groupBy(*RUN_KEYS)
    return picks_by_run.agg(
        F.count_distinct("query_id").alias("n_claims"),
        *_agreement_aggs(),
        F.avg(F.zeroifnull("chance")).alias("chance_agreement"),
    )


def agreement_by(picks: DataFrame, qrels: DataFrame, *group_cols: str) -> DataFrame:
    """Count the picks in each group, along with the number and fraction that are positives."""
    return with_positive_flag(picks, qrels).groupBy(*group_cols).agg(*_agreement_aggs())


def padding_effect(picks: DataFrame, qrels: DataFrame) -> DataFrame:
    """Compute agreement separately for each run's own picks and for the padding added during repair."""
    return agreement_by(picks, qrels, *RUN_KEYS, "padded")


def single_positive_queries(qrels: DataFrame) -> DataFrame:
    """Return the queries with exactly one positive label row, along with that row's document."""
    positives_by_query = positive_label_rows(qrels).groupBy("query_id")
    positive_counts = positives_by_query.agg(
        F.count("*").alias("n"), F.min("doc_id").alias("qrels_doc_id")
    )
    return positive_counts.filter(F.col("n") == 1).drop("n")


def _first_picks_by(picks: DataFrame, *group_cols: str) -> DataFrame:
    order_cols = [
        name for name in ("slot", "created_at", "doc_id") if name in picks.columns
    ]
    first_picks = top_per_group(picks, [*group_cols, "query_id"], order_cols, 1)
    return first_picks.select(
        *group_cols, "query_id", F.col("doc_id").alias("judge_doc_id")
    )


def first_pick_for_model(
    picks: DataFrame, model: str, prompt_v: str | None = None
) -> DataFrame:
    """Return a model's first pick per query by slot, time and document, across all prompt versions unless one is given."""
    model_picks = picks.filter(F.col("model") == model)
    return _first_picks_by(
        model_picks
        if prompt_v is None
        else model_picks.filter(F.col("prompt_v") == prompt_v)
    )


def first_pick_per_run(picks: DataFrame) -> DataFrame:
    return _first_picks_by(picks, *RUN_KEYS)


def _find_mismatched_picks(
    first_picks: DataFrame, qrels: DataFrame, queries: DataFrame, docs: DataFrame
) -> DataFrame:
    mismatches = (
        single_positive_queries(qrels)
        .join(first_picks, "query_id")
        .join(queries, "query_id", "left_semi")
    )
    mismatches = mismatches.filter(F.col("qrels_doc_id") != F.col("judge_doc_id"))
    for source in _LABEL_SOURCES:
        mismatches = lookup_join(
            mismatches,
            docs.select(F.col("doc_id").alias(f"{source}_doc_id")),
            f"{source}_doc_id",
            "left_semi",
        )
    return mismatches


def missed_positives(
    first_picks: DataFrame,
    qrels: DataFrame,
    queries: DataFrame,
    docs: DataFrame,
    limit: int | None = 10,
) -> DataFrame:
    """Return single-positive queries whose first pick differs from the label, with both documents side by side.

    The first ``limit`` rows are returned, or all if it is ``None``. Rows are selected on ids alone, so the texts for a
    small selection are fetched without shuffling the corpus.
    """
    mismatches = _find_mismatched_picks(first_picks, qrels, queries, docs)
    selected = materialize(
        mismatches
        if limit is None
        else mismatches.orderBy(*numeric_id_sort_keys("query_id")).limit(limit)
    )
    doc_cols = ("doc_id", "title", "text")
    text_lookups = {
        "query_id": queries.select("query_id", F.col("text").alias("query_text"))
    }
    for source in _LABEL_SOURCES:
        text_lookups[f"{source}_doc_id"] = docs.select(
            *[F.col(name).alias(f"{source}_{name}") for name in doc_cols]
        )
    enriched = selected
    for join_key, lookup_df in text_lookups.items():
        enriched = enriched.join(
            prefilter_by_keys(lookup_df, selected, join_key), join_key
        )
    run_cols = [name for name in RUN_KEYS if name in first_picks.columns]
    return enriched.select(
        *run_cols,
        "query_id",
        "query_text",
        *[f"{source}_{name}" for source in _LABEL_SOURCES for name in doc_cols],
    )


def review_counts_per_claim(
    picks: DataFrame,
    previous_picks: DataFrame,
    qrels: DataFrame,
    queries: DataFrame,
    docs: DataFrame,
) -> DataFrame:
    """Compute ``REVIEW_COUNT_COLUMNS`` per run and claim of materialized ``picks``. The counts sum to run-level totals.

    A claim counts toward ``n_rejudged`` if the same run has ``previous_picks`` for it, and toward ``n_same`` if both
    sets of picks contain the same documents.
    """
    claim_keys = [*RUN_KEYS, "query_id"]
    previous_docs = previous_picks.join(
        picks.select(*claim_keys).distinct(), claim_keys, "left_semi"
    ).select(*claim_keys, "doc_id")
    picks_by_doc = union_by_name(
        [with_positive_flag(picks.select(*claim_keys, "doc_id"), qrels), previous_docs]
    ).groupBy(*claim_keys, "doc_id")
    doc_counts = picks_by_doc.agg(
        F.count("positive").alias("n_picks"),
        F.count_if("positive").alias("n_agreed"),
        F.bool_or(F.col("positive").isNull()).alias("picked_before"),
    )
    claim_counts = doc_counts.groupBy(*claim_keys).agg(
        F.lit(1).alias("n_claims"),
        F.sum("n_picks").alias("n_picks"),
        F.sum("n_agreed").alias("n_agreed"),
        F.bool_or("picked_before").alias("n_rejudged"),
        F.bool_and(F.col("picked_before") & (F.col("n_picks") > 0)).alias("n_same"),
    )
    mismatches = _find_mismatched_picks(
        first_pick_per_run(picks), qrels, queries, docs
    ).select(*claim_keys, F.lit(1).alias("n_missed"))
    count_cols = [
        F.zeroifnull(F.col(name).cast("long")).alias(name)
        for name in REVIEW_COUNT_COLUMNS
    ]
    return claim_counts.join(mismatches, claim_keys, "left").select(
        *claim_keys, *count_cols
    )


def run_review(totals: DataFrame) -> DataFrame:
    """Compute agreement and repeatability for the runs that have picks, from their summed ``review_counts_per_claim``."""
    agreement = (F.col("n_agreed") / F.col("n_picks")).alias("agreement")
    same_picks_rate = F.try_divide("n_same", "n_rejudged").alias("same_picks_rate")
    runs = totals.filter(F.col("n_picks") > 0)
    return runs.select(
        *RUN_KEYS,
        "n_claims",
        "n_picks",
        "n_agreed",
        agreement,
        "n_missed",
        "n_rejudged",
        same_picks_rate,
    )
