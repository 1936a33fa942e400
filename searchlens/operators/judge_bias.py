"""Judge reliability metrics: position and keyword bias, inter-judge agreement and prompt version comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.stats import array_sum, ordered_pairs, fraction_where, total
from searchlens.operators.indexing import with_word_overlap
from searchlens.operators.joins import prefilter_by_keys
from searchlens.operators.judging import RUN_KEYS
from searchlens.operators.labels import PAIR_KEYS, with_positive_flag
from searchlens.operators.review import (
    expand_pools_by_run,
    with_outcomes,
    distinct_pooled_documents,
)


def slot_position_bias(
    picks: DataFrame, pools: DataFrame, qrels: DataFrame
) -> DataFrame:
    """Compute the pick rate per run and slot, both overall and for non-positive documents."""
    slots = expand_pools_by_run(
        with_positive_flag(pools, qrels), picks, "slot"
    ).groupBy(*RUN_KEYS, "slot")
    return slots.agg(
        F.count("*").alias("n_offered"),
        F.count_if("positive").alias("n_positive"),
        F.count_if("picked").alias("n_picked"),
        fraction_where(F.col("picked")).alias("pick_rate"),
        fraction_where(F.when(~F.col("positive"), F.col("picked"))).alias(
            "non_positive_pick_rate"
        ),
    )


def judge_keyword_bias(
    picks: DataFrame,
    pools: DataFrame,
    qrels: DataFrame,
    queries: DataFrame,
    docs: DataFrame,
) -> DataFrame:
    """Compute mean word overlap per run and outcome. High overlap for ``judge_only`` indicates keyword bias."""
    documents = with_word_overlap(
        distinct_pooled_documents(pools),
        queries,
        prefilter_by_keys(docs, pools, "doc_id"),
    )
    by_outcome = with_outcomes(documents, picks, qrels).groupBy(*RUN_KEYS, "outcome")
    by_outcome = by_outcome.agg(
        F.count("overlap").alias("n_items"), F.avg("overlap").alias("avg_overlap")
    )
    return by_outcome.filter(F.col("n_items") > 0)


def collect_votes(picks: DataFrame, pools: DataFrame) -> DataFrame:
    """Collect ``votes``, a sorted array of (run, picked) structs, for each pooled document of a judged query."""
    votes = F.sort_array(
        F.collect_list(F.struct(F.struct(*RUN_KEYS).alias("run"), "picked"))
    )
    return (
        expand_pools_by_run(distinct_pooled_documents(pools), picks, "doc_id")
        .groupBy(*PAIR_KEYS)
        .agg(votes.alias("votes"))
    )


def inter_judge_agreement(picks: DataFrame, pools: DataFrame) -> DataFrame:
    """Compute Cohen's kappa for each pair of runs, over the documents shown to both.

    Documents are first aggregated by vote pattern, so that runs are paired on a small table.
    """
    patterns = collect_votes(picks, pools).groupBy("votes").count()
    paired = patterns.select("count", F.inline(ordered_pairs("votes")))
    picked_a = F.col("a.picked")
    picked_b = F.col("b.picked")
    run_cols = [
        F.col(f"{side}.run.{name}").alias(f"{name}_{side}")
        for side in "ab"
        for name in RUN_KEYS
    ]
    counts = paired.groupBy(*run_cols).agg(
        total("count").alias("n_items"),
        total("count", where=picked_a & picked_b).alias("n_both"),
        total("count", where=picked_a & ~picked_b).alias("n_only_a"),
        total("count", where=~picked_a & picked_b).alias("n_only_b"),
    )
    rate_a, rate_b = (
        (F.col("n_both") + F.col(f"n_only_{side}")) / F.col("n_items") for side in "ab"
    )
    observed_disagreement = (F.col("n_only_a") + F.col("n_only_b")) / F.col("n_items")
    expected_disagreement = rate_a * (1 - rate_b) + (1 - rate_a) * rate_b
    return counts.withColumn(
        "kappa", 1 - F.try_divide(observed_disagreement, expected_disagreement)
    )


def compare_prompt_versions(picks: DataFrame, qrels: DataFrame) -> DataFrame:
    """Report, per model, prompt version pair and query, whether the later version agrees more with the human labels.

    Documents are pre-aggregated by the set of versions that picked them, so only the counts are collected per query.
    """
    documents = picks.groupBy("model", *PAIR_KEYS).agg(
        F.sort_array(F.collect_set("prompt_v")).alias("versions")
    )
    counts = with_positive_flag(documents, qrels).groupBy(
        "model", "query_id", "versions"
    )
    counts = counts.agg(
        F.count("*").alias("n_docs"), F.count_if("positive").alias("n_agreed")
    )
    by_query = counts.groupBy("model", "query_id")
    by_query = by_query.agg(
        F.collect_list(F.struct("versions", "n_docs", "n_agreed")).alias("tallies")
    )
    by_query = by_query.withColumn(
        "versions", F.array_distinct(F.flatten("tallies.versions"))
    )
    paired = by_query.select(
        "*", F.inline(ordered_pairs("versions")).alias("prompt_a", "prompt_b")
    )

    def sum_for_versions(metric: str, *versions: str) -> Column:
        matching = F.filter(
            "tallies",
            lambda entry: F.size(F.array_except(F.array(*versions), entry.versions))
            == 0,
        )
        return array_sum(matching.getField(metric), "long")

    compared = paired.select(
        "model",
        "prompt_a",
        "prompt_b",
        "query_id",
        sum_for_versions("n_agreed", "prompt_a").alias("agreed_a"),
        sum_for_versions("n_agreed", "prompt_b").alias("agreed_b"),
        sum_for_versions("n_docs", "prompt_a", "prompt_b").alias("n_common"),
    )
    delta = F.col("agreed_b") - F.col("agreed_a")
    return compared.withColumn(
        "change", F.when(delta > 0, "better").when(delta < 0, "worse").otherwise("same")
    )
