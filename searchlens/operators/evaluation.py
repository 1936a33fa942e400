"""Evaluation of ranked candidate lists against human relevance labels.

Every query with a positive label is evaluated, and scores 0 if a retriever has no hits or no results for it. Only hits
are materialized: each mean is the sum over hits divided by the number of evaluated queries.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.stats import ordered_pairs, total
from searchlens.operators.joins import cross_join_dimension, lookup_join, union_by_name
from searchlens.operators.judging import RUN_KEYS
from searchlens.operators.labels import (
    PAIR_KEYS,
    label_counts,
    distinct_positive_pairs,
    positives_per_query,
)
from searchlens.operators.windows import add_running_sums, top_per_group
from searchlens.sources.scratch import materialize

CUTOFF = 10
CUTOFFS = (1, 3, 5, 10, 20)


def compute_retrieval_hits(
    candidates: DataFrame, qrels: DataFrame, k: int = CUTOFF
) -> DataFrame:
    """Per query with a positive, count all positives and those in one retriever's top ``k``, with their best rank."""
    retrieved = (
        candidates.where(F.col("rank").between(1, k))
        .groupBy(*PAIR_KEYS)
        .agg(F.min("rank").alias("rank"))
    )
    by_query = (
        distinct_positive_pairs(qrels)
        .join(retrieved, PAIR_KEYS, "left")
        .groupBy("query_id")
    )
    return by_query.agg(
        total("n_labels").alias("n_rel"),
        total("n_labels", where=F.col("rank").isNotNull()).alias("n_rel_retrieved"),
        F.min("rank").alias("best_rank"),
    )


def compute_hits_by_source(
    candidates: DataFrame, qrels: DataFrame, k: int = CUTOFF
) -> DataFrame:
    """Like ``compute_retrieval_hits``, but per candidate ``source``, including queries the source has no results for."""
    hits = (
        candidates.where(F.col("rank").between(1, k))
        .join(distinct_positive_pairs(qrels), PAIR_KEYS)
        .groupBy("source", "query_id")
    )
    hits = hits.agg(
        F.sum("n_labels").alias("n_rel_retrieved"), F.min("rank").alias("best_rank")
    )
    grid = cross_join_dimension(positives_per_query(qrels), candidates.select("source"))
    return grid.join(hits, ["source", "query_id"], "left").fillna(
        0, ["n_rel_retrieved"]
    )


def eval_per_query(hits: DataFrame, k: int = CUTOFF) -> DataFrame:
    """Add recall and reciprocal rank to the output of ``compute_retrieval_hits``."""
    recall = F.col("n_rel_retrieved") / F.col("n_rel")
    reciprocal_rank = F.zeroifnull(1.0 / F.col("best_rank"))
    return hits.withColumns({f"recall_at_{k}": recall, f"mrr_at_{k}": reciprocal_rank})


def mean_score_aggs(k: int = CUTOFF) -> list[Column]:
    """Return aggregates that macro-average the ``eval_per_query`` metrics, weighting each query equally."""
    return [
        F.avg(metric).alias(f"avg_{metric}")
        for metric in (f"recall_at_{k}", f"mrr_at_{k}")
    ]


def eval_summary(per_query: DataFrame, k: int = CUTOFF, *per: str) -> DataFrame:
    """Compute the unweighted means of ``eval_per_query`` and the query count, optionally grouped by ``per``."""
    return per_query.groupBy(*per).agg(
        *mean_score_aggs(k), F.count("*").alias("n_queries")
    )


def _hit_scores(
    candidates: DataFrame,
    qrels: DataFrame,
    system_cols: Sequence[str],
    cutoffs: Sequence[int],
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute ``recall`` and ``best_rank`` per system, cutoff ``k`` and query with at least one retrieved positive."""
    hits = candidates.where(F.col("rank").between(1, max(cutoffs))).join(
        distinct_positive_pairs(qrels, *per), PAIR_KEYS
    )
    hits = hits.withColumn("k", F.explode(F.lit(list(cutoffs)))).where(
        F.col("rank") <= F.col("k")
    )
    hits = hits.groupBy(*system_cols, "k", *per, "query_id")
    hits = hits.agg(
        F.sum("n_labels").alias("n_rel_retrieved"), F.min("rank").alias("best_rank")
    )
    hits = lookup_join(
        hits, positives_per_query(qrels, *per), [*per, "query_id"], "inner"
    )
    return hits.withColumn("recall", F.col("n_rel_retrieved") / F.col("n_rel"))


def _query_counts(
    qrels: DataFrame, systems: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    return cross_join_dimension(
        positives_per_query(qrels, *per)
        .groupBy(*per)
        .agg(F.count("*").alias("n_queries")),
        systems,
    )


def _mean_over_queries(sum_of_hits: str) -> Column:
    return F.try_divide(F.zeroifnull(sum_of_hits), "n_queries").alias(sum_of_hits)


def summarize_systems(
    candidates: DataFrame,
    qrels: DataFrame,
    cutoffs: Sequence[int] = (CUTOFF,),
    systems: DataFrame | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute mean recall, MRR and hit rate for each system at each cutoff.

    The columns of ``systems`` identify each system in ``candidates`` and default to ``source``. ``per`` lists
    additional label columns to group by, such as the split.
    """
    systems = candidates.select("source") if systems is None else systems
    cutoffs = sorted(set(cutoffs))
    keys = [*systems.columns, "k", *per]
    sums = _hit_scores(candidates, qrels, systems.columns, cutoffs, per).groupBy(*keys)
    sums = sums.agg(
        F.sum("recall").alias("avg_recall"),
        F.sum(1.0 / F.col("best_rank")).alias("avg_mrr"),
        F.count("*").alias("hit_rate"),
    )
    grid = _query_counts(qrels, systems, per).withColumn("k", F.explode(F.lit(cutoffs)))
    means = map(_mean_over_queries, ["avg_recall", "avg_mrr", "hit_rate"])
    return grid.join(sums, keys, "left").select(*keys, "n_queries", *means)


def _evaluate_label_sets(
    candidates: DataFrame,
    label_sets: dict[str, DataFrame],
    k: int,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute each source's mean recall and MRR for several named label sets covering the same queries."""
    summaries = union_by_name(
        summarize_systems(candidates, labels, [k], per=per).withColumn(
            "labels", F.lit(name)
        )
        for name, labels in label_sets.items()
    )
    means = [
        F.max(F.when(F.col("labels") == name, F.col(f"avg_{metric}"))).alias(
            f"{metric}_{name}"
        )
        for metric in ("recall", "mrr")
        for name in label_sets
    ]
    return summaries.groupBy(*per, "source", "n_queries").agg(*means)


def evaluate_with_added_labels(
    candidates: DataFrame, qrels: DataFrame, added_labels: DataFrame, k: int = CUTOFF
) -> DataFrame:
    """Evaluate each source with and without ``added_labels``, on the queries that already have a positive."""
    added_labels = materialize(
        lookup_join(added_labels, positives_per_query(qrels), "query_id", "left_semi")
    )
    return _evaluate_label_sets(
        candidates, {"before": qrels, "after": union_by_name([qrels, added_labels])}, k
    )


def evaluate_by_judge(
    candidates: DataFrame, qrels: DataFrame, picks: DataFrame, k: int = CUTOFF
) -> DataFrame:
    """Evaluate each source against the human labels and each judge run's picks, on the queries covered by both."""
    judge_labels = lookup_join(
        picks.select(*RUN_KEYS, *PAIR_KEYS).distinct(),
        positives_per_query(qrels),
        "query_id",
        "left_semi",
    )
    judge_labels = materialize(judge_labels.withColumn("relevance", F.lit(1)))
    human_labels = lookup_join(
        qrels,
        judge_labels.select(*RUN_KEYS, "query_id").distinct(),
        "query_id",
        "inner",
    )
    return _evaluate_label_sets(
        candidates, {"human": human_labels, "judge": judge_labels}, k, per=RUN_KEYS
    )


def graded_metrics(
    candidates: DataFrame, qrels: DataFrame, k: int = CUTOFF
) -> DataFrame:
    """Compute each source's mean nDCG, MAP and precision over ranks 1 to ``k``.

    Unlike recall and reciprocal rank, these metrics count each positive document once, at its highest relevance grade.
    A result's position is its input rank, so gaps are preserved. Ties take the next free positions in ``doc_id`` order.
    """
    grades = (
        qrels.where(F.col("relevance") > 0)
        .groupBy(*PAIR_KEYS)
        .agg(F.max("relevance").alias("grade"))
    )
    dcg = F.sum(F.col("grade") / F.log2(F.col("place") + 1))
    ideal = top_per_group(grades, ["query_id"], [F.desc("grade")], k, "place").groupBy(
        "query_id"
    )
    ideal = ideal.agg(dcg.alias("ideal_dcg")).join(
        grades.groupBy("query_id").count(), "query_id"
    )

    ranked = candidates.where(F.col("rank").between(1, k))
    top_results = top_per_group(
        ranked, ["source", "query_id"], ["rank", "doc_id"], k, "turn"
    )
    gap_offset = F.max(F.col("rank") - F.col("turn")).over(
        Window.partitionBy("source", "query_id").orderBy("rank", "doc_id")
    )
    top_results = top_results.withColumn("place", F.col("turn") + gap_offset).where(
        F.col("place") <= k
    )
    hits = top_per_group(
        top_results.join(grades, PAIR_KEYS),
        ["source", "query_id"],
        ["place"],
        k,
        "hit_no",
    )
    hits = hits.groupBy("source", "query_id").agg(
        dcg.alias("dcg"),
        F.sum(F.col("hit_no") / F.col("place")).alias("precisions"),
        F.count("*").alias("n_hits"),
    )
    metrics = {
        f"ndcg_at_{k}": F.col("dcg") / F.col("ideal_dcg"),
        f"map_at_{k}": F.col("precisions") / F.col("count"),
        f"precision_at_{k}": F.col("n_hits") / k,
    }
    sums = (
        hits.join(ideal, "query_id")
        .groupBy("source")
        .agg(*[F.sum(expr).alias(name) for name, expr in metrics.items()])
    )
    source_totals = _query_counts(qrels, candidates.select("source")).join(
        sums, "source", "left"
    )
    return source_totals.select(
        "source", "n_queries", *map(_mean_over_queries, metrics)
    )


def _count_rank_outcomes(candidates: DataFrame, qrels: DataFrame, k: int) -> DataFrame:
    """Count queries per distinct ``ranks`` value, a map from each source to its best rank of a positive."""
    hits = candidates.where(F.col("rank").between(1, k)).join(
        distinct_positive_pairs(qrels), PAIR_KEYS, "right"
    )
    best_ranks = hits.groupBy("query_id", "source").agg(F.min("rank").alias("rank"))
    rank_entries = F.sort_array(
        F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "rank")))
    )
    outcomes = (
        best_ranks.groupBy("query_id")
        .agg(rank_entries.alias("ranks"))
        .groupBy("ranks")
        .count()
    )
    return outcomes.withColumn("ranks", F.map_from_entries("ranks"))


def _reciprocal_rank_difference() -> Column:
    """Compute 1/a - 1/b with a single division, so that equal differences round to the same double."""
    a = F.col("ranks")[F.col("source_a")]
    b = F.col("ranks")[F.col("source_b")]
    return F.coalesce((b - a) / (a * b), 1 / a, -1 / b, F.lit(0.0))


def compare_retrieval_runs(
    candidates: DataFrame, qrels: DataFrame, k: int = CUTOFF
) -> DataFrame:
    """Run a paired t-test on reciprocal rank for each pair of sources.

    Queries are pre-aggregated by rank outcome, so source pairs are cross joined with that small table, not every query.
    """
    sources = candidates.agg(F.collect_set("source").alias("names"))
    pairs = sources.select(
        F.inline(ordered_pairs("names")).alias("source_a", "source_b")
    )
    diffs = cross_join_dimension(
        _count_rank_outcomes(candidates, qrels, k), pairs
    ).withColumn("diff", _reciprocal_rank_difference())
    diffs = diffs.groupBy(*pairs.columns, "diff").agg(F.sum("count").alias("n"))

    diff = F.col("diff")
    n = F.col("n")
    pair_window = Window.partitionBy(*pairs.columns)
    mean = F.sum(diff * n).over(pair_window) / F.sum(n).over(pair_window)
    diffs = pairs.join(diffs, pairs.columns, "left").withColumn("mean", mean)
    variance = F.try_divide(F.sum(n * (diff - F.col("mean")) ** 2), F.sum(n) - 1)
    return diffs.groupBy(*pairs.columns).agg(
        total(n).alias("n_queries"),
        total(n, where=diff > 0).alias("wins"),
        total(n, where=diff < 0).alias("losses"),
        total(n, where=diff == 0).alias("ties"),
        F.max("mean").alias("mean_diff"),
        F.when(F.count(diff) > 1, F.max("mean") / F.sqrt(variance / F.sum(n))).alias(
            "t_statistic"
        ),
    )


def label_coverage(candidates: DataFrame, qrels: DataFrame) -> DataFrame:
    """Count relevant, non-relevant and unjudged results per source and rank, according to the human labels."""
    rank_counts = lookup_join(
        candidates, label_counts(qrels, *PAIR_KEYS), PAIR_KEYS
    ).groupBy("source", "rank")
    rank_counts = rank_counts.agg(
        F.count("*").alias("n_results"),
        F.count_if(F.col("n_positive") > 0).alias("n_relevant"),
        F.count_if(F.col("n_positive") == 0).alias("n_rejected"),
        F.count_if(F.col("n_positive").isNull()).alias("n_unjudged"),
    )
    cumulative = add_running_sums(
        materialize(rank_counts),
        ["source"],
        ["rank"],
        results="n_results",
        unjudged="n_unjudged",
    )
    judged_share = (F.col("results") - F.col("unjudged")) / F.col("results")
    return cumulative.select(
        *rank_counts.columns, judged_share.alias("judged_share_so_far")
    )


def bootstrap_intervals(
    candidates: DataFrame,
    qrels: DataFrame,
    k: int = CUTOFF,
    n_resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute percentile bootstrap confidence intervals for each source's mean recall and MRR.

    Both metrics take few distinct values. Sampling queries with replacement is equivalent to one multinomial draw over
    the histogram of those values, so the resampling cost is independent of the number of queries.
    """
    metrics = {
        f"recall_at_{k}": F.col("recall"),
        f"mrr_at_{k}": 1.0 / F.col("best_rank"),
    }
    scores = _hit_scores(candidates, qrels, ["source"], [k]).withColumns(metrics)
    histograms = (
        scores.unpivot("source", list(metrics), "metric", "value")
        .groupBy("source", "metric", "value")
        .count()
    )
    grid = _query_counts(qrels, candidates.select("source")).where(
        F.col("n_queries") > 0
    )
    grid = grid.withColumn("metric", F.explode(F.lit(list(metrics))))

    def compute_interval(key: tuple[str, str], histogram: pd.DataFrame) -> pd.DataFrame:
        n_queries = int(histogram["n_queries"].iloc[0])
        histogram = histogram.dropna().sort_values("value")
        values = np.append(histogram["value"].to_numpy(float), 0.0)
        probabilities = (
            np.append(
                histogram["count"].to_numpy(float), n_queries - histogram["count"].sum()
            )
            / n_queries
        )
        rng = np.random.default_rng([seed, zlib.crc32("\0".join(key).encode())])
        means = [
            rng.multinomial(n_queries, probabilities) @ values / n_queries
            for _ in range(n_resamples)
        ]
        ci_low, ci_high = np.quantile(
            means, [(1 - confidence) / 2, (1 + confidence) / 2]
        )
        return pd.DataFrame(
            [(*key, n_queries, probabilities @ values, ci_low, ci_high)]
        )

    schema = "source STRING, metric STRING, n_queries BIGINT, mean_value DOUBLE, ci_low DOUBLE, ci_high DOUBLE"
    groups = grid.join(histograms, ["source", "metric"], "left").groupBy(
        "source", "metric"
    )
    return groups.applyInPandas(compute_interval, schema)
