"""Jobs that compare the stored ``judge_picks`` against the human labels and across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.functions.text import numeric_id_sort_keys
from searchlens.models.consensus import estimate_consensus
from searchlens.operators import judge_bias, review
from searchlens.operators.joins import prefilter_by_keys
from searchlens.operators.judging import RUN_KEYS
from searchlens.plans.judging import DEFAULT_MODEL
from searchlens.sources.tables import Folder


def judge_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every pooled document as selected by the humans only, the judge only, both or neither."""
    return review.judge_outcomes(
        *Folder(spark, source_dir).read_all("judge_pools", "judge_picks", "qrels")
    )


def judge_recall_per_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each run's recall of the human positives, per claim."""
    return review.judge_recall_per_query(
        *Folder(spark, source_dir).read_all("judge_picks", "qrels")
    )


def judge_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each run's overall agreement with the human labels, alongside a random baseline."""
    return review.judge_agreement(
        *Folder(spark, source_dir).read_all("judge_picks", "qrels", "judge_pools")
    )


def read_disputes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the pooled documents on which a run disagrees with the human labels, with their texts."""
    pools, queries, docs = Folder(spark, source_dir).read_all(
        "judge_pools", "eval_queries", "corpus_docs"
    )
    return review.disagreement_queue(
        judge_outcomes(spark, source_dir),
        queries,
        prefilter_by_keys(docs, pools, "doc_id"),
    )


def disagreement_queue(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the pooled documents on which a run disagrees with the human labels, with their texts, for review."""
    queue = read_disputes(spark, source_dir)
    return Folder(spark, output_dir).publish(
        "disagreement_queue",
        queue,
        [*RUN_KEYS, *numeric_id_sort_keys("query_id"), "slot"],
    )


def single_positive_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the claims with exactly one positive label, where judge misses are easiest to analyze."""
    return review.single_positive_queries(Folder(spark, source_dir).read("qrels"))


def first_pick(
    spark: SparkSession,
    source_dir: str,
    model: str = DEFAULT_MODEL,
    prompt_v: str | None = None,
) -> DataFrame:
    """Return the given model's first pick for each claim."""
    return review.first_pick_for_model(
        Folder(spark, source_dir).read("judge_picks"), model, prompt_v
    )


def publish_missed_positives(missed_positives: DataFrame, out: Folder) -> DataFrame:
    return out.publish(
        "missed_positives",
        missed_positives,
        numeric_id_sort_keys("query_id"),
        single_file=True,
    )


def export_missed_positives(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    model: str = DEFAULT_MODEL,
    prompt_v: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Publish the first ``limit`` single-positive claims where the model's first pick differs, with both documents."""
    collection = Folder(spark, source_dir).read_all(
        "qrels", "eval_queries", "corpus_docs"
    )
    missed_positives = review.missed_positives(
        first_pick(spark, source_dir, model, prompt_v), *collection, limit
    )
    return publish_missed_positives(missed_positives, Folder(spark, output_dir))


def slot_position_bias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure whether a run favours certain positions in the prompt, regardless of relevance."""
    return judge_bias.slot_position_bias(
        *Folder(spark, source_dir).read_all("judge_picks", "judge_pools", "qrels")
    )


def judge_keyword_bias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each run's keyword bias by comparing keyword overlap across the four outcome categories."""
    source = Folder(spark, source_dir)
    tables = source.read_all("judge_picks", "judge_pools", "qrels", "eval_queries")
    return judge_bias.judge_keyword_bias(*tables, source.read_spread("corpus_docs"))


def inter_judge_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute chance-corrected agreement (Cohen's kappa) between each pair of runs."""
    return judge_bias.inter_judge_agreement(
        *Folder(spark, source_dir).read_all("judge_picks", "judge_pools")
    )


def prompt_version_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each model's agreement with the human labels across prompt versions, per claim."""
    return judge_bias.compare_prompt_versions(
        *Folder(spark, source_dir).read_all("judge_picks", "qrels")
    )


def judge_consensus_em(
    spark: SparkSession, source_dir: str, passes: int = 20
) -> DataFrame:
    """Combine all runs into one relevance probability per pooled document, weighting runs by reliability."""
    votes = judge_bias.collect_votes(
        *Folder(spark, source_dir).read_all("judge_picks", "judge_pools")
    )
    return estimate_consensus(votes, passes)
