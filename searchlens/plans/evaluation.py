"""Evaluate the ranked lists in ``candidate_runs`` against the human labels in ``qrels``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.text import numeric_id_sort_keys
from searchlens.operators import evaluation, labels
from searchlens.operators.evaluation import CUTOFF, CUTOFFS
from searchlens.sources.tables import Folder

DEFAULT_RETRIEVER = "lexical"


def read_run(source: Folder, retriever: str) -> DataFrame:
    """Read the ranked lists for one retriever."""
    return source.read("candidate_runs").filter(F.col("source") == retriever)


def _read_runs_and_qrels(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return Folder(spark, source_dir).read_all("candidate_runs", "qrels")


def retrieval_hits(
    spark: SparkSession,
    source_dir: str,
    retriever: str = DEFAULT_RETRIEVER,
    k: int = CUTOFF,
) -> DataFrame:
    """Return the positive count, top-``k`` hit count and best rank per claim with a positive, for one retriever."""
    source = Folder(spark, source_dir)
    return evaluation.compute_retrieval_hits(
        read_run(source, retriever), source.read("qrels"), k
    )


def eval_per_query(
    spark: SparkSession,
    source_dir: str,
    retriever: str = DEFAULT_RETRIEVER,
    k: int = CUTOFF,
) -> DataFrame:
    """Compute one retriever's recall and reciprocal rank per claim, sorted by numeric query ID."""
    per_query = evaluation.eval_per_query(
        retrieval_hits(spark, source_dir, retriever, k), k
    )
    return per_query.drop("best_rank").orderBy(*numeric_id_sort_keys("query_id"))


def eval_summary(
    spark: SparkSession,
    source_dir: str,
    retriever: str = DEFAULT_RETRIEVER,
    k: int = CUTOFF,
) -> DataFrame:
    """Compute one retriever's mean recall and mean reciprocal rank."""
    return evaluation.eval_summary(
        evaluation.eval_per_query(retrieval_hits(spark, source_dir, retriever, k), k), k
    )


def store_evaluation(
    candidates: DataFrame,
    qrels: DataFrame,
    out: Folder,
    k: int,
    single_file: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Publish ``eval_per_query`` and ``eval_summary``, and return both."""
    per_query = evaluation.eval_per_query(
        evaluation.compute_retrieval_hits(candidates, qrels, k), k
    )
    per_query = out.publish(
        "eval_per_query", per_query, numeric_id_sort_keys("query_id"), single_file
    )
    return per_query, out.publish("eval_summary", evaluation.eval_summary(per_query, k))


def evaluate_retrieval(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    retriever: str = DEFAULT_RETRIEVER,
    k: int = CUTOFF,
    single_file: bool = False,
) -> DataFrame:
    """Score one retriever's top ``k``, write the per-query and summary reports, and return the per-query report."""
    source = Folder(spark, source_dir)
    out = Folder(spark, output_dir)
    return store_evaluation(
        read_run(source, retriever), source.read("qrels"), out, k, single_file
    )[0]


def retrieval_summary_at_cutoffs(
    spark: SparkSession, source_dir: str, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Summarize each retriever at several cutoffs, to help choose a retriever and a pool depth."""
    return evaluation.summarize_systems(
        *_read_runs_and_qrels(spark, source_dir), cutoffs
    )


def graded_retrieval_metrics(
    spark: SparkSession, source_dir: str, k: int = CUTOFF
) -> DataFrame:
    """Compute each retriever's nDCG, MAP and precision, to account for relevance grades and hits beyond the first."""
    return evaluation.graded_metrics(*_read_runs_and_qrels(spark, source_dir), k)


def retrievers_under_judges(
    spark: SparkSession, source_dir: str, k: int = CUTOFF
) -> DataFrame:
    """Score retrievers against human and judge labels, to check if a judge run is enough for retriever selection."""
    picks = Folder(spark, source_dir).read("judge_picks")
    return evaluation.evaluate_by_judge(
        *_read_runs_and_qrels(spark, source_dir), picks, k
    )


def compare_retrieval_runs(
    spark: SparkSession, source_dir: str, k: int = CUTOFF
) -> DataFrame:
    """Compare retrievers pairwise per claim, and compute a paired t-statistic on their reciprocal ranks."""
    return evaluation.compare_retrieval_runs(
        *_read_runs_and_qrels(spark, source_dir), k
    )


def bootstrap_retrieval_intervals(
    spark: SparkSession,
    source_dir: str,
    k: int = CUTOFF,
    resamples: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap 95% confidence intervals for each retriever's mean recall and MRR by resampling the claims."""
    return evaluation.bootstrap_intervals(
        *_read_runs_and_qrels(spark, source_dir), k, resamples, seed=seed
    )


def label_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the share of each retriever's results that have a human label, by rank."""
    return evaluation.label_coverage(*_read_runs_and_qrels(spark, source_dir))


def reevaluate_with_expanded_labels(
    spark: SparkSession, source_dir: str, k: int = CUTOFF, min_models: int = 2
) -> DataFrame:
    """Compare each retriever's scores before and after adding the positive labels inferred from ``judge_picks``."""
    candidates, qrels = _read_runs_and_qrels(spark, source_dir)
    inferred_labels = labels.infer_missing_labels(
        qrels, Folder(spark, source_dir).read("judge_picks"), min_models
    )
    return evaluation.evaluate_with_added_labels(candidates, qrels, inferred_labels, k)
