"""Outputs for downstream tools: a KPI rollup table with all subtotals, and temporary views for ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators import evaluation, labels, query_classes
from searchlens.operators.evaluation import CUTOFF
from searchlens.sources.tables import Folder


def dashboard_kpi_rollup(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``kpi_rollup``: volume, distinct users, CTR and MRR by day, week and overall, per class and in total.

    ``level`` is the row's time granularity, and a null ``query_class`` marks the total across all classes. Searches
    with a null timestamp are grouped into separate day and week rows with a null ``period_start``.
    """
    tables = Folder(spark, source_dir).read_all(
        "search_events", "click_events", "query_labels"
    )
    order_by = [
        "level",
        F.asc_nulls_last("period_start"),
        F.asc_nulls_last("query_class"),
    ]
    return Folder(spark, output_dir).publish(
        "kpi_rollup", query_classes.kpi_rollup(*tables), order_by, single_file=True
    )


def register_evaluation_views(
    candidates: DataFrame, qrels: DataFrame, k: int = CUTOFF
) -> None:
    """Create or replace the temporary views ``relevant``, ``eval_base``, ``eval_per_query`` and ``eval_summary``.

    ``relevant`` contains every positive label row. ``eval_base`` and ``eval_per_query`` contain each retriever's hits
    and scores for every claim with a positive label, and ``eval_summary`` contains each retriever's mean scores. The
    views are not materialized, so filters are pushed down to the source tables.
    """
    hits = evaluation.compute_hits_by_source(candidates, qrels, k)
    per_query = evaluation.eval_per_query(hits, k)
    views = {
        "relevant": labels.positive_label_rows(qrels),
        "eval_base": hits,
        "eval_per_query": per_query,
        "eval_summary": evaluation.eval_summary(per_query, k, "source"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def publish_evaluation_views(
    spark: SparkSession, source_dir: str, k: int = CUTOFF, sql: str | None = None
) -> DataFrame:
    """Call ``register_evaluation_views`` on ``candidate_runs`` and ``qrels``, and run ``sql`` against the views.

    If ``sql`` is omitted, return each retriever's metrics grouped by the claim's split (null for unknown claims) and
    its number of positive labels.
    """
    source = Folder(spark, source_dir)
    register_evaluation_views(*source.read_all("candidate_runs", "qrels"), k)
    if sql:
        return spark.sql(sql)
    claim_scores = spark.table("eval_per_query").join(
        source.read("eval_queries"), "query_id", "left"
    )
    return claim_scores.groupBy("source", "split", "n_rel").agg(
        F.count("*").alias("n_queries"),
        F.count_if(F.col("n_rel_retrieved") == 0).alias("n_missed"),
        *evaluation.mean_score_aggs(k),
    )
