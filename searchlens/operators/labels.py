"""Query, audit and extend human relevance labels (``qrels``).

A label above 0 is a *positive*. Labels are never deduplicated, so a repeated positive counts each time. A pair without
a label is unjudged, not irrelevant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.text import is_blank
from searchlens.operators.joins import lookup_join, union_by_name

PAIR_KEYS = ["query_id", "doc_id"]


def positive_label_rows(qrels: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the query id, document id and ``extra_cols`` of every positive label row."""
    return qrels.filter(F.col("relevance") > 0).select(*extra_cols, *PAIR_KEYS)


def distinct_positive_pairs(qrels: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct positive pairs, each with its number of positive label rows as ``n_labels``."""
    return (
        positive_label_rows(qrels, *group_cols)
        .groupBy(*group_cols, *PAIR_KEYS)
        .agg(F.count("*").alias("n_labels"))
    )


def positives_per_query(qrels: DataFrame, *group_cols: str) -> DataFrame:
    """Count positive rows per query as ``n_rel``, omitting queries that have none."""
    return (
        positive_label_rows(qrels, *group_cols)
        .groupBy(*group_cols, "query_id")
        .agg(F.count("*").alias("n_rel"))
    )


def positive_counts(queries: DataFrame, qrels: DataFrame) -> DataFrame:
    """Count positive rows as ``n_pos`` for every given query, including those that have none."""
    query_counts = queries.join(positives_per_query(qrels), "query_id", "left")
    return query_counts.select("query_id", F.zeroifnull("n_rel").alias("n_pos"))


def with_positive_flag(df: DataFrame, qrels: DataFrame) -> DataFrame:
    """Add a boolean ``positive`` column to rows that have a ``query_id`` and a ``doc_id``."""
    flagged = lookup_join(df, distinct_positive_pairs(qrels), PAIR_KEYS).withColumn(
        "positive", F.col("n_labels").isNotNull()
    )
    return flagged.drop("n_labels")


def label_counts(qrels: DataFrame, *keys: str) -> DataFrame:
    n_positive = F.count_if(F.col("relevance") > 0)
    return qrels.groupBy(*keys).agg(
        F.count("*").alias("n_labels"), n_positive.alias("n_positive")
    )


def _explode_problems(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    problems = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    id_cols = [name for name in PAIR_KEYS if name in df.columns]
    return df.select(
        F.explode(problems).alias("problem"),
        *id_cols,
        F.zeroifnull("n_labels").alias("n_labels"),
    )


def audit_collection_integrity(
    docs: DataFrame, queries: DataFrame, qrels: DataFrame
) -> DataFrame:
    """Return one row per label, claim or document issue that would silently distort pools and metrics."""
    pairs = lookup_join(
        label_counts(qrels, *PAIR_KEYS),
        queries.select("query_id", F.lit(True).alias("known_claim")),
        "query_id",
    )
    pairs = lookup_join(
        pairs, docs.select("doc_id", F.lit(True).alias("known_doc")), "doc_id"
    )
    label_checks = {
        "unknown_claim": F.col("known_claim").isNull(),
        "unknown_doc": F.col("known_doc").isNull(),
        "repeated_positive": F.col("n_positive") > 1,
        "conflicting_labels": (F.col("n_positive") > 0)
        & (F.col("n_positive") < F.col("n_labels")),
    }
    claims = queries.select("query_id", is_blank("text").alias("blank"))
    claims = claims.join(label_counts(qrels, "query_id"), "query_id", "left")
    claim_checks = {
        "no_positive": F.zeroifnull("n_positive") == 0,
        "blank_claim": F.col("blank"),
    }
    blank_docs = docs.filter(is_blank("title") & is_blank("text")).join(
        label_counts(qrels, "doc_id"), "doc_id", "left"
    )
    problem_dfs = [
        _explode_problems(pairs, label_checks),
        _explode_problems(claims, claim_checks),
        _explode_problems(blank_docs, {"blank_doc": F.lit(True)}),
    ]
    return union_by_name(problem_dfs)


def infer_missing_labels(
    qrels: DataFrame, picks: DataFrame, min_models: int = 2
) -> DataFrame:
    """Return positive labels, with ``n_models``, for unjudged pairs that at least ``min_models`` models picked."""
    model_counts = picks.groupBy(*PAIR_KEYS).agg(
        F.count_distinct("model").alias("n_models")
    )
    consensus_pairs = model_counts.filter(F.col("n_models") >= min_models)
    unjudged = consensus_pairs.join(
        qrels.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "left_anti"
    )
    return unjudged.select(
        *PAIR_KEYS,
        F.lit(1).alias("relevance"),
        F.lit("judge").alias("iteration"),
        "n_models",
    )
