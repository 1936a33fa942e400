"""Correct human labels using review decisions on the documents where the labels and a judge disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.text import strip_whitespace
from searchlens.operators.joins import lookup_join, union_by_name
from searchlens.operators.judging import RUN_KEYS
from searchlens.operators.labels import PAIR_KEYS
from searchlens.operators.review import agreement_by

RELEVANT, IRRELEVANT = "relevant", "irrelevant"
REVIEW_ITERATION = "review"


def resolve_decisions(decisions: DataFrame) -> DataFrame:
    """Reduce (query_id, doc_id, decision) rows to one ``is_relevant`` flag per pair.

    Case and surrounding whitespace are ignored. Pairs with only empty decisions, or with conflicting ones, are omitted
    as unresolved. Any other value raises an error, so that a typo is not mistaken for an unresolved pair.
    """
    normalized = F.lower(strip_whitespace("decision"))
    error_message = F.format_string(
        f"a decision is {RELEVANT}, {IRRELEVANT} or empty, not '%s'", "decision"
    )
    is_relevant = F.when(
        normalized.isin(RELEVANT, IRRELEVANT), normalized == RELEVANT
    ).otherwise(F.raise_error(error_message))
    pairs = decisions.filter(normalized != "").groupBy(*PAIR_KEYS)
    pairs = pairs.agg(
        F.bool_and(is_relevant).alias("is_relevant"),
        F.bool_or(is_relevant).alias("ever_relevant"),
    )
    return pairs.filter(F.col("is_relevant") == F.col("ever_relevant")).drop(
        "ever_relevant"
    )


def derive_label_actions(
    review_queue: DataFrame, resolved_decisions: DataFrame
) -> DataFrame:
    """Map the decision on each disputed pair to a label ``action``. Decisions on pairs not in the queue are ignored.

    A human-only positive is ``confirmed`` or ``withdrawn``; a judge's pick is ``added`` or ``rejected``.
    """
    disputed = review_queue.groupBy(*PAIR_KEYS).agg(
        F.bool_or(F.col("outcome") == "human_only").alias("labelled")
    )
    is_labelled = F.col("labelled")
    is_relevant = F.col("is_relevant")
    action = (
        F.when(is_labelled & is_relevant, "confirmed")
        .when(is_labelled, "withdrawn")
        .when(is_relevant, "added")
    )
    return disputed.join(resolved_decisions, PAIR_KEYS).select(
        *PAIR_KEYS, action.otherwise("rejected").alias("action")
    )


def apply_label_corrections(
    qrels: DataFrame, label_actions: DataFrame, queries: DataFrame
) -> DataFrame:
    """Upsert one label per pair in ``label_actions``, in its query's split, replacing all existing labels of that pair.

    ``qrels`` has the columns ``action`` and ``relevance_before``, which are null except in rows from an earlier review.
    Those rows retain the pair's highest original grade, so reapplying the same decisions is idempotent.
    """
    action = F.col("action")
    original_grade = F.when(action.isNull(), F.col("relevance")).otherwise(
        F.col("relevance_before")
    )
    grades = lookup_join(
        qrels, label_actions.select(*PAIR_KEYS), PAIR_KEYS, "left_semi"
    ).groupBy(*PAIR_KEYS)
    grades = grades.agg(
        F.max("relevance").alias("grade"),
        F.max(original_grade).alias("relevance_before"),
    )
    relevance = F.when(
        action == "confirmed", F.greatest("grade", "relevance_before", F.lit(1))
    )
    relevance = relevance.when(action == "added", 1).otherwise(0)
    reviewed = lookup_join(
        label_actions.join(grades, PAIR_KEYS, "left"),
        queries.select("query_id", "split"),
        "query_id",
    )
    reviewed = reviewed.withColumns(
        {"relevance": relevance, "iteration": F.lit(REVIEW_ITERATION)}
    )
    return union_by_name(
        [
            lookup_join(
                qrels, label_actions.select(*PAIR_KEYS), PAIR_KEYS, "left_anti"
            ),
            reviewed.select(*qrels.columns),
        ]
    )


def agreement_change(
    picks: DataFrame, qrels_before: DataFrame, qrels_after: DataFrame
) -> DataFrame:
    """Return each run's agreement with the labels before and after correction."""

    def compute_agreement(qrels: DataFrame, suffix: str) -> DataFrame:
        return agreement_by(picks, qrels, *RUN_KEYS).toDF(
            *RUN_KEYS, "n_picks", f"n_agreed_{suffix}", f"agreement_{suffix}"
        )

    return compute_agreement(qrels_before, "before").join(
        compute_agreement(qrels_after, "after"), [*RUN_KEYS, "n_picks"]
    )
