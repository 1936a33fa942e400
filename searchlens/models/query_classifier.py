"""Multinomial naive Bayes classifier for web queries, using only the query text, with add-one smoothing.

Training only aggregates counts, so the model does not depend on partitioning. The counts stay in a table and queries
are scored by joining to it, so the vocabulary size is not capped.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.stats import array_sum, fraction_where
from searchlens.functions.text import query_shape, tokenize_query
from searchlens.operators.joins import broadcast_if_small, lookup_join
from searchlens.sources.scratch import materialize


class QueryClassifier(NamedTuple):
    """Count tables: ``classes`` (query_class, n_labels, n_cues, n_known_cues), ``cues`` (cue, query_class, n_labels)."""

    classes: DataFrame
    cues: DataFrame


def _extract_features() -> Column:
    """Return a query's distinct words and its shape. A leading space keeps the shape from colliding with a word."""
    shape = F.concat(F.lit(" "), query_shape("query_norm"))
    return F.array_distinct(F.array_append(tokenize_query("query_norm"), shape))


def fit_classifier(labels: DataFrame) -> QueryClassifier:
    """Fit on (query_norm, query_class) rows. Duplicate and conflicting labels each count as a separate example."""
    if labels.isEmpty():
        raise ValueError("there are no labelled queries to learn from")
    n_labels = F.count("*").alias("n_labels")
    feature_counts = (
        labels.select(F.explode(_extract_features()).alias("cue"), "query_class")
        .groupBy("cue", "query_class")
        .agg(n_labels)
    )
    class_counts = labels.groupBy("query_class").agg(
        n_labels, F.sum(F.size(_extract_features())).alias("n_cues")
    )
    return QueryClassifier(
        class_counts.withColumn(
            "n_known_cues", feature_counts.agg(F.count_distinct("cue")).scalar()
        ),
        feature_counts,
    )


def classify(model: QueryClassifier, texts: DataFrame) -> DataFrame:
    """Return the ``predicted_class`` and its probability for distinct ``query_norm`` values, using a stored model.

    Probabilities are rounded so that ties are broken by alphabetical class order rather than floating-point noise.
    """
    classes = sorted(model.classes.collect())
    evidence_cols = [f"evidence_{i}" for i in range(len(classes))]
    counts = [
        F.sum(
            F.when(
                F.col("query_class") == row.query_class, F.col("n_labels")
            ).otherwise(0)
        )
        for row in classes
    ]
    # Cast to decimal so that the sums do not depend on row order.
    log_counts = [
        F.log1p(count).cast("decimal(18, 14)").alias(name)
        for count, name in zip(counts, evidence_cols)
    ]
    weights = broadcast_if_small(
        materialize(model.cues.groupBy("cue").agg(*log_counts))
    )

    texts = materialize(texts.withColumn("text_id", F.monotonically_increasing_id()))
    matched = lookup_join(
        texts.select("text_id", F.explode(_extract_features()).alias("cue")),
        weights,
        "cue",
        "inner",
    ).groupBy("text_id")
    matched = matched.agg(
        F.count("*").alias("n_known"),
        *[F.sum(name).cast("double").alias(name) for name in evidence_cols],
    )
    log_scores = [
        math.log(row.n_labels)
        + F.zeroifnull(
            F.col(name) - F.col("n_known") * math.log(row.n_cues + row.n_known_cues)
        )
        for row, name in zip(classes, evidence_cols)
    ]
    scored = texts.join(matched, "text_id", "left").select(
        "query_norm", F.array(*log_scores).alias("logs")
    )
    scored = scored.withColumn(
        "odds", F.transform("logs", lambda value: F.exp(value - F.array_max("logs")))
    )
    scored = scored.withColumn(
        "chances",
        F.transform("odds", lambda x: F.rint(x / array_sum("odds") * 1e9) / 1e9),
    )
    best_index = F.array_position("chances", F.array_max("chances")).cast("int")
    predicted = F.element_at(F.lit([row.query_class for row in classes]), best_index)
    return scored.select(
        "query_norm",
        predicted.alias("predicted_class"),
        F.array_max("chances").alias("confidence"),
    )


def accuracy_by_split(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the label count and prediction accuracy for each split."""
    is_correct = F.col("query_class").eqNullSafe(F.col("predicted_class"))
    by_split = labels.join(predictions, "query_norm", "left").groupBy("split")
    return by_split.agg(
        F.count("*").alias("n_labels"), fraction_where(is_correct).alias("accuracy")
    )
