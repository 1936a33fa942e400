"""Combine several retrievers into one ranking, using logistic regression on their ranks and on word overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.models.logistic import LogisticModel
from searchlens.operators.indexing import with_word_overlap
from searchlens.operators.joins import lookup_join, prefilter_by_keys
from searchlens.operators.labels import PAIR_KEYS, with_positive_flag
from searchlens.operators.windows import top_per_group

_SOURCE_FEATURE_PREFIX = "listed by"


def source_names(candidates: DataFrame) -> list[str]:
    """Return the retriever names in feature order."""
    return sorted(
        row.source for row in candidates.select("source").distinct().collect()
    )


def get_model_sources(model: LogisticModel) -> list[str]:
    """Return the retrievers that the model was trained on. Other sources contribute candidates but no features."""
    return [
        name.removeprefix(f"{_SOURCE_FEATURE_PREFIX} ")
        for name in model.names
        if name.startswith(_SOURCE_FEATURE_PREFIX)
    ]


def feature_names(sources: Sequence[str]) -> list[str]:
    source_features = [
        f"{prefix} {source}"
        for prefix in ("reciprocal rank in", _SOURCE_FEATURE_PREFIX)
        for source in sources
    ]
    return [
        *source_features,
        "word overlap",
        "no text to compare",
        "log of queries listing it",
    ]


def build_candidate_features(
    candidates: DataFrame, queries: DataFrame, docs: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Build ``features`` for each distinct candidate, in ``feature_names`` order. No feature uses labels.

    The last feature lets the model penalize generic documents that are retrieved regardless of the query.
    """
    ranks = F.array(
        *[
            F.min(F.when(F.col("source") == source, F.greatest("rank", F.lit(1))))
            for source in sources
        ]
    )
    pairs = candidates.groupBy(*PAIR_KEYS).agg(ranks.alias("ranks"))
    pairs = lookup_join(
        pairs,
        candidates.groupBy("doc_id").agg(F.count_distinct("query_id").alias("n_lists")),
        "doc_id",
    )
    features = F.concat(
        F.transform("ranks", lambda rank: F.zeroifnull(1.0 / rank)),
        F.transform("ranks", lambda rank: rank.isNotNull().cast("double")),
        F.array(
            F.zeroifnull("overlap"),
            F.col("overlap").isNull().cast("double"),
            F.log("n_lists"),
        ),
    )
    overlap_df = with_word_overlap(
        pairs, queries, prefilter_by_keys(docs, candidates, "doc_id")
    )
    return overlap_df.select(*PAIR_KEYS, features.alias("features"))


def fit_reranker(
    features_df: DataFrame, qrels: DataFrame, sources: Sequence[str]
) -> LogisticModel:
    """Fit a model that predicts whether a candidate is labelled positive in ``qrels``."""
    return LogisticModel.fit(
        with_positive_flag(features_df, qrels), "positive", feature_names(sources)
    )


def rerank(model: LogisticModel, features_df: DataFrame, topk: int = 10) -> DataFrame:
    """Return the ``topk`` candidates for each query, ranked by predicted probability of being positive."""
    scored = features_df.select(*PAIR_KEYS, model.probability().alias("score"))
    ranked = top_per_group(scored, ["query_id"], [F.desc("score"), "doc_id"], topk)
    return ranked.select("query_id", "rank", "doc_id", "score")
