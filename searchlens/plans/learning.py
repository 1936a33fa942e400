"""Jobs that train a model, save it under ``models`` in the output folder, and apply it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.models import click_model, query_classifier, reranker, topics
from searchlens.models.logistic import LogisticModel
from searchlens.models.query_classifier import QueryClassifier
from searchlens.operators import clicks, coclicks, evaluation, kpis, query_classes
from searchlens.operators.joins import lookup_join
from searchlens.operators.pooling import COMBINED_SOURCES, RERANKED
from searchlens.plans.log_reports import read_log
from searchlens.sources.scratch import materialize
from searchlens.sources.tables import Folder

DEFAULT_TRAINING_END = date(2024, 5, 13)

_CLASSIFIER_TABLES = ("classifier_classes", "classifier_cues")


def _fit_classifier(source: Folder, out: Folder) -> QueryClassifier:
    """Train on the train split, save the model and return the saved copy."""
    model = query_classifier.fit_classifier(
        source.read("query_labels").filter(F.col("split") == "train")
    )
    return QueryClassifier(
        *map(out.subfolder("models").write, _CLASSIFIER_TABLES, model)
    )


def train_query_classifier(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on the train split of ``query_labels`` and classify every searched or labelled query.

    Writes ``query_classes`` and the ``classifier_accuracy`` report, whose test row is the held-out accuracy.
    """
    source = Folder(spark, source_dir)
    out = Folder(spark, output_dir)
    model = _fit_classifier(source, out)
    labels, searches = source.read_all("query_labels", "search_events")
    queries = kpis.filter_non_blank_queries(
        searches.select("query_norm").union(labels.select("query_norm"))
    ).distinct()
    predictions = out.write("query_classes", query_classifier.classify(model, queries))
    out.export(
        "classifier_accuracy",
        query_classifier.accuracy_by_split(predictions, labels),
        ["split"],
        single_file=True,
    )
    return predictions


def learned_class_mix(
    spark: SparkSession, source_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the daily distribution of predicted query classes and each class's deviation from its baseline share.

    Loads the classifier from ``model_dir``, the output folder of ``train_query_classifier``, or trains one if omitted.
    """
    source = Folder(spark, source_dir)
    if model_dir:
        model = QueryClassifier(
            *Folder(spark, model_dir).subfolder("models").read_all(*_CLASSIFIER_TABLES)
        )
    else:
        model = _fit_classifier(source, Folder(spark, None))
    daily_counts = kpis.filter_dated_searches(source.read("search_events")).groupBy(
        "day", "query_norm"
    )
    daily_counts = materialize(daily_counts.agg(F.count("*").alias("queries")))
    predictions = query_classifier.classify(
        model, daily_counts.select("query_norm").distinct()
    )
    classified = daily_counts.join(
        predictions.withColumnRenamed("predicted_class", "query_class"), "query_norm"
    )
    return query_classes.daily_class_mix(classified, model.classes)


def _read_distinct_scored_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    searches, click_events = read_log(spark, source_dir)
    distinct_searches = (
        kpis.filter_dated_searches(searches)
        .select("event_id", "user_id", "query_norm", "day")
        .distinct()
    )
    scored_searches = distinct_searches.join(
        clicks.summarize_clicks(click_events).drop("best_click_rank"),
        "event_id",
        "left",
    )
    return materialize(scored_searches.fillna(0, ["has_click"]))


def _publish_click_predictions(
    model: LogisticModel, features: DataFrame, out: Folder
) -> DataFrame:
    predictions = features.select(
        "event_id", "day", "has_click", model.probability().alias("click_probability")
    )
    predictions = out.write("click_probabilities", predictions)
    out.export(
        "expected_ctr",
        click_model.expected_vs_observed_ctr(predictions),
        ["day"],
        single_file=True,
    )
    return predictions.drop("day")


def expected_click_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    train_before: date = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train a click probability model on searches before ``train_before`` and score those on or after that date.

    The ``expected_ctr`` report compares each scored day's observed CTR with the CTR expected from its query and
    user mix.
    """
    out = Folder(spark, output_dir)
    models_folder = out.subfolder("models")
    scored_searches = _read_distinct_scored_searches(spark, source_dir)
    is_train = F.col("day") < train_before
    counts = models_folder.write(
        "click_trait_counts",
        click_model.count_by_attribute(scored_searches.filter(is_train)),
    )
    features = materialize(
        click_model.with_features(scored_searches, counts, is_train).drop(
            "user_id", "query_norm"
        )
    )
    model = LogisticModel.fit(
        features.filter(is_train), "has_click", click_model.ATTRIBUTES
    )
    models_folder.write("click_weights", model.as_table(spark))
    return _publish_click_predictions(model, features.filter(~is_train), out)


def apply_click_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str,
) -> DataFrame:
    """Score a newer search log with the model in ``model_dir``, the output folder of ``expected_click_model``."""
    counts, weights = (
        Folder(spark, model_dir)
        .subfolder("models")
        .read_all("click_trait_counts", "click_weights")
    )
    features = click_model.with_features(
        _read_distinct_scored_searches(spark, source_dir), counts, F.lit(False)
    )
    return _publish_click_predictions(
        LogisticModel.from_table(weights), features, Folder(spark, output_dir)
    )


def _filter_by_split(rows: DataFrame, source: Folder, split: str) -> DataFrame:
    claims = source.read("eval_queries").filter(F.col("split") == split)
    return lookup_join(rows, claims.select("query_id"), "query_id", "left_semi")


def _read_base_candidates(source: Folder) -> DataFrame:
    return source.read_candidates(without_stored=COMBINED_SOURCES)


def _build_candidate_features(source: Folder, retrievers: Sequence[str]) -> DataFrame:
    queries_and_docs = source.read("eval_queries"), source.read_spread("corpus_docs")
    return reranker.build_candidate_features(
        _read_base_candidates(source), *queries_and_docs, retrievers
    )


def _train_reranker(source: Folder, out: Folder) -> tuple[DataFrame, DataFrame]:
    """Train the reranker, save its weights and return them with the materialized features of all candidates."""
    retrievers = reranker.source_names(_read_base_candidates(source))
    features = materialize(_build_candidate_features(source, retrievers))
    model = reranker.fit_reranker(
        _filter_by_split(features, source, "train"), source.read("qrels"), retrievers
    )
    return (
        out.subfolder("models").write("reranker_weights", model.as_table(source.spark)),
        features,
    )


def train_reranker(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a reranker that combines the retrievers on the train split, then save and return its weights."""
    return _train_reranker(Folder(spark, source_dir), Folder(spark, output_dir))[0]


def apply_reranker(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str,
    topk: int = 10,
) -> DataFrame:
    """Write each claim's "reranked" ``candidates`` using the weights in ``model_dir``. No labels are required."""
    source = Folder(spark, source_dir)
    model = LogisticModel.from_table(
        Folder(spark, model_dir).subfolder("models").read("reranker_weights")
    )
    features = _build_candidate_features(source, reranker.get_model_sources(model))
    reranked = reranker.rerank(
        model,
        lookup_join(features, source.read("eval_queries"), "query_id", "left_semi"),
        topk,
    )
    return (
        Folder(spark, output_dir).built_on(source).write_candidates(RERANKED, reranked)
    )


def learned_reranker(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, topk: int = 10
) -> DataFrame:
    """Train the reranker as in ``train_reranker``, then rerank and evaluate the test split's candidates.

    The ``reranker_quality`` report compares the reranked results with each retriever's results on the test claims.
    """
    source = Folder(spark, source_dir)
    out = Folder(spark, output_dir)
    weights, features = _train_reranker(source, out)
    reranked = reranker.rerank(
        LogisticModel.from_table(weights),
        _filter_by_split(features, source, "test"),
        topk,
    )
    reranked = out.write("reranked", reranked)
    all_candidates = _read_base_candidates(source).unionByName(
        reranked.drop("score").withColumn("source", F.lit("(reranked)"))
    )
    metrics = evaluation.summarize_systems(
        all_candidates, _filter_by_split(source.read("qrels"), source, "test"), [topk]
    )
    out.export("reranker_quality", metrics, [F.desc("avg_mrr")], single_file=True)
    return reranked


def query_topic_discovery(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster queries into topics by their terms and clicked pages, and report which topics lose clicks and when.

    Writes each query's topic and information need to ``query_topics``, and each topic's contribution to daily CTR
    to ``topic_days``.
    """
    searches, click_events = read_log(spark, source_dir)
    out = Folder(spark, output_dir)
    query_topics = out.write(
        "query_topics",
        topics.discover_topics(
            searches, coclicks.build_query_page_links(searches, click_events)
        ),
    )
    daily_metrics = out.write(
        "topic_days",
        topics.daily_topic_metrics(
            clicks.with_clicks(searches, click_events), query_topics
        ),
    )
    return topics.topic_summary(query_topics, daily_metrics)
