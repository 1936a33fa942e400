"""Per-search click features and backfill upserts for the click table.

Throughout the library, a *scored* search is one with the ``best_click_rank``, ``has_click`` and ``rr`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from searchlens.operators.ingest import clicked_items, extract_searches
from searchlens.operators.joins import (
    lookup_join,
    make_salted_joiner,
    salted_lookup_join,
)
from searchlens.operators.skew import Transform


def summarize_clicks(clicks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate clicks per search: the best rank over all click rows, and whether any has a non-null ``doc_id``."""
    return clicks.groupBy("event_id").agg(
        F.min("rank").alias("best_click_rank"),
        F.max(F.col("doc_id").isNotNull().cast("int")).alias("has_click"),
        *extra_aggs,
    )


def count_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("event_id").agg(F.count("*").alias("n_clicks"))


def get_clicks_for_searches(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return the click rows of the given searches. Duplicate search ids do not fan out the result."""
    return salted_lookup_join(
        clicks, searches.select("event_id").distinct(), ["event_id"], "left_semi"
    )


def with_reciprocal_rank(click_summary: DataFrame) -> DataFrame:
    """Add ``rr``, which is null without a click so that its mean covers clicked searches only. Rank 0 counts as 1."""
    best_rank = F.col("best_click_rank")
    rr = F.when(
        F.col("has_click") == 1, 1.0 / F.when(best_rank == 0, 1).otherwise(best_rank)
    )
    return click_summary.withColumns(
        {"has_click": F.coalesce("has_click", F.lit(0)), "rr": rr}
    )


def make_click_scorer(
    searches: DataFrame, clicks: DataFrame, *extra_aggs: Column
) -> Transform:
    """Return a transform that scores ``searches`` or any subset of them, so hot keys are detected only once."""
    join_clicks = make_salted_joiner(
        searches, summarize_clicks(clicks, *extra_aggs), ["event_id"]
    )
    return lambda subset: with_reciprocal_rank(join_clicks(subset))


def with_clicks(
    searches: DataFrame, clicks: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Score every search row. Clicks are pre-aggregated to one row per search, including any ``extra_aggs``."""
    return make_click_scorer(searches, clicks, *extra_aggs)(searches)


def with_click_counts(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add ``n_clicks``, the number of click rows including malformed ones, to every search row."""
    return salted_lookup_join(searches, count_clicks(clicks), ["event_id"]).fillna(
        0, ["n_clicks"]
    )


def click_features(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return one scored row per distinct search id."""
    return with_reciprocal_rank(
        searches.select("event_id")
        .distinct()
        .join(summarize_clicks(clicks), "event_id", "left")
    )


def score_log_records(log: DataFrame) -> DataFrame:
    """Convert raw log records to scored searches keyed by ``seq``. Clicks are nested, so no join is needed."""
    clicked = clicked_items()
    best_rank = F.array_min(clicked.getField("rank")).alias("best_click_rank")
    has_click = (
        F.exists(clicked, lambda item: item.doc_id.isNotNull())
        .cast("int")
        .alias("has_click")
    )
    return with_reciprocal_rank(
        extract_searches(log.withColumnRenamed("seq", "event_id"), best_rank, has_click)
    )


def _latest_sent_at(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("event_id").agg(F.max("sent_at").alias("sent_at"))


def get_latest_deliveries(backfill: DataFrame) -> DataFrame:
    """Return the deduplicated click rows with the latest ``sent_at`` for each search."""
    return lookup_join(
        backfill.distinct(),
        _latest_sent_at(backfill),
        ["event_id", "sent_at"],
        "left_semi",
    )


def get_newer_deliveries(existing_clicks: DataFrame, backfill: DataFrame) -> DataFrame:
    """Return each search's latest delivery, unless ``existing_clicks`` has the same or a later ``sent_at`` for it."""
    last_merged = _latest_sent_at(
        existing_clicks.filter(F.col("sent_at").isNotNull())
    ).withColumnRenamed("sent_at", "merged_at")
    is_newer = F.col("merged_at").isNull() | (F.col("sent_at") > F.col("merged_at"))
    return (
        lookup_join(get_latest_deliveries(backfill), last_merged, "event_id")
        .filter(is_newer)
        .drop("merged_at")
    )


def replace_clicks(
    clicks: DataFrame, deliveries: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Upsert ``deliveries``, replacing all existing clicks of each search they contain.

    If given, ``observation`` records the number of replaced rows in its ``rows`` metric.
    """
    delivered_ids = deliveries.select(
        "event_id", F.lit(True).alias("_delivered")
    ).distinct()
    flagged = salted_lookup_join(clicks, delivered_ids, ["event_id"])
    if observation:
        flagged = flagged.observe(observation, F.count("_delivered").alias("rows"))
    return (
        flagged.filter(F.col("_delivered").isNull())
        .drop("_delivered")
        .unionByName(deliveries.select(*clicks.columns))
    )
