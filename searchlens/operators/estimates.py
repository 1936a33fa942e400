"""Approximate aggregations using sketches and sampling, with known error and far less shuffle than exact ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.clock import seconds_between, week_start
from searchlens.functions.stats import total
from searchlens.functions.text import has_text
from searchlens.operators.kpis import filter_non_blank_queries
from searchlens.operators.sessions import (
    GAP_MINUTES,
    activity_buckets,
    filter_attributable,
    merge_spans_into_sessions,
)

# 2**15 registers give a standard error of about 0.6%, at 32 KB per sketch.
_HLL_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Sketches are merged in two stages, so no single task has to merge one from every partition of a large job.
_MERGE_TASKS = 256


def daily_reach_sketches(searches: DataFrame) -> DataFrame:
    """Compute the daily search count and mergeable HyperLogLog sketches of users and non-blank queries."""
    # Add a prefix because the sketch ignores empty strings, but '' is a valid user id.
    user_key = F.concat(F.lit("#"), "user_id")
    query = F.when(has_text("query_norm"), F.col("query_norm"))
    by_day = searches.filter(F.col("ts").isNotNull()).groupBy(
        F.to_date("ts").alias("day")
    )
    return by_day.agg(
        F.count("*").alias("n_searches"),
        F.hll_sketch_agg(user_key, _HLL_BITS).alias("users"),
        F.hll_sketch_agg(query, _HLL_BITS).alias("queries"),
    )


def _merged_reach_aggs() -> list[Column]:
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("users", "queries")
    ]
    return [total("n_searches").alias("n_searches"), *estimates]


def reach_between(sketches: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Merge daily sketches into a search count and approximate distinct users and queries for a date range."""
    return sketches.filter(F.col("day").between(first_day, last_day)).agg(
        *_merged_reach_aggs()
    )


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up search counts and approximate distinct users and queries by day, by calendar week and overall."""

    def aggregate_by_period(level: str, period_start: Column) -> DataFrame:
        return sketches.groupBy(
            F.lit(level).alias("level"), period_start.alias("period_start")
        ).agg(*_merged_reach_aggs())

    null_date = F.lit(None).cast("date")
    overall = sketches.agg(
        F.lit("all").alias("level"),
        null_date.alias("period_start"),
        *_merged_reach_aggs(),
    )
    return (
        aggregate_by_period("day", F.col("day"))
        .unionByName(aggregate_by_period("week", week_start("day")))
        .unionByName(overall)
    )


def frequent_no_click_queries(scored: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find queries that account for at least ``min_share`` of no-click searches, without grouping by query.

    Each task keeps a fixed-size frequent-items sketch whose error is less than a quarter of ``min_share``. Every query
    that reaches ``min_share`` is therefore reported, and none below half of it.
    """
    max_items_tracked = F.lit(round(20 / min_share))
    top_k = F.lit(round(2 / min_share))
    no_click_searches = filter_non_blank_queries(scored).filter(F.col("has_click") == 0)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("query_norm"), max_items_tracked
    )
    partial_sketches = no_click_searches.groupBy(
        F.spark_partition_id() % _MERGE_TASKS
    ).agg(F.count("*").alias("n"), sketch.alias("sketch"))
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    estimates = F.call_function("approx_top_k_estimate", merged_sketch, top_k)
    # Merging fails in a task with no sketches. Grouping by a constant key leaves such a task with no group to merge.
    summary = partial_sketches.groupBy(F.lit(True)).agg(
        total("n").alias("n_failures"), estimates.alias("top")
    )
    top_queries = summary.select(
        F.inline("top").alias("query_norm", "approx_count"), "n_failures"
    )
    return top_queries.filter(
        F.col("approx_count") >= 0.75 * min_share * F.col("n_failures")
    )


def session_duration_quantiles(
    scored: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Estimate duration percentiles in seconds, by week and ``has_click``, for sessions with multiple distinct searches."""
    first_id = F.min("first_id")
    last_id = F.max("last_id")
    has_click = F.max("has_click")
    searches = filter_attributable(scored).withColumns(
        {"first_id": F.col("event_id"), "last_id": F.col("event_id")}
    )
    aggs = [
        first_id.alias("first_id"),
        last_id.alias("last_id"),
        has_click.alias("has_click"),
    ]
    sessions = merge_spans_into_sessions(
        activity_buckets(searches, gap_minutes, *aggs), gap_minutes, *aggs
    )
    duration = seconds_between("session_start", "session_end")
    quantiles = F.percentile_approx(
        duration, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        sessions.filter(F.col("first_id") < F.col("last_id"))
        .groupBy(
            week_start("session_start").alias("week"),
            (F.col("has_click") == 1).alias("has_click"),
        )
        .agg(
            F.count("*").alias("n_sessions"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def sample_users(
    searches: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all searches for a hash-based sample of users. Sampling depends only on the user id and the seed."""
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "user_id"), 11) / float(
        1 << 53
    )
    return searches.filter(F.col("user_id").isNotNull() & (uniform < fraction))


def rows_per_user(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count search rows and their click rows per user."""
    events = searches.groupBy("event_id").agg(
        F.first("user_id").alias("user_id"), F.count("*").alias("n_searches")
    )
    events = events.join(clicks.groupBy("event_id").count(), "event_id", "left")
    return events.groupBy("user_id").agg(
        total("n_searches").alias("n_searches"), total("count").alias("n_clicks")
    )
