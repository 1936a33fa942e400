"""Session distribution reports and sensitivity checks for the session metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.clock import seconds_between
from searchlens.functions.stats import array_sum, correlation, fraction_where
from searchlens.functions.text import tokenize_query
from searchlens.operators.graph import connected_components
from searchlens.operators.kpis import daily_query_kpis
from searchlens.operators.sessions import (
    GAP_MINUTES,
    activity_buckets,
    filter_attributable,
    session_behaviour_aggs,
    bucket_behaviour_aggs,
    is_session_start,
    session_rate_aggs,
    summarize_sessions,
    sessionize,
    running_session_count,
)
from searchlens.operators.skew import apply_by_group_size
from searchlens.operators.windows import global_window
from searchlens.sources.formats import single_row_df
from searchlens.sources.scratch import materialize

GAP_CHOICES = (5, 15, 30, 60, 120)

# Merging a session's query texts with an array aggregate is quadratic, so longer sessions use connected components.
_MAX_SHORT_SESSION_TEXTS = 256
_SESSION_KEYS = ["user_id", "sess_num"]


def session_length_distribution(
    scored: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Return the session count, share, no-click and reformulation rates, and mean duration for each session length.

    N searches yield fewer than sqrt(2N) distinct lengths, so the unpartitioned window runs over a small table.
    """
    length_stats = summarize_sessions(scored, gap_minutes).groupBy("n_queries")
    length_stats = length_stats.agg(
        F.count("*").alias("n_sessions"),
        *session_rate_aggs(),
        F.avg(seconds_between("session_start", "session_end")).alias("avg_seconds"),
    )
    session_share = F.col("n_sessions") / F.sum("n_sessions").over(global_window())
    return length_stats.select(
        "n_queries",
        "n_sessions",
        session_share.alias("share"),
        "no_click_rate",
        "possible_reformulation_rate",
        "avg_seconds",
    )


def session_gap_sensitivity(
    scored: DataFrame, gaps: Sequence[int] = GAP_CHOICES
) -> DataFrame:
    """Compute session metrics for each gap, reusing the smallest gap's buckets so all gaps share one shuffle by user."""
    gaps = sorted(set(gaps))
    buckets = activity_buckets(
        filter_attributable(scored), gaps[0], *bucket_behaviour_aggs()
    )
    buckets = buckets.withColumns(
        {f"opens_{gap}": is_session_start(gap) for gap in gaps}
    )
    session_numbers = [
        F.struct(
            F.lit(gap).alias("gap_minutes"),
            running_session_count(f"opens_{gap}").alias("session_no"),
        )
        for gap in gaps
    ]
    per_gap = buckets.withColumn("numbers", F.array(*session_numbers)).select(
        "*", F.inline("numbers")
    )
    sessions = per_gap.groupBy("user_id", "gap_minutes", "session_no").agg(
        *session_behaviour_aggs()
    )
    gap_metrics = sessions.groupBy("gap_minutes").agg(
        F.count("*").alias("n_sessions"),
        fraction_where(F.col("n_queries") == 1).alias("single_search_rate"),
        *session_rate_aggs(),
    )
    requested_gaps = single_row_df(scored.sparkSession).select(
        F.explode(F.lit(gaps)).alias("gap_minutes")
    )
    return requested_gaps.join(gap_metrics, "gap_minutes", "left").fillna(
        0, ["n_sessions"]
    )


def ctr_no_click_correlation(
    scored: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Return the correlation of daily CTR and no-click rate, and the single-search session share that explains it."""
    daily_sessions = summarize_sessions(scored, gap_minutes).groupBy(
        F.to_date("session_start").alias("day")
    )
    daily_sessions = daily_sessions.agg(
        F.count("*").alias("n_sessions"),
        F.count_if(F.col("n_queries") == 1).alias("n_single"),
        *session_rate_aggs(),
    )
    daily_metrics = daily_sessions.join(daily_query_kpis(scored), "day", "left")
    daily_metrics = daily_metrics.withColumn(
        "no_click_rate", F.when(F.col("ctr").isNotNull(), F.col("no_click_rate"))
    )
    return daily_metrics.agg(
        F.count("ctr").alias("n_days"),
        correlation("ctr", "no_click_rate").alias("correlation"),
        (F.sum("n_single") / F.sum("n_sessions")).alias("single_search_share"),
    )


def _merge_text_into_intents(intents: Column, words: Column) -> Column:
    """Merge a query text with all intents that share at least one of its words."""
    overlapping = F.filter(
        intents, lambda intent: F.arrays_overlap(intent.words, words)
    )
    merged = F.struct(
        F.array_union(F.flatten(overlapping.words), words).alias("words"),
        (array_sum(overlapping.n_texts, "long") + 1).alias("n_texts"),
    )
    return F.concat(
        F.filter(intents, lambda intent: ~F.arrays_overlap(intent.words, words)),
        F.array(merged),
    )


def _short_session_intents(texts: DataFrame) -> DataFrame:
    sessions = texts.groupBy(*_SESSION_KEYS).agg(
        F.min("first_ts").alias("session_start"),
        F.collect_list(F.when(F.size("words") > 0, F.col("words"))).alias("texts"),
    )
    empty_intents = F.array().cast(
        "array<struct<words: array<string>, n_texts: bigint>>"
    )
    intent_sizes = F.aggregate("texts", empty_intents, _merge_text_into_intents).n_texts
    return (
        sessions.filter(F.size("texts") > 1)
        .withColumn("sizes", intent_sizes)
        .select(
            "user_id",
            "session_start",
            F.size("texts").cast("long").alias("n_texts"),
            F.size("sizes").cast("long").alias("n_intents"),
            F.array_max("sizes").alias("largest_intent"),
        )
    )


def _long_session_intents(texts: DataFrame) -> DataFrame:
    nodes = materialize(texts.withColumn("node", F.monotonically_increasing_id()))
    words = nodes.select("node", *_SESSION_KEYS, F.explode("words").alias("word"))
    intents = connected_components(nodes, words, via=[*_SESSION_KEYS, "word"]).groupBy(
        *_SESSION_KEYS, "group_id"
    )
    intents = intents.agg(
        F.min("first_ts").alias("first_ts"),
        F.count_if(F.size("words") > 0).alias("size"),
    )
    sessions = intents.groupBy(*_SESSION_KEYS).agg(
        F.min("first_ts").alias("session_start"),
        F.sum("size").alias("n_texts"),
        F.count_if(F.col("size") > 0).alias("n_intents"),
        F.max("size").alias("largest_intent"),
    )
    return sessions.filter(F.col("n_texts") > 1).drop("sess_num")


def session_intents(searches: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Cluster each session's distinct queries into intents, linking queries transitively by shared words.

    An intent with several queries counts as a reformulation; queries with no words in common are treated as browsing.
    """
    sessions = sessionize(
        filter_attributable(searches).select("event_id", "user_id", "query_norm", "ts"),
        gap_minutes,
    )
    texts = materialize(
        sessions.groupBy(*_SESSION_KEYS, "query_norm").agg(
            F.min("ts").alias("first_ts")
        )
    )
    texts = texts.select(
        *_SESSION_KEYS,
        "first_ts",
        F.array_distinct(tokenize_query("query_norm")).alias("words"),
    )
    intents = apply_by_group_size(
        texts,
        _SESSION_KEYS,
        _short_session_intents,
        _long_session_intents,
        _MAX_SHORT_SESSION_TEXTS,
    )
    return intents.withColumn("reformulated", F.col("largest_intent") > 1)
