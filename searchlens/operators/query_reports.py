"""Reports on underperforming queries: lost clicks, CTR drops, low-ranked results and reformulations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.clock import minutes_interval, week_start
from searchlens.functions.text import has_text
from searchlens.operators.clicks import make_click_scorer
from searchlens.operators.joins import lookup_join
from searchlens.operators.kpis import (
    MIN_QUERY_COUNT,
    filter_dated_searches,
    distinct_search_queries,
    filter_non_blank_queries,
)
from searchlens.operators.sessions import GAP_MINUTES, filter_attributable
from searchlens.operators.skew import apply_by_group_size
from searchlens.operators.windows import lag_in_hot_groups, top_per_group
from searchlens.sources.scratch import materialize


def lost_click_impact(
    scored_searches: DataFrame, min_count: int = MIN_QUERY_COUNT
) -> DataFrame:
    """For frequent queries below the overall CTR, estimate lost clicks and count the users who never clicked."""
    per_user = filter_non_blank_queries(scored_searches).groupBy(
        "query_norm", "user_id"
    )
    per_user = per_user.agg(
        F.count("*").alias("q_count"), F.sum("has_click").alias("n_clicked")
    )
    query_stats = materialize(
        per_user.groupBy("query_norm").agg(
            F.sum("q_count").alias("q_count"),
            F.sum("n_clicked").alias("n_clicked"),
            F.count_if(F.col("user_id").isNotNull() & (F.col("n_clicked") == 0)).alias(
                "users_failed"
            ),
        )
    )
    overall_ctr = query_stats.agg(F.sum("n_clicked") / F.sum("q_count")).scalar()
    low_ctr = query_stats.filter(
        (F.col("q_count") >= min_count)
        & (F.col("n_clicked") / F.col("q_count") < overall_ctr)
    )
    low_ctr = low_ctr.withColumn(
        "lost_clicks", F.col("q_count") * overall_ctr - F.col("n_clicked")
    )
    return low_ctr.withColumn(
        "share_of_loss",
        F.try_divide("lost_clicks", low_ctr.agg(F.sum("lost_clicks")).scalar()),
    )


def query_ctr_drops(
    scored_searches: DataFrame,
    base_weeks: int = 4,
    min_count: int = 5,
    min_base_count: int = 20,
    drop_below: float = 0.5,
) -> DataFrame:
    """Return the weeks in which a query's CTR fell below ``drop_below`` times its CTR in the preceding calendar weeks."""
    weekly = filter_dated_searches(scored_searches).groupBy(
        "query_norm", week_start("ts").alias("week")
    )
    weekly = weekly.agg(
        F.count("*").alias("q_count"), F.sum("has_click").alias("n_clicked")
    )
    baseline_window = (
        Window.partitionBy("query_norm")
        .orderBy(F.unix_date("week"))
        .rangeBetween(-7 * base_weeks, -1)
    )
    with_baseline = weekly.select(
        "query_norm",
        "week",
        "q_count",
        (F.col("n_clicked") / F.col("q_count")).alias("ctr"),
        F.sum("q_count").over(baseline_window).alias("base_count"),
        (
            F.sum("n_clicked").over(baseline_window)
            / F.sum("q_count").over(baseline_window)
        ).alias("base_ctr"),
    )
    has_min_volume = (F.col("q_count") >= min_count) & (
        F.col("base_count") >= min_base_count
    )
    return with_baseline.filter(
        has_min_volume & (F.col("ctr") < F.col("base_ctr") * drop_below)
    )


def find_low_ranked_results(
    searches: DataFrame,
    clicks: DataFrame,
    min_searches: int = 10,
    below_rank: float = 2.0,
) -> DataFrame:
    """Find queries whose most clicked document ranks worse than ``below_rank`` on average: easy ranking fixes.

    ``rr_gain`` is the total reciprocal rank those clicks would gain if the document were ranked first.
    """
    valid_clicks = clicks.filter((F.col("doc_id") != "") & (F.col("rank") >= 1))
    deduped_clicks = valid_clicks.groupBy("event_id", "doc_id").agg(
        F.min("rank").alias("rank")
    )
    doc_stats = lookup_join(
        deduped_clicks, distinct_search_queries(searches), "event_id", "inner"
    ).groupBy("query_norm", "doc_id")
    doc_stats = doc_stats.agg(
        F.count("*").alias("n_searches"),
        F.avg("rank").alias("avg_rank"),
        F.sum(1 - 1 / F.col("rank")).alias("rr_gain"),
    )
    popular_docs = doc_stats.filter(F.col("n_searches") >= min_searches)
    most_clicked = top_per_group(
        popular_docs, ["query_norm"], [F.desc("n_searches"), "doc_id"], 1
    ).drop("rank")
    return most_clicked.filter(F.col("avg_rank") > below_rank)


def _with_previous_search(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return attributable searches with their click flag and the same user's ``previous`` search."""
    order_cols = ["ts", "event_id"]
    search_struct = F.struct("ts", "query_norm", "has_click")
    score_clicks = make_click_scorer(searches, clicks)

    def with_click_flag(df: DataFrame) -> DataFrame:
        return score_clicks(df).select(
            "user_id", "query_norm", "has_click", *order_cols
        )

    previous_search = F.lag(search_struct).over(
        Window.partitionBy("user_id").orderBy(*order_cols)
    )
    return apply_by_group_size(
        filter_attributable(searches),
        ["user_id"],
        ordinary=lambda df: with_click_flag(df).withColumn("previous", previous_search),
        hot=lambda df: lag_in_hot_groups(
            with_click_flag(df), ["user_id"], order_cols, search_struct, "previous"
        ),
    )


def reformulation_pairs(
    searches: DataFrame,
    clicks: DataFrame,
    gap_minutes: int = GAP_MINUTES,
    min_rewrites: int = 2,
) -> DataFrame:
    """Count query rewrites that directly follow an unclicked search in the same session, with their click rate.

    Searches need no deduplication: duplicates are adjacent and have the same text, so they never form a rewrite.
    """
    previous = F.col("previous")
    rewrites = _with_previous_search(searches, clicks).filter(
        (F.col("ts") <= previous.ts + minutes_interval(gap_minutes))
        & (previous.has_click == 0)
        & has_text(previous.query_norm)
        & has_text("query_norm")
        & (previous.query_norm != F.col("query_norm"))
    )
    pairs = rewrites.groupBy(
        previous.query_norm.alias("from_query"), F.col("query_norm").alias("to_query")
    ).agg(
        F.count("*").alias("n_rewrites"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("has_click").alias("success_rate"),
    )
    return pairs.filter(F.col("n_rewrites") >= min_rewrites)
