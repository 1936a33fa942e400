"""Approximate analysis of very large logs, using sketches with known error bounds and exploratory sampling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import estimates
from searchlens.operators.clicks import get_clicks_for_searches
from searchlens.operators.sessions import GAP_MINUTES
from searchlens.plans.log_reports import read_log, read_scored_searches
from searchlens.sources.tables import Folder


def approx_reach(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily ``reach_sketches`` and estimate distinct users and queries per day, per week and overall."""
    sketches = estimates.daily_reach_sketches(
        Folder(spark, source_dir).read("search_events")
    )
    return estimates.reach_by_period(
        Folder(spark, output_dir).write("reach_sketches", sketches)
    )


def reach_between(
    spark: SparkSession, source_dir: str, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct users and queries for a date range from ``reach_sketches``, without scanning the log."""
    return estimates.reach_between(
        Folder(spark, source_dir).read("reach_sketches"), first_day, last_day
    )


def approx_frequent_failures(
    spark: SparkSession, source_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the queries that account for at least ``min_share`` of no-click searches."""
    return estimates.frequent_no_click_queries(
        read_scored_searches(spark, source_dir), min_share
    )


def approx_session_quantiles(
    spark: SparkSession, source_dir: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Estimate weekly percentiles of session duration, separately for sessions with and without a click."""
    return estimates.session_duration_quantiles(
        read_scored_searches(spark, source_dir), gap_minutes
    )


def sample_whole_users(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic sample of searches and clicks, and return row counts per user.

    Sampling by user keeps sessions intact.
    """
    searches, clicks = read_log(spark, source_dir)
    out = Folder(spark, output_dir)
    sampled = out.write(
        "search_events", estimates.sample_users(searches, fraction, seed)
    )
    return estimates.rows_per_user(
        sampled, out.write("click_events", get_clicks_for_searches(sampled, clicks))
    )
