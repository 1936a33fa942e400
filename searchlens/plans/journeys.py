"""Analyze user journeys in ``search_events`` and ``click_events``, after failed searches and during outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import journeys, outages
from searchlens.operators.sessions import GAP_MINUTES
from searchlens.plans.log_diagnostics import reformulation_pairs
from searchlens.plans.log_reports import read_log
from searchlens.sources.scratch import Workspace
from searchlens.sources.tables import Folder


def time_to_next_click(
    spark: SparkSession, source_dir: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """For each no-click search, find the user's next clicked search, the delay, and whether it is in the same session.

    Searches with a user and a timestamp are deduplicated and ordered by timestamp and event ID. If no clicked search
    follows, all four columns that describe it are null.
    """
    return journeys.time_to_next_click(
        journeys.build_search_timeline(*read_log(spark, source_dir), gap_minutes)
    )


def lost_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count failed re-finding attempts, where a user repeats a query that once led to a page but clicks nothing.

    Users repeat a query to return to a page. If many of these repeats end without a click, the page has probably
    dropped out of the results, which the query's overall CTR can hide.
    """
    return journeys.failed_refinding_counts(*read_log(spark, source_dir))


def reformulation_chains(
    spark: SparkSession, source_dir: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Return each chain of query reformulations within a session, ending at the first click or at abandonment."""
    return journeys.reformulation_chains(
        journeys.build_search_timeline(*read_log(spark, source_dir), gap_minutes)
    )


def rewrite_destinations(
    spark: SparkSession, source_dir: str, good_enough: float = 0.5
) -> DataFrame:
    """Follow the most frequent rewrites of each failing query to the final query, which can be suggested directly."""
    return journeys.resolve_rewrite_destinations(
        reformulation_pairs(spark, source_dir), good_enough
    )


def outage_session_impact(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    gap_minutes: int = GAP_MINUTES,
    min_searches: int = 5,
    drop_below: float = 0.5,
) -> DataFrame:
    """Detect click-logging outages and return the sessions that overlap them.

    An outage is a run of consecutive clock hours, each with at least ``min_searches`` searches and a CTR below
    ``drop_below`` times the overall CTR. Publishes ``outage_periods``, and daily ``no_click_rates`` with and without
    the affected sessions.
    """
    out = Folder(spark, output_dir)
    with Workspace(spark) as workspace:
        buckets = workspace.materialize(
            outages.hourly_activity_buckets(*read_log(spark, source_dir), gap_minutes)
        )
        periods = outages.outage_periods(buckets, min_searches, drop_below)
        periods = out.publish(
            "outage_periods", periods, ["outage_start"], single_file=True
        )
        sessions = workspace.materialize(
            outages.sessions_with_hourly_counts(buckets, gap_minutes)
        )
        affected_sessions = out.write(
            "outage_sessions", outages.join_sessions_to_outages(sessions, periods)
        )
        out.publish(
            "no_click_rates",
            outages.no_click_rates(sessions, affected_sessions),
            ["day"],
            single_file=True,
        )
    return affected_sessions


def concurrent_sessions(
    spark: SparkSession, source_dir: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Report hourly session concurrency and no-click rate, to check whether search degrades under load.

    A session spans its first to its last search, inclusive, and is counted in every hour that it overlaps.
    """
    buckets = outages.hourly_activity_buckets(*read_log(spark, source_dir), gap_minutes)
    return outages.hourly_session_load(
        outages.sessions_with_hourly_counts(buckets, gap_minutes)
    )
