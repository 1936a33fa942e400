"""Diagnostic jobs that trace a problem in the standard reports to the affected days, queries and root causes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import (
    anomalies,
    bad_days,
    coclicks,
    query_classes,
    query_reports,
    session_reports,
    spelling,
)
from searchlens.operators.kpis import MIN_QUERY_COUNT
from searchlens.operators.sessions import GAP_MINUTES
from searchlens.plans.log_reports import read_log, read_scored_searches
from searchlens.sources.tables import Folder


def anomalous_days(
    spark: SparkSession, source_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Flag the days on which click-through rate or mean reciprocal rank dropped sharply."""
    return anomalies.anomalous_days(read_scored_searches(spark, source_dir), threshold)


def diagnose_bad_days(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    threshold: float = 3.5,
) -> DataFrame:
    """Attribute each day flagged by ``anomalous_days`` to a logging fault, the query mix or user behaviour.

    Publishes the diagnosis as ``bad_days``, and those days' search, click and malformed click volumes as ``bad_hours``.
    """
    out = Folder(spark, output_dir)
    counts = bad_days.hourly_query_counts(*read_log(spark, source_dir))
    is_anomalous = bad_days.is_anomalous_day(counts, threshold)
    out.publish(
        "bad_hours",
        bad_days.hourly_volumes(counts.filter(is_anomalous)),
        ["hour_start"],
        single_file=True,
    )
    return out.publish(
        "bad_days", bad_days.diagnose(counts, is_anomalous), ["day"], single_file=True
    )


def click_rank_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the daily click rank distribution, to attribute MRR changes to lower-ranked clicks or logging errors."""
    return anomalies.click_rank_distribution(read_scored_searches(spark, source_dir))


def hourly_click_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare hourly click and search volumes to locate logging faults."""
    return anomalies.hourly_click_volume(*read_log(spark, source_dir))


def malformed_click_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count incomplete, malformed, duplicate and orphaned click rows per day."""
    return anomalies.audit_malformed_clicks(*read_log(spark, source_dir))


def query_mix_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the day-over-day shift in query distribution and identify the query with the largest gain."""
    return anomalies.query_mix_shift(Folder(spark, source_dir).read("search_events"))


def heavy_user_impact(
    spark: SparkSession, source_dir: str, heavy_above: float = 0.01
) -> DataFrame:
    """Measure how much a few heavy users skew the daily click-through rate."""
    return anomalies.heavy_user_impact(
        read_scored_searches(spark, source_dir), heavy_above
    )


def kpis_by_query_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down daily volume and click metrics by query class, using ``query_labels``."""
    labels = Folder(spark, source_dir).read("query_labels")
    return query_classes.kpis_by_query_class(*read_log(spark, source_dir), labels)


def ctr_change_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each day's click-through rate deviation into mix and behaviour effects per query class."""
    labels = Folder(spark, source_dir).read("query_labels")
    return query_classes.attribute_ctr_change(*read_log(spark, source_dir), labels)


def lost_click_impact(
    spark: SparkSession, source_dir: str, min_count: int = MIN_QUERY_COUNT
) -> DataFrame:
    """Estimate the lost clicks and affected users for each underperforming high-volume query."""
    return query_reports.lost_click_impact(
        read_scored_searches(spark, source_dir), min_count
    )


def query_ctr_drops(
    spark: SparkSession, source_dir: str, base_weeks: int = 4
) -> DataFrame:
    """Find the weeks in which a query's click-through rate fell below half of its recent baseline."""
    return query_reports.query_ctr_drops(
        read_scored_searches(spark, source_dir), base_weeks
    )


def buried_results(
    spark: SparkSession,
    source_dir: str,
    min_searches: int = 10,
    below_rank: float = 2.0,
) -> DataFrame:
    """List the queries whose most-clicked page ranks low, with the estimated gain from ranking it first."""
    return query_reports.find_low_ranked_results(
        *read_log(spark, source_dir), min_searches, below_rank
    )


def suggest_spelling_fixes(
    spark: SparkSession, source_dir: str, min_count: int = MIN_QUERY_COUNT
) -> DataFrame:
    """Suggest a popular, better-performing query one edit away from each query, with the estimated click gain."""
    return spelling.suggest_fixes(read_scored_searches(spark, source_dir), min_count)


def reformulation_pairs(
    spark: SparkSession, source_dir: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Find the reformulations that follow a no-click search, with their success rates."""
    return query_reports.reformulation_pairs(*read_log(spark, source_dir), gap_minutes)


def session_length_distribution(
    spark: SparkSession, source_dir: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Compute session counts and abandonment and reformulation metrics by session length."""
    return session_reports.session_length_distribution(
        read_scored_searches(spark, source_dir), gap_minutes
    )


def session_gap_sensitivity(
    spark: SparkSession,
    source_dir: str,
    gaps: Sequence[int] = session_reports.GAP_CHOICES,
) -> DataFrame:
    """Measure the sensitivity of session metrics to the inactivity gap."""
    return session_reports.session_gap_sensitivity(
        read_scored_searches(spark, source_dir), gaps
    )


def ctr_no_click_correlation(
    spark: SparkSession, source_dir: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Compute the correlation between the daily no-click session rate and the daily click-through rate."""
    return session_reports.ctr_no_click_correlation(
        read_scored_searches(spark, source_dir), gap_minutes
    )


def session_intents(
    spark: SparkSession, source_dir: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Group each session's queries by shared terms to distinguish reformulation from browsing."""
    return session_reports.session_intents(
        Folder(spark, source_dir).read("search_events"), gap_minutes
    )


def coclick_query_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster queries by shared clicked pages, to analyse problems by information need rather than query text."""
    return coclicks.cluster_queries_by_coclick(
        coclicks.build_query_page_links(*read_log(spark, source_dir))
    )


def spread_query_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propagate the manually assigned classes in ``query_labels`` to unlabelled queries via shared clicked pages."""
    links = coclicks.build_query_page_links(*read_log(spark, source_dir))
    return coclicks.propagate_query_classes(
        links, Folder(spark, source_dir).read("query_labels")
    )
