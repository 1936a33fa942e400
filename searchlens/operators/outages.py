"""Detect click logging outages and the sessions whose click flags they make unreliable.

Everything operates on per-user time buckets, which avoids skew from sending all of a heavy user's searches to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.clock import hour_start, minutes_interval
from searchlens.functions.stats import array_sum, total
from searchlens.operators.clicks import summarize_clicks
from searchlens.operators.sessions import activity_buckets, merge_spans_into_sessions
from searchlens.operators.temporal import Period, compute_concurrency, overlap_join
from searchlens.operators.windows import global_window

SESSION_PERIOD = Period("session_start", "session_end", closed=True)
OUTAGE_PERIOD = Period("outage_start", "outage_end")


def hourly_activity_buckets(
    searches: DataFrame, clicks: DataFrame, gap_minutes: int
) -> DataFrame:
    """Count deduplicated, timestamped searches per activity bucket, with buckets split by clock ``hour``."""
    dated_searches = (
        searches.filter(F.col("ts").isNotNull())
        .select("event_id", "user_id", "ts")
        .dropDuplicates(["event_id"])
    )
    scored_searches = dated_searches.join(
        summarize_clicks(clicks), "event_id", "left"
    ).withColumn("hour", hour_start("ts"))
    count_aggs = F.count("*").alias("n_searches"), total("has_click").alias("n_clicked")
    return activity_buckets(
        scored_searches, gap_minutes, *count_aggs, split_by=["hour"]
    )


def outage_periods(
    buckets: DataFrame, min_searches: int = 5, min_ctr_ratio: float = 0.5
) -> DataFrame:
    """Merge consecutive low-CTR hours into outage periods.

    An hour qualifies if it has at least ``min_searches`` searches and a CTR below ``min_ctr_ratio`` times the overall CTR.
    """
    count_cols = ("n_searches", "n_clicked")
    count_aggs = [F.sum(name).alias(name) for name in count_cols]
    total_searches, total_clicked = (
        F.sum(name).over(global_window()).cast("double") for name in count_cols
    )
    # Cross-multiply instead of comparing rates, as rounding could misclassify an hour exactly on the threshold.
    is_low_ctr = (
        F.col("n_clicked") * total_searches
        < F.col("n_searches") * total_clicked * min_ctr_ratio
    )
    hourly_counts = (
        buckets.groupBy("hour")
        .agg(*count_aggs)
        .withColumn("faulty", is_low_ctr & (F.col("n_searches") >= min_searches))
    )
    island_key = F.col("hour") - minutes_interval(60) * F.row_number().over(
        global_window().orderBy("hour")
    )
    bounds = F.min("hour").alias(OUTAGE_PERIOD.start), (
        F.max("hour") + minutes_interval(60)
    ).alias(OUTAGE_PERIOD.end)
    return (
        hourly_counts.filter("faulty")
        .withColumn("run", island_key)
        .groupBy("run")
        .agg(*bounds, *count_aggs)
        .drop("run")
    )


def sessions_with_hourly_counts(buckets: DataFrame, gap_minutes: int) -> DataFrame:
    """Build sessions for non-null users, with their hourly search counts in ``hours``.

    The size of that array is bounded by the session's duration rather than its number of searches.
    """
    return merge_spans_into_sessions(
        buckets.filter(F.col("user_id").isNotNull()),
        gap_minutes,
        F.sum("n_searches").alias("n_searches"),
        (F.sum("n_clicked") == 0).cast("int").alias("no_click_session"),
        F.collect_list(F.struct("hour", "n_searches")).alias("hours"),
    )


def join_sessions_to_outages(sessions: DataFrame, outages: DataFrame) -> DataFrame:
    """Return one row per overlapping session and outage. ``n_inside`` counts the session's searches in that outage."""
    overlaps = overlap_join(
        sessions,
        SESSION_PERIOD,
        outages.select(OUTAGE_PERIOD.start, OUTAGE_PERIOD.end),
        OUTAGE_PERIOD,
    )
    outage_hours = F.filter(
        "hours",
        lambda bucket: (bucket.hour >= F.col(OUTAGE_PERIOD.start))
        & (bucket.hour < F.col(OUTAGE_PERIOD.end)),
    )
    n_inside = array_sum(outage_hours.n_searches, "long").alias("n_inside")
    key_cols = [
        OUTAGE_PERIOD.start,
        OUTAGE_PERIOD.end,
        "user_id",
        SESSION_PERIOD.start,
        SESSION_PERIOD.end,
    ]
    return overlaps.select(*key_cols, "n_searches", n_inside, "no_click_session")


def no_click_rates(sessions: DataFrame, affected_sessions: DataFrame) -> DataFrame:
    """Compute the no-click rate per start date, for all sessions and for those unaffected by outages (null if none)."""

    def count_by_day(df: DataFrame, count_col: str, no_click_col: str) -> DataFrame:
        by_day = df.groupBy(F.to_date(SESSION_PERIOD.start).alias("day"))
        return by_day.agg(
            F.count("*").alias(count_col), F.sum("no_click_session").alias(no_click_col)
        )

    affected_counts = count_by_day(
        affected_sessions.dropDuplicates(["user_id", SESSION_PERIOD.start]),
        "n_touched",
        "touched_unclicked",
    )
    daily_counts = (
        count_by_day(sessions, "n_sessions", "unclicked")
        .join(affected_counts, "day", "left")
        .fillna(0)
    )
    unaffected_counts = F.col("unclicked") - F.col("touched_unclicked"), F.col(
        "n_sessions"
    ) - F.col("n_touched")
    return daily_counts.select(
        "day",
        "n_sessions",
        "n_touched",
        (F.col("unclicked") / F.col("n_sessions")).alias("no_click_rate"),
        F.try_divide(*unaffected_counts).alias("no_click_rate_untouched"),
    )


def hourly_session_load(sessions: DataFrame) -> DataFrame:
    """Compute session count, peak and mean concurrency, and no-click rate for each clock hour with an active session."""
    return compute_concurrency(
        sessions, SESSION_PERIOD, unclicked=F.col("no_click_session")
    ).select(
        F.col("bin_start").alias("hour_start"),
        F.col("n_periods").alias("n_sessions"),
        F.col("peak").alias("peak_sessions"),
        "peak_at",
        F.col("mean").alias("mean_sessions"),
        (F.col("unclicked") / F.col("n_periods")).alias("no_click_rate"),
    )
