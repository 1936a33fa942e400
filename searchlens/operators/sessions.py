"""Sessionization: split each user's searches into sessions by inactivity gap.

One user, such as a shared gateway, can account for much of the log, so a hot user's rows never go into a single window
partition. They are pre-aggregated into time buckets (the ``cell`` column) no wider than the gap. Searches in a bucket
always share a session, and the time range alone bounds a user's bucket count (48 per day at a 30-minute gap).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from searchlens.functions.clock import minutes_interval, time_bucket, week_start
from searchlens.operators.clicks import make_click_scorer
from searchlens.operators.joins import (
    broadcast_if_small,
    lookup_join,
    salted_lookup_join,
)
from searchlens.operators.skew import apply_by_group_size
from searchlens.operators.windows import add_group_row_number
from searchlens.sources.scratch import materialize

GAP_MINUTES = 30


def validate_gap(gap_minutes: int) -> None:
    if gap_minutes < 1:
        raise ValueError(
            f"the session gap must be at least one minute, not {gap_minutes}"
        )


def filter_attributable(searches: DataFrame) -> DataFrame:
    """Keep searches with a non-null user ID and timestamp."""
    return searches.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def activity_buckets(
    searches: DataFrame, gap_minutes: int, *aggs: Column, split_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate searches by user, time bucket and ``split_by`` into ``first_ts``, ``last_ts`` and any ``aggs``."""
    validate_gap(gap_minutes)
    buckets = searches.groupBy(
        "user_id", time_bucket("ts", gap_minutes).alias("cell"), *split_by
    )
    return buckets.agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *aggs
    )


def _user_span_window() -> WindowSpec:
    return Window.partitionBy("user_id").orderBy(F.col("first_ts").asc_nulls_last())


def is_session_start(gap_minutes: int) -> Column:
    """Return whether an activity span (``first_ts`` to ``last_ts``) starts a session. A user's spans may overlap."""
    prev_max_ts = F.max("last_ts").over(
        _user_span_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(
        F.col("first_ts") > prev_max_ts + minutes_interval(gap_minutes),
        prev_max_ts.isNull(),
    )


def running_session_count(start_flag_col: str) -> Column:
    return F.count_if(start_flag_col).over(
        _user_span_window().rowsBetween(Window.unboundedPreceding, 0)
    )


def sessionize_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Add the session start flag ``opens`` and ``session_no`` to activity spans, such as buckets or stored sessions."""
    return spans.withColumn("opens", is_session_start(gap_minutes)).withColumn(
        "session_no", running_session_count("opens")
    )


def merge_spans_into_sessions(
    spans: DataFrame, gap_minutes: int, *aggs: Column
) -> DataFrame:
    """Merge activity spans into one row per session, with its start, end and any additional ``aggs``."""
    sessions = sessionize_spans(spans, gap_minutes).groupBy("user_id", "session_no")
    bounds = [
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
    ]
    return sessions.agg(*bounds, *aggs).drop("session_no")


def bucket_behaviour_aggs() -> list[Column]:
    """Return bucket-level aggregates over scored searches. Min and max query differ iff there are distinct queries."""
    return [
        F.count("*").alias("n_queries"),
        F.max("has_click").alias("has_click"),
        F.min("query_norm").alias("least_query"),
        F.max("query_norm").alias("greatest_query"),
    ]


def session_behaviour_aggs() -> list[Column]:
    """Return session-level aggregates over buckets built with ``bucket_behaviour_aggs``."""
    reformulated = F.when(F.min("least_query") < F.max("greatest_query"), 1).otherwise(
        0
    )
    return [
        F.sum("n_queries").alias("n_queries"),
        (1 - F.max("has_click")).alias("no_click_session"),
        reformulated.alias("possible_reformulation"),
    ]


def session_rate_aggs() -> list[Column]:
    """Return the no-click and reformulation rate aggregates, weighting each session equally."""
    return [
        F.avg("no_click_session").alias("no_click_rate"),
        F.avg("possible_reformulation").alias("possible_reformulation_rate"),
    ]


def summarize_sessions(scored: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Return each session's start, end, size and flags from attributable searches, without row-level sessionization."""
    buckets = activity_buckets(
        filter_attributable(scored), gap_minutes, *bucket_behaviour_aggs()
    )
    return merge_spans_into_sessions(buckets, gap_minutes, *session_behaviour_aggs())


def _sessionize_regular_users(searches: DataFrame, gap_minutes: int) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy(
        F.col("ts").asc_nulls_last(), "event_id"
    )
    prev_ts = F.lag("ts").over(user_window)
    flagged = searches.withColumn(
        "opens",
        prev_ts.isNull() | (F.col("ts") > prev_ts + minutes_interval(gap_minutes)),
    )
    session_no = F.count_if("opens").over(
        user_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return flagged.withColumn("session_no", session_no).drop("opens")


def _sessionize_hot_users(searches: DataFrame, gap_minutes: int) -> DataFrame:
    with_ts = searches.filter(F.col("ts").isNotNull())
    null_ts = searches.filter(F.col("ts").isNull())
    buckets = sessionize_spans(activity_buckets(with_ts, gap_minutes), gap_minutes)
    buckets = materialize(buckets.select("user_id", "cell", "session_no"))
    with_ts = salted_lookup_join(
        with_ts.withColumn("cell", time_bucket("ts", gap_minutes)),
        buckets,
        ["user_id", "cell"],
    )

    # The first null-timestamp search belongs to the user's last session; each subsequent one starts a new session.
    last_sessions = buckets.groupBy("user_id").agg(
        F.max("session_no").alias("session_no")
    )
    null_ts = lookup_join(
        add_group_row_number(null_ts, ["user_id"], ["event_id"], "turn"),
        last_sessions,
        "user_id",
    )
    null_ts = null_ts.withColumn(
        "session_no", F.coalesce("session_no", F.lit(1)) + F.col("turn") - 1
    )
    return with_ts.drop("cell").unionByName(null_ts.drop("turn"))


def _add_session_ids(numbered: DataFrame) -> DataFrame:
    sess_num = F.col("session_no").cast("string")
    id_cols = {
        "sess_num": sess_num,
        "session_id": F.concat("user_id", F.lit(":"), sess_num),
    }
    return numbered.withColumns(id_cols).drop("session_no")


def parse_session_id() -> tuple[Column, Column]:
    """Split ``session_id`` into user ID and session number. The user ID may itself contain colons."""
    return F.regexp_replace("session_id", r":[0-9]+\z", ""), F.substring_index(
        "session_id", ":", -1
    ).cast("long")


def sessionize(
    searches: DataFrame,
    gap_minutes: int = GAP_MINUTES,
    session_offset: Column | int = 0,
) -> DataFrame:
    """Add ``sess_num`` and ``session_id`` (``user:number``) to every search row.

    Ordered by timestamp (nulls last) and event ID, a search starts a session if it is the user's first, follows a null
    timestamp, or comes more than the gap after the previous one. Searches with a null user are numbered as one group
    but get no session ID. Numbering continues after ``session_offset``, the count of the user's earlier sessions whose
    searches are not in the input.
    """
    numbered = apply_by_group_size(
        searches,
        ["user_id"],
        ordinary=lambda subset: _sessionize_regular_users(subset, gap_minutes),
        hot=lambda subset: _sessionize_hot_users(subset, gap_minutes),
    )
    return _add_session_ids(
        numbered.withColumn("session_no", F.col("session_no") + session_offset)
    )


def weekly_activity(sessionized: DataFrame) -> DataFrame:
    """Return the min and max timestamp and session number per user and week. Null timestamps form their own group."""
    sess_num = F.col("sess_num").cast("long")
    ts_bounds = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    session_bounds = [
        F.min(sess_num).alias("first_session"),
        F.max(sess_num).alias("last_session"),
    ]
    return (
        sessionized.groupBy("user_id", week_start("ts").alias("week"))
        .agg(*ts_bounds, *session_bounds)
        .drop("week")
    )


def find_affected_sessions(
    activity: DataFrame, changed_searches: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Find each user's range of sessions that ``changed_searches`` may affect, using only ``weekly_activity``.

    The range starts after ``n_settled`` and ends at ``last_affected``. A new search (``is_new``) can renumber all later
    sessions, and joins the last one if its timestamp is null. A search whose clicks changed affects only its own session.
    """
    has_null_ts = F.bool_or(F.col("ts").isNull())
    until = F.col("until")
    affected_ranges = changed_searches.groupBy("user_id").agg(
        (F.min("ts") - minutes_interval(gap_minutes)).alias("since"),
        F.when(~has_null_ts & ~F.bool_or("is_new"), F.max("ts")).alias("until"),
        has_null_ts.cast("int").alias("n_reopened"),
    )
    affected_ranges = materialize(affected_ranges)
    may_be_affected = F.col("last_ts").isNull() | (F.col("last_ts") >= F.col("since"))
    last_unaffected = F.min(F.when(may_be_affected, F.col("first_session") - 1))
    bounds = lookup_join(
        activity, broadcast_if_small(affected_ranges), "user_id", "inner"
    ).groupBy("user_id")
    bounds = bounds.agg(
        F.least(
            last_unaffected, F.max(F.col("last_session") - F.col("n_reopened"))
        ).alias("n_settled"),
        F.max(F.when(F.col("first_ts") <= until, F.col("last_session"))).alias(
            "last_affected"
        ),
    )
    return lookup_join(affected_ranges.select("user_id"), bounds, "user_id").fillna(
        {"n_settled": 0, "last_affected": 2**63 - 1}
    )


def aggregate_sessions(scored_sessions: DataFrame) -> DataFrame:
    """Aggregate sessionized, scored searches into per-session counts, flags and start time. Includes blank queries."""
    n_distinct = F.count_distinct("query_norm")
    sessions = scored_sessions.filter(F.col("user_id").isNotNull()).groupBy(
        "user_id", "session_id"
    )
    return sessions.agg(
        F.count("*").alias("n_queries"),
        n_distinct.alias("n_distinct_queries"),
        (1 - F.max("has_click")).alias("no_click_session"),
        (n_distinct > 1).cast("int").alias("possible_reformulation"),
        F.min("ts").alias("session_start"),
    ).drop("user_id")


def session_metrics(
    searches: DataFrame, clicks: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Compute ``aggregate_sessions`` from the stored log. For regular users, window and aggregation share a shuffle."""
    with_user = searches.filter(F.col("user_id").isNotNull()).select(
        "event_id", "user_id", "query_norm", "ts"
    )
    score_clicks = make_click_scorer(with_user, clicks)

    def aggregate_regular_users(subset: DataFrame) -> DataFrame:
        return aggregate_sessions(
            _add_session_ids(
                _sessionize_regular_users(score_clicks(subset), gap_minutes)
            )
        )

    def aggregate_hot_users(subset: DataFrame) -> DataFrame:
        return aggregate_sessions(
            score_clicks(_add_session_ids(_sessionize_hot_users(subset, gap_minutes)))
        )

    return apply_by_group_size(
        with_user, ["user_id"], aggregate_regular_users, aggregate_hot_users
    )


def session_spans(searches: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Return each session's start, end and search count, using attributable searches only."""
    buckets = activity_buckets(
        filter_attributable(searches), gap_minutes, F.count("*").alias("n_searches")
    )
    return merge_spans_into_sessions(
        buckets, gap_minutes, F.sum("n_searches").alias("n_searches")
    )


def merge_buckets_into_sessions(
    stored_sessions: DataFrame, buckets: DataFrame, gap_minutes: int, *aggs: Column
) -> DataFrame:
    """Return the sessions that new buckets create, extend or merge, with ``aggs`` over their buckets and stored sessions.

    ``absorbed`` lists the bounds of the stored sessions that each result row supersedes. Those sessions are more than
    the gap apart, so the time range bounds the size of the list.
    """
    candidates = lookup_join(
        stored_sessions, buckets.select("user_id").distinct(), "user_id", "left_semi"
    )
    candidates = candidates.withColumn(
        "bounds", F.struct("session_start", "session_end")
    )
    candidates = candidates.withColumnsRenamed(
        {"session_start": "first_ts", "session_end": "last_ts"}
    )
    spans = candidates.unionByName(buckets, allowMissingColumns=True)
    lineage_aggs = [
        F.collect_list("bounds").alias("absorbed"),
        F.bool_or(F.col("bounds").isNull()).alias("changed"),
    ]
    return (
        merge_spans_into_sessions(spans, gap_minutes, *aggs, *lineage_aggs)
        .filter("changed")
        .drop("changed")
    )


def superseded_sessions(changed_sessions: DataFrame) -> DataFrame:
    """Return the user, start and end of the stored sessions replaced by the ``merge_buckets_into_sessions`` output."""
    return changed_sessions.select("user_id", F.inline("absorbed"))


def update_session_spans(
    stored_sessions: DataFrame, new_searches: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Return the ``session_spans`` rows that new searches add or change, including arbitrarily late-arriving ones."""
    count = F.count("*")
    buckets = activity_buckets(
        filter_attributable(new_searches),
        gap_minutes,
        count.alias("n_searches"),
        count.alias("n_new"),
    )
    count_aggs = [
        F.sum("n_searches").alias("n_searches"),
        F.sum("n_new").alias("n_new"),
    ]
    return merge_buckets_into_sessions(
        stored_sessions, buckets, gap_minutes, *count_aggs
    )
