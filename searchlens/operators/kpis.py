"""Search quality KPIs, per day and per query.

Click-through rate (``ctr``) is the fraction of searches with a click. Mean reciprocal rank (``mrr``) averages over
clicked searches only, unlike the metric of the same name in retrieval evaluation, where a miss scores 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.clock import week_start
from searchlens.functions.text import has_text
from searchlens.operators.clicks import (
    summarize_clicks,
    get_clicks_for_searches,
    get_latest_deliveries,
    with_reciprocal_rank,
)
from searchlens.operators.joins import salted_lookup_join
from searchlens.operators.sessions import (
    GAP_MINUTES,
    activity_buckets,
    bucket_behaviour_aggs,
    sessionize_spans,
    session_rate_aggs,
)
from searchlens.sources.scratch import materialize

MIN_QUERY_COUNT = 20


def filter_non_blank_queries(searches: DataFrame) -> DataFrame:
    """Drop searches whose query is null, empty or only spaces."""
    return searches.filter(has_text("query_norm"))


def distinct_search_queries(searches: DataFrame) -> DataFrame:
    """Return the distinct ``(event_id, query_norm)`` pairs of non-blank searches."""
    return (
        filter_non_blank_queries(searches).select("event_id", "query_norm").distinct()
    )


def filter_dated_searches(searches: DataFrame) -> DataFrame:
    """Keep non-blank searches that have a timestamp and add a ``day`` column."""
    return (
        filter_non_blank_queries(searches)
        .filter(F.col("ts").isNotNull())
        .withColumn("day", F.to_date("ts"))
    )


def click_rate_aggs() -> list[Column]:
    """Return the CTR and MRR aggregate expressions for scored searches."""
    return [F.avg("has_click").alias("ctr"), F.avg("rr").alias("mrr")]


CLICK_TOTAL_COLUMNS = ("n_counted", "n_clicked", "n_ranked", "rr_sum")


def click_total_aggs(condition: Column | None = None) -> list[Column]:
    """Return additive aggregates over the scored searches matching ``condition``, by default the non-blank ones."""
    condition = has_text("query_norm") if condition is None else condition
    rr = F.when(condition, F.col("rr"))
    totals = [
        F.count_if(condition),
        F.count_if(condition & (F.col("has_click") == 1)),
        F.count(rr),
        F.sum(rr),
    ]
    return [value.alias(name) for value, name in zip(totals, CLICK_TOTAL_COLUMNS)]


def rates_from_totals() -> list[Column]:
    return [
        F.try_divide("n_clicked", "n_counted").alias("ctr"),
        F.try_divide("rr_sum", "n_ranked").alias("mrr"),
    ]


def daily_query_kpis(scored_searches: DataFrame) -> DataFrame:
    """Compute daily volume, CTR and MRR of non-blank searches. Null timestamps are grouped under a null day."""
    by_day = filter_non_blank_queries(scored_searches).groupBy(
        F.to_date("ts").alias("day")
    )
    return by_day.agg(F.count("*").alias("queries"), *click_rate_aggs())


def daily_kpis_from_counts(counts: DataFrame) -> DataFrame:
    """Compute ``daily_query_kpis`` from search counts ``n`` pre-aggregated by ``day``, ``has_click`` and ``rr``."""
    n, rr = F.col("n"), F.col("rr")
    ctr = F.sum(n * F.col("has_click")) / F.sum(n)
    mrr = F.sum(n * rr) / F.sum(F.when(rr.isNotNull(), n))
    return (
        counts.filter(n > 0)
        .groupBy("day")
        .agg(F.sum(n).alias("queries"), ctr.alias("ctr"), mrr.alias("mrr"))
    )


def daily_session_kpis(sessions: DataFrame) -> DataFrame:
    """Compute no-click and reformulation rates from session summaries, grouped by session start date."""
    dated_sessions = sessions.filter(F.col("session_start").isNotNull())
    return dated_sessions.groupBy(F.to_date("session_start").alias("day")).agg(
        *session_rate_aggs()
    )


def daily_report(scored_searches: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build the same output as ``daily_kpis`` from already stored searches and session summaries."""
    return daily_query_kpis(scored_searches).join(
        daily_session_kpis(sessions), "day", "left"
    )


def _activity_buckets_with_totals(
    scored_searches: DataFrame, gap_minutes: int
) -> DataFrame:
    """Aggregate all searches into activity buckets with click totals.

    Of a user's searches without a timestamp, only the first still belongs to a dated session.
    """
    first_undated = F.min(
        F.when(F.col("ts").isNull(), F.struct("event_id", "has_click", "query_norm"))
    )
    buckets = activity_buckets(
        scored_searches,
        gap_minutes,
        *click_total_aggs(),
        *bucket_behaviour_aggs(),
        first_undated.alias("tail"),
    )
    is_undated = F.col("cell").isNull()
    tail = F.col("tail")
    overrides = {
        "has_click": tail.has_click,
        "least_query": tail.query_norm,
        "greatest_query": tail.query_norm,
    }
    return buckets.withColumns(
        {
            name: F.when(is_undated, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def daily_kpis(scored_searches: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Compute ``daily_query_kpis`` and ``daily_session_kpis`` in a single pass over the scored searches.

    Buckets never span midnight, so each contributes its search totals to one day, and the first bucket of a session
    also carries that session's flags. Days on which no session starts have null session rates.
    """
    buckets = sessionize_spans(
        _activity_buckets_with_totals(scored_searches, gap_minutes), gap_minutes
    )
    session_window = Window.partitionBy("user_id", "session_no")
    is_session_start = (
        F.col("opens") & F.col("user_id").isNotNull() & F.col("cell").isNotNull()
    )
    reformulated = F.when(
        F.min("least_query").over(session_window)
        < F.max("greatest_query").over(session_window),
        1,
    ).otherwise(0)
    flagged = buckets.select(
        F.to_date("first_ts").alias("day"),
        *CLICK_TOTAL_COLUMNS,
        F.when(is_session_start, 1 - F.max("has_click").over(session_window)).alias(
            "no_click_session"
        ),
        F.when(is_session_start, reformulated).alias("possible_reformulation"),
    )
    daily_totals = flagged.groupBy("day").agg(
        *[F.sum(name).alias(name) for name in CLICK_TOTAL_COLUMNS], *session_rate_aggs()
    )
    return daily_totals.filter(F.col("n_counted") > 0).select(
        "day",
        F.col("n_counted").alias("queries"),
        *rates_from_totals(),
        "no_click_rate",
        "possible_reformulation_rate",
    )


def per_query_metrics(
    scored_searches: DataFrame, min_count: int = MIN_QUERY_COUNT
) -> DataFrame:
    """Compute volume, CTR and MRR for each query text, exactly as stored, with at least ``min_count`` searches."""
    query_metrics = (
        filter_non_blank_queries(scored_searches)
        .groupBy("query_norm")
        .agg(F.count("*").alias("q_count"), *click_rate_aggs())
    )
    return query_metrics.filter(F.col("q_count") >= min_count)


def weekly_query_totals(scored_searches: DataFrame) -> DataFrame:
    """Compute ``CLICK_TOTAL_COLUMNS`` per query text and week (``monday``). Null timestamps form a null week."""
    return (
        filter_non_blank_queries(scored_searches)
        .groupBy("query_norm", week_start("ts").alias("monday"))
        .agg(*click_total_aggs())
    )


def per_query_from_totals(
    totals: DataFrame, min_count: int = MIN_QUERY_COUNT
) -> DataFrame:
    """Compute ``per_query_metrics`` from one row of ``CLICK_TOTAL_COLUMNS`` per query text."""
    frequent_queries = totals.filter(F.col("n_counted") >= min_count)
    return frequent_queries.select(
        "query_norm", F.col("n_counted").alias("q_count"), *rates_from_totals()
    )


def top_bad_queries(query_metrics: DataFrame, n: int = 50) -> DataFrame:
    """Return the ``n`` queries with the lowest CTR and their ``position``, breaking ties by higher volume."""
    sort_order = [F.asc("ctr"), F.desc("q_count"), F.asc("query_norm")]
    position = F.row_number().over(Window.orderBy(*sort_order))
    return (
        query_metrics.orderBy(*sort_order)
        .limit(n)
        .select(position.alias("position"), "*")
    )


def restated_days(
    searches: DataFrame, clicks: DataFrame, backfill: DataFrame
) -> DataFrame:
    """Compute daily CTR and MRR before and after a click backfill, for the affected days.

    Only clicks for those days' searches are aggregated, and filtering on their id range lets the scan skip other files.
    """
    dated_searches = filter_dated_searches(searches).select("event_id", "day")
    backfilled = salted_lookup_join(
        dated_searches,
        backfill.select("event_id").distinct(),
        ["event_id"],
        "left_semi",
    )
    affected_searches = materialize(
        dated_searches.filter(
            F.array_contains(
                backfilled.agg(F.collect_set("day")).scalar(), F.col("day")
            )
        )
    )
    id_range = affected_searches.agg(F.min("event_id"), F.max("event_id")).first()
    clicks = get_clicks_for_searches(
        affected_searches, clicks.filter(F.col("event_id").between(*id_range))
    )

    def build_click_features(df: DataFrame, struct_name: str) -> DataFrame:
        return with_reciprocal_rank(summarize_clicks(df)).select(
            "event_id", F.struct("has_click", "rr").alias(struct_name)
        )

    versions = build_click_features(clicks, "stored").join(
        build_click_features(get_latest_deliveries(backfill), "resent"),
        "event_id",
        "full",
    )
    scored_searches = salted_lookup_join(affected_searches, versions, ["event_id"])
    before = F.col("stored")
    after = F.coalesce("resent", "stored")
    return scored_searches.groupBy("day").agg(
        F.count("*").alias("queries"),
        F.count("resent").alias("n_backfilled"),
        F.avg(F.zeroifnull(before.has_click)).alias("ctr_before"),
        F.avg(F.zeroifnull(after.has_click)).alias("ctr_after"),
        F.avg(before.rr).alias("mrr_before"),
        F.avg(after.rr).alias("mrr_after"),
    )
