"""Detect anomalous days and diagnose their causes: logging faults, query mix shifts, or a few heavy users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.clock import hour_start
from searchlens.functions.stats import fraction_where, total
from searchlens.functions.text import null_to_empty
from searchlens.operators.clicks import count_clicks
from searchlens.operators.joins import lookup_join
from searchlens.operators.kpis import filter_dated_searches, click_rate_aggs
from searchlens.operators.windows import global_window
from searchlens.sources.scratch import materialize

# Scales the median absolute deviation of a normal distribution to its standard deviation (Iglewicz and Hoaglin, 1993).
_MAD_SCALE = 0.6745


def anomalous_days(scored: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Flag days whose CTR or MRR is far below the median. Using medians keeps outliers from skewing the baseline."""
    return flag_anomalies(
        filter_dated_searches(scored).groupBy("day").agg(*click_rate_aggs()), threshold
    )


def flag_anomalies(daily: DataFrame, threshold: float) -> DataFrame:
    """Add robust z-scores and ``is_anomaly`` to rows of (day, ctr, mrr)."""
    metrics = ("ctr", "mrr")
    daily = daily.withColumns(
        {
            f"{name}_gap": F.col(name) - F.median(name).over(global_window())
            for name in metrics
        }
    )
    z_scores = [
        F.try_divide(
            _MAD_SCALE * F.col(f"{name}_gap"),
            F.median(F.abs(f"{name}_gap")).over(global_window()),
        )
        for name in metrics
    ]
    daily = daily.select(
        "day",
        *metrics,
        *[score.alias(f"{name}_z") for score, name in zip(z_scores, metrics)],
    )
    return daily.withColumn(
        "is_anomaly", F.coalesce(F.least("ctr_z", "mrr_z") < -threshold, F.lit(False))
    )


def click_rank_distribution(scored: DataFrame) -> DataFrame:
    """Return the daily share of clicked searches in each best-click rank bucket. The shares sum to 1."""
    rank = F.zeroifnull("best_click_rank")
    buckets = {
        "share_rank_1": rank == 1,
        "share_rank_2_to_3": rank.between(2, 3),
        "share_rank_4_to_10": rank.between(4, 10),
        "share_deeper": rank > 10,
        "share_invalid": rank < 1,
    }
    by_day = (
        filter_dated_searches(scored).filter(F.col("has_click") == 1).groupBy("day")
    )
    return by_day.agg(
        F.count("*").alias("n_clicked"),
        *[fraction_where(cond).alias(name) for name, cond in buckets.items()],
    )


def hourly_click_volume(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return click rows per search for each clock hour, with the ratio for that hour on other dates as a baseline."""
    dated_searches = (
        searches.filter(F.col("ts").isNotNull())
        .groupBy("event_id")
        .agg(F.min("ts").alias("ts"))
    )
    hourly = dated_searches.join(count_clicks(clicks), "event_id", "left").groupBy(
        hour_start("ts").alias("hour_start")
    )
    hourly = hourly.agg(
        F.count("*").alias("n_searches"), total("n_clicks").alias("n_clicks")
    )
    hour_window = Window.partitionBy(F.hour("hour_start"))
    other_date_totals = [
        F.sum(name).over(hour_window) - F.col(name)
        for name in ("n_clicks", "n_searches")
    ]
    return hourly.select(
        "*",
        (F.col("n_clicks") / F.col("n_searches")).alias("clicks_per_search"),
        F.try_divide(*other_date_totals).alias("usual_clicks_per_search"),
    )


def hourly_ctr(scored: DataFrame) -> DataFrame:
    """Return the volume and CTR of all dated searches per clock hour, including blank queries."""
    by_hour = scored.filter(F.col("ts").isNotNull()).groupBy(
        hour_start("ts").alias("hour_start")
    )
    return by_hour.agg(
        F.count("*").alias("n_searches"), F.avg("has_click").alias("ctr")
    )


def baseline_hourly_ctr(scored: DataFrame) -> DataFrame:
    """Return the historical CTR for each hour of the day (at most 24 rows)."""
    by_hour = scored.filter(F.col("ts").isNotNull()).groupBy(F.hour("ts").alias("hour"))
    return by_hour.agg(F.avg("has_click").alias("usual_ctr"))


def flag_outage_hours(
    hourly: DataFrame,
    baseline: DataFrame,
    min_searches: int = 5,
    min_ctr_ratio: float = 0.5,
) -> DataFrame:
    """Flag the rows of ``hourly_ctr`` whose CTR falls below ``min_ctr_ratio`` times ``baseline_hourly_ctr``."""
    joined = hourly.join(baseline, F.hour("hour_start") == F.col("hour"), "left").drop(
        "hour"
    )
    alert = (F.col("n_searches") >= min_searches) & (
        F.col("ctr") < F.col("usual_ctr") * min_ctr_ratio
    )
    return joined.withColumn("alert", F.coalesce(alert, F.lit(False)))


def audit_malformed_clicks(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count malformed click rows by the day of their search. Clicks without a dated search have a null ``day``."""
    search_lookup = searches.select(
        "event_id", F.struct("user_id", F.to_date("ts").alias("day")).alias("search")
    ).distinct()
    distinct_clicks = clicks.groupBy(
        "event_id", "user_id", "query_id", "doc_id", "rank"
    ).count()
    error_conditions = {
        "n_orphans": F.col("search").isNull(),
        "n_missing_doc": null_to_empty("doc_id") == "",
        "n_missing_rank": F.col("rank").isNull(),
        "n_rank_below_one": F.col("rank") < 1,
        "n_wrong_user": F.col("search").isNotNull()
        & ~F.col("search.user_id").eqNullSafe(F.col("user_id")),
    }
    by_day = lookup_join(distinct_clicks, search_lookup, "event_id").groupBy(
        F.col("search.day").alias("day")
    )
    return by_day.agg(
        total("count").alias("n_clicks"),
        *[
            total("count", where=cond).alias(name)
            for name, cond in error_conditions.items()
        ],
        total(F.col("count") - 1).alias("n_repeats"),
    )


def query_mix_shift(searches: DataFrame) -> DataFrame:
    """Return each day's share of new queries, query mix distance from the previous day, and top rising query.

    The distance is the total variation distance. Both days' shares sum to 1, so it equals the sum of the share
    increases alone, and queries that disappeared can be ignored.
    """
    daily_counts = filter_dated_searches(searches).groupBy("query_norm", "day").count()
    previous_day = F.date_sub("day", 1)

    day_window = global_window().orderBy("day")
    daily_totals = daily_counts.groupBy("day").agg(F.sum("count").alias("queries"))
    daily_totals = daily_totals.withColumn(
        "queries_before",
        F.when(
            F.lag("day").over(day_window) == previous_day,
            F.lag("queries").over(day_window),
        ),
    )

    query_window = Window.partitionBy("query_norm").orderBy("day")
    last_seen = F.lag("day").over(query_window)
    lagged_counts = daily_counts.select(
        "*",
        last_seen.isNull().alias("is_new"),
        F.when(last_seen == previous_day, F.lag("count").over(query_window))
        .otherwise(0)
        .alias("count_before"),
    )

    has_previous_day = F.col("queries_before").isNotNull()
    share_gain = F.greatest(
        F.col("count") / F.col("queries")
        - F.col("count_before") / F.col("queries_before"),
        F.lit(0.0),
    )
    top_riser = F.min(
        F.struct((F.col("count_before") - F.col("count")).alias("fall"), "query_norm")
    ).query_norm
    # One row per calendar day is always small enough to broadcast.
    return (
        lagged_counts.join(F.broadcast(daily_totals), "day")
        .groupBy("day", "queries", "queries_before")
        .agg(
            (total("count", where=F.col("is_new")) / F.col("queries")).alias(
                "new_query_share"
            ),
            F.when(has_previous_day, F.least(F.sum(share_gain), F.lit(1.0))).alias(
                "distance"
            ),
            F.when(has_previous_day, top_riser).alias("top_riser"),
        )
        .drop("queries_before")
    )


def heavy_user_impact(scored: DataFrame, share_threshold: float = 0.01) -> DataFrame:
    """Return daily CTR overall, without heavy users (over ``share_threshold`` of all searches), and averaged per user."""
    user_days = filter_dated_searches(scored).groupBy("user_id", "day")
    user_days = materialize(
        user_days.agg(F.count("*").alias("n"), F.sum("has_click").alias("n_clicked"))
    )
    has_user_id = F.col("user_id").isNotNull()
    search_share = (
        F.sum("n").over(Window.partitionBy("user_id"))
        / user_days.agg(F.sum("n")).scalar()
    )
    by_day = user_days.withColumn(
        "heavy", has_user_id & (search_share > share_threshold)
    ).groupBy("day")
    is_heavy = F.col("heavy")
    return by_day.agg(
        F.sum("n").alias("queries"),
        (total("n", where=is_heavy) / F.sum("n")).alias("heavy_share"),
        (F.sum("n_clicked") / F.sum("n")).alias("ctr"),
        F.try_divide(
            total("n_clicked", where=~is_heavy), total("n", where=~is_heavy)
        ).alias("ctr_without_heavy"),
        F.avg(F.when(has_user_id, F.col("n_clicked") / F.col("n"))).alias(
            "ctr_per_user"
        ),
    )
