"""Daily metrics by query class, to distinguish changes in query mix from changes in user behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.clock import week_start
from searchlens.functions.text import looks_like_url
from searchlens.operators.clicks import with_clicks
from searchlens.operators.joins import cross_join_dimension, salted_lookup_join
from searchlens.operators.kpis import (
    CLICK_TOTAL_COLUMNS,
    filter_dated_searches,
    click_rate_aggs,
    click_total_aggs,
    filter_non_blank_queries,
    rates_from_totals,
)
from searchlens.operators.windows import global_window
from searchlens.sources.scratch import materialize

_DAY_CLASS_KEYS = ["day", "query_class"]


def most_frequent_classes(labels: DataFrame) -> DataFrame:
    """Return the most frequent class of each labelled query text, breaking ties alphabetically."""
    return labels.groupBy("query_norm").agg(
        F.mode("query_class", deterministic=True).alias("query_class")
    )


def with_query_class(searches: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``query_class``: ``url`` for URL-like queries, else the manually labelled class, else ``other``."""
    labelled = salted_lookup_join(
        searches, most_frequent_classes(labels), ["query_norm"]
    )
    query_class = F.when(looks_like_url("query_norm"), "url").otherwise(
        F.coalesce("query_class", F.lit("other"))
    )
    return labelled.withColumn("query_class", query_class)


def _daily_class_metrics(
    searches: DataFrame, clicks: DataFrame, labels: DataFrame
) -> DataFrame:
    """Aggregate click metrics per day and class. Classifying first keeps the query text out of the click join."""
    by_day_class = with_clicks(
        with_query_class(filter_dated_searches(searches), labels), clicks
    ).groupBy(*_DAY_CLASS_KEYS)
    return by_day_class.agg(
        F.count("*").alias("queries"),
        F.sum("has_click").alias("n_clicked"),
        *click_rate_aggs(),
    )


def _with_shares(daily_counts: DataFrame) -> DataFrame:
    """Add each class's ``share`` of the day's searches and its baseline share of all searches (``usual_share``)."""
    day_queries = F.sum("queries").over(Window.partitionBy("day"))
    baseline_share = F.sum("queries").over(Window.partitionBy("query_class")) / F.sum(
        "queries"
    ).over(global_window())
    share_cols = {
        "day_queries": day_queries,
        "share": F.col("queries") / day_queries,
        "usual_share": baseline_share,
    }
    return daily_counts.withColumns(share_cols)


def _fill_missing_classes(daily_counts: DataFrame, classes: DataFrame) -> DataFrame:
    """Add a row with 0 searches for every missing combination of day and class."""
    grid = cross_join_dimension(
        daily_counts.select("day").distinct(), classes.select("query_class")
    )
    return grid.join(daily_counts, _DAY_CLASS_KEYS, "left").fillna(0, ["queries"])


def kpis_by_query_class(
    searches: DataFrame, clicks: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute volume, share of daily searches, CTR and MRR per day and class."""
    return _with_shares(_daily_class_metrics(searches, clicks, labels)).select(
        *_DAY_CLASS_KEYS, "queries", "share", "ctr", "mrr"
    )


def kpi_rollup(searches: DataFrame, clicks: DataFrame, labels: DataFrame) -> DataFrame:
    """Roll up volume, exact user count, CTR and MRR of non-blank searches by day, week and overall, per class and in total.

    The log is scanned once and pre-aggregated to one row per user, day and class, and only those rows are expanded into
    the six grouping sets. The grouping id distinguishes the null day of undated searches from the null of a subtotal.
    """
    scored_searches = with_clicks(
        with_query_class(filter_non_blank_queries(searches), labels), clicks
    )
    daily_user_totals = scored_searches.groupBy(
        F.to_date("ts").alias("day"), "query_class", "user_id"
    ).agg(*click_total_aggs(F.lit(True)))
    grouping_sets = [
        [*period_cols, *class_cols]
        for period_cols in (["day"], ["week"], [])
        for class_cols in (["query_class"], [])
    ]
    rollup = daily_user_totals.withColumn("week", week_start("day")).groupingSets(
        grouping_sets, "day", "week", "query_class"
    )
    rollup = rollup.agg(
        F.grouping_id().alias("summed_over"),
        F.count_distinct("user_id").alias("n_users"),
        *[F.sum(name).alias(name) for name in CLICK_TOTAL_COLUMNS],
    )
    is_day_level, is_week_level = (
        F.getbit("summed_over", F.lit(bit)) == 0 for bit in (2, 1)
    )
    return rollup.filter(F.col("n_counted") > 0).select(
        F.when(is_day_level, "day")
        .when(is_week_level, "week")
        .otherwise("all")
        .alias("level"),
        F.coalesce("day", "week").alias("period_start"),
        "query_class",
        F.col("n_counted").alias("queries"),
        "n_users",
        *rates_from_totals(),
    )


def attribute_ctr_change(
    searches: DataFrame, clicks: DataFrame, labels: DataFrame
) -> DataFrame:
    """Decompose each day's deviation from the overall CTR into a mix effect and a rate effect per class.

    The mix effect comes from the class's share differing from its baseline, the rate effect from its CTR differing from
    its baseline. A day's effects sum to its deviation.
    """
    daily_metrics = materialize(_daily_class_metrics(searches, clicks, labels))
    grid = _with_shares(_fill_missing_classes(daily_metrics, daily_metrics))
    class_window = Window.partitionBy("query_class")
    class_ctr = F.sum("n_clicked").over(class_window) / F.sum("queries").over(
        class_window
    )
    overall_ctr = F.sum("n_clicked").over(global_window()) / F.sum("queries").over(
        global_window()
    )
    return grid.select(
        *_DAY_CLASS_KEYS,
        "share",
        "ctr",
        ((F.col("share") - F.col("usual_share")) * (class_ctr - overall_ctr)).alias(
            "mix_effect"
        ),
        F.coalesce(F.col("share") * (F.col("ctr") - class_ctr), F.lit(0.0)).alias(
            "rate_effect"
        ),
    )


def daily_class_mix(classified_counts: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute the daily share of each of ``classes`` and its ``shift`` from baseline, from classified ``queries`` counts."""
    daily_counts = materialize(
        classified_counts.groupBy(*_DAY_CLASS_KEYS).agg(
            F.sum("queries").alias("queries")
        )
    )
    return _with_shares(_fill_missing_classes(daily_counts, classes)).select(
        *_DAY_CLASS_KEYS,
        "day_queries",
        F.col("queries").alias("class_queries"),
        "share",
        (F.col("share") - F.col("usual_share")).alias("shift"),
    )
