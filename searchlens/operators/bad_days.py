"""Root cause analysis for daily drops in search quality: a logging fault, a query mix shift or a behaviour change.

Searches are joined to clicks once and aggregated per query and hour. All other metrics derive from those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.clock import hour_start
from searchlens.functions.stats import total
from searchlens.functions.text import null_to_empty
from searchlens.operators.anomalies import flag_anomalies
from searchlens.operators.clicks import with_clicks
from searchlens.operators.kpis import (
    CLICK_TOTAL_COLUMNS,
    filter_dated_searches,
    click_total_aggs,
    rates_from_totals,
)
from searchlens.sources.scratch import materialize

# A day has a logging fault if its malformed click rate exceeds the baseline by more than this factor.
_FAULT_FACTOR = 3


def hourly_query_counts(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Materialize click totals and counts of all and malformed click rows per non-blank query, ``day`` and hour."""
    is_malformed = (
        (null_to_empty("doc_id") == "") | F.col("rank").isNull() | (F.col("rank") < 0)
    )
    scored = with_clicks(
        filter_dated_searches(searches),
        clicks,
        F.count("*").alias("rows"),
        F.count_if(is_malformed).alias("bad_rows"),
    )
    counts = scored.groupBy(
        "query_norm", "day", hour_start("ts").alias("hour_start")
    ).agg(
        *click_total_aggs(),
        total("rows").alias("n_clicks"),
        total("bad_rows").alias("n_malformed_clicks"),
        F.count("rows").alias("n_with_rows"),
        F.count_if(F.col("bad_rows") > 0).alias("n_with_bad_rows"),
    )
    return materialize(counts)


def is_anomalous_day(counts: DataFrame, threshold: float) -> Column:
    """Return a predicate for rows whose ``day`` is anomalous. Collects at most one row per day to the driver."""
    daily_totals = counts.groupBy("day").agg(
        *[F.sum(name).alias(name) for name in CLICK_TOTAL_COLUMNS]
    )
    anomalies = flag_anomalies(
        daily_totals.select("day", *rates_from_totals()), threshold
    ).filter("is_anomaly")
    return F.unix_date("day").isin(
        [row[0] for row in anomalies.select(F.unix_date("day")).collect()]
    )


def hourly_volumes(counts: DataFrame) -> DataFrame:
    source_columns = {
        "n_searches": "n_counted",
        "n_clicks": "n_clicks",
        "n_malformed_clicks": "n_malformed_clicks",
    }
    return counts.groupBy("hour_start").agg(
        *[F.sum(column).alias(name) for name, column in source_columns.items()]
    )


def diagnose(counts: DataFrame, is_anomalous: Column) -> DataFrame:
    """Decompose each anomalous day's CTR change against the non-anomalous baseline and assign a likely ``cause``.

    The rate effect comes from changes in per-query CTR, and the mix effect is the remainder. Both are considered
    unreliable on a day with no click rows or an unusually high share of malformed ones.
    """
    ctr = F.try_divide(F.sum("n_clicked"), F.sum("n_counted"))
    malformed_share = F.try_divide(F.sum("n_with_bad_rows"), F.sum("n_with_rows"))
    baseline = counts.filter(~is_anomalous)
    baseline_ctr, baseline_malformed_share = (
        F.lit(value).cast("double")
        for value in baseline.agg(ctr, malformed_share).first()
    )

    with_baseline = counts.filter(is_anomalous).join(
        baseline.groupBy("query_norm").agg(ctr.alias("usual")), "query_norm", "left"
    )
    rate_effect = total(
        F.col("n_clicked") - F.col("n_counted") * F.col("usual")
    ) / F.sum("n_counted")
    daily_effects = with_baseline.groupBy("day").agg(
        F.sum("n_counted").alias("queries"),
        (ctr - baseline_ctr).alias("ctr_change"),
        rate_effect.alias("rate_effect"),
        (ctr - baseline_ctr - rate_effect).alias("mix_effect"),
        malformed_share.alias("malformed_share"),
        baseline_malformed_share.alias("usual_malformed_share"),
    )
    is_logging_fault = F.col("malformed_share").isNull() | (
        F.col("malformed_share") > _FAULT_FACTOR * baseline_malformed_share
    )
    is_mix_shift = F.col("mix_effect") < F.col("rate_effect")
    return daily_effects.withColumn(
        "cause",
        F.when(is_logging_fault, "logging")
        .when(is_mix_shift, "query_mix")
        .otherwise("behaviour"),
    )
