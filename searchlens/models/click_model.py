"""Predict the click probability of a search from the historical CTR of its query text, words and user.

Each of these attributes (the ``trait`` column) has a smoothed click rate, stored in a table that can grow with the
log. A logistic regression with one weight per attribute then combines them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.stats import total
from searchlens.functions.text import query_shape, tokenize_query
from searchlens.operators.joins import lookup_join, salted_lookup_join

TEXT_ATTRIBUTES = ("text", "first_word", "last_word", "shape")
ATTRIBUTES = (*TEXT_ATTRIBUTES, "user")

_COUNT_COLUMNS = ("n", "n_clicked")
# Smoothing prior: each attribute's click rate starts from this many pseudo-searches at the overall rate.
_PRIOR_SEARCHES = 10.0


def _explode_text_attributes() -> Column:
    """Generate one (trait, value) row per entry of ``TEXT_ATTRIBUTES``."""
    words = tokenize_query("query_norm")
    first_and_last = [F.try_element_at(words, F.lit(index)) for index in (1, -1)]
    values = F.array(
        F.array_join(words, " "), *first_and_last, query_shape("query_norm")
    )
    return F.explode(F.map_from_arrays(F.lit(list(TEXT_ATTRIBUTES)), values)).alias(
        "trait", "value"
    )


def count_by_attribute(history: DataFrame) -> DataFrame:
    """Count searches (``n``) and clicked searches (``n_clicked``) per attribute and value, from scored searches."""
    count_aggs = [F.count("*").alias("n"), F.sum("has_click").alias("n_clicked")]
    text_counts = (
        history.groupBy("query_norm")
        .agg(*count_aggs)
        .select(_explode_text_attributes(), *_COUNT_COLUMNS)
    )
    text_counts = text_counts.groupBy("trait", "value").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    user_counts = history.groupBy(
        F.lit("user").alias("trait"), F.col("user_id").alias("value")
    ).agg(*count_aggs)
    return text_counts.unionByName(user_counts)


def _with_attribute_counts(searches: DataFrame, counts: DataFrame) -> DataFrame:
    """Add a struct column of counts per attribute. Text attributes are looked up once per distinct query text."""
    text_attributes = (
        searches.select("query_norm").distinct().select("*", _explode_text_attributes())
    )
    text_aggs = [
        F.struct(
            *[
                total(name, where=F.col("trait") == attr).alias(name)
                for name in _COUNT_COLUMNS
            ]
        ).alias(attr)
        for attr in TEXT_ATTRIBUTES
    ]
    text_counts = (
        lookup_join(text_attributes, counts, ["trait", "value"])
        .groupBy("query_norm")
        .agg(*text_aggs)
    )
    user_counts = counts.filter(F.col("trait") == "user")
    user_counts = user_counts.select(
        F.col("value").alias("user_id"), F.struct(*_COUNT_COLUMNS).alias("user")
    )
    return lookup_join(
        salted_lookup_join(searches, text_counts, ["query_norm"]),
        user_counts,
        "user_id",
    )


def with_features(
    searches: DataFrame, counts: DataFrame, in_history: Column
) -> DataFrame:
    """Add ``features``: each attribute's click log-odds minus the overall log-odds.

    A search that is ``in_history`` is excluded from its own counts (leave-one-out) to prevent target leakage.
    """
    overall_ctr = (
        counts.filter(F.col("trait") == "user")
        .agg((total("n_clicked") + 1) / (total("n") + 2))
        .scalar()
    )
    own_click = F.when(in_history, F.col("has_click")).otherwise(0)
    own_miss = in_history.cast("int") - own_click
    prior_clicks = _PRIOR_SEARCHES * F.col("overall")
    prior_misses = _PRIOR_SEARCHES * (1 - F.col("overall"))

    def log_odds_ratio(attr: str) -> Column:
        n, clicks = (F.zeroifnull(f"{attr}.{name}") for name in _COUNT_COLUMNS)
        return F.log1p((clicks - own_click) / prior_clicks) - F.log1p(
            (n - clicks - own_miss) / prior_misses
        )

    enriched = _with_attribute_counts(searches, counts).withColumn(
        "overall", overall_ctr
    )
    return enriched.select(
        *searches.columns, F.array(*map(log_odds_ratio, ATTRIBUTES)).alias("features")
    )


def expected_vs_observed_ctr(predictions: DataFrame) -> DataFrame:
    """Compare each day's observed CTR with the CTR expected from its mix of queries and users."""
    daily = predictions.groupBy("day").agg(
        F.count("*").alias("queries"),
        F.avg("click_probability").alias("expected_ctr"),
        F.avg("has_click").alias("ctr"),
    )
    return daily.withColumn("surprise", F.col("ctr") - F.col("expected_ctr"))
