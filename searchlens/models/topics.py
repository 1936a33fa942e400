"""Unsupervised two-level clustering of query texts into topics, based on shared words and clicked pages.

A *need* is a cluster of texts that share a specific feature, such as a rare word or a page. A need that is searched
often enough to affect daily metrics becomes its own *topic*. The long tail of other needs is grouped by common words
such as "price" or "login". Neither cluster count is fixed in advance, and no step compares texts pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.stats import total
from searchlens.operators.graph import resolve_root_pointers
from searchlens.operators.joins import lookup_join, union_by_name
from searchlens.operators.kpis import filter_dated_searches, filter_non_blank_queries
from searchlens.operators.windows import add_global_row_number, top_per_group
from searchlens.sources.scratch import Workspace, materialize

OTHER_TOPIC = "(other)"


def _distinct_words() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower("query_norm"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def _negated_weight() -> Column:
    """Return a text's negated weight: search count per distinct word, so long pasted texts do not become leaders."""
    return (-F.col("q_count") / F.greatest(F.size(_distinct_words()), F.lit(1))).alias(
        "lightness"
    )


def _shared_features(features: DataFrame, leader_agg: Column) -> DataFrame:
    """Keep (text_no, cue) rows whose feature occurs in multiple texts, adding its ``n_texts`` and ``leader_agg``."""
    feature_stats = features.groupBy("cue").agg(
        F.count("*").alias("n_texts"), leader_agg
    )
    return lookup_join(
        features.select("text_no", "cue"),
        feature_stats.filter(F.col("n_texts") > 1),
        "cue",
        "inner",
    )


def _build_text_features(
    texts: DataFrame, page_links: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each text's shared words and linked pages, with their ``n_texts`` and ``leader`` (highest-weight text).

    Texts are numbered by descending weight, with ties broken by the text. Rows are keyed by that ``text_no``, since
    repeating the text for each of its words would take space quadratic in its length.
    """
    by_word = _shared_features(
        texts.select("text_no", F.explode(_distinct_words()).alias("cue")),
        F.min("text_no").alias("leader"),
    )
    # Page links count a repeated search once, so texts are ranked separately for pages, using the links' own counts.
    pages = page_links.select(
        "query_norm", _negated_weight(), F.col("doc_id").alias("cue")
    )
    pages = workspace.materialize(
        lookup_join(pages, texts.select("query_norm", "text_no"), "query_norm", "inner")
    )
    by_page = _shared_features(
        pages, F.min(F.struct("lightness", "query_norm", "text_no")).alias("standing")
    )
    by_page = by_page.withColumn("leader", F.col("standing.text_no"))
    return union_by_name(
        [
            by_word.withColumn("is_word", F.lit(True)),
            by_page.withColumn("is_word", F.lit(False)),
        ]
    )


def _assign_needs(
    texts: DataFrame, specific_features: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add each text's ``need``: the root reached by following the leader of its best page, or else its rarest word.

    A leader has a higher weight than its followers, so there are no cycles and chains of any length reach a root.
    """
    parent = F.min(
        F.struct(
            "is_word", F.when(F.col("is_word"), F.col("n_texts")), "standing", "leader"
        )
    )["leader"]
    pointers = (
        specific_features.groupBy("text_no")
        .agg(parent.alias("need"))
        .filter(F.col("need") != F.col("text_no"))
    )
    resolved = texts.join(
        resolve_root_pointers(pointers, "text_no", "need", workspace.materialize),
        "text_no",
        "left",
    )
    return workspace.materialize(
        resolved.withColumn("need", F.coalesce("need", "text_no"))
    )


def discover_topics(
    searches: DataFrame,
    page_links: DataFrame,
    min_share: float = 0.002,
    min_size: int = 20,
) -> DataFrame:
    """Assign a ``topic`` and a ``need`` to every non-blank query text. A need is named after its root text.

    A word is common if it occurs in at least ``min_share`` of all texts and at least ``min_size`` texts. A need becomes
    its own topic if its searches meet the same thresholds. Any other need joins the topic "word…" of the common word
    found in the most of its texts, with ties going to the more frequent word, or "(other)" if there is none.
    """
    with Workspace(searches.sparkSession) as workspace:
        texts = workspace.materialize(
            filter_non_blank_queries(searches)
            .groupBy("query_norm")
            .agg(F.count("*").alias("q_count"))
        )
        totals = texts.agg(F.count("*"), total("q_count")).first()
        text_threshold, search_threshold = (
            max(min_size, min_share * n) for n in totals
        )
        texts = add_global_row_number(
            texts.select("*", _negated_weight()),
            ["lightness", "query_norm"],
            "text_no",
            workspace.materialize,
        )
        features = workspace.materialize(
            _build_text_features(texts, page_links, workspace)
        )
        needs = _assign_needs(
            texts, features.filter(F.col("n_texts") < text_threshold), workspace
        )

        common_words = features.filter(
            F.col("is_word") & (F.col("n_texts") >= text_threshold)
        ).join(needs, "text_no")
        word_counts = common_words.groupBy("need", "cue", "n_texts").count()
        top_words = word_counts.groupBy("need").agg(
            F.max(F.struct("count", "n_texts", "cue"))["cue"].alias("word")
        )
        need_sizes = (
            needs.groupBy("need")
            .agg(F.sum("q_count").alias("n_searches"))
            .join(top_words, "need", "left")
        )
        named_needs = need_sizes.join(
            texts.select("text_no", "query_norm").toDF("need", "name"), "need"
        )
        standalone_topic = F.when(
            F.col("n_searches") >= search_threshold, F.col("name")
        )
        topics = named_needs.withColumn(
            "topic",
            F.coalesce(
                standalone_topic, F.concat("word", F.lit("…")), F.lit(OTHER_TOPIC)
            ),
        )
        assigned = lookup_join(needs, topics, "need", "inner")
        return materialize(
            assigned.select(
                "query_norm", "q_count", "topic", F.col("name").alias("need")
            )
        )


def daily_topic_metrics(scored: DataFrame, topics: DataFrame) -> DataFrame:
    """Compute ``excess_clicks`` per day and topic: clicked searches minus the number expected at the overall CTR.

    A day's values, divided by its search count, sum to its deviation from the overall CTR.
    """
    daily_texts = filter_dated_searches(scored).groupBy("day", "query_norm")
    daily_texts = daily_texts.agg(
        F.count("*").alias("queries"), F.sum("has_click").alias("n_clicked")
    )
    daily = lookup_join(daily_texts, topics, "query_norm", "inner").groupBy(
        "day", "topic"
    )
    daily = materialize(
        daily.agg(
            total("queries").alias("queries"), total("n_clicked").alias("n_clicked")
        )
    )
    overall_ctr = daily.agg(F.sum("n_clicked") / F.sum("queries")).scalar()
    return daily.withColumn(
        "excess_clicks", F.col("n_clicked") - F.col("queries") * overall_ctr
    )


def topic_summary(topics: DataFrame, daily_metrics: DataFrame) -> DataFrame:
    """Summarize each topic: its size, the CTR of its dated searches, and the day with its largest click shortfall."""
    sizes = topics.groupBy("topic").agg(
        F.count("*").alias("n_texts"), total("q_count").alias("n_searches")
    )
    topic_ctr = daily_metrics.groupBy("topic").agg(
        (F.sum("n_clicked") / F.sum("queries")).alias("ctr")
    )
    worst_days = top_per_group(
        daily_metrics.filter(F.col("excess_clicks") < 0),
        ["topic"],
        ["excess_clicks", "day"],
        1,
    )
    clicks_lost = -F.col("excess_clicks")
    worst_days = worst_days.select(
        "topic",
        F.col("day").alias("worst_day"),
        clicks_lost.alias("clicks_lost_that_day"),
    )
    return sizes.join(topic_ctr, "topic", "left").join(worst_days, "topic", "left")
