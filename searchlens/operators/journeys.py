"""User behavior after a search with no click: query reformulation, re-finding and time to the next click."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.clock import seconds_between
from searchlens.functions.text import has_text
from searchlens.operators.clicks import summarize_clicks
from searchlens.operators.sessions import GAP_MINUTES, filter_attributable, sessionize
from searchlens.operators.temporal import asof_join
from searchlens.operators.windows import add_running_sums, top_per_group
from searchlens.sources.scratch import materialize

STEP_SEPARATOR = " > "

_EVENT_ORDER = ["ts", "event_id"]

# Spark limits recursive CTEs to 100 levels and one million rows by default, so the query overrides both limits.
_REWRITE_PATHS_SQL = """
    WITH RECURSIVE walks (texts, n_rewrites, success_rate) MAX RECURSION LEVEL 2147483647 AS (
        SELECT array(from_query, to_query), n_rewrites, success_rate FROM {usual}
        UNION ALL
        SELECT concat(walks.texts, array(usual.to_query)), least(walks.n_rewrites, usual.n_rewrites), usual.success_rate
        FROM walks JOIN {usual} usual ON usual.from_query = element_at(walks.texts, -1)
        WHERE walks.success_rate < {good_enough} AND NOT array_contains(walks.texts, usual.to_query)
    )
    SELECT * FROM walks LIMIT ALL"""


def build_search_timeline(
    searches: DataFrame, clicks: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Materialize the deduplicated searches that have a user and a timestamp, adding ``sess_num`` and ``clicked``."""
    attributable = filter_attributable(searches).select(
        "event_id", "user_id", "ts", "query_norm"
    )
    deduplicated = (
        sessionize(attributable, gap_minutes)
        .drop("session_id")
        .dropDuplicates(["event_id"])
    )
    with_clicks = deduplicated.join(summarize_clicks(clicks), "event_id", "left")
    return materialize(
        with_clicks.select(
            *deduplicated.columns, F.col("has_click").eqNullSafe(1).alias("clicked")
        )
    )


def time_to_next_click(timeline: DataFrame) -> DataFrame:
    """Match each unclicked search to the user's next clicked search, with no time limit, and compute the wait.

    ``timeline`` is the output of ``build_search_timeline``.
    """
    clicked = F.col("clicked")
    next_search = F.col("next")
    paired = asof_join(
        timeline.filter(~clicked),
        timeline.filter(clicked),
        ["user_id"],
        _EVENT_ORDER,
        "next",
        forward=True,
    )
    same_query = F.coalesce(next_search.query_norm == F.col("query_norm"), F.lit(False))
    return paired.select(
        "event_id",
        "user_id",
        "ts",
        next_search.event_id.alias("next_event_id"),
        seconds_between("ts", "next.ts").alias("wait_seconds"),
        (next_search.sess_num == F.col("sess_num")).alias("same_session"),
        F.when(next_search.isNotNull(), same_query).alias("same_query"),
    )


def failed_refinding_counts(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count, per query text and document, how often users who had clicked it repeated the query without a click.

    A repeat search is attributed to the top-ranked clicked document of the user's most recent earlier clicked search
    with the same text. Null ranks sort last, and ties go to the smallest ``doc_id``. Pairs with no failed repeat search
    are omitted. Each search with a user, a timestamp and query text is counted once.
    """
    top_doc = F.min(F.struct(F.col("rank").isNull(), "rank", "doc_id")).doc_id.alias(
        "doc_id"
    )
    top_clicks = (
        clicks.filter(F.col("doc_id").isNotNull()).groupBy("event_id").agg(top_doc)
    )
    events = (
        filter_attributable(searches)
        .filter(has_text("query_norm"))
        .select("user_id", "query_norm", *_EVENT_ORDER)
        .distinct()
    )
    events = materialize(events.join(top_clicks, "event_id", "left"))
    no_click = F.col("doc_id").isNull()
    paired = asof_join(
        events,
        events.filter(~no_click),
        ["user_id", "query_norm"],
        _EVENT_ORDER,
        "find",
        allow_equal=False,
    )
    repeat_searches = paired.filter(F.col("find").isNotNull()).groupBy(
        "query_norm", "find.doc_id"
    )
    return repeat_searches.agg(
        F.count("*").alias("n_returns"),
        F.count_if(no_click).alias("n_lost"),
        F.count_distinct(F.when(no_click, F.col("user_id"))).alias("n_users"),
        F.avg(no_click.cast("int")).alias("lost_rate"),
        F.max(F.when(no_click, F.col("ts"))).alias("last_lost_at"),
    ).filter(F.col("n_lost") > 0)


def reformulation_chains(timeline: DataFrame) -> DataFrame:
    """Return chains of consecutive searches that end at a click or session end and have at least two distinct queries.

    ``timeline`` is the output of ``build_search_timeline``. A user's searches belong to the same chain if and only if
    they have the same session and the same number of preceding clicks. One running sum therefore finds chains of any
    length, whereas iterative traversal would need a pass per step. Blank queries count as searches but not as query
    texts. ``path`` is a single value, so its size grows with the chain.
    """
    running = add_running_sums(
        timeline.withColumn("n", F.col("clicked").cast("int")),
        ["user_id"],
        _EVENT_ORDER,
        so_far="n",
    )
    sort_key = F.struct(*_EVENT_ORDER)
    step = F.when(has_text("query_norm"), F.struct(*_EVENT_ORDER, "query_norm"))
    chains = running.groupBy("user_id", "sess_num", F.col("so_far") - F.col("n")).agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.count("*").alias("n_searches"),
        F.sort_array(F.collect_list(step)).query_norm.alias("texts"),
        F.bool_or("clicked").alias("succeeded"),
    )
    return chains.filter(F.array_min("texts") < F.array_max("texts")).select(
        "user_id",
        F.col("first.event_id").alias("first_event_id"),
        F.col("last.event_id").alias("last_event_id"),
        "n_searches",
        F.size(F.array_distinct("texts")).cast("long").alias("n_texts"),
        seconds_between("first.ts", "last.ts").alias("seconds"),
        F.array_join("texts", STEP_SEPARATOR).alias("path"),
        "succeeded",
    )


def resolve_rewrite_destinations(
    pairs: DataFrame, min_success_rate: float = 0.5
) -> DataFrame:
    """Recursively follow each query's most frequent rewrite in ``pairs`` until one reaches ``min_success_rate``.

    ``pairs`` holds the aggregated reformulation pairs. Ties go to the first text in code point order. A path is
    ``resolved`` if its last rewrite meets the threshold; otherwise it ends at a query with no rewrite, or just before a
    cycle. ``n_rewrites`` is the minimum count along the path. Path length is unbounded. The recursion runs on the
    aggregated pairs rather than the log, with one pass per step.
    """
    top_rewrites = materialize(
        top_per_group(pairs, ["from_query"], [F.desc("n_rewrites"), "to_query"], 1)
    )
    paths = pairs.sparkSession.sql(
        _REWRITE_PATHS_SQL, usual=top_rewrites, good_enough=float(min_success_rate)
    )
    texts = F.col("texts")
    longest_paths = paths.groupBy(texts[0]).agg(
        F.max_by(F.struct(*paths.columns), F.size(texts)).alias("walk")
    )
    return longest_paths.select("walk.*").select(
        texts[0].alias("query_norm"),
        F.element_at(texts, -1).alias("destination"),
        (F.size(texts) - 1).alias("n_steps"),
        F.array_join(texts, STEP_SEPARATOR).alias("path"),
        "n_rewrites",
        "success_rate",
        (F.col("success_rate") >= min_success_rate).alias("resolved"),
    )
