"""Query spelling correction: find a popular query one insertion, deletion, substitution or transposition away.

Avoids pairwise comparison. Each candidate fix is split into a few segments that overlap by one character. A single edit
falls within one segment, so the misspelt query shares the prefix and suffix around it. Queries with the same prefix and
suffix are reduced to that segment and split again until only a few characters remain. All edits of these are enumerated
as patterns, and queries sharing a pattern are one edit apart. A window ordered by CTR then selects each query's fix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.operators.joins import broadcast_if_small, lookup_join, union_by_name
from searchlens.operators.kpis import MIN_QUERY_COUNT, per_query_metrics
from searchlens.operators.skew import Transform
from searchlens.sources.scratch import Workspace, materialize

_NUM_SEGMENTS = 8
_MAX_PATTERN_LENGTH = 16
_TEXT_COLUMNS = ["text_id", "q_count", "ctr"]


def _split_into_segments(df: DataFrame) -> DataFrame:
    """Explode ``rest`` into the segments for a fix of length ``size``, hashing each prefix and suffix into ``key``."""
    rest = F.col("rest")
    size = F.col("size")
    start = F.col("start")
    step = F.ceil(size / _NUM_SEGMENTS).cast("int")
    suffix_length = F.greatest(size - start - step - 1, F.lit(0))
    return df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), size - 1, step))
    ).select(
        *_TEXT_COLUMNS,
        F.xxhash64(
            "key", size, start, F.left(rest, start), F.right(rest, suffix_length)
        ).alias("key"),
        F.substr(rest, start + 1, F.length(rest) - start - suffix_length).alias("rest"),
        (size - start - suffix_length).alias("size"),
    )


def _find_candidate_segments(
    queries: DataFrame, fixes: DataFrame, materialize_fn: Transform
) -> DataFrame:
    """Return the short segments where a query may differ from a better-performing fix. ``is_fix`` marks the side."""
    short_segments = []
    is_short = F.col("size") <= _MAX_PATTERN_LENGTH
    while not short_segments or not queries.isEmpty():
        fixes = _split_into_segments(fixes)
        max_stats = materialize_fn(
            fixes.groupBy("key").agg(
                F.max("q_count").alias("top_count"), F.max("ctr").alias("top_ctr")
            )
        )
        may_improve = (F.col("top_count") > F.col("q_count")) & (
            F.col("top_ctr") > F.col("ctr")
        )
        queries = materialize_fn(
            lookup_join(
                _split_into_segments(queries),
                broadcast_if_small(max_stats),
                "key",
                "inner",
            ).filter(may_improve)[fixes.columns]
        )
        fixes = materialize_fn(
            lookup_join(fixes, queries.select("key").distinct(), "key", "left_semi")
        )
        short_segments += [
            df.filter(is_short).withColumn("is_fix", F.lit(df is fixes))
            for df in (queries, fixes)
        ]
        queries, fixes = queries.filter(~is_short), fixes.filter(~is_short)
    return union_by_name(short_segments)


def _build_edit_patterns() -> Column:
    """Build the patterns a segment's fix must match: ``letters``, with a wildcard inserted at ``hole`` (-1 for none)."""
    rest, size = F.col("rest"), F.col("size")

    def delete_at(pos: Column) -> Column:
        return F.concat(F.left(rest, pos), F.substr(rest, pos + 2))

    def transpose_at(pos: Column) -> Column:
        return F.overlay(rest, F.reverse(F.substr(rest, pos + 1, F.lit(2))), pos + 1)

    def make_pattern(letters: Column, wildcard_pos: Column | None = None) -> Column:
        return F.struct(
            letters.alias("letters"),
            (F.lit(-1) if wildcard_pos is None else wildcard_pos).alias("hole"),
        )

    def build_patterns_at(pos: Column) -> Column:
        return (
            F.when(
                F.col("is_fix"),
                F.array(make_pattern(delete_at(pos), pos), make_pattern(rest)),
            )
            .when(F.length(rest) < size, F.array(make_pattern(rest, pos)))
            .when(F.length(rest) > size, F.array(make_pattern(delete_at(pos))))
            .otherwise(
                F.array(
                    make_pattern(delete_at(pos), pos), make_pattern(transpose_at(pos))
                )
            )
        )

    return F.array_distinct(
        F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.length(rest), size) - 1),
                build_patterns_at,
            )
        )
    )


def _best_fix_per_pattern(segments: DataFrame) -> DataFrame:
    """Return the ``fix_id`` of the most searched fix with a higher CTR for each ``text_id`` and each of its patterns.

    Queries sharing a pattern differ by a single character, so the alphabet size bounds each window partition.
    """
    ctr_window = Window.partitionBy("key", "letters", "hole").orderBy(
        F.desc("ctr"), "is_fix"
    )
    fix_sort_key = F.when(
        F.col("is_fix"), F.struct(-F.col("q_count"), "rest", "text_id")
    )
    fix_id = F.min(fix_sort_key).over(
        ctr_window.rowsBetween(Window.unboundedPreceding, 0)
    )["text_id"]
    matches = segments.select("*", F.inline(_build_edit_patterns())).withColumn(
        "fix_id", fix_id
    )
    return (
        matches.filter(~F.col("is_fix") & F.col("fix_id").isNotNull())
        .select("text_id", "fix_id")
        .distinct()
    )


def suggest_fixes(scored: DataFrame, min_count: int = MIN_QUERY_COUNT) -> DataFrame:
    """Return each query's most searched ``fix`` at edit distance 1 and the estimated click gain from correcting it.

    A fix needs at least ``min_count`` searches, and both more searches and a higher CTR than the query. Ties are broken
    by code point order. Queries are compared exactly as stored and may have any length.
    """
    with Workspace(scored.sparkSession) as workspace:
        query_stats = per_query_metrics(scored, 1).drop("mrr")
        query_stats = workspace.materialize(
            query_stats.withColumn("text_id", F.monotonically_increasing_id())
        )
        is_popular = F.col("q_count") >= min_count
        length = F.length("rest")
        full_texts = query_stats.select(
            *_TEXT_COLUMNS, F.lit(0).alias("key"), F.col("query_norm").alias("rest")
        )
        queries = full_texts.withColumn(
            "size", F.explode(F.sequence(F.greatest(length - 1, F.lit(1)), length + 1))
        )
        candidates = _best_fix_per_pattern(
            _find_candidate_segments(
                queries,
                full_texts.filter(is_popular).withColumn("size", length),
                workspace.materialize,
            )
        )

        fixes = query_stats.filter(is_popular).toDF(
            "fix", "fix_count", "fix_ctr", "fix_id"
        )
        candidates = lookup_join(
            lookup_join(candidates, query_stats, "text_id", "inner"),
            fixes,
            "fix_id",
            "inner",
        )
        best_fix = F.min(
            F.struct(-F.col("fix_count"), "fix", "fix_count", "fix_ctr")
        ).alias("best")
        suggestions = (
            candidates.filter(F.col("fix_count") > F.col("q_count"))
            .groupBy("query_norm", "q_count", "ctr")
            .agg(best_fix)
        )
        suggestions = suggestions.select(
            "query_norm", "q_count", "ctr", "best.fix", "best.fix_count", "best.fix_ctr"
        )
        return materialize(
            suggestions.withColumn(
                "gained_clicks", F.col("q_count") * (F.col("fix_ctr") - F.col("ctr"))
            )
        )
