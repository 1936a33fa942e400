"""Test that hot keys are split across tasks without changing results, and that query plans have the expected shape."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from searchlens.operators import clicks, joins, skew, windows
from searchlens.plans import (
    evaluation,
    judge_replies,
    log_reports,
    pooling,
    retrieval,
    review,
)
from searchlens.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    collect_rows,
    setting,
)

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture(scope="module")
def grouped():
    """Return (key, turn, amount) rows that include a hot key, a null key and exact duplicates."""
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n}"]), n * 37 % 101, rng.randint(-3, 3))
        for n in range(100)
    ]
    return rows + [("copies", 1, 2)] * 40


def sort_and_group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def make_keyed_df(spark, rows):
    return make_df(spark, "key STRING, turn INT, amount INT", rows)


def test_default_hot_group_threshold_depends_on_minimum_size_and_average_task_size(
    spark,
):
    def find_hot_keys(n_rows):
        df = spark.range(n_rows).selectExpr(
            "CASE WHEN id % 3 = 0 THEN -3 WHEN id % 5 = 0 THEN -5 ELSE id END AS key"
        )
        hot_keys_df = skew.hot_groups(df, ["key"])
        return (
            set() if hot_keys_df is None else {row.key for row in hot_keys_df.collect()}
        )

    assert find_hot_keys(30_000) == set()
    assert find_hot_keys(600_000) == {-3}
    with setting(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert find_hot_keys(600_000) == {-3, -5}


def test_row_numbers_within_groups(spark, grouped, either_path):
    expected = [
        (*row, n)
        for group in sort_and_group_by_key(grouped)
        for n, row in enumerate(group, 1)
    ]
    assert_same_rows(
        windows.add_group_row_number(
            make_keyed_df(spark, grouped), ["key"], ["turn"], "n"
        ),
        expected,
    )


def test_running_sums_within_groups(spark, grouped, either_path):
    expected = [
        (*row, n)
        for group in sort_and_group_by_key(grouped)
        for row, n in zip(group, accumulate(row[2] for row in group))
    ]
    assert_same_rows(
        windows.add_running_sums(
            make_keyed_df(spark, grouped), ["key"], ["turn"], n="amount"
        ),
        expected,
    )


def test_lag_in_hot_groups_returns_previous_value(spark, grouped, hot_groups):
    expected = [
        (*row, prev)
        for group in sort_and_group_by_key(grouped)
        for row, prev in zip(group, [None, *(r[1] for r in group)])
    ]
    assert_same_rows(
        windows.lag_in_hot_groups(
            make_keyed_df(spark, grouped), ["key"], ["turn"], F.col("turn"), "n"
        ),
        expected,
    )


def test_global_row_numbers_are_consecutive_across_ranges(spark, hot_groups):
    keys = [-(2**63), *range(-500, 500, 7), 2**63 - 1]
    shuffled = make_df(
        spark,
        "key BIGINT",
        [(key,) for key in random.Random(0).sample(keys, len(keys))],
    )
    assert_same_rows(
        windows.add_global_row_number(shuffled, ["key"], "n"),
        [(key, n) for n, key in enumerate(keys, 1)],
    )


def test_row_numbering_splits_exact_duplicates_across_tasks(spark, hot_groups):
    numbered = windows.add_group_row_number(
        spark.range(4_000).select(F.lit(1).alias("key")), ["key"], ["key"], "n"
    )
    assert (
        max(
            size
            for _, size in collect_rows(
                numbered.groupBy(F.spark_partition_id()).count()
            )
        )
        < 2_000
    )


def test_lookup_join_is_null_safe_and_distinguishes_null_from_empty_keys(spark):
    df = make_df(spark, "key STRING", [(None,), ("",), ("other",)])
    lookup_df = make_df(spark, "key STRING, value INT", [(None, 1), ("", 2)])
    assert_same_rows(
        joins.lookup_join(df, lookup_df, "key"), [(None, 1), ("", 2), ("other", None)]
    )


def test_cross_join_supports_large_dimension_table(spark):
    joined = joins.cross_join_dimension(
        spark.range(2), spark.range(150_000).toDF("name")
    )
    counts = joined.groupBy("id").agg(F.count("*"), F.count_distinct("name"))
    assert_same_rows(counts, [(n, 150_000, 150_000) for n in (0, 1)])


def test_salting_does_not_limit_number_of_hot_keys(spark, hot_groups):
    df = spark.range(0, 24_000, 1, 4).select((F.col("id") % 3_000).alias("key"))
    joined = joins.salted_lookup_join(
        df, spark.range(3_000).toDF("key"), ["key"], "inner"
    )
    task_counts = (
        joined.withColumn("task", F.spark_partition_id())
        .groupBy("key")
        .agg(F.count_distinct("task").alias("n"))
    )
    assert task_counts.where("n > 1").count() > 2_900


def test_aqe_skew_optimization_applies_to_lookup_join_but_not_plain_join(spark):
    searches = spark.range(0, 60_000, 1, 8).select(
        F.expr("if(id % 3 = 0, 0, id) AS event_id"), F.xxhash64("id").alias("noise")
    )
    click_events = materialize(
        spark.range(20_000).selectExpr("id AS event_id", "'d' AS doc_id", "1 AS rank")
    )
    with setting(spark, SKEW_JOIN_CONF):
        assert "skew=true" in get_executed_plan(
            joins.lookup_join(
                searches, clicks.summarize_clicks(click_events), "event_id"
            )
        )
        assert "skew=true" not in get_executed_plan(
            searches.join(clicks.summarize_clicks(click_events), "event_id", "left")
        )


def test_click_join_splits_hot_event_id_across_partitions(spark):
    searches = spark.range(0, 240_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS event_id"
    )
    click_events = materialize(
        spark.range(0, 240_000, 2).selectExpr(
            "int(id) AS event_id", "'d' AS doc_id", "1 AS rank"
        )
    )

    def get_max_partition_size(scored):
        partition_counts = scored.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count("best_click_rank")
        )
        _, row_counts, clicked_counts = zip(*collect_rows(partition_counts))
        assert (sum(row_counts), sum(clicked_counts)) == (240_000, 160_000)
        return max(row_counts)

    with setting(spark, SKEW_JOIN_CONF):
        assert (
            get_max_partition_size(
                joins.lookup_join(
                    searches, clicks.summarize_clicks(click_events), "event_id"
                )
            )
            > 80_000
        )
        assert (
            get_max_partition_size(clicks.with_clicks(searches, click_events)) < 30_000
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, grouped, hot_groups, how):
    df = make_keyed_df(spark, grouped).repartition(3)
    lookup_df = make_df(
        spark,
        "key STRING, value INT",
        [("hot", 1), ("hot", 2), (None, 3), ("k1", 4), ("unused", 5)],
    )
    assert_same_rows(
        joins.salted_lookup_join(df, lookup_df, ["key"], how),
        joins.lookup_join(df, lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    "job",
    [
        log_reports.daily_kpis,
        retrieval.stem_vocabulary,
        evaluation.compare_retrieval_runs,
        evaluation.retrieval_summary_at_cutoffs,
        judge_replies.pending_judge_work,
        judge_replies.padding_effect,
        review.inter_judge_agreement,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, awkward_dir, job):
    plan = get_executed_plan(job(spark, awkward_dir))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")
        if node in plan
    ]


def test_prefilter_reduces_large_corpus_to_pooled_documents(spark):
    docs = materialize(
        spark.range(5_000).selectExpr(
            "string(id) AS doc_id", "sha2(string(id), 512) AS text"
        )
    )
    pools = make_df(spark, "doc_id STRING", [("7",), ("7",), ("unknown",)])
    assert joins.prefilter_by_keys(docs, pools, "doc_id") is docs
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        pooled_docs = joins.prefilter_by_keys(docs, pools, "doc_id")
        assert "BroadcastHashJoin" in get_executed_plan(pooled_docs)
        assert [row.doc_id for row in pooled_docs.collect()] == ["7"]
        assert joins.prefilter_by_keys(docs, docs, "doc_id") is docs


def test_daily_report_scans_each_table_once_with_column_pruning(spark, awkward_dir):
    plan = get_executed_plan(log_reports.daily_kpis(spark, awkward_dir))
    assert plan.count("FileScan") == 2
    assert "query_orig" not in plan and "query_id" not in plan


def test_pool_fill_pushes_down_source_filter_and_limits_rows_before_shuffle(
    spark, awkward_dir
):
    with setting(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(pooling.pool_fill(spark, awkward_dir))
    assert "EqualTo(source,lexical)" in plan
    assert "row_number(), 10, Partial" in plan
