import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from searchlens.operators import evaluation, judging, pooling, review
from searchlens.plans import evaluation as evaluation_jobs
from searchlens.plans import evaluation_sql, pooling_sql
from searchlens.plans import pooling as pooling_jobs
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    read_report_rows,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)


def make_qrels_df(spark, labels):
    return make_df(
        spark,
        "qrels",
        [
            (query, doc, grade, None, "test")
            for query, docs in labels.items()
            for doc, grade in docs.items()
        ],
    )


def make_candidates_df(spark, **sources):
    rows = [
        (query, doc, rank, name)
        for name, rankings in sources.items()
        for query, docs in rankings.items()
        for rank, doc in enumerate(docs, 1)
    ]
    return make_df(spark, "candidates", rows)


@pytest.fixture
def example(spark):
    """Return queries, qrels and candidates small enough to verify by hand."""
    labels = {
        "1": {"9": 1, "10": 1},
        "2": {"5": 1},
        "3": {"5": 0},
        "4": dict.fromkeys("5678", 1),
        "10": {"7": 2},
    }
    queries = make_df(spark, "queries", [(query_id, "claim") for query_id in labels])
    return (
        queries,
        make_qrels_df(spark, labels),
        make_candidates_df(spark, bm25={"1": "569", "2": "678", "3": "5", "10": "78"}),
    )


def test_pools_list_positives_first_in_lexicographic_order_without_truncation(example):
    pools = defaultdict(list)
    for query_id, doc_id, _, source in collect_rows(
        pooling.judge_set(*example, pool_size=3).orderBy("slot")
    ):
        pools[query_id].append(doc_id + "+" * (source == "qrels_pos"))
    expected = {
        "1": "10+ 9+ 5",
        "2": "5+ 6 7",
        "3": "5",
        "4": "5+ 6+ 7+ 8+",
        "10": "7+ 8",
    }
    assert {query_id: " ".join(docs) for query_id, docs in pools.items()} == expected


def test_evaluation_scores_misses_as_zero_and_excludes_queries_without_positives(
    example,
):
    _, qrels, candidates = example
    per_query = evaluation.eval_per_query(
        evaluation.compute_retrieval_hits(candidates, qrels)
    )
    expected = [("1", 0.5, 1 / 3), ("2", 0.0, 0.0), ("4", 0.0, 0.0), ("10", 1.0, 1.0)]
    assert_same_rows(
        per_query.select("query_id", "recall_at_10", "mrr_at_10"), expected
    )
    assert_same_rows(evaluation.eval_summary(per_query), [(0.375, 1 / 3, 4)])


def test_padding_inflates_judge_precision_when_positives_come_first(spark, example):
    queries, qrels, _ = example
    docs = make_df(
        spark, "docs", [(str(n), f"title {n}", f"text {n}") for n in range(5, 11)]
    )
    pools = make_df(
        spark, "judge_set", collect_rows(pooling.judge_set(*example, pool_size=3))
    )
    # Synthetic model replies.
    replies = {
        "1": '{"slots":[3,3,99]}',
        "2": '{"slots":[2]}',
        "4": '{"slots":[3,]}',
        "10": '{"slots":[-2]}',
    }
    answers = make_df(
        spark,
        "query_id STRING, response STRING, model STRING, prompt_v STRING",
        [(*reply, "m", "v1") for reply in replies.items()],
    )
    picks = judging.judge_picks(
        judging.parse_and_repair_answers(
            answers, pooling.pool_requirements(pools, qrels)
        ),
        pools,
    )

    assert_same_rows(
        review.padding_effect(picks, qrels),
        [("m", "v1", True, 5, 5, 1.0), ("m", "v1", False, 3, 0, 0.0)],
    )
    outcome_counts = (
        review.judge_outcomes(pools, picks, qrels).groupBy("outcome").count()
    )
    assert_same_rows(
        outcome_counts,
        [("both", 5), ("human_only", 3), ("judge_only", 3), ("neither", 1)],
    )
    missed = review.missed_positives(
        review.first_pick_for_model(picks, "m"), qrels, queries, docs, limit=1
    )
    assert_same_rows(
        missed, [("2", "claim", "5", "title 5", "text 5", "6", "title 6", "text 6")]
    )


def test_evaluate_retrieval_writes_sorted_per_query_report_and_summary(
    spark, awkward_dir, out
):
    evaluation_jobs.evaluate_retrieval(spark, awkward_dir, out)
    ids = [row["query_id"] for row in read_report_rows(out, "eval_per_query")]
    assert ids == sorted(filter(str.isdigit, ids), key=int) + sorted(
        qid for qid in ids if not qid.isdigit()
    )
    assert_same_rows(
        read_table_rows(out, "eval_summary"),
        run_duckdb_query(awkward_dir, evaluation_sql.EVAL_SUMMARY)[1],
    )
    assert [row["n_queries"] for row in read_report_rows(out, "eval_summary")] == [
        str(len(ids))
    ]


def test_t_statistic_is_null_for_equal_differences_from_different_ranks(spark):
    qrels = make_qrels_df(spark, {"1": {"x": 1}, "2": {"x": 1}})
    candidates = make_candidates_df(
        spark, a={"1": "1x", "2": "12x"}, b={"1": "12x", "2": "12345x"}
    )
    assert_same_rows(
        evaluation.compare_retrieval_runs(candidates, qrels),
        [("a", "b", 2, 2, 0, 0, 1 / 6, None)],
    )


def test_sources_are_still_reported_when_no_query_has_positives(spark):
    qrels = make_qrels_df(spark, {"1": {"x": 0}})
    candidates = make_candidates_df(spark, a={"1": "x"}, b={"1": "y"})
    assert_same_rows(
        evaluation.summarize_systems(candidates, qrels),
        [(name, 10, 0, None, None, None) for name in "ab"],
    )
    assert_same_rows(
        evaluation.compare_retrieval_runs(candidates, qrels),
        [("a", "b", 0, 0, 0, 0, None, None)],
    )
    assert evaluation.bootstrap_intervals(candidates, qrels).isEmpty()


def test_bootstrap_interval_has_zero_width_when_source_always_or_never_hits(spark):
    qrels = make_qrels_df(spark, {"1": {"x": 1}, "2": {"x": 1}})
    intervals = evaluation.bootstrap_intervals(
        make_candidates_df(spark, always={"1": "x", "2": "x"}, never={"1": "y"}), qrels
    )
    assert_same_rows(
        intervals.drop("metric"),
        [("always", 2, 1.0, 1.0, 1.0), ("never", 2, 0.0, 0.0, 0.0)] * 2,
    )


def test_bootstrap_intervals_are_deterministic_and_close_to_normal_approximation(
    spark, sample_dir
):
    intervals = collect_rows(
        evaluation_jobs.bootstrap_retrieval_intervals(spark, sample_dir)
    )
    assert sorted(intervals) == sorted(
        collect_rows(evaluation_jobs.bootstrap_retrieval_intervals(spark, sample_dir))
    )
    assert len(intervals) == 6
    for _, metric, n, mean, low, high in (
        row for row in intervals if row[0] == "lexical"
    ):
        values = np.array(
            run_duckdb_query(
                sample_dir,
                f"SELECT {metric} FROM ({evaluation_sql.EVALUATE_RETRIEVAL})",
            )[1]
        )
        std_error = values.std() / math.sqrt(n)
        assert (n, mean) == (len(values), pytest.approx(values.mean()))
        assert (low, high) == pytest.approx(
            (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=0.5 * std_error
        )


def test_slot_shuffle_preserves_pool_members_and_permutes_slots(
    spark, awkward_dir, either_path
):
    shuffled = collect_rows(pooling_jobs.shuffled_judge_set(spark, awkward_dir))
    members = [
        (query_id, doc_id, base_slot, source)
        for query_id, base_slot, doc_id, source, _ in shuffled
    ]
    assert_same_rows(members, run_duckdb_query(awkward_dir, pooling_sql.JUDGE_SET)[1])
    assert sorted((row[0], row[1]) for row in shuffled) == sorted(
        (row[0], row[4]) for row in shuffled
    )


def test_slot_shuffle_is_uniform_and_deterministic_per_seed(spark):
    pools = [
        (str(query), f"d{slot}", slot, "any")
        for query in range(1_000)
        for slot in range(1, 11)
    ]

    def get_shuffled_first_slots(rows, seed):
        shuffled = pooling.shuffle_slots(make_df(spark, "judge_set", rows), seed)
        return dict(
            collect_rows(shuffled.filter("base_slot = 1").select("query_id", "slot"))
        )

    slot_by_query = get_shuffled_first_slots(pools, seed=0)
    assert (
        slot_by_query
        == get_shuffled_first_slots(pools[::-1], seed=0)
        != get_shuffled_first_slots(pools, seed=1)
    )
    assert all(
        abs(Counter(slot_by_query.values())[slot] - 100) < 40 for slot in range(1, 11)
    )


def test_deepen_judge_pools_is_idempotent(spark, awkward_dir, out):
    pooling_jobs.deepen_judge_pools(spark, awkward_dir, out)
    assert_matches_sql(
        pooling_jobs.deepen_judge_pools(spark, awkward_dir, out),
        awkward_dir,
        pooling_sql.DEEPEN_JUDGE_POOLS,
    )
