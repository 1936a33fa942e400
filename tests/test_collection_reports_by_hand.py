"""Test retriever and judge reports against hand-computed results. All claims, abstracts and replies are synthetic."""

from math import log2

import pytest

from searchlens.plans import collection, evaluation, judge_replies, pooling, review
from tests.support import assert_same_rows, at, write_tables

CREATED_AT = at("06-01 00:00")
QUERY_1_POSITIVES = [("1", "a", 1), ("1", "a", 2), ("1", "b", 1)]


def labels(*rows):
    return [(*row, None, "test") for row in rows]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write tables where claim 1 has positives a and b, claim 2 has positive c, and both have the pool a, b, c, d."""
    picks = [("1", "a", "m", "v1"), ("1", "c", "m", "v1"), ("2", "a", "m", "v1")]
    picks += [
        ("1", "a", "m", "v2"),
        ("1", "b", "m", "v2"),
        ("2", "a", "m", "v2"),
        ("1", "c", "n", "v1"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        corpus_docs=[
            ("a", "red", "fox"),
            ("b", None, "red hen"),
            ("c", "fox", None),
            ("d", " ", None),
        ],
        eval_queries=[
            ("1", "the red fox", "test"),
            ("2", "hen", "test"),
            ("3", " ", "test"),
        ],
        qrels=labels(
            *QUERY_1_POSITIVES,
            ("1", "d", 0),
            ("2", "c", 1),
            ("2", "c", 0),
            ("9", "x", 0)
        ),
        candidate_runs=[
            ("1", "c", 1, "r"),
            ("1", "a", 2, "r"),
            ("1", "d", 3, "r"),
            ("2", "c", 1, "r"),
        ],
        judge_pools=[
            (claim, doc, slot, "any")
            for claim in "12"
            for slot, doc in enumerate("abcd", 1)
        ],
        judge_picks=[
            (claim, "abcd".index(doc) + 1, doc, *run, CREATED_AT)
            for claim, doc, *run in picks
        ],
    )


def test_graded_metrics_use_the_stored_ranks(spark, tmp_path):
    rankings = {
        "beyond": [("x", 1), ("a", 15)],
        "gapped": [("b", 3), ("a", 10)],
        "tied": [("a", 1), ("b", 1)],
        "from zero": [("a", 0), ("b", 1)],
    }
    runs = [
        ("1", doc_id, rank, source)
        for source, ranking in rankings.items()
        for doc_id, rank in ranking
    ]
    source_dir = write_tables(
        tmp_path, qrels=labels(*QUERY_1_POSITIVES), candidate_runs=runs
    )
    ideal_dcg = 2 + 1 / log2(3)
    expected = [
        ("beyond", 1, 0.0, 0.0, 0.0),
        ("gapped", 1, (1 / 2 + 2 / log2(11)) / ideal_dcg, (1 / 3 + 2 / 10) / 2, 0.2),
        ("tied", 1, 1.0, 1.0, 0.2),
        ("from zero", 1, 1 / ideal_dcg, 0.5, 0.1),
    ]
    assert_same_rows(evaluation.graded_retrieval_metrics(spark, source_dir), expected)


def test_fusion_prefers_agreement_and_breaks_ties_by_id(spark, tmp_path):
    runs = [("1", "9", 1, "x"), ("1", "10", 1, "y"), ("1", "ignored", 0, "x")]
    runs += [
        ("1", doc_id, rank, source)
        for doc_id, rank in [("both", 61), ("late", 63)]
        for source in "xy"
    ]
    fused = pooling.fuse_candidate_runs(
        spark, write_tables(tmp_path, candidate_runs=runs)
    )
    assert_same_rows(
        fused,
        [
            ("1", doc, rank, "fused")
            for rank, doc in enumerate(["both", "10", "9", "late"], 1)
        ],
    )


def test_reply_health_counts_duplicate_replies_once(spark, tmp_path):
    calls = [
        (1, "1", None, None),
        (2, "1", 500, "busy"),
        (3, "1", 200, '{"slots":[1]}'),
        (4, "2", 200, "one"),
    ]
    replies = [
        (reply_id, claim, "m", "v1", *outcome, CREATED_AT)
        for reply_id, claim, *outcome in [*calls, calls[3]]
    ]
    health = judge_replies.judge_reply_health(
        spark, write_tables(tmp_path, judge_replies=replies)
    )
    assert_same_rows(health, [("m", "v1", 4, 2, 1, 2, 1, 0.5)])


EXPECTED = {
    collection.collection_integrity_audit: [
        ("repeated_positive", "1", "a", 2),
        ("conflicting_labels", "2", "c", 2),
        ("unknown_claim", "9", "x", 1),
        ("unknown_doc", "9", "x", 1),
        ("no_positive", "3", None, 0),
        ("blank_claim", "3", None, 0),
        ("blank_doc", None, "d", 1),
    ],
    evaluation.retrievers_under_judges: [
        ("m", "v1", "r", 2, 5 / 6, 0.5, 0.75, 0.5),
        ("m", "v2", "r", 2, 5 / 6, 0.25, 0.75, 0.25),
        ("n", "v1", "r", 1, 2 / 3, 1.0, 0.5, 1.0),
    ],
    evaluation.label_coverage: [
        ("r", 1, 2, 1, 0, 1, 0.5),
        ("r", 2, 1, 1, 0, 0, 2 / 3),
        ("r", 3, 1, 0, 1, 0, 0.75),
    ],
    evaluation.reevaluate_with_expanded_labels: [("r", 2, 5 / 6, 7 / 8, 0.75, 1.0)],
    review.judge_recall_per_query: [
        ("m", "v1", "1", 2, 1, 0.5),
        ("m", "v1", "2", 1, 0, 0.0),
        ("m", "v2", "1", 2, 2, 1.0),
        ("m", "v2", "2", 1, 0, 0.0),
        ("n", "v1", "1", 2, 0, 0.0),
    ],
    review.prompt_version_comparison: [
        ("m", "v1", "v2", "1", 1, 2, 1, "better"),
        ("m", "v1", "v2", "2", 0, 0, 1, "same"),
    ],
}

EXPECTED_FOR_FIRST_RUN = {
    review.slot_position_bias: [
        (1, 2, 1, 2, 1.0, 1.0),
        (2, 2, 1, 0, 0.0, 0.0),
        (3, 2, 1, 1, 0.5, 1.0),
        (4, 2, 0, 0, 0.0, 0.0),
    ],
    review.judge_keyword_bias: [
        ("both", 1, 1.0),
        ("human_only", 2, 0.25),
        ("judge_only", 2, 0.25),
        ("neither", 3, 1 / 3),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(spark, folder, job):
    assert_same_rows(job(spark, folder), EXPECTED[job])


@pytest.mark.parametrize("job", EXPECTED_FOR_FIRST_RUN)
def test_report_matches_expected_rows_for_first_run(spark, folder, job):
    first_run = (
        job(spark, folder)
        .filter("model = 'm' AND prompt_v = 'v1'")
        .drop("model", "prompt_v")
    )
    assert_same_rows(first_run, EXPECTED_FOR_FIRST_RUN[job])
