"""Tests for label adjudication. All labels, judge picks and decisions are synthetic."""

import csv

import pytest

from searchlens.plans import collection, review
from searchlens.plans.adjudication import adjudicate_disagreements
from tests.support import (
    assert_same_rows,
    at,
    read_report_rows,
    read_table_rows,
    write_tables,
)

UNCHANGED_QRELS = [
    ("q", "e", 1, None, "test"),
    ("q", "e", 1, None, "test"),
    ("q", "g", 1, "0", "test"),
]
ORIGINAL_QRELS = [
    ("q", "a", 1, "0", "dev"),
    ("q", "a", 2, "1", "test"),
    ("q", "b", 1, "0", "test"),
    ("q", "d", -1, "0", "dev"),
]
CORRECTED_QRELS = [
    ("q", "a", 2, "review", "train", "confirmed", 2),
    ("q", "b", 0, "review", "train", "withdrawn", 1),
    ("q", "c", 1, "review", "train", "added", None),
    ("q", "d", 0, "review", "train", "rejected", -1),
    *[(*row, None, None) for row in UNCHANGED_QRELS],
]


@pytest.fixture
def source(spark, tmp_path):
    return write_tables(
        tmp_path / "source",
        corpus_docs=[(doc_id, 'A "title"', "two,\nlines") for doc_id in "abcdefg"],
        eval_queries=[("q", "claim", "train")],
        qrels=ORIGINAL_QRELS + UNCHANGED_QRELS,
        judge_pools=[
            ("q", doc_id, slot, "any") for slot, doc_id in enumerate("abcdefg", 1)
        ],
        judge_picks=[
            ("q", "abcdefg".index(doc_id) + 1, doc_id, "m", "v1", at("06-01"))
            for doc_id in "cdfg"
        ],
    )


def test_adjudication_corrects_labels_and_is_idempotent(spark, source, tmp_path, out):
    queue_dir = str(tmp_path / "queue")
    decisions_path = tmp_path / "decisions.csv"
    review.disagreement_queue(spark, source, queue_dir)
    decisions_by_doc = {
        "a": ["relevant"] * 2,
        "b": [" Irrelevant"],
        "c": ["RELEVANT"],
        "d": ["irrelevant"],
        "e": [""],
    }
    decisions_by_doc["f"] = ["relevant", "irrelevant"]
    rows = [
        row | {"decision": x}
        for row in read_report_rows(queue_dir, "disagreement_queue")
        for x in decisions_by_doc[row["doc_id"]]
    ]
    with decisions_path.open("w", newline="") as file:
        writer = csv.DictWriter(file, list(rows[0]))
        writer.writeheader()
        writer.writerows(
            [*rows, {"query_id": "q", "doc_id": "g", "decision": "irrelevant"}]
        )

    assert_same_rows(
        adjudicate_disagreements(spark, source, out, decisions=str(decisions_path)),
        CORRECTED_QRELS,
    )
    assert [row["doc_id"] for row in read_report_rows(out, "undecided_disputes")] == [
        "e",
        "f",
    ]
    assert read_table_rows(out, "agreement_change") == [("m", "v1", 4, 1, 0.25, 2, 0.5)]
    assert_same_rows(collection.positive_counts(spark, out), [("q", 5)])
    assert_same_rows(
        adjudicate_disagreements(
            spark, source, out, decisions=str(decisions_path), model="m"
        ),
        CORRECTED_QRELS,
    )
    assert_same_rows(
        adjudicate_disagreements(
            spark, out, decisions=str(decisions_path), queue_dir=queue_dir
        ),
        CORRECTED_QRELS,
    )


def test_invalid_decision_raises_error(spark, source, tmp_path):
    (tmp_path / "decisions.csv").write_text("query_id,doc_id,decision\nq,a,relevnat\n")
    with pytest.raises(Exception, match="not 'relevnat'"):
        adjudicate_disagreements(
            spark, source, decisions=str(tmp_path / "decisions.csv")
        )
