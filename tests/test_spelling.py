"""Test spelling corrections against an all-pairs reference on synthetic texts, including many near-duplicates."""

import random
from os.path import commonprefix

import pytest

from searchlens.operators.spelling import suggest_fixes
from searchlens.sources.scratch import Workspace
from tests.support import assert_same_rows, make_df

SCORED_SCHEMA = "query_norm STRING, has_click INT, rr DOUBLE"


def is_one_edit_apart(source, target):
    prefix_len = len(commonprefix([source, target]))
    source = source[prefix_len:]
    target = target[prefix_len:]
    return source[1:] in (target, target[1:]) or source in (
        target[1:],
        target[1::-1] + target[2:],
    )


def brute_force_corrections(counts, min_count):
    query_stats = [(text, n, n_clicked / n) for text, (n, n_clicked) in counts.items()]
    candidates = sorted(
        (row for row in query_stats if row[1] >= min_count),
        key=lambda row: (-row[1], row[0]),
    )
    for text, n, ctr in query_stats:
        if fix := next(
            (
                row
                for row in candidates
                if row[1] > n and row[2] > ctr and is_one_edit_apart(text, row[0])
            ),
            None,
        ):
            yield text, n, ctr, *fix, n * (fix[2] - ctr)


def make_scored_searches(spark, texts):
    rng = random.Random(0)
    counts = {text: (n := rng.randint(1, 6), rng.randint(0, n)) for text in texts}
    rows = [
        (text, int(k < n_clicked), None)
        for text, (n, n_clicked) in counts.items()
        for k in range(n)
    ]
    return make_df(spark, SCORED_SCHEMA, rows), counts


def generate_random_edits(length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("abc😀\n", k=length))]
    for _ in range(200):
        text = rng.choice(texts[:4])
        pos = rng.randrange(len(text) + 1)
        replacement, n_replaced = rng.choice(
            [("a", 0), ("", 1), ("b", 1), (text[pos : pos + 2][::-1], 2)]
        )
        texts.append(text[:pos] + replacement + text[pos + n_replaced :])
    return list(filter(None, texts))


def test_finds_edits_at_any_position_and_text_length(spark, either_path):
    scored, counts = make_scored_searches(
        spark,
        [
            text
            for n in (1, 2, 3, 9, 17, 130, 1_100)
            for text in generate_random_edits(n)
        ],
    )
    expected = list(brute_force_corrections(counts, 2))
    assert len(expected) > 100
    assert_same_rows(suggest_fixes(scored, 2), expected)


@pytest.mark.parametrize(
    "texts",
    [
        [
            f"https://shop.example/catalogue/of/all/things?page=1&item={n * 37:05}"
            for n in range(1_000)
        ],
        [chr(0x4E00 + n % 40) + chr(0x4E00 + n // 40) for n in range(1_000)],
    ],
    ids=["one narrow difference", "two characters of a large alphabet"],
)
def test_many_similar_texts_do_not_cause_pairwise_row_explosion(
    spark, monkeypatch, texts
):
    scored, counts = make_scored_searches(spark, texts)
    row_counts = []
    original_materialize = Workspace.materialize

    def spy_materialize(workspace, df):
        row_counts.append(
            (materialized_df := original_materialize(workspace, df)).count()
        )
        return materialized_df

    monkeypatch.setattr(Workspace, "materialize", spy_materialize)
    assert_same_rows(suggest_fixes(scored, 1), brute_force_corrections(counts, 1))
    assert 0 < max(row_counts) <= 8 * len(texts)
