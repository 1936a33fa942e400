import os
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from searchlens.llm import queries, queries_sql
from searchlens.llm.repetition import (
    apply_repetition_rule,
    measure_repetition,
    build_suffix_array,
)
from tests.llm.texts import DOCS_SCHEMA, collect_by_id, make_documents_df
from tests.support import assert_matches_sql, assert_same_rows, make_df


def make_numbered_words(prefix, n_words):
    return " ".join(f"{prefix}{n}" for n in range(n_words))


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 3), max_size=70))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    suffix_array, lcp_array = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == order
    assert lcp_array.tolist() == [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(order, order[1:])
    ]


def test_spans_and_longest_repeats_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        rng.choices("abcA"[: rng.randint(1, 4)], k=rng.randint(0, 60))
        for _ in range(400)
    ]
    rows = collect_by_id(
        measure_repetition(
            make_documents_df(spark, [" ".join(words) for words in texts])
        )
    )

    def find_repeat_starts(words, size):
        windows = [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]
        counts = Counter(windows)
        return [start for start, window in enumerate(windows) if counts[window] > 1]

    for doc_id, words in enumerate(texts):
        covered_positions = sorted(
            {
                start + offset
                for start in find_repeat_starts(words, 5)
                for offset in range(5)
            }
        )
        spans = rows[doc_id].repeat_spans
        assert [
            position for span in spans for position in range(*span)
        ] == covered_positions
        assert all(
            first.end_word < second.start_word
            for first, second in zip(spans, spans[1:])
        )
        assert rows[doc_id].n_repeat_words == len(covered_positions)
        assert rows[doc_id].longest_repeat == sum(
            bool(find_repeat_starts(words, size)) for size in range(1, 60)
        )


def test_repetition_rule_threshold_boundaries(spark):
    five_gram = make_numbered_words("r", 5)
    expected = {
        make_numbered_words("w", 9): False,
        make_numbered_words("w", 10): True,
        f"{five_gram} {make_numbered_words('w', 40)} {five_gram}": True,
        f"{five_gram} {make_numbered_words('w', 39)} {five_gram}": False,
        f"{make_numbered_words('r', 200)} {make_numbered_words('w', 3_000)} {make_numbered_words('r', 200)}": True,
        f"{make_numbered_words('r', 201)} {make_numbered_words('w', 3_000)} {make_numbered_words('r', 201)}": False,
        make_numbered_words("w", 200_000): True,
        "again " * 200_000: False,
    }
    assert (
        dict(
            apply_repetition_rule(make_documents_df(spark, expected))
            .select("text", "kept")
            .collect()
        )
        == expected
    )


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    docs = make_df(
        spark,
        f"{DOCS_SCHEMA}, kept STRING, N_WORDS STRING",
        [(None, text, "x", "y") for text in (None, "", "")],
    )
    result = apply_repetition_rule(docs).select(
        "n_words", "repeat_spans", "covered_fraction", "kept"
    )
    assert_same_rows(result, [(0, [], 0.0, False)] * 3)
    assert apply_repetition_rule(make_df(spark, DOCS_SCHEMA, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_cases = [
        None,
        "",
        "\n\n \n \n",
        "a\na\na \nA\n\na\r\na",
        "é\xa0😀\x1c #*$%&|<>!\x0b\x0cx",
        "a b c d e\na b c d e f",
    ]
    make_documents_df(spark, edge_cases).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for source_dir in (sample_dir, str(tmp_path)):
        result = queries.repetition_verdicts(spark, source_dir)
        assert_matches_sql(
            result.select(result.columns[:7]), source_dir, queries_sql.REPETITION_COUNTS
        )
        assert result.filter("base_failed AND kept").isEmpty()
