"""Tests for spelling variant detection and normalization. All words and misspellings are synthetic."""

import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from searchlens.llm import queries, queries_sql
from searchlens.llm.spelling_variants import (
    group_variants,
    find_similar_word_pairs,
    normalize_spelling,
    extract_word_occurrences,
)
from searchlens.operators import joins
from searchlens.operators.joins import union_by_name
from searchlens.sources.scratch import materialize
from tests.llm.texts import DOCS_SCHEMA
from tests.support import assert_matches_sql, assert_same_rows, make_df

WORD_COUNTS_SCHEMA = "word STRING, n BIGINT"


def is_near_match(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) - len(shorter) == 1 and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def brute_force_groups(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_near_match(word, other)]
        for word in counts
    }
    forms = {
        word: min(candidates, key=lambda x: (-counts[x], x))
        for word, candidates in neighbours.items()
        if candidates
    }
    forms = {
        word: form for word, form in forms.items() if counts[form] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def make_occurrences_df(spark, counts: dict[str | None, int]):
    return make_df(spark, WORD_COUNTS_SCHEMA, list(counts.items())).select(
        "word", F.explode(F.sequence(F.lit(1), "n")).alias("n")
    )


def collect_word_pairs(pairs_df) -> list[tuple]:
    return [tuple(sorted((row.word, row.other))) for row in pairs_df.collect()]


@pytest.mark.parametrize("bucket_words", [1, 32, 10_000])
def test_finds_each_similar_pair_once_for_any_bucket_size(spark, bucket_words):
    rng = random.Random(0)
    words = {
        "".join(letters)
        for size in range(1, 8)
        for letters in product("ab", repeat=size)
    }
    words |= {"".join(rng.choices("aé😀", k=rng.randint(5, 9))) for _ in range(500)}
    pairs_df = find_similar_word_pairs(
        make_df(spark, WORD_COUNTS_SCHEMA, [(word, 1) for word in words]), bucket_words
    )
    assert_same_rows(
        collect_word_pairs(pairs_df),
        [pair for pair in combinations(sorted(words), 2) if is_near_match(*pair)],
    )


def test_shared_prefix_and_suffix_do_not_cause_all_pairs_comparison(spark):
    rng, level_dfs = random.Random(1), []
    words = sorted(
        {
            f"international{''.join(rng.choices('abcdefghijklmnop', k=4))}ization"
            for _ in range(1_500)
        }
    )

    def materialize_and_record(df):
        level_dfs.append(materialize(df))
        return level_dfs[-1]

    pairs_df = find_similar_word_pairs(
        make_df(spark, WORD_COUNTS_SCHEMA, [(word, 1) for word in words]),
        store=materialize_and_record,
    )
    assert_same_rows(
        collect_word_pairs(pairs_df),
        [pair for pair in combinations(words, 2) if is_near_match(*pair)],
    )
    buckets = (
        union_by_name(level_dfs)
        .filter("NOT crowded")
        .groupBy("bucket")
        .count()
        .collect()
    )
    assert sum(bucket["count"] ** 2 for bucket in buckets) < len(words) ** 2 / 50


def test_variant_groups_with_ties_and_chains_match_brute_force(spark, either_path):
    counts = {
        "spelling": 2_000,
        "speling": 200,
        "spelink": 20,
        "spelinkk": 2,
        "spellinh": 201,
        "spelilng": 2,
    }
    counts |= {"aaaaaaz": 30, "aaaaaaÿ": 30, "aaaaaab": 3, "aaaaaac": 4}
    ignored_counts = {"spelin": 9_000, "spellino": 1, "": 5, None: 5}
    groups_df = group_variants(
        make_occurrences_df(spark, counts | ignored_counts), bucket_words=2
    )
    assert_same_rows(groups_df, brute_force_groups(counts))
    assert_same_rows(
        groups_df.filter("word = 'spelinkk'"),
        [("spelinkk", "spelink", "spelling", 2, 1, 20)],
    )


def test_long_words_are_compared_without_truncation(spark):
    stem = "ab" * 100_000
    counts = {
        f"{stem}x{stem}": 20,
        f"{stem}y{stem}": 2,
        stem * 2: 2,
        f"{stem}x{stem[:-2]}ba": 2,
    }
    groups_df = group_variants(make_occurrences_df(spark, counts)).select(
        F.length("word"), F.length("form"), "n_near"
    )
    assert_same_rows(
        groups_df,
        [
            (400_001, None, 2),
            (400_001, 400_001, 2),
            (400_000, 400_001, 2),
            (400_001, None, 0),
        ],
    )


def test_extracts_whole_words_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉLÉPHANT-Éléphant, short abcdefg9hijklmnœ"),
        (None, "WORKERS"),
        (None, "WORKERS"),
        (2, None),
        (3, ""),
    ]
    docs_df = make_df(
        spark, f"{DOCS_SCHEMA}, word INT, n INT", [(*row, 0, 0) for row in rows]
    )
    expected = [
        (1, "ÉlÉphant"),
        (1, "Éléphant"),
        (1, "abcdefg"),
        (1, "hijklmn"),
        (None, "workers"),
        (None, "workers"),
    ]
    assert_same_rows(extract_word_occurrences(docs_df), expected)
    assert_same_rows(
        group_variants(extract_word_occurrences(docs_df)),
        [("workers", None, "workers", 2, 0, None)],
    )


def test_group_variants_handles_empty_input_and_validates_min_ratio(spark):
    empty_df = extract_word_occurrences(make_df(spark, DOCS_SCHEMA, []))
    assert group_variants(empty_df).collect() == []
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(empty_df, min_ratio=1)


def test_spelling_variants_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.spelling_variants(spark, sample_dir),
        sample_dir,
        queries_sql.SPELLING_VARIANTS,
    )


@pytest.mark.parametrize("max_broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_normalize_spelling_replaces_whole_words_and_preserves_rows(
    spark, hot_groups, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    root_by_word = {
        "languge": "language",
        "language": "language",
        "éducaton": "éducation",
    }
    groups_df = make_df(spark, "word STRING, root STRING", root_by_word.items())
    cases = [
        (
            1,
            "Languge,\tLANGUGE 😀 languge2 languges",
            "Language,\tLANGUAGE 😀 language2 languges",
            3,
        ),
        (1, "language ", "language ", 0),
        (None, " éducaton\n", " éducation\n", 1),
        *[(2, "languge " * 50_000, "language " * 50_000, 50_000)] * 2,
        (3, None, None, 0),
        (4, "", "", 0),
    ]
    docs_df = make_df(spark, "doc_id BIGINT, text STRING", [case[:2] for case in cases])
    docs_df = docs_df.withColumns({"n_respelt": F.lit("old"), "root": F.lit("mine")})
    assert_same_rows(
        normalize_spelling(docs_df, groups_df),
        [(doc_id, text, n, "mine") for doc_id, _, text, n in cases],
    )
    assert normalize_spelling(docs_df.limit(0), groups_df).collect() == []


def test_respelt_documents_replaces_all_variant_occurrences(spark, tmp_path):
    texts = ["Spelling " * 200, "speling " * 20 + "spelinq, spelinq."]
    docs_df = make_df(spark, "doc_id BIGINT, text STRING", list(enumerate(texts)))
    docs_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corrected_text = "spelling " * 20 + "spelling, spelling."
    result_df = queries.respelt_documents(spark, str(tmp_path)).select(
        "text", "n_chars", "n_respelt"
    )
    assert_same_rows(
        result_df,
        [(texts[0], len(texts[0]), 0), (corrected_text, len(corrected_text), 22)],
    )
