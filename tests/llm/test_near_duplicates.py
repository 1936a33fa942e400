import math
import random
import re
from itertools import combinations

import numpy as np
import pytest

from searchlens.llm import near_duplicates, queries, queries_sql
from searchlens.llm.arrays import mix_hash, lengths_to_offsets
from searchlens.llm.minmax_hash import (
    min_bands_required,
    max_differing_bits,
    compute_signature_bits,
    compute_signatures,
)
from searchlens.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.texts import (
    DOCS_SCHEMA,
    collect_by_id,
    make_documents_df,
    generate_words,
    generate_text,
)
from tests.support import assert_matches_sql, assert_same_rows, make_df


def brute_force_groups(texts, threshold_percent):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_percent * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    trials = 4_000
    n_shared = 4
    n_unique = 1
    permutations = 16
    elements = mix_hash(np.arange(trials * (n_shared + 2 * n_unique))).reshape(
        trials, -1
    )
    offsets = lengths_to_offsets(np.full(trials, n_shared + n_unique))
    left, right = (
        compute_signatures(part.ravel(), offsets, permutations)
        for part in (elements[:, :-n_unique], elements[:, n_unique:])
    )
    estimates = (left == right).mean(axis=1)
    similarity = n_shared / (n_shared + 2 * n_unique)
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.var() < 0.9 * similarity * (1 - similarity) / (2 * permutations)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.99])
def test_band_count_meets_target_recall(threshold):
    assert (1 - threshold**6) ** min_bands_required(threshold, 6, 1e-6) <= 1e-6


def test_groups_match_brute_force_on_chains_clusters_shared_passages_and_edge_cases(
    spark,
):
    rng, texts = random.Random(1), []
    chain = generate_words("chain", 150)
    for step in range(25):
        chain[rng.randrange(150)] = f"step{step}"
        texts.append(" ".join(chain))
    # Variants built from a small pool of edits straddle the threshold, and most edges bypass the cluster centre.
    for _ in range(90):
        words = generate_words("crowd", 100)
        for position in rng.sample(range(4, 96, 7), rng.randint(1, 4)):
            words[position] = "edit"
        texts.append(" ".join(words))
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, rng.randint(1, 25))}"
        for n in range(60)
    ]
    at_threshold = [f"w{n}" for n in range(24)]
    below_threshold = [f"v{n}" for n in range(23)]
    texts += [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:21],
            below_threshold,
            below_threshold[:20],
        )
    ]
    long_text = generate_text("long", 60_000)
    texts += [long_text, f"{long_text} more", None, None, "", " \n"]
    texts += ["One two", "one\tTWO\n", "two one", "É a", "é a", "a\xa0b", "a b"]
    rng.shuffle(texts)
    expected = brute_force_groups(texts, 85)
    assert 20 < sum(kept for *_, kept in expected) < len(texts) - 60
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts), 0.85).drop(
            "text_hash"
        ),
        expected,
    )


@pytest.fixture
def compared(monkeypatch):
    """Record how many pairs have their full shingle sets compared at each step."""
    counts = []
    original_compare = near_duplicates._ComponentMerger._compare

    def compare_spy(self, *args, **kwargs):
        pairs = original_compare(self, *args, **kwargs)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates._ComponentMerger, "_compare", compare_spy)
    return counts


def test_templated_texts_are_grouped_exactly_with_few_comparisons(spark, compared):
    rng = random.Random(0)
    template = generate_words("template", 300)
    texts = [
        " ".join(
            f"{word}{rng.randrange(2)}" if position % 12 == 5 else word
            for position, word in enumerate(template)
        )
        for _ in range(1_000)
    ]
    expected = brute_force_groups(texts, 85)
    assert 500 < sum(kept for *_, kept in expected) < 900
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts), 0.85).drop(
            "text_hash"
        ),
        expected,
    )
    assert sum(compared) < 0.06 * math.comb(len(texts), 2)


def test_hamming_distance_bound_meets_false_negative_rate_at_threshold():
    elements = mix_hash(np.arange(2_000 * 40)).reshape(2_000, 40)
    offsets = lengths_to_offsets(np.full(2_000, 37))
    left, right = (
        compute_signature_bits(part.ravel(), offsets, 1_024)
        for part in (elements[:, :-3], elements[:, 3:])
    )
    hamming_distances = np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1)
    assert 0 < np.mean(hamming_distances > max_differing_bits(0.85, 1_024, 0.02)) < 0.03
    assert hamming_distances.max() <= max_differing_bits(0.85, 1_024, 1e-6)


def test_comparison_count_is_linear_in_group_size(spark, compared):
    base, texts = generate_words("base", 80), []
    for n in range(600):
        texts.append(" ".join([*base[: 5 + n % 70], f"typo{n}", *base[6 + n % 70 :]]))
    texts += [" ".join(base)] * 300 + [
        f"{generate_text('passage', 80)} {generate_text(n, 16)}" for n in range(600)
    ]
    # These texts have no near-duplicates, although each of their shingles occurs in some close variant.
    for n in range(200):
        typos = {
            5 + k % 70: f"typo{k}"
            for k in (n % 20 + 70 * (n // 25), 25 + n // 10, 50 + n * 7 % 19)
        }
        texts.append(
            " ".join(typos.get(position, word) for position, word in enumerate(base))
        )
    rows = collect_by_id(
        find_near_duplicate_groups(make_documents_df(spark, texts), 0.85)
    )
    assert {rows[n].component_id for n in range(900)} == {0}
    assert all(rows[n].kept for n in range(900, len(texts)))
    assert sum(compared) < 5 * len(texts)


def test_deduplication_preserves_columns_and_keeps_one_copy_of_duplicate_rows(spark):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (None, text_a),
        (4, None),
        (5, None),
        (6, ""),
    ]
    schema = f"{DOCS_SCHEMA}, kept STRING, text_hash STRING, node STRING, count STRING"
    extra_values = ("a", "b", "c", "d")
    deduplicated = drop_near_duplicates(
        make_df(spark, schema, [(*row, *extra_values) for row in rows])
    )
    assert deduplicated.columns == [
        "doc_id",
        "text",
        "kept",
        "text_hash",
        "node",
        "count",
    ]
    expected = [(1, text_a), (2, text_b), (None, text_a), (4, None), (5, None), (6, "")]
    assert_same_rows(deduplicated, [(*row, *extra_values) for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, DOCS_SCHEMA, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir),
        sample_dir,
        queries_sql.NEAR_DUPLICATES,
    )
