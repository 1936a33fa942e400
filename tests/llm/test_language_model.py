import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchlens.llm import ngram_counts, queries, queries_sql
from searchlens.llm.language_model import fit_mixture_weights, score_documents
from tests.llm.texts import DOCS_SCHEMA, generate_text
from tests.support import assert_matches_sql, assert_same_rows, make_df


def extract_ngrams(text):
    """Return the unigram, bigram and trigram ending at each predicted token."""
    tokens = [
        "<",
        "<",
        *re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()),
        ">",
    ]
    return [
        [tuple(tokens[end - n : end]) for n in (1, 2, 3)]
        for end in range(3, len(tokens) + 1)
    ]


def count_ngrams(texts):
    grams = Counter(
        gram
        for text in texts
        for token_grams in extract_ngrams(text)
        for gram in token_grams
    )
    contexts = Counter()
    for gram, count in grams.items():
        contexts[gram[:-1]] += count
    return grams, contexts


def compute_interpolated_probability(grams, counts, contexts, weights, uniform_prob):
    probability = uniform_prob
    for gram, bucket_weights in zip(grams, weights):
        if context_count := contexts[gram[:-1]]:
            weight = bucket_weights[context_count.bit_length()]
            probability = (
                weight * counts[gram] / context_count + (1 - weight) * probability
            )
    return probability


def generate_markov_text(seed):
    """Generate second-order Markov text with three choices per context, so trigrams outperform shorter n-grams."""
    rng, words = random.Random(seed), [0, 0]
    for _ in range(rng.randint(1, 120)):
        words.append(zlib.crc32(bytes([*words[-2:], rng.randrange(3)])) % 13)
    return " ".join(f"W{word}" for word in words[2:])


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [generate_markov_text(n) for n in range(150)] + [
        None,
        "",
        " \n",
        "É é w1\tW1",
        "start end",
    ] * 2
    rows = [(n, text, n % 4 != 0) for n, text in enumerate(texts)]
    rows += [(None, generate_text(0, 30_000), None), rows[1], rows[1]]
    docs = (
        make_df(spark, f"{DOCS_SCHEMA}, role BOOLEAN", rows)
        .withColumn("score", F.lit("x"))
        .repartition(3)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ngram_counts, "_BLOCK_BYTES", 3_000)
        patch.setattr(ngram_counts, "_TOKENS_PER_SHARD", 100)
        return rows, score_documents(docs, F.col("role"))


def test_scores_match_brute_force(corpus):
    rows, scored = corpus
    counts, contexts = count_ngrams(
        text for _, text, is_training in rows if is_training
    )
    total = contexts[()]
    n_types = sum(len(gram) == 1 for gram in counts)
    expected = []
    for doc_id, text, is_training in rows:
        token_grams = extract_ngrams(text)
        unigram_counts = [counts[grams[0]] for grams in token_grams]
        base_score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (n_types + 1)))
            for c in unigram_counts
        )
        score = sum(
            math.log10(
                compute_interpolated_probability(
                    x, counts, contexts, scored.weights, 1 / (n_types + 1)
                )
            )
            for x in token_grams
        )
        expected.append(
            (
                doc_id,
                not is_training,
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                total,
                base_score,
                score,
            )
        )
    assert_same_rows(scored.scores.drop("perplexity"), expected)


def test_leave_one_out_excludes_scored_row_from_counts(spark, corpus):
    rows, _ = corpus
    scored = score_documents(
        make_df(spark, f"{DOCS_SCHEMA}, trains BOOLEAN", rows),
        F.col("trains"),
        leave_one_out=True,
    )
    totals = count_ngrams(text for _, text, is_training in rows if is_training)
    uniform_prob = 1 / (1 + sum(len(gram) == 1 for gram in totals[0]))
    expected = []
    for doc_id, text, is_training in rows:
        counts, contexts = (
            corpus_counts - doc_counts
            for corpus_counts, doc_counts in zip(
                totals, count_ngrams([text] if is_training else [])
            )
        )
        probs = [
            compute_interpolated_probability(
                grams, counts, contexts, scored.weights, uniform_prob
            )
            for grams in extract_ngrams(text)
        ]
        expected.append((doc_id, sum(map(math.log10, probs))))
    assert_same_rows(scored.scores.select("doc_id", "score"), expected)


def test_probabilities_sum_to_one_and_frequent_contexts_get_higher_weights(corpus):
    rows, scored = corpus
    counts, contexts = count_ngrams(
        text for _, text, is_training in rows if is_training
    )
    tokens = [gram[0] for gram in counts if len(gram) == 1] + ["unknown"]
    for a, b in [("<", "<"), (b"w1", b"w2"), (b"never", b"w2"), (b"never", b"seen")]:
        continuations = [[(x,), (b, x), (a, b, x)] for x in tokens]
        probs = [
            compute_interpolated_probability(
                grams, counts, contexts, scored.weights, 1 / len(tokens)
            )
            for grams in continuations
        ]
        assert sum(probs) == pytest.approx(1)
    assert (
        0 == scored.weights[2, 0] < scored.weights[2, 1] < 0.95 < scored.weights[2, 6]
    )


def test_weights_maximise_leave_one_out_likelihood(corpus):
    rows, scored = corpus
    training_texts = [text for _, text, is_training in rows if is_training]
    counts, contexts = count_ngrams(training_texts)
    uniform_prob = 1 / (1 + sum(len(gram) == 1 for gram in counts))
    events = []
    lower_order_weights = [
        np.full(64, scored.weights[0, contexts[()].bit_length()]),
        scored.weights[1],
    ]
    for text in training_texts:
        other_counts, other_contexts = (
            corpus_counts - doc_counts
            for corpus_counts, doc_counts in zip(
                (counts, contexts), count_ngrams([text])
            )
        )
        for *lower_order_grams, trigram in extract_ngrams(text):
            context_count = other_contexts[trigram[:-1]]
            lower_order_prob = compute_interpolated_probability(
                lower_order_grams,
                other_counts,
                other_contexts,
                lower_order_weights,
                uniform_prob,
            )
            events.append(
                (
                    context_count.bit_length(),
                    other_counts[trigram] / max(context_count, 1),
                    lower_order_prob,
                )
            )
    buckets, estimates, lower_order_prob = map(np.array, zip(*events))
    grid = np.linspace(0.0005, 0.9995, 1_000)[:, None]
    for bucket in set(buckets) - {0}:
        in_bucket = buckets == bucket
        log_posterior = (
            np.log(
                grid * estimates[in_bucket] + (1 - grid) * lower_order_prob[in_bucket]
            ).sum(1)
            + np.log(grid * (1 - grid))[:, 0] / 2
        )
        assert scored.weights[2, bucket] == pytest.approx(
            grid[log_posterior.argmax(), 0], abs=0.01
        )


def test_weights_are_fitted_on_all_training_texts(spark):
    docs = make_df(spark, DOCS_SCHEMA, [(1, "a b"), (2, "a b"), (3, "c")])
    # Leave-one-out frequencies: a, b and their end token are 1/5, 1/5 and 2/5; c and its end token are 0 and 2/6.
    ratios = np.array([1 / 5, 2 / 5, 0, 2 / 6]) * 5
    expected = fit_mixture_weights(
        np.full(4, (8).bit_length()), ratios, np.array([4, 2, 1, 1])
    )
    assert score_documents(docs, F.lit(True), order=1).weights[0] == pytest.approx(
        expected, abs=0.005
    )


def test_distinguishes_hashes_differing_only_in_low_bits():
    hashes = np.array([3, 2**63, 1, 3, 2**63 + 1, 1, 2**63], np.uint64)
    sort_indices, run_starts = ngram_counts._argsort_hashes(hashes)
    assert sort_indices.tolist() == np.argsort(hashes, kind="stable").tolist()
    assert ngram_counts._scatter_run_values(sort_indices, run_starts).tolist() == [
        2,
        2,
        2,
        2,
        1,
        2,
        2,
    ]


def test_packing_round_trips_counts_of_any_size():
    counts = np.array([0, 127, 128, 2**14 - 1, 2**14, 1, 2**56, 2**63 - 1])
    packed = ngram_counts._pack_counts(counts, np.array([0, 2, 2, 8]))
    assert [len(part) for part in packed.to_pylist()] == [2, 0, 26]
    assert ngram_counts._unpack_counts(packed[1:]).tolist() == counts[2:].tolist()


def test_expectation_maximisation_recovers_known_weight():
    weights = fit_mixture_weights(
        np.array([3, 3]), np.array([2.0, 0.0]), np.array([8e6, 2e6])
    )
    assert weights[:5] == pytest.approx([0, 0.5, 0.5, 0.6, 0.5], abs=1e-4)


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores = score_documents(
        make_df(spark, DOCS_SCHEMA, [(1, "a b")]), F.lit(False), order=1
    ).scores
    assert_same_rows(untrained_scores, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])
    assert (
        score_documents(
            make_df(spark, DOCS_SCHEMA, []), F.lit(True), order=2
        ).scores.collect()
        == []
    )


def test_job_reproduces_sql_baseline_and_outperforms_it_on_held_out_documents(
    spark, sample_dir
):
    scores = queries.language_model_scores(spark, sample_dir)
    folds = ", ".join(
        f"({n}, {zlib.crc32(str(n).encode()) % 5 == 1})"
        for (n,) in scores.select("doc_id").collect()
    )
    sql = f"WITH folds(doc_id, held_out) AS (VALUES {folds}) FROM ({queries_sql.UNIGRAM_BASE_SCORES})"
    assert_matches_sql(scores.drop("score", "perplexity"), sample_dir, sql)
    model_score, base_score = (
        scores.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < model_score < 0
