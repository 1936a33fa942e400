"""Score texts with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Starting from a uniform distribution over the vocabulary plus one unknown token, each order interpolates its
maximum-likelihood estimate with the next lower order. The weight depends on the context count, bucketed by powers of
two. Weights are fitted by expectation-maximisation (EM) on all training documents, lowest order first. Each document's
own counts are subtracted from the totals (leave-one-out), so it acts as held-out data.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.arrays import lengths_to_offsets, segment_sums
from searchlens.llm.batches import Columns
from searchlens.llm.ngram_counts import COUNTED, SCORED, TokenBlock, NgramCounts
from searchlens.sources.scratch import Workspace, materialize

log = logging.getLogger(__name__)

# A context's bucket is the bit length of its count; bucket 0 holds unseen contexts.
_NUM_BUCKETS = 64
_STEPS_PER_OCTAVE = 16
# Quantized log ratio for unseen n-grams, low enough that the ratio underflows to 0.
_UNSEEN_STEP = -(2**15)
_MAX_EM_PASSES = 1_000
_EM_TOLERANCE = 1e-7


class ScoredCorpus(NamedTuple):
    """Document scores and the fitted mixture weights (one row per order, one column per bucket)."""

    scores: DataFrame
    weights: np.ndarray


def fit_mixture_weights(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's weight by EM from a held-out histogram of higher-order to lower-order probability ratios.

    A pseudocount of 0.5 per mixture component keeps the weights strictly between 0 and 1. Unseen contexts get weight 0.
    """
    weights = np.full(_NUM_BUCKETS, 0.5)
    totals = np.bincount(buckets, counts, _NUM_BUCKETS)
    for _ in range(_MAX_EM_PASSES):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            _NUM_BUCKETS,
        )
        prev_weights = weights
        weights = (expected_counts + 0.5) / (totals + 1)
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    else:
        log.warning(
            "the weights still move by %g after %d passes",
            np.abs(weights - prev_weights).max(),
            _MAX_EM_PASSES,
        )
    return np.append(0.0, weights[1:])


def _get_event_counts(
    block: TokenBlock, counts: list[np.ndarray], total: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the (n-gram, context) counts of each predicted token, per order. ``total`` is the empty context's count."""
    context_counts = [
        total,
        *(lower_counts[block.predicted - 1] for lower_counts in counts[:-1]),
    ]
    return [
        (order_counts[block.predicted], context_count)
        for order_counts, context_count in zip(counts, context_counts)
    ]


def _get_leave_one_out_counts(
    block: TokenBlock, counts: list[np.ndarray], n_tokens: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ``_get_event_counts`` for a block of training documents, excluding each document's own counts."""
    lengths = np.diff(block.offsets) - 1
    remaining_counts = [
        totals - block.own_counts(n) for n, totals in enumerate(counts, start=1)
    ]
    return _get_event_counts(
        block, remaining_counts, np.repeat(n_tokens - lengths, lengths)
    )


def _interpolate_probabilities(
    event_counts: list[tuple[np.ndarray, np.ndarray]],
    weights: Iterable[np.ndarray],
    vocab_size: int,
) -> np.ndarray:
    """Return each token's probability, interpolated over the orders that have weights."""
    probability = np.full(len(event_counts[0][0]), 1 / (vocab_size + 1))
    for (ngram_count, context_count), bucket_weights in zip(event_counts, weights):
        weight = bucket_weights[np.frexp(context_count)[1]]
        probability = (
            weight * ngram_count / context_count.clip(1) + (1 - weight) * probability
        )
    return probability


def _fit_next_order_weights(
    ngrams: NgramCounts, lower_weights: list[np.ndarray], workspace: Workspace
) -> np.ndarray:
    """Fit the weights of the next order on all training tokens, given the weights of the lower orders."""
    n_tokens = ngrams.n_tokens
    vocab_size = ngrams.n_types
    # The empty context always uses the bucket of the total token count, regardless of which document is left out.
    lower_weights = [
        np.full(_NUM_BUCKETS, unigram_weights[n_tokens.bit_length()])
        for unigram_weights in lower_weights[:1]
    ] + lower_weights[1:]

    def build_histogram(block: TokenBlock, counts: list[np.ndarray]) -> Columns:
        event_counts = _get_leave_one_out_counts(block, counts, n_tokens)
        ngram_count, context_count = event_counts[-1]
        # The likelihood depends on an event only through this ratio, so a histogram of bounded size is sufficient.
        ratios = (
            ngram_count
            / context_count.clip(1)
            / _interpolate_probabilities(event_counts, lower_weights, vocab_size)
        )
        with np.errstate(divide="ignore"):
            steps = (
                np.rint(np.log2(ratios) * _STEPS_PER_OCTAVE)
                .clip(_UNSEEN_STEP)
                .astype(np.int64)
            )
        buckets = np.frexp(context_count)[1] if lower_weights else n_tokens.bit_length()
        bins, bin_counts = np.unique(steps * _NUM_BUCKETS + buckets, return_counts=True)
        return [bins % _NUM_BUCKETS, bins // _NUM_BUCKETS, bin_counts]

    histogram = ngrams.map_blocks(
        build_histogram,
        "bucket BIGINT, step BIGINT, n_events BIGINT",
        COUNTED,
        len(lower_weights) + 1,
    )
    # Materializing the histogram releases this order's shuffle files before the next order writes its own.
    histogram = workspace.materialize(
        histogram.groupBy("bucket", "step").agg(F.sum("n_events").alias("n_events"))
    ).toArrow()
    histogram = histogram.sort_by([("bucket", "ascending"), ("step", "ascending")])
    ratios = np.exp2(histogram["step"].to_numpy() / _STEPS_PER_OCTAVE)
    return fit_mixture_weights(
        histogram["bucket"].to_numpy(), ratios, histogram["n_events"].to_numpy()
    )


def _learn_weights(ngrams: NgramCounts, order: int, workspace: Workspace) -> np.ndarray:
    weights = []
    for _ in range(order):
        weights.append(_fit_next_order_weights(ngrams, weights, workspace))
    return np.array(weights)


def score_documents(
    docs: DataFrame, is_training: Column, order: int = 3, leave_one_out: bool = False
) -> ScoredCorpus:
    """Train an n-gram model on the (doc_id, text) rows matching ``is_training``, then score every row.

    Each text is split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token. Tokens and
    n-grams are identified by 64-bit hashes. All training texts are also used to fit the interpolation weights.

    The output columns are ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under a unigram model with add-0.5 smoothing), ``score`` (log10
    probability under the full model) and ``perplexity``. A null or empty text has only the end-of-text token. Rows
    where ``is_training`` is null are held out. Duplicate rows are each counted and scored, ids may be null, and extra
    columns are ignored. With no training rows, every token is unknown and both scores are 0. Texts are never truncated,
    and empty input returns no rows.

    Training rows score much higher than held-out rows because the model includes their own counts. With
    ``leave_one_out``, a training row's ``score`` and ``perplexity`` exclude those counts, so a single threshold can
    filter the whole corpus.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    role = F.when(is_training, COUNTED).otherwise(SCORED)
    with Workspace(docs.sparkSession) as workspace:
        ngrams = NgramCounts(docs, role, order, workspace)
        weights = _learn_weights(ngrams, order, workspace)
        n_tokens = ngrams.n_tokens
        vocab_size = ngrams.n_types

        def score_block(block: TokenBlock, counts: list[np.ndarray]) -> Columns:
            event_counts = _get_event_counts(block, counts, np.array([n_tokens]))
            scoring_counts = (
                _get_leave_one_out_counts(block, counts, n_tokens)
                if leave_one_out and block.role != SCORED
                else event_counts
            )
            probability = _interpolate_probabilities(
                scoring_counts, weights, vocab_size
            )
            lengths = np.diff(block.offsets) - 1
            unigram_counts = event_counts[0][0]
            base_probability = (unigram_counts + 0.5) / (
                n_tokens + 0.5 * (vocab_size + 1)
            )
            totals = [
                segment_sums(values, lengths_to_offsets(lengths))
                for values in (
                    unigram_counts > 0,
                    np.log10(base_probability),
                    np.log10(probability),
                )
            ]
            held_out, train_tokens = (
                np.full(len(lengths), value)
                for value in (block.role == SCORED, n_tokens)
            )
            return [
                block.doc_ids,
                held_out,
                lengths,
                totals[0],
                train_tokens,
                *totals[1:],
            ]

        output_schema = (
            f"doc_id {docs.select('doc_id').dtypes[0][1]}, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, "
            "train_tokens BIGINT, base_score DOUBLE, score DOUBLE"
        )
        scores = materialize(ngrams.map_blocks(score_block, output_schema))
    return ScoredCorpus(
        scores.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        ),
        weights,
    )
