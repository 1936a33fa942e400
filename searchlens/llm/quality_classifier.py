"""Text classifier using supervised subword embeddings, based on Joulin, Grave, Bojanowski and Mikolov (2017).

Words, word bigrams and character n-grams are hashed into a single embedding table. A text is represented by the average
of its feature embeddings, with the three feature types weighted equally, and a softmax layer maps that vector to the
probabilities of labels 0 and 1. Both layers are trained jointly with stochastic gradient descent (SGD).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.arrays import (
    GOLDEN_RATIO,
    lists,
    mix_hash,
    lengths_to_offsets,
    offsets_to_parent_indices,
    padded_code_points,
    concat_ranges,
    segment_sums,
)
from searchlens.llm.batches import Columns, apply_text_kernel
from searchlens.llm.words import TokenizedTexts, split_words
from searchlens.operators.joins import union_by_name
from searchlens.sources.scratch import Workspace

_CHARACTER_NGRAMS = (3, 4)
_NUM_FEATURE_TYPES = 3
# Limits for SGD: the approximate number of features held in memory, and the number of passes over the stored examples.
_BUFFERED_FEATURES = 2**21
_MAX_DATA_PASSES = 8
# Keep row groups small: Spark decodes thousands of rows from a row group at once, regardless of their size.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**21,
    "parquet.page.size.row.check.min": 1,
}

# A text's distinct hash buckets, the weight of each in the average embedding, and the text's label.
Example = tuple[np.ndarray, np.ndarray, int]


class SubwordClassifier(NamedTuple):
    """Model parameters: one embedding per hash bucket, and the softmax weights with one column per label."""

    embeddings: np.ndarray
    output: np.ndarray


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )


def _word_buckets(
    words: TokenizedTexts, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's unigram bucket and the bucket of the bigram ending at that word."""
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.offsets[:-1][np.diff(words.offsets) > 0]] = 0
    # Hashing the difference maps every bigram of two identical words to one bucket, so the model generalizes across them.
    return _hash_to_bucket(hashes, n_buckets), _hash_to_bucket(
        mix_hash(hashes - prev_hashes), n_buckets
    )


def _subword_buckets(
    vocabulary: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of each word's character n-grams, including word boundary markers, and per-word offsets."""
    code_points, offsets = padded_code_points(vocabulary)
    n_positions = np.diff(offsets) - min(_CHARACTER_NGRAMS) + 1
    positions = concat_ranges(offsets[:-1], n_positions)
    last_positions = np.repeat(offsets[1:] - 1, n_positions)
    hashes = np.zeros(len(positions), np.uint64)
    buckets = []
    for size in range(1, max(_CHARACTER_NGRAMS) + 1):
        hashes = (
            hashes + code_points[np.minimum(positions + size - 1, last_positions)]
        ) * GOLDEN_RATIO
        if size in _CHARACTER_NGRAMS:
            buckets.append(_hash_to_bucket(hashes, n_buckets))
    return np.column_stack(buckets).ravel(), lengths_to_offsets(
        n_positions * len(buckets)
    )


def _extract_feature_bags(texts: pa.Array, n_buckets: int) -> Columns:
    """Return each text's distinct hash buckets and their weights in the average embedding."""
    words = split_words(texts)
    subwords, subword_offsets = _subword_buckets(words.vocabulary, n_buckets)
    n_subwords = np.diff(subword_offsets)[words.ids]
    text_indices = offsets_to_parent_indices(words.offsets)
    weights = 1 / (_NUM_FEATURE_TYPES * np.diff(words.offsets)[text_indices])
    buckets = [
        *_word_buckets(words, n_buckets),
        subwords[concat_ranges(subword_offsets[words.ids], n_subwords)],
    ]
    keys = np.concatenate(
        [text_indices, text_indices, np.repeat(text_indices, n_subwords)]
    ) * n_buckets + np.concatenate(buckets)
    keys, key_indices = np.unique(keys, return_inverse=True)
    weight_sums = np.bincount(
        key_indices,
        np.concatenate([weights, weights, np.repeat(weights / n_subwords, n_subwords)]),
    )
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * n_buckets)
    return [
        lists(keys % n_buckets, offsets),
        lists(weight_sums.astype(np.float32), offsets),
    ]


def _buffer_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Example]]:
    """Yield the examples in size-bounded buffers that are independent of the input batch boundaries."""
    buffer, n_features = [], 0
    for batch in batches:
        for buckets, weights, label in zip(
            batch["buckets"], batch["shares"], batch["label"].to_pylist()
        ):
            buffer.append((buckets.values.to_numpy(), weights.values.to_numpy(), label))
            if (n_features := n_features + len(buckets)) >= _BUFFERED_FEATURES:
                yield buffer
                buffer, n_features = [], 0
    yield buffer


def _shuffle_examples(
    batches: Iterable[pa.RecordBatch], times: int
) -> Iterator[Example]:
    """Yield each example ``times`` times, shuffled within its buffer."""
    rng = np.random.default_rng(0)
    for buffer in _buffer_examples(batches):
        for _ in range(times):
            yield from (buffer[index] for index in rng.permutation(len(buffer)))


def _run_sgd(
    model: SubwordClassifier,
    examples: Iterable[Example],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Update the model in place with one SGD step per example, decaying the learning rate linearly to 0."""
    embeddings, output = model
    for (buckets, weights, label), step_size in zip(
        examples, np.linspace(learning_rate, 0, n_steps, dtype=np.float32)
    ):
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        embeddings[buckets] = vectors - np.outer(weights, step_size * (output @ error))
        output -= step_size * np.outer(hidden, error)


def train_subword_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 5_000,
    n_buckets: int = 2**17,
    dimensions: int = 8,
    steps: int = 30_000,
    learning_rate: float = 0.5,
) -> SubwordClassifier:
    """Train a binary classifier on at most ``max_examples`` untruncated texts, sampled by the hash of their id.

    ``docs`` and ``labels`` are joined on ``doc_id``. Feature extraction is distributed. SGD runs for at least ``steps``
    steps, rounded up to whole epochs, in a single task that streams the sample, so long texts increase run time but not
    memory use. Null ids and labels other than 0 and 1 are ignored, rows are deduplicated, and a text with both labels
    yields one example for each. With no training examples (e.g. empty input), the model scores every text 0.5.
    """
    valid_labels = labels.filter(F.col(label_col).isin(0, 1)).select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    )
    valid_labels = valid_labels.distinct().join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    with Workspace(docs.sparkSession) as workspace:
        sampled_labels = workspace.materialize(
            valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(max_examples)
        )
        texts = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        texts = texts.groupBy(F.xxhash64("doc_id").alias("draw"), "label").agg(
            F.max("text").alias("text")
        )
        feature_schema = "buckets ARRAY<INT>, shares ARRAY<FLOAT>"
        examples = apply_text_kernel(
            texts,
            "text",
            lambda batch: _extract_feature_bags(batch, n_buckets),
            feature_schema,
            max_bytes=2**18,
        ).drop("text")
        examples_path = str(workspace.new_place())
        examples.repartition(1).sortWithinPartitions("draw", "label").write.options(
            **_SMALL_ROW_GROUP_OPTIONS
        ).parquet(examples_path)
        examples = docs.sparkSession.read.schema(examples.schema).parquet(examples_path)
        if not (n_examples := examples.count()):
            return SubwordClassifier(
                np.zeros((1, dimensions), np.float32),
                np.zeros((dimensions, 2), np.float32),
            )
        n_epochs = max(math.ceil(steps / n_examples), 1)
        epochs_per_pass = math.ceil(n_epochs / _MAX_DATA_PASSES)
        n_passes = math.ceil(n_epochs / epochs_per_pass)

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            output = (
                np.random.default_rng(0)
                .uniform(-1, 1, (dimensions, 2))
                .astype(np.float32)
            )
            model = SubwordClassifier(
                np.zeros((n_buckets, dimensions), np.float32), output
            )
            _run_sgd(
                model,
                _shuffle_examples(batches, epochs_per_pass),
                n_passes * epochs_per_pass * n_examples,
                learning_rate,
            )
            yield pa.record_batch(
                {name: [layer.tobytes()] for name, layer in model._asdict().items()}
            )

        repeated_examples = union_by_name([examples] * n_passes).coalesce(1)
        [model_row] = repeated_examples.mapInArrow(
            fit, "embeddings BINARY, output BINARY"
        ).collect()
    embeddings, output = (np.frombuffer(layer, np.float32) for layer in model_row)
    return SubwordClassifier(
        embeddings.reshape(n_buckets, dimensions), output.reshape(dimensions, 2)
    )


def classify(
    docs: DataFrame,
    model: SubwordClassifier,
    cutoff: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= cutoff`` and 0 otherwise.

    Each score depends only on the row's own text, which is not truncated. A null or empty text has no features and
    scores 0.5. All rows are preserved, including duplicates, existing columns with these names are overwritten, and
    empty input gives empty output.
    """
    # Averaging and the output layer are both linear, so the log-odds of each embedding can be precomputed.
    log_odds = model.embeddings @ (model.output[:, 1] - model.output[:, 0])

    def score_batch(texts: pa.Array) -> Columns:
        words = split_words(texts)
        subwords, offsets = _subword_buckets(words.vocabulary, len(log_odds))
        subword_log_odds = segment_sums(
            log_odds[subwords].astype(np.float64), offsets
        ) / np.diff(offsets).clip(1)
        unigrams, bigrams = _word_buckets(words, len(log_odds))
        totals = segment_sums(
            subword_log_odds[words.ids] + log_odds[unigrams] + log_odds[bigrams],
            words.offsets,
        )
        scores = np.exp(
            -np.logaddexp(
                0, -totals / (_NUM_FEATURE_TYPES * np.diff(words.offsets).clip(1))
            )
        )
        return [scores, (scores >= cutoff).astype(np.int32)]

    return apply_text_kernel(docs, text_col, score_batch, "score DOUBLE, predicted INT")
