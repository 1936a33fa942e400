import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from searchlens.llm import quality_classifier, queries
from searchlens.llm.arrays import GOLDEN_RATIO, mix_hash, hash_strings
from searchlens.llm.corpus import in_fold, read_table
from searchlens.llm.quality_classifier import (
    SubwordClassifier,
    classify,
    train_subword_classifier,
)
from tests.llm.texts import (
    DOCS_SCHEMA,
    collect_by_id,
    make_documents_df,
    generate_words,
    generate_text,
)
from tests.support import assert_same_rows, make_df, run_duckdb_query

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def generate_low_quality_text(seed, n_words, language="ka"):
    """Generate low-quality text by appending "$$$" to every word."""
    return " ".join(f"{word}$$$" for word in generate_words(seed, n_words, language))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(n, 40) if n % 2 else generate_low_quality_text(n, 40)
        for n in range(80)
    ] + [None, ""]
    labels = [(n, n % 2) for n in range(82)] + [
        (0, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (999, 1),
        (5, 7),
    ]
    docs = make_documents_df(spark, texts).withColumn("label", F.lit("x"))
    return train_subword_classifier(
        docs.union(docs), make_df(spark, LABELS_SCHEMA, labels), steps=4_000
    )


def test_generalises_to_unseen_words_and_uses_full_text(spark, model):
    texts = [
        generate_text("new", 60),
        generate_low_quality_text("new", 60, "ру"),
        f"{generate_text(1, 1_000)} {generate_low_quality_text(1, 150_000)}",
    ]
    rows = collect_by_id(classify(make_documents_df(spark, texts), model))
    assert [rows[n].predicted for n in range(3)] == [1, 0, 0]


def reference_bucket_weights(text, n_buckets):
    """Compute each hash bucket's weight in the text's mean embedding, one word at a time."""
    words = text.split()
    bag = Counter()
    previous_hash = 0
    for word in words:
        word_hash, padded = int(hash_strings(pa.array([word]))[0]), f" {word}  "
        features = [
            (word_hash, 1),
            (
                int(
                    mix_hash(
                        np.array([(word_hash - previous_hash) % 2**64], np.uint64)
                    )[0]
                ),
                1,
            ),
        ]
        for gram in (
            padded[start : start + size]
            for start in range(len(word))
            for size in (3, 4)
        ):
            feature_hash = sum(
                ord(char) * int(GOLDEN_RATIO) ** power
                for power, char in enumerate(gram[::-1], start=1)
            )
            features.append((feature_hash % 2**64, 1 / (2 * len(word))))
        for feature_hash, weight in features:
            bag[(feature_hash >> 32) * n_buckets >> 32] += weight / 3 / len(words)
        previous_hash = word_hash
    return bag


def reference_probability(bag, model, label):
    exp_logits = np.exp(
        sum(weight * model.embeddings[bucket] for bucket, weight in bag.items())
        @ model.output
    )
    return exp_logits[label] / exp_logits.sum()


def test_score_matches_softmax_of_mean_embedding(spark, model):
    texts = [
        f"{generate_text(n, 9)} {generate_low_quality_text(n, 9, 'ру')} a a"
        for n in range(5)
    ]
    rows = collect_by_id(classify(make_documents_df(spark, texts), model))
    for doc_id, (buckets, weights) in enumerate(
        zip(
            *quality_classifier._extract_feature_bags(
                pa.array(texts), len(model.embeddings)
            )
        )
    ):
        bag = reference_bucket_weights(texts[doc_id], len(model.embeddings))
        assert bag.total() == pytest.approx(1)
        assert dict(zip(buckets.as_py(), weights.as_py())) == pytest.approx(dict(bag))
        assert rows[doc_id].score == pytest.approx(
            reference_probability(bag, model, 1), abs=1e-5
        )


def test_sgd_updates_match_numerical_gradient():
    rng = np.random.default_rng(0)
    examples = [
        (reference_bucket_weights(generate_text(n, 3), 16), n % 2) for n in range(6)
    ]
    expected = SubwordClassifier(rng.normal(size=(16, 3)), rng.normal(size=(3, 2)))
    model = SubwordClassifier(*map(np.copy, expected))
    for (bag, label), learning_rate in zip(examples, (0.5, 0.4, 0.3, 0.2, 0.1, 0)):
        gradients, base_prob = [
            np.zeros_like(layer) for layer in expected
        ], reference_probability(bag, expected, label)
        for layer, gradient in zip(expected, gradients):
            for index in np.ndindex(layer.shape):
                layer[index] += 1e-7
                gradient[index] = (
                    np.log(reference_probability(bag, expected, label) / base_prob)
                    / 1e-7
                )
                layer[index] -= 1e-7
        expected = SubwordClassifier(
            *(
                layer + learning_rate * gradient
                for layer, gradient in zip(expected, gradients)
            )
        )
    arrays = [
        (np.array(list(bag)), np.array(list(bag.values())), label)
        for bag, label in examples
    ]
    quality_classifier._run_sgd(model, arrays, len(arrays), 0.5)
    assert all(np.allclose(*layers, atol=1e-5) for layers in zip(model, expected))


def test_example_shuffling_reads_batches_lazily():
    buckets, weights = quality_classifier._extract_feature_bags(
        pa.array([" ".join(map(str, range(100_000)))]), 2**17
    )
    batches = iter(
        [pa.record_batch({"buckets": buckets, "shares": weights, "label": [1]})] * 5_000
    )
    next(quality_classifier._shuffle_examples(batches, times=1))
    assert len(list(batches)) > 4_950


def test_training_does_not_truncate_long_texts(spark):
    shared_prefix = generate_text("opening", 20_000)
    texts = [
        f"{shared_prefix} {generate_text(n, 60_000) if n % 2 else generate_low_quality_text(n, 60_000)}"
        for n in range(6)
    ]
    labels = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(4)])
    model = train_subword_classifier(
        docs := make_documents_df(spark, texts), labels, steps=600
    )
    assert_same_rows(
        classify(docs, model).select("doc_id", "predicted"),
        [(n, n % 2) for n in range(6)],
    )


def test_handles_blank_texts_ties_duplicates_column_collisions_and_empty_input(
    spark, model
):
    docs = make_df(
        spark,
        f"{DOCS_SCHEMA}, score STRING",
        [(None, text, "x") for text in (None, "", " ", " ")],
    )
    assert_same_rows(
        classify(docs, model, cutoff=0.5).select("score", "predicted"), [(0.5, 1)] * 4
    )
    assert classify(make_df(spark, DOCS_SCHEMA, []), model).collect() == []
    untrained_model = train_subword_classifier(
        make_df(spark, DOCS_SCHEMA, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert_same_rows(
        classify(make_documents_df(spark, ["a b"]), untrained_model, cutoff=0.7),
        [(0, "a b", 0.5, 0)],
    )


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    read_table(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    # Invert the held-out labels to detect leakage: a model trained on them would misclassify those documents.
    inverted_label = F.when(in_fold(2, 4), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = read_table(spark, sample_dir, "labels").withColumn(
        "quality", inverted_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows = collect_by_id(queries.quality_scores(spark, str(tmp_path)))
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % 4 == 2)
        for n, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in rows.values()
    )
    true_labels = run_duckdb_query(sample_dir, "SELECT doc_id, quality FROM labels")[1]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    rows[n].predicted == label
                    for n, true_label in true_labels
                    if true_label == label and rows[n].held_out
                ]
            )
            > 0.9
        )
