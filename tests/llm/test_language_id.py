import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchlens.llm import queries
from searchlens.llm.corpus import in_fold, read_table
from searchlens.llm.language_id import identify_languages, train_language_identifier
from tests.llm.texts import (
    DOCS_SCHEMA,
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, make_df, run_duckdb_query

LABELLED_SCHEMA = "text STRING, lang STRING"
# One label covers two scripts, which a single centroid could not represent.
LABEL_BY_LANGUAGE = {"ka": "mixed", "ру": "mixed", "sch": "sch"}


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (generate_text(n, 5 + 3 * n, language), label)
        for language, label in LABEL_BY_LANGUAGE.items()
        for n in range(80)
    ]
    rows += [(None, "sch"), ("123", "digits"), (generate_text(0, 50, "eau"), None)] + [
        rows[0]
    ] * 200
    return make_df(spark, LABELLED_SCHEMA, rows)


@pytest.fixture(scope="module")
def model(training):
    return train_language_identifier(training, max_texts_per_language=120)


def test_identifies_and_accepts_unseen_texts_of_any_length(spark, model):
    cases = [
        (language, n_words)
        for language in LABEL_BY_LANGUAGE
        for n_words in (3, 12, 200, 150_000)
    ]
    rows = collect_by_id(
        identify_languages(
            make_documents_df(
                spark, [generate_text("new", n, language) for language, n in cases]
            ),
            model,
        )
    )
    assert [profile.language for profile in model.profiles] == ["mixed", "sch"]
    for doc_id, (language, n_words) in enumerate(cases):
        assert (rows[doc_id].lang_pred, rows[doc_id].rejected) == (
            LABEL_BY_LANGUAGE[language],
            False,
        )
        assert (0.9 if n_words >= 200 else 0) < rows[doc_id].score <= 1


def test_uses_full_text_and_rejects_unknown_languages(spark, model):
    texts = [
        f"{generate_text(1, 2_000)} {generate_text(1, 30_000, 'sch')}",
        generate_text(1, 80, "eau"),
        "αβγ δεζη θικλ μνξ οπρσ " * 9,
    ]
    rows = collect_by_id(identify_languages(make_documents_df(spark, texts), model))
    assert (rows[0].lang_pred, rows[0].rejected) == ("sch", False)
    assert all(
        rows[n].rejected and rows[n].lang_pred in ("mixed", "sch") for n in (1, 2)
    )


def test_handles_texts_without_letters_duplicates_and_column_collisions(spark, model):
    texts = [None, "", "12 + 3 …", "\u0301", "\u0301"]
    docs = make_df(
        spark,
        f"{DOCS_SCHEMA}, score STRING, Rejected STRING",
        [(None, text, "x", "y") for text in texts],
    )
    result = identify_languages(docs, model).select(
        "text", "lang_pred", "score", "rejected"
    )
    assert_same_rows(result, [(text, "und", 0.0, True) for text in texts])
    assert identify_languages(make_df(spark, DOCS_SCHEMA, []), model).collect() == []


def test_model_is_independent_of_partitioning(training, model):
    retrained_model = train_language_identifier(
        training.repartition(5), max_texts_per_language=120
    )
    assert all(
        np.array_equal(a.centroids, b.centroids)
        for a, b in zip(model.profiles, retrained_model.profiles, strict=True)
    )


def test_learns_language_with_only_duplicate_texts(spark):
    duplicates = spark.range(50_000).selectExpr(
        f"'{generate_text(0, 20)}' AS text", "'ka' AS lang"
    )
    assert (
        len(train_language_identifier(duplicates, max_texts_per_language=2).profiles)
        == 1
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = make_documents_df(spark, [generate_text(0, 30)])
    tied_model = train_language_identifier(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [(generate_text(0, 30), "b"), (generate_text(0, 30), "a")],
        )
    )
    assert identify_languages(docs, tied_model).first().lang_pred == "a"
    untrained_predictions = identify_languages(
        docs, train_language_identifier(make_df(spark, LABELLED_SCHEMA, []))
    )
    assert_same_rows(untrained_predictions.drop("text"), [(0, "und", 0.0, False)])


def test_scores_match_tf_idf_cosine_similarity_up_to_hash_collisions(spark):
    def count_ngrams(text):
        padded = f" {re.sub(r'[^a-zа-яßàçéèöü]', ' ', text.lower())} "
        letter_positions = [n for n, letter in enumerate(padded) if letter != " "]
        return Counter(
            gram
            for n in letter_positions
            for gram in (padded[n], padded[n - 1 : n + 1], padded[n - 1 : n + 2])
        )

    def l2_normalize(weights):
        norm = math.hypot(*weights.values())
        return Counter({gram: weight / norm for gram, weight in weights.items()})

    def vectorize(text):
        idf = {
            gram: 1 + math.log(1.05 / (doc_freq[gram] / len(rows) + 0.05))
            for gram in count_ngrams(text)
        }
        return l2_normalize(
            {gram: math.sqrt(n) * idf[gram] for gram, n in count_ngrams(text).items()}
        )

    rows = [
        (generate_text(n, 10 + 9 * n, language), language)
        for language in SYLLABLES
        for n in range(8)
    ]
    doc_freq = Counter(gram for text, _ in rows for gram in count_ngrams(text))
    centroids = {
        language: l2_normalize(
            sum(
                (vectorize(text) for text, label in rows if label == language),
                Counter(),
            )
        )
        for language in SYLLABLES
    }
    texts = [
        f"{generate_text(a, 30, a).title()}, 42! {generate_text(b, 4, b)}"
        for a in SYLLABLES
        for b in SYLLABLES
    ]
    model = train_language_identifier(
        make_df(spark, LABELLED_SCHEMA, rows), centroids_per_language=1
    )
    for doc_id, row in collect_by_id(
        identify_languages(make_documents_df(spark, texts), model)
    ).items():
        vector = vectorize(texts[doc_id])
        score, language = max(
            (sum(vector[gram] * centroid[gram] for gram in vector), language)
            for language, centroid in centroids.items()
        )
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, abs=0.02))


def test_learns_multiple_centroids_from_few_texts_of_skewed_length(spark):
    lengths = (30, 40, 50, 150_000)
    rows = [
        (generate_text(n, n, language), "mixed")
        for language in ("ka", "ру")
        for n in lengths
    ]
    model = train_language_identifier(
        make_df(spark, LABELLED_SCHEMA, rows), centroids_per_language=2
    )
    assert len(model.profiles[0].centroids) == 2
    results = identify_languages(
        make_documents_df(
            spark, [generate_text("new", 200, language) for language in ("ka", "ру")]
        ),
        model,
    )
    assert all(row.score > 0.9 and not row.rejected for row in results.collect())


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    # Corrupt the held-out labels to detect leakage: a model trained on them would learn them as new languages.
    corrupted_label = F.when(in_fold(1, 3), F.concat(F.lit("not "), "lang")).otherwise(
        F.col("lang")
    )
    docs = read_table(spark, sample_dir, "documents").withColumn(
        "lang", corrupted_label
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_id(queries.document_languages(spark, str(tmp_path)))
    assert not any(row.lang_pred.startswith("not ") for row in rows.values())
    true_labels = dict(
        run_duckdb_query(sample_dir, "SELECT doc_id, lang FROM documents")[1]
    )
    assert {n: row.held_out for n, row in rows.items()} == {
        n: zlib.crc32(str(n).encode()) % 3 == 1 for n in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[n] for n, row in rows.items() if row.held_out]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in rows.values()]) < 0.01
