"""Nearest-centroid language identification.

Each text is represented as a unit vector of TF-IDF weights over its hashed character n-grams. Each language has several
centroids, fitted with spherical k-means, to cover its different registers or scripts. The centroid with the highest
cosine similarity determines the language, and a text is rejected if its similarity is far below what is typical for
texts of the same language and size.
"""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.arrays import (
    lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    padded_code_points,
    segment_sums,
)
from searchlens.llm.batches import (
    Columns,
    apply_text_kernel,
    ddl_to_arrow_schema,
    build_record_batch,
)
from searchlens.operators.joins import broadcast_if_small
from searchlens.sources.scratch import Workspace

UNDETERMINED = "und"

_FEATURE_BITS = 13
_NUM_FEATURES = 2**_FEATURE_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
# Added to each n-gram's relative document frequency so that a rare code or identifier cannot outweigh the prose.
_IDF_SMOOTHING = 0.05
# Account for each row's dense vector as well as its text when slicing batches.
_SLICE_OPTIONS = {"row_bytes": 4096}


class LanguageProfile(NamedTuple):
    """A language's centroids and its texts' median cosine similarity to them, bucketed by distinct n-gram count."""

    language: str
    centroids: np.ndarray
    sizes: np.ndarray
    usual_cosines: np.ndarray

    def usual_cosine(self, sizes: np.ndarray) -> np.ndarray:
        """Interpolate the expected cosine similarity for each distinct n-gram count.

        A short text covers few of its language's n-grams, so similarity grows from 0 with the square root of the count.
        """
        return np.interp(
            np.sqrt(sizes),
            np.sqrt(np.append(0, self.sizes)),
            np.append(0, self.usual_cosines),
        )


class LanguageIdentifier(NamedTuple):
    idf: np.ndarray
    profiles: list[LanguageProfile]


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each lowercased text's hashed character 1- to 3-gram counts, and whether it contains a letter."""
    code_points, offsets = padded_code_points(pc.utf8_lower(texts))
    alphabet = np.flatnonzero(np.bincount(code_points))
    categories = np.array(
        [unicodedata.category(chr(code_point))[0] for code_point in alphabet]
    )
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    char_map = np.zeros(alphabet[-1] + 1, np.uint32)
    is_letter[alphabet] = categories == "L"
    char_map[alphabet] = np.where(np.isin(categories, ["L", "M"]), alphabet, 0)

    letters = char_map[code_points]
    positions = np.flatnonzero(letters)
    row_starts = (
        offsets_to_parent_indices(np.searchsorted(positions, offsets)) * _NUM_FEATURES
    )
    hashes = np.zeros(len(positions), np.uint32)
    flat_indices = []
    for shift in (0, -1, 1):
        hashes = (
            (hashes ^ hashes >> np.uint32(15)) + letters[positions + shift]
        ) * _HASH_FACTOR
        flat_indices.append(row_starts + (hashes >> np.uint32(32 - _FEATURE_BITS)))
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _NUM_FEATURES
    ).astype(np.float32)
    return (
        counts.reshape(len(texts), _NUM_FEATURES),
        segment_sums(is_letter[code_points], offsets) > 0,
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-12)[:, None]
    )


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(counts) * idf)


def spherical_kmeans(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Cluster unit vectors until convergence, using seeded k-means++ initialization.

    Return a binary membership matrix with one row per non-empty cluster.
    """
    rng = np.random.default_rng(0)
    centroids = _l2_normalize(vectors.sum(axis=0, keepdims=True))
    for _ in range(n_clusters - 1):
        distances = (1 - (vectors @ centroids.T).max(axis=1).astype(np.float64)).clip(
            1e-9
        )
        centroids = np.vstack(
            [
                centroids,
                vectors[rng.choice(len(vectors), p=distances / distances.sum())],
            ]
        )
    # Rounding errors can make ties oscillate, so stop as soon as any assignment repeats.
    seen = set()
    while (assignments := (vectors @ centroids.T).argmax(axis=1)).tobytes() not in seen:
        seen.add(assignments.tobytes())
        membership = (np.unique(assignments)[:, None] == assignments).astype(np.float32)
        centroids = _l2_normalize(membership @ vectors)
    return membership


def _leave_one_out_cosines(vectors: np.ndarray, membership: np.ndarray) -> np.ndarray:
    """Return each vector's cosine similarity to the nearest centroid computed without that vector.

    Including the vector would inflate the similarity in small clusters.
    """
    cluster_sums = membership @ vectors
    dot_products = vectors @ cluster_sums.T - membership.T
    squared_norms = (cluster_sums * cluster_sums).sum(axis=1) - membership.T * (
        2 * dot_products + 1
    )
    return (dot_products / np.sqrt(squared_norms.clip(1))).max(axis=1)


def _sample_per_language(
    labelled: DataFrame, sample_size: int, workspace: Workspace
) -> DataFrame:
    """Sample each language's distinct texts with the smallest hashes, filtering out most others before the shuffle."""
    text_counts = workspace.materialize(
        labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n_texts"))
    )
    hashed = labelled.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53
    )
    candidates = hashed.join(broadcast_if_small(text_counts), "lang").filter(
        F.col("draw") * F.col("n_texts") < 4 * sample_size
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        candidates.dropDuplicates(["lang", "draw"])
        .withColumn("place", rank)
        .filter(F.col("place") <= sample_size)
    )


def _sparse_ngram_counts(texts: pa.Array) -> Columns:
    counts, has_letter = _count_ngrams(texts)
    rows, features = np.nonzero(counts)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return [
        has_letter,
        lists(features, offsets),
        lists(counts[rows, features], offsets),
    ]


def train_language_identifier(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_texts_per_language: int = 1_000,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageIdentifier:
    """Train on at most ``max_texts_per_language`` distinct, untruncated texts per label, sampled by hash.

    Rows with a null label or no letters are ignored, and empty input produces a model with no languages. Each text
    becomes a fixed-size vector regardless of its length. Each language is clustered in a single task, and only the
    centroids are collected to the driver.
    """
    labelled = docs.select(
        F.col(label_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    )
    with Workspace(docs.sparkSession) as workspace:
        sample = _sample_per_language(
            labelled.filter(F.col("lang").isNotNull()),
            max_texts_per_language,
            workspace,
        )
        sparse_ddl = "has_letter BOOLEAN, features ARRAY<INT>, counts ARRAY<FLOAT>"
        vectors = apply_text_kernel(
            sample, "text", _sparse_ngram_counts, sparse_ddl, **_SLICE_OPTIONS
        ).filter("has_letter")
        vectors = workspace.materialize(
            vectors.select("lang", "place", "features", "counts")
        )

        doc_frequencies = np.zeros(_NUM_FEATURES, np.float32)
        doc_counts = (
            vectors.select(F.explode("features").alias("feature"))
            .groupBy("feature")
            .count()
            .toArrow()
        )
        doc_frequencies[doc_counts["feature"].to_numpy()] = doc_counts[
            "count"
        ].to_numpy() / max(vectors.count(), 1)
        idf = 1 + np.log((1 + _IDF_SMOOTHING) / (doc_frequencies + _IDF_SMOOTHING))
        profile_ddl = "language STRING, centroids ARRAY<FLOAT>, sizes ARRAY<DOUBLE>, usual_cosines ARRAY<DOUBLE>"
        schema = ddl_to_arrow_schema(profile_ddl)

        def fit_profile(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("place")
            sizes = pc.list_value_length(rows["features"]).to_numpy()
            counts = np.zeros((len(rows), _NUM_FEATURES), "f4")
            features, values = (
                pc.list_flatten(rows[name]).to_numpy()
                for name in ("features", "counts")
            )
            counts[offsets_to_parent_indices(lengths_to_offsets(sizes)), features] = (
                values
            )
            text_vectors = _tf_idf(counts, idf)
            membership = spherical_kmeans(text_vectors, centroids_per_language)
            centroids = _l2_normalize(membership @ text_vectors)
            cosines = _leave_one_out_cosines(text_vectors, membership)
            size_buckets = np.log2(sizes).astype(int)
            medians = [
                [
                    [
                        float(np.median(metric[size_buckets == bucket]))
                        for bucket in np.unique(size_buckets)
                    ]
                ]
                for metric in (sizes, cosines)
            ]
            return pa.table(
                build_record_batch(
                    [[rows["lang"][0].as_py()], [centroids.ravel()], *medians], schema
                )
            )

        profile_rows = (
            vectors.groupBy("lang").applyInArrow(fit_profile, profile_ddl).collect()
        )
    profiles = [
        LanguageProfile(
            language,
            np.float32(centroids).reshape(-1, _NUM_FEATURES),
            np.array(sizes),
            np.array(cosines),
        )
        for language, centroids, sizes, cosines in sorted(profile_rows)
    ]
    return LanguageIdentifier(idf, profiles)


def identify_languages(
    docs: DataFrame,
    model: LanguageIdentifier,
    min_relative_cosine: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its cosine similarity) and ``rejected``, classifying each full text independently.

    A text is rejected if its score falls below ``min_relative_cosine`` times the expected score for its language and
    size, by more than the sampling noise for its n-gram count. Rejected texts are still assigned the nearest language,
    with ties broken alphabetically. A text that is null or has no letters is labelled ``und`` with score 0 and is
    rejected. A model with no languages labels every text ``und`` and rejects only those texts. All rows are preserved,
    including duplicates, existing columns with these names are overwritten, and empty input produces no rows.
    """
    labels = pa.array([UNDETERMINED, *(profile.language for profile in model.profiles)])

    def predict(texts: pa.Array) -> Columns:
        counts, has_letter = _count_ngrams(texts)
        vectors = _tf_idf(counts, model.idf)
        sizes = np.count_nonzero(counts, axis=1)
        nearest = np.zeros(len(texts), int)
        best_cosines = np.full(len(texts), -1.0)
        expected_cosines = np.zeros(len(texts))
        for label_idx, profile in enumerate(model.profiles, start=1):
            cosines = np.einsum("ij,kj->ik", vectors, profile.centroids).max(axis=1)
            is_closer = has_letter & (cosines > best_cosines)
            nearest[is_closer], best_cosines[is_closer], expected_cosines[is_closer] = (
                label_idx,
                cosines[is_closer],
                profile.usual_cosine(sizes[is_closer]),
            )
        scores = best_cosines.clip(0, 1)
        noise = 1 / np.sqrt(sizes.clip(1))
        return [
            labels.take(nearest),
            scores,
            ~has_letter | (scores + noise < min_relative_cosine * expected_cosines),
        ]

    return apply_text_kernel(
        docs,
        text_col,
        predict,
        "lang_pred STRING, score DOUBLE, rejected BOOLEAN",
        **_SLICE_OPTIONS,
    )
