"""Corpus pipeline: language ID, repetition filtering, near-deduplication, decontamination and BPE tokenization.

Each stage takes a SparkSession, the previous stage's output and the source table directory. The four filter stages
return rows unchanged, with all columns. Run it as ``spark-submit corpus_pipeline.py SOURCE OUTPUT``.

Every stage processes texts without truncation, accepts nulls in any column, and returns no rows for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.corpus import read_table
from searchlens.llm.decontamination import drop_contaminated
from searchlens.llm.language_id import identify_languages, train_language_identifier
from searchlens.llm.near_duplicates import drop_near_duplicates
from searchlens.llm.queries import with_token_digests
from searchlens.llm.repetition import apply_repetition_rule
from searchlens.session import build_session
from searchlens.sources.tables import Folder


def _filter_by_computed_columns(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on columns added by ``annotate`` without overwriting input columns of the same name."""
    return (
        annotate(docs.select("text", F.struct("*").alias("document")))
        .filter(condition)
        .select("document.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the documents' labels and drop texts that match no known language.

    Null texts and texts without letters are dropped. Unlabeled documents are classified like any other, long texts are
    not truncated, and duplicate rows get the same result. Empty input returns no rows.
    """
    model = train_language_identifier(docs)
    return _filter_by_computed_columns(
        docs, lambda df: identify_languages(df, model), ~F.col("rejected")
    )


def keep_varied_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repetitive texts and texts with fewer than ten words, including null and empty ones.

    Repetition is detected at any distance, regardless of text length. Duplicate rows get the same result, and empty
    input returns no rows.
    """
    return _filter_by_computed_columns(docs, apply_repetition_rule, F.col("kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per near-duplicate cluster.

    Rows with no ID or no words are not clustered. Long texts are compared in full, duplicate rows count as one
    document, and empty input returns no rows.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match.

    Long texts are searched in full, duplicate rows get the same result, and empty input returns no rows.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs, token count and digests. A null or empty text has no tokens.

    Long texts are not truncated. All rows, including duplicates, and all other columns are preserved. Empty input
    returns no rows.
    """
    return with_token_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_varied_texts),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``NAME.parquet`` (in a scratch directory by default)."""
    output_folder = Folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output_folder.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for one table per stage")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.source, arguments.output)
