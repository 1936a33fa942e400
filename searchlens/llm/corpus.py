"""Corpus table schemas, fold assignment, and helpers for joining results back to documents."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    lookup_join,
    salted_lookup_join,
)
from searchlens.sources.tables import Folder

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}

# Ids are not guaranteed to be unique, so rows are keyed by id and text hash.
ROW_KEY = ["doc_id", "text_hash"]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return Folder(spark, source_dir).table(name, SCHEMAS[name]).read()


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def join_by_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialized table unique on ``ROW_KEY``. Texts are shuffled only if that table is large."""
    id_col, hash_col = (f"{name}_{uuid.uuid4().hex}" for name in ROW_KEY)
    lookup = broadcast_if_small(results).withColumnsRenamed(
        {"doc_id": id_col, "text_hash": hash_col}
    )
    join_condition = [
        F.col("doc_id").eqNullSafe(F.col(id_col)),
        F.xxhash64("text") == F.col(hash_col),
    ]
    return docs.join(lookup, join_condition, how).drop(id_col, hash_col)


def join_to_pages(pages: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a materialized table unique on ``key``. If it is too large to broadcast, salt the hot keys."""
    return (
        lookup_join(pages, F.broadcast(lookup), key)
        if is_broadcastable(lookup)
        else salted_lookup_join(pages, lookup, [key])
    )
