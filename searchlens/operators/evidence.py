"""Find the sentence in each pooled abstract that best matches the claim, and whether it survives prompt truncation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.text import WHITE_SPACE, strip_whitespace
from searchlens.operators.indexing import (
    Analyzer,
    build_postings,
    analyze_queries,
    tokenize_corpus,
)
from searchlens.operators.joins import broadcast_if_small, lookup_join
from searchlens.operators.judging import TEXT_CHARS
from searchlens.operators.labels import PAIR_KEYS
from searchlens.operators.pooling import filter_slots_with_docs
from searchlens.sources.scratch import materialize

_SENTENCE_BREAK = f"(?<=[.!?])[{WHITE_SPACE}]+"
_SENTENCE_KEYS = ["doc_id", "sentence_no"]


def split_sentences(docs: DataFrame, max_chars: int = TEXT_CHARS) -> DataFrame:
    """Split stripped texts into sentences numbered from 1. A sentence is ``visible`` if it ends within ``max_chars``."""
    stripped = docs.select("doc_id", strip_whitespace("text").alias("text"))
    n_breaks = F.regexp_count(
        F.left("text", F.lit(max_chars + 1)), F.lit(_SENTENCE_BREAK)
    )
    with_visible_count = stripped.withColumn(
        "n_visible", n_breaks + (F.length("text") <= max_chars).cast("int")
    )
    exploded = with_visible_count.select(
        "doc_id",
        "n_visible",
        F.posexplode(F.split("text", _SENTENCE_BREAK)).alias("n", "sentence"),
    )
    sentence_no = F.col("n") + 1
    is_visible = F.col("n") < F.col("n_visible")
    return exploded.select(
        "doc_id",
        sentence_no.alias("sentence_no"),
        "sentence",
        is_visible.alias("visible"),
    )


def select_best_sentences(
    pools: DataFrame, queries: DataFrame, docs: DataFrame, max_chars: int = TEXT_CHARS
) -> DataFrame:
    """Select the sentence sharing the most stemmed terms with the claim, for each slot with a known claim and document.

    Ties go to the earliest sentence, and the sentence is null if no terms overlap. Each document is split and stemmed
    once, regardless of how many pools contain it, and is joined to claims only on shared terms.
    """
    analyzer = Analyzer()
    slots = materialize(
        lookup_join(
            filter_slots_with_docs(pools, docs),
            queries.select("query_id"),
            "query_id",
            "left_semi",
        )
    )
    pooled_docs = docs.join(
        broadcast_if_small(materialize(slots.select("doc_id").distinct())),
        "doc_id",
        "left_semi",
    )
    sentences = materialize(split_sentences(pooled_docs, max_chars))

    sentence_corpus = sentences.select(
        F.struct(*_SENTENCE_KEYS).alias("doc_id"), "sentence"
    )
    sentence_terms = build_postings(
        tokenize_corpus(sentence_corpus, analyzer, ["sentence"]), analyzer.stem
    ).select("term", "doc_id.*")
    claim_terms = lookup_join(
        slots.select(*PAIR_KEYS).distinct(),
        analyze_queries(queries, analyzer),
        "query_id",
        "inner",
    )
    overlap_counts = (
        lookup_join(claim_terms, sentence_terms, ["doc_id", "term"], "inner")
        .groupBy(*PAIR_KEYS, "sentence_no")
        .count()
    )
    best_matches = overlap_counts.groupBy(*PAIR_KEYS).agg(
        F.max("count").alias("n_shared"),
        F.min(F.struct(-F.col("count"), "sentence_no"))["sentence_no"].alias(
            "sentence_no"
        ),
    )
    evidence = lookup_join(
        slots, lookup_join(best_matches, sentences, _SENTENCE_KEYS, "inner"), PAIR_KEYS
    ).fillna(0, ["n_shared"])
    return evidence.select(
        "query_id", "slot", "doc_id", "n_shared", "sentence_no", "sentence", "visible"
    )
