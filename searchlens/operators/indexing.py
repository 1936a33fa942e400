"""Text analysis and construction of an inverted index stored as four tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.porter import porter_stem, porter_stems
from searchlens.functions.stats import total
from searchlens.functions.text import STOP_WORDS, TOKEN_PATTERN, tokens
from searchlens.operators.joins import is_broadcastable, lookup_join
from searchlens.operators.skew import (
    Transform,
    repartition_for_compute,
    estimate_num_partitions,
)
from searchlens.sources.scratch import materialize

DOCUMENT_FIELDS = ("title", "text")

# Size limits for the broadcast stem lookup table, applied when the full vocabulary is too large to broadcast.
_MAX_SHARED_STEMS = 400_000
_MAX_SHARED_TOKEN_BYTES = 32

# Takes an index table's name and DataFrame, optionally persists it, and returns the DataFrame to use downstream.
TableWriter = Callable[[str, DataFrame], DataFrame]


@dataclass(frozen=True)
class Analyzer:
    """Tokenization and stemming settings. An index and the queries against it must use the same analyzer."""

    stem: bool = True
    stop_words: tuple[str, ...] = STOP_WORDS
    pattern: str = TOKEN_PATTERN

    def tokens(self, *fields: str) -> Column:
        """Return the concatenated, unstemmed tokens of all fields. No token spans two fields."""
        return F.concat(
            *[tokens(field, self.stop_words, self.pattern) for field in fields]
        )


UNSTEMMED = Analyzer(stem=False)


@dataclass(frozen=True)
class TextIndex:
    """An inverted index and the analyzer used to build it.

    Tables: ``postings`` (term, doc_id, tf, dl), ``terms`` (term, df), ``lengths`` (doc_id, dl) and ``stats`` (n_docs,
    avgdl). Document length is denormalized into the postings so that searches avoid a join on the document id.
    """

    analyzer: Analyzer
    postings: DataFrame
    terms: DataFrame
    lengths: DataFrame
    stats: DataFrame

    def statistic(self, name: str) -> Column:
        return self.stats.select(name).scalar()


def analyze_text(
    rows: DataFrame, id_col: str, fields: Sequence[str], analyzer: Analyzer = UNSTEMMED
) -> DataFrame:
    """Return one row per id and distinct ``token``, with its occurrence count ``n``."""
    occurrences = rows.select(
        id_col, F.explode(analyzer.tokens(*fields)).alias("token")
    )
    return occurrences.groupBy(id_col, "token").agg(F.count("*").alias("n"))


def build_stem_vocabulary(occurrences: DataFrame) -> DataFrame:
    """Return each distinct ``token`` with its stem and occurrence count, so that each token is stemmed only once."""
    vocabulary = repartition_for_compute(
        occurrences.groupBy("token").agg(F.count("*").alias("n_occurrences"))
    )
    return vocabulary.select(
        "token", porter_stem("token").alias("term"), "n_occurrences"
    )


def analyze_queries(queries: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return one row per ``query_id`` and distinct ``term`` in the query ``text``."""
    tokenized = queries.select("query_id", analyzer.tokens("text").alias("tokens"))
    terms = F.array_distinct(porter_stems("tokens") if analyzer.stem else "tokens")
    return tokenized.select("query_id", F.explode(terms).alias("term"))


def with_tokens(
    docs: DataFrame, analyzer: Analyzer, fields: Sequence[str] = DOCUMENT_FIELDS
) -> DataFrame:
    """Return the ``tokens`` and length ``dl`` of each document."""
    tokenized = docs.select("doc_id", analyzer.tokens(*fields).alias("tokens"))
    return tokenized.withColumn("dl", F.size("tokens").cast("long"))


def tokenize_corpus(
    docs: DataFrame, analyzer: Analyzer, fields: Sequence[str] = DOCUMENT_FIELDS
) -> DataFrame:
    """Materialize the output of ``with_tokens`` so that the raw text is read only once for all index tables."""
    return materialize(with_tokens(docs, analyzer, fields))


def _with_stems(
    occurrences: DataFrame, tokenized: DataFrame, store: Transform
) -> DataFrame:
    """Add the stem of each ``token`` from the ``tokenized`` corpus as ``term``, without shuffling the occurrences.

    Stems come from a broadcast lookup table. If the vocabulary is too large to broadcast, the table keeps only short
    tokens above a minimum share of the corpus, which bounds its size. Other tokens are stemmed per occurrence.
    """
    vocabulary = store(
        build_stem_vocabulary(tokenized.select(F.explode("tokens").alias("token")))
    )
    term = F.col("term")
    if not is_broadcastable(vocabulary):
        count_threshold = vocabulary.agg(
            F.sum("n_occurrences") / _MAX_SHARED_STEMS
        ).scalar()
        is_short = F.octet_length("token") <= _MAX_SHARED_TOKEN_BYTES
        vocabulary = vocabulary.filter(
            is_short & (F.col("n_occurrences") > count_threshold)
        )
        term = F.coalesce(term, porter_stem("token"))
    return occurrences.join(
        F.broadcast(vocabulary.select("token", "term")), "token", "left"
    ).withColumn("term", term)


def build_postings(
    tokenized: DataFrame,
    stem: bool,
    term_filter: DataFrame | None = None,
    store: Transform = materialize,
) -> DataFrame:
    """Build postings for all terms, or only those in ``term_filter``. Term counts are aggregated before any shuffle."""
    occurrences = tokenized.select("doc_id", "dl", F.explode("tokens").alias("token"))
    occurrences = (
        _with_stems(occurrences, tokenized, store)
        if stem
        else occurrences.withColumnRenamed("token", "term")
    )

    def count_terms(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy("term", "doc_id", "dl")
            .agg(F.count("*").alias("tf"))
            .select("term", "doc_id", "tf", "dl")
        )

    if term_filter is None:
        return count_terms(occurrences)
    terms = store(term_filter.select("term").distinct())
    if is_broadcastable(terms):
        return count_terms(occurrences.join(F.broadcast(terms), "term", "left_semi"))
    return lookup_join(count_terms(occurrences), terms, "term", "inner")


def _count_tokens(tokenized: DataFrame) -> DataFrame:
    """Count tokens per document without a shuffle, emitting one or two rows per ``token`` whose ``n`` sum to its count.

    After sorting, equal tokens form a run whose length is its end offset minus its start offset. Each boundary emits its
    own row, because combining them would require a lambda, which Spark interprets instead of compiling.
    """
    sorted_tokens = F.col("ordered")
    position = F.col("place")
    exploded = tokenized.withColumn("ordered", F.sort_array("tokens"))
    # Use an outer explode: for an inner one, Spark would add a filter that sorts the tokens again.
    exploded = exploded.select(
        "doc_id",
        "dl",
        sorted_tokens,
        F.posexplode_outer(sorted_tokens).alias("place", "token"),
    )
    is_start, is_end = (
        ~F.col("token").eqNullSafe(F.get(sorted_tokens, position + offset))
        for offset in (-1, 1)
    )
    partial_count = (position + 1) * is_end.cast("int") - position * is_start.cast(
        "int"
    )
    return exploded.filter(is_start | is_end).select(
        "doc_id", "dl", "token", partial_count.alias("n")
    )


def build_sorted_postings(
    tokenized: DataFrame, stem: bool, store: Transform = materialize
) -> DataFrame:
    """Build range-partitioned, sorted postings so that a search for a few terms can skip most of the data.

    Frequent terms may span partitions. The range repartition is the only shuffle of the postings: it also co-locates a
    document's tokens that share a stem. The partition count grows with the corpus to keep partition size bounded, since
    each task aggregates and sorts a whole partition.
    """
    counts = _count_tokens(tokenized)
    counts = (
        _with_stems(counts, tokenized, store)
        if stem
        else counts.withColumnRenamed("token", "term")
    )
    n_partitions = estimate_num_partitions(
        tokenized, tokenized.agg(total("dl")).first()[0]
    )
    partitioned = counts.select("term", "doc_id", "dl", "n").repartitionByRange(
        n_partitions, "term", "doc_id"
    )
    postings = partitioned.groupBy("term", "doc_id", "dl").agg(F.sum("n").alias("tf"))
    return postings.select("term", "doc_id", "tf", "dl").sortWithinPartitions(
        "term", "doc_id"
    )


def index_tokenized(
    tokenized: DataFrame, analyzer: Analyzer, only_for: DataFrame | None = None
) -> TextIndex:
    """Index the result of ``tokenize_corpus``. See ``build_text_index``."""
    terms = None if only_for is None else analyze_queries(only_for, analyzer)
    return build_index_from_postings(
        materialize(build_postings(tokenized, analyzer.stem, terms)),
        tokenized,
        analyzer,
    )


def build_index_from_postings(
    postings: DataFrame,
    tokenized: DataFrame,
    analyzer: Analyzer,
    keep: TableWriter = lambda name, rows: rows,
) -> TextIndex:
    """Build an index from materialized postings and their tokenized corpus by deriving the other three tables."""
    terms = keep("terms", postings.groupBy("term").agg(F.count("*").alias("df")))
    lengths = keep("lengths", tokenized.select("doc_id", "dl"))
    stats = keep(
        "stats", lengths.agg(F.count("*").alias("n_docs"), F.avg("dl").alias("avgdl"))
    )
    return TextIndex(analyzer, postings, terms, lengths, stats)


def build_text_index(
    docs: DataFrame,
    analyzer: Analyzer = Analyzer(),
    id_col: str = "doc_id",
    fields: Sequence[str] = DOCUMENT_FIELDS,
    only_for: DataFrame | None = None,
) -> TextIndex:
    """Index the fields of each document as one bag of terms. Documents without terms are included with length 0.

    If ``only_for`` is given, only the terms of those queries are indexed. The index is much smaller and produces the
    same scores for those queries.
    """
    tokenized = tokenize_corpus(
        docs.withColumn("doc_id", F.col(id_col)), analyzer, fields
    )
    return index_tokenized(tokenized, analyzer, only_for)


def flatten_index(index: TextIndex) -> DataFrame:
    """Denormalize the index into one row per posting."""
    corpus_stats = [index.statistic(name).alias(name) for name in ("n_docs", "avgdl")]
    return lookup_join(index.postings, index.terms, "term").select(
        "term", "doc_id", "tf", "df", "dl", *corpus_stats
    )


def with_word_overlap(
    pairs: DataFrame, queries: DataFrame, docs: DataFrame
) -> DataFrame:
    """Add ``overlap``, the fraction of distinct query tokens found in the document, or null if either is missing."""
    claim_words = queries.select(
        "query_id", F.array_distinct(UNSTEMMED.tokens("text")).alias("claim_words")
    )
    doc_words = docs.select(
        "doc_id",
        F.array_distinct(UNSTEMMED.tokens(*DOCUMENT_FIELDS)).alias("doc_words"),
    )
    joined = lookup_join(
        lookup_join(pairs, claim_words, "query_id"), doc_words, "doc_id"
    )
    n_shared = F.size(
        F.filter("claim_words", lambda word: F.array_contains("doc_words", word))
    )
    overlap = F.when(
        F.col("doc_words").isNotNull(),
        F.try_divide(n_shared, F.array_size("claim_words")),
    )
    return joined.withColumn("overlap", overlap).drop("claim_words", "doc_words")
