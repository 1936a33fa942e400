"""Jobs that run the corpus operators with their production settings on a directory of tables."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm import bpe, url_filter, warc
from searchlens.llm.conversations import repair_conversations
from searchlens.llm.corpus import in_fold, read_table
from searchlens.llm.decontamination import flag_contaminated
from searchlens.llm.language_id import identify_languages, train_language_identifier
from searchlens.llm.language_model import score_documents
from searchlens.llm.main_text import extract_main_text
from searchlens.llm.near_duplicates import find_near_duplicate_groups
from searchlens.llm.nearest_neighbours import (
    RELAXATION,
    build_index,
    recall,
    search_index,
)
from searchlens.llm.quality_classifier import classify, train_subword_classifier
from searchlens.llm.repetition import apply_repetition_rule
from searchlens.llm.spelling_variants import (
    MIN_LENGTH,
    group_variants,
    normalize_spelling,
    extract_word_occurrences,
)
from searchlens.operators.joins import union_by_name
from searchlens.sources.scratch import create_scratch_folder

URL_RULES = (
    (url_filter.BLOCK, "net/"),
    (url_filter.ALLOW, "example.net/en/"),
    (url_filter.BLOCK, "example.com/de/"),
    (url_filter.ALLOW, "org/fr/"),
)


def near_duplicates(
    spark: SparkSession, source_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by 5-word shingles and flag the document to keep in each group."""
    return find_near_duplicate_groups(
        read_table(spark, source_dir, "documents"), threshold
    ).drop("text_hash")


def with_token_digests(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Replace ``text`` with its token ids, the token count, and SHA-256 digests of the ids and of the decoded text.

    The digests are used to compare runs. Other columns are preserved unless they share a name with one of these four.
    """
    token_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
        "token_ids": F.col("token_ids"),
    }
    texts = docs.select("text", F.struct("*").dropFields("text").alias("others"))
    row = reduce(
        lambda acc, name: acc.withField(name, token_columns[name]),
        token_columns,
        F.col("others"),
    )
    return (
        bpe.encode_and_decode(texts, bpe.BytePairTokenizer(tokenizer_path))
        .select(row.alias("row"))
        .select("row.*")
    )


def token_digests(
    spark: SparkSession, source_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return with_token_digests(docs, tokenizer_path).drop("token_ids")


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with boilerplate removed."""
    return extract_main_text(read_table(spark, source_dir, "pages"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify each document's language. One third of the documents is marked ``held_out`` and excluded from training."""
    docs = read_table(spark, source_dir, "documents").withColumn(
        "held_out", in_fold(1, 3)
    )
    model = train_language_identifier(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def archive_round_trip(
    spark: SparkSession, source_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives (in scratch space by default), read them back and return per-page metadata."""
    output_dir = archive_dir or str(create_scratch_folder(spark))
    warc.write_archives(
        warc.build_page_chunks(read_table(spark, source_dir, "pages")), output_dir
    )
    return warc.resolve_records(
        warc.read_chunks(spark, output_dir, with_payload=False)
    ).select(
        F.col("page_id").cast("long"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to_page").cast("long").alias("refers_to"),
        "digest_ok",
    )


def language_model_scores(
    spark: SparkSession, source_dir: str, leave_one_out: bool = False
) -> DataFrame:
    """Score each document with a trigram model. One fifth of the corpus is marked ``held_out`` and excluded from training."""
    docs = read_table(spark, source_dir, "documents")
    return score_documents(docs, ~in_fold(1, 5), leave_one_out=leave_one_out).scores


def repetition_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's repetition metrics and filter result. ``base_failed`` flags short or highly repetitive texts."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    flagged_docs = apply_repetition_rule(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )
    flagged_docs = flagged_docs.withColumn("base_failed", base_failed)
    return flagged_docs.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def quality_scores(
    spark: SparkSession, source_dir: str, cutoff: float = 0.7
) -> DataFrame:
    """Predict each document's probability of being high quality. The ``held_out`` quarter is excluded from training."""
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", in_fold(2, 4).alias("held_out"), "text"
    )
    model = train_subword_classifier(
        docs, read_table(spark, source_dir, "labels").filter(~in_fold(2, 4))
    )
    return classify(docs, model, cutoff).drop("text")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allows each page, based on the rules matching its URL or its aliases."""
    pages = read_table(spark, source_dir, "pages")
    rules = url_filter.create_rule_table(spark, URL_RULES)
    return url_filter.filter_urls(
        pages, rules, url_filter.build_alias_edges(pages)
    ).drop("url")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match."""
    return flag_contaminated(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )


def repaired_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the turns of ``conversations`` after the minimum-cost edits that make user and assistant roles alternate."""
    return repair_conversations(read_table(spark, source_dir, "conversations")).turns()


def conversation_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each conversation's missing, blank, duplicate, truncated and misplaced turns, and the edits that repair it."""
    return repair_conversations(read_table(spark, source_dir, "conversations")).report()


def changed_turns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the turns of ``conversations`` that the repair deletes or assigns a new role, with their text and fault."""
    return repair_conversations(
        read_table(spark, source_dir, "conversations")
    ).changes()


def spelling_variants(
    spark: SparkSession, source_dir: str, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Each recurring long word of the documents, with the far more frequent spelling one edit away, if there is one."""
    return group_variants(
        extract_word_occurrences(
            read_table(spark, source_dir, "documents"), min_length
        ),
        min_length,
    )


def respelt_documents(
    spark: SparkSession, source_dir: str, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return the documents with each of their ``spelling_variants`` replaced by its canonical spelling."""
    groups = spelling_variants(spark, source_dir, min_length)
    normalized = normalize_spelling(
        read_table(spark, source_dir, "documents"), groups, min_length
    )
    return normalized.withColumn(
        "n_chars",
        F.when(F.col("n_respelt") > 0, F.length("text")).otherwise(F.col("n_chars")),
    )


def _load_vectors_and_queries(
    spark: SparkSession, source_dir: str, query_every: int
) -> tuple[DataFrame, DataFrame]:
    vectors = read_table(spark, source_dir, "embeddings")
    return vectors, vectors.filter(F.col("vec_id") % query_every == 0)


def nearest_embeddings(
    spark: SparkSession,
    source_dir: str,
    k: int = 20,
    query_every: int = 20,
    relaxation: float = RELAXATION,
) -> DataFrame:
    """Find the top ``k`` other ``embeddings`` by inner product for each one whose id is divisible by ``query_every``."""
    vectors, queries = _load_vectors_and_queries(spark, source_dir, query_every)
    return search_index(build_index(vectors), queries, k, relaxation)


def neighbour_recall(
    spark: SparkSession,
    source_dir: str,
    k: int = 20,
    query_every: int = 20,
    relaxations: Sequence[float] = (1.0, 2.0, 4.0, 8.0, 16.0),
) -> DataFrame:
    """Measure the recall of ``nearest_embeddings`` at each relaxation factor against an exact brute-force search."""
    vectors, queries = _load_vectors_and_queries(spark, source_dir, query_every)
    index = build_index(vectors)
    ground_truth = search_index(
        build_index(vectors, leaf_size=sys.maxsize), queries, k, 1
    )
    return union_by_name(
        recall(search_index(index, queries, k, factor), ground_truth).select(
            F.lit(float(factor)).alias("relaxation"), "*"
        )
        for factor in relaxations
    )
