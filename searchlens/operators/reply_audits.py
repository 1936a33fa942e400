"""Audits of a judge run's raw model call log: call health, pending claims and citation verification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.replies import parse_json_object, get_string_field
from searchlens.functions.stats import total
from searchlens.functions.text import normalize_case_and_whitespace
from searchlens.operators.joins import (
    cross_join_dimension,
    lookup_join,
    prefilter_by_keys,
)
from searchlens.operators.judging import STATUS_OK, RUN_KEYS, parse_responses
from searchlens.operators.labels import PAIR_KEYS
from searchlens.operators.skew import apply_by_group_size, get_shuffle_partitions
from searchlens.sources.scratch import materialize

VERDICTS = ("support", "refute", "insufficient")

# Pools up to this size use a brute-force scan that checks every quote against every text in the pool.
_MAX_SCANNED_POOL = 100


def judge_reply_health(replies: DataFrame) -> DataFrame:
    """Count failed calls, retried claims and unparseable responses per run."""
    is_ok = F.col("status").eqNullSafe(STATUS_OK)
    calls = (
        parse_responses(replies)
        .select("reply_id", "query_id", *RUN_KEYS, is_ok.alias("ok"), "parse_ok")
        .distinct()
    )
    claim_stats = calls.groupBy(*RUN_KEYS, "query_id").agg(
        F.count("*").alias("calls"),
        F.count_if("ok").alias("answers"),
        F.count_if(F.col("ok") & F.col("parse_ok")).alias("readable"),
    )
    return claim_stats.groupBy(*RUN_KEYS).agg(
        total("calls").alias("n_calls"),
        total(F.col("calls") - F.col("answers")).alias("n_failed"),
        total(F.col("answers") - F.col("readable")).alias("n_unreadable"),
        F.count("*").alias("n_claims"),
        F.count_if(F.col("calls") > 1).alias("n_retried"),
        F.try_divide(F.sum("readable"), F.sum("answers")).alias("readable_rate"),
    )


def find_pending_claims(replies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the ``claims`` that each run has not answered yet, with their attempt count and last status."""
    attempts = replies.groupBy(*RUN_KEYS, "query_id").agg(
        F.count_distinct("reply_id").alias("n_attempts"),
        F.max_by("status", "reply_id").alias("last_status"),
        F.max_by("received_at", "reply_id").alias("last_received_at"),
        F.count_if(F.col("status") == STATUS_OK).alias("n_answers"),
    )
    run_claims = cross_join_dimension(
        claims.select("query_id"), replies.select(*RUN_KEYS)
    ).join(attempts, [*RUN_KEYS, "query_id"], "left")
    return (
        run_claims.fillna(0, ["n_attempts", "n_answers"])
        .filter(F.col("n_answers") == 0)
        .drop("n_answers")
    )


def extract_citations(answers: DataFrame) -> DataFrame:
    """Extract the ``verdict``, normalized ``quote`` and raw quote (``given``) from each answer that is a JSON object."""
    parsed = answers.withColumn("object", parse_json_object("response")).filter(
        F.col("object").isNotNull()
    )
    reported_verdict = F.lower(get_string_field("object", "verdict"))
    quote = F.nullif(
        normalize_case_and_whitespace(get_string_field("object", "quote")), F.lit("")
    )
    verdict = F.when(reported_verdict.isin(*VERDICTS), reported_verdict)
    fields = {
        "verdict": verdict,
        "quote": quote,
        "given": get_string_field("object", "quote"),
    }
    return parsed.withColumns(fields).select("reply_id", "query_id", *fields)


def _match_quotes_by_word(
    pool_rows: DataFrame, quotes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join the quotes of a large pool to only the candidate texts that could contain them.

    A quote can begin and end mid-word, but its inner words appear whole in any text that contains it. The longest one
    is the join key. Texts are also hashed into shards, and a quote with no inner word is replicated to every shard.
    """
    inner_words = F.regexp_extract_all("quote", F.lit("(?<= )[^ ]+(?= )"), 0)
    longest_word = F.array_max(
        F.transform(
            inner_words, lambda word: F.struct(F.length(word), word.alias("word"))
        )
    ).word
    distinct_texts = lookup_join(pool_rows, texts, "doc_id", "inner").groupBy(
        "query_id", "text"
    )
    distinct_texts = distinct_texts.agg(
        F.min_by("doc_id", "slot").alias("doc_id"), F.min("slot").alias("slot")
    )
    # Shard keys start with a space, so they cannot collide with a word.
    n_shards = get_shuffle_partitions(pool_rows)
    shard_key = F.format_string(" %d", F.pmod(F.hash("doc_id"), F.lit(n_shards)))
    all_shard_keys = F.transform(
        F.sequence(F.lit(0), F.lit(n_shards - 1)),
        lambda shard: F.format_string(" %d", shard),
    )
    join_keys = F.array_union(F.split("text", " "), F.array(shard_key))
    inverted_index = distinct_texts.select(
        *PAIR_KEYS, "slot", F.explode(join_keys).alias("word")
    )
    keyed_quotes = quotes.withColumn(
        "word",
        F.explode(
            F.when(longest_word.isNull(), all_shard_keys).otherwise(
                F.array(longest_word)
            )
        ),
    )
    return lookup_join(
        inverted_index, keyed_quotes, ["query_id", "word"], "inner"
    ).drop("word")


def verify_cited_evidence(
    answers: DataFrame, pools: DataFrame, docs: DataFrame
) -> DataFrame:
    """For each answer that is a JSON object, return its verdict and the first pool slot whose text contains its quote."""
    citations = materialize(extract_citations(answers).drop("given"))
    quotes = (
        citations.filter(F.col("quote").isNotNull())
        .select("query_id", "quote")
        .distinct()
    )
    texts = prefilter_by_keys(docs, pools, "doc_id").select(
        "doc_id", normalize_case_and_whitespace("text").alias("text")
    )
    candidates = apply_by_group_size(
        pools.select(*PAIR_KEYS, "slot"),
        ["query_id"],
        ordinary=lambda pool_rows: lookup_join(quotes, pool_rows, "query_id", "inner"),
        hot=lambda pool_rows: _match_quotes_by_word(pool_rows, quotes, texts),
        max_rows=_MAX_SCANNED_POOL,
    )
    slot_if_found = F.when(F.col("text").contains(F.col("quote")), F.col("slot"))
    candidates_by_quote = lookup_join(candidates, texts, "doc_id", "inner").groupBy(
        "query_id", "quote"
    )
    checked_citations = lookup_join(
        citations,
        candidates_by_quote.agg(F.min(slot_if_found).alias("found_slot")),
        ["query_id", "quote"],
    )
    evidence_status = (
        F.when(F.col("quote").isNull(), "no_quote")
        .when(F.col("found_slot").isNull(), "not_found")
        .otherwise("found")
    )
    return checked_citations.select(
        "reply_id",
        "query_id",
        "verdict",
        evidence_status.alias("evidence"),
        "found_slot",
    )
