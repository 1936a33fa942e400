"""Parse, repair and audit ``judge_replies``, the raw log of model calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators import judging, pooling, reply_audits, review
from searchlens.operators.judging import RUN_KEYS
from searchlens.sources.tables import Folder


def read_pool_shapes(source: Folder) -> tuple[DataFrame, DataFrame]:
    """Return the pool slots shown to judges, and each claim's required pick count and pool size."""
    slots = pooling.filter_slots_with_docs(
        *source.read_all("judge_pools", "corpus_docs")
    )
    return slots, pooling.pool_requirements(slots, source.read("qrels"))


def _join_as_string(col_name: str) -> Column:
    return F.array_join(F.col(col_name).cast("array<string>"), ",").alias(col_name)


def parse_judge_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the raw slot numbers from each answer, and flag whether the answer could be parsed."""
    parsed = judging.parse_responses(
        judging.get_answered_calls(Folder(spark, source_dir).read("judge_replies"))
    )
    return parsed.select(
        "reply_id", "query_id", *RUN_KEYS, "parse_ok", _join_as_string("raw_slots")
    )


def repair_judge_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize each answer to the required number of distinct, valid slots, and count the slots added as padding."""
    source = Folder(spark, source_dir)
    _, requirements = read_pool_shapes(source)
    repaired = judging.parse_and_repair_answers(
        judging.get_answered_calls(source.read("judge_replies")), requirements
    )
    return repaired.select(
        "reply_id",
        "query_id",
        "n_rel",
        "pool_size",
        _join_as_string("slots"),
        "n_padded",
    )


def picks_from_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair the latest answer for each run and claim, and return the documents it picks."""
    source = Folder(spark, source_dir)
    slots, requirements = read_pool_shapes(source)
    answers = judging.get_latest_answers(source.read("judge_replies"))
    return judging.judge_picks(
        judging.parse_and_repair_answers(answers, requirements), slots
    )


def padding_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the precision of each run's model-selected picks with that of the picks added as padding by repair."""
    return review.padding_effect(
        picks_from_replies(spark, source_dir), Folder(spark, source_dir).read("qrels")
    )


def judge_reply_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report per run how often calls fail, are retried, or return an unparseable answer."""
    return reply_audits.judge_reply_health(
        Folder(spark, source_dir).read("judge_replies")
    )


def pending_judge_work(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the claims still pending for each interrupted run, so that a restart can skip answered calls."""
    source = Folder(spark, source_dir)
    _, requirements = read_pool_shapes(source)
    claims = requirements.join(source.read("eval_queries"), "query_id", "left_semi")
    return reply_audits.find_pending_claims(source.read("judge_replies"), claims)


def verify_cited_evidence(
    spark: SparkSession, source_dir: str, prompt_v: str = "v3"
) -> DataFrame:
    """Check whether the sentence that a judge cites as evidence appears in one of the pooled abstracts."""
    replies, pools, docs = Folder(spark, source_dir).read_all(
        "judge_replies", "judge_pools", "corpus_docs"
    )
    answers = judging.get_answered_calls(replies.filter(F.col("prompt_v") == prompt_v))
    return reply_audits.verify_cited_evidence(answers, pools, docs)
