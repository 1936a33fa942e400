"""Claim verification jobs that identify which sentence of a relevant abstract supports or refutes a claim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.text import numeric_id_sort_keys
from searchlens.operators import evidence, reply_audits, review
from searchlens.operators.judges import Judge
from searchlens.operators.judging import RUN_KEYS, TEXT_CHARS
from searchlens.operators.live_judge import CallLimits, LiveJudge
from searchlens.plans.judging import judge_source_pools
from searchlens.sources.endpoint import make_generate_client
from searchlens.sources.tables import Folder


def find_evidence_sentences(
    spark: SparkSession, source_dir: str, text_chars: int = TEXT_CHARS
) -> DataFrame:
    """Find each pooled abstract's best sentence match for the claim, and whether truncation hides it from a judge."""
    source = Folder(spark, source_dir)
    tables = [
        *source.read_all("judge_pools", "eval_queries"),
        source.read_spread("corpus_docs"),
    ]
    return evidence.select_best_sentences(*tables, text_chars)


def run_verification_judge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    model: str = "judge-l:70b",
    prompt_v: str = "v3",
    template: str | None = None,
    earlier_prompt_v: str = "v1",
    text_chars: int = TEXT_CHARS,
    url: str | None = None,
    judge: Judge | LiveJudge | None = None,
    max_attempts: int = CallLimits.max_attempts,
    max_in_flight: int = CallLimits.max_in_flight,
    calls_per_second: float | None = CallLimits.calls_per_second,
) -> DataFrame:
    """Judge every pool with a prompt that requires a verdict and a quote, and compare with an earlier prompt's picks.

    Answers come from ``judge``, the endpoint at ``url`` or this run's logged replies, in that order of precedence.
    Calls, picks and restarts behave as in ``run_model_judge``. Also stores ``verdicts`` and publishes
    ``prompt_agreement`` and all of the run's ``missed_positives``. ``cited_slot`` is the first pick whose untruncated
    abstract contains the quote. Replayed calls are also logged, after the source's own calls, and claims that were
    never answered remain unanswered in the log.
    """
    source = Folder(spark, source_dir)
    out = Folder(spark, output_dir)
    if url and not judge:
        judge = LiveJudge(
            make_generate_client(url),
            CallLimits(max_attempts, max_in_flight, calls_per_second),
        )
    run = judge_source_pools(
        source, out, model, prompt_v, text_chars, template, judge, wave_size=None
    )
    qrels, queries, docs = source.read_all("qrels", "eval_queries", "corpus_docs")

    citations = reply_audits.extract_citations(run.answers).select(
        "query_id", "verdict", F.col("given").alias("quote")
    )
    evidence_checks = reply_audits.verify_cited_evidence(run.answers, run.picks, docs)
    citations_with_slots = citations.join(
        evidence_checks.select("query_id", F.col("found_slot").alias("cited_slot")),
        "query_id",
    )
    verdicts = out.write(
        "verdicts",
        run.prompts.select("query_id", *RUN_KEYS).join(
            citations_with_slots, "query_id", "left"
        ),
    )

    model_picks = out.read("judge_picks").filter(
        (F.col("model") == model) & F.col("prompt_v").isin(prompt_v, earlier_prompt_v)
    )
    out.publish(
        "prompt_agreement",
        review.agreement_by(model_picks, qrels, *RUN_KEYS),
        RUN_KEYS,
        single_file=True,
    )
    missed_positives = review.missed_positives(
        review.first_pick_for_model(run.picks, model), qrels, queries, docs, limit=None
    )
    out.publish("missed_positives", missed_positives, numeric_id_sort_keys("query_id"))

    current_agreement = review.agreement_by(run.picks, qrels, "query_id").drop(
        "agreement"
    )
    baseline_agreement = review.agreement_by(
        model_picks.filter(F.col("prompt_v") == earlier_prompt_v), qrels, "query_id"
    )
    claims = run.prompts.select("query_id", "prompt").join(
        verdicts.drop(*RUN_KEYS, "quote"), "query_id"
    )
    claims = claims.join(current_agreement, "query_id", "left").fillna(
        0, ["n_picks", "n_agreed"]
    )
    return claims.join(
        baseline_agreement.select(
            "query_id", F.col("n_agreed").alias("n_agreed_before")
        ),
        "query_id",
        "left",
    )
