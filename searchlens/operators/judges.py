"""Interchangeable judge implementations that produce responses to prompts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.text import null_to_empty
from searchlens.operators.judging import STATUS_OK, RUN_CLAIM_KEYS, get_latest_answers
from searchlens.operators.live_judge import Call, CallLimits, LiveJudge
from searchlens.operators.windows import top_per_group

# Takes one run's ``build_prompts`` output and returns one (query_id, status, response) row per attempted prompt.
Judge = Callable[[DataFrame], DataFrame]


def make_replay_judge(replies: DataFrame, model: str, prompt_v: str) -> Judge:
    """Create a judge that replays a run's latest logged answer to each query.

    A query with no logged answer is treated as a timeout: ``status`` and ``response`` are both null.
    """
    answers = get_latest_answers(
        replies.filter((F.col("model") == model) & (F.col("prompt_v") == prompt_v))
    )
    answers = answers.select("query_id", F.lit(STATUS_OK).alias("status"), "response")
    return lambda prompts: prompts.select("query_id").join(answers, "query_id", "left")


def make_replay_live_judge(replies: DataFrame, limits: CallLimits) -> LiveJudge:
    """Create a live judge that replays logged calls, including failures, to test retry limits without a model.

    A run's n-th attempt for a claim returns the outcome of its n-th logged call, or times out if there is none.
    """

    def add_logged_outcomes(prompts: DataFrame) -> DataFrame:
        calls = replies.select(
            *RUN_CLAIM_KEYS, "reply_id", "status", "response"
        ).distinct()
        first_attempts = top_per_group(
            calls, RUN_CLAIM_KEYS, ["reply_id"], limits.max_attempts
        ).groupBy(*RUN_CLAIM_KEYS)
        outcomes = F.sort_array(F.collect_list(F.struct("rank", "status", "response")))
        return prompts.join(
            first_attempts.agg(outcomes.alias("context")), RUN_CLAIM_KEYS, "left"
        )

    def replay_call(call: Call) -> tuple[int | None, str | None]:
        outcome = next(
            (
                outcome
                for outcome in call.context or []
                if outcome["rank"] == call.attempt
            ),
            {},
        )
        return outcome.get("status"), outcome.get("response")

    return LiveJudge(replay_call, limits, add_logged_outcomes)


def stand_in_judge(prompts: DataFrame) -> DataFrame:
    """Pick one slot based on the claim's length. This is a stub judge for dry runs and chance baselines."""
    slot = 1 + F.length(null_to_empty("query_text")) % F.col("pool_size")
    response = F.to_json(F.struct(F.array(slot).alias("slots")))
    return prompts.select(
        "query_id", F.lit(STATUS_OK).alias("status"), response.alias("response")
    )
