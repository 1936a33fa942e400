"""Jobs that use an LLM judge to pick the relevant documents in each pool and persist each run's picks."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.stats import total
from searchlens.operators import judges, judging, pooling
from searchlens.operators.joins import union_by_name
from searchlens.operators.judges import Judge
from searchlens.operators.judging import (
    RUN_CLAIM_KEYS,
    PROMPT_TEMPLATE,
    RUN_KEYS,
    TEMPLATES,
    TEXT_CHARS,
    is_answered,
)
from searchlens.operators.live_judge import CallLimits, Endpoint, LiveJudge
from searchlens.plans.call_log import PROMPT_BATCH_SIZE, CallLog
from searchlens.sources.counts import report_counts
from searchlens.sources.endpoint import make_generate_client
from searchlens.sources.formats import empty_df, single_row_df
from searchlens.sources.journal import Journal
from searchlens.sources.schemas import FLAGGED_PICKS_SCHEMA
from searchlens.sources.scratch import materialize
from searchlens.sources.tables import Folder, Table

DEFAULT_MODEL = "judge-s:8b"
DEFAULT_PROMPT_VERSION = "v1"


class JudgedRun(NamedTuple):
    """The persisted prompts, answers and picks of a judge run."""

    prompts: DataFrame
    answers: DataFrame
    picks: DataFrame


def _read_items(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = Folder(spark, source_dir).read_all(
        "judge_pools", "eval_queries", "corpus_docs", "qrels"
    )
    return pooling.build_judge_items(*tables)


def _add_run_columns(rows: DataFrame, model: str, prompt_v: str) -> DataFrame:
    return rows.withColumns({"model": F.lit(model), "prompt_v": F.lit(prompt_v)})


def clip_items(
    spark: SparkSession, source_dir: str, text_chars: int = TEXT_CHARS
) -> DataFrame:
    """Return the ``judge_pools`` items with titles trimmed and texts truncated as they appear in a prompt."""
    return judging.truncate_items(_read_items(spark, source_dir), text_chars)


def build_judge_prompts(
    spark: SparkSession, source_dir: str, text_chars: int = TEXT_CHARS
) -> DataFrame:
    """Build one judge prompt per claim from its pool's numbered titles and truncated abstracts."""
    return judging.build_prompts(
        _read_items(spark, source_dir), text_chars=text_chars
    ).drop("query_text", "shown")


def replay_judge_calls(
    spark: SparkSession,
    source_dir: str,
    model: str = DEFAULT_MODEL,
    prompt_v: str = DEFAULT_PROMPT_VERSION,
) -> DataFrame:
    """Join each prompt to the given run's latest answer in ``judge_replies``."""
    prompts = judging.build_prompts(_read_items(spark, source_dir))
    calls = judges.make_replay_judge(
        Folder(spark, source_dir).read("judge_replies"), model, prompt_v
    )(prompts)
    transcript = _add_run_columns(prompts.join(calls, "query_id"), model, prompt_v)
    return transcript.select(
        "query_id", "n_rel", "pool_size", "prompt", *RUN_KEYS, "response"
    ).fillna("", ["response"])


def open_picks_table(out: Folder, source: Folder | None = None) -> Table:
    """Open the output ``judge_picks`` table, initializing it on first use from the source table, or empty if absent."""
    if source and source.find("judge_picks") is not None:
        return out.working_copy("judge_picks", source, FLAGGED_PICKS_SCHEMA)
    return out.maintained(
        "judge_picks",
        lambda: empty_df(out.spark, FLAGGED_PICKS_SCHEMA),
        FLAGGED_PICKS_SCHEMA,
    )


def replace_judge_run(
    table: Table, picks: DataFrame, model: str, prompt_v: str = DEFAULT_PROMPT_VERSION
) -> DataFrame:
    """Overwrite one run's partition with ``picks``, adding a ``created_at`` timestamp, and return the stored rows.

    Other runs are neither read nor rewritten. Passing an empty ``picks`` deletes the run.
    """
    partitions = table.partitions_of(
        _add_run_columns(single_row_df(picks.sparkSession), model, prompt_v)
    )
    padded = (
        F.col("padded") if "padded" in picks.columns else F.lit(None).cast("boolean")
    )
    rows = _add_run_columns(picks, model, prompt_v).withColumns(
        {"created_at": F.localtimestamp(), "padded": padded}
    )
    report_counts(
        picks.sparkSession,
        {"picks": table.rewrite(partitions, rows)},
        f"of {model} with prompt {prompt_v}",
    )
    return table.read_partitions(partitions)


@contextmanager
def _start_or_resume_run(
    out: Folder, log: CallLog, model: str, prompt_v: str
) -> Iterator[int]:
    """Resume a run's interrupted execution or start a new one, and yield the log ID after which its calls begin."""
    journal = Journal(
        out.location
        / "judge_trials"
        / hashlib.sha256(repr((model, prompt_v)).encode()).hexdigest()[:16]
    )
    if (key := journal.unfinished()) is None:
        key = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
        journal.begin(key, model=model, prompt_v=prompt_v, after_id=log.last_id())
    yield journal.details(key)["after_id"]
    journal.finish(key)


def _materialize_prompts(prompts: DataFrame) -> DataFrame:
    return materialize(
        prompts.drop("item_list").withColumn("prompt_digest", F.sha2("prompt", 256))
    )


def _extract_picks(answers: DataFrame, pools: DataFrame) -> DataFrame:
    """Parse and repair the answers and return their picks. ``pools`` must have one ``build_prompts`` row per claim."""
    return judging.judge_picks(
        judging.parse_and_repair_answers(answers, pools),
        pools.select("query_id", F.inline("shown")),
    )


def resolve_template(prompt_v: str, template: str | None = None) -> str:
    """Return ``template`` if given, otherwise the built-in template for ``prompt_v``.

    An unknown version requires a template, so that an existing prompt is not silently reused under a new version.
    """
    if not (template or prompt_v in TEMPLATES):
        raise ValueError(
            f"prompt version {prompt_v!r} needs a template; those built in are {', '.join(TEMPLATES)}"
        )
    return template or TEMPLATES[prompt_v]


def judge_and_store(
    prompts: DataFrame,
    judge: Judge | LiveJudge,
    picks_table: Table,
    out: Folder,
    model: str,
    prompt_v: str,
    wave_size: int | None = None,
    must_answer: bool = True,
) -> JudgedRun:
    """Send each prompt to the judge, log calls in ``judge_replies``, repair the answers and overwrite the run's picks.

    The log is initialized from the one in the base folder of ``out``. If ``must_answer`` is false, a failed call is
    logged as a failure and its claim's picks are padded as for an empty answer.
    """
    log = CallLog(out, out.inherited("judge_replies"))
    prompts = _materialize_prompts(_add_run_columns(prompts, model, prompt_v))
    with _start_or_resume_run(out, log, model, prompt_v) as after_id:
        calls = log.ask(judge, prompts.drop("shown"), must_answer, after_id, wave_size)
        answers = materialize(calls.filter(is_answered()))
        picks = _extract_picks(
            prompts.select(*RUN_CLAIM_KEYS).join(answers, RUN_CLAIM_KEYS, "left"),
            prompts,
        )
        return JudgedRun(
            prompts, answers, replace_judge_run(picks_table, picks, model, prompt_v)
        )


def judge_source_pools(
    source: Folder,
    out: Folder,
    model: str,
    prompt_v: str,
    text_chars: int,
    template: str | None,
    judge: Judge | LiveJudge | None,
    wave_size: int | None,
) -> JudgedRun:
    """Run ``judge_and_store`` on the source's pools. If ``judge`` is None, replay the run's logged answers."""
    if is_replay := judge is None:
        judge = judges.make_replay_judge(source.read("judge_replies"), model, prompt_v)
        template = template or TEMPLATES.get(prompt_v, PROMPT_TEMPLATE)
    items = _read_items(source.spark, source.path)
    prompts = judging.build_prompts(
        items, resolve_template(prompt_v, template), text_chars
    )
    picks_table = open_picks_table(out.built_on(source), source)
    return judge_and_store(
        prompts,
        judge,
        picks_table,
        out,
        model,
        prompt_v,
        wave_size,
        must_answer=not is_replay,
    )


def run_model_judge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    model: str = DEFAULT_MODEL,
    prompt_v: str = DEFAULT_PROMPT_VERSION,
    text_chars: int = TEXT_CHARS,
    template: str | None = None,
    judge: Judge | LiveJudge | None = None,
    wave_size: int | None = None,
) -> DataFrame:
    """Judge every pool in ``judge_pools``, overwrite the run in ``judge_picks`` and return its picks.

    With a ``judge``, calls are appended to ``judge_replies``. An unanswered claim raises ``JudgeCallFailed`` and
    leaves the stored picks unchanged. Without a judge, the run's answers are replayed from that log, nothing is
    appended to it, and a missing answer is treated as empty.
    """
    source = Folder(spark, source_dir)
    out = Folder(spark, output_dir)
    if judge is not None:
        run = judge_source_pools(
            source, out, model, prompt_v, text_chars, template, judge, wave_size
        )
        return run.picks.drop("created_at")
    prompts = judging.build_prompts(
        _read_items(spark, source_dir), template or PROMPT_TEMPLATE, text_chars
    )
    prompts = materialize(prompts.drop("item_list"))
    answers = _add_run_columns(
        judges.make_replay_judge(source.read("judge_replies"), model, prompt_v)(
            prompts
        ),
        model,
        prompt_v,
    )
    table = open_picks_table(out.built_on(source), source)
    return replace_judge_run(
        table, _extract_picks(answers, prompts), model, prompt_v
    ).drop("created_at")


def live_model_judge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    url: str,
    model: str,
    prompt_v: str = DEFAULT_PROMPT_VERSION,
    template: str | None = None,
    text_chars: int = TEXT_CHARS,
    max_attempts: int = CallLimits.max_attempts,
    max_in_flight: int = CallLimits.max_in_flight,
    calls_per_second: float | None = CallLimits.calls_per_second,
    retry_pause: float = CallLimits.retry_pause,
    wave_size: int = PROMPT_BATCH_SIZE,
    send: Callable = urlopen,
    chars_per_second: float | None = None,
) -> DataFrame:
    """Run ``run_model_judge`` against a live model served by the text-generation endpoint at ``url``.

    Prompt "v1" asks for slots; "v3" also asks for a verdict and a quote. Any other version requires a ``template``.
    Each call is persisted as it completes, so a restart repeats only the calls that were in flight.
    """
    limits = CallLimits(
        max_attempts,
        max_in_flight,
        calls_per_second,
        retry_pause,
        chars_per_second=chars_per_second,
    )
    judge = LiveJudge(make_generate_client(url, send=send), limits)
    return run_model_judge(
        spark,
        source_dir,
        output_dir,
        model,
        prompt_v,
        text_chars,
        template,
        judge,
        wave_size,
    )


def judge_runs(
    prompts: DataFrame, runs: DataFrame, judge: LiveJudge, table: Table, out: Folder
) -> DataFrame:
    """Send the prompts of multiple ``runs`` to the judge, subject to its call limits, and overwrite those runs' picks.

    Returns the logged calls, each with its ``n_picks``. Publishes ``run_report`` and reports its counts of calls,
    picks and unanswered claims per run.
    """
    prompts = _materialize_prompts(prompts)
    calls = materialize(
        CallLog(out).ask(judge, prompts.drop("shown"), must_answer=False)
    )
    pools = prompts.select("query_id", "n_rel", "pool_size", "shown").dropDuplicates(
        ["query_id"]
    )
    partitions = table.partitions_of(runs)
    table.rewrite(
        partitions,
        _extract_picks(judging.get_latest_answers(calls), pools).withColumn(
            "created_at", F.localtimestamp()
        ),
    )

    pick_counts = (
        table.read_partitions(partitions)
        .groupBy(*RUN_CLAIM_KEYS)
        .agg(F.count("*").alias("n_picks"))
    )
    n_picks = F.zeroifnull(F.when(is_answered(), F.col("n_picks"))).alias("n_picks")
    calls = calls.join(pick_counts, RUN_CLAIM_KEYS, "left").select(
        *RUN_CLAIM_KEYS, "attempt", "status", "response", n_picks
    )
    claims = calls.groupBy(*RUN_CLAIM_KEYS)
    claims = claims.agg(
        F.count("*").alias("n"),
        F.max("n_picks").alias("n_picks"),
        F.bool_or(is_answered()).alias("ok"),
    )
    count_exprs = {
        "calls": total("n"),
        "picks": total("n_picks"),
        "unanswered": F.count_if(~F.col("ok")),
    }
    report = (
        runs.join(claims, RUN_KEYS, "left")
        .groupBy(*RUN_KEYS)
        .agg(*[expr.alias(f"n_{name}") for name, expr in count_exprs.items()])
    )
    for model, prompt_v, *counts in out.publish(
        "run_report", report, RUN_KEYS, single_file=True
    ).toLocalIterator():
        report_counts(
            out.spark,
            dict(zip(count_exprs, counts)),
            f"of {model} with prompt {prompt_v}",
        )
    return calls


def judge_with_retries(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    runs: Sequence[str] = (),
    url: str | None = None,
    template: str | None = None,
    text_chars: int = TEXT_CHARS,
    max_attempts: int = 3,
    max_in_flight: int = 16,
    calls_per_second: float | None = CallLimits.calls_per_second,
    retry_pause: float = CallLimits.retry_pause,
    endpoint: Endpoint | None = None,
    chars_per_second: float | None = None,
    max_lost_in_a_row: int | None = None,
) -> DataFrame:
    """Judge every pool for each of the ``runs``, retrying failed endpoint calls, and return the call log.

    Runs are specified as MODEL@VERSION and default to those in the source's ``judge_replies``. Calls go to ``endpoint``
    if given, otherwise to ``url``; with neither, the logged outcomes are replayed without delays. A claim is retried
    until it gets an answer, parseable or not, up to ``max_attempts`` attempts per run across all restarts. An
    unanswered claim gets no picks and does not block other claims. The output's own log starts empty.

    ``max_lost_in_a_row`` acts as a circuit breaker: the job fails once that many consecutive prompts go unanswered in
    one task. The remaining prompts keep their retry budget for the next restart.
    """
    source = Folder(spark, source_dir)
    parsed_runs = [
        run.rpartition("@")[::2] if "@" in run else (run, DEFAULT_PROMPT_VERSION)
        for run in runs
    ]
    runs_df = (
        union_by_name(
            _add_run_columns(single_row_df(spark), *run) for run in parsed_runs
        )
        if parsed_runs
        else source.read("judge_replies")
    )
    runs_df = materialize(runs_df.select(*RUN_KEYS).distinct())
    if endpoint or url:
        extra_limits = {
            "chars_per_second": chars_per_second,
            "max_lost_in_a_row": max_lost_in_a_row,
        }
        limits = CallLimits(
            max_attempts, max_in_flight, calls_per_second, retry_pause, **extra_limits
        )
        judge = LiveJudge(endpoint or make_generate_client(url), limits)
        templates = {
            run.prompt_v: resolve_template(run.prompt_v, template)
            for run in runs_df.toLocalIterator()
        }
    else:
        limits = CallLimits(
            max_attempts, max_in_flight, calls_per_second=None, retry_pause=0
        )
        judge = judges.make_replay_live_judge(source.read("judge_replies"), limits)
        templates = TEMPLATES
    out = Folder(spark, output_dir).built_on(source)
    prompts = judging.build_run_prompts(
        _read_items(spark, source_dir), runs_df, templates, text_chars
    )
    return judge_runs(prompts, runs_df, judge, open_picks_table(out, source), out)
