"""Send prompts to a judge and log the calls in ``judge_replies``, which is also a run's only persistent state.

Model calls are side effects that Spark would re-execute on every action, so they are made once and written to the log.
All downstream steps read the results from there.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.operators.judges import Judge
from searchlens.operators.judging import RUN_CLAIM_KEYS, is_answered
from searchlens.operators.live_judge import LiveJudge
from searchlens.operators.windows import add_global_row_number
from searchlens.sources.counts import write_with_counts
from searchlens.sources.files import Location, TemporaryFolder
from searchlens.sources.formats import check_layout, empty_df, write_table
from searchlens.sources.schemas import LOGGED_CALLS_SCHEMA
from searchlens.sources.scratch import Workspace
from searchlens.sources.tables import Folder

PROMPT_BATCH_SIZE = 10_000

# The key includes the digest so that a logged answer is only reused for an identical prompt.
_PROMPT_KEY = [*RUN_CLAIM_KEYS, "prompt_digest"]


class JudgeCallFailed(RuntimeError):
    """A model call failed. Answers received so far are saved, and a rerun sends only the remaining prompts."""


def _split_into_batches(
    prompts: DataFrame, batch_size: int, location: Location
) -> Iterator[tuple[DataFrame, int]]:
    """Yield consecutive prompt batches with their row counts. Reading a batch lists only its own partition."""
    batched = prompts.withColumn("wave", F.floor((F.col("turn") - 1) / batch_size))
    n_prompts = write_with_counts(
        batched, lambda df: write_table(df, str(location), partition_by=["wave"])
    )["rows"]
    for batch_id in range(math.ceil(n_prompts / batch_size)):
        batch = location.spark.read.schema(prompts.schema).parquet(
            str(location / f"wave={batch_id}")
        )
        yield batch, min(batch_size, n_prompts - batch_id * batch_size)


class CallLog:
    """A folder's ``judge_replies`` table, partitioned by prompt batch (``wave``). Seeded from ``history`` on first use.

    While a live batch runs, its calls are written to small checkpoint files in the log, which the reply audits can read
    immediately and which survive an interrupted job. A finished batch is written in full, and its checkpoint files are
    then deleted. Between those two steps its calls are stored twice; as elsewhere in the log, rows that share a
    ``reply_id`` are duplicates.
    """

    def __init__(self, folder: Folder, history: DataFrame | None = None):
        self._table = folder.table("judge_replies", LOGGED_CALLS_SCHEMA)
        self._spark, self._location = folder.spark, self._table.location
        check_layout(self._location, ["wave"])
        if not (history_dir := self._location / "wave=earlier").is_complete():
            write_table(
                (
                    empty_df(self._spark, LOGGED_CALLS_SCHEMA)
                    if history is None
                    else history
                ),
                str(history_dir),
            )

    def last_id(self) -> int:
        return self._table.read().agg(F.zeroifnull(F.max("reply_id"))).first()[0]

    def calls_for(self, prompts: DataFrame, after_id: int | None = None) -> DataFrame:
        """Return the deduplicated logged calls for these prompts, optionally only those after reply ``after_id``."""
        calls = self._table.read().filter(
            F.lit(True) if after_id is None else F.col("reply_id") > after_id
        )
        return calls.join(prompts, _PROMPT_KEY, "left_semi").dropDuplicates(
            ["reply_id"]
        )

    def ask(
        self,
        judge: Judge | LiveJudge,
        prompts: DataFrame,
        must_answer: bool,
        after_id: int | None = None,
        wave_size: int | None = None,
    ) -> DataFrame:
        """Send the judge the materialized prompts with no answer in ``calls_for``, and return the calls for all prompts.

        With ``must_answer``, a prompt that exhausts its attempts raises ``JudgeCallFailed``, and its retry budget is
        reset on restart. Otherwise the prompt is skipped, and attempts accumulate across restarts. A live judge gets
        batches of ``wave_size`` prompts, which limits the number of checkpoint files; other judges get all prompts in
        a single batch by default.
        """
        is_live = isinstance(judge, LiveJudge)
        max_attempts = judge.limits.max_attempts if is_live else 1
        attempts = self.calls_for(prompts, after_id).groupBy(*_PROMPT_KEY)
        attempts = attempts.agg(
            F.max("attempt").alias("n_tried"),
            F.bool_or(is_answered()).alias("answered"),
        )
        pending = prompts.join(attempts, _PROMPT_KEY, "left").fillna(
            {"n_tried": 0, "answered": False}
        )
        pending = pending.withColumn(
            "n_allowed", max_attempts - (F.lit(0) if must_answer else F.col("n_tried"))
        )
        pending = pending.filter(~F.col("answered") & (F.col("n_allowed") > 0))
        if is_live and judge.add_context:
            pending = judge.add_context(pending)

        with Workspace(self._spark) as workspace:
            numbered = add_global_row_number(
                pending,
                ["query_id", "model", "prompt_v"],
                "turn",
                workspace.materialize,
            )
            numbered = numbered.withColumn(
                "first_reply_id",
                self.last_id() + 1 + (F.col("turn") - 1) * max_attempts,
            )
            for batch, n_prompts in _split_into_batches(
                numbered,
                wave_size or (PROMPT_BATCH_SIZE if is_live else 2**62),
                workspace.new_place(),
            ):
                self._record(judge, batch, n_prompts if must_answer else 0)
        return self.calls_for(prompts, after_id)

    def _record(
        self, judge: Judge | LiveJudge, batch: DataFrame, n_required_answers: int
    ) -> None:
        """Execute and log the calls for one batch, without listing or reading any other batch's partition."""
        checkpoint_dir = None
        path = str(self._location / f"wave=done-{uuid.uuid4().hex}")
        if isinstance(judge, LiveJudge):
            checkpoint_dir = TemporaryFolder(
                self._location, "wave=open", outlasts_a_stop=True
            )
            calls = judge.calls(
                batch,
                checkpoint_dir.qualified(),
                stop_at_failure=n_required_answers > 0,
            )
        else:
            metadata_cols = F.col("first_reply_id").alias("reply_id"), (
                F.col("n_tried") + 1
            ).alias("attempt")
            calls = judge(batch).join(
                batch.select(*_PROMPT_KEY, *metadata_cols), "query_id"
            )
            calls = calls.withColumn("received_at", F.localtimestamp()).to(
                self._table.schema
            )
        n_answers = write_with_counts(
            calls, lambda df: write_table(df, path), answers=is_answered()
        )["answers"]
        if checkpoint_dir:
            checkpoint_dir.discard()
        if n_answers < n_required_answers:
            claims = (
                self._spark.read.schema(LOGGED_CALLS_SCHEMA)
                .parquet(path)
                .groupBy("query_id")
            )
            claims = claims.agg(
                F.max_by("response", "attempt").alias("error"),
                F.bool_or(is_answered()).alias("ok"),
            )
            failed = claims.filter(~F.col("ok")).first()
            raise JudgeCallFailed(
                f"claim {failed.query_id}: {failed.error}"
                if failed
                else "the judge skipped prompts"
            )
        if checkpoint_dir and (max_failures := judge.limits.max_lost_in_a_row):
            if not batch.join(
                self._spark.read.schema(LOGGED_CALLS_SCHEMA).parquet(path),
                RUN_CLAIM_KEYS,
                "left_anti",
            ).isEmpty():
                raise JudgeCallFailed(
                    f"the endpoint seems to be down: {max_failures} prompts in a row got no answer"
                )
