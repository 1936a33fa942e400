"""Label adjudication: apply a reviewer's decisions on the ``disagreement_queue`` to correct the relevance labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.text import numeric_id_sort_keys
from searchlens.operators import adjudication
from searchlens.operators.judging import RUN_KEYS
from searchlens.operators.labels import PAIR_KEYS
from searchlens.plans.review import read_disputes
from searchlens.sources.counts import report_counts
from searchlens.sources.formats import read_source
from searchlens.sources.schemas import REVIEWED_QRELS_SCHEMA, SCHEMAS
from searchlens.sources.scratch import Workspace
from searchlens.sources.tables import Folder


def apply_decisions(
    qrels: DataFrame,
    queue: DataFrame,
    decisions: DataFrame,
    queries: DataFrame,
    out: Folder,
) -> DataFrame:
    """Overwrite the output ``qrels`` with the corrected labels and return them. Also publishes ``undecided_disputes``."""
    with Workspace(out.spark) as workspace:
        label_actions = workspace.materialize(
            adjudication.derive_label_actions(
                queue, adjudication.resolve_decisions(decisions)
            )
        )
        count_conditions = {
            action: F.col("action") == action
            for action in ("confirmed", "withdrawn", "added", "rejected")
        }
        corrected_qrels = out.write(
            "qrels",
            adjudication.apply_label_corrections(qrels, label_actions, queries),
            **count_conditions,
        )
        undecided = queue.join(label_actions, PAIR_KEYS, "left_anti")
        out.publish(
            "undecided_disputes",
            undecided,
            [*RUN_KEYS, *numeric_id_sort_keys("query_id"), "slot"],
        )
    return corrected_qrels


def adjudicate_disagreements(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    decisions: str,
    model: str | None = None,
    prompt_v: str | None = None,
    queue_dir: str | None = None,
) -> DataFrame:
    """Apply a reviewer's ``decisions`` on disputed documents to a copy of ``qrels`` and return the full table.

    ``decisions`` is a CSV file with a header and the columns query_id, doc_id and decision ("relevant", "irrelevant" or
    empty), so the exported queue with an added decision column is valid input. Disputes are read from the
    ``disagreement_queue`` in ``queue_dir`` if given, otherwise from the current source, and can be filtered by model or
    prompt version. The output can be used as the source for pooling and evaluation. Also publishes
    ``undecided_disputes`` and each run's ``agreement_change``. All outputs are overwritten, so the job is safe to rerun
    after an interruption.
    """
    source = Folder(spark, source_dir)
    queue = (
        Folder(spark, queue_dir).read("disagreement_queue")
        if queue_dir
        else read_disputes(spark, source_dir)
    )
    for column, filter_value in zip(RUN_KEYS, (model, prompt_v)):
        queue = (
            queue
            if filter_value is None
            else queue.filter(F.col(column) == filter_value)
        )
    out = Folder(spark, output_dir).built_on(source)
    qrels = source.read("qrels", REVIEWED_QRELS_SCHEMA)
    decisions_df = read_source(spark, decisions, SCHEMAS["decisions"], "csv")
    corrected_qrels = apply_decisions(
        qrels, queue, decisions_df, source.read("eval_queries"), out
    )

    agreement_df = adjudication.agreement_change(
        source.read("judge_picks"), qrels, corrected_qrels
    )
    for run in out.publish(
        "agreement_change", agreement_df, RUN_KEYS, single_file=True
    ).toLocalIterator():
        counts = {
            "picks": run.n_picks,
            "agreed before": run.n_agreed_before,
            "agreed after": run.n_agreed_after,
        }
        report_counts(spark, counts, f"for {run.model} with prompt {run.prompt_v}")
    return corrected_qrels
