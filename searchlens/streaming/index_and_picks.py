"""Streaming jobs that update the text index and judge picks as documents and model replies arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.text import numeric_id_sort_keys
from searchlens.operators import bm25, judging, review
from searchlens.operators.evaluation import CUTOFF
from searchlens.operators.indexing import UNSTEMMED, Analyzer
from searchlens.operators.judging import RUN_CLAIM_KEYS, RUN_KEYS
from searchlens.operators.review import REVIEW_COUNT_COLUMNS
from searchlens.plans.evaluation import store_evaluation
from searchlens.plans.judge_replies import read_pool_shapes
from searchlens.sources.schemas import STREAMED_PICKS_SCHEMA
from searchlens.sources.scratch import Workspace, materialize
from searchlens.sources.tables import Folder, partition_by_hash
from searchlens.streaming.answers import track_answer_changes
from searchlens.streaming.feeds import (
    Feed,
    read_table_stream,
    foreach_batch,
    foreach_stateful_batch,
)
from searchlens.streaming.growing_index import STREAM_NAME, IncrementalIndex
from searchlens.streaming.sinks import TableSink

# Called with a micro-batch's added picks, its retracted picks, and the batch ID.
PickChangeCallback = Callable[[DataFrame, DataFrame, int], None]


def build_index_stream(
    docs: DataFrame, out: Folder, analyzer: Analyzer = UNSTEMMED
) -> Feed:
    """Add incoming documents to the ``IncrementalIndex`` in the output folder, which ``search_index`` can read."""
    index = IncrementalIndex(out, analyzer)
    return Feed(foreach_batch(docs, out, STREAM_NAME, index.add), index.term_statistics)


def stream_index_terms(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    stem: bool = False,
) -> DataFrame:
    """Incrementally update the BM25 term statistics as ``corpus_docs`` files arrive."""
    out = Folder(spark, output_dir)
    return build_index_stream(
        read_table_stream(Folder(spark, source_dir), "corpus_docs", out),
        out,
        Analyzer(stem),
    ).catch_up()


def stream_corpus_to_evaluation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    k: int = CUTOFF,
    single_file: bool = False,
) -> DataFrame:
    """Add new ``corpus_docs`` files to a stemmed index, run retrieval for every claim, and evaluate the results.

    Writes the "bm25" ``candidates`` and the ``evaluate_retrieval`` reports. Returns one row per claim.
    """
    source = Folder(spark, source_dir)
    out, (queries, qrels) = Folder(spark, output_dir).built_on(source), source.read_all(
        "eval_queries", "qrels"
    )
    stream_index_terms(spark, source_dir, out.path, stem=True)
    ranked = materialize(
        bm25.build_bm25_ranker(IncrementalIndex.stored_in(out).read(), queries).top(k)
    )
    scores, _ = store_evaluation(
        out.write_candidates("bm25", ranked), qrels, out, k, single_file
    )
    retrieval_summary = ranked.groupBy("query_id").agg(
        F.count("*").alias("n_retrieved"),
        F.min_by("doc_id", "rank").alias("top_doc_id"),
        F.min_by("score", "rank").alias("top_score"),
    )
    claims = queries.select("query_id").join(retrieval_summary, "query_id", "left")
    claims = claims.join(
        scores.drop("n_rel_retrieved", "best_rank"), "query_id", "left"
    )
    return claims.fillna(0, ["n_retrieved", "n_rel"])


def build_judge_picks_stream(
    replies: DataFrame,
    shown_docs: DataFrame,
    requirements: DataFrame,
    out: Folder,
    on_change: PickChangeCallback | None = None,
) -> Feed:
    """Maintain picks per run and claim from the answer with the highest ``reply_id``, regardless of arrival order.

    Picks are written to the output folder's ``judge_picks`` table in the format batch jobs read. Each micro-batch
    rewrites only the affected runs.
    """
    sink = TableSink(out, "judge_picks", RUN_CLAIM_KEYS, STREAMED_PICKS_SCHEMA)
    shown_docs, requirements = materialize(shown_docs), materialize(requirements)

    def extract_picks(answers: DataFrame) -> DataFrame:
        picks = judging.judge_picks(
            judging.parse_and_repair_answers(answers, requirements),
            shown_docs,
            "reply_id",
            "withdrawn",
        )
        return picks.withColumn("created_at", F.localtimestamp())

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        with Workspace(out.spark) as workspace:
            picks = workspace.materialize(extract_picks(changes))
            is_retracted = F.col("withdrawn")
            sink.replace(picks.filter(~is_retracted), batch_id, keys=changes)
            if on_change:
                on_change(
                    picks.filter(~is_retracted), picks.filter(is_retracted), batch_id
                )

    writer = foreach_stateful_batch(
        track_answer_changes(replies), out, sink.name, process_batch
    )
    return Feed(
        writer,
        lambda: sink.read().select(
            *RUN_CLAIM_KEYS, "slot", "doc_id", "padded", "reply_id"
        ),
    )


def _read_replies_stream(source: Folder, out: Folder) -> DataFrame:
    """Stream ``judge_replies``. Missing files are safe to ignore: a running judge compacts its small files into one."""
    return read_table_stream(source, "judge_replies", out, ignoreMissingFiles=True)


def stream_judge_picks(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert picks from incoming ``judge_replies``. A newer answer replaces the picks of an older one."""
    source = Folder(spark, source_dir)
    out = Folder(spark, output_dir).built_on(source)
    return build_judge_picks_stream(
        _read_replies_stream(source, out), *read_pool_shapes(source), out
    ).catch_up()


def build_review_stream(replies: DataFrame, source: Folder, out: Folder) -> Feed:
    """Extend ``build_judge_picks_stream`` to update ``run_review``, adding new picks and subtracting retracted ones."""
    schema = ", ".join(
        [
            "model STRING, prompt_v STRING",
            *[f"{name} BIGINT" for name in REVIEW_COUNT_COLUMNS],
        ]
    )
    totals_sink = TableSink(
        out,
        "run_totals",
        RUN_KEYS,
        schema,
        partition_by_hash(*RUN_KEYS),
        stream="judge_picks",
    )
    previous_picks, qrels, queries, docs = source.read_all(
        "judge_picks", "qrels", "eval_queries", "corpus_docs"
    )

    def update_review(added: DataFrame, retracted: DataFrame, batch_id: int) -> None:
        deltas = review.review_counts_per_claim(
            added, previous_picks, qrels, queries, docs
        )
        if not retracted.isEmpty():
            retracted_counts = review.review_counts_per_claim(
                retracted, previous_picks, qrels, queries, docs
            )
            deltas = deltas.union(
                retracted_counts.withColumns(
                    {name: -F.col(name) for name in REVIEW_COUNT_COLUMNS}
                )
            )
        with Workspace(out.spark) as workspace:
            sums = [F.sum(name).alias(name) for name in REVIEW_COUNT_COLUMNS]
            totals_sink.add(
                workspace.materialize(deltas.groupBy(*RUN_KEYS).agg(*sums)), batch_id
            )
        out.write("run_review", review.run_review(totals_sink.read()))

    picks_job = build_judge_picks_stream(
        replies, *read_pool_shapes(source), out, update_review
    )
    return Feed(picks_job.writer, lambda: review.run_review(totals_sink.read()))


def stream_replies_to_review(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each judge run's agreement, misses and consistency with earlier trials as ``judge_replies`` arrive.

    Also exports all ``missed_positives`` for every run.
    """
    source = Folder(spark, source_dir)
    out = Folder(spark, output_dir).built_on(source)
    report = build_review_stream(
        _read_replies_stream(source, out), source, out
    ).catch_up()
    first_picks = review.first_pick_per_run(out.read("judge_picks"))
    missed = review.missed_positives(
        first_picks,
        *source.read_all("qrels", "eval_queries", "corpus_docs"),
        limit=None,
    )
    out.publish(
        "missed_positives", missed, [*RUN_KEYS, *numeric_id_sort_keys("query_id")]
    )
    return report
