"""End-to-end workflows.

Each stage reads only stored tables and overwrites its own outputs, so an interrupted workflow can safely be restarted
and ``stages`` can rerun any stage on its own. A workflow returns the result of the last stage that it ran.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import judges, pooling, review
from searchlens.operators.evaluation import CUTOFF
from searchlens.operators.joins import lookup_join
from searchlens.operators.judging import build_prompts
from searchlens.operators.kpis import MIN_QUERY_COUNT
from searchlens.operators.labels import PAIR_KEYS
from searchlens.operators.live_judge import LiveJudge
from searchlens.operators.sessions import GAP_MINUTES
from searchlens.plans.collection import load_eval_collection
from searchlens.plans.evaluation import read_run, store_evaluation
from searchlens.plans.judging import (
    DEFAULT_PROMPT_VERSION,
    judge_and_store,
    open_picks_table,
    resolve_template,
)
from searchlens.plans.learning import apply_reranker, train_reranker
from searchlens.plans.log_loading import ingest_query_log
from searchlens.plans.log_reports import publish_log_reports, store_sessions
from searchlens.plans.pooling import build_judge_set, store_pools
from searchlens.plans.retrieval import store_candidates
from searchlens.plans.review import publish_missed_positives
from searchlens.sources.endpoint import make_generate_client
from searchlens.sources.tables import Folder

log = logging.getLogger(__name__)

Stages = dict[str, Callable[[], DataFrame]]


def _run_stages(all_stages: Stages, selected_stages: Sequence[str]) -> DataFrame:
    unknown = [name for name in selected_stages if name not in all_stages]
    if unknown:
        raise ValueError(
            f"unknown stage {unknown[0]!r}; the stages are {', '.join(all_stages)}"
        )
    for name, stage in all_stages.items():
        if not selected_stages or name in selected_stages:
            log.info("stage %s", name)
            result = stage()
    return result


def query_log_to_reports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    limit: int | None = None,
    gap_minutes: int = GAP_MINUTES,
    min_count: int = MIN_QUERY_COUNT,
    single_file: bool = False,
    stages: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Build the daily and per-query reports from the raw log. Stages: ingest, sessions, reports."""
    output_path = Folder(spark, output_dir).path
    all_stages = {
        "ingest": lambda: ingest_query_log(
            spark, source_dir, output_path, limit, file_format
        ),
        "sessions": lambda: store_sessions(
            spark, output_path, output_path, gap_minutes
        ),
        "reports": lambda: publish_log_reports(
            spark, output_path, output_path, min_count, single_file
        ),
    }
    return _run_stages(all_stages, stages)


def _build_load_and_rank_stages(
    source_dir: str, out: Folder, split: str, file_format: str, topk: int
) -> Stages:
    return {
        "load": lambda: load_eval_collection(
            out.spark, source_dir, out.path, split, file_format
        ),
        "rank": lambda: store_candidates(
            out.read_spread("docs"), out.read("queries"), out, topk
        ),
    }


def collection_to_retrieval_summary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    split: str = "test",
    file_format: str = "parquet",
    k: int = CUTOFF,
    single_file: bool = False,
    stages: Sequence[str] = (),
) -> DataFrame:
    """Compute BM25's mean recall and MRR on one split of a test collection. Stages: load, rank, evaluate."""
    out = Folder(spark, output_dir)

    def evaluate() -> DataFrame:
        return store_evaluation(
            read_run(out, "bm25"), out.read("qrels"), out, k, single_file
        )[1]

    return _run_stages(
        _build_load_and_rank_stages(source_dir, out, split, file_format, k)
        | {"evaluate": evaluate},
        stages,
    )


def collection_to_judge_outcomes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    split: str = "test",
    file_format: str = "parquet",
    pool_size: int = pooling.POOL_SIZE,
    shuffle_seed: int | None = None,
    url: str | None = None,
    model: str = "stand-in",
    prompt_v: str = DEFAULT_PROMPT_VERSION,
    template: str | None = None,
    stages: Sequence[str] = (),
) -> DataFrame:
    """Judge a test collection and compare the picks with the human labels. Stages: load, rank, pool, judge, review.

    The judge is ``model``, served by the endpoint at ``url``. Without a URL, a stub judge is used for a dry run.
    Setting ``shuffle_seed`` shuffles each pool instead of placing positives first.
    """
    out, template = Folder(spark, output_dir), resolve_template(prompt_v, template)

    def build_pools() -> DataFrame:
        queries, docs, qrels = out.read_all("queries", "docs", "qrels")
        pools = pooling.judge_set(queries, qrels, read_run(out, "bm25"), pool_size)
        if shuffle_seed is not None:
            pools = pooling.shuffle_slots(pools, shuffle_seed).select(*pools.columns)
        return store_pools(pools, queries, docs, qrels, out)

    def run_judge() -> DataFrame:
        judge = LiveJudge(make_generate_client(url)) if url else judges.stand_in_judge
        prompts = build_prompts(out.read("judge_items"), template)
        return judge_and_store(
            prompts, judge, open_picks_table(out), out, model, prompt_v
        ).picks

    def review_picks() -> DataFrame:
        picks, qrels, queries, docs = out.read_all(
            "judge_picks", "qrels", "queries", "docs"
        )
        picks = picks.filter((picks.model == model) & (picks.prompt_v == prompt_v))
        publish_missed_positives(
            review.missed_positives(
                review.first_pick_for_model(picks, model), qrels, queries, docs
            ),
            out,
        )
        return out.write(
            "judge_outcomes",
            review.slot_outcomes(out.read("judge_items"), picks, qrels),
        )

    judging_stages = {"pool": build_pools, "judge": run_judge, "review": review_picks}
    return _run_stages(
        _build_load_and_rank_stages(source_dir, out, split, file_format, pool_size)
        | judging_stages,
        stages,
    )


def reranker_to_judge_pools(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pool_size: int = pooling.POOL_SIZE,
    retriever: str = pooling.RERANKED,
    stages: Sequence[str] = (),
) -> DataFrame:
    """Build judging pools by applying a learned reranker to several retrievers' candidates. Stages: train, rank, pool.

    Each slot includes its document's ``rank`` in the candidate list used to fill the pool. If ``retriever`` is set to
    another value, such as "fused", the pool stage uses that retriever's candidates instead.
    """
    out = Folder(spark, output_dir).built_on(Folder(spark, source_dir))

    def build_pools() -> DataFrame:
        pools = build_judge_set(spark, out.path, out.path, retriever, pool_size)
        ranked_pools = lookup_join(
            pools, read_run(out, retriever).drop("source"), PAIR_KEYS
        )
        return ranked_pools.select("query_id", "slot", "doc_id", "source", "rank")

    all_stages = {
        "train": lambda: train_reranker(spark, source_dir, out.path),
        "rank": lambda: apply_reranker(
            spark, source_dir, out.path, model_dir=out.path, topk=pool_size
        ),
        "pool": build_pools,
    }
    return _run_stages(all_stages, stages)
