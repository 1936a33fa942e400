"""Jobs that build, shuffle and deepen document pools for relevance judging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators import judging, pooling
from searchlens.operators.pooling import DEEP_POOL_SIZE, POOL_SIZE
from searchlens.plans.evaluation import DEFAULT_RETRIEVER, read_run
from searchlens.sources.schemas import DEEPENED_POOLS_SCHEMA
from searchlens.sources.tables import Folder


def _read_pool_inputs(
    spark: SparkSession, source_dir: str, retriever: str
) -> list[DataFrame]:
    source = Folder(spark, source_dir)
    return [*source.read_all("eval_queries", "qrels"), read_run(source, retriever)]


def fuse_candidate_runs(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    topk: int = POOL_SIZE,
) -> DataFrame:
    """Combine all retriever runs with reciprocal rank fusion and write them to ``candidates`` with source "fused".

    Fusion uses no relevance labels and avoids biasing the pools towards any one retriever.
    """
    source = Folder(spark, source_dir)
    fused = pooling.fuse_runs(
        source.read_candidates(without_stored=pooling.COMBINED_SOURCES), topk
    )
    return (
        Folder(spark, output_dir)
        .built_on(source)
        .write_candidates(pooling.FUSED, fused)
    )


def positive_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign human-labelled positives to the first slots of each pool."""
    return pooling.assign_positive_slots(Folder(spark, source_dir).read("qrels"))


def pool_fill(
    spark: SparkSession,
    source_dir: str,
    retriever: str = DEFAULT_RETRIEVER,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Select the retriever's top candidates for each pool's remaining slots, excluding known positives."""
    return pooling.select_pool_candidates(
        *_read_pool_inputs(spark, source_dir, retriever), pool_size
    )


def judge_set(
    spark: SparkSession,
    source_dir: str,
    retriever: str = DEFAULT_RETRIEVER,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Build each claim's pool of human-labelled positives and top candidates, without writing it."""
    return pooling.judge_set(
        *_read_pool_inputs(spark, source_dir, retriever), pool_size
    )


def shuffled_judge_set(
    spark: SparkSession,
    source_dir: str,
    retriever: str = DEFAULT_RETRIEVER,
    pool_size: int = POOL_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return the pools with slots in seeded random order, so that position does not leak the human label."""
    return pooling.shuffle_slots(
        judge_set(spark, source_dir, retriever, pool_size), seed
    )


def _build_items_with_clipped_text(
    pools: DataFrame, queries: DataFrame, docs: DataFrame, qrels: DataFrame
) -> DataFrame:
    return pooling.build_judge_items(pools, queries, docs, qrels).withColumn(
        "clipped_text", judging.truncated_text()
    )


def judge_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each ``judge_pools`` slot with its claim, positive count, title, text and truncated text for judging."""
    return _build_items_with_clipped_text(
        *Folder(spark, source_dir).read_all(
            "judge_pools", "eval_queries", "corpus_docs", "qrels"
        )
    )


def store_pools(
    pools: DataFrame, queries: DataFrame, docs: DataFrame, qrels: DataFrame, out: Folder
) -> DataFrame:
    """Overwrite ``judge_set`` and ``judge_items``, and return the stored pools."""
    stored_pools = out.write("judge_set", pools, claims=pools.slot == 1)
    out.write(
        "judge_items",
        _build_items_with_clipped_text(stored_pools, queries, docs, qrels),
    )
    return stored_pools


def build_judge_set(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    retriever: str = DEFAULT_RETRIEVER,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Build and write each claim's pool and the ``judge_items`` table, and return the pools."""
    source = Folder(spark, source_dir)
    collection = source.read_all("eval_queries", "corpus_docs", "qrels")
    out = Folder(spark, output_dir)
    return store_pools(
        judge_set(spark, source_dir, retriever, pool_size),
        *collection,
        out.built_on(source),
    )


def deepen_judge_pools(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pool_size: int = DEEP_POOL_SIZE,
) -> DataFrame:
    """Append missing positives and hard candidates from all retrievers to ``judge_pools``, and return the pools.

    Existing slot numbers are preserved, so earlier judge selections stay valid. The job is idempotent.
    """
    source = Folder(spark, source_dir)
    table = Folder(spark, output_dir).working_copy(
        "judge_pools", source, DEEPENED_POOLS_SCHEMA
    )
    additions = pooling.select_pool_additions(
        table.read(), *source.read_all("qrels", "candidate_runs"), pool_size
    )
    table.append_whole(additions.withColumn("added", F.lit(True)))
    return table.read().fillna(False, ["added"])
