"""Jobs that index ``corpus_docs`` and rank its documents with BM25 for the claims in ``eval_queries``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.operators import bm25, evaluation, indexing
from searchlens.operators.bm25 import K1, B
from searchlens.operators.indexing import (
    DOCUMENT_FIELDS,
    UNSTEMMED,
    Analyzer,
    TextIndex,
)
from searchlens.sources.formats import empty_df, single_row_df
from searchlens.sources.scratch import Workspace, materialize
from searchlens.sources.tables import Folder
from searchlens.streaming.growing_index import IncrementalIndex


def _read_docs_and_queries(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    source = Folder(spark, source_dir)
    return source.read_spread("corpus_docs"), source.read("eval_queries")


def _build_index_for_claims(
    spark: SparkSession, source_dir: str, stem: bool
) -> tuple[TextIndex, DataFrame]:
    """Build a temporary index restricted to the claims' terms, and return it with the claims."""
    docs, queries = _read_docs_and_queries(spark, source_dir)
    return indexing.build_text_index(docs, Analyzer(stem), only_for=queries), queries


def _with_analyzer_settings(stats: DataFrame, analyzer: Analyzer) -> DataFrame:
    stop_words = F.lit(list(analyzer.stop_words)).cast("array<string>")
    settings = {
        "stem": F.lit(analyzer.stem),
        "stop_words": stop_words,
        "pattern": F.lit(analyzer.pattern),
    }
    return stats.withColumns(settings)


def save_index(
    docs: DataFrame, out: Folder, analyzer: Analyzer = Analyzer()
) -> TextIndex:
    """Index the documents and overwrite the four ``index_*`` tables.

    The stats table records the analyzer settings. It is truncated first and written last, so a partially built index
    is never used.
    """
    if out.table("index_stats").location.is_complete():
        out.write("index_stats", empty_df(out.spark, "n_docs BIGINT"))

    def write_index_table(name: str, df: DataFrame) -> DataFrame:
        return out.write(
            f"index_{name}",
            _with_analyzer_settings(df, analyzer) if name == "stats" else df,
        )

    with Workspace(out.spark) as workspace:
        tokenized = workspace.materialize(indexing.with_tokens(docs, analyzer))
        postings = write_index_table(
            "postings",
            indexing.build_sorted_postings(
                tokenized, analyzer.stem, workspace.materialize
            ),
        )
        return indexing.build_index_from_postings(
            postings, tokenized, analyzer, write_index_table
        )


def load_index(folder: Folder) -> TextIndex:
    """Load the index written by ``save_index``, falling back to a streaming incremental index in the same folder."""
    if not folder.table("index_stats").location.exists() and (
        incremental_index := IncrementalIndex.stored_in(folder)
    ):
        return incremental_index.read()
    stats = folder.read("index_stats")
    settings = stats.first()
    if settings is None:
        raise ValueError(
            f"the index in {folder.path} is only partly built; build it again"
        )
    analyzer = Analyzer(settings.stem, tuple(settings.stop_words), settings.pattern)
    return TextIndex(
        analyzer,
        *folder.read_all("index_postings", "index_terms", "index_lengths"),
        stats,
    )


def analyze_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the token counts of every document and claim, before stemming."""
    docs, queries = _read_docs_and_queries(spark, source_dir)
    doc_tokens = indexing.analyze_text(docs, "doc_id", DOCUMENT_FIELDS).select(
        F.lit("doc"), "*"
    )
    claim_tokens = indexing.analyze_text(queries, "query_id", ["text"]).select(
        F.lit("claim"), "*"
    )
    return doc_tokens.union(claim_tokens).toDF("kind", "item_id", "token", "n")


def stem_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every corpus and claim token with its stem, its frequency and the number of forms sharing that stem."""
    docs, queries = _read_docs_and_queries(spark, source_dir)
    doc_tokens = docs.select(F.explode(UNSTEMMED.tokens(*DOCUMENT_FIELDS)))
    tokens = doc_tokens.union(queries.select(F.explode(UNSTEMMED.tokens("text"))))
    vocabulary = indexing.build_stem_vocabulary(tokens.toDF("token"))
    return vocabulary.withColumn(
        "n_forms", F.count("*").over(Window.partitionBy("term"))
    )


def build_text_index(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    stem: bool = True,
) -> DataFrame:
    """Build and store a reusable inverted index over titles and texts, and return it as one row per posting."""
    docs = Folder(spark, source_dir).read_spread("corpus_docs")
    return indexing.flatten_index(
        save_index(docs, Folder(spark, output_dir), Analyzer(stem))
    )


def search_index(
    spark: SparkSession, source_dir: str, index_dir: str, topk: int = 10
) -> DataFrame:
    """Return each claim's top-k documents and scores from an index written by ``build_text_index`` or a stream."""
    queries = Folder(spark, source_dir).read("eval_queries")
    return bm25.build_bm25_ranker(load_index(Folder(spark, index_dir)), queries).top(
        topk
    )


def bm25_scores(
    spark: SparkSession,
    source_dir: str,
    stem: bool = False,
    k1: float = K1,
    b: float = B,
) -> DataFrame:
    """Score every claim against every document that shares a term with it."""
    return bm25.bm25_scores(*_build_index_for_claims(spark, source_dir, stem), k1, b)


def bm25_candidates(
    spark: SparkSession, source_dir: str, stem: bool = False, topk: int = 10
) -> DataFrame:
    """Return each claim's top-k documents as a candidate list, without storing an index."""
    return bm25.retrieve(*_build_index_for_claims(spark, source_dir, stem), topk)


def bm25_top_scores(
    spark: SparkSession, source_dir: str, stem: bool = False, topk: int = 10
) -> DataFrame:
    """Return each claim's top-k documents and scores, without scoring every document that shares only common terms."""
    ranker = bm25.build_bm25_ranker(*_build_index_for_claims(spark, source_dir, stem))
    return ranker.top(topk).select("query_id", "doc_id", "rank", "score")


def store_candidates(
    docs: DataFrame, queries: DataFrame, out: Folder, topk: int
) -> DataFrame:
    return out.write_candidates(
        "bm25", bm25.retrieve(save_index(docs, out), queries, topk)
    )


def build_bm25_candidates(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, topk: int = 10
) -> DataFrame:
    """Rebuild the stemmed index and store each claim's top-k documents as the "bm25" ``candidates``."""
    out = Folder(spark, output_dir).built_on(Folder(spark, source_dir))
    return store_candidates(*_read_docs_and_queries(spark, source_dir), out, topk)


def pseudo_relevance_feedback(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    topk: int = 10,
    n_terms: int = 10,
    feedback_weight: float = 0.5,
    index_dir: str | None = None,
) -> DataFrame:
    """Expand each claim with key terms from its top results to retrieve documents with little term overlap.

    The results are stored as the "feedback" ``candidates``. The corpus is reindexed unless ``index_dir`` is given.
    """
    docs, queries = _read_docs_and_queries(spark, source_dir)
    index = (
        load_index(Folder(spark, index_dir))
        if index_dir
        else indexing.build_text_index(docs)
    )
    candidates = materialize(
        bm25.retrieve_with_feedback(index, queries, topk, n_terms, feedback_weight)
    )
    Folder(spark, output_dir).built_on(Folder(spark, source_dir)).write_candidates(
        "feedback", candidates
    )
    return candidates


def bm25_parameter_sweep(
    spark: SparkSession,
    source_dir: str,
    k1_values: Sequence[float] = (0.9, 1.2),
    b_values: Sequence[float] = (0.4, 0.75),
    k: int = evaluation.CUTOFF,
) -> DataFrame:
    """Compare BM25 settings, with and without stemming, by their mean recall and reciprocal rank on each split."""
    docs, queries = _read_docs_and_queries(spark, source_dir)
    tokenized = indexing.tokenize_corpus(docs, UNSTEMMED)
    param_grid = sorted(set(product(k1_values, b_values)))

    def retrieve_candidates(stem: bool) -> DataFrame:
        index = indexing.index_tokenized(tokenized, Analyzer(stem), only_for=queries)
        return bm25.retrieve_with_settings(index, queries, param_grid, k).withColumn(
            "stemmed", F.lit(stem)
        )

    candidates = retrieve_candidates(stem=True).union(retrieve_candidates(stem=False))
    stemmed = F.explode(F.lit([True, False])).alias("stemmed")
    systems = single_row_df(spark).select(
        stemmed, F.inline(bm25.settings_array(param_grid))
    )
    summary = evaluation.summarize_systems(
        candidates, Folder(spark, source_dir).read("qrels"), [k], systems, per=["split"]
    )
    column_renames = {name: f"{name}_at_{k}" for name in ("avg_recall", "avg_mrr")}
    return summary.drop("k", "hit_rate").withColumnsRenamed(column_renames)


def positive_rank_diagnosis(
    spark: SparkSession, source_dir: str, topk: int = 10
) -> DataFrame:
    """Diagnose BM25 misses: report each human positive's rank in its claim's full ranking, or why it is absent."""
    qrels = Folder(spark, source_dir).read("qrels")
    return bm25.diagnose_positive_ranks(
        *_build_index_for_claims(spark, source_dir, stem=True), qrels, topk
    )
