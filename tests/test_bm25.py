import random
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from searchlens.operators import bm25, indexing, joins, ranking, skew
from searchlens.operators.indexing import UNSTEMMED, Analyzer
from searchlens.operators.ranking import (
    MaxScoreRanker,
    Ranker,
    SharedTermsRanker,
    RankerConfig,
)
from searchlens.plans import evaluation, retrieval, workflows
from searchlens.sources.tables import Folder
from tests import brute_force
from tests.support import (
    Stop,
    assert_same_rows,
    get_executed_plan,
    make_df,
    collect_rows,
    setting,
    stopping,
    read_table_rows,
    write_tables,
)

# Strategy name -> (config, expected ranker class, expected class of its `of_leaders` ranker).
RANKING_STRATEGIES = {
    "all pairs": (RankerConfig(max_common_ratio=1e9), Ranker, None),
    "all pairs, sharded": (
        RankerConfig(common_above_docs=9, max_common_ratio=1e9, max_broadcast_bytes=0),
        Ranker,
        None,
    ),
    "shared": (RankerConfig(common_above_docs=100), SharedTermsRanker, Ranker),
    "pruned": (RankerConfig(common_above_docs=25), SharedTermsRanker, MaxScoreRanker),
    "pruned, sharded": (
        RankerConfig(common_above_docs=2, max_broadcast_bytes=0),
        SharedTermsRanker,
        MaxScoreRanker,
    ),
}


@pytest.fixture(scope="module")
def zipf(spark):
    """Build an indexed corpus and queries with Zipf-distributed terms. A third of the documents are identical."""
    rng = random.Random(0)
    words = ["".join(letters) for letters in product("bcdfg", "uvw", "klmn")]

    def generate_text(n_words):
        return " ".join(
            rng.choices(
                words, [1 / rank for rank in range(1, len(words) + 1)], k=n_words
            )
        )

    docs = [(str(n), None, generate_text(rng.randint(0, 12))) for n in range(160)]
    docs += [(f"{n}-copy", words[0], f"{words[1]} {words[5]}") for n in range(80)]
    queries = [(f"q{n}", generate_text(rng.randint(1, 5))) for n in range(80)] + [
        ("none", "zzz"),
        ("null", None),
    ]
    index = indexing.build_text_index(make_df(spark, "docs", docs), UNSTEMMED)
    return docs, queries, index, make_df(spark, "queries", queries)


def test_scores_match_hand_computed_values(spark):
    docs = [
        ("1", "Red fox", "fox den"),
        ("2", None, "red hen"),
        ("3", "Red", "hen"),
        ("4", "Café", "the menu"),
    ]
    queries = [
        ("a", "fox fox"),
        ("b", "red hen"),
        ("c", "cafe"),
        ("d", "the"),
        ("e", "zebra"),
    ]
    index = indexing.build_text_index(
        make_df(spark, "docs", docs), Analyzer(stem=False, stop_words=("the",))
    )
    ranked_df = bm25.build_bm25_ranker(index, make_df(spark, "queries", queries)).top(
        10
    )
    expected = [
        ("a", "1", 1, 0.615151),
        ("b", "2", 1, 0.49656),
        ("b", "3", 2, 0.49656),
        ("b", "1", 3, 0.124374),
    ]
    assert_same_rows(
        ranked_df.selectExpr("query_id", "doc_id", "rank", "round(score, 6)"),
        [*expected, ("c", "4", 1, 0.569472)],
    )


@pytest.mark.parametrize("way", RANKING_STRATEGIES)
def test_top_k_and_ranks_match_brute_force_for_each_strategy(spark, zipf, way):
    docs, queries, index, queries_df = zipf
    config, ranker_cls, leader_ranker_cls = RANKING_STRATEGIES[way]
    ranker = bm25.build_bm25_ranker(index, queries_df, tuning=config)
    assert type(ranker) is ranker_cls and (
        leader_ranker_cls is None or type(ranker.of_leaders) is leader_ranker_cls
    )

    rankings = brute_force.bm25_rankings(docs, queries, stemmed=False)
    assert_same_rows(
        ranker.top(10).select("query_id", "doc_id", "rank", "score"),
        brute_force.get_top_k_rows(rankings),
    )

    pairs = [(query[0], doc[0]) for query in queries for doc in docs[::17]]
    ranks = {
        (query_id, doc_id): rank
        for query_id, doc_id, rank, _ in brute_force.get_top_k_rows(rankings, len(docs))
    }
    pair_ranks_df = ranker.standings(
        make_df(spark, "query_id STRING, doc_id STRING", pairs)
    )
    assert_same_rows(
        pair_ranks_df,
        [(*pair, ranks.get(pair), len(rankings[pair[0]])) for pair in pairs],
    )


@pytest.mark.parametrize("way", ["shared", "pruned"])
def test_batched_parameter_sets_are_ranked_independently(zipf, way):
    docs, queries, index, queries_df = zipf
    param_sets = [(0.5, 0.0), (2.0, 1.0)]
    expected = [
        (k1, b, *row[:3])
        for k1, b in param_sets
        for row in brute_force.get_top_k_rows(
            brute_force.bm25_rankings(docs, queries, False, k1, b), 3
        )
    ]
    assert_same_rows(
        bm25.retrieve_with_settings(
            index, queries_df, param_sets, 3, RANKING_STRATEGIES[way][0]
        ),
        expected,
    )


def test_stored_index_counts_empty_documents_and_overwrites_previous_index(
    spark, awkward, awkward_dir, tmp_path, out
):
    retrieval.build_text_index(
        spark, write_tables(tmp_path, corpus_docs=[("old", "stale", "words")]), out
    )
    term_counts = {
        doc_id: Counter(brute_force.tokens(*fields, stemmed=True))
        for doc_id, *fields in awkward["corpus_docs"]
    }
    doc_freqs = Counter(term for counts in term_counts.values() for term in counts)
    corpus_stats = len(term_counts), sum(
        counts.total() for counts in term_counts.values()
    ) / len(term_counts)
    expected = [
        (term, doc_id, tf, doc_freqs[term], counts.total(), *corpus_stats)
        for doc_id, counts in term_counts.items()
        for term, tf in counts.items()
    ]
    assert_same_rows(retrieval.build_text_index(spark, awkward_dir, out), expected)

    result_df = retrieval.search_index(spark, awkward_dir, index_dir=out).select(
        "query_id", "doc_id", "rank", "score"
    )
    assert_same_rows(
        result_df,
        brute_force.get_top_k_rows(
            brute_force.bm25_rankings(awkward["corpus_docs"], awkward["eval_queries"])
        ),
    )


def test_search_rejects_partially_rebuilt_index(spark, awkward_dir, out, monkeypatch):
    retrieval.build_text_index(spark, awkward_dir, out, stem=False)
    with stopping(
        monkeypatch, Folder, "write", lambda folder, name, df: name == "index_terms"
    ), pytest.raises(Stop):
        retrieval.build_text_index(spark, awkward_dir, out, stem=True)
    with pytest.raises(ValueError, match="partly built"):
        retrieval.search_index(spark, awkward_dir, index_dir=out)


def test_candidates_match_brute_force_on_sample_data(spark, sample_dir, out):
    rankings = brute_force.bm25_rankings(
        read_table_rows(sample_dir, "corpus_docs"),
        read_table_rows(sample_dir, "eval_queries"),
    )
    expected = [(*row[:3], "bm25") for row in brute_force.get_top_k_rows(rankings)]
    assert_same_rows(retrieval.build_bm25_candidates(spark, sample_dir, out), expected)
    assert_same_rows(read_table_rows(out, "candidates"), expected)


def test_parameter_sweep_evaluates_each_combination_per_split(
    spark, awkward, awkward_dir
):
    expected = []
    for params in product((True, False), (0.9, 1.2), (0.4, 0.75)):
        rankings = brute_force.bm25_rankings(
            awkward["corpus_docs"], awkward["eval_queries"], *params
        )
        for split in {row[4] for row in awkward["qrels"] if row[2] > 0}:
            recall, mrr, n_queries = brute_force.mean_recall_and_rr(
                rankings, [row for row in awkward["qrels"] if row[4] == split]
            )
            expected.append((*params, split, n_queries, recall, mrr))
    assert_same_rows(retrieval.bm25_parameter_sweep(spark, awkward_dir), expected)


def test_diagnosis_reports_rank_or_miss_reason_for_each_positive(
    spark, awkward, awkward_dir, either_path
):
    rankings = brute_force.bm25_rankings(
        awkward["corpus_docs"], awkward["eval_queries"]
    )
    doc_ids = {row[0] for row in awkward["corpus_docs"]}
    diagnoses = collect_rows(retrieval.positive_rank_diagnosis(spark, awkward_dir))
    assert sorted(row[:2] for row in diagnoses) == sorted(
        {row[:2] for row in awkward["qrels"] if row[2] > 0}
    )
    for query_id, doc_id, full_rank, n_matching, reason in diagnoses:
        ranked_ids = [hit[0] for hit in rankings.get(query_id, [])]
        assert (full_rank, n_matching) == (
            ranked_ids.index(doc_id) + 1 if doc_id in ranked_ids else None,
            len(ranked_ids),
        )
        reason_conditions = {
            "unknown_claim": query_id not in rankings,
            "unknown_doc": doc_id not in doc_ids,
            "no_shared_term": doc_id not in ranked_ids,
            "ranked_low": doc_id not in ranked_ids[:10],
            "retrieved": True,
        }
        assert reason == next(
            name for name, is_met in reason_conditions.items() if is_met
        )


@pytest.mark.parametrize("vocabulary_fits", [True, False])
def test_stemming_aggregates_tokens_before_shuffle(
    spark, awkward, hot_groups, monkeypatch, vocabulary_fits
):
    if not vocabulary_fits:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(indexing, "_MAX_SHARED_STEMS", 20)
    tokenized = indexing.tokenize_corpus(
        make_df(spark, "docs", awkward["corpus_docs"]), Analyzer()
    )
    postings_df = indexing.build_postings(tokenized, stem=True)
    term_counts = {
        doc_id: Counter(brute_force.tokens(*fields, stemmed=True))
        for doc_id, *fields in awkward["corpus_docs"]
    }
    expected = [
        (term, doc_id, tf, counts.total())
        for doc_id, counts in term_counts.items()
        for term, tf in counts.items()
    ]
    assert_same_rows(postings_df, expected)
    [before_shuffle] = get_executed_plan(postings_df).split(
        "Exchange hashpartitioning(term"
    )[1:]
    assert (
        "partial_count" in before_shuffle and "hashpartitioning" not in before_shuffle
    )
    filter_terms_df = make_df(spark, "term STRING", [("grow",), ("grow",)])
    assert_same_rows(
        indexing.build_postings(tokenized, True, filter_terms_df),
        [row for row in expected if row[0] == "grow"],
    )


@pytest.mark.parametrize("stem", [True, False])
def test_sorts_postings_by_term_with_single_shuffle(spark, awkward, hot_groups, stem):
    tokenized = indexing.tokenize_corpus(
        make_df(spark, "docs", awkward["corpus_docs"]), Analyzer(stem)
    )
    postings_df = indexing.build_sorted_postings(tokenized, stem)
    term_counts = {
        doc_id: Counter(brute_force.tokens(*fields, stemmed=stem))
        for doc_id, *fields in awkward["corpus_docs"]
    }
    expected = [
        (term, doc_id, tf, counts.total())
        for doc_id, counts in term_counts.items()
        for term, tf in counts.items()
    ]
    assert collect_rows(postings_df) == sorted(expected)
    plan = get_executed_plan(postings_df)
    assert (
        plan.count("Exchange rangepartitioning") == plan.count("sort_array") == 1
        and "hashpartitioning" not in plan
    )


def test_stored_postings_are_sorted_and_search_pushes_down_term_filter(
    spark, awkward_dir, tmp_path, out, hot_groups
):
    retrieval.build_text_index(spark, awkward_dir, out)
    files = sorted(Path(out, "index_postings.parquet").glob("part-*"))
    terms = [term for file in files for term in pq.read_table(file)["term"].to_pylist()]
    assert len(files) > 1 and terms == sorted(terms)
    single_query_dir = write_tables(
        tmp_path / "claim", eval_queries=[("1", "genes", "test")]
    )
    with setting(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            retrieval.search_index(spark, single_query_dir, index_dir=out)
        )
    assert any(
        "index_postings" in line and "EqualTo(term,gene)" in line
        for line in plan.splitlines()
    )


@pytest.mark.parametrize("way", ["all pairs", "shared"])
@pytest.mark.parametrize("many_positives", [False, True])
def test_rank_lookup_avoids_materializing_all_pairs_for_any_positive_count(
    spark, zipf, monkeypatch, way, many_positives
):
    docs, queries, index, queries_df = zipf
    ranker = bm25.build_bm25_ranker(
        index, queries_df, tuning=RANKING_STRATEGIES[way][0]
    )
    rankings = brute_force.bm25_rankings(docs, queries, stemmed=False)
    ranks = {
        (query_id, doc_id): rank
        for query_id, doc_id, rank, _ in brute_force.get_top_k_rows(rankings, len(docs))
    }
    pairs = [(query_id, hits[-1][0]) for query_id, hits in rankings.items() if hits]
    if many_positives:
        pairs = [(query[0], doc[0]) for query in queries[:8] for doc in docs[::2]]
    materialized_dfs = []
    materialize = ranking.materialize
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    pair_ranks_df = ranker.standings(
        make_df(spark, "query_id STRING, doc_id STRING", pairs)
    )
    assert_same_rows(
        pair_ranks_df,
        [(*pair, ranks.get(pair), len(rankings[pair[0]])) for pair in pairs],
    )
    assert max(df.count() for df in materialized_dfs) < len(ranks) / 4


def test_ranks_many_positives_without_materializing_full_ranking(
    spark, monkeypatch, either_path
):
    # Each run of seven documents has the same score, which exercises tie-breaking by doc_id.
    doc_id_expr = "format_string('%05d', id) AS doc_id"
    weight_expr = "cast(9000 - id div 7 AS DOUBLE) AS weight"
    weights_df = spark.range(30_000).selectExpr(
        "'common' AS term", doc_id_expr, "30000 AS df", weight_expr
    )
    query_terms_df = make_df(
        spark,
        "query_id STRING, term STRING, df BIGINT, boost DOUBLE",
        [("q", "common", 30_000, 1.0)],
    )
    positions = range(19, 30_000, 20)
    materialized_dfs = []
    materialize = ranking.materialize
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    pairs_df = make_df(
        spark, "query_id STRING, doc_id STRING", [("q", f"{n:05}") for n in positions]
    )
    pair_ranks_df = Ranker(query_terms_df, weights_df, RankerConfig(), 0).standings(
        pairs_df
    )
    assert_same_rows(
        pair_ranks_df, [("q", f"{n:05}", n + 1, 30_000) for n in positions]
    )
    assert max(df.count() for df in materialized_dfs) <= len(positions) + 1


@pytest.mark.parametrize("way", ["all pairs", "pruned, sharded"])
def test_feedback_matches_brute_force_with_common_terms(zipf, way):
    docs, queries, index, queries_df = zipf
    ranked_df = bm25.retrieve_with_feedback(
        index, queries_df, tuning=RANKING_STRATEGIES[way][0]
    )
    assert_same_rows(
        ranked_df, brute_force.rank_with_feedback(docs, queries, stemmed=False)
    )


def test_feedback_results_are_stored_for_evaluation(spark, awkward, awkward_dir, out):
    expected = brute_force.rank_with_feedback(
        awkward["corpus_docs"], awkward["eval_queries"]
    )
    assert any(initial_rank is None for *_, initial_rank in expected)
    assert_same_rows(
        retrieval.pseudo_relevance_feedback(spark, awkward_dir, out), expected
    )
    stored_df = evaluation.read_run(Folder(spark, out), "feedback").select(
        "query_id", "rank", "doc_id"
    )
    assert_same_rows(stored_df, [row[:3] for row in expected])


@pytest.fixture(scope="module")
def topical(spark):
    """Build 20 topics with 12 documents and one query each. All documents contain two filler terms at varying frequencies."""
    rng = random.Random(1)
    topics = ["".join(letters) for letters in product("bcdfg", "klmn")]
    docs = [
        (
            f"{topic}{n}",
            topic,
            "filler " * rng.randint(1, 9) + "padding " * rng.randint(1, 9),
        )
        for topic in topics
        for n in range(12)
    ]
    queries = [(topic, f"{topic} filler") for topic in topics]
    index = indexing.build_text_index(make_df(spark, "docs", docs), UNSTEMMED)
    return docs, queries, index, make_df(spark, "queries", queries)


def test_feedback_prunes_common_terms_that_cannot_affect_top_k(topical, monkeypatch):
    docs, queries, index, queries_df = topical
    scanned_terms = set()
    original_match = Ranker._match

    def record_and_match(ranker, query_terms_df, *args):
        scanned_terms.update(row.term for row in query_terms_df.collect())
        return original_match(ranker, query_terms_df, *args)

    monkeypatch.setattr(Ranker, "_match", record_and_match)
    ranked_df = bm25.retrieve_with_feedback(
        index, queries_df, tuning=RankerConfig(common_above_docs=20)
    )
    assert_same_rows(
        ranked_df, brute_force.rank_with_feedback(docs, queries, stemmed=False)
    )
    assert not scanned_terms & {"filler", "padding"}


@pytest.mark.parametrize("way", ["all pairs", "all pairs, sharded"])
def test_parameter_set_weights_are_computed_after_shuffle(zipf, way):
    docs, queries, index, queries_df = zipf
    ranked_df = bm25.retrieve_with_settings(
        index, queries_df, [(0.5, 0.25)], 3, RANKING_STRATEGIES[way][0]
    )
    expected = brute_force.get_top_k_rows(
        brute_force.bm25_rankings(docs, queries, False, 0.5, 0.25), 3
    )
    assert_same_rows(ranked_df, [(0.5, 0.25, *row[:3]) for row in expected])
    after_shuffle, before_shuffle = get_executed_plan(ranked_df).split(
        "REPARTITION_BY_NUM"
    )
    assert "weight_0" in after_shuffle and "weight_0" not in before_shuffle


def max_postings_file_rows(output_dir) -> int:
    return max(
        pq.read_metadata(file).num_rows
        for file in Path(output_dir).rglob("index_postings.parquet/part-*")
    )


def test_postings_sort_respects_rows_per_task_limit(
    spark, topical, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 150)
    index_df = retrieval.build_text_index(
        spark, write_tables(tmp_path, corpus_docs=topical[0]), out
    )
    assert index_df.count() == 720 and max_postings_file_rows(out) <= 150


@pytest.fixture
def topical_dir(topical, tmp_path):
    docs, queries, *_ = topical
    qrels = [(query_id, f"{query_id}0", 1, None, "test") for query_id, _ in queries]
    eval_queries = [(*query, "test") for query in queries]
    return write_tables(
        tmp_path / "source", corpus_docs=docs, eval_queries=eval_queries, qrels=qrels
    )


def test_retrieval_baseline_limits_index_partition_size(
    spark, topical, topical_dir, out, monkeypatch
):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 150)
    expected = brute_force.mean_recall_and_rr(
        brute_force.bm25_rankings(*topical[:2]), read_table_rows(topical_dir, "qrels")
    )
    assert_same_rows(
        workflows.collection_to_retrieval_summary(spark, topical_dir, out), [expected]
    )
    assert max_postings_file_rows(out) <= 150


def test_candidates_match_brute_force_with_many_partitions(
    spark, topical, topical_dir, out, monkeypatch
):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 150)
    expected = [
        (*row[:3], "bm25")
        for row in brute_force.get_top_k_rows(brute_force.bm25_rankings(*topical[:2]))
    ]
    assert_same_rows(retrieval.build_bm25_candidates(spark, topical_dir, out), expected)
    assert max_postings_file_rows(out) <= 150


def test_label_audit_limits_index_partition_size(spark, topical_dir, out, monkeypatch):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 150)
    outcomes = Counter(
        row.outcome
        for row in workflows.collection_to_judge_outcomes(
            spark, topical_dir, out
        ).collect()
    )
    assert (
        outcomes["both"] + outcomes["human_only"]
        == outcomes["both"] + outcomes["judge_only"]
        == 20
    )
    assert max_postings_file_rows(out) <= 150


@pytest.mark.parametrize("terms_fit", [True, False])
def test_search_filters_postings_with_hash_join_and_no_sort(
    zipf, hot_groups, monkeypatch, terms_fit
):
    docs, queries, index, queries_df = zipf
    if not terms_fit:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    ranker = bm25.build_bm25_ranker(
        index, queries_df, tuning=RANKING_STRATEGIES["all pairs"][0]
    )
    expected = brute_force.get_top_k_rows(
        brute_force.bm25_rankings(docs, queries, stemmed=False)
    )
    assert_same_rows(
        ranker.top(10).select("query_id", "doc_id", "rank", "score"), expected
    )
    plan = get_executed_plan(ranker.weights)
    assert (
        "Sort" not in plan
        and ("BroadcastHashJoin" if terms_fit else "ShuffledHashJoin") in plan
    )


def count_last_shuffle_rows(df) -> int:
    df.collect()
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    while node.nodeName() != "Exchange":
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    return node.metrics().apply("shuffleRecordsWritten").value()


@pytest.mark.parametrize("way", ["all pairs", "all pairs, sharded"])
def test_final_shuffle_writes_only_top_k_rows_with_many_scoring_tasks(
    zipf, monkeypatch, way
):
    docs, queries, index, queries_df = zipf
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 1_000)
    ranked_df = bm25.build_bm25_ranker(
        index, queries_df, tuning=RANKING_STRATEGIES[way][0]
    ).top(3)["query_id", "doc_id", "rank", "score"]
    expected = brute_force.get_top_k_rows(
        brute_force.bm25_rankings(docs, queries, stemmed=False), 3
    )
    assert count_last_shuffle_rows(ranked_df) == len(expected)
    assert_same_rows(ranked_df, expected)


def test_skewed_query_is_ranked_exactly_across_partitions(zipf):
    docs, queries, index, queries_df = zipf
    ranker = bm25.build_bm25_ranker(
        index, queries_df, tuning=RankerConfig(max_common_ratio=1e9, max_piece_pairs=40)
    )
    ranked_df = ranker.top(3)["query_id", "doc_id", "rank", "score"]
    expected = brute_force.get_top_k_rows(
        brute_force.bm25_rankings(docs, queries, stemmed=False), 3
    )
    assert count_last_shuffle_rows(ranked_df) > len(expected)
    assert_same_rows(ranked_df, expected)


def test_postings_join_limits_partition_size_when_queries_exceed_broadcast_threshold(
    zipf, monkeypatch
):
    docs, queries, index, queries_df = zipf
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 500)
    config = RankerConfig(common_above_docs=2, max_broadcast_bytes=0)
    base_ranker = bm25.build_bm25_ranker(
        index, queries_df, tuning=RANKING_STRATEGIES["all pairs"][0]
    )
    ranker = Ranker(
        base_ranker.asked, base_ranker.weights, config, base_ranker.asked_bytes
    )
    partition_sizes = Counter(
        collect_rows(
            ranker._pairs(ranker.asked, ranker.weights).selectExpr(
                "spark_partition_id()"
            )
        )
    )
    assert partition_sizes.total() > 10_000 and max(partition_sizes.values()) < 1_500
    expected = brute_force.get_top_k_rows(
        brute_force.bm25_rankings(docs, queries, stemmed=False)
    )
    assert_same_rows(
        ranker.top(10).select("query_id", "doc_id", "rank", "score"), expected
    )
