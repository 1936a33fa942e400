from pathlib import Path

import pytest

from searchlens import cli
from searchlens.operators import judges
from searchlens.plans import (
    judging,
    learning,
    log_reports,
    log_reports_sql,
    pooling,
    pooling_sql,
    workflows,
    workflows_sql,
)
from searchlens.sources.tables import Folder
from tests import brute_force
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    read_report_rows,
    collect_rows,
    run_duckdb_query,
    stopping,
    read_table_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def loaded(awkward):
    """Return the queries, qrels and reference BM25 rankings for the test split."""
    queries, qrels = (
        [row for row in awkward[name] if row[-1] == "test"]
        for name in ("eval_queries", "qrels")
    )
    return queries, qrels, brute_force.bm25_rankings(awkward["corpus_docs"], queries)


def test_search_metrics_job_creates_tables_views_and_reports(spark, awkward_dir, out):
    log_reports.build_search_metrics(spark, awkward_dir, out)
    assert_matches_sql(
        Folder(spark, out).read("search_events_sess"),
        awkward_dir,
        log_reports_sql.SESSIONIZE_SEARCHES,
    )
    assert_matches_sql(
        spark.table("query_click_features"), awkward_dir, log_reports_sql.CLICK_FEATURES
    )
    assert_matches_sql(
        spark.table("session_metrics").drop("session_start"),
        awkward_dir,
        log_reports_sql.SESSION_METRICS,
    )
    for name in ("query_click_features", "session_metrics"):
        assert_same_rows(read_table_rows(out, name), spark.table(name))
    days = [row["day"] for row in read_report_rows(out, "daily_kpis")]
    assert len(days) > 1 and days == [*sorted(days[:-1]), ""]
    per_query = [
        (row["query_norm"], int(row["q_count"]))
        for row in read_report_rows(out, "per_query_all")
    ]
    assert_same_rows(
        per_query,
        [
            row[:2]
            for row in run_duckdb_query(awkward_dir, log_reports_sql.PER_QUERY_METRICS)[
                1
            ]
        ],
    )


def test_log_workflow_resumes_from_reports_stage_after_crash(
    spark, awkward_dir, out, monkeypatch
):
    with stopping(monkeypatch, Folder, "publish"), pytest.raises(Stop):
        workflows.query_log_to_reports(spark, awkward_dir, out)
    report_df = workflows.query_log_to_reports(
        spark, "not needed any more", out, stages=["reports"]
    )
    assert_matches_sql(report_df, awkward_dir, workflows_sql.QUERY_LOG_TO_REPORTS)


def test_reports_stage_uses_stored_session_gap(spark, awkward_dir, out):
    workflows.query_log_to_reports(
        spark, awkward_dir, out, gap_minutes=1, stages=["ingest", "sessions"]
    )
    report_df = workflows.query_log_to_reports(
        spark, awkward_dir, out, single_file=True, stages=["reports"]
    )
    assert_same_rows(report_df, log_reports.daily_kpis(spark, out, gap_minutes=1))
    assert len(list(Path(out, "per_query_all.csv").glob("part-*"))) == 1


def build_expected_pools(candidate_rows, input_dir, tmp_path):
    """Return the judge pools that the reference SQL builds from the candidate rows."""
    tables = {
        name: read_table_rows(input_dir, name) for name in ("eval_queries", "qrels")
    }
    reference_dir = write_tables(
        tmp_path / "expected",
        **tables,
        candidate_runs=[(*row[:3], "lexical") for row in candidate_rows]
    )
    return run_duckdb_query(reference_dir, pooling_sql.JUDGE_SET)[1]


def test_reranked_and_fused_candidates_coexist_and_populate_judge_pools(
    spark, sample_dir, tmp_path, out
):
    actual_pools = collect_rows(
        workflows.reranker_to_judge_pools(spark, sample_dir, out)
    )
    reranked = read_table_rows(out, "candidates")
    ranks = {row[:2]: row[2] for row in reranked}
    expected_pools = build_expected_pools(reranked, sample_dir, tmp_path)
    assert_same_rows(
        actual_pools,
        [
            (query_id, slot, doc_id, source, ranks.get((query_id, doc_id)))
            for query_id, doc_id, slot, source in expected_pools
        ],
    )

    split_by_query = {
        query_id: split
        for query_id, _, split in read_table_rows(sample_dir, "eval_queries")
    }
    test_ranks_df = learning.learned_reranker(spark, sample_dir).select(
        "query_id", "doc_id", "rank"
    )
    assert_same_rows(
        test_ranks_df, [row[:3] for row in reranked if split_by_query[row[0]] == "test"]
    )
    held_out_qrels = [
        row
        for row in read_table_rows(sample_dir, "qrels")
        if split_by_query.get(row[0]) in ("test", "dev")
    ]
    rankings = {}
    for query_id, doc_id, _, source in sorted(
        reranked + read_table_rows(sample_dir, "candidate_runs"), key=lambda x: x[2]
    ):
        rankings.setdefault(source, {}).setdefault(query_id, []).append((doc_id, None))
    mrr = {
        source: brute_force.mean_recall_and_rr(run, held_out_qrels)[1]
        for source, run in rankings.items()
    }
    assert mrr.pop("reranked") > max(mrr.values())

    fused = collect_rows(pooling.fuse_candidate_runs(spark, out, out))
    assert_same_rows(
        fused, run_duckdb_query(sample_dir, pooling_sql.FUSE_CANDIDATE_RUNS)[1]
    )
    assert_same_rows(
        pooling.build_judge_set(spark, out, out, "fused"),
        build_expected_pools(fused, sample_dir, tmp_path),
    )

    unlabelled_tables = {
        name: read_table_rows(sample_dir, name)
        for name in ("candidate_runs", "eval_queries", "corpus_docs")
    }
    workflows.reranker_to_judge_pools(
        spark,
        write_tables(tmp_path / "unlabelled", **unlabelled_tables),
        out,
        stages=["rank"],
    )
    assert_same_rows(read_table_rows(out, "candidates"), reranked + fused)


def test_unknown_stage_raises_value_error(spark, awkward_dir):
    with pytest.raises(ValueError, match="unknown stage 'report'"):
        workflows.query_log_to_reports(spark, awkward_dir, stages=["report"])


def test_retrieval_summary_matches_brute_force(spark, awkward_dir, loaded, out):
    _, qrels, rankings = loaded
    expected = [brute_force.mean_recall_and_rr(rankings, qrels)]
    assert_same_rows(
        workflows.collection_to_retrieval_summary(spark, awkward_dir, out), expected
    )
    assert_same_rows(
        workflows.collection_to_retrieval_summary(
            spark, awkward_dir, out, stages=["evaluate"]
        ),
        expected,
    )


def test_judge_outcomes_match_reference(
    spark, awkward, awkward_dir, loaded, tmp_path, out
):
    queries, qrels, rankings = loaded
    candidate_rows = [
        (*row[:3], "lexical") for row in brute_force.get_top_k_rows(rankings)
    ]
    reference_dir = write_tables(
        tmp_path, eval_queries=queries, qrels=qrels, candidate_runs=candidate_rows
    )
    expected_pools = run_duckdb_query(reference_dir, pooling_sql.JUDGE_SET)[1]
    doc_ids = {row[0] for row in awkward["corpus_docs"]}
    outcomes = {
        (True, True): "both",
        (True, False): "human_only",
        (False, True): "judge_only",
        (False, False): "neither",
    }
    expected = []
    for query_id, text, _ in queries:
        positives = [row[1] for row in qrels if row[0] == query_id and row[2] > 0]
        doc_by_slot = {
            slot: doc_id
            for pool_query_id, doc_id, slot, _ in expected_pools
            if pool_query_id == query_id and doc_id in doc_ids
        }
        if positives and doc_by_slot:
            answer_slot = 1 + len(text or "") % len(doc_by_slot)
            selected_slots = list(
                dict.fromkeys([answer_slot, *range(1, len(doc_by_slot) + 1)])
            )[: len(positives)]
            expected += [
                (
                    query_id,
                    slot,
                    doc_id,
                    outcomes[doc_id in positives, slot in selected_slots],
                )
                for slot, doc_id in doc_by_slot.items()
            ]
    assert {row[3] for row in expected} == set(outcomes.values())

    assert_same_rows(
        workflows.collection_to_judge_outcomes(spark, awkward_dir, out), expected
    )
    assert_same_rows(
        workflows.collection_to_judge_outcomes(
            spark, awkward_dir, out, stages=["judge", "review"]
        ),
        expected,
    )
    assert Path(out, "missed_positives.csv", "_SUCCESS").exists()

    shuffled_df = workflows.collection_to_judge_outcomes(
        spark, awkward_dir, out, shuffle_seed=1, stages=["pool"]
    )
    assert_same_rows(
        shuffled_df.drop("slot"),
        [(query_id, doc_id, source) for query_id, doc_id, _, source in expected_pools],
    )
    assert set(map(tuple, shuffled_df.collect())) != set(expected_pools)


def run_command(spark, *argv):
    cli.run(spark, cli.build_parser().parse_args(argv))


def test_jobs_can_be_chained_through_shared_directory(
    spark, awkward_dir, loaded, out, capsys
):
    _, qrels, rankings = loaded
    run_command(spark, "load_eval_collection", awkward_dir, out)
    run_command(spark, "build_bm25_candidates", out, out)
    run_command(spark, "evaluate_retrieval", out, out, "--retriever", "bm25")
    assert_same_rows(
        read_table_rows(out, "eval_summary"),
        [brute_force.mean_recall_and_rr(rankings, qrels)],
    )

    run_command(spark, "build_judge_set", out, out, "--retriever", "bm25")
    selection_count = judging.run_model_judge(
        spark, out, out, "dry-run", judge=judges.stand_in_judge
    ).count()
    run_command(spark, "judge_agreement", out, out, "--show", "1")
    assert [row[3] for row in read_table_rows(out, "judge_agreement")] == [
        selection_count
    ]
    assert "dry-run" in capsys.readouterr().out


def test_cli_writes_result_of_compute_only_job(spark, awkward_dir, out):
    run_command(
        spark,
        "session_gap_sensitivity",
        awkward_dir,
        out,
        "--gaps",
        "10",
        "20",
        "--csv",
    )
    assert sorted(
        row[0] for row in read_table_rows(out, "session_gap_sensitivity")
    ) == [10, 20]
    assert len(read_report_rows(out, "session_gap_sensitivity_result")) == 2


def test_cli_passes_options_to_job_that_writes_output(spark, awkward_dir, out):
    run_command(
        spark, "top_bad_queries", awkward_dir, out, "--n", "2", "--min-count", "1"
    )
    assert [row["position"] for row in read_report_rows(out, "top_bad_queries")] == [
        "1",
        "2",
    ]


def test_cli_lists_all_jobs_in_help_and_enforces_required_options(capsys):
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in cli.discover_jobs())
    with pytest.raises(SystemExit):
        parser.parse_args(["live_model_judge", "in", "out", "--model", "m"])
    assert "--url" in capsys.readouterr().err
