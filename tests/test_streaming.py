"""Streaming results match batch results regardless of arrival order or point of failure."""

import gzip
import os
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from searchlens.plans import (
    evaluation,
    log_reports,
    retrieval,
    retrieval_sql,
    review,
    review_sql,
)
from searchlens.sources.batch_tables import AppendTable, DailyTable
from searchlens.sources.tables import Folder, Table, partition_by_hash
from searchlens.sources.text_logs import to_text_lines
from searchlens.streaming import (
    index_and_picks,
    index_and_picks_sql,
    search_log,
    search_log_sql,
)
from searchlens.streaming.answers import track_answer_changes
from searchlens.streaming.feeds import Feed, read_table_stream, foreach_stateful_batch
from searchlens.streaming.session_state import session_changes
from searchlens.streaming.sinks import TableSink
from tests import brute_force
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    read_report_rows,
    collect_rows,
    setting,
    stopping,
    read_table_rows,
    write_parquet_file,
    write_tables,
)

# (job, streaming source tables, reference SQL, last table written in each micro-batch)
STREAM_CASES = [
    (
        search_log.stream_log_ingest,
        ["query_log"],
        search_log_sql.DISTINCT_SEARCHES,
        "click_events",
    ),
    (
        search_log.stream_daily_query_kpis,
        ["query_log"],
        search_log_sql.STREAM_DAILY_QUERY_KPIS,
        "daily_query_kpis",
    ),
    (
        search_log.stream_sessions,
        ["query_log"],
        search_log_sql.STREAM_SESSIONS,
        "user_sessions",
    ),
    (
        search_log.stream_daily_report,
        ["query_log"],
        search_log_sql.STREAM_DAILY_REPORT,
        "daily_report",
    ),
    (
        search_log.stream_reformulation_pairs,
        ["query_log"],
        search_log_sql.STREAM_REFORMULATION_PAIRS,
        "query_rewrites",
    ),
    (
        search_log.stream_click_features,
        ["search_events", "click_events"],
        search_log_sql.STREAM_CLICK_FEATURES,
        "query_click_features",
    ),
    (
        search_log.stream_corrected_kpis,
        ["search_events", "click_events", "click_backfill"],
        search_log_sql.STREAM_CORRECTED_KPIS,
        "daily_click_counts",
    ),
    (
        search_log.stream_click_outage_alerts,
        ["query_log"],
        search_log_sql.STREAM_CLICK_OUTAGE_ALERTS,
        "hourly_alerts",
    ),
    (
        search_log.stream_query_metrics,
        ["query_log"],
        search_log_sql.STREAM_QUERY_METRICS,
        "per_query_all",
    ),
    (
        index_and_picks.stream_judge_picks,
        ["judge_replies"],
        index_and_picks_sql.STREAM_JUDGE_PICKS,
        "judge_picks",
    ),
    (
        index_and_picks.stream_index_terms,
        ["corpus_docs"],
        index_and_picks_sql.STREAM_INDEX_TERMS,
        "term_totals",
    ),
    (
        index_and_picks.stream_replies_to_review,
        ["judge_replies"],
        index_and_picks_sql.STREAM_REPLIES_TO_REVIEW,
        "run_totals",
    ),
]


def add_source_file(source, table: str, rows) -> None:
    """Add a file to a streaming source. Write to a hidden path and rename, so streams never read a partial file."""
    landing_dir = Path(source) / f"{table}.parquet"
    write_parquet_file(landing_dir / ".arriving", table, rows)
    (landing_dir / ".arriving").rename(
        landing_dir / f"delivery-{len(list(landing_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize(
    ("job", "arrivals", "sql", "last_table"),
    STREAM_CASES,
    ids=[case[0].__name__ for case in STREAM_CASES],
)
def test_stream_matches_batch_result_after_crash_before_commit(
    spark, awkward, tmp_path, out, monkeypatch, job, arrivals, sql, last_table
):
    source = write_tables(
        tmp_path / "source",
        **{name: rows for name, rows in awkward.items() if name not in arrivals},
    )
    for name in arrivals:
        add_source_file(source, name, awkward[name][0::3])
        add_source_file(source, name, awkward[name][1::3])

    def is_end_of_second_batch(table, rows, batch_id, **_):
        return batch_id == 1 and table.name == last_table

    with (
        stopping(
            monkeypatch, AppendTable, "append", is_end_of_second_batch, after=True
        ),
        stopping(monkeypatch, DailyTable, "append", is_end_of_second_batch, after=True),
        stopping(monkeypatch, TableSink, "replace", is_end_of_second_batch, after=True),
        stopping(monkeypatch, TableSink, "add", is_end_of_second_batch, after=True),
        pytest.raises(StreamingQueryException, match="stopped on purpose"),
    ):
        job(spark, source, out)
    for name in arrivals:
        add_source_file(source, name, awkward[name][2::3])
    result = job(spark, source, out)
    assert_matches_sql(
        result.drop("event_id") if job is search_log.stream_log_ingest else result,
        source,
        sql,
    )


def test_ingest_removes_only_exact_duplicates_and_output_is_readable_by_batch_jobs(
    spark, tmp_path, out
):
    click_a, click_b = ("d", 1, True), ("e", 2, True)
    variants = [
        (at("03-01 10:00"), items)
        for items in (
            None,
            [],
            [None],
            [(None, None, None)],
            [click_a, click_b],
            [click_b, click_a],
        )
    ]
    variants += [(at("03-01 10:00:00.000001"), None), (None, None)]
    records = [
        (seq, "u", None, "q", "q", *variant) for seq, variant in enumerate(variants * 2)
    ]
    ingested_rows = search_log.stream_log_ingest(
        spark, write_tables(tmp_path / "source", query_log=records), out
    ).collect()
    assert sorted(row.event_id % len(variants) for row in ingested_rows) == list(
        range(len(variants))
    )
    assert len(list(Path(out).glob("search_events.parquet/batch=*"))) > 1
    assert log_reports.click_features(spark, out).filter("has_click = 1").count() == 2


def test_late_clicks_retract_alert(spark, tmp_path, out):
    history = {
        "search_events": [(1, "u", None, "q", "q", at("03-01 10:00"))],
        "click_events": [(1, "u", None, "d", 1)],
    }
    source = write_tables(tmp_path / "source", **history)
    for first_seq, items, expected_alert in [
        (0, None, True),
        (5, [("d", 1, True)], False),
    ]:
        add_source_file(
            source,
            "query_log",
            [
                (first_seq + n, "u", None, "q", "q", at("03-02 10:15"), items)
                for n in range(5)
            ],
        )
        assert [
            row.alert
            for row in search_log.stream_click_outage_alerts(
                spark, source, out
            ).collect()
        ] == [expected_alert]


def test_running_stream_merges_sessions_on_late_record(spark, tmp_path, out):
    def make_records(*times):
        return [
            (n, "u", None, time, time, at(f"03-01 {time}"), None)
            for n, time in enumerate(times)
        ]

    add_source_file(tmp_path, "query_log", make_records("10:00", "11:00"))
    tables = Folder(spark, out)
    stream_job = search_log.build_sessions_stream(
        read_table_stream(Folder(spark, str(tmp_path)), "query_log", tables), tables
    )
    query = stream_job.writer.trigger(processingTime="100 milliseconds").start()
    try:
        query.processAllAvailable()
        assert stream_job.result().count() == 2
        add_source_file(tmp_path, "query_log", make_records("10:30"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        stream_job.result(), [("u", at("03-01 10:00"), at("03-01 11:00"), 3, 3, 1, 1)]
    )


@pytest.mark.parametrize(
    "job", [search_log.stream_log_ingest, search_log.stream_sessions]
)
def test_batch_with_late_or_undated_records_reads_only_affected_partitions(
    spark, tmp_path, out, monkeypatch, job
):
    def make_records(times):
        return [
            (n, "u", None, "q", "q", time and at(time), None)
            for n, time in enumerate(times)
        ]

    add_source_file(
        tmp_path,
        "query_log",
        make_records([None, *[f"03-{day:02} 12:00" for day in range(1, 31)]]),
    )
    job(spark, str(tmp_path), out)
    partitions_read = set()
    original_read = DailyTable.read

    def read_spy(*args, **kwargs):
        df = original_read(*args, **kwargs)
        if kwargs.get("before") is not None:
            partitions_read.update(
                Path(file).parent.parent.name for file in df.inputFiles()
            )
        return df

    monkeypatch.setattr(DailyTable, "read", read_spy)
    add_source_file(
        tmp_path, "query_log", make_records([None, "03-02 12:00", "03-30 12:10"])
    )
    result = job(spark, str(tmp_path), out)
    affected_partitions = {"day=2024-03-02", "day=2024-03-30"}
    if job is search_log.stream_sessions:
        assert partitions_read == affected_partitions
        assert_matches_sql(result, tmp_path, search_log_sql.STREAM_SESSIONS)
    else:
        assert partitions_read == affected_partitions | {"day=undated"}
        assert result.count() == 32


def test_streamed_index_matches_batch_search_results(spark, awkward_dir, out):
    index_and_picks.stream_index_terms(spark, awkward_dir, out)
    hits_df = retrieval.search_index(spark, awkward_dir, index_dir=out).select(
        "query_id", "doc_id", "rank", "score"
    )
    assert_matches_sql(hits_df, awkward_dir, retrieval_sql.BM25_TOP_SCORES)
    with pytest.raises(ValueError, match="was begun with"):
        index_and_picks.stream_index_terms(spark, awkward_dir, out, stem=True)


def test_streamed_corpus_is_searchable_mid_batch_and_evaluated_on_completion(
    spark, awkward, tmp_path, out, monkeypatch
):
    docs, claims, qrels = (
        awkward[name] for name in ("corpus_docs", "eval_queries", "qrels")
    )
    source = write_tables(tmp_path / "source", eval_queries=claims, qrels=qrels)
    add_source_file(source, "corpus_docs", docs[::2])
    index_and_picks.stream_index_terms(spark, source, out, stem=True)
    add_source_file(source, "corpus_docs", docs[1::2])
    with (
        stopping(monkeypatch, TableSink, "add"),
        pytest.raises(StreamingQueryException, match="stopped on purpose"),
    ):
        index_and_picks.stream_corpus_to_evaluation(spark, source, out)
    hits_df = retrieval.search_index(spark, source, index_dir=out).select(
        "query_id", "doc_id", "rank", "score"
    )
    assert_same_rows(
        hits_df,
        brute_force.get_top_k_rows(brute_force.bm25_rankings(docs[::2], claims)),
    )

    rankings = brute_force.bm25_rankings(docs, claims)
    expected = []
    for query_id, hits in rankings.items():
        positives = [row for row in qrels if row[0] == query_id and row[2] > 0]
        scores = (
            brute_force.mean_recall_and_rr(rankings, positives)[:2]
            if positives
            else (None, None)
        )
        expected.append(
            (
                query_id,
                len(hits[:10]),
                *(hits[0] if hits else (None, None)),
                len(positives),
                *scores,
            )
        )
    assert_same_rows(
        index_and_picks.stream_corpus_to_evaluation(
            spark, source, out, single_file=True
        ),
        expected,
    )
    assert len(list(Path(out, "eval_per_query.csv").glob("part-*"))) == 1
    assert_same_rows(
        evaluation.eval_summary(spark, out, "bm25"),
        [brute_force.mean_recall_and_rr(rankings, qrels)],
    )


def test_batch_review_jobs_read_streamed_picks_directly(
    spark, awkward, awkward_dir, tmp_path, out
):
    report = index_and_picks.stream_replies_to_review(spark, awkward_dir, out).collect()
    assert_same_rows(read_table_rows(out, "run_review"), report)
    assert (
        0
        < len(read_report_rows(out, "missed_positives"))
        == sum(run.n_missed for run in report)
    )
    picks = collect_rows(Folder(spark, out).read("judge_picks"))
    assert len(picks) == sum(run.n_picks for run in report)
    reference_dir = write_tables(
        tmp_path / "as_stored", **awkward | {"judge_picks": picks}
    )
    assert_matches_sql(
        review.judge_agreement(spark, out), reference_dir, review_sql.JUDGE_AGREEMENT
    )
    assert_matches_sql(
        review.export_missed_positives(spark, out),
        reference_dir,
        review_sql.EXPORT_MISSED_POSITIVES,
    )


def test_keyed_state_retracts_answer_only_when_superseded(spark, tmp_path, out):
    def process_replies(*replies):
        """Return the changes for synthetic replies. Each call restarts the stream, restoring state from the checkpoint."""
        add_source_file(
            tmp_path,
            "judge_replies",
            [(n, claim, "m", "v1", *rest, at("06-01")) for n, claim, *rest in replies],
        )
        emitted, tables = [], Folder(spark, out)
        changes = track_answer_changes(
            read_table_stream(Folder(spark, str(tmp_path)), "judge_replies", tables)
        )
        writer = foreach_stateful_batch(
            changes,
            tables,
            "answers",
            lambda df, _: emitted.extend(row[2:] for row in collect_rows(df)),
        )
        return sorted(Feed(writer, lambda: emitted).catch_up())

    duplicate_reply = (5, "a", 200, "five")
    large_id = 2**62 + 1
    first_changes = process_replies(
        (3, "a", 200, "three"),
        duplicate_reply,
        duplicate_reply,
        (6, "a", 503, ""),
        (1, "b", 200, None),
    )
    assert first_changes == [("a", 5, "five", False), ("b", 1, None, False)]
    second_changes = process_replies(
        (4, "a", 200, "late"),
        duplicate_reply,
        (large_id, "b", 200, "new"),
        (9, "c", None, None),
    )
    assert second_changes == [("b", 1, None, True), ("b", large_id, "new", False)]


def test_keyed_state_retracts_only_affected_sessions(spark, tmp_path, out):
    def process_searches(*times):
        """Return the session changes. Each call restarts the stream, restoring state from the checkpoint."""
        add_source_file(
            tmp_path,
            "search_events",
            [(0, "u", None, "q", "q", time) for time in times],
        )
        emitted, tables = [], Folder(spark, out)
        searches = read_table_stream(
            Folder(spark, str(tmp_path)), "search_events", tables
        ).selectExpr("*", "0 AS has_click")
        changes = session_changes(searches).drop("user_id", "has_click")
        writer = foreach_stateful_batch(
            changes, tables, "changes", lambda df, _: emitted.extend(collect_rows(df))
        )
        return sorted(Feed(writer, lambda: emitted).catch_up())

    # 02:30 does not exist on this date in the Spark session time zone (DST gap).
    first, middle, last, after_gap = (
        at(f"03-10 {time}") for time in ("02:00", "02:30", "03:00", "03:30:00.000001")
    )
    assert process_searches(first, last, after_gap, None) == [
        (time, time, 1, False) for time in (first, last, after_gap)
    ]
    assert process_searches(middle, middle) == [
        (first, first, 1, True),
        (first, last, 4, False),
        (last, last, 1, True),
    ]


def test_skewed_out_of_order_events_leave_no_stale_sessions(spark, tmp_path, out):
    rng = random.Random(5)

    def make_record(seq):
        user = rng.choice(["gateway"] * 4 + ["", "a", None])
        text = rng.choice([None, "", *"abcdef"])
        items = [("d", 1, True)] if rng.random() < 0.1 else None
        return (
            seq,
            user,
            None,
            text,
            text,
            at("03-09 12:00") + timedelta(minutes=10 * rng.randrange(400)),
            items,
        )

    for first_seq in range(0, 600, 150):
        add_source_file(
            tmp_path, "query_log", map(make_record, range(first_seq, first_seq + 150))
        )
    with setting(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        result = search_log.stream_sessions(spark, str(tmp_path), out)
    assert_matches_sql(result, tmp_path, search_log_sql.STREAM_SESSIONS)
    assert_same_rows(read_table_rows(out, "user_sessions"), result)
    with pytest.raises(ValueError, match="was begun with"):
        search_log.stream_sessions(spark, str(tmp_path), out, gap_minutes=15)


def test_session_moves_to_earlier_day_partition_without_rewriting_others(
    spark, tmp_path, out
):
    def ingest_and_list_unrelated_files(*times):
        add_source_file(
            tmp_path,
            "query_log",
            [(0, "u", None, time, time, at(time), None) for time in times],
        )
        search_log.stream_sessions(spark, str(tmp_path), out)
        return set(Path(out).glob("user_sessions.parquet/day=2024-03-05/*.parquet"))

    files_before = ingest_and_list_unrelated_files("03-02 00:10", "03-05 12:00")
    assert (
        files_before and ingest_and_list_unrelated_files("03-01 23:50") == files_before
    )
    moved_session = (at("03-01 23:50"), at("03-02 00:10"), 2, 2, 1, 1)
    other_session = (*[at("03-05 12:00")] * 2, 1, 1, 1, 0)
    assert_same_rows(
        read_table_rows(out, "user_sessions"),
        [("u", *moved_session), ("u", *other_session)],
    )


def test_late_click_after_midnight_updates_session_rates_for_both_days(
    spark, tmp_path, out
):
    def run_daily_report(*records):
        add_source_file(
            tmp_path,
            "query_log",
            [(0, "u", None, time, time, at(time), items) for time, items in records],
        )
        return [
            row[1:]
            for row in sorted(
                collect_rows(search_log.stream_daily_report(spark, str(tmp_path), out))
            )
        ]

    assert (
        run_daily_report(("03-03 23:45", None), ("03-04 00:40", None))
        == [(1, 0.0, None, 1.0, 0.0)] * 2
    )
    assert run_daily_report(("03-04 00:10", [("d", 2, True)])) == [
        (1, 0.0, None, 0.0, 1.0),
        (2, 0.5, 0.5, None, None),
    ]


def test_jsonl_stream_matches_table_source_after_malformed_file_is_fixed(
    spark, awkward_dir, tmp_path, out
):
    log_df = Folder(spark, awkward_dir).read("query_log")
    lines = [
        f"{line.content}\n".encode()
        for line in to_text_lines(log_df, "jsonl").collect()
    ]
    (landing_dir := tmp_path / "query_log.jsonl").mkdir()
    # The truncated record is synthetic.
    (landing_dir / "a.jsonl").write_bytes(
        b"".join([*lines[::2], b'{"user_id": "u", "que'])
    )
    with pytest.raises(StreamingQueryException, match="a.jsonl"):
        search_log.stream_daily_report(spark, str(tmp_path), out, file_format="jsonl")
    assert not list(Path(out).glob("*.parquet/*/part-*"))

    (landing_dir / "a.jsonl").write_bytes(b"".join(lines[::2]))
    (landing_dir / "b.jsonl.gz").write_bytes(gzip.compress(b"".join(lines[1::2])))
    report = search_log.stream_daily_report(
        spark, str(tmp_path), out, file_format="jsonl"
    )
    assert_matches_sql(report, awkward_dir, search_log_sql.STREAM_DAILY_REPORT)
    with pytest.raises(ValueError, match="must be one of"):
        search_log.stream_daily_report(spark, str(tmp_path), out, file_format="tsv")


def test_ingests_file_with_old_modification_time(spark, tmp_path, out):
    for seq, file_times in enumerate([None, (86_400, 86_400)]):
        add_source_file(
            tmp_path, "query_log", [(seq, "u", None, "q", "q", at("03-01 10:00"), None)]
        )
        os.utime(
            tmp_path / "query_log.parquet" / f"delivery-{seq + 1}.parquet", file_times
        )
        assert (
            search_log.stream_daily_query_kpis(spark, str(tmp_path), out)
            .first()
            .queries
            == seq + 1
        )


def test_backfilled_clicks_supersede_older_clicks_in_any_arrival_order(
    spark, tmp_path, out
):
    def run_corrected_kpis(searches, clicks, backfill):
        """Return the daily KPIs. Each call restarts the stream, restoring state from the checkpoint."""
        add_source_file(
            tmp_path,
            "search_events",
            [(n, "u", None, "q", "q", at("03-01 10:00")) for n in searches],
        )
        add_source_file(
            tmp_path, "click_events", [(n, "u", None, "d", rank) for n, rank in clicks]
        )
        add_source_file(
            tmp_path,
            "click_backfill",
            [(n, "u", None, *click, at(sent_at)) for n, *click, sent_at in backfill],
        )
        return [
            row[1:]
            for row in collect_rows(
                search_log.stream_corrected_kpis(spark, str(tmp_path), out)
            )
        ]

    large_id = 2**62 + 1
    earlier = "04-01 00:00"
    later = "04-01 00:00:00.000001"
    assert run_corrected_kpis(
        [-1, 2], [(-1, 1), (2, 1)], [(large_id, "d", 8, later)]
    ) == [(2, 1.0, 1.0)]
    backfill = [
        (-1, "d", 4, earlier),
        (2, None, None, earlier),
        (large_id, "d", 1, earlier),
        (large_id, "d", 4, later),
    ]
    assert run_corrected_kpis([large_id, large_id], [(large_id, 1)], backfill) == [
        (4, 0.75, 0.25)
    ]
    expected = [(-1, 4, 1, 0.25), (2, None, 0, None), (large_id, 4, 1, 0.25)]
    assert_same_rows(read_table_rows(out, "corrected_click_features"), expected)


def test_late_record_rewrites_only_its_month_partition(spark, tmp_path, out):
    def list_partition_files(month):
        return set(
            Path(out).glob(f"daily_query_kpis.parquet/month=2024-{month}-01/*.parquet")
        )

    add_source_file(
        tmp_path,
        "query_log",
        [(n, "u", None, "q", "q", at(f"0{n}-02 10:00"), None) for n in (3, 4)],
    )
    search_log.stream_daily_query_kpis(spark, str(tmp_path), out)
    march_files = list_partition_files("03")
    april_files = list_partition_files("04")
    add_source_file(
        tmp_path,
        "query_log",
        [(9, "u", None, "q", "q", at("03-02 11:00"), [("d", 2, True)])],
    )
    result = search_log.stream_daily_query_kpis(spark, str(tmp_path), out)
    assert (
        april_files
        and list_partition_files("04") == april_files
        and not list_partition_files("03") & march_files
    )
    assert_matches_sql(result, tmp_path, search_log_sql.STREAM_DAILY_QUERY_KPIS)
    assert_same_rows(read_table_rows(out, "daily_query_kpis"), result)


TOTALS_SCHEMA = "key STRING, amount BIGINT"


def make_totals_sink(spark, out, **settings) -> TableSink:
    return TableSink(
        Folder(spark, out),
        "totals",
        ["key"],
        TOTALS_SCHEMA,
        partition_by_hash("key"),
        **settings,
    )


@pytest.mark.parametrize("after", [False, True])
def test_sink_add_is_idempotent_after_crash_during_overwrite(
    spark, out, monkeypatch, after
):
    sink = make_totals_sink(spark, out)
    amounts_df = make_df(spark, TOTALS_SCHEMA, [("a", -1), (None, 1)])
    sink.add(make_df(spark, TOTALS_SCHEMA, [("a", 100), ("b", 5)]), 0)
    with stopping(monkeypatch, Table, "_swap", after=after), pytest.raises(Stop):
        sink.add(amounts_df, 1)
    with pytest.raises(RuntimeError, match="half written"):
        sink.read()
    for _ in range(2):
        sink.add(amounts_df, 1)
    assert_same_rows(sink.read(), [("a", 99), ("b", 5), (None, 1)])


def test_sink_rejects_changed_settings_lost_checkpoint_and_skipped_batches(spark, out):
    sink = make_totals_sink(spark, out, limit=1)
    amounts_df = make_df(spark, TOTALS_SCHEMA, [("a", 1)])
    sink.add(amounts_df, 0)
    with pytest.raises(RuntimeError, match="lacks its stream's earlier batches"):
        sink.add(amounts_df, 2)
    with pytest.raises(ValueError, match="was begun with"):
        make_totals_sink(spark, out, limit=2)
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        make_totals_sink(spark, out, limit=1)


def test_append_table_rejects_stale_batch_id_after_checkpoint_loss(spark, out):
    table = AppendTable(Folder(spark, out).location, "numbers", "id BIGINT")
    for batch_id in (0, 1):
        table.append(spark.range(1), batch_id)
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        table.append(spark.range(1), 0)


def test_streaming_sinks_reject_table_written_by_batch_job(spark, out):
    Folder(spark, out).write("numbers", spark.range(1))
    with pytest.raises(FileExistsError, match="did not write"):
        AppendTable(Folder(spark, out).location, "numbers", "id BIGINT")
    with pytest.raises(FileExistsError, match="did not write"):
        TableSink(
            Folder(spark, out), "numbers", ["id"], "id BIGINT", partition_by_hash("id")
        )
