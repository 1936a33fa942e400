"""Test that searches or users sharing a streaming state key are still tracked independently."""

import random
from datetime import timedelta

from searchlens.plans import log_reports_sql
from searchlens.sources.tables import Folder
from searchlens.streaming import corrections, search_log, search_log_sql, session_state
from searchlens.streaming.feeds import Feed, read_table_stream
from tests.support import assert_matches_sql, at, write_tables


def run_and_count_state_rows(job: Feed) -> int:
    query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query.lastProgress.stateOperators[0].numRowsTotal


def test_state_key_count_is_bounded_for_sparse_event_ids(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(corrections, "SEARCH_KEYS", 4)
    event_ids = [n * 2**56 + 1 for n in range(-30, 30)]
    source = write_tables(
        tmp_path / "source",
        search_events=[(n, "u", None, "q", "q", at("03-04 10:00")) for n in event_ids],
        click_events=[
            (n, "u", None, "d", rank) for n in event_ids[::2] for rank in (1 + n % 7, 4)
        ],
        click_backfill=[],
    )
    folder = Folder(spark, out)
    table_names = ("search_events", "click_events", "click_backfill")
    job = search_log.build_corrected_kpis_stream(
        *[
            read_table_stream(Folder(spark, source), name, folder)
            for name in table_names
        ],
        folder,
    )
    assert run_and_count_state_rows(job) <= 4
    assert_matches_sql(job.result(), source, log_reports_sql.DAILY_QUERY_KPIS)


def test_state_key_count_is_bounded_and_sessions_stay_separate_per_user(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(session_state, "USER_KEYS", 4)
    rng = random.Random(0)
    start_time = at("03-04 22:00")
    events = [
        (f'"ü{rng.randrange(30)}', start_time + timedelta(minutes=rng.randrange(300)))
        for _ in range(300)
    ]
    records = [
        (n, user, None, f"q{n % 3}", "q", time, None)
        for n, (user, time) in enumerate(events)
    ]
    source = write_tables(tmp_path / "source", query_log=records)
    folder = Folder(spark, out)
    job = search_log.build_sessions_stream(
        read_table_stream(Folder(spark, source), "query_log", folder), folder
    )
    assert run_and_count_state_rows(job) <= 4
    assert_matches_sql(job.result(), source, search_log_sql.STREAM_SESSIONS)
