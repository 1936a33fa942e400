"""Test that incremental report store updates match a full rebuild, even when interrupted or repeated."""

from pathlib import Path

import pytest

from searchlens.plans import log_reports_sql, report_store, report_store_sql
from searchlens.sources import tables
from searchlens.sources.tables import Folder, Table
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    at,
    stopping,
    write_tables,
)


def assert_matches_full_rebuild(spark, store_dir):
    sql_by_table = {
        "search_events_sess": log_reports_sql.SESSIONIZE_SEARCHES,
        "query_click_features": log_reports_sql.CLICK_FEATURES,
        "session_metrics": log_reports_sql.SESSION_METRICS,
        "per_query_all": log_reports_sql.PER_QUERY_METRICS,
        "daily_kpis": log_reports_sql.DAILY_KPIS,
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(
            Folder(spark, store_dir).read(name).drop("session_start"), store_dir, sql
        )


def test_update_interrupted_at_each_table_matches_full_rebuild(
    spark, awkward_dir, empty_dir, out, monkeypatch
):
    with pytest.raises(ValueError, match="no report store"):
        report_store.update_report_store(spark, awkward_dir, out)
    report_store.create_report_store(spark, awkward_dir, out)
    for name in (
        "click_events",
        "search_events_sess",
        "session_metrics",
        "week_texts",
        "week_users",
    ):
        with (
            stopping(
                monkeypatch,
                Table,
                "_swap",
                lambda table, *_: table.location.name == f"{name}.parquet",
            ),
            pytest.raises(Stop),
        ):
            report_store.update_report_store(spark, awkward_dir, out)
    with pytest.raises(RuntimeError, match="submit it again"):
        report_store.update_report_store(spark, empty_dir, out)
    report_store.update_report_store(spark, awkward_dir, out)
    report = report_store.refresh_search_reports(
        spark, awkward_dir, out, single_file=True
    )

    assert_matches_sql(report, awkward_dir, report_store_sql.REFRESH_SEARCH_REPORTS)
    assert_matches_full_rebuild(spark, out)
    assert len(list(Path(out).glob("*.csv/part-*"))) == 2


def test_late_record_renumbers_later_sessions_without_rewriting_unaffected_weeks(
    spark, tmp_path, out
):
    times = ["03-04 10:00", "03-11 10:00", "03-11 11:00", "03-18 10:00", None]
    source = write_tables(
        tmp_path / "source",
        search_events=[
            (n, "u:1", None, "q", "q", time and at(time))
            for n, time in enumerate(times)
        ],
        click_events=[],
        click_backfill=[(3, "u:1", None, "d", 1, at("04-01 00:00"))],
        query_log=[(0, "u:1", None, "q", "q", at("03-11 10:30"), None)],
    )
    report_store.create_report_store(spark, source, out)
    first_week_files = set(Path(out).glob("*/week=2024-03-04/part-*"))
    report_store.update_report_store(spark, source, out)
    sessions = (
        Folder(spark, out)
        .read("session_metrics")
        .select("session_id", "n_queries", "no_click_session")
    )
    assert_same_rows(sessions, [("u:1:1", 1, 1), ("u:1:2", 3, 1), ("u:1:3", 2, 0)])
    assert len(first_week_files) == 5 and first_week_files == set(
        Path(out).glob("*/week=2024-03-04/part-*")
    )


def test_update_reads_only_affected_week_partitions(spark, tmp_path, out):
    history = {
        "returns": ["03-04 10:00", "03-04 12:00"],
        "corrected": ["03-04 10:00", "03-11 10:00", "03-18 10:00"],
        "over midnight": ["03-04 10:00", "03-31 23:20", "03-31 23:40"],
        "gets an undated one": ["03-04 10:00", "04-08 10:00"],
        "has an undated one": ["03-18 10:00", "04-15 10:00", None, None],
        None: ["03-18 10:00"],
    }
    new_events = {
        user: "04-22 10:00"
        for user in ("returns", "has an undated one", "newcomer", None)
    }
    new_events |= {"over midnight": "04-01 00:10", "gets an undated one": None}
    searches = [
        (user, None, "q", "q", time and at(time))
        for user, times in history.items()
        for time in times
    ]
    source = write_tables(
        tmp_path / "source",
        search_events=[(n, *search) for n, search in enumerate(searches)],
        click_events=[],
        click_backfill=[(3, "corrected", None, "d", 1, at("05-01 00:00"))],
        query_log=[
            (n, user, None, "q", "q", ts and at(ts), None)
            for n, (user, ts) in enumerate(new_events.items())
        ],
    )
    report_store.create_report_store(spark, source, out)

    # Corrupt the files in unaffected partitions so that any attempt to read them fails.
    unaffected_files = [
        file
        for week in ("03-04", "03-18")
        for file in Path(out).glob(f"se*/week=2024-{week}/part-*")
    ]
    original_contents = [file.read_bytes() for file in unaffected_files]
    for file in unaffected_files:
        file.write_bytes(b"not to be read")
    report = report_store.update_report_store(spark, source, out)
    assert_matches_sql(report, source, report_store_sql.REFRESH_SEARCH_REPORTS)

    for file, content in zip(unaffected_files, original_contents):
        file.write_bytes(content)
    assert (
        len(unaffected_files) == 4
        and Folder(spark, out).read("per_query_all").count() == 1
    )
    assert_matches_full_rebuild(spark, out)


def test_writes_above_small_file_threshold_skip_repartitioning_by_week(
    spark, awkward_dir, out, monkeypatch
):
    monkeypatch.setattr(tables, "_SMALL_FILE_ROWS", 0)
    repartitioned_tables = set()
    original_arranged = Table._arranged

    def spy_arranged(table, rows, gather=True):
        repartitioned_tables.update([table.location.name] if gather else [])
        return original_arranged(table, rows, gather)

    monkeypatch.setattr(Table, "_arranged", spy_arranged)
    report = report_store.refresh_search_reports(spark, awkward_dir, out)
    assert not repartitioned_tables & {
        "search_events_sess.parquet",
        "session_metrics.parquet",
    }
    assert_matches_sql(report, awkward_dir, report_store_sql.REFRESH_SEARCH_REPORTS)
    assert_matches_full_rebuild(spark, out)
