"""Tests that loads and backfills are idempotent, resumable and order-independent."""

import logging
import random
from datetime import date

import pytest

from searchlens.operators import kpis, sessions
from searchlens.plans import log_loading, log_loading_sql, log_reports, log_reports_sql
from searchlens.sources.journal import delivery_key
from searchlens.sources.tables import Folder, Table
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    at,
    get_executed_plan,
    make_df,
    setting,
    run_duckdb_query,
    stopping,
    read_table_rows,
    write_tables,
)


def make_record(seq, user, time):
    return seq, user, None, "q", "q", at(time), None


def test_reload_overwrites_both_tables_and_limit_keeps_first_records(
    spark, awkward_dir, out
):
    log_loading.ingest_query_log(spark, awkward_dir, out)
    expected_sql = f"FROM ({log_loading_sql.INGEST_QUERY_LOG}) WHERE event_id <= 20"
    assert_matches_sql(
        log_loading.ingest_query_log(spark, awkward_dir, out, limit=20),
        awkward_dir,
        expected_sql,
    )
    assert log_loading.ingest_search_events(spark, awkward_dir, limit=0).isEmpty()


def test_quarantines_invalid_lines_verbatim_and_preserves_valid_records(
    spark, tmp_path, out
):
    # Synthetic log lines, most of them deliberately corrupted.
    valid_line = (
        r'{"seq":1,"user_id":"u","query":" a\nb ","time":"2024-03-10T02:30:00.000001",'
        '"items":[{"clicked":false},null]}'
    )
    invalid_lines = {
        valid_line[:-1]: "unreadable",
        valid_line + " and more": "unreadable",
        valid_line.replace('"', "'"): "unreadable",
        valid_line.replace('"seq":1', '"seq":"one"'): "unreadable",
        f"[{valid_line}]": "unreadable",
        "": "unreadable",
        '{"seq":2,"user_id":""}': "no_user",
        '{"seq":3,"user_id":"u"}': "no_time",
        valid_line.replace("false", 'true,"rank":1'): "bad_click",
        valid_line.replace("false", 'true,"rank":-1,"doc_id":"d"'): "bad_click",
    }
    (tmp_path / "query_log.jsonl").write_text(
        "\n".join([valid_line, *invalid_lines]) + "\n"
    )
    counts = log_loading.validate_log_files(spark, str(tmp_path), out)
    assert_same_rows(
        counts.filter("verdict IN ('ok', 'unreadable')"),
        [("ok", 1, 0, 1, 1), ("unreadable", 6, None, None, None)],
    )
    assert_same_rows(
        read_table_rows(out, "quarantine"),
        [(verdict, line) for line, verdict in invalid_lines.items()],
    )
    expected_row = (
        1,
        "u",
        None,
        " a\nb ",
        None,
        at("03-10 02:30:00.000001"),
        [{"doc_id": None, "rank": None, "clicked": False}, None],
    )
    assert read_table_rows(out, "query_log") == [expected_row]


def test_delivery_interrupted_between_writes_resumes_without_duplicates(
    spark, awkward_dir, out, monkeypatch
):
    def is_click_append(table, df, mode="overwrite"):
        return mode == "append" and table.location.name == "click_events.parquet"

    with stopping(monkeypatch, Table, "write", is_click_append), pytest.raises(Stop):
        log_loading.append_log_delivery(spark, awkward_dir, out)
    with pytest.raises(RuntimeError, match="partly loaded"):
        log_loading.append_log_delivery(spark, awkward_dir, out, delivery_id="another")
    for _ in range(2):
        assert_matches_sql(
            log_loading.append_log_delivery(spark, awkward_dir, out),
            awkward_dir,
            log_loading_sql.APPEND_LOG_DELIVERY,
        )


def test_appended_event_ids_continue_from_max_id_across_both_tables(
    spark, tmp_path, out
):
    existing = {
        "search_events": [(3, "u", None, "q", "q", None)],
        "click_events": [(7, "u", None, "d", 1)],
    }
    for day in ("03-01", "03-02"):
        source = write_tables(
            tmp_path / day, **existing, query_log=[make_record(1, "u", f"{day} 10:00")]
        )
        result = log_loading.append_log_delivery(
            spark, source, out, delivery_id=f"../logs/{day}"
        )
    assert_same_rows(
        result.select("event_id", "ts"),
        [(3, None), (8, at("03-01 10:00")), (9, at("03-02 10:00"))],
    )


def test_delivery_key_depends_on_content_not_row_order(spark, awkward):
    records = awkward["query_log"]
    variants = [records, random.Random(0).sample(records, len(records)), records[1:]]
    original_key, shuffled_key, subset_key = (
        delivery_key(make_df(spark, "query_log", rows)) for rows in variants
    )
    assert original_key == shuffled_key != subset_key


def test_late_record_merges_sessions_across_week_boundary(spark, tmp_path, out):
    existing = [
        (1, "u", None, "q", "q", at("03-10 23:30")),
        (2, "u", None, "q", "q", at("03-11 00:30")),
    ]
    source = write_tables(
        tmp_path, search_events=existing, query_log=[make_record(1, "u", "03-11 00:00")]
    )
    merged = ("u", at("03-10 23:30"), at("03-11 00:30"), 3)
    for _ in range(2):
        assert_same_rows(
            log_loading.extend_sessions(spark, source, out, delivery_id="../late: 1"),
            [(*merged, 1, 2)],
        )
        assert read_table_rows(out, "sessions") == [merged]


def test_incremental_sessionization_matches_full_recompute(
    spark, awkward, tmp_path, out
):
    for part in (0, 1):
        delivery = awkward["query_log"][part::2]
        log_loading.extend_sessions(
            spark,
            write_tables(
                tmp_path / f"{part}",
                search_events=awkward["search_events"],
                query_log=delivery,
            ),
            out,
        )
    all_events = [
        (row[1], row[5]) for row in awkward["search_events"] + awkward["query_log"]
    ]
    assert_same_rows(
        read_table_rows(out, "sessions"),
        sessions.session_spans(
            make_df(spark, "user_id STRING, ts TIMESTAMP_NTZ", all_events)
        ),
    )


def test_backfill_merge_is_idempotent_and_order_independent(
    spark, awkward, awkward_dir, tmp_path, out
):
    for i, day in enumerate((1, 2, 2, 1)):
        delivery = [row for row in awkward["click_backfill"] if row[5].day == day]
        source = write_tables(
            tmp_path / f"{i}",
            click_events=awkward["click_events"],
            click_backfill=delivery,
        )
        merged = log_loading.merge_click_backfill(spark, source, out)
    assert_matches_sql(merged, awkward_dir, log_loading_sql.MERGE_CLICK_BACKFILL)


def test_in_place_backfill_is_reflected_in_daily_kpis(spark, tmp_path, out, caplog):
    raw = [
        (1, "u", None, "q", "q", at("03-01 10:00"), [("d", 4, True), ("e", 5, True)])
    ]
    log_loading.ingest_query_log(
        spark, write_tables(tmp_path / "raw", query_log=raw), out
    )
    write_tables(out, click_backfill=[(1, "u", None, "d", 2, at("03-02 05:00"))])
    with caplog.at_level(logging.INFO, "searchlens"):
        log_loading.merge_click_backfill(spark, out, out)
    assert {"click rows removed: 2", "click rows added: 1"} <= set(caplog.messages)
    assert_same_rows(
        log_reports.daily_query_kpis(spark, out), [(date(2024, 3, 1), 1, 1.0, 0.5)]
    )


def test_restated_kpis_match_full_recompute_from_corrected_clicks(
    spark, awkward_dir, out
):
    scored_sql = log_reports_sql.score_searches_sql(
        clicks=f"({log_loading_sql.MERGE_CLICK_BACKFILL})"
    )
    expected = run_duckdb_query(
        awkward_dir,
        log_reports_sql.daily_query_kpis_sql(
            f"(FROM ({scored_sql}) WHERE ts IS NOT NULL)"
        ),
    )[1]
    for _ in range(2):
        log_loading.restate_daily_kpis(spark, awkward_dir, out)
        assert_same_rows(Folder(spark, out).read("daily_query_kpis"), expected)


def test_restatement_pushes_down_event_id_range_of_affected_days_to_click_scan(
    spark, tmp_path
):
    source = write_tables(
        tmp_path,
        search_events=[
            (n, "u", None, "q", "q", at(f"03-0{n // 10} 10:00")) for n in range(10, 40)
        ],
        click_events=[(n, "u", None, "d", 1) for n in range(10, 40, 2)],
        click_backfill=[(25, "u", None, "d", 4, at("04-01 00:00"))],
    )
    restated = kpis.restated_days(
        *Folder(spark, source).read_all(
            "search_events", "click_events", "click_backfill"
        )
    )
    with setting(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        [scan] = [
            line
            for line in get_executed_plan(restated).splitlines()
            if "click_events.parquet" in line
        ]
    assert "GreaterThanOrEqual(event_id,20), LessThanOrEqual(event_id,29)" in scan
    assert_same_rows(restated, [(date(2024, 3, 2), 10, 1, 0.5, 0.6, 1.0, 0.875)])
