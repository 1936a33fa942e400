"""Tests for loading flat click logs. All users, queries, pages and malformed lines are synthetic."""

import gzip
import hashlib
import random
from itertools import pairwise

import pytest

from searchlens.plans import log_loading, log_loading_sql, workflows, workflows_sql
from searchlens.sources import click_logs
from searchlens.sources.text_logs import read_text_log
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    setting,
    read_table_rows,
    write_tables,
)

HEADER = "User\tQuery\tQueryTime\tItemRank\tURL"
NOON = at("03-10 12:00")


def as_text(line: tuple) -> str:
    return "\t".join("" if value is None else str(value) for value in line)


def group_lines_into_records(lines: list[tuple]) -> list[tuple]:
    records, current_search = [], None
    for user, raw_query, timestamp, *click in lines:
        is_click = any(value is not None for value in click)
        query = " ".join(raw_query.lower().split())
        if not is_click or current_search != (user, raw_query, timestamp):
            records.append(
                (
                    len(records) + 1,
                    user,
                    hashlib.md5(query.encode()).hexdigest(),
                    query,
                    raw_query,
                    timestamp,
                    [],
                )
            )
        if is_click:
            records[-1][-1].append((click[1], click[0], True))
        current_search = (user, raw_query, timestamp) if is_click else None
    return records


def write_log(folder, lines: list[tuple]) -> str:
    folder.mkdir()
    bounds = sorted([0, 1, 1, len(lines) // 3, len(lines) // 2, len(lines)])
    for name, (start, end) in zip(
        ["a", "b", "c.gz", "d+", "e"], pairwise(bounds), strict=True
    ):
        content = "".join(
            f"{text}\r\n" for text in [HEADER, *map(as_text, lines[start:end]), ""]
        ).encode()
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(folder)


@pytest.fixture(scope="module")
def lines():
    """Generate log lines for one search spanning many blocks, followed by random searches.

    Adjacent lines often have the same user, query and timestamp, or differ in only one of them.
    """
    rng = random.Random(0)
    lines = [("u", "long", NOON, rank, f"page {rank}") for rank in range(40, 0, -1)]
    for _ in range(300):
        timestamp = rng.choice([NOON, NOON.replace(microsecond=1), None])
        search = rng.choice(["u", None]), rng.choice(["u", "", ' "É  \\N']), timestamp
        clicks = [(), (None, None), (1, "p"), (1, "p"), (None, "p"), (3, None)]
        lines += [(*search, *rng.choice(clicks)) for _ in range(rng.randint(1, 3))]
    return lines


@pytest.mark.parametrize("lines_per_block", [1, 7, 2**16])
def test_lines_are_grouped_in_order_for_any_block_size(
    spark, lines, tmp_path, monkeypatch, lines_per_block
):
    monkeypatch.setattr(click_logs, "_LINES_PER_BLOCK", lines_per_block)
    with setting(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        records = (
            read_text_log(spark, [write_log(tmp_path / "raw", lines)], "clicks")
            .orderBy("seq")
            .collect()
        )
    assert [
        (*record[:-1], list(map(tuple, record[-1]))) for record in records
    ] == group_lines_into_records(lines)


def test_click_log_tables_and_reports_match_sql_on_equivalent_records(
    spark, lines, tmp_path, out
):
    write_log(tmp_path / "query_log.clicks", lines)
    records_dir = write_tables(
        tmp_path / "records", query_log=group_lines_into_records(lines)
    )
    report = workflows.query_log_to_reports(
        spark, str(tmp_path), out, file_format="clicks"
    )
    assert_matches_sql(report, records_dir, workflows_sql.QUERY_LOG_TO_REPORTS)
    searches = spark.read.parquet(f"{out}/search_events.parquet")
    assert_matches_sql(searches, records_dir, log_loading_sql.INGEST_SEARCH_EVENTS)


def test_malformed_lines_raise_or_are_quarantined_without_splitting_a_search(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(click_logs, "_LINES_PER_BLOCK", 2)
    malformed = {
        ("u", "q", "noon", 2, "b"): "unreadable time",
        ("u", "q", NOON, "second", "b"): "unreadable rank",
        ("u", "q", NOON, 2): "not 3 or 5 fields",
    }
    log_dir = write_log(
        tmp_path / "raw",
        [("u", "q", NOON, 1, "a"), *malformed, ("u", "q", NOON, 3, "c")],
    )
    with pytest.raises(ValueError, match="unreadable|fields"):
        log_loading.load_text_logs(spark, log_dir, out, "clicks")
    loaded = log_loading.load_text_logs(spark, log_dir, out, "clicks", quarantine=True)
    assert_same_rows(loaded.select("event_id", "doc_id"), [(1, "a"), (1, "c")])
    rejected = [row[1:] for row in read_table_rows(out, "rejected_lines")]
    assert_same_rows(
        rejected, [(reason, as_text(line)) for line, reason in malformed.items()]
    )


def test_header_only_files_produce_no_records(spark, tmp_path):
    assert (
        read_text_log(spark, [write_log(tmp_path / "raw", [])], "clicks").collect()
        == []
    )
