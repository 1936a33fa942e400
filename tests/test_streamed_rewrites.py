"""Test streaming query rewrites with late records, and event ID assignment for text logs, on synthetic searches."""

import json
import random
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from searchlens.sources.batch_tables import AppendTable
from searchlens.streaming import search_log
from tests.support import (
    assert_same_rows,
    at,
    setting,
    stopping,
    read_table_rows,
    write_parquet_file,
)


def make_record(
    seq: int, text: str | None, time, clicked: bool = False, user: str | None = "u"
) -> tuple:
    return seq, user, None, text, text, time, [("page", 1, clicked)]


def run_reformulation_stream(
    spark, source: Path, out: str, records: list[tuple], **options
):
    landing_dir = source / "query_log.parquet"
    write_parquet_file(
        landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
        "query_log",
        records,
    )
    return search_log.stream_reformulation_pairs(
        spark, str(source), out, min_rewrites=1, **options
    )


def write_jsonl_file(source: Path, filename: str, texts) -> None:
    (source / "query_log.jsonl").mkdir(exist_ok=True)
    lines = [
        json.dumps({"user_id": "u", "query": text, "time": "2024-03-01T10:00:00"})
        for text in texts
    ]
    (source / "query_log.jsonl" / filename).write_text("\n".join(lines))


def test_late_search_retracts_rewrite_across_midnight_without_touching_other_partitions(
    spark, tmp_path, out
):
    first_batch = [
        make_record(1, "a", at("03-01 23:50")),
        make_record(2, "c", at("03-02 00:20"), clicked=True),
    ]
    first_batch += [
        make_record(3, "x", at("04-01 10:00")),
        make_record(4, "y", at("04-01 10:00")),
    ]
    unaffected_pair = ("x", "y", 1, 1, 0.0)
    assert_same_rows(
        run_reformulation_stream(spark, tmp_path, out, first_batch),
        [("a", "c", 1, 1, 1.0), unaffected_pair],
    )
    april_files = set(Path(out).glob("query_rewrites.parquet/day=2024-04-01/part-*"))

    after_late_search = run_reformulation_stream(
        spark, tmp_path, out, [make_record(5, "b", at("03-02 00:10"))]
    )
    assert_same_rows(
        after_late_search,
        [("a", "b", 1, 1, 0.0), ("b", "c", 1, 1, 1.0), unaffected_pair],
    )
    after_blank_search = run_reformulation_stream(
        spark, tmp_path, out, [make_record(6, " ", at("03-02 00:00"))]
    )
    assert_same_rows(after_blank_search, [("b", "c", 1, 1, 1.0), unaffected_pair])
    assert april_files and april_files == set(
        Path(out).glob("query_rewrites.parquet/day=2024-04-01/part-*")
    )
    with pytest.raises(ValueError, match="was begun with"):
        search_log.stream_reformulation_pairs(spark, str(tmp_path), out, gap_minutes=5)


def test_hot_user_rewrites_match_reference_with_out_of_order_and_duplicate_records(
    spark, tmp_path, out, hot_groups
):
    rng, gap = random.Random(0), timedelta(minutes=7)
    times = [
        at("03-09 20:00") + timedelta(minutes=rng.randrange(600)) for _ in range(300)
    ] + [None]
    texts = ["a", "b", "c", "", None]
    users = ["gateway", "gateway", "u", None]
    records = [
        make_record(n, rng.choice(texts), time, n % 3 == 0, rng.choice(users))
        for n, time in enumerate(times)
    ]
    for batch in (records[:290], records[280:]):
        run_reformulation_stream(spark, tmp_path, out, batch, gap_minutes=7)

    sorted_searches = sorted(
        (user, time, seq, text, seq % 3 == 0)
        for seq, user, _, text, _, time, _ in records[:-1]
        if user
    )
    expected = [
        (user, time, seq, text, next_text, next_clicked)
        for (user, time, seq, text, clicked), (
            next_user,
            next_time,
            _,
            next_text,
            next_clicked,
        ) in pairwise(sorted_searches)
        if user == next_user
        and next_time - time <= gap
        and not clicked
        and text
        and next_text
        and text != next_text
    ]
    assert len(expected) > 10
    assert_same_rows(read_table_rows(out, "query_rewrites"), expected)


def test_empty_log_has_no_rewrites(spark, empty_dir):
    assert search_log.stream_reformulation_pairs(spark, empty_dir).collect() == []


def test_jsonl_timestamp_ties_are_broken_by_line_order(spark, tmp_path, out):
    write_jsonl_file(tmp_path, "log.jsonl", "cab")
    pairs = search_log.stream_reformulation_pairs(
        spark, str(tmp_path), out, min_rewrites=1, file_format="jsonl"
    )
    assert_same_rows(pairs.select("from_query", "to_query"), [("c", "a"), ("a", "b")])


def test_jsonl_event_ids_are_stable_across_file_splits_and_crash_recovery(
    spark, tmp_path, out, monkeypatch
):
    texts = [f"query {n}" for n in range(1, 61)]
    write_jsonl_file(tmp_path, "b.jsonl", texts[:40])
    with setting(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        search_log.stream_log_ingest(spark, str(tmp_path), out, "jsonl")
    write_jsonl_file(tmp_path, "a.jsonl", [*texts[40:], texts[0]])
    with stopping(monkeypatch, AppendTable, "append", after=True), pytest.raises(
        StreamingQueryException
    ):
        search_log.stream_log_ingest(spark, str(tmp_path), out, "jsonl")
    searches = search_log.stream_log_ingest(spark, str(tmp_path), out, "jsonl")
    assert_same_rows(
        searches.select("event_id", "query_norm"), list(enumerate(texts, 1))
    )
