"""Tests for JSON Lines and TSV logs and load row counts. The edge-case queries and malformed lines are synthetic."""

import gzip
import json
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from searchlens.plans import log_loading, log_loading_sql, pooling
from searchlens.sources import text_logs
from searchlens.sources.counts import REPORT_COUNTS_SETTING
from searchlens.sources.tables import Folder, Table
from tests.support import (
    Stop,
    assert_matches_sql,
    at,
    setting,
    stopping,
    read_table_rows,
    write_tables,
)

FIELDS = ("user_id", "query_id", "query", "query_orig", "time")
ITEM_FIELDS = ("doc_id", "rank", "clicked")
EDGE_CASE_TEXTS = [
    None,
    "",
    " a ",
    "\\N",
    "\\t",
    "\\\t",
    "a\\",
    "\\\\n",
    "\r\n",
    '"',
    "\ufeff",
    "\0",
    "\u2028é😀",
    "position",
]


def json_lines(records):
    for _, *values, items in records:
        item_dicts = items and [item and dict(zip(ITEM_FIELDS, item)) for item in items]
        yield json.dumps(
            {**dict(zip(FIELDS, values)), "items": item_dicts},
            default=lambda time: time.isoformat(),
        )


def tsv_lines(records):
    escapes = str.maketrans({"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"})
    for _, *values, items in records:
        for position, item in list(enumerate(items or [], 1)) or [(0, None)]:
            fields = [position, *values, *(item or [None] * 3)]
            yield "\t".join(
                "\\N" if field is None else str(field).translate(escapes)
                for field in fields
            )


LINE_SERIALIZERS = {"jsonl": json_lines, "tsv": tsv_lines}


def write_log(folder, file_format: str, records) -> str:
    """Write the log as unevenly sized files with unusual names, including empty, single-line and gzipped files."""
    lines = list(
        LINE_SERIALIZERS[file_format](sorted(records, key=lambda record: record[0]))
    )
    names = ["a 1", "a!2", "a+3", "a,4", "b.gz", "c", "d", "é"]
    bounds = [
        0,
        1,
        2,
        2,
        3,
        len(lines) // 3,
        len(lines) // 3 + 1,
        len(lines) - 2,
        len(lines),
    ]
    header = (
        ["\t".join(["position", *FIELDS, *ITEM_FIELDS])] if file_format == "tsv" else []
    )
    folder.mkdir(parents=True)
    for name, (start, end) in reversed(list(zip(names, pairwise(bounds), strict=True))):
        content = "".join(
            f"{line}\n" for line in [*header, *lines[start:end], ""]
        ).encode()
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(folder)


@pytest.fixture(scope="module")
def records(awkward):
    long_record = (
        -99,
        "u",
        "h",
        "spans four files",
        "",
        at("03-01"),
        [(str(n), n, n % 2 == 0) for n in range(6)],
    )
    edge_cases = [
        (5_000 + n, text, text, text, text, None, [(text, 1, True)])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicates = [
        (6_000 + n, *long_record[1:6], long_record[6][: n // 2]) for n in range(6)
    ]
    return [long_record, *awkward["query_log"], *edge_cases, *duplicates]


@pytest.mark.parametrize("file_format", LINE_SERIALIZERS)
def test_text_load_matches_parquet_load_regardless_of_file_splits(
    spark, records, tmp_path, out, monkeypatch, capsys, file_format
):
    monkeypatch.setattr(text_logs, "_LINES_PER_BLOCK", 7)
    log_dir = write_log(tmp_path / "raw files", file_format, records)
    source = write_tables(tmp_path, query_log=records)
    with setting(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        loaded_df = log_loading.load_text_logs(spark, log_dir, out, file_format)
    assert_matches_sql(loaded_df, source, log_loading_sql.INGEST_QUERY_LOG)
    counts = [
        f"rows in {name}.parquet: {len(read_table_rows(out, name))}"
        for name in ("search_events", "click_events")
    ]
    assert capsys.readouterr().err.splitlines() == counts


@pytest.mark.parametrize("file_format", LINE_SERIALIZERS)
def test_load_with_limit_is_idempotent_after_crash(
    spark, records, tmp_path, out, monkeypatch, file_format
):
    write_log(tmp_path / f"query_log.{file_format}", file_format, records)
    reference_dir = write_tables(
        tmp_path / "first", query_log=sorted(records, key=lambda record: record[0])[:40]
    )
    with stopping(monkeypatch, Table, "write", after=True), pytest.raises(Stop):
        log_loading.ingest_query_log(spark, str(tmp_path), out, 40, file_format)
    loaded_df = log_loading.ingest_query_log(spark, str(tmp_path), out, 40, file_format)
    assert_matches_sql(loaded_df, reference_dir, log_loading_sql.INGEST_QUERY_LOG)


def test_appends_log_delivery_from_tsv(spark, awkward, tmp_path):
    source = write_tables(
        tmp_path,
        **{
            name: awkward[name]
            for name in ("search_events", "click_events", "query_log")
        },
    )
    write_log(tmp_path / "query_log.tsv", "tsv", awkward["query_log"])
    appended_df = log_loading.append_log_delivery(spark, source, file_format="tsv")
    assert_matches_sql(appended_df, source, log_loading_sql.APPEND_LOG_DELIVERY)


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda lines: lines[1:], "lacks a line"),
        (lambda lines: lines[:2] + lines[3:], "lacks a line"),
        (
            lambda lines: [lines[0], lines[1].replace("spans", "other")],
            "one of another record",
        ),
        (lambda lines: [lines[0] + "\tmore"], "not 9 fields in log"),
        (lambda lines: [lines[0].replace("2024", "soon")], "unreadable time in log"),
    ],
    ids=["no first line", "a hole", "mixed records", "too many fields", "bad time"],
)
def test_malformed_tsv_fails_load_before_any_table_is_written(
    spark, records, tmp_path, out, damage, complaint
):
    (tmp_path / "log").write_text("\n".join(damage(list(tsv_lines(records[:1])))))
    with pytest.raises(Exception, match=complaint):
        log_loading.load_text_logs(spark, str(tmp_path), out, "tsv", files=["l*"])
    assert Folder(spark, out).find("search_events") is None


@pytest.mark.parametrize("file_format", LINE_SERIALIZERS)
def test_quarantines_malformed_lines_without_affecting_adjacent_records(
    spark, records, tmp_path, out, monkeypatch, file_format
):
    monkeypatch.setattr(text_logs, "_LINES_PER_BLOCK", 7)
    valid_lines = list(
        LINE_SERIALIZERS[file_format]([(0, "stranger", *records[0][2:])])
    )
    malformed_cases = {
        "jsonl": [
            [valid_lines[0][:30]],
            [valid_lines[0].replace("2024", "soon")],
            ["no JSON at all", '{"items": 3}'],
        ],
        "tsv": [
            valid_lines[1:],
            valid_lines[:2] + valid_lines[3:],
            [valid_lines[0].replace("2024", "soon"), *valid_lines[1:]],
            ["one field"],
        ],
    }[file_format]
    lines, malformed_lines = [], []
    for n, record in enumerate(sorted(records, key=lambda record: record[0])):
        malformed_lines += (
            injected_lines := (
                malformed_cases[n // 5 % len(malformed_cases)] if n % 5 == 0 else []
            )
        )
        lines += [*injected_lines, *LINE_SERIALIZERS[file_format]([record])]
    (tmp_path / "log").write_text("\n".join(lines), encoding="utf-8")
    with pytest.raises(ValueError, match="in log: "):
        log_loading.load_text_logs(spark, str(tmp_path), out, file_format, ["log"])

    loaded_df = log_loading.load_text_logs(
        spark, str(tmp_path), out, file_format, ["log"], quarantine=True
    )
    assert_matches_sql(
        loaded_df,
        write_tables(tmp_path, query_log=records),
        log_loading_sql.INGEST_QUERY_LOG,
    )
    files, errors, contents = zip(*read_table_rows(out, "rejected_lines"))
    assert sorted(map(str.lower, contents)) == sorted(map(str.lower, malformed_lines))
    assert all(errors) and all(file.endswith("/log") for file in files)


@pytest.mark.parametrize(
    ("file_format", "compression"), [("jsonl", "gzip"), ("tsv", None)]
)
def test_exported_log_round_trips(
    spark, records, tmp_path, out, file_format, compression
):
    source = write_tables(tmp_path, query_log=records)
    lines_df = log_loading.export_text_log(spark, source, out, file_format, compression)
    assert (
        lines_df.count() == len(list(LINE_SERIALIZERS[file_format](records)))
        and len(lines_df.inputFiles()) > 1
    )
    loaded_df = log_loading.ingest_query_log(spark, out, file_format=file_format)
    assert_matches_sql(loaded_df, source, log_loading_sql.INGEST_QUERY_LOG)


@pytest.mark.parametrize("file_format", LINE_SERIALIZERS)
def test_empty_log_produces_empty_tables(spark, tmp_path, capsys, file_format):
    (tmp_path / "log").touch()
    assert (
        log_loading.load_text_logs(
            spark, str(tmp_path), file_format=file_format
        ).collect()
        == []
    )
    assert "rows in search_events.parquet: 0" in capsys.readouterr().err


def test_write_counts_need_no_extra_job_and_can_be_disabled(spark, out, capsys):
    folder = Folder(spark, out)
    sc = spark.sparkContext
    sc.setJobGroup(out, "one counted write")
    folder.write("numbers", spark.range(10), even=F.col("id") % 2 == 0)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(out)) == 1
    with setting(spark, {REPORT_COUNTS_SETTING: "false"}):
        folder.write("numbers", spark.range(3))
    assert capsys.readouterr().err.splitlines() == [
        "rows in numbers.parquet: 10",
        "even in numbers.parquet: 5",
    ]


def test_build_judge_set_reports_row_and_claim_counts(spark, awkward_dir, out, capsys):
    pool_rows = pooling.build_judge_set(spark, awkward_dir, out).collect()
    counts = {
        "rows": len(pool_rows),
        "claims": len({row.query_id for row in pool_rows}),
    }
    expected = [f"{name} in judge_set.parquet: {n}" for name, n in counts.items()]
    assert capsys.readouterr().err.splitlines()[:2] == expected
