import gzip
import hashlib
import io
import tracemalloc
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from searchlens.llm import queries, queries_sql, warc
from tests.llm.texts import PAGES_SCHEMA, generate_text
from tests.support import assert_matches_sql, assert_same_rows, make_df, setting


def sha256(payload: bytes) -> str:
    return hashlib.sha256(payload).hexdigest()


def test_round_trip_matches_reference_sql_for_duplicates_and_edge_cases(
    spark, tmp_path, sample_dir
):
    # The last page's HTML and URL deliberately contain WARC syntax.
    payloads = [
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        None,
        "",
        *[generate_text(0, 400_000)] * 2,
        *["hot " * 40] * 300,
    ]
    rows = [
        (500 - n, f"http://a.example/{n}" if n % 3 else None, html)
        for n, html in enumerate(payloads)
    ]
    rows.append(
        (
            -1,
            "http://a.example/\r\nContent-Length: 1",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n",
        )
    )
    pages_df = make_df(
        spark,
        f"{PAGES_SCHEMA}, digest INT, payload INT",
        [(*row, 0, 0) for row in rows],
    )
    pages_df.repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    result_df = queries.archive_round_trip(
        spark, str(tmp_path), str(tmp_path / "crawl 1")
    )
    assert_matches_sql(result_df, tmp_path, queries_sql.ARCHIVE_ROUND_TRIP)
    assert result_df.filter("record_type = 'revisit'").count() == 301
    assert_matches_sql(
        queries.archive_round_trip(spark, sample_dir),
        sample_dir,
        queries_sql.ARCHIVE_ROUND_TRIP,
    )


@pytest.mark.parametrize("generated_code", ["true", "false"])
def test_payload_is_not_copied_per_chunk(spark, generated_code):
    # Copying the payload for every chunk would total 128 GB.
    pages_df = make_df(spark, PAGES_SCHEMA, [(1, "http://a.example/", "x" * 2**24)])
    with setting(spark, {"spark.sql.codegen.wholeStage": generated_code}):
        chunks_df = warc.build_page_chunks(pages_df, chunk_bytes=2**11)
        aggregations = [
            F.count("*"),
            F.sum(F.length("chunk")),
            F.count_if("is_last"),
            F.min(F.size("headers")),
        ]
        assert_same_rows(chunks_df.agg(*aggregations), [(2**13, 2**24, 1, 8)])


def test_chunks_have_cumulative_digests_and_can_be_rewritten(spark, tmp_path):
    payload = generate_text(1, 300, "ру").encode()
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(7, "http://a.example/", payload.decode())]
    )
    [entry] = warc.write_archives(
        warc.build_page_chunks(pages_df, chunk_bytes=333), str(tmp_path / "first")
    ).collect()
    compressed_record = (tmp_path / "first" / entry.archive).read_bytes()[
        entry.offset : entry.offset + entry.length
    ]
    header, block = gzip.decompress(compressed_record).split(b"\r\n\r\n", 1)
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4)) and block.endswith(
        payload + b"\r\n\r\n"
    )

    chunks_df = warc.read_chunks(spark, str(tmp_path / "first"), chunk_bytes=1_000)
    expected = [
        (
            n,
            end >= len(payload),
            payload[end - 1_000 : end],
            len(payload[:end]),
            sha256(payload[:end]),
        )
        for n, end in enumerate(range(1_000, len(payload) + 1_000, 1_000))
    ]
    assert_same_rows(
        chunks_df.select(
            "chunk_no", "is_last", "chunk", "payload_bytes", "payload_digest"
        ),
        expected,
    )
    warc.write_archives(chunks_df, str(tmp_path / "second"))
    [rewritten_path] = (tmp_path / "second").glob("*.warc.gz")
    assert gzip.decompress(rewritten_path.read_bytes()) == gzip.decompress(
        compressed_record
    )
    with pytest.raises(PythonException, match="out of order"):
        warc.write_archives(
            chunks_df.filter(F.col("chunk_no") != 1), str(tmp_path / "third")
        )
    assert warc.read_chunks(spark, str(tmp_path / "third")).count() == 0
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, str(tmp_path / "first"))


def test_reconstructs_pages_when_chunks_split_multibyte_characters(spark, out):
    long_html = generate_text(1, 3_000, "ру")
    payloads = [
        long_html,
        long_html,
        long_html,
        "<p>😀" * 40,
        "short",
        "short",
        "",
        None,
    ]
    rows = [(n, f"http://a.example/{n}", html) for n, html in enumerate(payloads)]
    rows += [rows[0], rows[1], (None, "http://b.example/", long_html)]
    warc.write_archives(
        warc.build_page_chunks(make_df(spark, PAGES_SCHEMA, rows).repartition(3)), out
    )
    chunks_df = warc.read_chunks(spark, out, chunk_bytes=101)
    assert_same_rows(
        warc.reconstruct_pages(chunks_df),
        [(n, url, html or "") for n, url, html in rows],
    )
    assert_same_rows(
        warc.reconstruct_pages(chunks_df.filter("headers['page-id'] = '2'")),
        [(2, "http://a.example/2", None)],
    )
    assert warc.reconstruct_pages(chunks_df.limit(0)).collect() == []


def test_reads_large_record_with_bounded_memory():
    size = 64 * 2**20
    archive = gzip.compress(
        b"WARC/1.0\r\nContent-Length: %d\r\n\r\n" % size + bytes(size) + b"\r\n\r\n", 1
    )
    tracemalloc.start()
    for *_, n_bytes, digest in warc._read_records(
        gzip.GzipFile(fileobj=io.BytesIO(archive)), 2**18, True
    ):
        pass
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (n_bytes, digest) == (size, sha256(bytes(size))) and peak_bytes < size / 20


def test_reads_third_party_archives_and_reports_corrupt_files(spark, tmp_path):
    # A synthetic uncompressed archive with folded and repeated headers, and a revisit record whose response is missing.
    archive = (
        b"WARC/1.0\nWARC-Type: warcinfo\nWARC-Record-ID: <a>\nNote: one\n two\nNOTE: three\nContent-Length: 2\n\nhi\n\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <b>\r\nWARC-Refers-To: <c>\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
    )
    (tmp_path / "a.warc").write_bytes(archive)
    chunks_df = warc.read_chunks(spark, str(tmp_path))
    expected = [("<a>", "one two, three", b"hi"), ("<b>", None, b"")]
    assert_same_rows(chunks_df.select("record_id", "headers.note", "chunk"), expected)
    assert_same_rows(warc.resolve_records(chunks_df), [("<b>", "revisit", *[None] * 6)])
    (tmp_path / "cut.warc").write_bytes(archive[: archive.index(b"hi") + 1])
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        warc.read_chunks(spark, str(tmp_path)).count()


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, out):
    html = "<p>" + "same " * 30
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (2, "x://a", html),
            (2, "x://a", html),
            (3, "x://b", html),
            (None, "x://c", html),
        ],
    )
    warc.write_archives(warc.build_page_chunks(pages_df), out)
    records_df = warc.resolve_records(warc.read_chunks(spark, out)).select(
        "page_id", "record_type", "refers_to_page"
    )
    assert_same_rows(
        records_df,
        [("2", "response", None)] * 2 + [("3", "revisit", "2"), (None, "revisit", "2")],
    )
    empty_dir = str(Path(out).with_name("empty"))
    assert (
        warc.write_archives(
            warc.build_page_chunks(make_df(spark, PAGES_SCHEMA, [])), empty_dir
        ).count()
        == 0
    )
    assert warc.resolve_records(warc.read_chunks(spark, empty_dir)).count() == 0
