"""Read and write WARC archives (ISO 28500) as a table of chunks, so that records of any size use bounded memory.

A record is one or more rows with its ``record_id`` and a zero-based ``chunk_no``, the last one marked ``is_last``. Each
row has the record's ``headers``, keyed by lower-case name, and a ``chunk`` of the payload; the first also has the
``http_head`` that precedes the payload. Rows read from an archive carry the payload's cumulative length and SHA-256, so
a record's last row describes the whole payload without reassembling it.

Tasks stream the archives through PyArrow's file systems, which must be able to access the directory.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.batches import (
    ddl_to_arrow_schema,
    clean_text,
    file_system,
    build_record_batch,
)
from searchlens.llm.corpus import join_to_pages
from searchlens.operators.joins import broadcast_if_small, lookup_join
from searchlens.sources.files import Location
from searchlens.sources.scratch import materialize

CHUNK_BYTES = 2**20

_CHUNK_SCHEMA = (
    "archive STRING, record_no BIGINT, record_id STRING, chunk_no BIGINT, is_last BOOLEAN, "
    "headers MAP<STRING, STRING>, http_head BINARY, chunk BINARY, payload_bytes BIGINT, payload_digest STRING"
)
_INDEX_SCHEMA = "archive STRING, record_id STRING, offset BIGINT, length BIGINT"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ACRONYM_PATTERN = re.compile(r"\b(?:Warc|Id|Ip|Uri)\b")
_CONTROL_CHARACTER_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_MAX_HEAD_BYTES = 16 * 2**20
_BATCH_BYTES = 4 * 2**20
_BYTES_PER_ROW = 1_024


def _record_uuid(*key_columns: Column) -> Column:
    """Return a name-based UUID, so that retries write the same record and a revisit can reference its response."""
    digest = F.md5(
        F.to_json(F.array(*[column.cast("string") for column in key_columns]))
    )
    return F.regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _split_payload(payload: Column, chunk_bytes: int) -> Column:
    """Split a binary value into an array of one or more chunks."""

    def split_into_chunks(value: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(value), F.lit(1)), F.lit(chunk_bytes)
        )
        return F.transform(starts, lambda start: F.substring(value, start, chunk_bytes))

    # Bind the payload to a lambda argument so it is read once; a column would be copied from its row for every chunk.
    return F.transform(F.array(payload), split_into_chunks)[0]


def build_page_chunks(
    pages: DataFrame,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Convert each (page_id, url, html) row to a chunked WARC record, with the id in the ``page-id`` header.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response and
    the others become revisits, which reference it and have no payload. Null ids sort last, and rows tied for the
    smallest id are all responses. Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Duplicate
    rows produce identical records, other columns are ignored, and empty input returns no rows.
    """
    date = F.lit(
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    uri = F.coalesce(F.nullif(clean_text("url"), F.lit("")), F.lit("about:blank"))
    rows = pages.select(
        "page_id",
        uri.alias("uri"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    rows = rows.withColumn(
        "record_id", _record_uuid(F.col("page_id"), F.col("uri"), F.col("digest"))
    )

    first_page = F.min(
        F.struct(F.isnull("page_id"), "page_id", "record_id", "uri")
    ).alias("first")
    digest_groups = (
        rows.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page, F.count("*").alias("n"))
    )
    originals = digest_groups.filter(F.col("n") > 1).select(
        "digest", "first.page_id", "first.record_id", "first.uri"
    )
    originals = materialize(
        originals.toDF("digest", "first_page", "first_record", "first_uri")
    )
    rows = join_to_pages(rows, originals, "digest")

    is_revisit = F.col("first_record").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("first_page")
    )
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_head = F.concat(
        F.lit(http_prefix), F.length("payload").cast("string"), F.lit("\r\n\r\n")
    ).cast("binary")
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "warc-type": F.when(is_revisit, "revisit").otherwise("response"),
        "warc-record-id": F.col("record_id"),
        "warc-date": date,
        "warc-target-uri": F.col("uri"),
        "warc-payload-digest": F.concat(F.lit("sha256:"), "digest"),
        "warc-profile": F.when(is_revisit, _REVISIT_PROFILE),
        "warc-refers-to": F.when(is_revisit, F.col("first_record")),
        "warc-refers-to-target-uri": F.when(is_revisit, F.col("first_uri")),
        "warc-refers-to-date": F.when(is_revisit, date),
        "page-id": F.col("page_id").cast("string"),
        "content-type": F.lit("application/http; msgtype=response"),
        "content-length": (F.length(http_head).cast("long") + F.length(body)).cast(
            "string"
        ),
    }
    headers = F.create_map(
        *chain.from_iterable((F.lit(name), value) for name, value in fields.items())
    )
    records = rows.select(
        "record_id",
        F.map_filter(headers, lambda _, value: value.isNotNull()).alias("headers"),
        http_head.alias("http_head"),
        _split_payload(body, chunk_bytes).alias("chunks"),
    )
    # Count the chunks first: any column used after the explode is copied into every row, so the payload must not be.
    records = records.withColumn("n_chunks", F.size("chunks"))
    chunk_no = F.col("chunk_no").cast("long")
    return records.select(
        "*", F.posexplode_outer("chunks").alias("chunk_no", "chunk")
    ).select(
        "record_id",
        chunk_no.alias("chunk_no"),
        (chunk_no == F.col("n_chunks") - 1).alias("is_last"),
        "headers",
        F.when(chunk_no == 0, F.col("http_head")).alias("http_head"),
        "chunk",
    )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _BYTES_PER_ROW + sum(
            len(value) for value in row if isinstance(value, bytes)
        )
        if buffered_bytes >= _BATCH_BYTES:
            yield build_record_batch(list(map(list, zip(*buffer))), schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield build_record_batch(list(map(list, zip(*buffer))), schema)


def _serialize_headers(headers: dict[str, str], name_cache: dict[str, str]) -> bytes:
    """Serialize a WARC header block, percent-encoding control characters so that values cannot inject line breaks."""
    lines = ["WARC/1.1"]
    for name, value in headers.items():
        if name not in name_cache:
            name_cache[name] = _ACRONYM_PATTERN.sub(
                lambda match: match[0].upper(), name.title()
            )
        lines.append(
            f"{name_cache[name]}: "
            + _CONTROL_CHARACTER_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", value
            )
        )
    return "\r\n".join([*lines, "", ""]).encode()


def _write_records(
    chunks: Iterator[tuple], archive: pa.NativeFile, compression_level: int
) -> Iterator[tuple[str, int, int]]:
    """Write each record as a separate gzip member, and yield its id, offset and length."""
    name_cache, expected_chunk = {}, None
    for record_id, chunk_no, is_last, headers, http_head, chunk in chunks:
        if (record_id, chunk_no) != (expected_chunk or (record_id, 0)):
            raise ValueError(f"chunk {chunk_no} of {record_id} is out of order")
        if chunk_no == 0:
            compressor = zlib.compressobj(compression_level, wbits=31)
            offset = archive.tell()
            headers = dict(headers)
            archive.write(
                compressor.compress(
                    _serialize_headers(headers, name_cache) + (http_head or b"")
                )
            )
            remaining = int(headers["content-length"]) - len(http_head or b"")
        archive.write(compressor.compress(chunk))
        remaining -= len(chunk)
        expected_chunk = None if is_last else (record_id, chunk_no + 1)
        if is_last:
            if remaining:
                raise ValueError(
                    f"the chunks of {record_id} do not add up to its content length"
                )
            archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            yield record_id, offset, archive.tell() - offset
    if expected_chunk:
        raise ValueError(f"the last chunk of {expected_chunk[0]} is missing")


def write_archives(
    chunks: DataFrame, output_dir: str, compression_level: int = 1
) -> DataFrame:
    """Write each partition of a chunk table as one ``.warc.gz`` file in a new or empty directory.

    A record's chunks must be contiguous and in order, as produced by ``build_page_chunks`` and ``read_chunks``. Returns
    each record's ``archive, record_id, offset, length``, which are also stored as ``index.parquet`` once all files are
    written. Each archive is committed by renaming a temporary file to a deterministic name, so retrying a task after
    executor loss does not duplicate records.
    """
    target = Location(chunks.sparkSession, output_dir)
    if any(target.child_names()):
        raise FileExistsError(f"{target} is not empty")
    uri = target.qualified()
    schema = ddl_to_arrow_schema(_INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        rows = (
            row
            for batch_slice in slices
            for row in zip(*batch_slice.to_pydict().values())
        )
        if (first_row := next(rows, None)) is None:
            return
        task, (fs, path) = TaskContext.get(), file_system(uri)
        name = f"part-{task.partitionId():05}.warc.gz"
        temp_path = f"{path}/.{name}.{task.taskAttemptId()}.draft"
        fs.create_dir(path)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as archive:
            index_entries = _write_records(
                chain([first_row], rows), archive, compression_level
            )
            yield from _to_record_batches(
                ((name, *entry) for entry in index_entries), schema
            )
        fs.move(temp_path, f"{path}/{name}")

    projected = chunks.select(
        "record_id", "chunk_no", "is_last", "headers", "http_head", "chunk"
    )
    projected.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        str(target / "index.parquet")
    )
    return chunks.sparkSession.read.schema(_INDEX_SCHEMA).parquet(
        str(target / "index.parquet")
    )


def _read_header_block(stream: io.BufferedIOBase, limit: int) -> bytes:
    """Read up to and including the first blank line, or at most ``limit`` bytes."""
    lines = []
    while limit and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _read_headers(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """Return the next record's headers, or None at EOF. Values of a repeated header are joined with commas."""
    while (version := stream.readline(64)) in (b"\r\n", b"\n"):
        pass
    if not version:
        return None
    header_block = _read_header_block(stream, _MAX_HEAD_BYTES).decode(errors="replace")
    headers = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", header_block).rstrip().split("\n"):
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if (
        not version.startswith(b"WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("a record lacks its version line or its content length")
    return headers


def _read_records(
    stream: io.BufferedIOBase, chunk_bytes: int, with_payload: bool
) -> Iterator[tuple]:
    for record_no in count():
        if (headers := _read_headers(stream)) is None:
            return
        remaining = int(headers["content-length"])
        is_http = headers.get("content-type", "").lower().startswith("application/http")
        http_head = (
            _read_header_block(stream, min(remaining, _MAX_HEAD_BYTES))
            if is_http
            else b""
        )
        remaining = remaining - len(http_head)
        n_bytes = 0
        digest = hashlib.sha256()
        for chunk_no in range(max(1, -(-remaining // chunk_bytes))):
            chunk = stream.read(read_size := min(remaining, chunk_bytes))
            if len(chunk) < read_size:
                raise EOFError("the archive ends inside a record")
            digest.update(chunk)
            remaining = remaining - read_size
            n_bytes = n_bytes + read_size
            content = (None if chunk_no else http_head, chunk if with_payload else None)
            metadata = (
                record_no,
                headers.get("warc-record-id"),
                chunk_no,
                remaining == 0,
            )
            yield *metadata, list(
                headers.items()
            ), *content, n_bytes, digest.hexdigest()


def read_chunks(
    spark: SparkSession,
    input_dir: str,
    chunk_bytes: int = CHUNK_BYTES,
    with_payload: bool = True,
) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files as a chunk table, with ``archive`` and ``record_no``.

    Each file is streamed by one task. An empty payload is one empty chunk. If ``with_payload`` is false, chunks are
    hashed but returned as null. A corrupt archive fails the job with an error naming the file, to avoid losing records.
    """
    schema = ddl_to_arrow_schema(_CHUNK_SCHEMA)

    def read_archive(uri: str) -> Iterator[tuple]:
        fs, path = file_system(uri)
        with fs.open_input_stream(
            path, compression=None, buffer_size=CHUNK_BYTES
        ) as raw:
            stream = (
                gzip.GzipFile(fileobj=raw, mode="rb")
                if path.endswith(".gz")
                else io.BufferedReader(raw)
            )
            try:
                yield from (
                    (uri, *row)
                    for row in _read_records(stream, chunk_bytes, with_payload)
                )
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{uri} is damaged: {error}") from error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["file_path"].to_pylist())
        return _to_record_batches(chain.from_iterable(map(read_archive, uris)), schema)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    return archives.select("_metadata.file_path").mapInArrow(
        read_partition, _CHUNK_SCHEMA
    )


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return one row of payload metadata per response or revisit in the output of ``read_chunks``.

    The columns are ``record_id, record_type, url, page_id, payload_bytes, payload_digest, refers_to_page, digest_ok``.
    A revisit takes the length, digest and page id of its response, or nulls if that is missing from the archives.
    ``digest_ok`` is whether the payload matches the SHA-256 declared in the record, or null if none is declared.
    """
    get_header = F.col("headers").getItem
    records = chunks.filter(
        F.col("is_last") & get_header("warc-type").isin("response", "revisit")
    ).select(
        "record_id",
        get_header("warc-type").alias("record_type"),
        get_header("warc-target-uri").alias("url"),
        get_header("page-id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        get_header("warc-refers-to").alias("response_id"),
        F.regexp_substr(
            get_header("warc-payload-digest"), F.lit("(?<=^sha256:)[0-9a-f]{64}$")
        ).alias("stated_digest"),
    )
    records = materialize(records)
    payload_columns = ["payload_bytes", "payload_digest"]
    responses = records.filter(F.col("record_type") == "response")
    originals = responses.select("record_id", "page_id", *payload_columns).toDF(
        "response_id", "refers_to_page", *payload_columns
    )
    originals = originals.dropna(subset="response_id").dropDuplicates(["response_id"])
    revisits = lookup_join(
        records.filter(F.col("record_type") == "revisit").drop(*payload_columns),
        originals,
        "response_id",
    )
    resolved = responses.unionByName(revisits, allowMissingColumns=True)
    resolved = resolved.withColumn(
        "digest_ok", F.col("stated_digest") == F.col("payload_digest")
    )
    return resolved.drop("response_id", "stated_digest")


def reconstruct_pages(chunks: DataFrame) -> DataFrame:
    """Return a (page_id, url, html) row per response or revisit in a chunk table that was read with payloads.

    This is the inverse of ``build_page_chunks``, for operators that need a page as a single value. The payload is
    decoded as stored, as UTF-8 with U+FFFD for invalid bytes. Only multi-chunk records are shuffled for reassembly. A
    revisit takes the HTML of its response, or null if that is missing from the archives. A record without a ``page-id``
    header gets a null id.
    """
    get_header = F.col("headers").getItem
    page_columns = ["record_id", "page_id", "url"]
    rows = chunks.filter(
        get_header("warc-type").isin("response", "revisit")
    ).withColumns(
        {
            "is_revisit": get_header("warc-type") == "revisit",
            "is_whole": (F.col("chunk_no") == 0) & F.col("is_last"),
            "page_id": get_header("page-id").try_cast("long"),
            "url": get_header("warc-target-uri"),
            "response_id": get_header("warc-refers-to"),
        }
    )
    rows = materialize(rows.drop("headers", "http_head", "payload_digest"))
    grouped_chunks = rows.filter("NOT is_revisit AND NOT is_whole").groupBy(
        "archive", "record_no", *page_columns
    )
    reassembled = materialize(
        grouped_chunks.agg(
            F.expr("listagg(chunk) WITHIN GROUP (ORDER BY chunk_no)").alias("chunk")
        )
    )
    html = clean_text(F.col("chunk").cast("string")).alias("html")
    responses = (
        rows.filter("NOT is_revisit AND is_whole")
        .select(*page_columns, html)
        .union(reassembled.select(*page_columns, html))
    )

    revisits = rows.filter("is_revisit AND is_last").select(
        F.col("response_id").alias("record_id"), "page_id", "url"
    )
    referenced_ids = broadcast_if_small(
        materialize(revisits.select("record_id").distinct())
    )
    originals = (
        responses.join(referenced_ids, "record_id", "left_semi")
        .groupBy("record_id")
        .agg(F.min("html").alias("html"))
    )
    return responses.unionByName(
        join_to_pages(revisits, materialize(originals), "record_id")
    ).drop("record_id")
