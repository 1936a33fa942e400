"""Read tables as file streams and run streaming queries until all available data is processed."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from searchlens.sources.files import Location
from searchlens.sources.formats import JSON_READ_OPTIONS, write_table
from searchlens.sources.lines import number_lines_in_file_order
from searchlens.sources.scratch import Workspace
from searchlens.sources.tables import Folder

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 1_000
_BYTES_PER_CHUNK = 8 * 2**20
# By default Spark ignores files more than a week older than the newest, which could skip files restored from an archive.
_UNLIMITED_FILE_AGE = "36500d"
# The column holding the source file path and block offset of a record read from a text file.
_ORIGIN_COLUMN = "origin"

# Receives a micro-batch DataFrame and its batch id.
BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Feed:
    """A configured stream writer and a callable that reads its current output."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.result()


def get_checkpoint_location(out: Folder, name: str) -> Location:
    """Return the checkpoint directory for a stream's progress and state."""
    return out.location / "checkpoints" / name


def foreach_batch(
    stream: DataFrame, out: Folder, name: str, write_batch: BatchWriter
) -> DataStreamWriter:
    """Pass each batch's new or updated rows to ``write_batch``. The last batch may be replayed after a restart."""
    checkpoint = str(get_checkpoint_location(out, name))
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )


def foreach_stateful_batch(
    stream: DataFrame, out: Folder, name: str, write_batch: BatchWriter
) -> DataStreamWriter:
    """Like ``foreach_batch``, but materialize each batch first so that the stream's state is updated exactly once."""

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(out.spark) as workspace:
            write_batch(workspace.materialize(batch_df), batch_id)

    return foreach_batch(stream, out, name, materialize_and_write)


def foreach_numbered_batch(
    records: DataFrame, out: Folder, name: str, write_batch: BatchWriter
) -> DataStreamWriter:
    """Like ``foreach_batch``, but assign ``seq`` to records from ``read_query_log_stream`` that need one.

    Records from text files are numbered from 1 by batch, file name and line. Each batch's last ``seq`` is saved in the
    checkpoint directory, so a replayed batch gets the same numbers.
    """
    last_seq_dir = get_checkpoint_location(out, name) / "last_seq"
    fields = records.drop("seq", _ORIGIN_COLUMN).columns

    def number_and_write(batch_df: DataFrame, batch_id: int) -> None:
        seq_offset = (last_seq_dir / str(batch_id - 1)).read_json() if batch_id else 0
        with Workspace(out.spark) as workspace:
            lines = number_lines_in_file_order(
                batch_df, fields, workspace.materialize, _ORIGIN_COLUMN
            )
            if not (last_seq_file := last_seq_dir / str(batch_id)).exists():
                last_seq_file.create_json(seq_offset + lines.count())
            write_batch(
                lines.select((F.col("line") + seq_offset).alias("seq"), *fields),
                batch_id,
            )

    return foreach_batch(
        records,
        out,
        name,
        number_and_write if _ORIGIN_COLUMN in records.columns else write_batch,
    )


def _read_file_stream(
    landing_dir: Location, file_format: str, schema: StructType, **options: object
) -> DataFrame:
    spark = landing_dir.spark
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": _UNLIMITED_FILE_AGE,
        **options,
    }
    n_files = len(
        spark.read.load(
            str(landing_dir), file_format, schema, recursiveFileLookup=True
        ).inputFiles()
    )
    files_per_batch = min(max(n_files // MIN_BATCHES, 1), MAX_FILES_PER_BATCH)
    return spark.readStream.load(
        str(landing_dir),
        file_format,
        schema,
        **options,
        maxFilesPerTrigger=files_per_batch,
    )


def read_table_stream(
    source: Folder, name: str, out: Folder, **options: object
) -> DataFrame:
    """Read a source table as a file stream. A backlog is split into batches to limit reprocessing after a failure.

    A directory table is monitored in place. A single-file table is split into several files on first use.
    """
    table = source.table(name)
    landing_path = table.location
    if landing_path.is_file():
        landing_path = out.location / "arrivals" / name
        if not landing_path.is_complete():
            n_partitions = MIN_BATCHES * math.ceil(
                table.location.size() / _BYTES_PER_CHUNK
            )
            write_table(table.read().repartition(n_partitions), str(landing_path))
    return _read_file_stream(landing_path, "parquet", table.schema, **options)


def read_query_log_stream(
    source: Folder, out: Folder, file_format: str = "parquet"
) -> DataFrame:
    """The raw log as a stream, from ``query_log.parquet`` or from the files that land in ``query_log.jsonl``.

    JSON Lines may be compressed, and their records need no ``seq``. A line that cannot be read stops the stream before
    its batch changes any table; once the file is mended, the next start takes that batch in. TSV cannot be streamed, as
    a record may run on into a file that has not come yet.
    """
    if file_format == "parquet":
        return read_table_stream(source, "query_log", out)
    if file_format != "jsonl":
        raise ValueError(
            f"a streamed log's format must be one of parquet, jsonl, not {file_format!r}"
        )
    schema = source.table("query_log").schema
    records = _read_file_stream(
        source.location / "query_log.jsonl",
        "json",
        schema,
        **JSON_READ_OPTIONS,
        mode="FAILFAST",
    )
    return records.withColumn(
        _ORIGIN_COLUMN, F.struct("_metadata.file_path", "_metadata.file_block_start")
    )
