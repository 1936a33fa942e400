"""Read and write raw query logs as text files, where sequence numbers are implied by record order.

In ``jsonl`` each line is a record with the fields of ``query_log``. In ``tsv`` each line is one item of a record, with
the ``TSV_COLUMNS``: positions are 1-based, a record without items is one line at position 0, and a record may span
files. TSV encodes null as ``\\N`` and escapes tab, line feed, carriage return and backslash as ``\\t``, ``\\n``,
``\\r`` and ``\\\\``, so that files are splittable at any line. Header lines and empty lines are skipped.

The flat ``clicks`` format from ``click_logs`` is read-only, because writing it would lose unclicked items. In all
formats, files are ordered by path.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from searchlens.operators.joins import broadcast_if_small, union_by_name
from searchlens.operators.skew import Transform, get_shuffle_partitions
from searchlens.sources.click_logs import read_click_log
from searchlens.sources.files import Location
from searchlens.sources.formats import (
    JSON_READ_OPTIONS,
    JSON_WRITE_OPTIONS,
    check_layout,
    check_not_input,
)
from searchlens.sources.lines import number_lines_in_file_order
from searchlens.sources.schemas import SCHEMAS
from searchlens.sources.scratch import materialize

TEXT_FORMATS = ("jsonl", "tsv")
READABLE_FORMATS = (*TEXT_FORMATS, "clicks")
TSV_COLUMNS = (
    "position INT, user_id STRING, query_id STRING, query STRING, query_orig STRING, time TIMESTAMP_NTZ, "
    "doc_id STRING, rank INT, clicked BOOLEAN"
)
# The TSV null marker, and the characters that must be escaped in addition to the backslash.
TSV_NULL = r"\N"
TSV_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}

_RECORD_FIELDS = ("user_id", "query_id", "query", "query_orig", "time")
_ITEM_FIELDS = ("doc_id", "rank", "clicked")
_LINES_PER_BLOCK = 2**16
_BROKEN_RECORD_ERROR = "its record lacks a line or has one of another record"

# Receives the rejected lines as rows of (file, fault, content).
QuarantineHandler = Callable[[DataFrame], object]


def _repartition_by_block(lines: DataFrame, first_line: Column) -> DataFrame:
    """Co-locate lines whose records start in the same ``block`` of consecutive lines."""
    with_block = lines.withColumns(
        {"first_line": first_line, "block": F.floor(first_line / _LINES_PER_BLOCK)}
    )
    return with_block.repartition("block")


def _number_valid_records(records: DataFrame, store: Transform) -> DataFrame:
    """Materialize records partitioned by ``_repartition_by_block`` and assign ``seq`` to the valid (``sound``) ones.

    Cumulative per-block counts give each block's offset.
    """
    block_window = (
        Window.partitionBy("block")
        .orderBy("first_line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    records = store(records.withColumn("place", F.count_if("sound").over(block_window)))
    block_sizes = records.groupBy("block").agg(F.max("place").alias("size"))
    block_offset = F.sum("size").over(Window.orderBy("block")) - F.col("size")
    offsets = broadcast_if_small(
        store(block_sizes.select("block", block_offset.alias("n_earlier")))
    )
    return records.join(offsets, "block").withColumn(
        "seq", F.col("n_earlier") + F.col("place")
    )


def _unescape_tsv(value: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        return reduce(
            lambda text, pair: F.replace(text, F.lit(pair[1]), F.lit(pair[0])),
            TSV_ESCAPES.items(),
            segment,
        )

    unescaped_segments = F.transform(F.split(value, r"\\\\"), unescape_segment)
    return F.when(
        value.contains("\\"), F.array_join(unescaped_segments, "\\")
    ).otherwise(value)


def _format_tsv_line() -> Column:
    """Serialize a row's ``TSV_COLUMNS`` as a TSV line."""

    def format_field(name: str) -> Column:
        escapes = {"\\": "\\\\", **TSV_ESCAPES}.items()
        escaped = reduce(
            lambda text, pair: F.replace(text, *map(F.lit, pair)),
            escapes,
            F.col(name).cast("string"),
        )
        return F.coalesce(escaped, F.lit(TSV_NULL))

    return F.concat_ws("\t", *map(format_field, StructType.fromDDL(TSV_COLUMNS).names))


def _parse_tsv_lines(
    spark: SparkSession, paths: Sequence[str], store: Transform
) -> DataFrame:
    """Parse TSV lines into typed, numbered rows. Malformed lines get a ``fault`` and keep their raw ``content``."""
    schema = StructType.fromDDL(TSV_COLUMNS)
    fields = F.col("fields")
    parse_error = F.when(F.size(fields) != len(schema), f"not {len(schema)} fields")
    values = []
    for index, field in enumerate(schema):
        text = F.nullif(F.get(fields, index), F.lit(TSV_NULL))
        value = (
            _unescape_tsv(text)
            if isinstance(field.dataType, StringType)
            else text.try_cast(field.dataType)
        )
        parse_error = parse_error.when(
            text.isNotNull() & F.col(field.name).isNull(), f"unreadable {field.name}"
        )
        values.append(value.alias(field.name))

    lines = spark.read.text(list(paths)).filter(
        ~F.col("value").isin("", "\t".join(schema.names))
    )
    lines = lines.select(
        "value", "_metadata", F.split("value", "\t").alias("fields")
    ).select("*", *values)
    content = F.when(F.col("fault").isNotNull(), F.col("value")).alias("content")
    return number_lines_in_file_order(
        lines.withColumn("fault", parse_error), [*schema.names, "fault", content], store
    )


def _reject_truncated_records(records: DataFrame, store: Transform) -> DataFrame:
    """Mark records truncated by a missing line as invalid and renumber the rest.

    The lines before the gap look like a complete record, but are directly followed by the rest of that record.
    """
    fragments = records.filter(F.col("opens_at") > F.col("first_line")).select(
        "opens_at", "checksum", F.lit(True)
    )
    flagged = records.join(
        fragments.toDF("ends_before", "checksum", "is_cut"),
        ["ends_before", "checksum"],
        "left",
    )
    if flagged.filter(F.col("sound") & F.col("is_cut")).isEmpty():
        return records
    return _number_valid_records(
        flagged.withColumn("sound", F.col("sound") & F.col("is_cut").isNull()).drop(
            "n_earlier"
        ),
        store,
    )


def _read_tsv(
    spark: SparkSession, paths: Sequence[str], store: Transform
) -> tuple[DataFrame, DataFrame]:
    """Return valid records and rejected lines. A line's position locates its record's first line, even across files."""
    lines = _parse_tsv_lines(spark, paths, store)
    is_parsed = F.col("fault").isNull()
    position = F.col("position")
    record = F.struct(*_RECORD_FIELDS)
    first_line = F.col("line") - F.greatest(position, F.lit(1)) + 1
    item_lines = lines.filter(is_parsed).withColumns(
        {
            "record": F.when(position <= 1, record),
            "checksum": F.xxhash64(record),
            "part": F.struct(position, F.struct(*_ITEM_FIELDS).alias("item")),
        }
    )
    agg_exprs = F.any_value("record", True).alias("record"), F.sort_array(
        F.collect_list("part")
    ).alias("parts")
    records = (
        _repartition_by_block(item_lines, first_line)
        .groupBy("block", "first_line", "checksum")
        .agg(*agg_exprs)
    )

    positions = F.col("parts.position")
    has_no_items = positions == F.array(F.lit(0))
    record_columns = {
        "sound": has_no_items | (positions == F.sequence(F.lit(1), F.size(positions))),
        "items": F.when(has_no_items, F.array()).otherwise(F.col("parts.item")),
        "opens_at": F.col("first_line") + F.array_min(positions) - 1,
        "ends_before": F.col("first_line") + F.array_max(positions),
    }
    records = _number_valid_records(
        records.withColumns(record_columns).drop("parts"), store
    )
    rejected = lines.filter(~is_parsed)
    if not records.filter(~F.col("sound")).isEmpty():
        records = _reject_truncated_records(records, store)
        invalid_keys = records.filter(~F.col("sound")).select("first_line", "checksum")
        invalid_lines = item_lines.withColumn("first_line", first_line).join(
            invalid_keys, invalid_keys.columns, "left_semi"
        )
        rejected = union_by_name(
            [
                rejected,
                invalid_lines.withColumns(
                    {
                        "fault": F.lit(_BROKEN_RECORD_ERROR),
                        "content": _format_tsv_line(),
                    }
                ),
            ]
        )
    return records.filter("sound").select("seq", "record.*", "items"), rejected


def _read_jsonl(
    spark: SparkSession, paths: Sequence[str], store: Transform
) -> tuple[DataFrame, DataFrame]:
    """Return valid records and rejected lines. Shuffle to renumber only if rejected lines leave gaps in ``seq``."""
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(SCHEMAS["query_log"])
            if field.name != "seq"
        ]
    )
    reader = spark.read.schema(
        StructType([*schema, StructField("content", StringType())])
    )
    lines = reader.options(
        **JSON_READ_OPTIONS, columnNameOfCorruptRecord="content"
    ).json(list(paths))
    lines = number_lines_in_file_order(lines, lines.columns, store).withColumn(
        "sound", F.col("content").isNull()
    )
    rejected = lines.filter(~F.col("sound")).withColumn(
        "fault", F.lit("not a record of the declared schema")
    )
    line = F.col("line")
    records = (
        lines.withColumn("seq", line)
        if rejected.isEmpty()
        else _number_valid_records(_repartition_by_block(lines, line), store)
    )
    return records.filter("sound").select("seq", *schema.names), rejected


def _raise_on_rejected_lines(rejected: DataFrame) -> None:
    if line := rejected.first():
        raise ValueError(
            f"{line.fault} in {line.file.rpartition('/')[2]}: {line.content}"
        )


def _check_format(file_format: str, supported: Sequence[str] = TEXT_FORMATS) -> None:
    if file_format not in supported:
        raise ValueError(
            f"a text log's format must be one of {', '.join(supported)}, not {file_format!r}"
        )


def read_text_log(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    store: Transform = materialize,
    quarantine: QuarantineHandler | None = None,
) -> DataFrame:
    """Read the files, folders or globs in ``paths`` into a materialized ``query_log``, with ``seq`` 1, 2, 3...

    Null users and times, blank queries and consecutive duplicates are preserved. A line that does not match the schema,
    or whose record has a gap in its positions, raises an error. If ``quarantine`` is given, it receives those lines
    instead, and they are excluded from the numbering. Malformed lines are quarantined verbatim, and parseable lines of
    an invalid record as ``to_text_lines`` formats them. TSV has no end-of-record marker, so a record that is missing
    only its trailing lines is still loaded.
    """
    _check_format(file_format, READABLE_FORMATS)
    read = {"jsonl": _read_jsonl, "tsv": _read_tsv, "clicks": read_click_log}[
        file_format
    ]
    records, rejected = read(spark, paths, store)
    (quarantine or _raise_on_rejected_lines)(
        rejected.select("file", "fault", "content")
    )
    return records


def to_text_lines(records: DataFrame, file_format: str) -> DataFrame:
    """Serialize ``query_log`` records to rows of (seq, position, content), one per output line."""
    _check_format(file_format)
    if file_format == "jsonl":
        content = F.to_json(F.struct(*_RECORD_FIELDS, "items"), JSON_WRITE_OPTIONS)
        return records.select(
            "seq", F.lit(0).alias("position"), content.alias("content")
        )
    items = records.select(
        "seq", *_RECORD_FIELDS, F.posexplode_outer("items").alias("place", "item")
    )
    items = items.select(
        "*", "item.*", F.zeroifnull(F.col("place") + 1).alias("position")
    )
    return items.select("seq", "position", _format_tsv_line().alias("content"))


def write_text_log(lines: DataFrame, path: str, compression: str | None = None) -> None:
    """Overwrite ``path`` with ``to_text_lines`` output, in similarly sized files whose names sort in line order."""
    target = Location(lines.sparkSession, path)
    check_layout(target)
    check_not_input(target, lines)
    ordered = lines.repartitionByRange(
        get_shuffle_partitions(lines), "seq", "position"
    ).sortWithinPartitions("seq", "position")
    ordered.select("content").write.mode("overwrite").text(path, compression)
