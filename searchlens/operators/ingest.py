"""Transformations from raw log records and test collections to the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.text import null_to_empty
from searchlens.operators.joins import union_by_name
from searchlens.operators.skew import Transform
from searchlens.operators.windows import add_global_row_number
from searchlens.sources.formats import JSON_READ_OPTIONS
from searchlens.sources.schemas import SCHEMAS
from searchlens.sources.scratch import materialize

SPLITS = ("test", "train", "dev")


def clicked_items() -> Column:
    """Return a raw record's clicked items. Null arrays, elements and flags are treated as no click."""
    return F.coalesce(F.filter("items", lambda item: item.clicked), F.array())


def assign_event_ids(
    log: DataFrame,
    order_col: str = "seq",
    limit: int | None = None,
    after_id: int = 0,
    store: Transform = materialize,
) -> DataFrame:
    """Assign consecutive ``event_id`` values in source order, optionally keeping only the first ``limit`` records.

    ``order_col`` must be unique. The result is materialized, so searches and clicks derived from it get consistent ids.
    """
    if limit is not None:
        numbered = add_global_row_number(
            log.select(order_col), [order_col], "place", store
        )
        log = log.filter(
            F.col(order_col)
            <= numbered.filter(F.col("place") <= limit).agg(F.max(order_col)).scalar()
        )
    return add_global_row_number(log, [order_col], "event_id", store).withColumn(
        "event_id", F.col("event_id") + after_id
    )


def extract_searches(records: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one search row per record from ``assign_event_ids``, without modifying text or dropping records."""
    renamed = records.withColumnsRenamed({"query": "query_norm", "time": "ts"})
    return renamed.select(
        "event_id", "user_id", "query_id", "query_norm", "query_orig", "ts", *extra_cols
    )


def extract_clicks(records: DataFrame) -> DataFrame:
    """Return one row per clicked item of each record from ``assign_event_ids``."""
    items = records.select("event_id", "user_id", "query_id", F.inline("items"))
    return items.filter("clicked").drop("clicked")


def _with_parsed_record(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``record``, which is null unless the line is exactly one JSON object matching the schema.

    Spark's parser ignores text after the first value. To detect it, the line is wrapped in an array followed by a
    sentinel holding the line's hash, which must be parsed as the second element.
    """
    schema = f"pair ARRAY<STRUCT<{SCHEMAS['query_log']}, _seal BIGINT>>, misfit STRING"
    line_hash = F.xxhash64("line")
    wrapped_json = F.concat(
        F.lit('{"pair":['),
        "line",
        F.lit(',{"_seal":'),
        line_hash.cast("string"),
        F.lit("}]}"),
    )
    options = {**JSON_READ_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    parsed = lines.withColumn("parsed", F.from_json(wrapped_json, schema, options))
    is_valid = F.col("parsed.misfit").isNull() & (
        F.get("parsed.pair", 1)["_seal"] == line_hash
    )
    return parsed.select(
        "line",
        F.when(is_valid, F.get("parsed.pair", 0).dropFields("_seal")).alias("record"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each JSON ``line`` into log record fields and add ``verdict``: the first failed check, or "ok"."""

    def is_malformed(item: Column) -> Column:
        return (null_to_empty(item.doc_id) == "") | item.rank.isNull() | (item.rank < 0)

    verdict = (
        F.when(F.col("record").isNull(), "unreadable")
        .when(null_to_empty("user_id") == "", "no_user")
        .when(F.col("time").isNull(), "no_time")
        .when(F.exists(clicked_items(), is_malformed), "bad_click")
        .otherwise("ok")
    )
    return (
        _with_parsed_record(lines)
        .select("*", "record.*")
        .withColumn("verdict", verdict)
        .drop("record")
    )


def verdict_counts(validated: DataFrame) -> DataFrame:
    """Return the record count, click count and ``seq`` range per verdict. The last two are null for unreadable lines."""
    return validated.groupBy("verdict").agg(
        F.count("*").alias("n_records"),
        F.sum(F.when(F.col("verdict") != "unreadable", F.size(clicked_items()))).alias(
            "n_clicks"
        ),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def _column_or_default(raw: DataFrame, column: str, default: str) -> Column:
    """Return the column if it exists, otherwise the literal ``default``. Null values are not replaced."""
    return F.col(column) if column in raw.columns else F.lit(default).alias(column)


def _filter_split(raw: DataFrame, split: str) -> DataFrame:
    if split not in SPLITS:
        raise ValueError(f"split must be one of {', '.join(SPLITS)}, not {split!r}")
    return raw.filter(F.col("split") == split)


def ingest_docs(raw: DataFrame) -> DataFrame:
    return raw.select("doc_id", _column_or_default(raw, "title", ""), "text")


def ingest_queries(raw: DataFrame, split: str = "test") -> DataFrame:
    return _filter_split(raw, split).select("query_id", "text")


def ingest_qrels(raw: DataFrame, split: str = "test") -> DataFrame:
    relevance = F.col("relevance").cast("int")
    return _filter_split(raw, split).select(
        "query_id", "doc_id", relevance, _column_or_default(raw, "iteration", "0")
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each table, and the distinct queries of tables that have a ``query_id`` column."""

    def summarize_table(name: str, table: DataFrame) -> DataFrame:
        n_queries = (
            F.count_distinct("query_id")
            if "query_id" in table.columns
            else F.lit(None).cast("long")
        )
        return table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            n_queries.alias("n_queries"),
        )

    return union_by_name(summarize_table(name, table) for name, table in tables.items())
