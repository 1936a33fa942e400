"""Reader for flat click logs as published by search engines: one line per click, with no explicit search boundaries.

Each line holds the tab-separated fields of ``CLICK_LOG_SCHEMA``, without quoting or escaping. A search with no clicks
is a single line whose last two fields are empty or omitted. Consecutive clicks with the same user, query and time
belong to one search, even across file boundaries.

Lines are grouped into searches independently within each block. A block continues the previous one if its first search
matches that block's last, so only the first and last search of each block are shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchlens.operators.joins import broadcast_if_small
from searchlens.operators.skew import Transform
from searchlens.sources.lines import number_lines_in_file_order

CLICK_LOG_SCHEMA = (
    "user_id STRING, query_orig STRING, time TIMESTAMP_NTZ, rank INT, doc_id STRING"
)

# Header names may vary, as long as the third contains "time" or "date" and the fourth "rank" or "position".
_HEADER_PATTERN = r"(?i)^[^\t]*\t[^\t]*\t[^\t]*(time|date)[^\t]*\t[^\t]*(rank|position)[^\t]*\t[^\t]*$"
_LINES_PER_BLOCK = 2**16


def _parse_lines(
    spark: SparkSession, paths: Sequence[str], store: Transform
) -> DataFrame:
    """Parse lines into typed columns and number them. Malformed lines get a ``fault`` and keep the raw ``content``."""
    schema = StructType.fromDDL(CLICK_LOG_SCHEMA)
    fields = F.col("fields")
    error = F.when(~F.size(fields).isin(3, 5), "not 3 or 5 fields")
    typed_cols = []
    for index, field in enumerate(schema):
        raw_value = F.nullif(F.get(fields, index), F.lit(""))
        error = error.when(
            raw_value.isNotNull() & F.col(field.name).isNull(),
            f"unreadable {field.name}",
        )
        typed_cols.append(raw_value.try_cast(field.dataType).alias(field.name))

    lines = spark.read.text(list(paths)).filter(
        (F.col("value") != "") & ~F.col("value").rlike(_HEADER_PATTERN)
    )
    lines = lines.select(
        "value", "_metadata", F.split("value", "\t").alias("fields")
    ).select("*", *typed_cols)
    content = F.when(F.col("fault").isNotNull(), F.col("value")).alias("content")
    return number_lines_in_file_order(
        lines.withColumn("fault", error), [*schema.names, "fault", content], store
    )


def _group_lines_into_searches(lines: DataFrame) -> DataFrame:
    """Return one row per ``search`` in each ``block``, with its 1-based position (``place``) and ``clicks`` there."""
    search = F.col("search")
    is_click = F.col("rank").isNotNull() | F.col("doc_id").isNotNull()
    item = F.struct("doc_id", "rank", F.lit(True).alias("clicked"))
    lines = lines.select(
        "line",
        F.floor(F.col("line") / _LINES_PER_BLOCK).alias("block"),
        F.struct("user_id", "query_orig", "time").alias("search"),
        F.when(is_click, F.struct("line", item.alias("item"))).alias("click"),
    )
    block_window = Window.partitionBy("block").orderBy("line")
    search_key = F.when(F.col("click").isNotNull(), search)
    is_new_search = F.coalesce(
        search_key != F.lag(search_key).over(block_window), F.lit(True)
    )
    numbered = lines.withColumn("opens", is_new_search).withColumn(
        "place", F.count_if("opens").over(block_window)
    )
    aggregations = F.any_value(search).alias("search"), F.sort_array(
        F.collect_list("click")
    ).alias("clicks")
    return numbered.groupBy("block", "place").agg(*aggregations)


def _offsets(runs: DataFrame) -> DataFrame:
    """Return each block's run count (``size``) and the ``offset`` that maps ``place`` to a global sequence number."""
    # JSON preserves which field is null but truncates timestamps to milliseconds, so hash the time as well.
    search_hash = F.when(
        F.size("clicks") > 0, F.xxhash64(F.to_json("search"), "search.time")
    )
    boundaries = F.min_by(search_hash, "place").alias("first"), F.max_by(
        search_hash, "place"
    ).alias("last")
    blocks = runs.groupBy("block").agg(F.max("place").alias("size"), *boundaries)
    window = Window.orderBy("block")
    continues_previous = F.zeroifnull(
        (F.col("first") == F.lag("last").over(window)).cast("long")
    )
    blocks = blocks.withColumn("n_new", F.col("size") - continues_previous)
    return blocks.select(
        "block", "size", (F.sum("n_new").over(window) - F.col("size")).alias("offset")
    )


def read_click_log(
    spark: SparkSession, paths: Sequence[str], store: Transform
) -> tuple[DataFrame, DataFrame]:
    """Read click logs and return the ``query_log`` records and the malformed lines.

    Empty fields become null, except for the query. ``query`` is the original query, lowercased and with single spaces
    between words, and ``query_id`` is its MD5 hash. Lines without a click are never merged, so duplicates are kept. A
    malformed line does not split the search around it. A record holds all its clicks in one row, so its size grows
    with the click count.
    """
    lines = _parse_lines(spark, paths, store)
    runs = store(_group_lines_into_searches(lines.filter(F.col("fault").isNull())))
    runs = runs.join(broadcast_if_small(store(_offsets(runs))), "block")
    runs = runs.withColumn("seq", F.col("offset") + F.col("place"))

    is_boundary = (F.col("place") == 1) | (F.col("place") == F.col("size"))
    all_clicks = F.sort_array(F.flatten(F.collect_list("clicks"))).alias("clicks")
    merged = (
        runs.filter(is_boundary)
        .groupBy("seq")
        .agg(F.any_value("search").alias("search"), all_clicks)
    )
    searches = runs.filter(~is_boundary).select(*merged.columns).union(merged)

    raw_query = F.coalesce("search.query_orig", F.lit(""))
    query = F.lower(F.trim(F.regexp_replace(raw_query, " +", " ")))
    query_cols = (
        F.md5(query).alias("query_id"),
        query.alias("query"),
        raw_query.alias("query_orig"),
    )
    records = searches.select(
        "seq",
        "search.user_id",
        *query_cols,
        "search.time",
        F.col("clicks.item").alias("items"),
    )
    return records, lines.filter(F.col("fault").isNotNull())
