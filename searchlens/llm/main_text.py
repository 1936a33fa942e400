"""Extract the main text of web pages using a wrapper (page template) inferred per host from all of its pages.

``page_structure`` parses a page into a wrapper, ``wrappers`` merges those into a generalised one, and ``page_reading``
uses the result to locate a page's main content. This module applies the three steps to DataFrames of pages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.batches import (
    ddl_to_arrow_schema,
    clean_text,
    build_record_batch,
    iter_slices,
)
from searchlens.llm.corpus import join_to_pages
from searchlens.llm.page_reading import read_main_text
from searchlens.llm.page_structure import build_page_wrapper, strip_element_names
from searchlens.llm.urls import extract_host
from searchlens.llm.wrappers import TemplateNode, from_json, to_json
from searchlens.operators.joins import lookup_join, union_by_name
from searchlens.operators.skew import get_shuffle_partitions, repartition_for_compute
from searchlens.sources.scratch import Workspace, materialize

_WRAPPER_SCHEMA = (
    "host STRING, key STRING, n_pages BIGINT, names ARRAY<STRING>, wrapper STRING"
)
_HTML_BYTES_PER_MERGE = 8 * 2**20
_SALTS_PER_HOST = 256
_ROW_BATCH_SIZE = 256
# Wrappers up to this size are joined onto every page of the host. Larger ones are sent once per salted group of pages.
_JOINED_WRAPPER_BYTES = 2**15
_MIN_PAGES_PER_GROUP = 256
# An element name found on a smaller fraction of a host's pages, or on only one, is page-specific rather than part of a
# layout. Its element is aligned as if unnamed, so the number of names in a wrapper does not grow with the page count.
_MIN_NAME_FREQUENCY = 0.001


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from zip(*batch.slice(start, _ROW_BATCH_SIZE).to_pydict().values())


def _serialize_wrappers(
    wrappers: Iterable[tuple[tuple[str, str], TemplateNode]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    serialized = (
        (*key, wrapper.pages, list(wrapper.names()), to_json(wrapper))
        for key, wrapper in wrappers
    )
    while rows := list(islice(serialized, _ROW_BATCH_SIZE)):
        yield build_record_batch(list(map(list, zip(*rows))), schema)


def _aggregate_layouts(pages: DataFrame) -> DataFrame:
    """Pre-aggregate (host, html) rows by host and layout within each batch slice. ``key`` is the layout's hash."""
    schema = ddl_to_arrow_schema(_WRAPPER_SCHEMA)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["html"], _HTML_BYTES_PER_MERGE):
                yield from _serialize_wrappers(
                    merge_by_layout(batch[row_slice].sort_by("host")), schema
                )

    def merge_by_layout(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[tuple[str, str], TemplateNode]]:
        description_cache = {}
        for host, rows in groupby(_iter_rows([batch]), key=itemgetter(0)):
            merged = {}
            for page in (
                build_page_wrapper(html, description_cache) for _, html in rows
            ):
                key = (
                    host,
                    hashlib.blake2b(page.layout().encode(), digest_size=16).hexdigest(),
                )
                merged[key] = merged[key].absorb(page) if key in merged else page
            yield from merged.items()

    return pages.mapInArrow(aggregate_partition, _WRAPPER_SCHEMA)


def _merge_wrappers(
    wrappers: DataFrame, key: Column, dropped_names: Column | None = None
) -> DataFrame:
    """Merge wrappers into one per host and ``key``, aligning them in a deterministic order, highest page count first."""
    schema = ddl_to_arrow_schema(_WRAPPER_SCHEMA)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed = (
            (keys, strip_element_names(from_json(wrapper_json), set(names or ())))
            for *keys, wrapper_json, names in _iter_rows(batches)
        )
        groups = groupby(parsed, key=itemgetter(0))
        return _serialize_wrappers(
            (
                (keys, reduce(TemplateNode.absorb, map(itemgetter(1), group)))
                for keys, group in groups
            ),
            schema,
        )

    names = F.array().cast("array<string>") if dropped_names is None else dropped_names
    keyed_df = wrappers.select(
        "host",
        key.cast("string").alias("key"),
        "wrapper",
        names.alias("dropped"),
        "n_pages",
    )
    sorted_df = keyed_df.repartition("host", "key").sortWithinPartitions(
        "host", "key", F.desc("n_pages"), "wrapper"
    )
    return sorted_df.drop("n_pages").mapInArrow(merge_partition, _WRAPPER_SCHEMA)


def _with_rare_names(layouts: DataFrame) -> DataFrame:
    """Add ``own_names`` to materialized layouts: the element names that occur on too few of the host's pages."""
    occurrences = layouts.select(
        "host", "key", "n_pages", F.explode("names").alias("name")
    )
    total_pages = F.col("total")
    counts = occurrences.groupBy("host", "name").agg(F.sum("n_pages").alias("n"))
    counts = lookup_join(
        counts,
        layouts.groupBy("host").agg(F.sum("n_pages").alias("total")),
        "host",
        "inner",
    )
    rare_names = counts.filter(
        F.col("n")
        < F.greatest(F.least(total_pages, F.lit(2)), total_pages * _MIN_NAME_FREQUENCY)
    )
    rare_by_layout = lookup_join(
        occurrences, rare_names, ["host", "name"], "left_semi"
    ).groupBy("host", "key")
    return layouts.join(
        rare_by_layout.agg(F.collect_list("name").alias("own_names")),
        ["host", "key"],
        "left",
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one wrapper per host from (url, html) rows and return materialized (host, n_pages, wrapper) rows.

    Pages with the same structure are merged first, mostly map-side, so only layouts are shuffled. A host's distinct
    layouts are then aligned in salted groups, so the final step merges a bounded number of wrappers however large the
    host is. The result is independent of row order and partitioning. Parse ``wrapper`` with ``wrappers.from_json``.
    """
    html_df = pages.select(
        extract_host(clean_text("url")).alias("host"), clean_text("html").alias("html")
    )
    with Workspace(pages.sparkSession) as workspace:
        layouts = workspace.materialize(
            _merge_wrappers(
                _aggregate_layouts(html_df.filter(F.col("host") != "")), F.col("key")
            )
        )
        salt = F.pmod(F.xxhash64("key"), F.lit(_SALTS_PER_HOST))
        wrappers = _merge_wrappers(
            _merge_wrappers(_with_rare_names(layouts), salt, F.col("own_names")),
            F.lit(""),
        )
        return materialize(wrappers.select("host", "n_pages", "wrapper"))


def _extract_in_salted_groups(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Salt each host's pages into ``n_groups`` groups and extract their text with one copy of the wrapper per group."""
    output_schema = pages.select(
        "page_id", "url", F.lit(None).cast("string").alias("text")
    ).schema

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, description_cache = [], {}
            for html, wrapper_json in _iter_rows([batch.select(["html", "wrapper"])]):
                if wrapper_json is not None:
                    host_wrapper = from_json(wrapper_json)
                else:
                    texts.append(
                        read_main_text(
                            build_page_wrapper(html, description_cache), host_wrapper
                        )
                    )
            page_batch = batch.select(["page_id", "url"]).filter(
                batch["wrapper"].is_null()
            )
            yield page_batch.append_column("text", pa.array(texts, pa.string()))

    salt = F.pmod(
        F.xxhash64("page_id", "url", F.spark_partition_id()), "n_groups"
    ).alias("group")
    salted_pages = pages.select(
        "host", salt, "page_id", "url", clean_text("html").alias("html")
    )
    replicated_wrappers = wrappers.select(
        "host",
        F.explode(F.sequence(F.lit(0), F.col("n_groups") - 1)).alias("group"),
        "wrapper",
    )
    combined_df = repartition_for_compute(
        union_by_name([salted_pages, replicated_wrappers]), "host", "group"
    )
    return combined_df.sortWithinPartitions(
        "host", "group", F.col("wrapper").isNull()
    ).mapInArrow(extract_partition, output_schema)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the main text of each (page_id, url, html) row, returning ``page_id, url, text, n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    ``wrappers`` is a materialized result of ``infer_wrappers`` and is inferred from ``pages`` by default. A page is
    used as its own wrapper if its host has none, or if its URL is null or has no host. Null or empty HTML yields empty
    text. Pages are processed in full, regardless of length or nesting depth. Duplicate pages each produce a row, ids
    may be null, extra columns are ignored, and empty input returns no rows.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers

    def extract_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for htmls, wrapper_jsons in batches:
            for row_slice in iter_slices(htmls):
                encoded_wrappers, description_cache = (
                    wrapper_jsons[row_slice].dictionary_encode(),
                    {},
                )
                host_wrappers = [
                    from_json(wrapper_json)
                    for wrapper_json in encoded_wrappers.dictionary.to_pylist()
                ]
                page_wrappers = (
                    build_page_wrapper(html, description_cache)
                    for html in htmls[row_slice].to_pylist()
                )
                pairs = zip(page_wrappers, encoded_wrappers.indices.to_pylist())
                texts = [
                    read_main_text(page, page if i is None else host_wrappers[i])
                    for page, i in pairs
                ]
                yield pa.array(texts, pa.string())

    pages_with_host = pages.select(
        "page_id", "url", "html", extract_host(clean_text("url")).alias("host")
    )
    is_large = F.octet_length("wrapper") > _JOINED_WRAPPER_BYTES
    n_groups = F.least(
        F.ceil(F.col("n_pages") / _MIN_PAGES_PER_GROUP),
        F.lit(get_shuffle_partitions(pages)),
    )
    wrappers = wrappers.select(
        "host", "wrapper", F.when(is_large, n_groups).alias("n_groups")
    )
    joined_df = join_to_pages(
        pages_with_host,
        wrappers.withColumn("wrapper", F.when(~is_large, F.col("wrapper"))),
        "host",
    )
    text = F.arrow_udf(extract_batches, "string").asNondeterministic()(
        clean_text("html"), "wrapper"
    )
    texts = joined_df.filter(F.col("n_groups").isNull()).select(
        "page_id", "url", text.alias("text")
    )
    if not (large_wrappers := wrappers.filter(is_large)).isEmpty():
        texts = union_by_name(
            [
                texts,
                _extract_in_salted_groups(
                    joined_df.filter(F.col("n_groups").isNotNull()), large_wrappers
                ),
            ]
        )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
