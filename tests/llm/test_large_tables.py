"""Tests for the fallback paths operators use when lookup tables are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from searchlens.llm import url_filter, warc
from searchlens.llm.decontamination import flag_contaminated
from searchlens.llm.main_text import extract_main_text
from searchlens.operators import joins
from tests.llm.texts import PAGES_SCHEMA, make_documents_df, generate_text
from tests.support import assert_same_rows, get_executed_plan, make_df, setting


@pytest.fixture
def nothing_is_small(hot_groups, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture
def copies(spark, hot_groups, monkeypatch):
    """Yield identical pages from one host, with a broadcast limit that fits only their hot key."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 128)
    rows = [
        (n, f"http://hot.example/{n}", f"<p>{generate_text(0, 50)}")
        for n in range(2_000)
    ]
    with setting(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield make_df(spark, PAGES_SCHEMA, rows).repartition(16)


def test_hot_host_is_spread_across_partitions(copies):
    texts = extract_main_text(copies)
    assert len(set(texts.select(F.spark_partition_id(), "text").collect())) > 4
    assert_same_rows(texts.groupBy("text").count(), [(generate_text(0, 50), 2_000)])


def test_hot_payload_is_archived_by_multiple_tasks(spark, copies, out):
    index = warc.write_archives(warc.build_page_chunks(copies, chunk_bytes=64), out)
    assert index.select("archive").distinct().count() > 4
    records = warc.resolve_records(warc.read_chunks(spark, out)).groupBy(
        "record_type", "refers_to_page", "digest_ok"
    )
    assert_same_rows(
        records.count(), [("response", None, True, 1), ("revisit", "0", True, 1_999)]
    )


def test_url_filter_avoids_cross_join_for_host_with_many_pages_and_rules(
    spark, nothing_is_small
):
    # A cross join of pages and rules would produce twenty billion rows.
    url = F.format_string("http://hot.example/u%d/index", "id")
    rule = F.format_string("hot.example/u%d/", "id")
    pages = spark.range(200_000).select(F.col("id").alias("page_id"), url.alias("url"))
    rules = spark.range(0, 200_000, 2).select(
        F.lit(url_filter.BLOCK).alias("action"), rule.alias("rule")
    )
    verdicts = url_filter.filter_urls(
        pages, rules, make_df(spark, "source_url STRING, target_url STRING", [])
    )
    counts = verdicts.groupBy(F.col("page_id") % 2, "verdict").count()
    assert_same_rows(
        counts, [(0, url_filter.BLOCK, 100_000), (1, url_filter.ALLOW, 100_000)]
    )


def test_contamination_join_does_not_shuffle_text_column(spark, nothing_is_small):
    items = make_df(spark, "item_id BIGINT, text STRING", [(7, generate_text(0, 20))])
    flags = flag_contaminated(
        make_documents_df(spark, [generate_text(0, 20), generate_text(1, 20)]), items
    )
    assert_same_rows(flags.select("doc_id", "item_id"), [(0, 7), (1, None)])
    shuffles = [
        line
        for line in get_executed_plan(flags).splitlines()
        if "hashpartitioning" in line
    ]
    assert shuffles and not any("text#" in line for line in shuffles)
