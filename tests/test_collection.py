import json
import logging

import pytest
from pyspark.sql import functions as F

from searchlens.plans import collection, collection_sql
from searchlens.sources.formats import FILE_FORMATS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    setting,
    read_table_rows,
)

DOCS = [{"doc_id": "007", "text": 'a "b"\tc\nd'}, {"doc_id": "8", "text": None}]
QUERIES = [
    {"split": "test", "query_id": "1", "text": " claim "},
    {"split": "dev", "query_id": "2", "text": "other"},
]
QRELS = [{"query_id": "1", "doc_id": "007", "relevance": 2, "split": "test"}]


def as_jsonl(rows):
    return "".join(json.dumps(row) + "\n" for row in rows)


def as_quoted_tsv(rows):
    def quote_field(value):
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    return (
        "\t".join(rows[0])
        + "\n"
        + "".join("\t".join(map(quote_field, row.values())) + "\n" for row in rows)
    )


@pytest.mark.parametrize(
    ("file_format", "render"), [("jsonl", as_jsonl), ("quoted_tsv", as_quoted_tsv)]
)
def test_text_sources_are_read_by_column_name_with_defaults_for_missing_columns(
    spark, tmp_path, out, file_format, render
):
    for name, rows in {
        "corpus_docs": DOCS,
        "eval_queries": QUERIES,
        "qrels": QRELS,
    }.items():
        (tmp_path / f"{name}.{FILE_FORMATS[file_format]}").write_text(render(rows))
    collection.load_eval_collection(spark, str(tmp_path), out, file_format=file_format)
    assert_same_rows(
        read_table_rows(out, "docs"), [("007", "", 'a "b"\tc\nd'), ("8", "", None)]
    )
    assert read_table_rows(out, "queries") == [("1", " claim ")]
    assert read_table_rows(out, "qrels") == [("1", "007", 2, "0")]


@pytest.mark.parametrize(
    ("file_format", "render"), [("jsonl", as_jsonl), ("quoted_tsv", as_quoted_tsv)]
)
def test_null_title_is_not_treated_as_missing_column(
    spark, tmp_path, file_format, render
):
    docs = [{"doc_id": "1", "title": None, "text": ""}]
    (tmp_path / f"corpus_docs.{FILE_FORMATS[file_format]}").write_text(render(docs))
    assert_same_rows(
        collection.ingest_docs(spark, str(tmp_path), file_format), [("1", None, "")]
    )


def test_plain_tsv_preserves_quotes_and_is_read_in_multiple_partitions(spark, tmp_path):
    texts = [
        '"opens',
        "plain",
        'closes"',
        '"both"',
        '""',
        " back\\slash\\ ",
        "#1",
        "é😀",
        None,
    ]
    docs = [(str(n), '"A title"', texts[n % len(texts)]) for n in range(3_000)]
    lines = [
        "text\tdoc_id\ttitle",
        *(f"{text or ''}\t{doc_id}\t{title}" for doc_id, title, text in docs),
    ]
    (tmp_path / "corpus_docs.tsv").write_text("\n".join(lines))
    with setting(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        loaded = collection.ingest_docs(spark, str(tmp_path), "tsv")
        assert_same_rows(loaded, docs)
        assert loaded.select(F.spark_partition_id()).distinct().count() > 4


def test_parquet_qrels_accept_integer_ids_and_grades_of_any_width(spark, tmp_path):
    schema = "split STRING, query_id INT, doc_id BIGINT, relevance BIGINT, note ARRAY<DOUBLE>"
    make_df(spark, schema, [("test", 1, 2**62 + 1, 2, [0.5])]).write.parquet(
        str(tmp_path / "qrels.parquet")
    )
    assert_same_rows(
        collection.ingest_qrels(spark, str(tmp_path)), [("1", str(2**62 + 1), 2, "0")]
    )


@pytest.mark.parametrize("column", ["doc_id", "relevance"])
def test_parquet_column_requiring_unsafe_cast_is_rejected(spark, tmp_path, column):
    labels = make_df(
        spark,
        "query_id STRING, doc_id STRING, relevance INT, split STRING",
        [("1", "7", 1, "test")],
    )
    labels.withColumn(column, F.lit(0.5)).write.parquet(str(tmp_path / "qrels.parquet"))
    with pytest.raises(ValueError, match=f"{column} in .* is double"):
        collection.ingest_qrels(spark, str(tmp_path))


def test_loading_a_split_overwrites_the_previous_split(spark, awkward_dir, out):
    collection.load_eval_collection(spark, awkward_dir, out, split="train")
    assert_matches_sql(
        collection.load_eval_collection(spark, awkward_dir, out),
        awkward_dir,
        collection_sql.LOAD_EVAL_COLLECTION,
    )


@pytest.mark.parametrize("options", [{"split": "Test"}, {"file_format": "xml"}])
def test_invalid_options_are_rejected_before_writing(
    spark, awkward_dir, tmp_path, options
):
    with pytest.raises(ValueError, match="must be one of"):
        collection.load_eval_collection(spark, awkward_dir, str(tmp_path), **options)
    assert not list(tmp_path.iterdir())


def test_expand_qrels_is_idempotent(spark, awkward_dir, out, caplog):
    assert (
        not collection.expand_qrels(spark, awkward_dir, out)
        .filter("iteration = 'judge'")
        .isEmpty()
    )
    with caplog.at_level(logging.INFO, "searchlens"):
        assert_matches_sql(
            collection.expand_qrels(spark, awkward_dir, out),
            awkward_dir,
            collection_sql.EXPAND_QRELS,
        )
    assert "rows added to qrels.parquet: 0" in caplog.messages
