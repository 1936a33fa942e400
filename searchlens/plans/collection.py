"""Load and audit a test collection: ``corpus_docs``, ``eval_queries`` (the claims) and ``qrels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators import ingest, labels
from searchlens.operators.joins import lookup_join, union_by_name
from searchlens.sources.formats import FILE_FORMATS, check_not_input, read_source
from searchlens.sources.schemas import EXPANDED_QRELS_SCHEMA, SCHEMAS
from searchlens.sources.tables import Folder


def _read_raw(
    spark: SparkSession, source_dir: str, name: str, file_format: str
) -> DataFrame:
    path = (
        Folder(spark, source_dir).location / f"{name}.{FILE_FORMATS.get(file_format)}"
    )
    return read_source(
        spark, str(path), SCHEMAS[name], file_format, optional=["title", "iteration"]
    )


def ingest_docs(
    spark: SparkSession, source_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the full corpus. Titles default to empty if the source has no title column."""
    return ingest.ingest_docs(_read_raw(spark, source_dir, "corpus_docs", file_format))


def ingest_queries(
    spark: SparkSession,
    source_dir: str,
    split: str = "test",
    file_format: str = "parquet",
) -> DataFrame:
    """Read the claims for one split."""
    return ingest.ingest_queries(
        _read_raw(spark, source_dir, "eval_queries", file_format), split
    )


def ingest_qrels(
    spark: SparkSession,
    source_dir: str,
    split: str = "test",
    file_format: str = "parquet",
) -> DataFrame:
    """Read the labels for one split. The iteration defaults to "0" if the source has no iteration column."""
    return ingest.ingest_qrels(
        _read_raw(spark, source_dir, "qrels", file_format), split
    )


def load_eval_collection(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    split: str = "test",
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the ``docs``, ``queries`` and ``qrels`` tables with the corpus and one split, and return their union.

    Source file extensions follow the format: ``NAME.parquet``, ``NAME.jsonl`` or ``NAME.tsv``. The "tsv" format treats
    quotes as literal characters, while "quoted_tsv" follows RFC 4180. For Parquet sources, the output directory must
    differ from the source directory, because overwriting ``qrels`` would drop the other splits.
    """
    tables = {
        "docs": ingest_docs(spark, source_dir, file_format),
        "queries": ingest_queries(spark, source_dir, split, file_format),
        "qrels": ingest_qrels(spark, source_dir, split, file_format),
    }
    out = Folder(spark, output_dir)
    for name, df in tables.items():
        out.table(name).check_layout()
        check_not_input(out.table(name).location, df)
    combined = union_by_name(
        out.write(name, df).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    )
    return combined.select(
        "table_name", "query_id", "doc_id", "title", "text", "relevance", "iteration"
    )


def relevant_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the (claim, document) pair for every label with relevance above 0."""
    return labels.positive_label_rows(Folder(spark, source_dir).read("qrels"))


def positive_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the positive labels for each claim."""
    return labels.positive_counts(
        *Folder(spark, source_dir).read_all("eval_queries", "qrels")
    )


def collection_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """List data quality issues in the collection that silently distort pools and metrics."""
    tables = Folder(spark, source_dir).read_all("corpus_docs", "eval_queries", "qrels")
    return labels.audit_collection_integrity(*tables)


def expand_qrels(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    min_models: int = 2,
) -> DataFrame:
    """Append unjudged pairs picked by at least ``min_models`` models to ``qrels``, and return the full table.

    Human labels are never overwritten, and added labels have iteration "judge". The merge is idempotent.
    """
    source = Folder(spark, source_dir)
    table = Folder(spark, output_dir).working_copy(
        "qrels", source, EXPANDED_QRELS_SCHEMA
    )
    inferred_labels = labels.infer_missing_labels(
        table.read(), source.read("judge_picks"), min_models
    )
    table.append_whole(
        lookup_join(inferred_labels, source.read("eval_queries"), "query_id", "inner")
    )
    return table.read()
